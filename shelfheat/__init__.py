"""shelfheat: shelf-layout sales heat maps and retail analytics on Spark.

A store scans each shelf display left to right, shelf after shelf, with reserved
marker codes between shelves. shelfheat turns those scanner exports into shelf
coordinates, identifies each scanned product in the chain catalog by primary or
alternate code, totals its valid point-of-sale units over a period and lays the
totals out as a red-to-green grid shaped like the physical display, for every
display of every store in one Spark job.

Subpackages:

* ``sources``   - declared schemas, table readers, snapshot writers.
* ``functions`` - Column expressions (code normalisation, periods, colours, HTML).
* ``operators`` - DataFrame-in, DataFrame-out steps (layout, catalog, sales, grid).
* ``plans``     - end-to-end jobs of (spark, data_dir) built from the operators.
* ``streaming`` - Structured Streaming and incremental versions of the jobs.
"""

__version__ = "0.1.0"
