"""Read scanner export files as they come off the scanners, one file per export.

Exports are laid out as ``<root>/store_id=<n>/display_id=<name>/<file>``: the
folders say which display a file belongs to, and a folder may hold several
exports of the same display (a re-scan after a layout change). Each file is read
whole, so its line order, line ends and a missing final line end are kept
exactly as written; the layout jobs take the order of scans from the text. The
result has the columns of the ``scan_files`` table, so every layout job runs on
raw exports as well as on the table.

A file is identified by a 64-bit hash of its path, which stays the same however
often the folder is read, and its export time is the file's modification time.
Reading is distributed: Spark lists the folders and each task reads whole files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfheat.sources import schemas

# File text plus the two folder columns, typed here so that a display named
# with digits only stays a string and store ids are read as BIGINT.
_RAW = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("display_id", T.StringType()),
])


def read_scan_exports(spark: SparkSession, root: str, path_glob: str | None = None) -> DataFrame:
    """Export files under ``root`` as rows of the scan_files table.

    ``path_glob`` optionally narrows the files read inside the display folders
    (for example ``"*.txt"``).
    """
    reader = spark.read.schema(_RAW).option("basePath", root.rstrip("/"))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    raw = reader.text(root.rstrip("/"), wholetext=True)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("scan_id"),
        "store_id",
        # Spark writes the folder of an empty name as one for NULL.
        F.coalesce("display_id", F.lit("")).alias("display_id"),
        F.col("_metadata.file_modification_time").cast(T.TimestampNTZType()).alias("exported_at"),
        F.col("value").alias("content"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in schemas.SCAN_FILES.fields])


_FILED = T.StructType([
    *_RAW.fields[:2],
    T.StructField("display", T.StringType()),
    T.StructField("scan_id", T.LongType()),
    T.StructField("exported_at", T.StringType()),
])


def read_filed_exports(spark: SparkSession, root: str) -> DataFrame:
    """Export files whose folders say everything about them, as rows of the scan_files table.

    Files lie in ``store_id=<n>/display=<name>/scan_id=<n>/exported_at=<time>``, so copying or
    touching a file changes nothing. The display's name is written as the hexadecimal digits of
    its UTF-8 bytes: names may be empty, hold slashes or differ only in case.
    """
    raw = spark.read.schema(_FILED).option("basePath", root.rstrip("/")).text(root.rstrip("/"), wholetext=True)
    return raw.select(
        "scan_id", "store_id", F.coalesce(F.unhex("display").cast("string"), F.lit("")).alias("display_id"),
        F.col("exported_at").cast(T.TimestampNTZType()).alias("exported_at"), F.col("value").alias("content"))
