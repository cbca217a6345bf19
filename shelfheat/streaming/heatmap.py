"""Keep every display's heat-map cells current while sales lines arrive as a stream.

The item totals follow the item-units stream. Publishing identifies the facings of all displays
from the scans and the catalog as they are now, joins the totals so far and writes all cells as one
new snapshot. So a display's cells always change together, and changed layouts, invalid or removed
displays and catalog changes take effect with the next snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfheat.operators import catalog as cat
from shelfheat.operators import grid
from shelfheat.operators import layout as lay
from shelfheat.operators.sales import attach_sales
from shelfheat.sources import storage
from shelfheat.streaming.lines import current_item_units


def publish_cells(spark: SparkSession, scan_files: DataFrame, item_master: DataFrame, alt_codes: DataFrame, out: str) -> DataFrame:
    """Write the cells of all displays for the totals that the stream at ``out`` has so far."""
    facings = cat.facing_identity(lay.display_layout(scan_files), cat.build_catalog(item_master, alt_codes))
    cells = grid.heatmap_cells(attach_sales(facings, current_item_units(spark, out)))
    return storage.replace_table(cells.select(*grid.CELL_COLUMNS), f"{out}/cells")
