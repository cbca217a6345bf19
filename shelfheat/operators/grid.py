"""Facings with units -> heat, colours and the padded shelf grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfheat.constants import FLAT_HEAT
from shelfheat.functions.colors import heat_rgb
from shelfheat.operators.layout import DISPLAY, complete_grid

CELL_COLUMNS = ["store_id", "display_id", "shelf", "slot", "is_filler", "scan_code", "item_pk",
                "item_cpk", "match_kind", "brand", "name", "size", "units", "heat", "red", "green", "blue"]


def scale_heat(facings: DataFrame, group: list[str] | None = None) -> DataFrame:
    """heat = (units - lo) / (hi - lo) within each display; FLAT_HEAT when hi == lo.

    lo and hi span all facings of the display, zeros and unknown products
    included. ``group`` overrides the scaling group (default: the display).
    """
    w = Window.partitionBy(*(group or DISPLAY))
    lo, hi = F.min("units").over(w), F.max("units").over(w)
    framed = facings.withColumn("_lo", lo).withColumn("_hi", hi)
    span = (F.col("_hi") - F.col("_lo")).cast("double")
    heat = F.when(F.col("_hi") == F.col("_lo"), F.lit(FLAT_HEAT)).otherwise(
        (F.col("units") - F.col("_lo")).cast("double") / span)
    return framed.withColumn("heat", heat).drop("_lo", "_hi")


def heat_colors(cells: DataFrame) -> DataFrame:
    """Add red, green, blue for each cell; fillers are grey."""
    r, g, b = heat_rgb(F.col("heat"), F.col("is_filler"))
    return cells.withColumn("red", r).withColumn("green", g).withColumn("blue", b)


def heatmap_cells(facings_with_units: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Facings with units -> coloured cells padded to each display's width.

    ``group`` names extra leading key columns (e.g. a request id) that scale
    and pad independently.
    """
    extra = [c for c in (group or []) if c not in DISPLAY]
    heated = scale_heat(facings_with_units, [*extra, *DISPLAY])
    cols = ["scan_code", "item_pk", "item_cpk", "match_kind", "brand", "name", "size", "units", "heat"]
    cells = complete_grid(heated.select(*extra, *DISPLAY, "shelf", "slot", *cols),
                          display=[*extra, *DISPLAY])
    return heat_colors(cells).select(*extra, *CELL_COLUMNS)


def pivot_grid(cells: DataFrame) -> DataFrame:
    """One row per display and occupied shelf: units in slot order (NULL for fillers).

    Cells of one shelf are gathered with ``collect_list`` and sorted by slot; a
    shelf holds at most one export file's worth of facings.
    """
    per_shelf = cells.groupBy(*DISPLAY, "shelf").agg(
        F.array_sort(F.collect_list(F.struct("slot", "units"))).alias("_cells"))
    return per_shelf.select(*DISPLAY, "shelf",
                            F.transform("_cells", lambda c: c["units"]).alias("units_by_slot"))
