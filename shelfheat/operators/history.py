"""Sales by the layout in force: each export of a display gets only the units sold while it stood."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfheat.constants import EXCLUDED_LINE_TYPES
from shelfheat.operators import sales


def sliced_units(lines: DataFrame, cuts: DataFrame, excluded_types: Iterable[int] = EXCLUDED_LINE_TYPES) -> DataFrame:
    """Daily valid units per store and item, with days further divided at ``cuts`` (store_id, cut_at).

    ``since`` is the start of a slice: midnight or the latest cut of that day no later than
    the sale's start. Any interval that starts and ends at midnight or at a cut is a union of
    whole slices, so intervals are summed without going back to the lines, and a busy
    item costs one small row per day and task.
    """
    day = F.to_date("start_ts")
    by_day = cuts.groupBy("store_id", F.to_date("cut_at").alias("_day")).agg(F.collect_set("cut_at").alias("_cuts"))
    valid = sales.keyed(sales.filter_valid_sales(lines, excluded_types)).select("line_id", *sales.SALE_KEY, "quantity", "start_ts")
    dated = sales.distinct_lines(valid).withColumn("_day", day).join(by_day, ["store_id", "_day"], "left")
    latest_cut = F.array_max(F.filter("_cuts", lambda cut: cut <= F.col("start_ts")))
    since = F.coalesce(latest_cut, F.col("_day").cast("timestamp_ntz"))
    return dated.withColumn("since", since).groupBy(*sales.SALE_KEY, "since").agg(F.sum("quantity").alias("units"))


def units_while_in_force(lines: DataFrame, facings: DataFrame, exports: DataFrame) -> DataFrame:
    """Units of every item an export shows, sold in its store while the export was in force.

    ``exports`` has scan_id, store_id, in_force_from and in_force_to; ``facings`` the identified
    facings of the valid ones. Returns scan_id, item key and units, without items that sold nothing.
    """
    shown = facings.filter("match_kind <> 'none'").select("scan_id", *sales.SALE_KEY).distinct()
    intervals = shown.join(exports.select("scan_id", "in_force_from", "in_force_to"), "scan_id")
    sold = lines.join(shown.select(*sales.SALE_KEY).distinct(), sales.SALE_KEY, "left_semi")
    slices = sliced_units(sold, exports.select("store_id", F.col("in_force_from").alias("cut_at")))
    inside = (F.col("since") >= F.col("in_force_from")) & (F.col("in_force_to").isNull() | (F.col("since") < F.col("in_force_to")))
    return intervals.join(slices, sales.SALE_KEY).filter(inside).groupBy("scan_id", *sales.SALE_KEY).agg(F.sum("units").alias("units"))
