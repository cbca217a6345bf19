"""Estimate jobs: sketches for reach, range breadth and quantiles, heavy items, demand forecast.

Sketch-based answers trade a bounded error for aggregations that merge
map-side: each task sends one small sketch per group instead of the distinct
values or the line rows themselves.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfheat.operators import sales
from shelfheat.sources import storage
from shelfheat.plans.common import REPORT_PERIOD, facings, facings_with_units, identified_items, item_sales, period_columns, tables

# HyperLogLog sketch size (log2 of buckets): about 0.8% relative standard error.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# KLL sketch size: exact for up to this many facings, and a rank error far below 0.1% beyond.
KLL_K = 65_535
# Chain heat is told in steps of one part in so many.
HEAT_STEPS = 250
# Items with more than this share of a store's lines are reported as heavy.
HEAVY_SHARE = 0.0075


def approx_display_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct transactions buying at least one of each display's items.

    Lines are summarised into one HLL sketch of txn_id per store and item (a
    map-side mergeable aggregate, so a busy item costs one sketch per task);
    each display then unions the sketches of its items. Line rows are never
    fanned out to the displays that show them.
    """
    t = tables(spark, data_dir)
    start, end = period_columns(REPORT_PERIOD)
    lines = sales.keyed(sales.filter_valid_sales(sales.filter_period(t.trans_lines, start, end)))
    sketches = lines.groupBy(*sales.SALE_KEY).agg(F.hll_sketch_agg("txn_id", HLL_LG_K).alias("sketch"))
    items = identified_items(facings(t))
    displays = items.select("store_id", "display_id").distinct()
    reach = items.join(sketches, sales.SALE_KEY).groupBy("store_id", "display_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("reach"))
    return displays.join(reach, ["store_id", "display_id"], "left").select(
        "store_id", "display_id", F.coalesce("reach", F.lit(0.0)).alias("reach"))


def approx_display_hourly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct 2024 transactions per display and hour of day.

    The hour is that of the transaction's end (the till). As in
    approx_display_reach, lines become one HLL sketch of txn_id per store,
    item and hour, merged map-side, and each display unions its items' sketches
    hour by hour, so lines are never fanned out to displays. One row per
    display and hour with at least one transaction; it shows when each display
    is shopped, to time restocking.
    """
    t = tables(spark, data_dir)
    start, end = period_columns(REPORT_PERIOD)
    lines = sales.keyed(sales.filter_valid_sales(sales.filter_period(t.trans_lines, start, end)))
    sketches = lines.groupBy(*sales.SALE_KEY, F.hour("end_ts").alias("hour")).agg(
        F.hll_sketch_agg("txn_id", HLL_LG_K).alias("sketch"))
    items = identified_items(facings(t))
    return items.join(sketches, sales.SALE_KEY).groupBy("store_id", "display_id", "hour").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("reach"))


def approx_distinct_items_per_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items sold per store and sale day.

    Counted exactly in two aggregation steps: map-side partial aggregation
    collapses the lines to one row per store, day and item before the
    shuffle, then each store-day counts its rows. A sketch would move about as
    much data here and can miss by one on days with only a few items, which
    is a large relative error. Repeated deliveries cannot change a distinct
    count, so the lines need no de-duplication shuffle.
    """
    lines = sales.keyed(sales.filter_valid_sales(tables(spark, data_dir).trans_lines))
    per_item = lines.select("store_id", F.to_date("end_ts").alias("sale_date"), "item_pk", "item_cpk").distinct()
    return per_item.groupBy("store_id", "sale_date").agg(F.count(F.lit(1)).cast("double").alias("items"))


def approx_line_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of positive line quantities per store and item."""
    t = tables(spark, data_dir)
    start, end = period_columns(REPORT_PERIOD)
    lines = sales.keyed(sales.filter_valid_sales(sales.filter_period(t.trans_lines, start, end)))
    positive = sales.distinct_lines(
        lines.filter(F.col("quantity") > 0).select("line_id", *sales.SALE_KEY, "quantity"))
    q = F.percentile_approx("quantity", [0.5, 0.9], QUANTILE_ACCURACY)
    return positive.groupBy(*sales.SALE_KEY).agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        *sales.SALE_KEY, "lines",
        F.col("_q")[0].cast("decimal(18,3)").alias("q50"),
        F.col("_q")[1].cast("decimal(18,3)").alias("q90"))


def approx_heavy_items(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Items holding more than ``share`` of their store's counted period lines.

    Line counts per item come from the same partial aggregation as the period
    totals, so they are exact; the store total is the sum of those counts.
    """
    per_item = item_sales(tables(spark, data_dir)).select(*sales.SALE_KEY, "lines")
    per_store = per_item.groupBy("store_id").agg(F.sum("lines").alias("_n"))
    return per_item.join(per_store, "store_id").filter(F.col("lines") > share * F.col("_n")).select(
        *sales.SALE_KEY, F.col("lines").cast("double").alias("est_lines"))


# Demand forecast ------------------------------------------------------------

FORECAST_START = _dt.date(2024, 12, 1)
FORECAST_DAYS = 31
HISTORY_DAYS = 28


def _dense_window(daily: DataFrame, keys: DataFrame, first: _dt.date, days: int) -> DataFrame:
    """Daily units for each key and every day of a window, 0 where no row."""
    grid = keys.select(*sales.SALE_KEY, F.explode(F.sequence(
        F.lit(first), F.date_add(F.lit(first), days - 1))).alias("sale_date"))
    window = daily.filter(F.col("sale_date").between(F.lit(first), F.date_add(F.lit(first), days - 1)))
    return grid.join(window.select(*sales.SALE_KEY, "sale_date", "units"), [*sales.SALE_KEY, "sale_date"], "left") \
        .select(*sales.SALE_KEY, "sale_date", F.coalesce(F.col("units").cast("double"), F.lit(0.0)).alias("y"))


def _fit(history: DataFrame) -> DataFrame:
    """Per key: mean, median and per-weekday medians of daily units over a window."""
    dow = F.dayofweek("sale_date")
    overall = history.groupBy(*sales.SALE_KEY).agg(
        F.avg("y").alias("mean"), F.percentile("y", 0.5).alias("median"))
    weekday = history.groupBy(*sales.SALE_KEY, dow.alias("dow")).agg(F.percentile("y", 0.5).alias("dow_median"))
    return weekday.join(overall, sales.SALE_KEY)


def candidates() -> dict:
    """Forecast rules over the fitted statistics, by name."""
    return {
        "mean": F.col("mean"),
        "median": F.col("median"),
        "weekday_median": F.col("dow_median"),
        "blend": (F.col("median") + F.col("dow_median")) / 2,
    }


def _predict(fitted: DataFrame, target: DataFrame) -> DataFrame:
    on = target.withColumn("dow", F.dayofweek("sale_date"))
    joined = on.join(fitted, [*sales.SALE_KEY, "dow"], "left")
    return joined.select(*sales.SALE_KEY, "sale_date", "y", *[
        F.greatest(F.coalesce(expr, F.lit(0.0)), F.lit(0.0)).alias(name) for name, expr in candidates().items()])


def stored_daily(daily: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.replace_table(daily, storage.table_dir(spark, "forecast_history", data_dir))


def item_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily December 2024 forecasts for every store and item active in the last four weeks.

    Each candidate rule (4-week mean, median, weekday median, and their blend)
    is back-tested on the four weeks before the last training day, fitted on
    the four weeks before that; the rule with the smallest total absolute
    error is refitted on the last four weeks of training data and projected over
    December. Only sales up to 30 November are read. Per key, the windows hold
    a fixed number of days, so every group is bounded.
    """
    t = tables(spark, data_dir)
    cutoff = FORECAST_START - _dt.timedelta(days=1)
    recent_first = FORECAST_START - _dt.timedelta(days=HISTORY_DAYS)
    backtest_first = recent_first - _dt.timedelta(days=HISTORY_DAYS)
    # Both windows and the back-test read the same daily totals, computed once.
    daily = stored_daily(sales.daily_item_units(sales.on_days(t.trans_lines, backtest_first, cutoff)), spark, data_dir)
    active = daily.filter(F.col("sale_date") >= F.lit(recent_first)).select(*sales.SALE_KEY).distinct()

    recent = _dense_window(daily, active, recent_first, HISTORY_DAYS)
    older = _dense_window(daily, active, backtest_first, HISTORY_DAYS)
    scored = _predict(_fit(older), recent)
    names = list(candidates())
    errors = scored.agg(*[F.sum(F.abs(F.col(n) - F.col("y"))).alias(n) for n in names]).first()
    rule = min(names, key=lambda n: (errors[n] is None, errors[n] or 0.0))

    december = active.select(*sales.SALE_KEY, F.explode(F.sequence(
        F.lit(FORECAST_START), F.date_add(F.lit(FORECAST_START), FORECAST_DAYS - 1))).alias("sale_date")) \
        .withColumn("y", F.lit(None).cast("double"))
    projected = _predict(_fit(recent), december)
    return projected.select(*sales.SALE_KEY, "sale_date", F.col(rule).alias("forecast_units"))


def chain_heat(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each facing's 2024 units as the share of all the chain's facings that sell at most as much.

    Heat within a display says little about other displays; this one compares them. Each store's facings are
    summed up in a quantile sketch, which is written, so that sketches of single stores can be
    renewed or merged by region. The merged sketch gives the chain's quantiles, a fixed number of values.
    """
    out = out_dir or storage.table_dir(spark, "chain_heat", data_dir)
    shown = facings_with_units(tables(spark, data_dir)).select("store_id", "display_id", "shelf", "slot", "units")
    shown = storage.replace_table(shown, f"{out}/facings")
    sketches = storage.replace_table(
        shown.groupBy("store_id").agg(F.kll_sketch_agg_double(F.col("units").cast("double"), KLL_K).alias("sketch")), f"{out}/sketches")
    steps = F.array(*(F.lit(step / HEAT_STEPS) for step in range(1, HEAT_STEPS + 1)))
    merged = sketches.agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    quantiles = merged.select(F.kll_sketch_get_quantile_double("sketch", steps)).first()[0] or []
    reached = F.filter(F.array(*map(F.lit, quantiles)), lambda quantile: quantile <= F.col("units").cast("double"))
    return shown.withColumn("chain_heat", F.size(reached) / F.lit(float(HEAT_STEPS)))
