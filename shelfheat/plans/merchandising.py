"""Merchandising jobs: what each display, shelf and item sells, for placement and ordering.

All start from attach_sales (every facing with its item's whole store total for
the period). An item's total is counted once per display or shelf however many
facings it has. Groups are displays, shelves or (display, item) pairs, each
bounded by one export file, so windows over them stay small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfheat.functions.periods import in_period, year_bounds
from shelfheat.operators import catalog as cat
from shelfheat.operators import layout as lay
from shelfheat.operators import sales
from shelfheat.plans import reference_views as rv
from shelfheat.plans.common import (
    catalog, facings, facings_with_units, identified_items, item_sales, period_columns, tables,
)

DISPLAY = ["store_id", "display_id"]
ITEM = ["item_pk", "item_cpk"]


def _per_item(fac: DataFrame, by: list[str]) -> DataFrame:
    """One row per group and identified item: its facings and its (store) units."""
    return cat.identified(fac).groupBy(*by, *ITEM).agg(
        F.count(F.lit(1)).alias("facings"), F.max("units").alias("units"))


def summarize(fac: DataFrame, by: list[str]) -> DataFrame:
    """Facings, identified items, unknown and zero facings, and units counted once per item."""
    facing_counts = fac.groupBy(*by).agg(
        F.count(F.lit(1)).alias("facings"),
        F.count(F.when(F.col("match_kind") == "none", 1)).alias("unknown_facings"),
        F.count(F.when(F.col("units") == 0, 1)).alias("zero_facings"),
    )
    items = _per_item(fac, by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("items"), F.sum("units").alias("units"))
    return facing_counts.join(items, by, "left").select(
        *by, "facings",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        "unknown_facings", "zero_facings",
        F.coalesce(F.col("units"), F.lit(0)).cast("decimal(28,3)").alias("units"),
    )


def display_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize(facings_with_units(tables(spark, data_dir)), DISPLAY)


def shelf_units(spark: SparkSession, data_dir: str) -> DataFrame:
    s = summarize(facings_with_units(tables(spark, data_dir)), [*DISPLAY, "shelf"])
    return s.select(*DISPLAY, "shelf", "facings", "items", "units")


def store_display_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displays of each store ranked by units; ties share a rank.

    The window holds one row per display of a store; a store has a physically
    bounded number of displays.
    """
    s = display_sales_summary(spark, data_dir)
    w = Window.partitionBy("store_id").orderBy(F.col("units").desc())
    return s.select(*DISPLAY, "units", F.rank().over(w).cast("int").alias("display_rank"))


def ranked_items(fac: DataFrame, descending: bool) -> DataFrame:
    """Identified items per display with labels of their first facing, ranked by units."""
    first = F.min(F.struct("shelf", "slot", "brand", "name", "size")).alias("_first")
    per_item = cat.identified(fac).groupBy(*DISPLAY, *ITEM).agg(
        F.max("units").alias("units"), F.count(F.lit(1)).alias("facings"), first)
    order = F.col("units").desc() if descending else F.col("units").asc()
    w = Window.partitionBy(*DISPLAY).orderBy(order)
    return per_item.select(
        *DISPLAY, *ITEM,
        F.col("_first.brand").alias("brand"), F.col("_first.name").alias("name"),
        F.col("_first.size").alias("size"), "units", "facings",
        F.rank().over(w).cast("int").alias("item_rank"),
    )


def top_sellers_per_display(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` best sellers of each display (ties included)."""
    return ranked_items(facings_with_units(tables(spark, data_dir)), True).filter(F.col("item_rank") <= top)


def bottom_sellers_per_display(spark: SparkSession, data_dir: str, bottom: int = 3) -> DataFrame:
    """The ``bottom`` worst sellers of each display (ties included)."""
    return ranked_items(facings_with_units(tables(spark, data_dir)), False).filter(F.col("item_rank") <= bottom)


def productivity(fac: DataFrame) -> DataFrame:
    per_item = _per_item(fac, DISPLAY)
    return per_item.select(
        *DISPLAY, *ITEM, "facings", "units",
        (F.col("units").cast("double") / F.col("facings")).alias("units_per_facing"))


def facing_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return productivity(facings_with_units(tables(spark, data_dir)))


def facing_share_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the display's identified facings vs share of its units, per item."""
    p = productivity(facings_with_units(tables(spark, data_dir)))
    w = Window.partitionBy(*DISPLAY)
    total_facings = F.sum("facings").over(w)
    total_units = F.sum("units").over(w)
    facing_share = F.col("facings") / total_facings
    unit_share = F.when(total_units > 0, F.col("units").cast("double") / total_units.cast("double"))
    return p.select(*DISPLAY, *ITEM, facing_share.alias("facing_share"), unit_share.alias("unit_share")) \
        .withColumn("gap", F.col("unit_share") - F.col("facing_share"))


def year_over_year_facings(spark: SparkSession, data_dir: str,
                           years: tuple[int, int] = (2023, 2024)) -> DataFrame:
    """Each facing's units in two calendar years side by side, from one scan of the lines."""
    t = tables(spark, data_dir)
    y0, y1 = years
    (s0, e0), (s1, e1) = year_bounds(y0), year_bounds(y1)
    s0c, e0c = period_columns((s0, e0))
    s1c, e1c = period_columns((s1, e1))
    lines = sales.filter_valid_sales(t.trans_lines).filter(
        (F.col("start_ts") >= s0c) & (F.col("end_ts") <= e1c))
    bucket = (F.when(in_period(F.col("start_ts"), F.col("end_ts"), s0c, e0c), F.lit(y0))
              .when(in_period(F.col("start_ts"), F.col("end_ts"), s1c, e1c), F.lit(y1)))
    narrow = sales.keyed(lines).select("line_id", *sales.SALE_KEY, "quantity", bucket.alias("year")) \
        .filter(F.col("year").isNotNull())
    per_year = sales.distinct_lines(narrow).groupBy(*sales.SALE_KEY).agg(
        F.sum(F.when(F.col("year") == y0, F.col("quantity"))).alias("u0"),
        F.sum(F.when(F.col("year") == y1, F.col("quantity"))).alias("u1"))
    fac = facings(t).join(per_year, sales.SALE_KEY, "left")
    known = F.col("match_kind") != "none"

    def units(c: str):
        return F.when(known, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("decimal(28,3)")

    return fac.select(
        *DISPLAY, "shelf", "slot", *ITEM, "match_kind",
        units("u0").alias(f"units_{y0}"), units("u1").alias(f"units_{y1}"),
    ).withColumn("change", (F.col(f"units_{y1}") - F.col(f"units_{y0}")).cast("decimal(29,3)"))


def placement_swap_candidates(spark: SparkSession, data_dir: str, eye_level_shelf: int = 2) -> DataFrame:
    """Pair each display's best sellers at eye level with its worst sellers elsewhere.

    Best sellers often sell as well on a lower shelf, and a weak item may pick
    up at eye level. Eye level is the display's ``eye_level_shelf``-th shelf that holds
    products, from the top, or its last if it has fewer. Per display, identified items whose first
    facing is there are ranked by units descending, items first placed on
    other shelves by units ascending, and the i-th of each list is paired as long as the
    eye-level item sells more; ``pair_rank`` 1 is the most rewarding swap.
    """
    fac = facings_with_units(tables(spark, data_dir))
    eye = fac.groupBy(*DISPLAY).agg(F.array_sort(F.collect_set("shelf")).alias("_shelves")).select(
        *DISPLAY, F.get("_shelves", F.least(F.lit(eye_level_shelf), F.size("_shelves")) - 1).alias("eye_level_shelf"))
    first = F.min(F.struct("shelf", "slot")).alias("_first")
    per_item = cat.identified(fac).groupBy(*DISPLAY, *ITEM).agg(
        F.max("units").alias("units"), F.count(F.lit(1)).alias("facings"), first,
    ).withColumn("shelf", F.col("_first.shelf")).drop("_first").join(eye, DISPLAY)
    at_eye = F.col("shelf") == F.col("eye_level_shelf")
    w_top = Window.partitionBy(*DISPLAY).orderBy(F.col("units").desc(), *ITEM)
    w_low = Window.partitionBy(*DISPLAY).orderBy(F.col("units").asc(), *ITEM)
    tops = per_item.filter(at_eye).withColumn("pair_rank", F.row_number().over(w_top))
    lows = per_item.filter(~at_eye).withColumn("pair_rank", F.row_number().over(w_low))
    t = tops.select(*DISPLAY, "pair_rank", "eye_level_shelf", F.col("item_pk").alias("top_item_pk"),
                    F.col("item_cpk").alias("top_item_cpk"), F.col("units").alias("top_units"))
    lo = lows.select(*DISPLAY, "pair_rank", F.col("item_pk").alias("low_item_pk"),
                     F.col("item_cpk").alias("low_item_cpk"), F.col("shelf").alias("low_shelf"),
                     F.col("units").alias("low_units"))
    return t.join(lo, [*DISPLAY, "pair_rank"]).filter(F.col("top_units") > F.col("low_units"))


def items_sold_not_displayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with valid period sales in a store that none of its displays shows."""
    t = tables(spark, data_dir)
    shown = cat.identified(facings(t)).select(*sales.SALE_KEY).distinct()
    listed = t.item_master.select(*sales.SALE_KEY).distinct().withColumn("listed", F.lit(True))
    missing = item_sales(t).join(shown, sales.SALE_KEY, "left_anti")
    return missing.join(listed, sales.SALE_KEY, "left").select(
        *sales.SALE_KEY, "units", "lines", F.coalesce("listed", F.lit(False)).alias("listed"))


def displayed_items_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified items on a display whose period total is 0 (or has no valid lines)."""
    t = tables(spark, data_dir)
    totals = item_sales(t)
    fac = sales.attach_sales(facings(t), totals)
    zero = cat.identified(fac).filter(F.col("units") == 0).groupBy(*DISPLAY, *ITEM).agg(
        F.count(F.lit(1)).alias("facings"))
    had = totals.select(*sales.SALE_KEY).withColumn("had_lines", F.lit(True))
    return zero.join(had, sales.SALE_KEY, "left").select(
        *DISPLAY, *ITEM, "facings", F.coalesce("had_lines", F.lit(False)).alias("had_lines"))


def items_on_multiple_displays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified items shown on two or more displays of one store."""
    fac = cat.identified(facings(tables(spark, data_dir)))
    per_display = fac.groupBy("store_id", *ITEM, "display_id").agg(F.count(F.lit(1)).alias("facings"))
    return per_display.groupBy("store_id", *ITEM).agg(
        F.count(F.lit(1)).alias("displays"),
        F.sort_array(F.collect_list("display_id")).alias("display_ids"),
        F.sum("facings").alias("facings"),
    ).filter(F.col("displays") >= 2)


def display_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each store's listed items shown on at least one of its displays."""
    t = tables(spark, data_dir)
    listed = t.item_master.select(*sales.SALE_KEY).distinct()
    shown = cat.identified(facings(t)).select(*sales.SALE_KEY).distinct().withColumn("shown", F.lit(1))
    flagged = listed.join(shown, sales.SALE_KEY, "left")
    return flagged.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("listed_items"),
        F.count("shown").alias("displayed_listed"),
    ).withColumn("coverage", F.col("displayed_listed") / F.col("listed_items"))


def weekly_display_units(spark: SparkSession, data_dir: str, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Weekly (Monday-start) valid units of each display's items, and how many sold.

    ``days`` limits the sale days read, first and last included.
    """
    t = tables(spark, data_dir)
    items = identified_items(facings(t))
    daily = sales.daily_item_units(sales.on_days(t.trans_lines, *days) if days else t.trans_lines)
    joined = daily.join(items, sales.SALE_KEY).withColumn("week_start", F.date_trunc("week", "sale_date").cast("date"))
    return joined.repartition(sales.shuffle_parts(joined), *DISPLAY, "week_start").groupBy(*DISPLAY, "week_start").agg(
        F.sum("units").cast("decimal(28,3)").alias("units"),
        F.countDistinct(*ITEM).alias("items_sold"),
    )


def layout_change_impact(spark: SparkSession, data_dir: str, window_days: int = 28) -> DataFrame:
    """Valid units of each re-laid-out display's items in the weeks before and after the reset.

    For every display exported at least twice, its two latest exports give each
    identified item's facings before (``old_facings``) and after
    (``new_facings``); the reset day is the date of the latest export. The
    item's valid units in its store are totalled over the ``window_days`` days
    before the reset day and the ``window_days`` days after it (the reset day
    itself, half old and half new, is in neither). ``days_before`` and
    ``days_after`` count the days of each window that the store's sales data
    covers, so a reset near the end of the data is not read as a drop.

    Only lines of the items on such displays, in their stores, are read past
    the first semi-join, and they are reduced to daily totals before they meet
    the displays.
    """
    t = tables(spark, data_dir)
    cat_rows = catalog(t)
    per_code = lay.facings_in_last_two_exports(t.scan_files)
    ident = cat.identified(cat.coalesce_identity(cat.lookup_alternate(cat.lookup_primary(per_code, cat_rows),
                                                                      cat_rows)))
    items = (ident.groupBy(*DISPLAY, "reset_at", *ITEM)
             .agg(F.sum("old_facings").alias("old_facings"), F.sum("new_facings").alias("new_facings"))
             .filter((F.col("old_facings") + F.col("new_facings")) > 0)
             .withColumn("reset_date", F.to_date("reset_at")).drop("reset_at"))

    # Only lines within reach of one of the item's resets are kept, before copies are removed.
    resets = items.groupBy(*sales.SALE_KEY).agg(
        F.date_sub(F.min("reset_date"), window_days).alias("_from"), F.date_add(F.max("reset_date"), window_days).alias("_to"))
    near_lines = t.trans_lines.join(resets, sales.SALE_KEY).filter(F.to_date("end_ts").between(F.col("_from"), F.col("_to")))
    daily = sales.daily_item_units(near_lines)
    span = t.trans_lines.groupBy("store_id").agg(
        F.min(F.to_date("end_ts")).alias("first_day"), F.max(F.to_date("end_ts")).alias("last_day"))

    d, w = F.col("reset_date"), F.lit(window_days)
    near = (F.col("sale_date") >= F.date_sub(d, window_days)) & (F.col("sale_date") <= F.date_add(d, window_days)) \
        & (F.col("sale_date") != d)
    joined = items.alias("i").join(
        daily.alias("s"),
        [F.col(f"i.{k}") == F.col(f"s.{k}") for k in sales.SALE_KEY] + [near], "left")
    totals = joined.groupBy(*[F.col(f"i.{k}") for k in [*DISPLAY, *ITEM]], "reset_date",
                            "old_facings", "new_facings").agg(
        F.sum(F.when(F.col("sale_date") < d, F.col("units"))).alias("_before"),
        F.sum(F.when(F.col("sale_date") > d, F.col("units"))).alias("_after"),
    )

    def covered(lo: F.Column, hi: F.Column) -> F.Column:
        days = F.datediff(F.least(hi, F.col("last_day")), F.greatest(lo, F.col("first_day"))) + 1
        return F.greatest(F.lit(0), F.coalesce(days, F.lit(0))).cast("int")

    out = totals.join(span, "store_id", "left")
    return out.select(
        *DISPLAY, "reset_date", *ITEM, "old_facings", "new_facings",
        lay.facing_change(F.col("old_facings"), F.col("new_facings")).alias("change"),
        F.coalesce("_before", F.lit(0)).cast("decimal(28,3)").alias("units_before"),
        F.coalesce("_after", F.lit(0)).cast("decimal(28,3)").alias("units_after"),
        covered(F.date_sub(d, window_days), F.date_sub(d, 1)).alias("days_before"),
        covered(F.date_add(d, 1), F.date_add(d, window_days)).alias("days_after"),
    ).withColumn("window_days", w.cast("int"))


def facing_elasticity(spark: SparkSession, data_dir: str, min_stores: int = 2) -> DataFrame:
    """Per item, how its 2024 units vary with the facings stores give it.

    For every store that displays an identified item, the item's facings are
    counted over all the store's current displays and paired with its valid
    units in that store. Per item, a least-squares line of units on facings
    across those stores gives ``units_per_extra_facing`` (the slope),
    ``base_units`` (the intercept) and ``fit_r2``; these are NULL when every
    store gives the item the same number of facings. ``units_per_facing`` is
    total units over total facings. Items shown in fewer than ``min_stores``
    stores are left out. The regression sums merge map-side, so an item shown
    in every store still reaches one task as one partial row per task.
    """
    fac = facings_with_units(tables(spark, data_dir))
    per_store = cat.identified(fac).groupBy("store_id", *ITEM).agg(
        F.count(F.lit(1)).alias("facings"), F.max("units").alias("units"))
    x, y = F.col("facings").cast("double"), F.col("units").cast("double")
    per_item = per_store.groupBy(*ITEM).agg(
        F.count(F.lit(1)).alias("stores"),
        F.min("facings").alias("min_facings"),
        F.max("facings").alias("max_facings"),
        F.sum("facings").alias("_facings"),
        F.sum("units").alias("_units"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.regr_r2(y, x).alias("_r2"),
    ).filter(F.col("stores") >= min_stores)
    varies = F.col("min_facings") < F.col("max_facings")
    return per_item.select(
        *ITEM, "stores", "min_facings", "max_facings",
        F.col("_units").cast("decimal(28,3)").alias("units"),
        F.round(F.col("_units").cast("double") / F.col("_facings"), 6).alias("units_per_facing"),
        F.when(varies, F.round("_slope", 6)).alias("units_per_extra_facing"),
        F.when(varies, F.round("_intercept", 6)).alias("base_units"),
        F.when(varies, F.round("_r2", 6)).alias("fit_r2"),
    )


def shelf_height_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where on the shelf a store's 2024 units come from, by shelf number.

    Within each display an identified item's store total is split across the
    shelves it stands on in proportion to its facings there, so an item with
    two facings on shelf 2 and one on shelf 4 gives two thirds of its units to
    shelf 2. Per store and shelf number: facings (identified and unknown),
    items (display and item pairs on the shelf), attributed units, units per identified facing, and the shelf's share
    of the store's attributed units (the shares of a store sum to 1). Shelf 1 is
    the first shelf of an export. The share is a window over one store's shelf
    numbers, a handful of rows.
    """
    fac = facings_with_units(tables(spark, data_dir))
    known = cat.identified(fac)
    per_shelf_item = known.groupBy(*DISPLAY, "shelf", *ITEM).agg(
        F.count(F.lit(1)).alias("f"), F.max("units").alias("units"))
    w_item = Window.partitionBy(*DISPLAY, *ITEM)
    attributed = per_shelf_item.withColumn(
        "_units", F.col("units").cast("double") * F.col("f") / F.sum("f").over(w_item))
    shelves = attributed.groupBy("store_id", "shelf").agg(
        F.sum("f").alias("facings"), F.count(F.lit(1)).alias("items"), F.sum("_units").alias("_units"))
    unknown = fac.filter(F.col("match_kind") == "none").groupBy("store_id", "shelf").agg(
        F.count(F.lit(1)).alias("unknown_facings"))
    out = shelves.join(unknown, ["store_id", "shelf"], "full")
    store_units = F.sum("_units").over(Window.partitionBy("store_id"))
    return out.select(
        "store_id", "shelf",
        F.coalesce("facings", F.lit(0)).cast("bigint").alias("facings"),
        F.coalesce("unknown_facings", F.lit(0)).cast("bigint").alias("unknown_facings"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.round(F.coalesce("_units", F.lit(0.0)), 6).alias("units"),
        F.when(F.col("facings") > 0, F.round(F.col("_units") / F.col("facings"), 6)).alias("units_per_facing"),
        F.when(store_units != 0, F.round(F.coalesce("_units", F.lit(0.0)) / store_units, 6)).alias("unit_share"),
    )


TREND_FIRST_WEEK = "2024-07-01"
TREND_WEEKS = 26


def display_sales_trend(spark: SparkSession, data_dir: str, first_week: str = TREND_FIRST_WEEK,
                        weeks: int = TREND_WEEKS, threshold: float = 0.01) -> DataFrame:
    """Whether each display's items are selling more or less, week over week.

    Weekly units come from weekly_display_units over ``weeks`` Monday-start
    weeks from ``first_week`` (by default the 26 weeks from 1 July to
    23 December 2024), with 0 for a week without sales. Per display: the mean
    weekly units, the least-squares slope of units on the week number, the
    slope relative to the mean, the fit's r2, and ``trend``: 'falling' or
    'rising' when the relative slope is at least ``threshold`` (1% of the mean
    per week) down or up, 'flat' otherwise, 'no sales' without any units. Each
    display's group is exactly ``weeks`` rows.
    """
    t = tables(spark, data_dir)
    start = dt.date.fromisoformat(first_week)
    weekly = weekly_display_units(spark, data_dir, (start, start + dt.timedelta(days=7 * weeks - 1)))
    displays = identified_items(facings(t)).select(*DISPLAY).distinct()
    first = F.to_date(F.lit(first_week))
    grid = displays.select(*DISPLAY, F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week_no")) \
        .withColumn("week_start", F.date_add(first, F.col("week_no") * 7))
    dense = grid.join(weekly.select(*DISPLAY, "week_start", "units"), [*DISPLAY, "week_start"], "left") \
        .select(*DISPLAY, "week_no", F.coalesce(F.col("units").cast("double"), F.lit(0.0)).alias("y"))
    fit = dense.groupBy(*DISPLAY).agg(
        F.avg("y").alias("_mean"),
        F.regr_slope("y", F.col("week_no").cast("double")).alias("_slope"),
        F.regr_r2("y", F.col("week_no").cast("double")).alias("_r2"))
    relative = F.when(F.col("_mean") != 0, F.col("_slope") / F.col("_mean"))
    trend = (F.when(F.col("_mean") == 0, "no sales")
             .when(relative <= -threshold, "falling").when(relative >= threshold, "rising").otherwise("flat"))
    return fit.select(
        *DISPLAY, F.lit(weeks).alias("weeks"), F.round("_mean", 6).alias("mean_weekly_units"),
        F.round("_slope", 6).alias("slope_per_week"), F.round(relative, 6).alias("relative_slope"),
        F.round("_r2", 6).alias("fit_r2"), trend.alias("trend"))


# Reference SQL of the jobs above (DuckDB), used by the tests.

def _summary_sql(by: str) -> str:
    return rv.with_(*rv.UNIT_STEPS) + f"""
, fc AS (
  SELECT {by}, count(*) AS facings, count(*) FILTER (WHERE match_kind = 'none') AS unknown_facings,
         count(*) FILTER (WHERE units = 0) AS zero_facings
  FROM with_units GROUP BY {by}
), pi AS (
  SELECT {by}, item_pk, item_cpk, max(units) AS units FROM with_units
  WHERE match_kind <> 'none' GROUP BY {by}, item_pk, item_cpk
), ic AS (
  SELECT {by}, count(*) AS items, sum(units) AS units FROM pi GROUP BY {by}
)
SELECT fc.*, COALESCE(ic.items, 0) AS items, CAST(COALESCE(ic.units, 0) AS DECIMAL(28,3)) AS units
FROM fc LEFT JOIN ic USING ({by})
"""


DISPLAY_SALES_SUMMARY_SQL = f"""
SELECT store_id, display_id, facings, items, unknown_facings, zero_facings, units
FROM ({_summary_sql('store_id, display_id')})
"""

SHELF_UNITS_SQL = f"""
SELECT store_id, display_id, shelf, facings, items, units
FROM ({_summary_sql('store_id, display_id, shelf')})
"""

STORE_DISPLAY_RANK_SQL = f"""
SELECT store_id, display_id, units,
       CAST(rank() OVER (PARTITION BY store_id ORDER BY units DESC) AS INTEGER) AS display_rank
FROM ({DISPLAY_SALES_SUMMARY_SQL})
"""


def _sellers_sql(direction: str) -> str:
    return rv.with_(*rv.UNIT_STEPS) + f"""
, firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, display_id, item_pk, item_cpk
                                 ORDER BY shelf, slot) AS rn
    FROM with_units WHERE match_kind <> 'none') WHERE rn = 1
), per_item AS (
  SELECT f.store_id, f.display_id, f.item_pk, f.item_cpk, f.brand, f.name, f.size, f.units,
         (SELECT count(*) FROM with_units w WHERE w.store_id = f.store_id
            AND w.display_id = f.display_id AND w.item_pk = f.item_pk AND w.item_cpk = f.item_cpk
            AND w.match_kind <> 'none') AS facings
  FROM firsts f
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY store_id, display_id ORDER BY units {direction}) AS INTEGER)
            AS item_rank
  FROM per_item) WHERE item_rank <= 3
"""


TOP_SELLERS_PER_DISPLAY_SQL = _sellers_sql("DESC")
BOTTOM_SELLERS_PER_DISPLAY_SQL = _sellers_sql("ASC")

FACING_PRODUCTIVITY_SQL = rv.with_(*rv.UNIT_STEPS, rv.PER_ITEM) + """
SELECT store_id, display_id, item_pk, item_cpk, facings, units,
       CAST(units AS DOUBLE) / facings AS units_per_facing
FROM per_item
"""

FACING_SHARE_GAP_SQL = rv.with_(*rv.UNIT_STEPS, rv.PER_ITEM) + """
, shares AS (
  SELECT store_id, display_id, item_pk, item_cpk,
         CAST(facings AS DOUBLE) / sum(facings) OVER d AS facing_share,
         CASE WHEN sum(units) OVER d > 0
              THEN CAST(units AS DOUBLE) / CAST(sum(units) OVER d AS DOUBLE) END AS unit_share
  FROM per_item WINDOW d AS (PARTITION BY store_id, display_id)
)
SELECT *, unit_share - facing_share AS gap FROM shares
"""

YEAR_OVER_YEAR_FACINGS_SQL = rv.with_(
    *rv.FACING_STEPS, rv.LINES,
    rv.item_sales("sales_a", *year_bounds(2023)), rv.item_sales("sales_b", *year_bounds(2024)),
) + """
SELECT f.store_id, f.display_id, f.shelf, f.slot, f.item_pk, f.item_cpk, f.match_kind,
       CAST(CASE WHEN f.match_kind = 'none' THEN 0 ELSE COALESCE(a.units, 0) END AS DECIMAL(28,3)) AS units_2023,
       CAST(CASE WHEN f.match_kind = 'none' THEN 0 ELSE COALESCE(b.units, 0) END AS DECIMAL(28,3)) AS units_2024,
       CAST(CASE WHEN f.match_kind = 'none' THEN 0 ELSE COALESCE(b.units, 0) END
            - CASE WHEN f.match_kind = 'none' THEN 0 ELSE COALESCE(a.units, 0) END AS DECIMAL(29,3)) AS change
FROM facings f
LEFT JOIN sales_a a ON a.store_id = f.store_id AND a.item_pk = f.item_pk AND a.item_cpk = f.item_cpk
LEFT JOIN sales_b b ON b.store_id = f.store_id AND b.item_pk = f.item_pk AND b.item_cpk = f.item_cpk
"""

ITEMS_SOLD_NOT_DISPLAYED_SQL = rv.with_(*rv.FACING_STEPS, rv.LINES, rv.ITEM_SALES) + """
SELECT s.store_id, s.item_pk, s.item_cpk, s.units, s.lines,
       EXISTS (SELECT 1 FROM item_master m WHERE m.store_id = s.store_id AND m.item_pk = s.item_pk
               AND m.item_cpk = s.item_cpk) AS listed
FROM item_sales s
WHERE NOT EXISTS (SELECT 1 FROM facings f WHERE f.match_kind <> 'none' AND f.store_id = s.store_id
                  AND f.item_pk = s.item_pk AND f.item_cpk = s.item_cpk)
"""

DISPLAYED_ITEMS_WITHOUT_SALES_SQL = rv.with_(*rv.UNIT_STEPS) + """
SELECT w.store_id, w.display_id, w.item_pk, w.item_cpk, count(*) AS facings,
       bool_or(s.store_id IS NOT NULL) AS had_lines
FROM with_units w LEFT JOIN item_sales s
  ON s.store_id = w.store_id AND s.item_pk = w.item_pk AND s.item_cpk = w.item_cpk
WHERE w.match_kind <> 'none' AND w.units = 0
GROUP BY w.store_id, w.display_id, w.item_pk, w.item_cpk
"""

ITEMS_ON_MULTIPLE_DISPLAYS_SQL = rv.with_(*rv.FACING_STEPS) + """
SELECT store_id, item_pk, item_cpk, count(DISTINCT display_id) AS displays,
       list(DISTINCT display_id ORDER BY display_id) AS display_ids, count(*) AS facings
FROM facings WHERE match_kind <> 'none'
GROUP BY store_id, item_pk, item_cpk
HAVING count(DISTINCT display_id) >= 2
"""

DISPLAY_CATALOG_COVERAGE_SQL = rv.with_(*rv.FACING_STEPS) + """
, listed AS (SELECT DISTINCT store_id, item_pk, item_cpk FROM item_master),
shown AS (SELECT DISTINCT store_id, item_pk, item_cpk FROM facings WHERE match_kind <> 'none')
SELECT l.store_id, count(*) AS listed_items, count(s.store_id) AS displayed_listed,
       CAST(count(s.store_id) AS DOUBLE) / count(*) AS coverage
FROM listed l LEFT JOIN shown s USING (store_id, item_pk, item_cpk)
GROUP BY l.store_id
"""

WEEKLY_DISPLAY_UNITS_SQL = rv.with_(*rv.FACING_STEPS, rv.LINES) + f"""
, daily AS (
  SELECT store_id, item_pk, item_cpk, CAST(end_ts AS DATE) AS sale_date, sum(quantity) AS units
  FROM lines WHERE {rv.VALID_CONDITION} AND {rv.KEYED_CONDITION} GROUP BY ALL
), items AS (
  SELECT DISTINCT store_id, display_id, item_pk, item_cpk FROM facings WHERE match_kind <> 'none'
)
SELECT i.store_id, i.display_id, CAST(date_trunc('week', d.sale_date) AS DATE) AS week_start,
       CAST(sum(d.units) AS DECIMAL(28,3)) AS units,
       count(DISTINCT d.item_pk::VARCHAR || ':' || d.item_cpk::VARCHAR) AS items_sold
FROM items i JOIN daily d USING (store_id, item_pk, item_cpk)
GROUP BY ALL
"""

LAYOUT_CHANGE_IMPACT_SQL = rv.with_(rv.EXPORTS, rv.EXPORT_LINES, rv.PARSED, rv.CATALOG, rv.BY_PRIMARY,
                                    rv.BY_ALT, rv.LINES) + f"""
, ranked AS (
  SELECT scan_id, store_id, display_id,
         row_number() OVER (PARTITION BY store_id, display_id ORDER BY exported_at DESC, scan_id DESC) AS rk,
         count(*) OVER (PARTITION BY store_id, display_id) AS n,
         max(exported_at) OVER (PARTITION BY store_id, display_id) AS reset_at
  FROM exports
), per_code AS (
  SELECT r.store_id, r.display_id, r.reset_at, p.scan_code,
         sum(CASE WHEN r.rk = 2 THEN p.facings ELSE 0 END) AS old_facings,
         sum(CASE WHEN r.rk = 1 THEN p.facings ELSE 0 END) AS new_facings
  FROM ranked r JOIN parsed p ON p.scan_id = r.scan_id
  WHERE r.rk <= 2 AND r.n >= 2 AND p.scan_code IS NOT NULL
    AND NOT (p.scan_code BETWEEN 77985 AND 77999) AND p.facings IS NOT NULL AND p.facings >= 0
  GROUP BY ALL
), items AS (
  SELECT c.store_id, c.display_id, CAST(c.reset_at AS DATE) AS reset_date,
         COALESCE(p.item_pk, a.item_pk) AS item_pk, COALESCE(p.item_cpk, a.item_cpk) AS item_cpk,
         sum(c.old_facings) AS old_facings, sum(c.new_facings) AS new_facings
  FROM per_code c LEFT JOIN by_primary p ON c.scan_code = p.code LEFT JOIN by_alt a ON c.scan_code = a.code
  WHERE p.item_pk IS NOT NULL OR a.item_pk IS NOT NULL
  GROUP BY ALL
  HAVING sum(c.old_facings) + sum(c.new_facings) > 0
), daily AS (
  SELECT store_id, item_pk, item_cpk, CAST(end_ts AS DATE) AS sale_date, sum(quantity) AS units
  FROM lines WHERE {rv.VALID_CONDITION} AND {rv.KEYED_CONDITION}
  GROUP BY ALL
), span AS (
  SELECT store_id, min(CAST(end_ts AS DATE)) AS first_day, max(CAST(end_ts AS DATE)) AS last_day
  FROM trans_lines GROUP BY store_id
), totals AS (
  SELECT i.store_id, i.display_id, i.reset_date, i.item_pk, i.item_cpk, i.old_facings, i.new_facings,
         sum(d.units) FILTER (WHERE d.sale_date < i.reset_date) AS before_units,
         sum(d.units) FILTER (WHERE d.sale_date > i.reset_date) AS after_units
  FROM items i LEFT JOIN daily d
    ON d.store_id = i.store_id AND d.item_pk = i.item_pk AND d.item_cpk = i.item_cpk
   AND d.sale_date BETWEEN i.reset_date - INTERVAL 28 DAY AND i.reset_date + INTERVAL 28 DAY
   AND d.sale_date <> i.reset_date
  GROUP BY ALL
)
SELECT t.store_id, t.display_id, t.reset_date, t.item_pk, t.item_cpk,
       CAST(t.old_facings AS BIGINT) AS old_facings, CAST(t.new_facings AS BIGINT) AS new_facings,
       CASE WHEN t.old_facings = t.new_facings THEN 'same' WHEN t.old_facings = 0 THEN 'added'
            WHEN t.new_facings = 0 THEN 'removed' ELSE 'changed' END AS change,
       CAST(COALESCE(t.before_units, 0) AS DECIMAL(28,3)) AS units_before,
       CAST(COALESCE(t.after_units, 0) AS DECIMAL(28,3)) AS units_after,
       CAST(greatest(0, COALESCE(date_diff('day', greatest(CAST(t.reset_date - INTERVAL 28 DAY AS DATE), s.first_day),
                                           least(CAST(t.reset_date - INTERVAL 1 DAY AS DATE), s.last_day)) + 1, 0))
            AS INTEGER) AS days_before,
       CAST(greatest(0, COALESCE(date_diff('day', greatest(CAST(t.reset_date + INTERVAL 1 DAY AS DATE), s.first_day),
                                           least(CAST(t.reset_date + INTERVAL 28 DAY AS DATE), s.last_day)) + 1, 0))
            AS INTEGER) AS days_after,
       28 AS window_days
FROM totals t LEFT JOIN span s ON s.store_id = t.store_id
"""

FACING_ELASTICITY_SQL = rv.with_(*rv.UNIT_STEPS) + """
, per_store AS (
  SELECT store_id, item_pk, item_cpk, count(*) AS facings, max(units) AS units
  FROM with_units WHERE match_kind <> 'none' GROUP BY ALL
), per_item AS (
  SELECT item_pk, item_cpk, count(*) AS stores, min(facings) AS min_facings, max(facings) AS max_facings,
         sum(facings) AS f, sum(units) AS u,
         regr_slope(CAST(units AS DOUBLE), CAST(facings AS DOUBLE)) AS slope,
         regr_intercept(CAST(units AS DOUBLE), CAST(facings AS DOUBLE)) AS intercept,
         regr_r2(CAST(units AS DOUBLE), CAST(facings AS DOUBLE)) AS r2
  FROM per_store GROUP BY ALL HAVING count(*) >= 2
)
SELECT item_pk, item_cpk, stores, min_facings, max_facings, CAST(u AS DECIMAL(28,3)) AS units,
       round(CAST(u AS DOUBLE) / f, 6) AS units_per_facing,
       CASE WHEN min_facings < max_facings THEN round(slope, 6) END AS units_per_extra_facing,
       CASE WHEN min_facings < max_facings THEN round(intercept, 6) END AS base_units,
       CASE WHEN min_facings < max_facings THEN round(r2, 6) END AS fit_r2
FROM per_item
"""

SHELF_HEIGHT_UNITS_SQL = rv.with_(*rv.UNIT_STEPS) + """
, per_shelf_item AS (
  SELECT store_id, display_id, shelf, item_pk, item_cpk, count(*) AS f, max(units) AS units
  FROM with_units WHERE match_kind <> 'none' GROUP BY ALL
), attributed AS (
  SELECT *, CAST(units AS DOUBLE) * f / sum(f) OVER (PARTITION BY store_id, display_id, item_pk, item_cpk) AS a
  FROM per_shelf_item
), shelves AS (
  SELECT store_id, shelf, sum(f) AS facings, count(*) AS items, sum(a) AS u FROM attributed GROUP BY ALL
), unknown AS (
  SELECT store_id, shelf, count(*) AS unknown_facings FROM with_units WHERE match_kind = 'none' GROUP BY ALL
), joined AS (
  SELECT COALESCE(s.store_id, k.store_id) AS store_id, COALESCE(s.shelf, k.shelf) AS shelf,
         s.facings, k.unknown_facings, s.items, s.u
  FROM shelves s FULL JOIN unknown k ON k.store_id = s.store_id AND k.shelf = s.shelf
)
SELECT store_id, shelf, CAST(COALESCE(facings, 0) AS BIGINT) AS facings,
       CAST(COALESCE(unknown_facings, 0) AS BIGINT) AS unknown_facings,
       CAST(COALESCE(items, 0) AS BIGINT) AS items, round(COALESCE(u, 0.0), 6) AS units,
       CASE WHEN facings > 0 THEN round(u / facings, 6) END AS units_per_facing,
       CASE WHEN sum(u) OVER (PARTITION BY store_id) <> 0
            THEN round(COALESCE(u, 0.0) / sum(u) OVER (PARTITION BY store_id), 6) END AS unit_share
FROM joined
"""

DISPLAY_SALES_TREND_SQL = (
    "WITH weekly AS (" + WEEKLY_DISPLAY_UNITS_SQL + "), " + rv.with_(*rv.FACING_STEPS).removeprefix("WITH ") + """
, displays AS (SELECT DISTINCT store_id, display_id FROM facings WHERE match_kind <> 'none')
, grid AS (
  SELECT d.store_id, d.display_id, w.week_no,
         CAST(DATE '2024-07-01' + w.week_no * INTERVAL 7 DAY AS DATE) AS week_start
  FROM displays d, (SELECT unnest(range(26)) AS week_no) w
), dense AS (
  SELECT g.store_id, g.display_id, g.week_no, COALESCE(CAST(k.units AS DOUBLE), 0.0) AS y
  FROM grid g LEFT JOIN weekly k
    ON k.store_id = g.store_id AND k.display_id = g.display_id AND k.week_start = g.week_start
), fit AS (
  SELECT store_id, display_id, avg(y) AS m, regr_slope(y, CAST(week_no AS DOUBLE)) AS s,
         regr_r2(y, CAST(week_no AS DOUBLE)) AS r2
  FROM dense GROUP BY ALL
)
SELECT store_id, display_id, 26 AS weeks, round(m, 6) AS mean_weekly_units, round(s, 6) AS slope_per_week,
       round(CASE WHEN m <> 0 THEN s / m END, 6) AS relative_slope, round(r2, 6) AS fit_r2,
       CASE WHEN m = 0 THEN 'no sales' WHEN s / m <= -0.01 THEN 'falling' WHEN s / m >= 0.01 THEN 'rising'
            ELSE 'flat' END AS trend
FROM fit
""")
