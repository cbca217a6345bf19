"""Planning jobs: what to order, what else to show, and how a shelf's sellers moved between periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfheat.operators import breaks
from shelfheat.operators import catalog as cat
from shelfheat.operators import periods as per
from shelfheat.operators import sales
from shelfheat.plans import reference_views as rv
from shelfheat.plans.common import facings, item_sales, tables
from shelfheat.plans.heatmap import REQUEST_HEATMAPS_SQL, request_cells
from shelfheat.plans.merchandising import DISPLAY, ITEM, productivity
from shelfheat.sources import storage

COVER_FIRST_DAY, COVER_LAST_DAY = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
COVER_WINDOW_DAYS = 7
BREAKS_FIRST_WEEK, BREAKS_WEEKS = dt.date(2023, 1, 2), 104
UNITS = "decimal(28,3)"


def _window_demands(units_by_day: Column, days: int, window: int) -> Column:
    """Demand of every window of consecutive days, smallest first; days without an entry count 0."""
    daily = F.transform(F.sequence(F.lit(0), F.lit(days - 1)),
                        lambda day: F.coalesce(F.try_element_at(units_by_day, day), F.lit(0)).cast(UNITS))
    firsts = F.sequence(F.lit(1), F.lit(days - window + 1))

    def demands(held: Column) -> Column:
        return F.array_sort(F.transform(firsts, lambda first: F.aggregate(
            F.slice(held, first, window), F.lit(0).cast(UNITS), lambda total, units: (total + units).cast(UNITS))))

    # Handed over as the single element of an array, the days are put in order once and not for every window.
    return F.transform(F.array(daily), demands)[0]


def stock_cover(spark: SparkSession, data_dir: str, first_day: dt.date = COVER_FIRST_DAY,
                last_day: dt.date = COVER_LAST_DAY, window: int = COVER_WINDOW_DAYS) -> DataFrame:
    """Units of each displayed item that last half of all weeks, and 95% of them.

    A week is any 7 consecutive days of 2024. An item's days are gathered into one
    map of at most 366 entries, so nothing larger than a year meets in one row.
    """
    t = tables(spark, data_dir)
    shown = cat.identified(facings(t)).groupBy(*sales.SALE_KEY).agg(F.count(F.lit(1)).alias("facings"))
    lines = sales.on_days(t.trans_lines, first_day, last_day).join(shown, sales.SALE_KEY, "left_semi")
    by_day = sales.daily_item_units(lines).filter("units IS NOT NULL").groupBy(*sales.SALE_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct(F.datediff("sale_date", F.lit(first_day)), "units"))).alias("_days"))
    days = (last_day - first_day).days + 1
    windows = days - window + 1
    demands = shown.join(by_day, sales.SALE_KEY, "left").withColumn(
        "_demands", F.when(F.col("_days").isNotNull(), _window_demands(F.col("_days"), days, window)))

    def lasting(percent: int) -> Column:
        smallest_enough = -(-windows * percent // 100)
        return F.coalesce(F.get("_demands", F.lit(smallest_enough - 1)), F.lit(0)).cast(UNITS)

    return demands.select(
        *sales.SALE_KEY, lasting(50).alias("typical_units"), lasting(95).alias("cover_units"), "facings",
    ).withColumn("units_per_facing", F.col("cover_units").cast("double") / F.col("facings"))


def sales_level_breaks(spark: SparkSession, data_dir: str, first_week: dt.date = BREAKS_FIRST_WEEK,
                       weeks: int = BREAKS_WEEKS) -> DataFrame:
    """Weeks of 2023 and 2024 in which an item's sales in a store settled at a new level.

    A lasting change calls for other orders or facings; a single good week doesn't.
    """
    return breaks.sales_level_breaks(tables(spark, data_dir).trans_lines, first_week, weeks)


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that a display shows in other stores while this store shows them nowhere.

    Displays of one name are compared across stores. The other stores are summed up per
    name and item before they meet this store's displays, so displays are never paired.
    """
    t = tables(spark, data_dir)
    totals, fac = item_sales(t), facings(t)
    with_units = sales.attach_sales(fac, totals)
    display_units = F.sum("units").over(Window.partitionBy(*DISPLAY))
    shares = productivity(with_units).withColumn(
        "unit_share", F.when(display_units > 0, F.col("units").cast("double") / display_units.cast("double")))
    elsewhere = shares.groupBy("display_id", *ITEM).agg(
        F.count(F.lit(1)).alias("other_displays"), F.avg("unit_share").alias("mean_unit_share"))
    shown = cat.identified(fac).select(*sales.SALE_KEY).distinct()
    listed = t.item_master.select(*sales.SALE_KEY).distinct().withColumn("listed", F.lit(True))
    here = totals.select(*sales.SALE_KEY, F.col("units").alias("_here"))
    # An item missing from the whole store is missing from this display, so all its displays are others.
    missing = fac.select(*DISPLAY).distinct().join(elsewhere, "display_id").join(shown, sales.SALE_KEY, "left_anti")
    return missing.join(listed, sales.SALE_KEY, "left").join(here, sales.SALE_KEY, "left").select(
        *DISPLAY, *ITEM, "other_displays", "mean_unit_share", F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("_here", F.lit(0)).cast(UNITS).alias("units_here"))


def judged_comparisons(comparisons: DataFrame, resolved: DataFrame) -> DataFrame:
    """Comparisons with the reason why they can't be made, NULL for usable ones."""
    out = comparisons.select("comparison_id", "first_request_id", "second_request_id")
    for side in ("first", "second"):
        request = resolved.select(F.col("request_id").alias(f"{side}_request_id"), F.col("store_id").alias(f"_{side}_store"),
                                  F.col("valid").alias(f"_{side}_valid"))
        out = out.join(request, f"{side}_request_id", "left")
    reason = (F.when(F.col("_first_store").isNull(), "unknown first request")
              .when(F.col("_second_store").isNull(), "unknown second request")
              .when(~F.col("_first_valid"), "invalid first request")
              .when(~F.col("_second_valid"), "invalid second request")
              .when(F.col("_first_store") != F.col("_second_store"), "requests of different stores"))
    return out.select("comparison_id", "first_request_id", "second_request_id", reason.alias("reason"))


def request_heatmap_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far each cell's heat moved between the periods of two report requests of one store.

    Only requests that some usable comparison names get cells. Comparisons that can't be made
    are written with their reason.
    """
    t = tables(spark, data_dir)
    out = out_dir or storage.table_dir(spark, "request_heatmap_changes", data_dir)
    judged = judged_comparisons(t.heatmap_comparisons, per.resolve_periods(t.period_requests))
    storage.write_snapshot(judged.filter("reason IS NOT NULL"), f"{out}/unusable_comparisons")
    sides = judged.filter("reason IS NULL").select("comparison_id", F.explode(F.array(
        F.struct(F.col("first_request_id").alias("request_id"), F.lit(True).alias("is_first")),
        F.struct(F.col("second_request_id").alias("request_id"), F.lit(False).alias("is_first")),
    )).alias("side")).select("comparison_id", "side.*")
    cells = request_cells(t, sides.select("request_id").distinct()).filter("NOT is_filler")

    def of(first: bool, column: str) -> Column:
        return F.max(F.when(F.col("is_first") == first, F.col(column)))

    # A display's cells of one comparison meet in one part, in which they are paired and ranked.
    compared = sides.join(cells, "request_id").repartition(sales.shuffle_parts(cells), "comparison_id", *DISPLAY)
    pairs = compared.groupBy("comparison_id", *DISPLAY, "shelf", "slot", *ITEM).agg(
        of(True, "units").alias("first_units"), of(False, "units").alias("second_units"),
        of(True, "heat").alias("first_heat"), of(False, "heat").alias("second_heat"))
    largest_first = Window.partitionBy("comparison_id", *DISPLAY).orderBy(F.abs("move").desc())
    return pairs.withColumn("move", F.round(F.col("second_heat") - F.col("first_heat"), 12)).withColumn(
        "move_rank", F.rank().over(largest_first).cast("int"))


# Reference SQL of the jobs above (DuckDB), used by the tests.

STOCK_COVER_SQL = rv.with_(*rv.FACING_STEPS, rv.LINES) + f"""
, daily AS (
  SELECT store_id, item_pk, item_cpk, CAST(end_ts AS DATE) AS sale_date, sum(quantity) AS units
  FROM lines WHERE {rv.VALID_CONDITION} AND {rv.KEYED_CONDITION} GROUP BY ALL
), items AS (
  SELECT store_id, item_pk, item_cpk, count(*) AS facings FROM facings WHERE match_kind <> 'none' GROUP BY ALL
), starts AS (
  SELECT CAST(DATE '2024-01-01' + k * INTERVAL 1 DAY AS DATE) AS first_day FROM (SELECT unnest(range(360)) AS k)
), sold AS (
  SELECT d.store_id, d.item_pk, d.item_cpk, s.first_day, sum(d.units) AS demand
  FROM daily d JOIN starts s ON d.sale_date BETWEEN s.first_day AND s.first_day + INTERVAL 6 DAY GROUP BY ALL
), demands AS (
  SELECT i.store_id, i.item_pk, i.item_cpk, i.facings, list_sort(list(COALESCE(d.demand, 0))) AS v
  FROM items i CROSS JOIN starts s LEFT JOIN sold d ON d.store_id = i.store_id AND d.item_pk = i.item_pk
    AND d.item_cpk = i.item_cpk AND d.first_day = s.first_day
  GROUP BY ALL
)
SELECT store_id, item_pk, item_cpk, CAST(v[180] AS DECIMAL(28,3)) AS typical_units,
       CAST(v[342] AS DECIMAL(28,3)) AS cover_units, facings, CAST(v[342] AS DOUBLE) / facings AS units_per_facing
FROM demands
"""

ASSORTMENT_GAPS_SQL = rv.with_(*rv.UNIT_STEPS, rv.PER_ITEM) + """
, shares AS (
  SELECT *, CASE WHEN sum(units) OVER d > 0
                 THEN CAST(units AS DOUBLE) / CAST(sum(units) OVER d AS DOUBLE) END AS unit_share
  FROM per_item WINDOW d AS (PARTITION BY store_id, display_id)
), gaps AS (
  SELECT d.store_id, d.display_id, s.item_pk, s.item_cpk, count(*) AS other_displays, avg(s.unit_share) AS mean_unit_share
  FROM (SELECT DISTINCT store_id, display_id FROM facings) d
  JOIN shares s ON s.display_id = d.display_id AND s.store_id <> d.store_id
  GROUP BY ALL
)
SELECT g.*, EXISTS (SELECT 1 FROM item_master m WHERE m.store_id = g.store_id AND m.item_pk = g.item_pk
                    AND m.item_cpk = g.item_cpk) AS listed,
       CAST(COALESCE(i.units, 0) AS DECIMAL(28,3)) AS units_here
FROM gaps g LEFT JOIN item_sales i
  ON i.store_id = g.store_id AND i.item_pk = g.item_pk AND i.item_cpk = g.item_cpk
WHERE NOT EXISTS (SELECT 1 FROM facings f WHERE f.match_kind <> 'none' AND f.store_id = g.store_id
                  AND f.item_pk = g.item_pk AND f.item_cpk = g.item_cpk)
"""

REQUEST_HEATMAP_CHANGES_SQL = f"""
WITH cells AS ({REQUEST_HEATMAPS_SQL}), moves AS (
  SELECT c.comparison_id, a.store_id, a.display_id, a.shelf, a.slot, a.item_pk, a.item_cpk,
         a.units AS first_units, b.units AS second_units, a.heat AS first_heat, b.heat AS second_heat,
         round(b.heat - a.heat, 12) AS move
  FROM heatmap_comparisons c
  JOIN cells a ON a.request_id = c.first_request_id AND NOT a.is_filler
  JOIN cells b ON b.request_id = c.second_request_id AND NOT b.is_filler AND b.store_id = a.store_id
    AND b.display_id = a.display_id AND b.shelf = a.shelf AND b.slot = a.slot
)
SELECT *, CAST(rank() OVER (PARTITION BY comparison_id, store_id, display_id ORDER BY abs(move) DESC) AS INTEGER) AS move_rank
FROM moves
"""
