"""Placement jobs: how much room an item deserves, and which items belong near each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfheat.operators import arrangement
from shelfheat.operators import catalog as cat
from shelfheat.operators import layout as lay
from shelfheat.operators import sales
from shelfheat.plans import reference_views as rv
from shelfheat.plans.common import REPORT_PERIOD, catalog, facings, facings_with_units, identified_items, period_columns, tables
from shelfheat.plans.merchandising import DISPLAY, ITEM, productivity

UNITS = "decimal(28,3)"
RESET_DAYS = 28


def share_out(items: DataFrame) -> DataFrame:
    """Each display's facings dealt out anew: one per item, then each to the most units per facing so far.

    ``items`` has one row per display and item with ``facings`` and ``units``. The facing
    that takes an item from n to n + 1 is a claim of units / n, and the greatest claims of a
    display win. Proportional shares tell which claims win or lose for certain, so
    only a few per item are ranked, however many facings there are. Claims are compared
    exactly, by their whole part and then by the remainder.
    """
    display = Window.partitionBy(*DISPLAY)
    sold = items.withColumn("_sold", (F.greatest(F.col("units"), F.lit(0)) * 1000).cast("decimal(31,0)")).withColumn(
        "_spare", F.sum("facings").over(display) - F.count(F.lit(1)).over(display))
    # Without any sales, all items have an equal share.
    weight = F.when(F.sum("_sold").over(display) > 0, F.col("_sold").cast("double")).otherwise(F.lit(1.0))
    weighed = sold.withColumn("_weight", weight).withColumn("_share", F.col("_weight") / F.sum("_weight").over(display))
    sure = F.greatest(F.floor(F.col("_share") * F.col("_spare")) - 1, F.lit(0))
    possible = F.floor(F.col("_share") * (F.col("_spare") + F.count(F.lit(1)).over(display))) + 1
    bounded = weighed.withColumn("_sure", sure).withColumn("_possible", possible).withColumn(
        "_open", F.col("_spare") - F.sum("_sure").over(display))
    claims = bounded.withColumn("_n", F.explode(F.sequence(F.col("_sure") + 1, F.col("_possible"))))
    greatest_first = display.orderBy(
        F.expr("_sold div _n").desc(), (F.expr("_sold % _n").cast("double") / F.col("_n")).desc(), "_n", *ITEM)
    ranked = claims.withColumn("_won", F.row_number().over(greatest_first) <= F.col("_open"))
    planned = ranked.groupBy(*DISPLAY, *ITEM, "units", "facings", "_sure").agg(F.count_if("_won").alias("_more"))
    return planned.select(
        *DISPLAY, *ITEM, "units", "facings", (1 + F.col("_sure") + F.col("_more")).alias("planned_facings"),
    ).withColumn("change", F.col("planned_facings") - F.col("facings"))


def facing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every display's facings shared out by 2024 units, so that top sellers get the room they need."""
    return share_out(productivity(facings_with_units(tables(spark, data_dir))))


def _units_around(lines: DataFrame, items: DataFrame, days: int) -> DataFrame:
    """Units of each export's items in the days before and after its date, which is in neither."""
    reach = items.groupBy(*sales.SALE_KEY).agg(
        F.date_sub(F.min("reset_date"), days).alias("_from"), F.date_add(F.max("reset_date"), days).alias("_to"))
    near = lines.join(reach, sales.SALE_KEY).filter(F.to_date("end_ts").between(F.col("_from"), F.col("_to")))
    apart = F.datediff("sale_date", "reset_date")
    sold = items.join(sales.daily_item_units(near), sales.SALE_KEY).filter((apart != 0) & (F.abs(apart) <= days))
    return sold.groupBy("scan_id", *ITEM).agg(
        F.sum(F.when(apart < 0, F.col("units"))).alias("before"), F.sum(F.when(apart > 0, F.col("units"))).alias("after"))


def substitutions(scan_files: DataFrame, catalog_rows: DataFrame, lines: DataFrame, days: int = RESET_DAYS) -> DataFrame:
    """Items removed by an export, with the items that stayed on their shelf, and what both sold around it.

    Each valid export is compared with the valid one before it. Pairs are made within one
    shelf of one export only.
    """
    exports = lay.with_export_checks(lay.distinct_exports(scan_files)).filter("valid")
    # Every export is laid out as a display of its own.
    laid = lay.lay_out(lay.explode_lines(exports).withColumn("display_id", F.col("scan_id")))
    shown = cat.identified(cat.facing_identity(laid, catalog_rows)).select(
        F.col("display_id").alias("scan_id"), "shelf", *ITEM).distinct()
    in_order = Window.partitionBy(*DISPLAY).orderBy("exported_at", "scan_id")
    resets = exports.select(
        *DISPLAY, "scan_id", F.to_date("exported_at").alias("reset_date"), F.lag("scan_id").over(in_order).alias("_previous"),
    ).filter("_previous IS NOT NULL")

    still_shown = shown.select("scan_id", *ITEM).distinct().withColumn("_stays", F.lit(True))
    before = resets.join(shown.withColumnRenamed("scan_id", "_previous"), "_previous").join(
        still_shown, ["scan_id", *ITEM], "left")
    removed = before.filter("_stays IS NULL").select(
        "scan_id", "shelf", F.col("item_pk").alias("removed_pk"), F.col("item_cpk").alias("removed_cpk"))
    stayed = before.filter("_stays").select(*DISPLAY, "scan_id", "reset_date", "shelf", *ITEM)
    pairs = stayed.join(removed, ["scan_id", "shelf"]).drop("shelf").distinct()

    sold = _units_around(lines, before.select("scan_id", "store_id", "reset_date", *ITEM).distinct(), days)
    of_removed = sold.select("scan_id", F.col("item_pk").alias("removed_pk"), F.col("item_cpk").alias("removed_cpk"),
                             F.col("before").alias("_removed_before"), F.col("after").alias("_removed_after"))
    found = pairs.join(sold, ["scan_id", *ITEM], "left").join(of_removed, ["scan_id", "removed_pk", "removed_cpk"], "left")

    def units(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0)).cast(UNITS)

    return found.select(
        *DISPLAY, "scan_id", "reset_date", "removed_pk", "removed_cpk", *ITEM,
        units("_removed_before").alias("removed_before"), units("_removed_after").alias("removed_after"),
        units("before").alias("units_before"), units("after").alias("units_after"),
    ).withColumn("gain", (F.col("units_after") - F.col("units_before")).cast("decimal(29,3)"))


def neighbour_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which items take over the sales of a neighbour that left their shelf."""
    t = tables(spark, data_dir)
    return substitutions(t.scan_files, catalog(t), t.trans_lines)


def _pairs(groups: DataFrame, by: list[str]) -> DataFrame:
    """Every two items of a group, the smaller one as a."""
    a, b = (groups.select(*by, F.col("item_pk").alias(f"{side}_pk"), F.col("item_cpk").alias(f"{side}_cpk")) for side in "ab")
    return a.join(b, by).filter("a_pk < b_pk OR (a_pk = b_pk AND a_cpk < b_cpk)")


def bought_together(lines: DataFrame) -> DataFrame:
    """Items of one store found in the same baskets, with their baskets and the lift over chance.

    Lines are dealt out by basket once; removing copies and pairing both use that order.
    A basket is one customer's purchase, so its pairs stay few, and the pairs of
    the busiest items are counted within each task before they meet.
    """
    held = lines.select("txn_id", *sales.SALE_KEY).repartition("store_id", "txn_id").distinct()
    together = _pairs(held, ["store_id", "txn_id"]).groupBy("store_id", "a_pk", "a_cpk", "b_pk", "b_cpk").agg(
        F.count(F.lit(1)).alias("baskets"))
    each = held.groupBy(*sales.SALE_KEY).agg(F.count(F.lit(1)).alias("_baskets"))
    of_store = held.select("store_id", "txn_id").distinct().groupBy("store_id").agg(F.count(F.lit(1)).alias("_all"))
    found = together.join(of_store, "store_id")
    for side in "ab":
        found = found.join(each.select("store_id", F.col("item_pk").alias(f"{side}_pk"), F.col("item_cpk").alias(f"{side}_cpk"),
                                       F.col("_baskets").alias(f"{side}_baskets")), ["store_id", f"{side}_pk", f"{side}_cpk"])
    lift = F.col("baskets").cast("double") * F.col("_all") / (F.col("a_baskets").cast("double") * F.col("b_baskets"))
    return found.select("store_id", "a_pk", "a_cpk", "b_pk", "b_cpk", "baskets", "a_baskets", "b_baskets", lift.alias("lift"))


def basket_affinity(spark: SparkSession, data_dir: str, period: tuple[str, str] = REPORT_PERIOD) -> DataFrame:
    """Which items sell in the same baskets, and on how many displays they already stand together."""
    t = tables(spark, data_dir)
    valid = sales.keyed(sales.filter_valid_sales(sales.filter_period(t.trans_lines, *period_columns(period))))
    pair = ["store_id", "a_pk", "a_cpk", "b_pk", "b_cpk"]
    shared = _pairs(identified_items(facings(t)), DISPLAY).groupBy(*pair).agg(F.count(F.lit(1)).alias("_displays"))
    return bought_together(valid.filter("quantity > 0")).join(shared, pair, "left").withColumn(
        "shared_displays", F.coalesce("_displays", F.lit(0)).cast("bigint")).drop("_displays")


def display_arrangement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each display's items should stand so that they are on the shelves where they sell best.

    Unknown products stay where they are. Total strength is the greatest possible.
    """
    return arrangement.arrange_displays(cat.identified(facings_with_units(tables(spark, data_dir))))


# Reference SQL of the jobs above (DuckDB), used by the tests.

FACING_PLAN_SQL = rv.with_(*rv.UNIT_STEPS, rv.PER_ITEM) + """
, spares AS (
  SELECT store_id, display_id, CAST(sum(facings) - count(*) AS BIGINT) AS spare FROM per_item GROUP BY ALL
), claims AS (
  SELECT p.*, s.spare, g.n, CAST(greatest(p.units, 0) * 1000 AS HUGEINT) AS sold
  FROM per_item p JOIN spares s ON s.store_id = p.store_id AND s.display_id = p.display_id,
  LATERAL (SELECT unnest(generate_series(1, s.spare)) AS n) g
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, display_id ORDER BY sold // n DESC,
                               CAST(sold % n AS DOUBLE) / n DESC, n, item_pk, item_cpk) AS place
  FROM claims
)
SELECT p.store_id, p.display_id, p.item_pk, p.item_cpk, p.units, p.facings, 1 + count(r.n) AS planned_facings,
       1 + count(r.n) - p.facings AS change
FROM per_item p LEFT JOIN ranked r ON r.store_id = p.store_id AND r.display_id = p.display_id
  AND r.item_pk = p.item_pk AND r.item_cpk = p.item_cpk AND r.place <= r.spare
GROUP BY p.store_id, p.display_id, p.item_pk, p.item_cpk, p.units, p.facings
"""

NEIGHBOUR_SUBSTITUTION_SQL = rv.with_(rv.EXPORTS, rv.EXPORT_LINES, rv.PARSED, rv.EXPORT_CHECKS, """
ingested AS (
  SELECT p.store_id, p.scan_id AS display_id, p.seq, p.scan_code, p.facings
  FROM parsed p JOIN export_checks c ON c.scan_id = p.scan_id WHERE c.bad_counts = 0
)""", rv.EXPANDED, rv.SHELVED, rv.LAYOUT, rv.CATALOG, rv.BY_PRIMARY, rv.BY_ALT, rv.FACINGS, rv.LINES) + f"""
, shown AS (
  SELECT DISTINCT display_id AS scan_id, shelf, item_pk, item_cpk FROM facings WHERE match_kind <> 'none'
), ordered AS (
  SELECT store_id, display_id, scan_id, CAST(exported_at AS DATE) AS reset_date,
         lag(scan_id) OVER (PARTITION BY store_id, display_id ORDER BY exported_at, scan_id) AS previous
  FROM export_checks WHERE bad_counts = 0
), pairs AS (
  SELECT DISTINCT o.store_id, o.display_id, o.scan_id, o.reset_date, r.item_pk AS removed_pk,
         r.item_cpk AS removed_cpk, s.item_pk, s.item_cpk
  FROM ordered o JOIN shown r ON r.scan_id = o.previous JOIN shown s ON s.scan_id = r.scan_id AND s.shelf = r.shelf
  WHERE (o.scan_id, r.item_pk, r.item_cpk) NOT IN (SELECT (scan_id, item_pk, item_cpk) FROM shown)
    AND (o.scan_id, s.item_pk, s.item_cpk) IN (SELECT (scan_id, item_pk, item_cpk) FROM shown)
), daily AS (
  SELECT store_id, item_pk, item_cpk, CAST(end_ts AS DATE) AS sale_date, sum(quantity) AS units
  FROM lines WHERE {rv.VALID_CONDITION} AND {rv.KEYED_CONDITION} GROUP BY ALL
), sold AS (
  SELECT o.scan_id, d.item_pk, d.item_cpk,
         sum(d.units) FILTER (WHERE d.sale_date < o.reset_date) AS before_units,
         sum(d.units) FILTER (WHERE d.sale_date > o.reset_date) AS after_units
  FROM ordered o JOIN daily d ON d.store_id = o.store_id
   AND d.sale_date BETWEEN o.reset_date - INTERVAL 28 DAY AND o.reset_date + INTERVAL 28 DAY
  GROUP BY ALL
)
SELECT p.*, CAST(COALESCE(r.before_units, 0) AS DECIMAL(28,3)) AS removed_before,
       CAST(COALESCE(r.after_units, 0) AS DECIMAL(28,3)) AS removed_after,
       CAST(COALESCE(s.before_units, 0) AS DECIMAL(28,3)) AS units_before,
       CAST(COALESCE(s.after_units, 0) AS DECIMAL(28,3)) AS units_after,
       CAST(COALESCE(s.after_units, 0) - COALESCE(s.before_units, 0) AS DECIMAL(29,3)) AS gain
FROM pairs p
LEFT JOIN sold r ON r.scan_id = p.scan_id AND r.item_pk = p.removed_pk AND r.item_cpk = p.removed_cpk
LEFT JOIN sold s ON s.scan_id = p.scan_id AND s.item_pk = p.item_pk AND s.item_cpk = p.item_cpk
"""

BASKET_AFFINITY_SQL = rv.with_(*rv.FACING_STEPS) + f"""
, held AS (
  SELECT DISTINCT store_id, txn_id, item_pk, item_cpk FROM trans_lines
  WHERE {rv.period_condition(*REPORT_PERIOD)} AND {rv.VALID_CONDITION} AND {rv.KEYED_CONDITION} AND quantity > 0
), each_item AS (
  SELECT store_id, item_pk, item_cpk, count(*) AS n FROM held GROUP BY ALL
), stores_all AS (
  SELECT store_id, count(DISTINCT txn_id) AS n FROM held GROUP BY ALL
), pairs AS (
  SELECT a.store_id, a.item_pk AS a_pk, a.item_cpk AS a_cpk, b.item_pk AS b_pk, b.item_cpk AS b_cpk, count(*) AS baskets
  FROM held a JOIN held b ON b.store_id = a.store_id AND b.txn_id = a.txn_id
   AND (a.item_pk < b.item_pk OR (a.item_pk = b.item_pk AND a.item_cpk < b.item_cpk))
  GROUP BY ALL
), shown AS (
  SELECT DISTINCT store_id, display_id, item_pk, item_cpk FROM facings WHERE match_kind <> 'none'
), shared AS (
  SELECT a.store_id, a.item_pk AS a_pk, a.item_cpk AS a_cpk, b.item_pk AS b_pk, b.item_cpk AS b_cpk, count(*) AS n
  FROM shown a JOIN shown b ON b.store_id = a.store_id AND b.display_id = a.display_id
  GROUP BY ALL
)
SELECT p.*, a.n AS a_baskets, b.n AS b_baskets,
       CAST(p.baskets AS DOUBLE) * s.n / (CAST(a.n AS DOUBLE) * b.n) AS lift, COALESCE(d.n, 0) AS shared_displays
FROM pairs p JOIN stores_all s ON s.store_id = p.store_id
JOIN each_item a ON a.store_id = p.store_id AND a.item_pk = p.a_pk AND a.item_cpk = p.a_cpk
JOIN each_item b ON b.store_id = p.store_id AND b.item_pk = p.b_pk AND b.item_cpk = p.b_cpk
LEFT JOIN shared d ON d.store_id = p.store_id AND d.a_pk = p.a_pk AND d.a_cpk = p.a_cpk
  AND d.b_pk = p.b_pk AND d.b_cpk = p.b_cpk
"""
