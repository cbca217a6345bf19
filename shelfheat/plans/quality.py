"""Data-quality jobs over the scans and the point-of-sale extract.

Per-store figures are computed in two steps where a distinct count is needed:
first per (store, line or transaction), then per store, so no single task has
to hold the distinct values of a busy store.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfheat.functions.periods import day_end
from shelfheat.operators import catalog as cat
from shelfheat.operators import layout as lay
from shelfheat.operators import sales
from shelfheat.plans import reference_views as rv
from shelfheat.plans.common import facings, identified_items, tables

DAY_US = 86_400 * 1_000_000


def unmatched_scan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned codes that identify no catalog item, per store (NULL = unreadable)."""
    unknown = facings(tables(spark, data_dir)).filter(F.col("match_kind") == "none")
    return unknown.groupBy("store_id", "scan_code").agg(
        F.count(F.lit(1)).alias("facings"), F.countDistinct("display_id").alias("displays"))


def straddling_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions in no calendar-year report, per store, with their valid lines and units.

    A transaction fits a calendar year only if it ends by 23:59:59 on 31
    December of the year it starts in.
    """
    lines = tables(spark, data_dir).trans_lines
    year_end = day_end(F.make_date(F.year("start_ts"), F.lit(12), F.lit(31)))
    lost = lines.filter(F.col("end_ts") > year_end)
    counted = sales.valid_condition() & F.col("item_pk").isNotNull() & F.col("item_cpk").isNotNull()
    flagged = sales.distinct_lines(lost.select(
        "line_id", "txn_id", "store_id", "quantity", counted.alias("counted")))
    per_txn = flagged.groupBy("store_id", "txn_id").agg(
        F.count(F.when(F.col("counted"), 1)).alias("valid_lines"),
        F.sum(F.when(F.col("counted"), F.col("quantity"))).alias("units"))
    return per_txn.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("valid_lines").cast("bigint").alias("valid_lines"),
        F.sum("units").cast("decimal(28,3)").alias("units"))


def void_share_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines lost per store to voids, the excluded line type and missing flags."""
    lines = sales.distinct_lines(tables(spark, data_dir).trans_lines.select(
        "line_id", "store_id", "line_type", "line_void", "txn_void"))
    null_flags = F.col("line_type").isNull() | F.col("line_void").isNull() | F.col("txn_void").isNull()
    return lines.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line_void") == 1, 1)).alias("line_voided"),
        F.count(F.when(F.col("txn_void") == 1, 1)).alias("txn_voided"),
        F.count(F.when(F.col("line_type") == 4, 1)).alias("type_4"),
        F.count(F.when(null_flags, 1)).alias("null_flags"),
        F.count(F.when(sales.valid_condition(), 1)).alias("valid"),
    ).withColumn("valid_share", F.col("valid") / F.col("lines"))


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered more than once, with their number of copies."""
    lines = tables(spark, data_dir).trans_lines
    return lines.groupBy("line_id").agg(
        F.first("store_id").alias("store_id"), F.first("posted_at").alias("posted_at"),
        F.count(F.lit(1)).alias("copies"),
    ).filter(F.col("copies") >= 2)


def late_posted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the sale lines reach the extract, per store."""
    lines = sales.distinct_lines(tables(spark, data_dir).trans_lines.select(
        "line_id", "store_id", F.timestamp_diff("MICROSECOND", "end_ts", "posted_at").alias("delay_us")))
    return lines.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("delay_us") > DAY_US, 1)).alias("late_1d"),
        F.count(F.when(F.col("delay_us") > 3 * DAY_US, 1)).alias("late_3d"),
        F.count(F.when(F.col("delay_us") > 30 * DAY_US, 1)).alias("late_30d"),
        F.floor(F.max("delay_us") / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )


def unknown_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per store whose item key is missing, unknown, or not listed in that store."""
    t = tables(spark, data_dir)
    lines = sales.distinct_lines(sales.filter_valid_sales(t.trans_lines).select(
        "line_id", *sales.SALE_KEY, "quantity"))
    # One row per store and item meets the item master, however many lines it has.
    totals = sales.total_units(lines, sales.SALE_KEY)
    anywhere = t.item_master.select("item_pk", "item_cpk").distinct().withColumn("_anywhere", F.lit(True))
    here = t.item_master.select(*sales.SALE_KEY).distinct().withColumn("_here", F.lit(True))
    flagged = totals.join(anywhere, ["item_pk", "item_cpk"], "left").join(here, sales.SALE_KEY, "left")
    null_key = F.col("item_pk").isNull() | F.col("item_cpk").isNull()
    unknown = ~null_key & F.col("_anywhere").isNull()
    unlisted = F.col("_anywhere").isNotNull() & F.col("_here").isNull()
    return flagged.groupBy("store_id").agg(
        F.sum(F.when(null_key, F.col("lines")).otherwise(0)).alias("null_key"),
        F.sum(F.when(unknown, F.col("lines")).otherwise(0)).alias("unknown_key"),
        F.sum(F.when(unlisted, F.col("lines")).otherwise(0)).alias("unlisted_here"),
        F.sum(F.when(unknown, F.col("units"))).cast("decimal(28,3)").alias("units_unknown"),
    )


def stale_layouts(spark: SparkSession, data_dir: str, recent_days: int = 28,
                  max_age_days: int = 180) -> DataFrame:
    """Per display, how far its layout on file can be trusted, to schedule rescans.

    For the export in effect for each display: whether it is valid, its age in
    days at the store's latest sale day (``data_through``), its facings and
    unknown facings, and how many of its identified items had no net valid
    sales in the last ``recent_days`` days up to ``data_through``
    (``unsold_items``). Items that stop selling are often items no longer on
    the shelf. ``needs_rescan`` is true for an invalid export, an export older
    than ``max_age_days``, or one where more than half the identified items
    went unsold.

    Only lines of displayed items are read past the first semi-join, and their
    daily totals, not lines, meet the store's latest day.
    """
    t = tables(spark, data_dir)
    exports = lay.select_exports(t.scan_files).select(*lay.DISPLAY, "scan_id", "exported_at", "valid")
    fac = facings(t)
    per_display = fac.groupBy(*lay.DISPLAY).agg(
        F.count(F.lit(1)).alias("facings"),
        F.count(F.when(F.col("match_kind") == "none", 1)).alias("unknown_facings"))
    shown = cat.identified(fac).select(*lay.DISPLAY, *sales.SALE_KEY[1:]).distinct()

    span = t.trans_lines.groupBy("store_id").agg(F.max(F.to_date("end_ts")).alias("data_through"))
    lines = t.trans_lines.join(shown.select(*sales.SALE_KEY).distinct(), sales.SALE_KEY, "left_semi")
    lines = lines.join(span, "store_id").filter(F.to_date("end_ts") > F.date_sub("data_through", recent_days))
    recent = (sales.daily_item_units(lines)
              .groupBy(*sales.SALE_KEY).agg(F.sum("units").alias("recent_units")))
    items = (shown.join(recent, sales.SALE_KEY, "left")
             .groupBy(*lay.DISPLAY).agg(
                 F.count(F.lit(1)).alias("items"),
                 F.count(F.when(F.coalesce(F.col("recent_units"), F.lit(0)) <= 0, 1)).alias("unsold_items")))

    out = (exports.join(per_display, lay.DISPLAY, "left").join(items, lay.DISPLAY, "left")
           .join(span, "store_id", "left"))
    n_items = F.coalesce(F.col("items"), F.lit(0)).cast("bigint")
    unsold = F.coalesce(F.col("unsold_items"), F.lit(0)).cast("bigint")
    age = F.datediff("data_through", F.to_date("exported_at"))
    share = F.when(n_items > 0, F.round(unsold / n_items, 6))
    return out.select(
        *lay.DISPLAY, "scan_id", "valid", F.to_date("exported_at").alias("export_date"), "data_through",
        age.alias("age_days"),
        F.coalesce(F.col("facings"), F.lit(0)).cast("bigint").alias("facings"),
        F.coalesce(F.col("unknown_facings"), F.lit(0)).cast("bigint").alias("unknown_facings"),
        n_items.alias("items"), unsold.alias("unsold_items"), share.alias("unsold_share"),
        (~F.col("valid") | F.coalesce(age > max_age_days, F.lit(False)) | F.coalesce(share > 0.5, F.lit(False)))
        .alias("needs_rescan"),
    )


GAP_YEAR = 2024


def longest_sales_gaps(spark: SparkSession, data_dir: str, year: int = GAP_YEAR,
                       min_gap_days: int = 7, min_daily_units: float = 1.0) -> DataFrame:
    """Each displayed item's longest run of days without sales in a year, to spot stock-outs.

    A sale day is a day of the year with positive net valid units of the item
    in the store. Gaps are the runs of days between consecutive sale days, and
    before the first and after the last (bounded by the year); with no sale day
    the whole year is one gap. ``suspect`` marks items that sell at least
    ``min_daily_units`` a day on average yet went ``min_gap_days`` or more
    without a sale: a fast mover that stops is usually out of stock or off
    the shelf. The gaps come from ``lag`` over each item's sale days, at most
    one row per day of the year per key.
    """
    t = tables(spark, data_dir)
    first, last = _dt.date(year, 1, 1), _dt.date(year, 12, 31)
    days_in_year = (last - first).days + 1
    shown = identified_items(facings(t)).select(*sales.SALE_KEY).distinct()
    lines = sales.on_days(t.trans_lines, first, last).join(shown, sales.SALE_KEY, "left_semi")
    daily = sales.daily_item_units(lines)
    sold = daily.filter(F.col("units") > 0)
    w = Window.partitionBy(*sales.SALE_KEY).orderBy("sale_date")
    prev = F.coalesce(F.lag("sale_date").over(w), F.date_sub(F.lit(first), 1))
    gaps_before = sold.select(*sales.SALE_KEY, F.date_add(prev, 1).alias("gap_start"),
                              F.date_sub("sale_date", 1).alias("gap_end"))
    after_last = sold.groupBy(*sales.SALE_KEY).agg(F.max("sale_date").alias("_last")).select(
        *sales.SALE_KEY, F.date_add("_last", 1).alias("gap_start"), F.lit(last).alias("gap_end"))
    gaps = gaps_before.unionByName(after_last).withColumn(
        "gap_days", F.datediff("gap_end", "gap_start") + 1).filter(F.col("gap_days") > 0)
    # Longest gap first; of equally long gaps, the earliest.
    longest = gaps.groupBy(*sales.SALE_KEY).agg(F.max(F.struct(
        "gap_days", F.datediff(F.lit(last), "gap_start").alias("_earliness"), "gap_start", "gap_end")).alias("_g"))
    totals = daily.groupBy(*sales.SALE_KEY).agg(
        F.sum("units").alias("_units"), F.count(F.when(F.col("units") > 0, 1)).alias("sale_days"))
    out = shown.join(totals, sales.SALE_KEY, "left").join(longest, sales.SALE_KEY, "left")
    # An item with no sale day in the year has the whole year as its gap.
    none_sold = F.coalesce(F.col("sale_days"), F.lit(0)) == 0
    gap_days = F.when(none_sold, F.lit(days_in_year)).otherwise(F.coalesce(F.col("_g.gap_days"), F.lit(0)))
    avg = F.round(F.coalesce(F.col("_units"), F.lit(0)).cast("double") / days_in_year, 6)
    return out.select(
        *sales.SALE_KEY,
        F.coalesce("sale_days", F.lit(0)).cast("bigint").alias("sale_days"),
        avg.alias("avg_daily_units"),
        gap_days.cast("int").alias("longest_gap_days"),
        F.when(none_sold, F.lit(first)).otherwise(F.col("_g.gap_start")).alias("gap_start"),
        F.when(none_sold, F.lit(last)).otherwise(F.col("_g.gap_end")).alias("gap_end"),
        ((avg >= min_daily_units) & (gap_days >= min_gap_days)).alias("suspect"),
    )


# Reference SQL of the jobs above (DuckDB), used by the tests.

UNMATCHED_SCAN_CODES_SQL = rv.with_(*rv.FACING_STEPS) + """
SELECT store_id, scan_code, count(*) AS facings, count(DISTINCT display_id) AS displays
FROM facings WHERE match_kind = 'none' GROUP BY store_id, scan_code
"""

STRADDLING_TRANSACTIONS_SQL = rv.with_(rv.LINES) + f"""
, lost AS (
  SELECT * FROM lines
  WHERE end_ts > CAST(make_date(year(start_ts), 12, 31) AS TIMESTAMP) + INTERVAL '23:59:59'
)
SELECT store_id, count(DISTINCT txn_id) AS transactions,
       count(*) FILTER (WHERE {rv.VALID_CONDITION} AND {rv.KEYED_CONDITION}) AS valid_lines,
       CAST(sum(quantity) FILTER (WHERE {rv.VALID_CONDITION} AND {rv.KEYED_CONDITION}) AS DECIMAL(28,3)) AS units
FROM lost GROUP BY store_id
"""

VOID_SHARE_BY_STORE_SQL = rv.with_(rv.LINES) + f"""
SELECT store_id, count(*) AS lines, count(*) FILTER (WHERE line_void = 1) AS line_voided,
       count(*) FILTER (WHERE txn_void = 1) AS txn_voided, count(*) FILTER (WHERE line_type = 4) AS type_4,
       count(*) FILTER (WHERE line_type IS NULL OR line_void IS NULL OR txn_void IS NULL) AS null_flags,
       count(*) FILTER (WHERE {rv.VALID_CONDITION}) AS valid,
       CAST(count(*) FILTER (WHERE {rv.VALID_CONDITION}) AS DOUBLE) / count(*) AS valid_share
FROM lines GROUP BY store_id
"""

REPEATED_DELIVERIES_SQL = """
SELECT line_id, any_value(store_id) AS store_id, any_value(posted_at) AS posted_at, count(*) AS copies
FROM trans_lines GROUP BY line_id HAVING count(*) >= 2
"""

LATE_POSTED_LINES_SQL = rv.with_(rv.LINES) + """
, delays AS (SELECT store_id, epoch_us(posted_at) - epoch_us(end_ts) AS d FROM lines)
SELECT store_id, count(*) AS lines, count(*) FILTER (WHERE d > 86400000000) AS late_1d,
       count(*) FILTER (WHERE d > 3 * 86400000000) AS late_3d,
       count(*) FILTER (WHERE d > 30 * 86400000000) AS late_30d,
       CAST(floor(max(d) / 1000000) AS BIGINT) AS max_delay_seconds
FROM delays GROUP BY store_id
"""

UNKNOWN_ITEM_LINES_SQL = rv.with_(rv.LINES) + f"""
, v AS (
  SELECT l.*,
         EXISTS (SELECT 1 FROM item_master m WHERE m.item_pk = l.item_pk AND m.item_cpk = l.item_cpk) AS anywhere,
         EXISTS (SELECT 1 FROM item_master m WHERE m.item_pk = l.item_pk AND m.item_cpk = l.item_cpk
                 AND m.store_id = l.store_id) AS here
  FROM lines l WHERE {rv.VALID_CONDITION}
)
SELECT store_id,
       count(*) FILTER (WHERE item_pk IS NULL OR item_cpk IS NULL) AS null_key,
       count(*) FILTER (WHERE item_pk IS NOT NULL AND item_cpk IS NOT NULL AND NOT anywhere) AS unknown_key,
       count(*) FILTER (WHERE anywhere AND NOT here) AS unlisted_here,
       CAST(sum(quantity) FILTER (WHERE item_pk IS NOT NULL AND item_cpk IS NOT NULL AND NOT anywhere)
            AS DECIMAL(28,3)) AS units_unknown
FROM v GROUP BY store_id
"""

STALE_LAYOUTS_SQL = rv.with_(*rv.FACING_STEPS, rv.LINES) + f"""
, per_display AS (
  SELECT store_id, display_id, count(*) AS facings,
         count(*) FILTER (WHERE match_kind = 'none') AS unknown_facings
  FROM facings GROUP BY ALL
), shown AS (
  SELECT DISTINCT store_id, display_id, item_pk, item_cpk FROM facings WHERE match_kind <> 'none'
), span AS (
  SELECT store_id, max(CAST(end_ts AS DATE)) AS data_through FROM trans_lines GROUP BY store_id
), daily AS (
  SELECT store_id, item_pk, item_cpk, CAST(end_ts AS DATE) AS sale_date, sum(quantity) AS units
  FROM lines WHERE {rv.VALID_CONDITION} AND {rv.KEYED_CONDITION}
  GROUP BY ALL
), recent AS (
  SELECT d.store_id, d.item_pk, d.item_cpk, sum(d.units) AS recent_units
  FROM daily d JOIN span s ON s.store_id = d.store_id
  WHERE d.sale_date > s.data_through - INTERVAL 28 DAY
  GROUP BY ALL
), items AS (
  SELECT sh.store_id, sh.display_id, count(*) AS items,
         count(*) FILTER (WHERE COALESCE(r.recent_units, 0) <= 0) AS unsold_items
  FROM shown sh LEFT JOIN recent r
    ON r.store_id = sh.store_id AND r.item_pk = sh.item_pk AND r.item_cpk = sh.item_cpk
  GROUP BY ALL
)
SELECT c.store_id, c.display_id, c.scan_id, c.bad_counts = 0 AS valid,
       CAST(c.exported_at AS DATE) AS export_date, s.data_through,
       CAST(date_diff('day', CAST(c.exported_at AS DATE), s.data_through) AS INTEGER) AS age_days,
       CAST(COALESCE(p.facings, 0) AS BIGINT) AS facings,
       CAST(COALESCE(p.unknown_facings, 0) AS BIGINT) AS unknown_facings,
       CAST(COALESCE(i.items, 0) AS BIGINT) AS items,
       CAST(COALESCE(i.unsold_items, 0) AS BIGINT) AS unsold_items,
       CASE WHEN COALESCE(i.items, 0) > 0 THEN round(i.unsold_items / i.items, 6) END AS unsold_share,
       NOT (c.bad_counts = 0)
         OR COALESCE(date_diff('day', CAST(c.exported_at AS DATE), s.data_through) > 180, false)
         OR COALESCE(CASE WHEN COALESCE(i.items, 0) > 0 THEN round(i.unsold_items / i.items, 6) END > 0.5, false)
         AS needs_rescan
FROM current_exports c
LEFT JOIN per_display p ON p.store_id = c.store_id AND p.display_id = c.display_id
LEFT JOIN items i ON i.store_id = c.store_id AND i.display_id = c.display_id
LEFT JOIN span s ON s.store_id = c.store_id
"""

LONGEST_SALES_GAPS_SQL = rv.with_(*rv.FACING_STEPS, rv.LINES) + f"""
, shown AS (SELECT DISTINCT store_id, item_pk, item_cpk FROM facings WHERE match_kind <> 'none')
, daily AS (
  SELECT store_id, item_pk, item_cpk, CAST(end_ts AS DATE) AS sale_date, sum(quantity) AS units
  FROM lines WHERE {rv.VALID_CONDITION} AND {rv.KEYED_CONDITION}
    AND CAST(end_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY ALL
), sold AS (SELECT * FROM daily WHERE units > 0)
, gaps AS (
  SELECT store_id, item_pk, item_cpk,
         CAST(COALESCE(lag(sale_date) OVER (PARTITION BY store_id, item_pk, item_cpk ORDER BY sale_date),
                       DATE '2023-12-31') + INTERVAL 1 DAY AS DATE) AS gap_start,
         CAST(sale_date - INTERVAL 1 DAY AS DATE) AS gap_end
  FROM sold
  UNION ALL
  SELECT store_id, item_pk, item_cpk, CAST(max(sale_date) + INTERVAL 1 DAY AS DATE), DATE '2024-12-31'
  FROM sold GROUP BY ALL
), sized AS (
  SELECT *, date_diff('day', gap_start, gap_end) + 1 AS gap_days FROM gaps
), longest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, item_pk, item_cpk
                                 ORDER BY gap_days DESC, gap_start) AS rk
    FROM sized WHERE gap_days > 0) WHERE rk = 1
), totals AS (
  SELECT store_id, item_pk, item_cpk, sum(units) AS u, count(*) FILTER (WHERE units > 0) AS sale_days
  FROM daily GROUP BY ALL
), joined AS (
  SELECT s.store_id, s.item_pk, s.item_cpk, COALESCE(t.sale_days, 0) AS sale_days,
         round(CAST(COALESCE(t.u, 0) AS DOUBLE) / 366, 6) AS avg_daily_units,
         CASE WHEN COALESCE(t.sale_days, 0) = 0 THEN 366 ELSE COALESCE(g.gap_days, 0) END AS gap_days,
         CASE WHEN COALESCE(t.sale_days, 0) = 0 THEN DATE '2024-01-01' ELSE g.gap_start END AS gap_start,
         CASE WHEN COALESCE(t.sale_days, 0) = 0 THEN DATE '2024-12-31' ELSE g.gap_end END AS gap_end
  FROM shown s
  LEFT JOIN totals t ON t.store_id = s.store_id AND t.item_pk = s.item_pk AND t.item_cpk = s.item_cpk
  LEFT JOIN longest g ON g.store_id = s.store_id AND g.item_pk = s.item_pk AND g.item_cpk = s.item_cpk
)
SELECT store_id, item_pk, item_cpk, CAST(sale_days AS BIGINT) AS sale_days, avg_daily_units,
       CAST(gap_days AS INTEGER) AS longest_gap_days, gap_start, gap_end,
       avg_daily_units >= 1.0 AND gap_days >= 7 AS suspect
FROM joined
"""
