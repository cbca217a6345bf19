"""Sales jobs: clean the line extract, filter it, total it per item and period."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfheat.operators import periods as per
from shelfheat.operators import sales
from shelfheat.plans import reference_views as rv
from shelfheat.plans.common import REPORT_PERIOD, facings, facings_with_units, item_sales, period_columns, tables
from shelfheat.sources import storage

log = logging.getLogger(__name__)

CLEAN_LINE_COLUMNS = [*sales.LINE_COLUMNS, "sale_date"]


def clean_lines(lines: DataFrame) -> DataFrame:
    """Each line once, with sale_date (the date of end_ts); nothing else is dropped.

    Range-partitioned on (sale_date, line_id) so that removing copies needs no
    second shuffle and each write task covers few sale dates, which keeps the
    date-partitioned output to a few files per date however large a day is.
    """
    dated = lines.withColumn("sale_date", F.to_date("end_ts"))
    return dated.repartitionByRange(sales.shuffle_parts(lines), "sale_date", "line_id").dropDuplicates(["sale_date", "line_id"])


def ingest_trans_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean line table partitioned by sale_date, and an ingest report.

    The report records input rows, lines kept and repeated deliveries dropped.
    Returns the clean table as written.
    """
    t = tables(spark, data_dir)
    out = out_dir or storage.table_dir(spark, "trans_lines_clean", data_dir)
    clean = clean_lines(t.trans_lines).select(*CLEAN_LINE_COLUMNS)
    path = storage.write_snapshot(clean, f"{out}/lines", partition_by=["sale_date"])
    written = storage.read_written(spark, path, clean.schema)
    input_rows, kept = t.trans_lines.count(), written.count()
    report = spark.createDataFrame(
        [(input_rows, kept, input_rows - kept)],
        "input_rows BIGINT, lines_kept BIGINT, repeated_dropped BIGINT")
    storage.write_snapshot(report.coalesce(1), f"{out}/ingest_report")
    log.info("ingest_trans_lines: %d rows in, %d lines kept, %d repeated deliveries dropped",
             input_rows, kept, input_rows - kept)
    return written


def _two_smallest_stores(t) -> DataFrame:
    return t.stores.select("store_id").orderBy("store_id").limit(2)


def filter_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the two stores with the smallest ids (a bounded, two-row key set)."""
    t = tables(spark, data_dir)
    chosen = F.broadcast(_two_smallest_stores(t))
    return t.trans_lines.join(chosen, "store_id", "left_semi").select(*sales.LINE_COLUMNS)


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = period_columns(REPORT_PERIOD)
    return sales.filter_period(tables(spark, data_dir).trans_lines, start, end)


def filter_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.filter_valid_sales(tables(spark, data_dir).trans_lines)


def sum_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_sales(tables(spark, data_dir))


def restrict_to_displayed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return sales.restrict_to_displayed(t.trans_lines, facings(t))


def attach_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return facings_with_units(tables(spark, data_dir))


def daily_item_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_item_units(tables(spark, data_dir).trans_lines)


def resolve_periods(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Start and end of every request; writes the invalid ones with their reasons."""
    requests = tables(spark, data_dir).period_requests
    storage.write_snapshot(per.invalid_requests(requests), out_dir or storage.table_dir(spark, "invalid_requests", data_dir))
    return per.resolve_periods(requests).drop("reason")


PERIOD = ["store_id", "period_start", "period_end"]


def sales_for_requests(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid units per request and item over each request's own store and period.

    Only lines of requested stores and days are kept, before copies are removed and the
    lines are reduced to totals per store, item, start day and effective end day. Each
    distinct store and period is totalled once, joined on (store_id, start day), and the
    totals then go to every request that asks for them.
    """
    ok = requests.filter(F.col("valid") & (F.col("period_start") <= F.col("period_end"))).select("request_id", *PERIOD)
    days = ok.select(*PERIOD).distinct().withColumn(
        "start_day", F.explode(F.sequence(F.to_date("period_start"), F.to_date("period_end"))))
    asked = days.select("store_id", "start_day").distinct()
    by_day = lines.withColumn("start_day", F.to_date("start_ts")).join(asked, ["store_id", "start_day"], "left_semi")
    per_day = sales.period_day_units(by_day.drop("start_day"))
    joined = per_day.join(days, ["store_id", "start_day"]).filter(F.col("end_day") <= F.to_date("period_end"))
    totals = joined.groupBy(*PERIOD, "item_pk", "item_cpk").agg(
        F.sum("units").cast("decimal(28,3)").alias("units"), F.sum("lines").alias("lines"))
    return ok.join(totals, PERIOD).select("request_id", "store_id", "item_pk", "item_cpk", "units", "lines")


def request_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return sales_for_requests(per.resolve_periods(t.period_requests), t.trans_lines)


# Reference SQL of the jobs above (DuckDB), used by the tests.

_LINE_COLUMNS_SQL = ", ".join(sales.LINE_COLUMNS)
_P0, _P1 = REPORT_PERIOD

INGEST_TRANS_LINES_SQL = f"""
SELECT DISTINCT {_LINE_COLUMNS_SQL}, CAST(end_ts AS DATE) AS sale_date FROM trans_lines
"""

FILTER_STORE_SQL = f"""
SELECT {_LINE_COLUMNS_SQL} FROM trans_lines
WHERE store_id IN (SELECT store_id FROM stores ORDER BY store_id LIMIT 2)
"""

FILTER_PERIOD_SQL = f"""
SELECT {_LINE_COLUMNS_SQL} FROM trans_lines WHERE {rv.period_condition(_P0, _P1)}
"""

FILTER_VALID_SALES_SQL = f"""
SELECT {_LINE_COLUMNS_SQL} FROM trans_lines WHERE {rv.VALID_CONDITION}
"""

SUM_ITEM_SALES_SQL = rv.with_(rv.LINES, rv.ITEM_SALES) + "SELECT * FROM item_sales"

RESTRICT_TO_DISPLAYED_SQL = rv.with_(*rv.FACING_STEPS, rv.LINES) + f"""
SELECT {_LINE_COLUMNS_SQL} FROM lines l
WHERE EXISTS (SELECT 1 FROM facings f WHERE f.match_kind <> 'none' AND f.store_id = l.store_id
              AND f.item_pk = l.item_pk AND f.item_cpk = l.item_cpk)
"""

ATTACH_SALES_SQL = rv.with_(*rv.UNIT_STEPS) + "SELECT * FROM with_units"

DAILY_ITEM_UNITS_SQL = rv.with_(rv.LINES) + f"""
SELECT store_id, item_pk, item_cpk, CAST(end_ts AS DATE) AS sale_date,
       CAST(sum(quantity) AS DECIMAL(28,3)) AS units, count(*) AS lines
FROM lines WHERE {rv.VALID_CONDITION} AND {rv.KEYED_CONDITION}
GROUP BY ALL
"""

RESOLVED_REQUESTS = """
resolved AS (
  SELECT request_id, nk AS norm_kind,
         CASE WHEN valid THEN CAST(CAST(d1 AS DATE) AS TIMESTAMP) END AS period_start,
         CASE WHEN valid THEN CAST(CAST(d2 AS DATE) AS TIMESTAMP) + INTERVAL '23:59:59' END AS period_end,
         valid, store_id
  FROM (
    SELECT *,
      CASE nk WHEN 'year' THEN year IS NOT NULL WHEN 'ytd' THEN as_of IS NOT NULL
              WHEN 'custom' THEN start_date IS NOT NULL AND end_date IS NOT NULL ELSE false END AS valid,
      CASE nk WHEN 'year' THEN make_date(year, 1, 1) WHEN 'ytd' THEN CAST(date_trunc('year', as_of) AS DATE)
              WHEN 'custom' THEN start_date END AS d1,
      CASE nk WHEN 'year' THEN make_date(year, 12, 31) WHEN 'ytd' THEN CAST(as_of - INTERVAL 1 DAY AS DATE)
              WHEN 'custom' THEN end_date END AS d2
    FROM (SELECT *, lower(trim(kind, ' ')) AS nk FROM period_requests)
  )
)"""

RESOLVE_PERIODS_SQL = rv.with_(RESOLVED_REQUESTS) + "SELECT * FROM resolved"

REQUEST_SALES = f"""
request_sales AS (
  SELECT q.request_id, l.store_id, l.item_pk, l.item_cpk,
         CAST(sum(l.quantity) AS DECIMAL(28,3)) AS units, count(*) AS lines
  FROM resolved q JOIN lines l
    ON l.store_id = q.store_id AND l.start_ts >= q.period_start AND l.end_ts <= q.period_end
  WHERE q.valid AND {rv.VALID_CONDITION}
    AND l.item_pk IS NOT NULL AND l.item_cpk IS NOT NULL
  GROUP BY q.request_id, l.store_id, l.item_pk, l.item_cpk
)"""

REQUEST_ITEM_SALES_SQL = rv.with_(RESOLVED_REQUESTS, rv.LINES, REQUEST_SALES) + "SELECT * FROM request_sales"
