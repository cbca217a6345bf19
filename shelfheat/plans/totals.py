"""Jobs that total sales once so that many questions can be answered from the totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfheat.operators import levels, running, sales
from shelfheat.operators import periods as per
from shelfheat.plans import reference_views as rv
from shelfheat.plans.common import facings_with_units, tables
from shelfheat.sources import storage


def running_item_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running sales totals per item; also answers every valid period request from them.

    Writes three tables: running_totals, lines_set_apart (sales that cross a day's end, which a
    period may leave out) and request_sales. Returns the running totals as written.
    """
    t = tables(spark, data_dir)
    out = out_dir or storage.table_dir(spark, "running_item_totals", data_dir)
    within_days, set_apart = running.split_lines(t.trans_lines)
    totals = storage.replace_table(running.running_totals(within_days), f"{out}/running_totals")
    set_apart = storage.replace_table(set_apart, f"{out}/lines_set_apart")
    answers = running.sales_of_requests(per.resolve_periods(t.period_requests), totals, set_apart)
    storage.write_snapshot(answers, f"{out}/request_sales")
    return totals.select(*sales.SALE_KEY, "sale_date", "running_units", "running_lines")


def sales_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facings, items and units of the chain and of each region, store, display and shelf, to drill down.

    Regions are compared without case and surrounding blanks; stores without one form a region of their own.
    """
    t = tables(spark, data_dir)
    name = F.lower(F.trim("region"))
    regions = t.store_profiles.select("store_id", F.when(name != "", name).alias("region"))
    return levels.totals_by_level(facings_with_units(t).join(regions, "store_id", "left"))


# Reference SQL of the jobs above (DuckDB), used by the tests.

RUNNING_ITEM_TOTALS_SQL = rv.with_(rv.LINES) + f"""
, daily AS (
  SELECT store_id, item_pk, item_cpk, CAST(end_ts AS DATE) AS sale_date, sum(quantity) AS units, count(*) AS lines
  FROM lines WHERE {rv.VALID_CONDITION} AND {rv.KEYED_CONDITION}
   AND CAST(start_ts AS DATE) = CAST(end_ts AS DATE) AND end_ts <= CAST(end_ts AS DATE) + INTERVAL '23:59:59'
  GROUP BY ALL
)
SELECT store_id, item_pk, item_cpk, sale_date, CAST(COALESCE(sum(units) OVER w, 0) AS DECIMAL(28,3)) AS running_units,
       CAST(sum(lines) OVER w AS BIGINT) AS running_lines
FROM daily WINDOW w AS (PARTITION BY store_id, item_pk, item_cpk ORDER BY sale_date)
"""

_LEVEL_COLUMNS = ["region", "store_id", "display_id", "shelf"]


def _level_sql(level: str, depth: int) -> str:
    """One level as a query of its own."""
    kept = _LEVEL_COLUMNS[:depth]
    columns = ", ".join(c if c in kept else f"NULL AS {c}" for c in _LEVEL_COLUMNS)
    same = " AND ".join(["true", *(f"i.{c} IS NOT DISTINCT FROM g.{c}" for c in kept)])
    once = ", ".join(dict.fromkeys([*kept, "store_id", "item_pk", "item_cpk"]))
    grouped = f"GROUP BY {', '.join(kept)}" if kept else ""
    return f"""
SELECT '{level}' AS level, {columns}, g.facings, g.items, CAST(COALESCE(
         (SELECT sum(i.units) FROM (SELECT DISTINCT {once}, units FROM placed WHERE match_kind <> 'none') i WHERE {same}), 0)
       AS DECIMAL(28,3)) AS units
FROM (SELECT {"".join(c + ", " for c in kept)}count(*) AS facings,
             count(DISTINCT (item_pk, item_cpk)) FILTER (match_kind <> 'none') AS items FROM placed {grouped}) g
WHERE g.facings > 0"""


SALES_TOTALS_BY_LEVEL_SQL = rv.with_(*rv.UNIT_STEPS) + """
, placed AS (
  SELECT u.*, NULLIF(lower(trim(p.region, ' ')), '') AS region FROM with_units u LEFT JOIN store_profiles p ON p.store_id = u.store_id
)""" + "UNION ALL".join(_level_sql(level, depth) for depth, level in enumerate(["chain", "region", "store", "display", "shelf"]))
