"""Streaming and incremental jobs over an extract folder, run until the input is consumed.

Each job reads ``<data_dir>/trans_lines.parquet`` or ``scan_files.parquet`` as a
file stream (in production, the folder the extract lands in), runs with an
available-now trigger so it processes everything delivered and stops, and
returns the table it maintains. Its checkpoints and tables live under the
session's shared folder, so running the job again resumes from where it
stopped and only processes files not seen before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfheat.plans import heatmap as heatmap_plans
from shelfheat.plans import layout as layout_plans
from shelfheat.plans import reference_views as rv
from shelfheat.plans import sales as sales_plans
from shelfheat.plans.common import REPORT_PERIOD, tables
from shelfheat.sources import storage
from shelfheat.sources.tables import table_path
from shelfheat.streaming import heatmap as stream_heatmap
from shelfheat.streaming import layouts, lines, upsert


def _out(spark: SparkSession, job: str, data_dir: str, out_dir: str | None) -> str:
    return out_dir or storage.table_dir(spark, job, data_dir)


def streaming_item_units(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid 2024 units per store and item, maintained from the line stream."""
    out = _out(spark, "streaming_item_units", data_dir, out_dir)
    lines.start_item_units(spark, table_path(data_dir, "trans_lines"), out, REPORT_PERIOD).awaitTermination()
    return lines.current_item_units(spark, out)


def streaming_daily_units(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily units per store and item, each day closing 72 hours after it ends."""
    out = _out(spark, "streaming_daily_units", data_dir, out_dir)
    lines.start_daily_units(spark, table_path(data_dir, "trans_lines"), out).awaitTermination()
    return lines.current_daily_units(spark, out)


def streaming_scan_layouts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each display's current layout, maintained from the stream of export files."""
    out = _out(spark, "streaming_scan_layouts", data_dir, out_dir)
    layouts.start_scan_layouts(spark, table_path(data_dir, "scan_files"), out).awaitTermination()
    return layouts.current_layout(spark, out)


def streaming_shelf_heatmap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every display's 2024 heat-map cells, maintained from the line stream."""
    out = _out(spark, "streaming_shelf_heatmap", data_dir, out_dir)
    t = tables(spark, data_dir)
    lines.start_item_units(spark, table_path(data_dir, "trans_lines"), out, REPORT_PERIOD).awaitTermination()
    return stream_heatmap.publish_cells(spark, t.scan_files, t.item_master, t.alt_codes, out)


def incremental_sales_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store-item-day units merged batch by batch (one batch per posting day)."""
    out = _out(spark, "incremental_sales_upsert", data_dir, out_dir)
    return upsert.incremental_upsert(spark, tables(spark, data_dir).trans_lines, out)


# Reference SQL of the jobs above (DuckDB), used by the tests: once all input
# has arrived, each maintained table equals the batch answer.

STREAMING_ITEM_UNITS_SQL = sales_plans.SUM_ITEM_SALES_SQL
STREAMING_SCAN_LAYOUTS_SQL = layout_plans.DISPLAY_LAYOUT_SQL
STREAMING_SHELF_HEATMAP_SQL = heatmap_plans.SHELF_HEATMAP_SQL
INCREMENTAL_SALES_UPSERT_SQL = sales_plans.DAILY_ITEM_UNITS_SQL

STREAMING_DAILY_UNITS_SQL = rv.with_(rv.LINES) + f"""
SELECT store_id, item_pk, item_cpk, CAST(end_ts AS DATE) AS sale_date,
       CAST(sum(quantity) AS DECIMAL(28,3)) AS units, count(*) AS lines
FROM lines
WHERE {rv.VALID_CONDITION} AND {rv.KEYED_CONDITION}
  AND posted_at < CAST(CAST(end_ts AS DATE) + INTERVAL {lines.CLOSE_AFTER_DAYS} DAY AS TIMESTAMP)
GROUP BY ALL
"""
