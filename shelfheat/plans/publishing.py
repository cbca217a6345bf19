"""Publishing jobs: keep written reports up to date at the least cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfheat.functions.periods import year_bounds
from shelfheat.operators import catalog as cat
from shelfheat.operators import grid, publishing, sales
from shelfheat.plans import reference_views as rv
from shelfheat.plans.common import catalog, layout, lit_ts, period_columns, tables
from shelfheat.sources import storage
from shelfheat.sources.tables import SourceTables

PUBLISHED_YEAR, PUBLISHED_AT = 2023, "2024-02-01 00:00:00"


def cells_known_at(t: SourceTables, period: tuple[str, str], known_at: Column | None = None) -> DataFrame:
    """Heat-map cells over ``period`` from the exports and sales lines that had arrived by ``known_at``."""
    lines = t.trans_lines if known_at is None else t.trans_lines.filter(F.col("posted_at") <= known_at)
    facings = cat.facing_identity(layout(t, known_at), catalog(t))
    return grid.heatmap_cells(sales.attach_sales(facings, sales.item_sales_in_period(lines, *period_columns(period))))


def republish_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      year: int = PUBLISHED_YEAR, published_at: str = PUBLISHED_AT) -> DataFrame:
    """Which displays' reports for 2023 changed through late lines and new exports; publishes only those.

    Publishes the reports as they were on 1 February 2024 and then as they are now, which writes just the new
    and changed ones.
    """
    t, period = tables(spark, data_dir), year_bounds(year)
    out = out_dir or storage.table_dir(spark, "republish_reports", data_dir)
    before = storage.replace_table(cells_known_at(t, period, lit_ts(published_at)), f"{out}/cells_before")
    now = storage.replace_table(cells_known_at(t, period), f"{out}/cells_now")
    for cells in (before, now):
        publishing.publish_reports(cells, t.stores, *period_columns(period), f"{out}/reports")
    return publishing.report_changes(before, now)


# Reference SQL of the job above (DuckDB), used by the tests.

_CELLS = ", ".join(entry.strip() for entry in (
    *rv.FACING_STEPS, rv.LINES, rv.item_sales("item_sales", *year_bounds(PUBLISHED_YEAR)), rv.WITH_UNITS, *rv.heat_steps()))

REPUBLISH_REPORTS_SQL = f"""
WITH before AS (
  WITH scan_files AS (SELECT * FROM main.scan_files WHERE exported_at <= TIMESTAMP '{PUBLISHED_AT}'),
       trans_lines AS (SELECT * FROM main.trans_lines WHERE posted_at <= TIMESTAMP '{PUBLISHED_AT}'), {_CELLS}
  SELECT store_id, display_id, shelf, slot, colored AS cell FROM colored
), now AS (
  WITH {_CELLS} SELECT store_id, display_id, shelf, slot, colored AS cell FROM colored
), compared AS (
  SELECT store_id, display_id, count(b.cell) AS old, count(n.cell) AS new, count(*) FILTER (b.cell IS DISTINCT FROM n.cell) AS changed_cells
  FROM before b FULL JOIN now n USING (store_id, display_id, shelf, slot) GROUP BY ALL
)
SELECT store_id, display_id, CASE WHEN old = 0 THEN 'new' WHEN new = 0 THEN 'gone' WHEN changed_cells > 0 THEN 'changed'
                                  ELSE 'unchanged' END AS status, changed_cells FROM compared
"""
