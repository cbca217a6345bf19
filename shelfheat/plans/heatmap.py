"""Heat-map jobs: coloured shelf-grid cells and HTML reports for every display."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfheat.operators import grid
from shelfheat.operators import periods as per
from shelfheat.operators import report
from shelfheat.operators.layout import DISPLAY, ingest_scan_files
from shelfheat.operators.sales import shuffle_parts
from shelfheat.plans import reference_views as rv
from shelfheat.plans.common import REPORT_PERIOD, facings, facings_with_units, period_columns, tables
from shelfheat.plans.sales import REQUEST_SALES, RESOLVED_REQUESTS, sales_for_requests
from shelfheat.sources import storage
from shelfheat.sources.tables import SourceTables


def cells_for(t: SourceTables, period: tuple[str, str] = REPORT_PERIOD) -> DataFrame:
    """Coloured cells of every display over ``period`` (not written)."""
    return grid.heatmap_cells(facings_with_units(t, period))


def scale_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    heated = grid.scale_heat(facings_with_units(tables(spark, data_dir)))
    return heated.select("store_id", "display_id", "shelf", "slot", "units", "heat")


def heat_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = cells_for(tables(spark, data_dir))
    return cells.select("store_id", "display_id", "shelf", "slot", "is_filler", "heat", "red", "green", "blue")


def shelf_heatmap(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  period: tuple[str, str] = REPORT_PERIOD) -> DataFrame:
    """Cells of every current display over the period; writes the cells table.

    The table is partitioned by store so one store's heat maps are read
    without touching the others. Returns the table as written.
    """
    out = out_dir or storage.table_dir(spark, "heatmap_cells", data_dir)
    t = tables(spark, data_dir)
    # Displays whose export has an invalid facings count have no cells; they are listed beside them.
    storage.write_snapshot(ingest_scan_files(t.scan_files)[1], f"{out}-quarantine")
    cells = cells_for(t, period)
    # One task per store folder: a store's cells are small (its displays), and
    # each folder then gets one file however many tasks computed the cells.
    path = storage.write_snapshot(cells.repartition("store_id"), out, partition_by=["store_id"])
    return storage.read_written(spark, path, cells.schema)


def pivot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.pivot_grid(cells_for(tables(spark, data_dir)))


def format_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.format_cells(cells_for(tables(spark, data_dir)))


def reports_for(t: SourceTables, period: tuple[str, str] = REPORT_PERIOD,
                link_base: str = report.DEFAULT_LINK_BASE) -> DataFrame:
    start, end = period_columns(period)
    markup = report.format_cells(cells_for(t, period), link_base)
    return report.assemble_reports(markup, t.stores, start, end)


def assemble_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports_for(tables(spark, data_dir))


def write_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one HTML document per display; returns (store_id, display_id, html) as written."""
    out = out_dir or storage.table_dir(spark, "heatmap_reports", data_dir)
    return report.read_reports(spark, report.write_reports(reports_for(tables(spark, data_dir)), out))


def shelf_heatmap_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The heat-map report job: cells to one written HTML document per display."""
    return write_reports(spark, data_dir, out_dir)


def request_cells(t: SourceTables, asked: DataFrame | None = None) -> DataFrame:
    """Cells of the requested store's displays for every valid request, or for those ``asked`` names."""
    resolved = per.resolve_periods(t.period_requests)
    if asked is not None:
        resolved = resolved.join(asked, "request_id", "left_semi")
    fac = facings(t).join(resolved.filter("valid").select("request_id", "store_id"), "store_id")
    units = sales_for_requests(resolved, t.trans_lines)
    # Many requests may ask for a store's displays, so their cells keep all parts of the shuffle.
    shown = _attach_request_sales(fac, units).repartition(shuffle_parts(fac), "request_id", *DISPLAY)
    return grid.heatmap_cells(shown, group=["request_id"])


def _attach_request_sales(fac: DataFrame, units: DataFrame) -> DataFrame:
    keys = ["request_id", "store_id", "item_pk", "item_cpk"]
    joined = fac.join(units.select(*keys, F.col("units").alias("_units")), keys, "left")
    value = F.when(F.col("match_kind") == "none", F.lit(0)).otherwise(F.coalesce("_units", F.lit(0)))
    return joined.withColumn("units", value.cast("decimal(28,3)")).drop("_units")


def _write_invalid_requests(t: SourceTables, out: str) -> None:
    storage.write_snapshot(per.invalid_requests(t.period_requests), f"{out}/invalid_requests")


def request_heatmaps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Heat-map cells per valid request; writes cells partitioned by request and the invalid requests."""
    t = tables(spark, data_dir)
    out = out_dir or storage.table_dir(spark, "request_heatmaps", data_dir)
    _write_invalid_requests(t, out)
    cells = request_cells(t)
    # One task per request folder (a request covers one store's displays).
    path = storage.write_snapshot(cells.repartition(shuffle_parts(cells), "request_id"), f"{out}/cells", partition_by=["request_id"])
    return storage.read_written(spark, path, cells.schema)


def request_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One HTML report per valid request and display, for any period a user asks for.

    Writes the reports' table, one document per request and display, and the invalid requests.
    """
    t = tables(spark, data_dir)
    out = out_dir or storage.table_dir(spark, "request_reports", data_dir)
    _write_invalid_requests(t, out)
    reports = report.request_reports(request_cells(t), per.resolve_periods(t.period_requests), t.stores)
    table = storage.replace_table(reports, f"{out}/table")
    storage.write_documents(table, f"{out}/documents", "html", ["request_id", "store_id", "display_id"])
    return table


# Reference SQL of the jobs above (DuckDB), used by the tests.

SCALE_HEAT_SQL = rv.with_(*rv.UNIT_STEPS, rv.heat_steps()[0]) + """
SELECT store_id, display_id, shelf, slot, units, heat FROM heated
"""

HEAT_COLORS_SQL = rv.with_(*rv.CELL_STEPS) + """
SELECT store_id, display_id, shelf, slot, is_filler, heat, red, green, blue FROM colored
"""

SHELF_HEATMAP_SQL = rv.with_(*rv.CELL_STEPS) + "SELECT * FROM colored"

PIVOT_GRID_SQL = rv.with_(*rv.CELL_STEPS) + """
SELECT store_id, display_id, shelf, list(units ORDER BY slot) AS units_by_slot
FROM colored GROUP BY store_id, display_id, shelf
"""


def _escaped(c: str) -> str:
    return (f"replace(replace(replace(replace(COALESCE({c}, ''), '&', '&amp;'), '<', '&lt;'), "
            f"'>', '&gt;'), '\"', '&quot;')")


FORMAT_CELLS_SQL = rv.with_(*rv.CELL_STEPS) + f"""
SELECT store_id, display_id, shelf, slot,
  CASE WHEN is_filler THEN '<span style="background-color:rgba(160,173,173)"></span>'
  ELSE '<span style="background-color:rgba(' || red || ',' || green || ',' || blue || ')"><a href="'
       || '{report.DEFAULT_LINK_BASE}' || item_pk || '%257C' || item_cpk || '"><center>'
       || {_escaped('brand')} || '<br>' || {_escaped('name')} || '<br> ' || {_escaped('size')}
       || '<br>' || CAST(units AS VARCHAR) || '</a></center></span>' END AS cell_html
FROM colored
"""

_REQUEST_UNITS = """
request_units AS (
  SELECT q.request_id, f.store_id, f.display_id, f.shelf, f.slot, f.scan_code, f.item_pk,
         f.item_cpk, f.match_kind, f.brand, f.name, f.size,
         CAST(CASE WHEN f.match_kind = 'none' THEN 0 ELSE COALESCE(s.units, 0) END
              AS DECIMAL(28,3)) AS units
  FROM resolved q JOIN facings f ON f.store_id = q.store_id
  LEFT JOIN request_sales s ON s.request_id = q.request_id AND s.store_id = f.store_id
    AND s.item_pk = f.item_pk AND s.item_cpk = f.item_cpk
  WHERE q.valid
)"""

REQUEST_HEATMAPS_SQL = rv.with_(
    *rv.FACING_STEPS, RESOLVED_REQUESTS, rv.LINES, REQUEST_SALES, _REQUEST_UNITS,
    *rv.heat_steps("request_units", ("request_id",)),
) + "SELECT * FROM colored"
