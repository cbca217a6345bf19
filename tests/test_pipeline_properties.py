"""Whole-pipeline properties of the heat map on the smallest extract.

Narrowing the catalog to search hits, or the lines to displayed items, before
the heat map changes nothing; and a display's cells do not depend on any
other display.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfheat.functions.codes import normalize_alt_code, normalize_primary_code
from shelfheat.operators import catalog as cat
from shelfheat.operators import grid, layout, sales
from shelfheat.plans.common import REPORT_PERIOD, period_columns
from shelfheat.sources.tables import SourceTables


def _cells(scan_files, catalog, lines):
    start, end = period_columns(REPORT_PERIOD)
    fac = cat.facing_identity(layout.display_layout(scan_files), catalog)
    return grid.heatmap_cells(sales.attach_sales(fac, sales.item_sales_in_period(lines, start, end)))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_search_or_restriction_first_changes_no_cell(spark, small_dir):
    t = SourceTables(spark, small_dir)
    catalog = cat.build_catalog(t.item_master, t.alt_codes)
    full = _rows(_cells(t.scan_files, catalog, t.trans_lines))

    codes = layout.display_layout(t.scan_files).select("scan_code")
    hits = cat.search_catalog(catalog, codes).select(
        *cat.CATALOG_COLUMNS,
        normalize_primary_code("primary_code").alias("primary_key"),
        normalize_alt_code("alt_code").alias("alt_key"))
    assert hits.count() < catalog.count()
    assert _rows(_cells(t.scan_files, hits, t.trans_lines)) == full

    fac = cat.facing_identity(layout.display_layout(t.scan_files), catalog)
    shown_lines = sales.restrict_to_displayed(t.trans_lines, fac)
    assert shown_lines.count() < t.trans_lines.count()
    assert _rows(_cells(t.scan_files, catalog, shown_lines)) == full


def test_removing_a_display_changes_no_other_display(spark, small_dir):
    t = SourceTables(spark, small_dir)
    catalog = cat.build_catalog(t.item_master, t.alt_codes)
    full = _cells(t.scan_files, catalog, t.trans_lines)
    first = full.select("store_id", "display_id").distinct().orderBy("store_id", "display_id").first()
    gone = (F.col("store_id") == first["store_id"]) & (F.col("display_id") == first["display_id"])

    without = _cells(t.scan_files.filter(~gone), catalog, t.trans_lines)
    assert without.filter(gone).count() == 0
    assert _rows(without) == _rows(full.filter(~gone))
