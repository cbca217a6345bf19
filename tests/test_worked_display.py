"""End to end on one small display whose every cell is worked out by hand.

Store 11, display ``tea``, calendar year 2019. All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfheat.functions.periods import year_bounds
from shelfheat.operators import catalog as cat
from shelfheat.operators import grid, layout, report, sales
from shelfheat.plans.common import period_columns
from tests import builders as b

BODY = (
    "000000041001\t2\tx\n"
    "52002\t1\tx\n"
    "77985\t1\tx\n"
    "63003\t1\tx\n"
    "88888\t1\tx\n"
    "74004\t2\tx\n"
    "77986\t2\tx\n"
    "41001\t1\tx\n"
    "95005\t0\tx\n"
)

JUNE = (dt.datetime(2019, 6, 1, 10, 0), dt.datetime(2019, 6, 1, 10, 5))


@pytest.fixture(scope="module")
def cells(spark):
    scans = b.scan_file(spark, BODY)
    items = b.items(spark, [
        (11, 1, 1, "000000041001", "Acme", "Green Tea", "20 ct"),
        (12, 1, 1, "000000041001", "Acme", "Green Tea", "20 ct"),
        (11, 2, 1, "52002", "Birch", "Chai", "16 ct"),
        (11, 3, 1, "30003", "Cedar", "Mint & Lime", "50 g"),
        (12, 4, 1, "74004", "Dune", "Rooibos", "100 g"),
        (11, 5, 1, "95005", "Elm", "Oolong", "80 g"),
        (11, 6, 1, "1520029", "Fir", "Decoy", "1 ct"),
    ])
    alts = b.alt_codes(spark, [(3, 1, "A63003-9")])
    lines = b.lines(spark, [
        b.line(1, 11, 1, 6, dt.datetime(2019, 1, 1, 0, 0), dt.datetime(2019, 1, 1, 0, 1)),
        b.line(2, 11, 1, 4, dt.datetime(2019, 12, 31, 23, 58), dt.datetime(2019, 12, 31, 23, 59, 59)),
        b.line(3, 11, 2, 7, *JUNE),
        b.line(4, 11, 2, -2, *JUNE),
        b.line(5, 11, 3, 2.5, *JUNE),
        b.line(6, 12, 1, 100, *JUNE),
        b.line(7, 11, 1, 100, *JUNE, line_type=4),
        b.line(8, 11, 1, 100, *JUNE, line_void=1),
        b.line(9, 11, 1, 100, *JUNE, txn_void=1),
        b.line(10, 11, 1, 100, *JUNE, line_type=None),
        b.line(11, 11, 1, 100, dt.datetime(2018, 12, 31, 23, 59), dt.datetime(2019, 1, 1, 0, 1)),
        b.line(12, 11, 1, 100, dt.datetime(2019, 12, 31, 23, 59), dt.datetime(2019, 12, 31, 23, 59, 59, 500000)),
        b.line(13, 11, 6, 100, *JUNE),
        # A repeated delivery of line 3 counts once.
        b.line(3, 11, 2, 7, *JUNE),
    ])
    start, end = period_columns(year_bounds(2019))
    facings = cat.facing_identity(layout.display_layout(scans), cat.build_catalog(items, alts))
    totals = sales.item_sales_in_period(lines, start, end)
    return grid.heatmap_cells(sales.attach_sales(facings, totals))


EXPECTED = [
    # shelf, slot, scan_code, item_pk, match_kind, units, heat, rgb
    (1, 1, 41001, 1, "primary", "10.000", 1.0, (0, 104, 55)),
    (1, 2, 41001, 1, "primary", "10.000", 1.0, (0, 104, 55)),
    (1, 3, 52002, 2, "primary", "5.000", 0.5, (254, 254, 189)),
    (1, 4, None, None, None, None, None, (160, 173, 173)),
    (2, 1, 63003, 3, "alternate", "2.500", 0.25, (248, 142, 82)),
    (2, 2, 88888, 99999, "none", "0.000", 0.0, (165, 0, 38)),
    (2, 3, 74004, 4, "primary", "0.000", 0.0, (165, 0, 38)),
    (2, 4, 74004, 4, "primary", "0.000", 0.0, (165, 0, 38)),
    (4, 1, 41001, 1, "primary", "10.000", 1.0, (0, 104, 55)),
    (4, 2, None, None, None, None, None, (160, 173, 173)),
    (4, 3, None, None, None, None, None, (160, 173, 173)),
    (4, 4, None, None, None, None, None, (160, 173, 173)),
]


def test_cells_match_hand_worked_grid(cells):
    got = sorted(
        (r.shelf, r.slot, r.scan_code, r.item_pk, r.match_kind,
         None if r.units is None else str(r.units), r.heat, (r.red, r.green, r.blue))
        for r in cells.collect())
    assert got == EXPECTED


def test_fillers_have_no_item_columns(cells):
    for r in cells.filter("is_filler").collect():
        assert (r.scan_code, r.item_pk, r.item_cpk, r.match_kind, r.brand, r.units, r.heat) == (None,) * 7


def test_report_escapes_labels_and_orders_cells(spark, cells):
    stores = spark.createDataFrame([(11, "Calgary Tea House  ")], "store_id BIGINT, title STRING")
    start, end = period_columns(year_bounds(2019))
    html = report.assemble_reports(report.format_cells(cells), stores, start, end).collect()
    assert len(html) == 1
    doc = html[0].html
    assert "Mint &amp; Lime" in doc and "Mint & Lime" not in doc
    assert "<h1>Calgary Tea House · " in doc and "2019-01-01 to 2019-12-31" in doc
    assert "grid-template-columns: repeat(4, " in doc
    # Row-major order: shelf 1's four cells come before shelf 2's first.
    assert doc.index("Green Tea") < doc.index("Chai") < doc.index("Mint &amp; Lime")
    assert doc.count("<span") == 12
    assert "%257C" in doc and "<br>2.500</a>" in doc


def test_pivot_has_equal_width_rows(cells):
    rows = {r.shelf: r.units_by_slot for r in grid.pivot_grid(cells).collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[1] == [Decimal("10.000"), Decimal("10.000"), Decimal("5.000"), None]
    assert all(len(v) == 4 for v in rows.values())
