"""One case per rule of the scan, catalog, sales, period, grid and report steps.

All rows are made up for the tests: store 11, display ``tea``, calendar 2019
unless a case says otherwise.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfheat.functions.codes import normalize_alt_code, normalize_primary_code
from shelfheat.functions.periods import ts_literal, year_bounds
from shelfheat.operators import catalog as cat
from shelfheat.operators import grid, layout, report, sales
from shelfheat.operators import periods as per
from shelfheat.plans.common import period_columns
from shelfheat.sources import schemas
from tests import builders as b

JUNE = (dt.datetime(2019, 6, 1, 10, 0), dt.datetime(2019, 6, 1, 10, 5))


def _layout(spark, body, **kw):
    return [(r["shelf"], r["slot"], r["scan_code"])
            for r in layout.display_layout(b.scan_file(spark, body, **kw)).orderBy("shelf", "slot").collect()]


def _facings(spark, body, item_rows, alt_rows=()):
    catalog = cat.build_catalog(b.items(spark, item_rows), b.alt_codes(spark, list(alt_rows)))
    return cat.facing_identity(layout.display_layout(b.scan_file(spark, body)), catalog)


def _cells_df(spark, body, item_rows, line_rows, alt_rows=()):
    start, end = period_columns(year_bounds(2019))
    totals = sales.item_sales_in_period(b.lines(spark, line_rows), start, end)
    return grid.heatmap_cells(sales.attach_sales(_facings(spark, body, item_rows, alt_rows), totals))


def _cells(spark, body, item_rows, line_rows, alt_rows=()):
    return _cells_df(spark, body, item_rows, line_rows, alt_rows).orderBy("shelf", "slot").collect()


# Scan files


def test_crlf_blank_lines_and_extra_fields_give_the_clean_layout(spark):
    clean = "41001\t2\n77985\t1\n52002\t1\n"
    messy = "41001\t2\tleft end\r\n\r\n77985\t1\r\n52002\t1\tx\ty"
    assert _layout(spark, messy) == _layout(spark, clean) == [(1, 1, 41001), (1, 2, 41001), (2, 1, 52002)]


def test_unusable_code_holds_its_slot_as_unknown(spark):
    fac = _facings(spark, "41001\t1\nABC\t1\n52002\t1\n", [(11, 1, 1, "41001", "A", "a", "1")])
    rows = {r["slot"]: r for r in fac.collect()}
    assert rows[2]["scan_code"] is None and rows[2]["match_kind"] == "none"
    assert (rows[2]["item_pk"], rows[2]["item_cpk"]) == (99999, 99999)
    assert rows[3]["scan_code"] == 52002


def test_newest_export_of_a_display_wins(spark):
    older = (1, 11, "tea", dt.datetime(2019, 1, 1), b.PREAMBLE + "41001\t1\n")
    newer = (2, 11, "tea", dt.datetime(2019, 2, 1), b.PREAMBLE + "52002\t2\n")
    got = layout.display_layout(b.scan_files(spark, [newer, older])).select("scan_code").collect()
    assert [r[0] for r in got] == [52002, 52002]


def test_zero_facings_is_no_facing_and_bad_counts_quarantine_the_display(spark):
    assert _layout(spark, "41001\t0\n52002\t1\n") == [(1, 1, 52002)]
    for bad in ("41001\t-1\n", "41001\t\n", "41001\n"):
        scans, quarantine = layout.ingest_scan_files(b.scan_file(spark, "52002\t1\n" + bad))
        assert scans.count() == 0
        assert [r["display_id"] for r in quarantine.collect()] == ["tea"]


def test_markers_first_last_and_with_count_zero(spark):
    assert _layout(spark, "77985\t1\n41001\t1\n") == [(2, 1, 41001)]
    assert _layout(spark, "41001\t1\n77999\t1\n") == [(1, 1, 41001)]
    assert _layout(spark, "41001\t1\n77985\t0\n52002\t1\n") == [(1, 1, 41001), (1, 2, 52002)]
    assert _layout(spark, "41001\t1\n77985\t2\n52002\t1\n") == [(1, 1, 41001), (3, 1, 52002)]


def test_codes_next_to_the_marker_range_are_products(spark):
    assert _layout(spark, "77984\t1\n78000\t1\n") == [(1, 1, 77984), (1, 2, 78000)]


# Catalog and identity


def test_item_listed_and_sold_only_elsewhere_is_identified_with_zero_units(spark):
    cells = _cells(spark, "41001\t1\n", [(12, 1, 1, "41001", "A", "a", "1")],
                   [b.line(1, 12, 1, 5, *JUNE)])
    assert cells[0]["match_kind"] == "primary" and cells[0]["item_pk"] == 1
    assert cells[0]["units"] == Decimal("0")


def test_substring_hit_is_a_candidate_but_not_a_match(spark):
    catalog = cat.build_catalog(b.items(spark, [(11, 6, 1, "1520029", "F", "f", "1")]), b.alt_codes(spark, []))
    codes = spark.createDataFrame([(52002,)], "scan_code BIGINT")
    assert [r["item_pk"] for r in cat.search_catalog(catalog, codes).collect()] == [6]
    fac = _facings(spark, "52002\t1\n", [(11, 6, 1, "1520029", "F", "f", "1")])
    assert fac.first()["match_kind"] == "none"


def test_unusable_primary_and_alternate_codes(spark):
    df = spark.createDataFrame([("",), ("12X",), ("12.5",), ("9" * 20,), (None,), (" 0041001 ",)], "c STRING")
    assert [r[0] for r in df.select(normalize_primary_code("c")).collect()] == [None] * 5 + [41001]
    alts = spark.createDataFrame([("A007-9",), ("ABC",), ("CS 50043042569/9",)], "c STRING")
    assert [r[0] for r in alts.select(normalize_alt_code("c")).collect()] == [7, None, 50043042569]


def test_item_with_two_alternates_scanned_by_primary_gives_one_row_per_facing(spark):
    fac = _facings(spark, "41001\t2\n", [(11, 1, 1, "41001", "A", "a", "1")],
                   [(1, 1, "X111"), (1, 1, "Y222")])
    assert fac.count() == 2


def test_shared_code_resolves_to_the_first_item(spark):
    fac = _facings(spark, "41001\t1\n", [(11, 2, 1, "41001", "B", "b", "1"), (11, 1, 1, "41001", "A", "a", "1")])
    row = fac.first()
    assert (row["item_pk"], row["item_cpk"]) == (1, 1)


def test_primary_match_borrows_missing_labels_from_the_alternate_match(spark):
    fac = _facings(spark, "41001\t1\n", [(11, 1, 1, "41001", None, "a", "1"), (11, 2, 1, "7", "Bee", "b", "2")],
                   [(2, 1, "A41001")])
    row = fac.first()
    assert (row["item_pk"], row["brand"], row["match_kind"]) == (1, "Bee", "primary")


def test_unknown_product_never_takes_sales_of_the_sentinel_key(spark):
    cells = _cells(spark, "88888\t1\n41001\t1\n", [(11, 1, 1, "41001", "A", "a", "1")],
                   [b.line(1, 11, 99999, 50, *JUNE, item_cpk=99999), b.line(2, 11, 1, 3, *JUNE)])
    assert cells[0]["match_kind"] == "none" and cells[0]["units"] == Decimal("0")


# Sales and periods


def test_null_void_flag_drops_the_line_and_null_quantities_give_zero(spark):
    items = [(11, 1, 1, "41001", "A", "a", "1"), (11, 2, 1, "52002", "B", "b", "1")]
    cells = _cells(spark, "41001\t1\n52002\t1\n", items, [
        b.line(1, 11, 1, 5, *JUNE, line_void=None),
        b.line(2, 11, 1, 2, *JUNE),
        b.line(3, 11, 2, None, *JUNE),
    ])
    assert [c["units"] for c in cells] == [Decimal("2"), Decimal("0")]


def _requests(spark, rows):
    return per.resolve_periods(spark.createDataFrame(rows, schemas.PERIOD_REQUESTS)).orderBy("request_id").collect()


def test_year_to_date_ends_the_day_before(spark):
    r = _requests(spark, [(1, "ytd", None, None, None, dt.date(2020, 3, 1), 11)])[0]
    assert (r["period_start"], r["period_end"]) == (dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 29, 23, 59, 59))


def test_empty_and_reversed_periods_match_no_sales(spark):
    reqs = _requests(spark, [
        (1, "YTD ", None, None, None, dt.date(2020, 1, 1), 11),
        (2, "custom", None, dt.date(2020, 5, 1), dt.date(2020, 4, 1), None, 11),
    ])
    lines = b.lines(spark, [b.line(1, 11, 1, 5, dt.datetime(2019, 12, 31, 9), dt.datetime(2019, 12, 31, 9, 5)),
                            b.line(2, 11, 1, 5, dt.datetime(2020, 4, 15, 9), dt.datetime(2020, 4, 15, 9, 5))])
    for r in reqs:
        assert r["valid"] and r["period_end"] < r["period_start"]
        got = sales.filter_period(lines, ts_literal(r["period_start"]), ts_literal(r["period_end"]))
        assert got.count() == 0


def test_every_facing_shows_the_whole_total(spark):
    cells = _cells(spark, "41001\t3\n", [(11, 1, 1, "41001", "A", "a", "1")],
                   [b.line(1, 11, 1, 4, *JUNE), b.line(2, 11, 1, 5, *JUNE)])
    assert [c["units"] for c in cells] == [Decimal("9")] * 3


def test_both_key_parts_identify_the_sales(spark):
    items = [(11, 1, 1, "41001", "A", "a", "1"), (11, 1, 2, "41002", "A", "a2", "1")]
    cells = _cells(spark, "41001\t1\n41002\t1\n", items,
                   [b.line(1, 11, 1, 3, *JUNE, item_cpk=1), b.line(2, 11, 1, 8, *JUNE, item_cpk=2)])
    assert [c["units"] for c in cells] == [Decimal("3"), Decimal("8")]


# Grid and report


def test_display_of_markers_only_has_no_cells_and_no_report(spark):
    cells = grid.heatmap_cells(sales.attach_sales(
        _facings(spark, "77985\t1\n77986\t2\n", [(11, 1, 1, "41001", "A", "a", "1")]),
        sales.item_sales_in_period(b.lines(spark, []), *period_columns(year_bounds(2019)))))
    assert cells.count() == 0
    stores = spark.createDataFrame([(11, "Main")], schemas.STORES)
    start, end = period_columns(year_bounds(2019))
    assert report.assemble_reports(report.format_cells(cells), stores, start, end).count() == 0


def test_heat_scale_flat_and_spread(spark):
    items = [(11, 1, 1, "41001", "A", "a", "1"), (11, 2, 1, "52002", "B", "b", "1"), (11, 3, 1, "63003", "C", "c", "1")]
    flat = _cells(spark, "41001\t2\n", items[:1], [b.line(1, 11, 1, 4, *JUNE)])
    assert [c["heat"] for c in flat] == [0.5, 0.5]
    spread = _cells(spark, "41001\t1\n52002\t1\n63003\t1\n", items,
                    [b.line(1, 11, 1, -2, *JUNE), b.line(2, 11, 3, 6, *JUNE)])
    assert [c["heat"] for c in spread] == [0.0, 0.25, 1.0]


def test_filler_is_grey_beside_the_red_lowest_seller(spark):
    items = [(11, 1, 1, "41001", "A", "a", "1"), (11, 2, 1, "52002", "B", "b", "1")]
    cells = _cells(spark, "41001\t2\n77985\t1\n52002\t1\n", items,
                   [b.line(1, 11, 1, 9, *JUNE), b.line(2, 11, 2, 1, *JUNE)])
    second_shelf = [c for c in cells if c["shelf"] == 2]
    assert [(c["is_filler"], c["red"], c["green"], c["blue"]) for c in second_shelf] == [
        (False, 165, 0, 38), (True, 160, 173, 173)]


def test_labels_are_escaped_and_missing_ones_are_empty(spark):
    cells = _cells_df(spark, "41001\t1\n", [(11, 1, 1, "41001", None, "<b>&", None)], [b.line(1, 11, 1, 2, *JUNE)])
    html = report.format_cells(cells).first()["cell_html"]
    assert "&lt;b&gt;&amp;" in html and "<b>&" not in html
    assert "nan" not in html and "None" not in html
    assert '<center><br>&lt;b&gt;&amp;<br> <br>2.000</a>' in html


# Layout resets


def test_layout_change_impact_by_hand(spark):
    import tempfile

    from shelfheat.plans import merchandising

    folder = tempfile.mkdtemp(prefix="shelfheat-reset-")
    old = (1, 11, "tea", dt.datetime(2024, 3, 1, 8), b.PREAMBLE + "41001\t2\n52002\t1\n")
    new = (2, 11, "tea", dt.datetime(2024, 3, 10, 8), b.PREAMBLE + "41001\t2\n63003\t3\n")
    b.scan_files(spark, [old, new]).write.parquet(f"{folder}/scan_files.parquet")
    b.items(spark, [(11, 1, 1, "41001", "A", "a", "1"), (11, 2, 1, "52002", "B", "b", "1"),
                    (11, 3, 1, "99", "C", "c", "1")]).write.parquet(f"{folder}/item_master.parquet")
    b.alt_codes(spark, [(3, 1, "A63003")]).write.parquet(f"{folder}/alt_codes.parquet")

    def at(day, hour=10):
        start = dt.datetime(2024, 3, day, hour)
        return start, start + dt.timedelta(minutes=3)

    b.lines(spark, [
        b.line(1, 11, 1, 4, *at(9)),             # day before the reset
        b.line(2, 11, 1, 6, *at(10)),            # reset day: in neither window
        b.line(3, 11, 1, 5, *at(11)),            # day after
        b.line(4, 11, 3, 7, *at(12)),
        b.line(5, 11, 2, 9, *at(1, 9)),          # nine days before
        b.line(6, 11, 1, 100, *at(13), line_void=1),
        b.line(7, 11, 1, 1, dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 1, 9, 1)),  # outside the window
    ]).write.parquet(f"{folder}/trans_lines.parquet")

    rows = {r["item_pk"]: r for r in merchandising.layout_change_impact(spark, folder, window_days=28).collect()}
    assert set(rows) == {1, 2, 3}
    one, two, three = rows[1], rows[2], rows[3]
    assert (one["old_facings"], one["new_facings"], one["change"]) == (2, 2, "same")
    assert (two["change"], three["change"]) == ("removed", "added")
    assert one["reset_date"] == dt.date(2024, 3, 10)
    assert (one["units_before"], one["units_after"]) == (Decimal("4"), Decimal("5"))
    assert (two["units_before"], two["units_after"]) == (Decimal("9"), Decimal("0"))
    assert (three["units_before"], three["units_after"]) == (Decimal("0"), Decimal("7"))
    # The store's lines run from 1 January to 13 March (the voided line still shows the extract's span).
    assert (one["days_before"], one["days_after"]) == (28, 3)


def test_facing_elasticity_by_hand(spark):
    import tempfile

    from shelfheat.plans import merchandising

    folder = tempfile.mkdtemp(prefix="shelfheat-elasticity-")
    # Item 1 gets 1, 2 and 4 facings in stores 21, 22 and 23 and sells 3, 5 and 9:
    # units = 1 + 2 * facings exactly. Item 2 has one facing everywhere.
    exports = [(n, store, "tea", dt.datetime(2024, 1, 1), b.PREAMBLE + f"41001\t{f}\n52002\t1\n")
               for n, (store, f) in enumerate([(21, 1), (22, 2), (23, 4)], start=1)]
    b.scan_files(spark, exports).write.parquet(f"{folder}/scan_files.parquet")
    b.items(spark, [(21, 1, 1, "41001", "A", "a", "1"), (21, 2, 1, "52002", "B", "b", "1")]
            ).write.parquet(f"{folder}/item_master.parquet")
    b.alt_codes(spark, []).write.parquet(f"{folder}/alt_codes.parquet")
    sold = [(21, 3), (22, 5), (23, 9)]
    june = (dt.datetime(2024, 6, 1, 10), dt.datetime(2024, 6, 1, 10, 5))
    b.lines(spark, [b.line(n, store, 1, q, *june) for n, (store, q) in enumerate(sold, start=1)]
            ).write.parquet(f"{folder}/trans_lines.parquet")

    rows = {r["item_pk"]: r for r in merchandising.facing_elasticity(spark, folder).collect()}
    one, two = rows[1], rows[2]
    assert (one["stores"], one["min_facings"], one["max_facings"]) == (3, 1, 4)
    assert one["units"] == Decimal("17")
    assert one["units_per_facing"] == round(17 / 7, 6)
    assert (one["units_per_extra_facing"], one["base_units"], one["fit_r2"]) == (2.0, 1.0, 1.0)
    assert two["units"] == Decimal("0") and two["units_per_extra_facing"] is None


def test_stale_layouts_by_hand(spark):
    import tempfile

    from shelfheat.plans import quality

    folder = tempfile.mkdtemp(prefix="shelfheat-stale-")
    exports = [
        (1, 11, "fresh", dt.datetime(2024, 3, 1), b.PREAMBLE + "41001\t1\n52002\t1\n"),
        (2, 11, "quiet", dt.datetime(2024, 3, 1), b.PREAMBLE + "52002\t1\n63003\t1\n88888\t1\n"),
        (3, 11, "broken", dt.datetime(2024, 3, 1), b.PREAMBLE + "41001\t-1\n"),
    ]
    b.scan_files(spark, exports).write.parquet(f"{folder}/scan_files.parquet")
    b.items(spark, [(11, 1, 1, "41001", "A", "a", "1"), (11, 2, 1, "52002", "B", "b", "1"),
                    (11, 3, 1, "63003", "C", "c", "1")]).write.parquet(f"{folder}/item_master.parquet")
    b.alt_codes(spark, []).write.parquet(f"{folder}/alt_codes.parquet")
    day = dt.datetime(2024, 4, 20, 10)
    b.lines(spark, [
        b.line(1, 11, 1, 2, day, day + dt.timedelta(minutes=2)),
        b.line(2, 11, 2, 1, day, day + dt.timedelta(minutes=2)),
        b.line(3, 11, 3, 5, dt.datetime(2024, 2, 1, 10), dt.datetime(2024, 2, 1, 10, 2)),  # not recent
    ]).write.parquet(f"{folder}/trans_lines.parquet")

    rows = {r["display_id"]: r for r in quality.stale_layouts(spark, folder).collect()}
    fresh, quiet, broken = rows["fresh"], rows["quiet"], rows["broken"]
    assert fresh["data_through"] == dt.date(2024, 4, 20) and fresh["age_days"] == 50
    assert (fresh["items"], fresh["unsold_items"], fresh["needs_rescan"]) == (2, 0, False)
    assert (quiet["facings"], quiet["unknown_facings"], quiet["items"], quiet["unsold_items"]) == (3, 1, 2, 1)
    assert quiet["unsold_share"] == 0.5 and quiet["needs_rescan"] is False
    assert (broken["valid"], broken["facings"], broken["needs_rescan"]) == (False, 0, True)
    assert broken["unsold_share"] is None


def test_every_export_is_compared_with_the_one_before(spark):
    exports = [
        (1, 11, "tea", dt.datetime(2024, 1, 1), b.PREAMBLE + "41001\t2\n52002\t1\n"),
        (3, 11, "tea", dt.datetime(2024, 6, 1), b.PREAMBLE + "41001\t1\n52002\t1\n63003\t2\n"),
        (2, 11, "tea", dt.datetime(2024, 3, 1), b.PREAMBLE + "41001\t2\n52002\t1\n"),
        (4, 11, "other", dt.datetime(2024, 6, 1), b.PREAMBLE + "41001\t1\n"),
    ]
    got = sorted((r["scan_id"], r["prev_scan_id"], r["scan_code"], r["old_facings"], r["new_facings"], r["change"])
                 for r in layout.export_history_changes(b.scan_files(spark, exports)).collect())
    # Export 2 repeats export 1 exactly; export 3 changes two codes against export 2.
    assert got == [(3, 2, 41001, 2, 1, "changed"), (3, 2, 63003, 0, 2, "added")]


def test_shelf_height_units_split_by_facings(spark):
    import tempfile

    from shelfheat.plans import merchandising

    folder = tempfile.mkdtemp(prefix="shelfheat-height-")
    body = "41001\t2\n77985\t1\n41001\t1\n52002\t1\n88888\t1\n"
    b.scan_files(spark, [(1, 11, "tea", dt.datetime(2024, 1, 1), b.PREAMBLE + body)]
                 ).write.parquet(f"{folder}/scan_files.parquet")
    b.items(spark, [(11, 1, 1, "41001", "A", "a", "1"), (11, 2, 1, "52002", "B", "b", "1")]
            ).write.parquet(f"{folder}/item_master.parquet")
    b.alt_codes(spark, []).write.parquet(f"{folder}/alt_codes.parquet")
    june = (dt.datetime(2024, 6, 1, 10), dt.datetime(2024, 6, 1, 10, 5))
    b.lines(spark, [b.line(1, 11, 1, 9, *june), b.line(2, 11, 2, 3, *june)]
            ).write.parquet(f"{folder}/trans_lines.parquet")

    rows = {r["shelf"]: r for r in merchandising.shelf_height_units(spark, folder).collect()}
    # Item 1 (9 units) has two facings on shelf 1 and one on shelf 2; item 2 (3 units) is on shelf 2.
    assert (rows[1]["facings"], rows[1]["items"], rows[1]["units"], rows[1]["unit_share"]) == (2, 1, 6.0, 0.5)
    assert (rows[2]["facings"], rows[2]["unknown_facings"], rows[2]["items"], rows[2]["units"]) == (2, 1, 2, 6.0)
    assert rows[2]["units_per_facing"] == 3.0 and rows[2]["unit_share"] == 0.5


def test_display_sales_trend_by_hand(spark):
    import tempfile

    from shelfheat.plans import merchandising

    folder = tempfile.mkdtemp(prefix="shelfheat-trend-")
    b.scan_files(spark, [(1, 11, "tea", dt.datetime(2024, 1, 1), b.PREAMBLE + "41001\t1\n")]
                 ).write.parquet(f"{folder}/scan_files.parquet")
    b.items(spark, [(11, 1, 1, "41001", "A", "a", "1")]).write.parquet(f"{folder}/item_master.parquet")
    b.alt_codes(spark, []).write.parquet(f"{folder}/alt_codes.parquet")
    # Week w (from Monday 1 July 2024) sells 10 + w units, on its Wednesday.
    lines = []
    for w in range(26):
        day = dt.datetime(2024, 7, 3, 10) + dt.timedelta(days=7 * w)
        lines.append(b.line(w + 1, 11, 1, 10 + w, day, day + dt.timedelta(minutes=2)))
    b.lines(spark, lines).write.parquet(f"{folder}/trans_lines.parquet")

    row = merchandising.display_sales_trend(spark, folder).first()
    assert (row["weeks"], row["mean_weekly_units"], row["slope_per_week"], row["fit_r2"]) == (26, 22.5, 1.0, 1.0)
    assert row["relative_slope"] == round(1 / 22.5, 6) and row["trend"] == "rising"


def test_longest_sales_gaps_by_hand(spark):
    import tempfile

    from shelfheat.plans import quality

    folder = tempfile.mkdtemp(prefix="shelfheat-gaps-")
    b.scan_files(spark, [(1, 11, "tea", dt.datetime(2024, 1, 1), b.PREAMBLE + "41001\t1\n52002\t1\n63003\t1\n")]
                 ).write.parquet(f"{folder}/scan_files.parquet")
    b.items(spark, [(11, 1, 1, "41001", "A", "a", "1"), (11, 2, 1, "52002", "B", "b", "1"),
                    (11, 3, 1, "63003", "C", "c", "1")]).write.parquet(f"{folder}/item_master.parquet")
    b.alt_codes(spark, []).write.parquet(f"{folder}/alt_codes.parquet")

    def sale(n, item, day, q):
        start = dt.datetime.combine(day, dt.time(10))
        return b.line(n, 11, item, q, start, start + dt.timedelta(minutes=2))

    rows = [sale(1, 1, dt.date(2024, 7, 1), 1), sale(2, 1, dt.date(2024, 7, 2), 1)]
    day, n = dt.date(2024, 1, 1), 3
    while day.year == 2024:
        if not dt.date(2024, 3, 1) <= day <= dt.date(2024, 3, 10):
            rows.append(sale(n, 3, day, 2))
            n += 1
        day += dt.timedelta(days=1)
    b.lines(spark, rows).write.parquet(f"{folder}/trans_lines.parquet")

    got = {r["item_pk"]: r for r in quality.longest_sales_gaps(spark, folder).collect()}
    # Item 1: 182 days before 1 July and 182 after 2 July; the earlier gap is kept.
    assert (got[1]["sale_days"], got[1]["longest_gap_days"]) == (2, 182)
    assert (got[1]["gap_start"], got[1]["gap_end"], got[1]["suspect"]) == (dt.date(2024, 1, 1), dt.date(2024, 6, 30), False)
    # Item 2 never sold: the whole year.
    assert (got[2]["sale_days"], got[2]["longest_gap_days"], got[2]["gap_start"]) == (0, 366, dt.date(2024, 1, 1))
    # Item 3 sells two a day but stopped for ten days in March.
    assert (got[3]["sale_days"], got[3]["longest_gap_days"]) == (356, 10)
    assert got[3]["gap_start"] == dt.date(2024, 3, 1) and got[3]["suspect"] is True
    assert got[3]["avg_daily_units"] == round(712 / 366, 6)
