"""Sales are split over the layouts that were in force, worked out by hand."""

from __future__ import annotations

import datetime as dt

from shelfheat.operators import catalog, history, layout
from tests.builders import PREAMBLE, alt_codes, items, line, lines, scan_files


def test_units_split_over_two_layouts(spark):
    at = lambda day, hour=0: dt.datetime(2024, 5, day, hour)
    exports = layout.exports_in_force(scan_files(spark, [
        (1, 11, "tea", at(2, 9), PREAMBLE + "501\t1\n502\t1\n"),
        (2, 11, "tea", at(10, 15), PREAMBLE + "502\t2\n"),
        (3, 11, "tea", at(20, 8), PREAMBLE + "501\t-1\n"),  # invalid: ends the second layout, has none itself
        (4, 11, "ice", at(10, 12), PREAMBLE + "502\t1\n"),
    ]))
    master = items(spark, [(11, 1, 1, "501", "A", "Tea", "x"), (11, 2, 1, "502", "B", "Ice", "x")])
    found = catalog.facing_identity(
        layout.layouts_of_exports(exports), catalog.build_catalog(master, alt_codes(spark, [])),
        facing_key=["store_id", "display_id", "scan_id", "shelf", "slot"])
    sold = lines(spark, [
        line(1, 11, 2, 1, at(2, 8), at(2, 8)),      # before any layout
        line(2, 11, 2, 2, at(2, 9), at(2, 9)),      # as the first begins
        line(3, 11, 2, 4, at(10, 14), at(10, 16)),  # starts under the first, ends under the second
        line(4, 11, 2, 8, at(10, 15), at(10, 15)), line(4, 11, 2, 8, at(10, 15), at(10, 15)),
        line(5, 11, 2, 16, at(20, 7), at(20, 7)), line(6, 11, 2, 32, at(20, 8), at(20, 8)),
        line(7, 11, 1, 64, at(12), at(12)), line(8, 12, 2, 128, at(12), at(12)),
    ])
    got = history.units_while_in_force(sold, found, exports).collect()
    assert {(row.scan_id, row.item_pk): int(row.units) for row in got} == {(1, 2): 6, (2, 2): 24, (4, 2): 60}
