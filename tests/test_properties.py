"""Properties of the layout and the grid on generated displays.

Every display here is made up for the test. The layout is checked against a
plain-Python model of the rules: skip the preamble and blank lines, repeat each
scan by its facings, let each marker facing start the next shelf, and number
the products left to right from 1 on every shelf.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfheat.constants import PREAMBLE_LINES, SHELF_MARKERS
from shelfheat.operators import grid, layout
from tests import builders as b

CODES = ["41001", "000000052002", " 63003", "74004 ", "88888", "ABC", "?", "", "77985", "77999", "0077986"]
SETTINGS = settings(max_examples=12, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

scan = st.tuples(st.sampled_from(CODES), st.integers(0, 3), st.booleans())
display_body = st.lists(scan, min_size=0, max_size=14)


def _content(body, crlf: bool, blank_after: int | None, final_end: bool) -> str:
    end = "\r\n" if crlf else "\n"
    lines = [f"preamble {i}" for i in range(PREAMBLE_LINES)]
    for n, (code, facings, extra) in enumerate(body):
        lines.append(f"{code}\t{facings}" + ("\tnote" if extra else ""))
        if blank_after == n:
            lines.append("")
    text = end.join(lines)
    return text + end if final_end else text


def _code(text: str):
    t = text.strip(" ")
    return int(t) if re.fullmatch(r"[0-9]+", t) else None


def model_layout(body):
    """(shelf, slot, scan_code) of every facing, by the layout rules."""
    out, shelf, slots = [], 1, Counter()
    for code_text, facings, _ in body:
        code = _code(code_text)
        for _ in range(facings):
            if code in SHELF_MARKERS:
                shelf += 1
            else:
                slots[shelf] += 1
                out.append((shelf, slots[shelf], code))
    return sorted(out, key=lambda r: (r[0], r[1]))


displays = st.lists(
    st.tuples(display_body, st.booleans(), st.one_of(st.none(), st.integers(0, 13)), st.booleans()),
    min_size=1, max_size=4)


def _scan_files(spark, generated):
    rows = []
    for n, (body, crlf, blank_after, final_end) in enumerate(generated):
        rows.append((n + 1, 11, f"display {n}", dt.datetime(2024, 1, 1, 8, 0),
                     _content(body, crlf, blank_after, final_end)))
    return b.scan_files(spark, rows)


def _laid_out(df):
    got = {}
    for r in df.collect():
        got.setdefault(r["display_id"], []).append((r["shelf"], r["slot"], r["scan_code"]))
    return {k: sorted(v, key=lambda x: (x[0], x[1])) for k, v in got.items()}


@SETTINGS
@given(generated=displays)
def test_layout_matches_the_model(spark, generated):
    got = _laid_out(layout.display_layout(_scan_files(spark, generated)))
    want = {f"display {n}": model_layout(body) for n, (body, *_) in enumerate(generated)}
    want = {k: v for k, v in want.items() if v}
    assert got == want


@SETTINGS
@given(generated=displays, seed=st.integers(0, 1000))
def test_row_order_and_partitioning_change_nothing(spark, generated, seed):
    files = _scan_files(spark, generated)
    rows = files.collect()
    random.Random(seed).shuffle(rows)
    shuffled = spark.createDataFrame(rows, files.schema).repartition(3)
    assert _laid_out(layout.display_layout(shuffled)) == _laid_out(layout.display_layout(files))


@SETTINGS
@given(generated=displays, added=display_body)
def test_adding_a_display_changes_no_other(spark, generated, added):
    before = _laid_out(layout.display_layout(_scan_files(spark, generated)))
    extra = b.scan_files(spark, [(999, 11, "added", dt.datetime(2024, 1, 1, 8, 0),
                                  _content(added, False, None, True))])
    after = _laid_out(layout.display_layout(_scan_files(spark, generated).unionByName(extra)))
    after.pop("added", None)
    assert after == before


@SETTINGS
@given(generated=displays, seed=st.integers(0, 1000))
def test_grid_is_full_and_heat_in_range(spark, generated, seed):
    shelves = layout.display_layout(_scan_files(spark, generated))
    rng = random.Random(seed)
    units = {code: Decimal(rng.randint(-5, 40)) for code in sorted({_code(c) for c in CODES} - {None})}
    facing_rows = [
        (r["store_id"], r["display_id"], r["shelf"], r["slot"], r["scan_code"],
         1, 1, "primary" if r["scan_code"] is not None else "none", None, None, None,
         units.get(r["scan_code"], Decimal(0)))
        for r in shelves.collect()
    ]
    schema = ("store_id BIGINT, display_id STRING, shelf INT, slot INT, scan_code BIGINT, item_pk BIGINT, "
              "item_cpk BIGINT, match_kind STRING, brand STRING, name STRING, size STRING, units DECIMAL(28,3)")
    cells = grid.heatmap_cells(spark.createDataFrame(facing_rows, schema)).collect()

    for display in {r[1] for r in facing_rows}:
        mine = [c for c in cells if c["display_id"] == display]
        facings = [r for r in facing_rows if r[1] == display]
        width = max(r[3] for r in facings)
        occupied = {r[2] for r in facings}
        assert len(mine) == len(occupied) * width
        assert {(c["shelf"], c["slot"]) for c in mine} == {(s, k) for s in occupied for k in range(1, width + 1)}
        assert sum(not c["is_filler"] for c in mine) == len(facings)
        for c in mine:
            if c["is_filler"]:
                assert c["heat"] is None and (c["red"], c["green"], c["blue"]) == (160, 173, 173)
            else:
                assert 0.0 <= c["heat"] <= 1.0
                assert all(0 <= v <= 255 for v in (c["red"], c["green"], c["blue"]))


def test_facing_count_is_the_sum_of_non_marker_facings(spark):
    body = [("41001", 2, False), ("77985", 2, True), ("", 1, False), ("52002", 0, False), ("63003", 3, False)]
    files = _scan_files(spark, [(body, True, 1, False)])
    shelves = layout.display_layout(files)
    assert shelves.count() == sum(f for c, f, _ in body if _code(c) not in SHELF_MARKERS)
    assert shelves.agg(F.max("shelf")).first()[0] == 3
