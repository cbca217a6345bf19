"""Placement jobs on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

from shelfheat.operators import catalog as cat
from shelfheat.plans import placement
from tests import builders as b

ITEMS = "store_id long, display_id string, item_pk long, item_cpk long, facings long, units decimal(28,3)"


def _one_at_a_time(items):
    """Facings by item, each spare one given to the greatest units per facing so far."""
    planned = {key: 1 for key, _, _ in items}
    for _ in range(sum(facings for _, facings, _ in items) - len(items)):
        _, _, key = min((-Fraction(max(units, 0)) / planned[key], planned[key], key) for key, _, units in items)
        planned[key] += 1
    return planned


def test_facings_are_shared_out_one_at_a_time(spark):
    draw, displays = random.Random(8), {}
    for k in range(60):
        sizes = [0, 0, 1, 3] if k % 3 else [0]
        units = [Decimal(draw.choice([*sizes, draw.randint(-5, 3000)])) / draw.choice([1, 1, 8]) for _ in range(draw.randint(1, 9))]
        displays[f"d{k}"] = [((n // 2, n % 2), draw.randint(1, draw.choice([2, 40])), u) for n, u in enumerate(units)]
    # One seller takes nearly all of a very long display.
    displays["long"] = [((1, 1), 3000, Decimal(10) ** 9), ((1, 2), 1, Decimal(1)), ((1, 3), 5, Decimal(0))]
    rows = [(1, name, *key, facings, units) for name, items in displays.items() for key, facings, units in items]
    found = placement.share_out(spark.createDataFrame(rows, ITEMS)).collect()
    assert len(found) == len(rows)
    for name, items in displays.items():
        own = {(r.item_pk, r.item_cpk): r for r in found if r.display_id == name}
        assert {key: r.planned_facings for key, r in own.items()} == _one_at_a_time(items), name
        assert sum(r.change for r in own.values()) == 0


def test_neighbours_of_a_removed_item(spark):
    day = dt.datetime(2024, 3, 10, 9)
    first = "101\t1\n102\t2\n77985\t1\n103\t1\n"
    files = b.scan_files(spark, [
        (1, 11, "tea", day - dt.timedelta(days=90), b.PREAMBLE + first),
        (2, 11, "tea", day - dt.timedelta(days=5), b.PREAMBLE + "101\t-1\n"),  # invalid, so skipped
        (3, 11, "tea", day, b.PREAMBLE + "102\t3\n77985\t1\n103\t1\n"),
    ])
    items = b.items(spark, [(11, k, 1, str(100 + k), None, None, None) for k in (1, 2, 3)])
    sold = [(1, -1, 4), (2, -28, 2), (2, -29, 50), (2, 0, 70), (2, 1, 3), (2, 28, 4), (2, 29, 90), (2, 2, None), (3, 1, 8)]
    lines = b.lines(spark, [
        b.line(n, 11, item, units, day + dt.timedelta(days=days), day + dt.timedelta(days=days))
        for n, (item, days, units) in enumerate(sold)])
    found = placement.substitutions(files, cat.build_catalog(items, b.alt_codes(spark, [])), lines.union(lines)).collect()
    assert [tuple(r) for r in found] == [
        (11, "tea", 3, day.date(), 1, 1, 2, 1, Decimal(4), Decimal(0), Decimal(2), Decimal(7), Decimal(5))]


def test_items_bought_together(spark):
    at = dt.datetime(2024, 5, 1, 12)
    baskets = {1: [1, 2, 2], 2: [1, 2, 3], 3: [3], 4: [1]}
    rows = [b.line(10 * txn + n, 11, item, 1, at, at, txn_id=txn) for txn, own in baskets.items() for n, item in enumerate(own)]
    other_store = [b.line(900, 12, 1, 1, at, at, txn_id=1), b.line(901, 12, 3, 1, at, at, txn_id=1)]
    found = {(r.store_id, r.a_pk, r.b_pk): r for r in placement.bought_together(b.lines(spark, rows + other_store)).collect()}
    assert set(found) == {(11, 1, 2), (11, 1, 3), (11, 2, 3), (12, 1, 3)}
    pair = found[11, 1, 2]
    assert (pair.baskets, pair.a_baskets, pair.b_baskets, pair.lift) == (2, 3, 2, 2 * 4 / (3 * 2))
    assert found[12, 1, 3].lift == 1
