"""Arrangements against trying all of them on small displays."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from shelfheat.operators import arrangement
from shelfheat.plans import placement


def test_best_of_all_arrangements():
    draw = np.random.default_rng(4)
    for _ in range(150):
        facings, shelves = draw.integers(1, 8), draw.integers(1, 5)
        shelf = draw.integers(0, shelves, facings)
        # Few different values, some of them negative, so that ties occur.
        value = draw.integers(-3, 9, (facings, shelves)) / draw.choice([1, 7])
        found = arrangement.best_shelves(value, shelf)
        assert sorted(found) == sorted(shelf)
        best = max(value[np.arange(facings), order].sum() for order in set(permutations(shelf)))
        assert value[np.arange(facings), found].sum() == pytest.approx(best)


def test_hand_worked_display(spark):
    # Item 1 sells best on shelf 2 elsewhere, item 2 on shelf 1; item 3 is known from here only.
    rows = [(1, "tea", 1, 1, 1, 0, 10), (1, "tea", 1, 2, 3, 0, 10), (1, "tea", 2, 1, 2, 0, 10), (1, "tea", 2, 2, 3, 0, 10),
            (2, "ice", 2, 1, 1, 0, 90), (2, "ice", 1, 1, 2, 0, 10), (3, "pot", 1, 1, 2, 0, 50), (4, "new", 1, 1, 9, 0, 0)]
    table = spark.createDataFrame(rows, "store_id long, display_id string, shelf int, slot int, item_pk long, item_cpk long, units int")
    got = {(r.store_id, r.shelf, r.slot): (r.new_pk, round(r.strength, 3)) for r in arrangement.arrange_displays(table).collect()}
    assert got == {(1, 1, 1): (2, 0.55), (1, 1, 2): (3, 0.167), (1, 2, 1): (1, 0.9), (1, 2, 2): (3, 0.167),
                   (2, 1, 1): (2, 0.55), (2, 2, 1): (1, 0.9), (3, 1, 1): (2, 0.55), (4, 1, 1): (9, 0)}


def test_items_keep_their_number_of_facings(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = placement.display_arrangement(spark, folder).collect()
        today, new = (Counter((r.store_id, r.display_id, r[f"{side}_pk"], r[f"{side}_cpk"]) for r in rows) for side in ("item", "new"))
        assert today == new and today
