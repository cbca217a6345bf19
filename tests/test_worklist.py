"""Layouts compared facing by facing, against all common sequences of small shelves."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from shelfheat.operators import worklist
from shelfheat.plans import history

FACING = "store_id long, display_id string, shelf int, slot int, scan_code long, item_pk long, item_cpk long, match_kind string"


def test_longest_common_equals_a_search_of_all_sequences():
    draw = random.Random(6)
    for _ in range(400):
        old, new = ([draw.choice(["a", "b", "c", None]) for _ in range(draw.randint(0, 6))] for _ in range(2))
        found = [
            (a, b)
            for n in range(min(len(old), len(new)) + 1)
            for a in combinations(range(len(old)), n) for b in combinations(range(len(new)), n)
            if all(old[i] is not None and old[i] == new[j] for i, j in zip(a, b))
        ]
        want = min(found, key=lambda pair: (-len(pair[0]), *pair))
        assert worklist.longest_common(old, new) == list(zip(*want))


def test_hand_worked_reset(spark):
    def facings(*shelves):
        return spark.createDataFrame([
            (11, "tea", shelf, slot, code, 99999 if code is None or code > 9 else code, 1, "none" if code is None or code > 9 else "primary")
            for shelf, codes in enumerate(shelves, 1) for slot, code in enumerate(codes, 1)], FACING)

    # Codes above 9 are unknown; None can't be read.
    got = worklist.reset_worklist(facings([1, 2, 3, 3], [4, None, 77]), facings([2, 1, 3], [4, 3, None, 5], [77]))
    places = ["old_shelf", "old_slot", "new_shelf", "new_slot", "action", "scan_code"]
    assert Counter(map(tuple, got.select(*places).collect())) == Counter([
        (1, 1, 1, 2, "kept", 1), (1, 3, 1, 3, "kept", 3), (1, 2, 1, 1, "moved", 2), (1, 4, 2, 2, "moved", 3), (2, 1, 2, 1, "kept", 4),
        (2, 2, None, None, "removed", None), (None, None, 2, 3, "added", None), (None, None, 2, 4, "added", 5), (2, 3, 3, 1, "moved", 77)])


def test_each_facing_of_both_layouts_appears_once(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = history.reset_worklist(spark, folder).collect()
        assert rows
        for side in ("old", "new"):
            places = [(r.store_id, r.display_id, r[f"{side}_shelf"], r[f"{side}_slot"]) for r in rows if r[f"{side}_shelf"]]
            assert len(places) == len(set(places))
            by_shelf = Counter(place[:3] for place in places)
            assert all(by_shelf[place[:3]] >= place[3] for place in places)
