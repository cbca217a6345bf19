"""Near matches against comparing all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shelfheat.operators import matching


def _slips(code: str) -> set[str]:
    """Every text one slip away."""
    digits, n = "0123456789", len(code)
    return (
        {code[:k] + code[k + 1 :] for k in range(n)} | {code[:k] + d + code[k + 1 :] for k in range(n) for d in digits}
        | {code[:k] + d + code[k:] for k in range(n + 1) for d in digits}
        | {code[:k] + code[k + 1] + code[k] + code[k + 2 :] for k in range(n - 1)}) - {code}


def test_meant_codes_equal_all_pairs(spark):
    draw = random.Random(7)
    codes = [int("".join(draw.choices("0123", k=draw.choice([1, 2, 4, 5, 6])))) for _ in range(500)]
    unknown, known = codes[:200] + [9223372036854775807], codes[200:] + [9223372036854775870 - 100]
    got = matching.meant_codes(
        spark.createDataFrame([(code,) for code in unknown], "code long"), spark.createDataFrame([(code,) for code in known], "meant_code long"))
    want = {(a, b) for a in unknown for slips in [_slips(str(a))] for b in known if str(b) in slips}
    rows = [tuple(row) for row in got.collect()]
    assert set(rows) == want and len(rows) == len(want) and want


def test_similar_items_equal_all_pairs(spark):
    draw = random.Random(8)
    items = {(k, k % 2): set(draw.sample("abcdefghijkl", draw.randint(1, 9))) for k in range(250)}
    words = spark.createDataFrame([(*item, word) for item, held in items.items() for word in held], "item_pk long, item_cpk long, word string")
    for percent in (50, 80, 100):
        want = {
            (*a, *b): len(items[a] & items[b]) / len(items[a] | items[b])
            for a in items for b in items if a < b and 100 * len(items[a] & items[b]) >= percent * len(items[a] | items[b])}
        rows = matching.similar_items(words, percent).collect()
        assert {tuple(row)[:4]: row.similarity for row in rows} == want and len(rows) == len(want)


def test_words_ignore_case_signs_and_order(spark):
    rows = [(1, 1, 1, "0", "Café", "TEA-Bags", "450g"), (2, 1, 1, "0", None, "bags tea", "450 G"), (1, 2, 1, "0", None, None, "--")]
    master = spark.createDataFrame(rows, "store_id long, item_pk long, item_cpk long, primary_code string, brand string, name string, size string")
    found = matching.item_words(master).groupBy("item_pk").agg(F.sort_array(F.collect_list("word"))).collect()
    assert [tuple(row) for row in found] == [(1, ["450", "bags", "café", "g", "tea"])]
