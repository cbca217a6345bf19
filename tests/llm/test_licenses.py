"""Licence notices against a search of every place of every text."""

from __future__ import annotations

import random
import re

from shelfheat.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _places(text: str | None) -> tuple[int, set]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = {
        (notice.label, at)
        for notice in licenses.NOTICES
        for key in [notice.key.split()]
        for at in range(len(words) - len(key) + 1)
        if words[at : at + len(key)] == key
    }
    return len(words), found


def test_every_key_phrase_is_part_of_its_notice():
    for notice in licenses.NOTICES:
        assert f" {notice.key} " in f" {notice.words} "


def test_all_phrases_are_found_where_they_stand(spark):
    draw = random.Random(4)
    parts = [word for notice in licenses.NOTICES for word in (*notice.words.split(), notice.words, notice.key)] + ["\n * ", "é", "K"]
    texts = [None, "", "...", "License", "# MIT\n# License", "mit Key license", "by cc by"]
    # Made up: fragments of notices in any order, a very long text of them, and repeated rows.
    texts += [" ".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(80)] + [" ".join(draw.choices(parts, k=20_000))]
    docs = spark.createDataFrame([(k if k % 9 else None, text, 1) for k, text in enumerate([*texts, texts[9]])], "doc_id long, text string, words int")
    rows = licenses.find_notices(docs).collect()
    got = sorted((row.n_words, sorted((n.label, n.start) for n in row.notices or [])) for row in rows)
    assert got == sorted((n, sorted(found)) for n, found in map(_places, [*texts, texts[9]]))
    assert all(0 < notice.share <= 1 for row in rows for notice in row.notices or [])
    assert licenses.find_notices(docs.where("false")).count() == 0


def test_share_tells_a_notice_from_a_mention(spark):
    texts = ["Released under the MIT License.", "He read the MIT License aloud.", "Nothing here."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shares = {row.doc_id: max((n.share for n in row.notices or []), default=0) for row in licenses.find_notices(docs).collect()}
    assert shares == {0: 1.0, 1: 0.6, 2: 0}
