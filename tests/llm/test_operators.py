"""Text operators against plain-Python answers on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfheat.llm import (
    chat, decontamination, fertility, language_model, near_copies, packing, shared_lines, token_files, toxicity, warc,
)
from shelfheat.llm.encoding import IDS, SuffixedPieceEncoder, encoder, tokenizer_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, component_id int"
WORDS = "the of and wall river stone ñandú über 中文 light seven paper idea 42".split()


def _text(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + draw.choice([" ", " ", " ", ". ", "\n", "  "]) for _ in range(n))


# Made up: nulls, empty, white space, one very long text, repeated texts and a repeated row.
TEXTS = [None, "", " \n\t ", "one", _text(1, 60_000), *[_text(k % 17, 5 + 9 * k) for k in range(2, 60)], _text(5, 50)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, None if k % 9 == 0 else "en", None, None, "x", k) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def _low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_as_the_tokenizer_does(name):
    encode, draw = encoder(tokenizer_path(name)), random.Random(3)
    signs = [*"aAzéßΣσİ²'.,<|>\n\t\r\xa0\x1c中🎉", "  ", " ", " ", "'ll", " the", "<|endoftext|>", "word", "Ünder"]
    for text in [_text(9, 300), *("".join(draw.choices(signs, k=draw.randint(0, 12))) for _ in range(3000))]:
        assert encode.encode(text) == encode.encode_whole(text), repr(text)


def test_texts_encoded_together_merge_each_piece_once(monkeypatch):
    merged, merge = [], SuffixedPieceEncoder._word
    monkeypatch.setattr(SuffixedPieceEncoder, "_word", lambda self, word: merged.append(word) or merge(self, word))
    monkeypatch.setattr("shelfheat.llm.encoding._TOGETHER", 60)  # several groups, and a text beyond one
    together = encoder(tokenizer_path("word_bpe_49k.json"))
    texts = ["Paper, seven\n\npapers.", None, "", "PAPER;  it's “seven”\tpapers", "seven papers. " * 9, "Über 12 papers"]
    assert list(together.encode_all(texts)) == [together.encode_whole(text or "") for text in texts]
    pieces = ["paper", ",", "seven", "papers", ".", ";", "it", "'s", "“", "”", "über", "1", "2"]
    assert sorted(filter(None, merged)) == sorted(pieces)


def test_contamination_equals_a_search_for_every_window(spark, docs, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 400)  # several blocks
    items = [(1, " ".join(TEXTS[20].split()[3:30])), (2, TEXTS[9]), (3, "seven paper"), (4, None), (5, "..."), (6, "Seven, PAPER!")]
    found, spans, ids = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        own = word.findall(_low(text))
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k : k + 10])].add(str(item))
    for row in found.collect():
        own, hit, names = word.findall(_low(row.text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if match := windows.get(tuple(own[k : k + size])):
                    hit.update(range(k, k + size))
                    names |= match
        edges = row[spans]
        assert {k for a, b in zip(edges[::2], edges[1::2]) for k in range(a, b)} == hit
        assert row[ids] == sorted(names)


def test_passages_are_cut_and_clean_documents_stay(spark, no_docs):
    passage = " ".join(f"item{k}" for k in range(12))
    rows = [(1, f"Before it. {passage}! " + "After it, much more text follows here. " * 4), (2, passage), (3, "Clean  text."), (4, None)]
    schema = "doc_id long, text string"
    benchmark = spark.createDataFrame([(7, passage)], "item_id long, text string")
    kept = dict(map(tuple, decontamination.decontaminate(spark.createDataFrame(rows, schema), benchmark).collect()))
    assert set(kept) == {1, 3, 4} and kept[3] == "Clean  text." and kept[4] is None
    assert "item5" not in kept[1] and kept[1].startswith("Before it. ") and "After it" in kept[1]
    assert decontamination.decontaminate(no_docs, benchmark.where("false")).count() == 0


def test_packing_places_every_token_once(docs, no_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    pieces = packing.pack(docs, path).toPandas()
    for doc_id, own in pieces.sort_values("piece").groupby("doc_id"):
        ids = encoder(path).encode(TEXTS[doc_id]) + np.array([2], IDS).tobytes()
        assert own.length.sum() * 4 == len(ids) and (own.length.iloc[1:] == 1024).all()
        assert all(zlib.crc32(ids[4 * p.start : 4 * (p.start + p.length)]) == p.ids_crc32 for p in own.itertuples())
    ordered = pieces.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id").length.cumsum()
    assert filled.max() <= 1024 and (filled - ordered.length == ordered.offset).all()
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 1024) + 1
    assert packing.pack(no_docs, path).count() == 0


def test_fullest_combination_is_the_best_of_all():
    draw = random.Random(4)
    for _ in range(300):
        counts = {draw.randint(1, 30): draw.randint(1, 3) for _ in range(5)}
        chosen = packing.fullest(counts, 40)
        fills = {max(counts)}
        for length, n in counts.items():
            n -= length == max(counts)
            fills = {fill + length * k for fill in fills for k in range(n + 1)}
        assert sum(a * b for a, b in chosen.items()) == max(fill for fill in fills if fill <= 40)
        assert all(counts[length] >= n for length, n in chosen.items())


def test_near_copies_equal_comparing_all_pairs(spark, docs, no_docs):
    base = _text(77, 400)
    words = base.split(" ")
    rows = [(1000 + k, " ".join(words[:k] + ["changed"] + words[k + 1 :])) for k in range(120)] + [(2000, base), (2001, base)]
    every = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    for limit in (near_copies.BUCKET_LIMIT, 3):  # the small limit splits buckets
        found = near_copies.near_copies(every, bucket_limit=limit).toPandas()
        prints = np.array([int(x, 16) for x in found.fingerprint], np.uint64)
        label = found.doc_id.to_numpy().copy()
        while True:
            new = np.array([label[np.bitwise_count(prints ^ one) <= 3].min() for one in prints])
            if (new == label).all():
                break
            label = new
        assert (found.component_id == label).all()
    assert near_copies.near_copies(no_docs).count() == 0
    assert near_copies.first_of_each_group(docs).columns == docs.columns


def test_masks_cover_every_three_bits():
    draw = random.Random(5)
    for _ in range(2000):
        bits = sum(1 << k for k in draw.sample(range(64), 3))
        assert any(mask & bits == 0 for mask in near_copies.FIRST_MASKS)


def test_chat_reads_back_as_it_was(spark):
    # Made-up turns that contain the template's own control strings.
    turns = [(1, 1, "assistant", r"<|end|> <\|turn|> <|"), (1, 0, "user", "hi\n"), (2, None, None, None), (2, 1, "assistant", "ok"), (2, 1, "assistant", "ok")]
    turns += [(None, 0, "user", "a"), (None, 1, "user", "b")]
    path = tokenizer_path("byte_bpe_50k.json")
    conversations = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(conversations, path), path).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == sha("user\nhi\n\nassistant\n" + turns[0][3] + "\n")
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(turns[0][3]), sha(turns[0][3]))
    assert (found[2].n_turns, found[2].loss_sha256) == (3, sha("okok"))
    assert found[None].turns_sha256 == sha("user\na\nuser\nb\n")


def test_shared_lines_stay_in_their_last_document(spark, no_docs):
    line = "A line of more than forty characters that many share"
    rows = [(k, f"own {k}\n  {line.upper()} \n{line}\nend\n") for k in range(6)] + [(9, None), (10, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = dict(map(tuple, shared_lines.drop_shared_lines(frame).collect()))
    assert kept[5] == rows[5][1] and kept[0] == "own 0\nend\n" and kept[9] is None and kept[10] == "x"
    few = shared_lines.drop_shared_lines(frame.where("doc_id > 1"))
    assert dict(map(tuple, few.collect()))[2] == rows[2][1]
    assert shared_lines.drop_shared_lines(no_docs).count() == 0


def test_token_files_give_back_single_documents(docs, no_docs):
    path = tokenizer_path("word_bpe_49k.json")
    files = token_files.write_documents(docs, path)
    back = {r.doc_id: r for r in token_files.read_documents(files).collect()}
    start = 0
    for doc_id, text in enumerate(TEXTS):
        ids = encoder(path).encode(text) + np.array([2], IDS).tobytes()
        assert (back[doc_id].start, bytes(back[doc_id].ids)) == (start, ids)
        start += len(ids) // 4
    some = token_files.read_documents(files, [3, 40]).collect()
    assert sorted((r.doc_id, r.start) for r in some) == [(k, back[k].start) for k in (3, 40)]
    assert token_files.read_documents(token_files.write_documents(no_docs, path)).count() == 0


def test_archives_store_equal_payloads_once(spark):
    big = "é" * 700
    rows = [(1, "http://a/", big), (2, None, big), (3, "http://b/", "small"), (4, "http://c/", "small"), (5, "http://d/", None)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    back = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in back.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert bytes(back[2].payload) == big.encode() and back[1].payload_bytes == 1400
    assert back[1].payload_digest == hashlib.sha1(big.encode()).hexdigest()
    assert [r.page_id for r in warc.read_records(index.where("page_id = 4")).collect()] == [4]


def test_katz_probabilities_sum_to_one(docs):
    found = language_model.score_documents(docs).toPandas()
    assert sorted(found.doc_id) == list(range(len(TEXTS))) and (found.score < 0).all()
    tally = [40, 6, 2, 1, 0, 1, 0, 0]
    counts = np.array([1, 1, 2, 4, 12, 20, 0])
    lower = language_model.word_probabilities(counts, tally)
    assert lower.sum() == pytest.approx(1)
    pairs, ratios = np.array([3, 1, 0, 0, 9, 0, 0]), language_model.discounts([500, 90, 50, 20, 9, 5, 3, 2])
    sums = language_model._context_sums(pairs, ratios, lower, np.array([0]))
    assert language_model.backed_off(pairs, lower, ratios, np.repeat(sums, 7, 0)).sum() == pytest.approx(1)


def test_gapped_insults_are_found_in_unseen_documents(spark, no_docs):
    # Made-up sentences with a made-up insult.
    texts = [_text(100 + k, 40) + (" you grubbler " if k % 4 == 0 else "") for k in range(200)]
    model = toxicity.fit(texts, [int(k % 4 == 0) for k in range(200)])
    tests = [_text(999, 60) + more for more in (" grubbler", " gr.ubb-ler!", " g r u b b l e r ", " grubxbler", "")]
    scores = model.score([*tests, None, ""], {})
    assert (scores[:4] > 0.5).all() and (scores[4:] < 0.5).all()
    assert toxicity.keep_clean(no_docs, model).count() == 0
    assert 0 <= toxicity.fit(["a", "b"], [0, 0]).score(["a"], {})[0] < 0.5


def test_quality_rules(docs, no_docs):
    vocabulary = tokenizer_path("piece_bpe_32k.model")
    found = {r.doc_id: r for r in fertility.judge(docs, vocabulary).collect()}
    assert len(found) == len(TEXTS) and found[0].base_failed and not found[0].kept
    assert found[4].n_words == len((TEXTS[4]).split())
    assert fertility.repeated_words(b"a b c d e x a b c d e a b c d e".split()) == 15
    assert fertility.repeated_lines("a\n \na\n\nb") == 1
    assert fertility.script_of("яabc" * 1000) == "latin"
    assert fertility.judge(no_docs, vocabulary).count() == 0


def test_copies_and_small_groups_do_not_set_their_own_band(spark):
    # Made up: clean texts, and junk of random letters.
    def junk(seed: int, n: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices("qxzjkvw0739", k=6)) for _ in range(n))

    clean = [(k, _text(k, 150), "en") for k in range(120)]
    copies = [(1000 + k, junk(0, 60), "en") for k in range(80)]
    alone = [(2000, junk(1, 5000), "en"), (2001, junk(2, 60), "fr"), (2002, junk(3, 60), None), (2003, _text(500, 150), "fr"), (2004, _text(501, 150), None)]
    docs = spark.createDataFrame([*clean, *copies, *alone], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in fertility.judge(docs, tokenizer_path("piece_bpe_32k.model")).where("kept").collect()}
    assert len(kept & set(range(120))) >= 114
    assert {k for k in kept if k >= 1000} == {2003, 2004}


def test_labelled_junk_is_rejected_and_clean_texts_stay(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    judged = fertility.judge(docs, tokenizer_path("piece_bpe_32k.model")).where("not base_failed").join(labels, "doc_id")
    kept = judged.select("quality", "kept").toPandas().groupby("quality")["kept"].mean()
    assert kept[0] < 0.2 and kept[1] > 0.98


def test_large_integers_beside_nulls_stay_whole(spark):
    # Made up: ids and values above 2^53, which floats can't hold, beside nulls; and a passage of a test item.
    big, passage = 2**60 + 1, " ".join(f"w{k}" for k in range(12))
    rows = [(big, f"{passage} and {_text(3, 60)}", big + 2, None), (big + 4, "clean text", None, [big, None]), (None, None, big, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value long, held array<long>")
    columns = ["doc_id", "value", "held"]
    want = sorted(map(repr, docs.select(columns).collect()))
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    cleaned = decontamination.decontaminate(docs, items)
    assert sorted(map(repr, cleaned.select(columns).collect())) == want and cleaned.where("text like '%w5%'").count() == 0
    found, spans, _ = decontamination.find_passages(docs, items)
    assert sorted(map(repr, found.select(columns).collect())) == want and found.where(F.size(spans) > 0).count() == 1
    model = toxicity.fit(["you grubbler", "kind words"] * 20, [1, 0] * 20)
    assert sorted(map(repr, toxicity.keep_clean(docs, model, 1.1).select(columns).collect())) == want
    assert toxicity.score(docs.withColumn("score", F.lit("x")), model).where("score between 0 and 1").count() == 3

    page = "<p>" + "x" * 2000
    pages = [(big + 2, "a", page), (big, "b", page), (5, None, None), (None, "c", page), (big + 6, "d", "small")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {(r.page_id, r.refers_to) for r in warc.read_records(index).collect()} == {(big + 2, None), (big, big + 2), (5, None), (big + 6, None)}
    assert warc.read_records(index.where("false")).count() == 0

    vocabulary = tokenizer_path("word_bpe_49k.json")
    assert sorted(r.doc_id for r in token_files.read_documents(token_files.write_documents(docs, vocabulary)).collect()) == [big, big + 4]


def test_control_ids_are_free_in_the_tokenizer():
    path = tokenizer_path("byte_bpe_50k.json")
    tokens, known = chat.ChatTokens(path), Tokenizer.from_file(path)
    ids, _ = tokens.format("user", "hi <|endoftext|>")
    controls = [int(number) for number in ids if number >= tokens.first_reserved]
    assert len(controls) == 3 and all(known.id_to_token(number) is None for number in controls)
    assert known.id_to_token(tokens.first_reserved - 1) is not None
