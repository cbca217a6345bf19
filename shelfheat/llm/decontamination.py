"""Benchmark decontamination: find and cut passages of test items in training documents.

The words of all test items form one generalised suffix automaton. Streaming a document's
words through it gives, at every word, the longest stretch ending there that occurs in some
item. A stretch of `window` words or more is contamination, and so is a whole item that is
shorter than the window.

Words are runs of ASCII digits and letters (lower-cased) and of all non-ASCII characters.
A null text has no words; an item without words matches nothing. Items with equal words
count under each of their ids, and rows with equal ids count once. Repeated documents are
each judged alone.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfheat.llm.columns import in_small_batches, stored, unused_name

WINDOW = 10
# Characters of test items searched for at once; one automaton of them fits any worker.
BLOCK_CHARS = 2_000_000
# Documents with a larger share of their words in test passages are dropped, not cut.
MAX_COVERAGE = 0.5

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class PassageFinder:
    """Generalised suffix automaton over the words of test items."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        self._next: list[dict[bytes, int]] = [{}]
        self._link, self._length = [-1], [0]
        ids_of_words = defaultdict(set)
        for item_id, text in items:
            ids_of_words[tuple(words_of(text))].add(item_id)
        ids_of_words.pop((), None)
        for words in ids_of_words:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Of each state that holds a whole window or a whole short item: (length, item ids).
        self._whole: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for words, ids in ids_of_words.items():
            size, state = min(window, len(words)), 0
            for place, word in enumerate(words, 1):
                state = self._next[state][word]
                while self._length[self._link[state]] >= size:
                    state = self._link[state]
                if place >= size:
                    self._whole[state][size] |= ids
        self._endings: dict[int, tuple] = {}
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            own = tuple(self._whole[state].items()) if state in self._whole else ()
            if found := own + self._endings.get(self._link[state], ()):
                self._endings[state] = found

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the current item's words so far, after one more word."""
        if word in self._next[last]:
            known = self._next[last][word]
            return known if self._length[known] == self._length[last] + 1 else self._split(last, word, known)
        new = len(self._next)
        self._next.append({})
        self._link.append(0)
        self._length.append(self._length[last] + 1)
        while last >= 0 and word not in self._next[last]:
            self._next[last][word] = new
            last = self._link[last]
        if last >= 0:
            known = self._next[last][word]
            tight = self._length[known] == self._length[last] + 1
            self._link[new] = known if tight else self._split(last, word, known)
        return new

    def _split(self, state: int, word: bytes, known: int) -> int:
        """Separate the shorter stretches of `known`, which now also end elsewhere."""
        copy = len(self._next)
        self._next.append(dict(self._next[known]))
        self._link.append(self._link[known])
        self._length.append(self._length[state] + 1)
        self._link[known] = copy
        while state >= 0 and self._next[state].get(word) == known:
            self._next[state][word] = copy
            state = self._link[state]
        return copy

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged [start, end) word spans inside test passages, and the ids of their items."""
        follow, link, length, endings = self._next, self._link, self._length, self._endings
        spans: list[tuple[int, int]] = []
        seen: set[tuple[int, int]] = set()
        state = matched = 0
        for place, word in enumerate(words):
            after = follow[state].get(word)
            while after is None and state:
                state = link[state]
                matched = length[state]
                after = follow[state].get(word)
            if after is None:
                continue
            state, matched = after, matched + 1
            if state not in endings:
                continue
            sizes = [size for size, _ in endings[state] if size <= matched]
            if sizes:
                seen.update((state, size) for size in sizes)
                start = place + 1 - (matched if matched >= self.window else max(sizes))
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, place + 1))
        ids: set[str] = set()
        for state, size in seen:
            ids.update(*(found for own, found in endings[state] if own == size))
        return spans, ids


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The test items in blocks of bounded size, at least one."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text").na.drop()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(1, math.ceil(chars / BLOCK_CHARS))
    for block in range(count):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == block).collect()]


def _finder(items: list[tuple[str, str]], window: int) -> Callable[[], PassageFinder]:
    """Builds the automaton once per task, where it is used."""
    return lambda: PassageFinder(items, window)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> tuple[DataFrame, str, str]:
    """`docs` with the word spans in test passages (start, end, start, end, ...) and the items' ids.

    Returns the frame and the names of the two new columns. Test sets larger than one block
    are searched block after block, with the documents' findings stored in between.
    """
    spans, ids = unused_name(docs, "passage_spans"), unused_name(docs, "passage_items")
    found = in_small_batches(docs).withColumns({spans: F.array().cast("array<int>"), ids: F.array().cast("array<string>")})
    for number, block in enumerate(_blocks(benchmark)):
        found = stored(found, "passages") if number else found
        found = found.mapInArrow(_search(_finder(block, window), spans, ids), found.schema)
    return found, spans, ids


def _with(batch: pa.RecordBatch, name: str, values: list) -> pa.RecordBatch:
    """`batch` with other values in one column; all other columns stay exactly as they are."""
    place = batch.schema.get_field_index(name)
    return batch.set_column(place, batch.schema.field(place), pa.array(values, batch.schema.field(place).type))


def _search(build: Callable[[], PassageFinder], spans: str, ids: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = build()
        for batch in batches:
            new_spans, new_ids = [], []
            for text, old_spans, old_ids in zip(*(batch.column(name).to_pylist() for name in ("text", spans, ids))):
                found, items = finder.find(words_of(text))
                old = list(zip(old_spans[::2], old_spans[1::2]))
                new_spans.append([int(edge) for span in _merged(old + found) for edge in span])
                new_ids.append(sorted(items.union(old_ids)))
            yield _with(_with(batch, spans, new_spans), ids, new_ids)

    return search


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE
) -> DataFrame:
    """`docs` without test passages, in the same columns.

    Cut passages leave a line break. A document goes when more than `max_coverage` of its
    words lie in test passages. Documents without any stay exactly as they are.
    """
    found, spans, ids = find_passages(docs, benchmark, window)
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [_without(text, edges, max_coverage) for text, edges in zip(batch.column("text").to_pylist(), batch.column(spans).to_pylist())]
            cleaned = _with(batch, "text", [text for text, _ in pairs])
            yield cleaned.filter(pa.array([kept for _, kept in pairs], pa.bool_())).select(columns)

    return found.mapInArrow(cut, docs.schema)


def _without(text: str | None, edges: list[int], max_coverage: float) -> tuple[str | None, bool]:
    if not len(edges):
        return text, True
    raw = text.encode()
    plain = raw.translate(_WORD_BYTES)
    places, at = [], 0
    for word in plain.split():
        at = plain.index(word, at)
        places.append((at, at + len(word)))
        at += len(word)
    kept, start = [], 0
    for first, end in zip(edges[::2], edges[1::2]):
        kept.append(raw[start : places[first][0]])
        start = places[end - 1][1]
    kept.append(raw[start:])
    covered = sum(edges[1::2]) - sum(edges[::2])
    return b"\n".join(kept).decode(), covered <= max_coverage * len(places)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and in how many items'."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found, spans, ids = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [sum(edges[1::2]) - sum(edges[::2]) for edges in batch.column(spans).to_pylist()]
            found_items = batch.column(ids).to_pylist()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array([len(words_of(text)) for text in batch.column("text").to_pylist()], pa.int64()),
                "n_hit": pa.array(hits, pa.int64()),
                "n_items": pa.array(map(len, found_items), pa.int64()),
                "items_sha256": pa.array([hashlib.sha256(",".join(items).encode()).hexdigest() for items in found_items], pa.string()),
                "contaminated": pa.array([hit > 0 for hit in hits], pa.bool_()),
            })

    return found.mapInArrow(
        report, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    )
