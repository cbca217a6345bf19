"""Katz backoff language model over words, learned from the corpus it scores.

A word after another has its Good-Turing discounted relative frequency; what the discounts
free goes to the words never seen there, in proportion to their own discounted frequencies.
The share is normalised exactly, over all words met after that context. Words never seen in
training share one class, which gets what the discounts free among single words.

The corpus is cut into chunks of documents. A chunk sends each distinct word, and then each
distinct pair of words, once to the bucket that counts it, and gets back the count or the
probability. Counts therefore lie in tables partitioned by bucket, and no task holds more
than a bucket or a chunk. The pairs of contexts that fill a bucket by themselves are dealt
out by their second word, and only such contexts' sums are put together on the driver.

Words are split at ASCII white space and A-Z lower-cased; every document ends with an end
token. A null text is empty. Rows with a null doc_id are left out. Repeated documents
count and are scored each time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfheat.llm.columns import in_small_batches, stored

CHUNK_TOKENS = 1_500_000
# Counts above this are trusted as they are.
TRUSTED = 5
_START = np.uint64((1 << 32) - 1)
_PART = np.uint64(32)
_END = b""


def _packed(values: np.ndarray) -> bytes:
    """Compressed with the first bytes of all values together, then the second ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def is_held_out(doc_id: int | None, folds: int = 7, fold: int = 2) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % folds == fold


def _chunks(docs: DataFrame) -> DataFrame:
    """Chunks of tokenized documents: codes are places in the chunk's own list of word hashes."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, made = TaskContext.get().partitionId() << 32, 0
        words, codes, ids, sizes = {_END: 0}, [], [], []

        def chunk() -> pd.DataFrame:
            hashes = np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64)
            columns = (np.array(ids, np.int64), np.array(sizes, np.uint32), np.array(codes, np.uint32), hashes)
            return pd.DataFrame([(place + made, *map(_packed, columns))], columns=["chunk", "ids", "sizes", "codes", "words"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                before = len(codes)
                codes.extend([words.setdefault(word, len(words)) for word in (text or "").encode().lower().split()])
                codes.append(0)
                ids.append(doc_id)
                sizes.append(len(codes) - before)
                if len(codes) >= CHUNK_TOKENS:
                    yield chunk()
                    made += 1
                    words, codes, ids, sizes = {_END: 0}, [], [], []
        if codes:
            yield chunk()

    named = in_small_batches(docs).where("doc_id is not null").select("doc_id", "text")
    return stored(named.mapInPandas(cut, "chunk long, ids binary, sizes binary, codes binary, words binary"), "language-model/chunks")


def _learned_from(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which tokens belong to training documents."""
    return np.repeat([not is_held_out(int(doc_id)) for doc_id in ids], sizes).astype(bool)


def _dealt(chunk: int, bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Rows of (bucket, chunk, packed parts of the columns), in the order of `bucket`."""
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    for start, end in zip(edges[:-1], edges[1:]):
        part = order[start:end]
        yield int(bucket[part[0]]), chunk, *(_packed(column[part]) for column in columns)


def _tally(counts: np.ndarray) -> list[int]:
    """Tokens, types, and types of each count up to one above the trusted limit."""
    return [int(counts.sum()), int((counts > 0).sum()), *np.bincount(counts[counts <= TRUSTED + 1], minlength=TRUSTED + 2)[1:].tolist()]


def discounts(tally: list[int]) -> np.ndarray:
    """Good-Turing ratios by count, from 0 up to the trusted limit, then 1.

    Where the counts of counts are too irregular for ratios between 0 and 1, one constant
    part of a count is taken off instead.
    """
    n = np.array([0, *tally[2:]], float)
    r = np.arange(1, TRUSTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        beyond = (TRUSTED + 1) * n[TRUSTED + 1] / n[1]
        ratios = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond)
    if not ((ratios > 0) & (ratios < 1)).all():
        ratios = (r - n[1] / max(1.0, n[1] + 2 * n[2])) / r
    return np.array([0, *ratios, 1])


def word_probabilities(counts: np.ndarray, tally: list[int]) -> np.ndarray:
    """Discounted frequencies of words by their training counts; count 0 is the unseen class."""
    ratios, r = discounts(tally), np.arange(1, TRUSTED + 1)
    freed = float((np.array(tally[2 : TRUSTED + 2]) * r * (1 - ratios[r])).sum())
    total = tally[0] if freed else tally[0] + 1
    found = ratios[np.minimum(counts, TRUSTED + 1)] * counts / total
    return np.where(counts > 0, found, (freed or 1.0) / total)


def _count_words(chunks: DataFrame, buckets: int) -> DataFrame:
    """Numbers and training counts of every chunk's words, by bucket; chunk -1 has the tallies."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words, codes = _unpacked(row.words, "u8"), _unpacked(row.codes, "u4")
                learned = _learned_from(_unpacked(row.ids, "i8"), _unpacked(row.sizes, "u4"))
                counts = np.bincount(codes[learned], minlength=len(words))
                bucket = (words % np.uint64(buckets)).astype(np.int64)
                yield pd.DataFrame(_dealt(row.chunk, bucket, words, counts), columns=["bucket", "chunk", "words", "counts"])

    def count(group: pd.DataFrame) -> pd.DataFrame:
        words = [_unpacked(data, "u8") for data in group["words"]]
        known, place = np.unique(np.concatenate(words), return_inverse=True)
        found = np.concatenate([_unpacked(data, "i8") for data in group["counts"]])
        counts = np.bincount(place, found, len(known)).astype(np.int64)
        bucket, edges = int(group["bucket"].iloc[0]), np.cumsum([len(part) for part in words])[:-1]
        # Frequent words get small numbers, which pack better.
        rank = np.empty(len(known), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(known))
        rows = [(-1, bucket, None, None, _tally(counts))]
        for chunk, part in zip(group["chunk"], np.split(place, edges)):
            rows.append((chunk, bucket, _packed((rank[part] * buckets + bucket).astype("u4")), _packed(counts[part]), None))
        return pd.DataFrame(rows, columns=["chunk", "bucket", "numbers", "counts", "tally"])

    dealt = chunks.mapInPandas(deal, "bucket int, chunk long, words binary, counts binary")
    answers = dealt.groupBy("bucket").applyInPandas(
        count, "chunk long, bucket int, numbers binary, counts binary, tally array<long>"
    )
    return stored(answers, "language-model/words")


def _sums(rows: DataFrame) -> list[int]:
    size = TRUSTED + 3
    found = rows.agg(*(F.coalesce(F.sum(F.col("tally")[k]), F.lit(0)) for k in range(size))).first()
    return list(found)


class _Chunk:
    """A chunk's tokens with corpus-wide word numbers and counts, and its distinct pairs."""

    def __init__(self, row, buckets: int):
        self.ids, self.sizes = _unpacked(row.ids, "i8"), _unpacked(row.sizes, "u4")
        words, codes = _unpacked(row.words, "u8"), _unpacked(row.codes, "u4")
        order = np.argsort((words % np.uint64(buckets)).astype(np.int64), kind="stable")
        answers = sorted(row.answers, key=lambda answer: answer["bucket"])
        numbers, counts = np.empty(len(words), np.uint64), np.empty(len(words), np.int64)
        numbers[order] = np.concatenate([_unpacked(answer["numbers"], "u4") for answer in answers])
        counts[order] = np.concatenate([_unpacked(answer["counts"], "i8") for answer in answers])
        self.counts, word = counts[codes], numbers[codes]
        context, context_count = np.roll(word, 1), np.roll(self.counts, 1)
        first = np.cumsum(self.sizes) - self.sizes
        context[first], context_count[first] = _START, np.iinfo(np.int64).max
        self.pairs, at, self.pair_of_token = np.unique(context << _PART | word, return_index=True, return_inverse=True)
        self.pair_word_counts, self.pair_context_counts = self.counts[at], context_count[at]

    def buckets(self, buckets: int, frequent: int) -> np.ndarray:
        """Pairs go by their context; those of frequent contexts by their word as well."""
        context, word = self.pairs >> _PART, self.pairs & _START
        spread = np.where(self.pair_context_counts >= frequent, word, np.uint64(0))
        return ((context + spread) % np.uint64(buckets)).astype(np.int64)


def _count_pairs(numbered: DataFrame, buckets: int, frequent: int) -> DataFrame:
    """Training counts of all pairs of words, by bucket, with who asked for them."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                chunk = _Chunk(row, buckets)
                learned = _learned_from(chunk.ids, chunk.sizes)
                counts = np.bincount(chunk.pair_of_token[learned], minlength=len(chunk.pairs)).astype("u4")
                contexts, words = (chunk.pairs >> _PART).astype("u4"), chunk.pairs.astype("u4")
                hot = chunk.pair_context_counts >= frequent
                dealt = _dealt(row.chunk, chunk.buckets(buckets, frequent), contexts, words, counts, chunk.pair_word_counts, hot)
                yield pd.DataFrame(dealt, columns=["bucket", "chunk", "contexts", "words", "counts", "word_counts", "hot"])

    def count(group: pd.DataFrame) -> pd.DataFrame:
        contexts, words, found = ([_unpacked(data, "u4") for data in group[name]] for name in ("contexts", "words", "counts"))
        sizes = [len(part) for part in words]
        asked = np.concatenate(contexts).astype("u8") << _PART | np.concatenate(words)
        pairs, at, place = np.unique(asked, return_index=True, return_inverse=True)
        counts = np.bincount(place, np.concatenate(found), len(pairs)).astype(np.int64)
        word_counts = np.concatenate([_unpacked(data, "i8") for data in group["word_counts"]])[at]
        hot = np.concatenate([_unpacked(data, "?") for data in group["hot"]])[at]
        columns = (pairs >> _PART).astype("u4"), pairs.astype("u4"), counts.astype("u4"), word_counts, hot, place.astype("u4")
        row = (int(group["bucket"].iloc[0]), group["chunk"].tolist(), sizes, *map(_packed, columns), _tally(counts))
        names = ["bucket", "chunks", "asked", "contexts", "words", "counts", "word_counts", "hot", "places", "tally"]
        return pd.DataFrame([row], columns=names)

    dealt = numbered.mapInPandas(
        deal, "bucket int, chunk long, contexts binary, words binary, counts binary, word_counts binary, hot binary"
    )
    tables = dealt.groupBy("bucket").applyInPandas(
        count,
        "bucket int, chunks array<long>, asked array<long>, contexts binary, words binary, counts binary, "
        "word_counts binary, hot binary, places binary, tally array<long>",
    )
    return stored(tables, "language-model/pairs")


def _context_sums(counts: np.ndarray, ratios: np.ndarray, lower: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per context: its count, its discounted count, and the lower-order share of words seen after it."""
    kept = ratios[np.minimum(counts, TRUSTED + 1)] * counts
    return np.stack([np.add.reduceat(column, starts) for column in (counts.astype(float), kept, np.where(counts > 0, lower, 0.0))], 1)


def backed_off(counts: np.ndarray, lower: np.ndarray, ratios: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Katz probability of each pair from its count and its context's sums."""
    total, kept, seen = sums.T
    # A context whose counts are all trusted frees nothing; it gets one count more to share.
    total = np.where(total - kept > 1e-9 * total, total, total + 1)
    share = (1 - kept / total) / np.maximum(1 - seen, 1e-12)
    return np.where(counts > 0, ratios[np.minimum(counts, TRUSTED + 1)] * counts / total, share * lower)


def _pair_scores(tables: DataFrame, word_tally: list[int]) -> DataFrame:
    """log10 probabilities of the pairs that each chunk asked for, by bucket."""
    ratios = discounts(_sums(tables))

    def opened(row) -> tuple[np.ndarray, ...]:
        contexts, counts = _unpacked(row.contexts, "u4"), _unpacked(row.counts, "u4").astype(np.int64)
        lower = word_probabilities(_unpacked(row.word_counts, "i8"), word_tally)
        starts = np.flatnonzero(np.diff(contexts.astype(np.int64), prepend=-1))
        return contexts, counts, lower, starts, _context_sums(counts, ratios, lower, starts)

    def sum_hot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                contexts, _, _, starts, sums = opened(row)
                hot = _unpacked(row.hot, "?")[starts]
                yield pd.DataFrame(sums[hot], columns=["total", "kept", "seen"]).assign(context=contexts[starts][hot].astype(np.int64))

    parts = tables.mapInPandas(sum_hot, "total double, kept double, seen double, context long")
    # Frequent contexts hold a fixed share of all tokens each, so there are few.
    whole = {row.context: row[1:] for row in parts.groupBy("context").agg(F.sum("total"), F.sum("kept"), F.sum("seen")).collect()}

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                contexts, counts, lower, starts, sums = opened(row)
                for k in np.flatnonzero(_unpacked(row.hot, "?")[starts]):
                    sums[k] = whole[int(contexts[starts[k]])]
                each = np.repeat(sums, np.diff(starts, append=len(contexts)), axis=0)
                scores = np.log10(backed_off(counts, lower, ratios, each)).astype("f4")
                parts = np.split(_unpacked(row.places, "u4"), np.cumsum(row.asked)[:-1])
                for chunk, places in zip(row.chunks, parts):
                    yield pd.DataFrame([(chunk, row.bucket, _packed(scores[places]))], columns=["chunk", "bucket", "scores"])

    return tables.mapInPandas(answer, "chunk long, bucket int, scores binary")


def score_documents(docs: DataFrame) -> DataFrame:
    """Every document's log10 probability under the Katz model and under add-one word counts.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = _chunks(docs)
    words = _count_words(chunks, buckets)
    tally = _sums(words.where("chunk = -1"))
    frequent = max(1, tally[0] // (4 * buckets))
    answers = words.where("chunk >= 0").groupBy("chunk").agg(F.collect_list(F.struct("bucket", "numbers", "counts")).alias("answers"))
    numbered = chunks.join(answers, "chunk")
    scores = _pair_scores(_count_pairs(numbered, buckets, frequent), tally)
    scores = scores.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "scores")).alias("pair_scores"))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                chunk = _Chunk(row, buckets)
                order = np.argsort(chunk.buckets(buckets, frequent), kind="stable")
                of_pair = np.empty(len(order))
                parts = sorted(row.pair_scores, key=lambda part: part["bucket"])
                of_pair[order] = np.concatenate([_unpacked(part["scores"], "f4") for part in parts])
                firsts = np.cumsum(chunk.sizes, dtype=np.int64) - chunk.sizes
                base = np.log10((chunk.counts + 1) / (tally[0] + tally[1] + 1))
                yield pd.DataFrame({
                    "doc_id": chunk.ids,
                    "held_out": [is_held_out(int(doc_id)) for doc_id in chunk.ids],
                    "n_tokens": chunk.sizes.astype(np.int64),
                    "n_known": np.add.reduceat((chunk.counts > 0).astype(np.int64), firsts),
                    "train_tokens": tally[0],
                    "base_score": np.add.reduceat(base, firsts),
                    "score": np.add.reduceat(of_pair[chunk.pair_of_token], firsts),
                })

    return numbered.join(scores, "chunk").mapInPandas(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
