"""Best-fit packing of tokenized documents into training sequences, by minimum bin slack.

A sequence takes the longest piece left and the combination of other lengths that fills it
best, found by subset sums over a bitset of reachable fills. Only how many pieces have
each length matters, and there are no more lengths than `capacity`; so one small plan is
made from the counts of all pieces, and every piece looks up its place in it. A combination
is repeated for as long as the counts allow, which is what refilling bin by bin would do.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfheat.llm.columns import in_small_batches, stored
from shelfheat.llm.encoding import IDS, encoder, tokenizer_path

CAPACITY = 1024
END_ID = 2


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """The longest piece and the lengths that fill its sequence best, each with its number."""
    longest = max(counts)
    left = capacity - longest
    reach, steps = 1, []
    for length in sorted(counts, reverse=True):
        available = min(counts[length] - (length == longest), left // length)
        share = 1
        while available > 0 and not reach >> left & 1:
            share = min(share, available)
            steps.append((length, share, reach))
            reach |= reach << length * share & (1 << left + 1) - 1
            available -= share
            share *= 2
    fill = reach.bit_length() - 1
    chosen = Counter({longest: 1})
    for length, share, before in reversed(steps):
        if not before >> fill & 1:
            chosen[length] += share
            fill -= length * share
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Of each length, in the order its pieces are dealt out: rows of (first piece, pieces per
    sequence, first sequence, offset in the sequence)."""
    left = {length: n for length, n in counts.items() if n}
    dealt, plan, sequence = Counter(), {length: [] for length in left}, 0
    while left:
        chosen = fullest(left, capacity)
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            plan[length].append((dealt[length], n, sequence, offset))
            offset += length * n
            dealt[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in plan.items()}


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's pieces, numbered by length within the task that made them."""
    end = np.array([end_id], IDS).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task, made = encoder(tokenizer).encode, TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end
                size = len(ids) // IDS.itemsize
                edges = [0, *range(size % capacity or capacity, size + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                    length = stop - start
                    crc = zlib.crc32(ids[start * IDS.itemsize : stop * IDS.itemsize])
                    rows.append((doc_id, piece, start, length, crc, task, made[length]))
                    made[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"])

    return in_small_batches(docs).select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"
    )


def pack(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document with its sequence and place there.

    A document is its ids and `end_id`; a null or empty text is `end_id` alone. Only documents
    over `capacity` are cut, the rest of the division first. Repeated documents are packed
    each time. Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    pieces = stored(_pieces(docs, tokenizer, end_id, capacity), "packing")
    by_task = pieces.groupBy("task", "length").count()
    plan = packing_plan({row.length: row.n for row in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number, lengths = batch["first"].to_numpy() + batch["number"].to_numpy(), batch["length"].to_numpy()
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                rows = plan[int(length)]
                row = rows[np.searchsorted(rows[:, 0], number[at], side="right") - 1]
                turn, place_in = np.divmod(number[at] - row[:, 0], row[:, 1])
                sequence[at] = row[:, 2] + turn
                offset[at] = row[:, 3] + place_in * length
            yield batch.drop(columns=["task", "number", "first"]).assign(sequence_id=sequence, offset=offset)

    return pieces.join(firsts, ["task", "length"]).select(*pieces.columns, "first").mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, tokenizer_path("byte_bpe_50k.json"))
