"""Near-duplicate documents: SimHash fingerprints linked by covering hashing.

Each fingerprint bit belongs to one of 15 classes, the non-zero vectors of four bits. A mask
keeps the classes whose vector has an odd product with the mask's own number. Any three
vectors leave a mask number orthogonal to all of them, so two fingerprints that differ in
at most three bits agree under some mask: no link is missed. About 34 bits are compared per
mask, which keeps buckets small.

Only distinct fingerprints are compared. A bucket of very many is split by masks over the
bits it leaves free, where the same argument holds. Within a bucket, found fingerprints
leave the search, which links the bucket without listing its pairs.

Texts are lower-cased (A-Z) and split at ASCII white space. Texts of fewer words than a
shingle are one shingle; a null text or one without words has fingerprint zero, linked
like any other. Rows with a null doc_id are left out. Repeated rows give repeated rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfheat.llm.columns import in_small_batches, stored
from shelfheat.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_CLASSES = 15
# A bucket's two mask levels leave 14 bits free, so no bucket of the second level has more.
BUCKET_LIMIT = 1 << 14
_SLICE = 50_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in more than half of the shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(shingle), _SEED) for shingle in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SLICE):
        part = hashes[start : start + _SLICE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _masks(bits: list[int]) -> list[int]:
    """Masks over these bits, one of which keeps none of any three of them."""
    return [
        sum(1 << bit for k, bit in enumerate(bits) if ((k % _CLASSES + 1) & number).bit_count() % 2)
        for number in range(1, _CLASSES + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


FIRST_MASKS = _masks(list(range(64)))
SECOND_MASKS = [
    [first | more for more in _masks([bit for bit in range(64) if not first >> bit & 1])] for first in FIRST_MASKS
]


def _spread(prints: DataFrame, masks: list[list[int]]) -> DataFrame:
    """Every fingerprint under each mask of its row in `masks`: mask, key, print, member."""
    table = F.array(*(F.array(*(F.lit(_signed(mask)) for mask in row)) for row in masks))
    each = prints.select("print", "member", "row", F.explode(F.get(table, F.col("row"))).alias("mask"))
    return each.select("row", "mask", F.col("mask").bitwiseAND(F.col("print")).alias("key"), "print", "member")


def _linked(prints: np.ndarray, members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all members connected within the distance."""
    links, left = [], np.arange(len(prints))
    while len(left):
        found, left = [left[0]], left[1:]
        while found and len(left):
            at = found.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            links += [(members[at], members[k]) for k in left[near]]
            found.extend(left[near])
            left = left[~near]
    return links


def _bucket_links(spread: DataFrame, distance: int, limit: int | None) -> DataFrame:
    """Links within buckets; the members of buckets over the limit come back as rows to split.

    Columns: a, b (a link), or row, print, member (with null a and b).
    """
    names = ["a", "b", "row", "print", "member"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, splitting = None, None
        for batch in _then_none(batches):
            rows = batch if rest is None else rest if batch is None else pd.concat([rest, batch])
            if rows is None or rows.empty:
                continue
            mask, key = rows["mask"].to_numpy(), rows["key"].to_numpy()
            row, prints, members = rows["row"].to_numpy(), rows["print"].to_numpy().view(np.uint64), rows["member"].to_numpy()
            edges = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
            edges = np.concatenate([[0], edges, [len(rows)]])
            last = edges[-2] if batch is not None else len(rows)
            out: list[tuple] = []
            for start, end in zip(edges[:-1], edges[1:]):
                bucket = (mask[start], key[start])
                if limit is not None and (bucket == splitting or end - start > limit):
                    splitting = bucket
                    out += [(None, None, row[k], int(prints[k].astype(np.int64)), members[k]) for k in range(start, end)]
                    last = max(last, end)
                elif start < last and end - start > 1:
                    out += [(a, b, None, None, None) for a, b in _linked(prints[start:end], members[start:end], distance)]
            rest = rows.iloc[last:] if last < len(rows) else None
            if out:
                yield pd.DataFrame(out, columns=names).astype("Int64")

    ordered = spread.repartition("mask", "key").sortWithinPartitions("mask", "key", "print")
    return ordered.mapInPandas(link, "a long, b long, row int, print long, member long")


def _then_none(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """doc_id, fingerprint (hexadecimal) and component_id, the smallest doc_id linked to it.

    `distance` is at most 3, for which the masks are made.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the masks cover distances of 0 to {MAX_DISTANCE} bits")

    def prints_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(text, shingle_words) for text in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": found})

    named = in_small_batches(docs).where("doc_id is not null").select("doc_id", "text")
    prints = stored(named.mapInPandas(prints_of, "doc_id long, print long"), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("member"))
    first = _spread(distinct.withColumn("row", F.lit(0)), [FIRST_MASKS])
    # A row number says which masks split the bucket further.
    numbered = first.withColumn("row", F.array_position(F.array(*(F.lit(_signed(m)) for m in FIRST_MASKS)), F.col("mask")).cast("int") - 1)
    found = stored(_bucket_links(numbered, distance, bucket_limit), "bucket-links")
    more = _bucket_links(_spread(found.where("a is null").select("row", "print", "member"), SECOND_MASKS), distance, None)
    links = found.where("a is not null").select("a", "b").union(more.select("a", "b"))
    components = connected_components(links, "a", "b").withColumnRenamed("node", "member")
    groups = distinct.join(components, "member", "left").select("print", F.coalesce("component", "member").alias("component_id"))
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """`docs` with one document of each group of near copies, that of the smallest doc_id."""
    found = near_copies(docs, shingle_words, distance).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_semi").select(docs.columns)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
