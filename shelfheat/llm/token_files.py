"""Tokenized documents in compressed files whose documents can be read one by one.

A file holds one zstandard frame per document (its ids as little-endian 32-bit integers),
then a skippable frame with the document ids, then a seek table in the public seekable
format: compressed size, size and checksum of every frame. Any zstandard tool can unpack
the whole file; `read_documents` unpacks only the frames asked for.

Documents are in ascending order of their ids across the files. A null or empty text is its
end id alone. Rows without a document id are left out. Documents that repeat an id are all kept, in the order of their texts. Files of
lost or repeated tasks are never listed, since only finished tasks report theirs.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfheat.llm.columns import in_small_batches, new_folder, reading_tasks, stored
from shelfheat.llm.encoding import IDS, encoder, tokenizer_path
from shelfheat.llm.files import open_file

END_ID = 2
_INDEX_MAGIC, _SEEK_MAGIC, _FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_HAS_CHECKSUMS = 0x80


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes documents to a binary stream, one frame each."""

    def __init__(self, stream):
        self._stream, self._doc_ids, self._entries = stream, [], []
        self._compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress

    def add(self, doc_id: int, ids: bytes) -> None:
        frame = self._compress(ids)
        self._stream.write(frame)
        self._doc_ids.append(doc_id)
        self._entries.append((len(frame), len(ids), _checksum(ids)))

    def finish(self) -> None:
        index = np.array(self._doc_ids, "<i8").tobytes()
        table = np.array(self._entries, _ENTRY).tobytes()
        footer = _FOOTER.pack(len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(struct.pack("<II", _INDEX_MAGIC, len(index)) + index)
        self._stream.write(struct.pack("<II", _SEEK_MAGIC, len(table) + len(footer)) + table + footer)


def read_frames(stream, wanted: Sequence[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """(document id, ids before it in the file, packed ids) of the wanted documents, or of all."""
    size = stream.size()
    count, _, magic = _FOOTER.unpack(stream.read_at(_FOOTER.size, size - _FOOTER.size))
    if magic != _FOOTER_MAGIC:
        raise ValueError("the file has no seek table")
    tail = count * (_ENTRY.itemsize + 8) + 16 + _FOOTER.size
    raw = stream.read_at(tail, size - tail)
    doc_ids = np.frombuffer(raw, "<i8", count, 8)
    table = np.frombuffer(raw, _ENTRY, count, 16 + 8 * count)
    places = np.cumsum(table["packed"], dtype=np.int64) - table["packed"]
    before = (np.cumsum(table["size"], dtype=np.int64) - table["size"]) // IDS.itemsize
    unpack = zstandard.ZstdDecompressor().decompress
    for k in range(count) if wanted is None else np.flatnonzero(np.isin(doc_ids, wanted)):
        ids = unpack(stream.read_at(int(table["packed"][k]), int(places[k])))
        if _checksum(ids) != table["checksum"][k]:
            raise ValueError(f"document {doc_ids[k]} is damaged")
        yield int(doc_ids[k]), int(before[k]), ids


def write_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode and write all documents; returns the list of files.

    Columns: place (order of the files), file, first_id, last_id, n_tokens.
    """
    folder, end = new_folder(docs, "token-files"), np.array([end_id], IDS).tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_all, place = encoder(tokenizer).encode_all, TaskContext.get().partitionId()
        file = f"{folder}/{place:06d}-{uuid.uuid4().hex}.ids.zst"
        stream, n_tokens, first, last = None, 0, None, None
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encode_all(batch["text"])):
                if stream is None:
                    stream, first = open_file(file, "wb"), doc_id
                    writer = FrameWriter(stream)
                ids, last = ids + end, doc_id
                writer.add(doc_id, ids)
                n_tokens += len(ids) // IDS.itemsize
        if stream is not None:
            writer.finish()
            stream.close()
            yield pd.DataFrame([(place, file, first, last, n_tokens)], columns=["place", "file", "first_id", "last_id", "n_tokens"])

    ordered = in_small_batches(docs).where("doc_id is not null").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(
        ordered.mapInPandas(write, "place int, file string, first_id long, last_id long, n_tokens long"), "token-file-lists"
    )


def read_documents(files: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """Documents read back from listed files: doc_id, start (ids of all documents before), ids.

    With `wanted`, only the files and frames that can hold these document ids are read.
    """
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    if wanted is not None:
        asked = F.array(*(F.lit(doc_id).cast("long") for doc_id in wanted))
        listed = listed.where(F.exists(asked, lambda x: x.between(F.col("first_id"), F.col("last_id"))))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, first in zip(batch["file"], batch["before"]):
                with open_file(file, "rb") as stream:
                    rows: list[tuple[int, int, bytes]] = []
                    size = 0
                    for doc_id, start, ids in read_frames(stream, wanted):
                        rows.append((doc_id, first + start, ids))
                        size += len(ids)
                        if size > 8_000_000:
                            yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])

    tasks = reading_tasks(files.select((F.col("n_tokens") * IDS.itemsize).alias("bytes")), "bytes")
    return listed.repartition(tasks, "file").mapInPandas(read, "doc_id long, start long, ids binary")


def write_and_read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files, and their ids' sizes and checksums as read back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    back = read_documents(write_documents(docs, tokenizer_path("word_bpe_49k.json")))
    return back.select(
        "doc_id", "start", (F.length("ids") / IDS.itemsize).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
