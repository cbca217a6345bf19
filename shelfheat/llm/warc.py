"""Web archives written with an index, and read back by coalesced byte ranges.

Every page becomes one gzip member holding one WARC record. Pages whose payload of at least
`MIN_REVISIT_BYTES` occurs again are stored once, under the largest page id; the others become
revisit records that refer to it. Each record's file, offset, length, URL and digest go
to an index table, and readers fetch selected records by sorted ranges, joined where they
are close.

A null payload is empty, a null URL is written as an empty one. Repeated rows of a page id are
written as often as they occur, and only rows of the storing page id stay responses. Rows without
a page id are left out, as nothing could ask for them.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfheat.llm.columns import in_small_batches, new_folder, reading_tasks, stored
from shelfheat.llm.files import open_file

MIN_REVISIT_BYTES = 1000
# Reads closer than this are joined, up to the largest range held in memory at once.
MAX_GAP = 64 * 1024
MAX_RANGE = 8 * 1024 * 1024

_INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
_PAGE = "urn:page:"


def _record(page_id: int, url: str, payload: bytes, digest: bytes, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_PAGE}{page_id}>",
        f"WARC-Target-URI: {' '.join(url.split())}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[3:3] = [
            f"WARC-Refers-To: <{_PAGE}{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and stored payload of one unpacked record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _with_original(pages: DataFrame) -> DataFrame:
    """page_id, url, html, and in `original` the page that stores the payload, if another does."""
    pages = in_small_batches(pages).where("page_id is not null").select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    payloads = pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).select("page_id", F.sha1("html").alias("digest"))
    shared = payloads.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    revisits = payloads.join(shared, "digest").where("page_id != original").select("page_id", "original").distinct()
    # As text: beside nulls, pandas would turn large integers into inexact floats.
    return pages.join(revisits.withColumn("original", F.col("original").cast("string")), "page_id", "left")


def write_archives(pages: DataFrame) -> DataFrame:
    """Write one archive per task and return the index: one row per record.

    Columns: page_id, url, digest (lower-case hex), record_type, file, offset, length.
    """
    folder = new_folder(pages, "archives")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, stream, offset = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, original in zip(batch["page_id"], batch["url"], batch["html"], batch["original"]):
                stream = stream or open_file(file, "wb")
                payload = html.encode()
                digest = hashlib.sha1(payload).digest()
                refers_to = None if original is None else int(original)
                packer = zlib.compressobj(wbits=31)
                member = packer.compress(_record(page_id, url, payload, digest, refers_to)) + packer.flush()
                stream.write(member)
                kind = "response" if refers_to is None else "revisit"
                rows.append((page_id, url, digest.hex(), kind, file, offset, len(member)))
                offset += len(member)
            yield pd.DataFrame(rows, columns=["page_id", "url", "digest", "record_type", "file", "offset", "length"])
        if stream is not None:
            stream.close()

    return stored(_with_original(pages).mapInPandas(write, _INDEX), "archive-indexes")


def _ranges(batch: pd.DataFrame) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Byte ranges (file, start, end, records) covering the index rows, which are in order."""
    file, start, end, records = None, 0, 0, []
    for name, offset, length in zip(batch["file"], batch["offset"], batch["length"]):
        if records and name == file and offset - end <= MAX_GAP and offset + length - start <= MAX_RANGE:
            records.append((offset, length))
        else:
            if records:
                yield file, start, end, records
            file, start, records = name, offset, [(offset, length)]
        end = offset + length
    if records:
        yield file, start, end, records


def read_records(index: DataFrame) -> DataFrame:
    """The selected records of an index, read from their archives.

    Columns: page_id, payload_bytes and payload_digest of the full payload (also for revisits,
    which don't store it), record_type, refers_to, payload as stored.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start, end, records in _ranges(batch):
                with open_file(file, "rb") as stream:
                    data = stream.read_at(end - start, start)
                rows = []
                for offset, length in records:
                    record = zlib.decompress(data[offset - start : offset - start + length], wbits=31)
                    warc, http, payload = parse_record(record)
                    page = lambda name: int(warc[name].strip("<>").removeprefix(_PAGE)) if name in warc else None
                    digest = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    rows.append((page("WARC-Record-ID"), int(http["Content-Length"]), digest, warc["WARC-Type"], page("WARC-Refers-To"), payload))
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
                # Typed from the start, as large integers beside nulls would become floats.
                yield pd.DataFrame({name: pd.Series(values, dtype="Int64" if name == "refers_to" else None) for name, values in zip(names, zip(*rows))})

    # Ranges of many records can share a file, so files are split among tasks by megabytes.
    part = F.floor(F.col("offset") / MAX_RANGE)
    tasks = reading_tasks(index, "length")
    ordered = index.select("file", "offset", "length").repartition(tasks, "file", part).sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )


def write_and_read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives, and every record as read back from them."""
    return read_records(write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"))).drop("payload")
