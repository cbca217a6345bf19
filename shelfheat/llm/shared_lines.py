"""Line de-duplication across documents, in DataFrame operations only.

Lines are compared by hashes of their trimmed, lower-cased text. The hashes are dealt out by
range and sorted by document and position within each range, so the first row of a hash is
its keeper. Since the ranges also split by document, a line found in a third of the corpus
spreads over many tasks. The operator returns, per document, the runs of lines to keep: a
run-length compressed bitmap in place of the text.

A null or empty text is one empty line. Documents with a null id keep every line and don't
count as holders. Rows that repeat a document under one id count once and lose the same lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfheat.llm.columns import stored, unused_name

MIN_CHARS = 40
MIN_DOCUMENTS = 5
_SPACE = " \t\n\x0b\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _keep_runs(dropped: Column, n_lines: Column) -> Column:
    """Runs (start, length) of the lines between dropped positions, which are in order."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(dropped)),
        lambda k: F.struct(
            F.coalesce(F.get(dropped, k - 1) + 1, F.lit(0)).alias("start"),
            (F.coalesce(F.get(dropped, k), n_lines) - F.coalesce(F.get(dropped, k - 1) + 1, F.lit(0))).alias("length"),
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)


def line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Documents that lose lines: doc_id, n_dropped, keep (runs of kept lines: start, length).

    A line of at least `min_chars` characters in at least `min_documents` documents stays only
    in the document with the largest id.
    """
    each = docs.where("doc_id is not null").select("doc_id", F.posexplode(_lines(F.col("text"))).alias("place", "line"))
    key = F.translate(F.btrim("line", F.lit(_SPACE)), string.ascii_uppercase, string.ascii_lowercase)
    long = each.select("doc_id", "place", key.alias("key")).where(F.length("key") >= min_chars)
    hashed = long.select(F.xxhash64("key").alias("hash"), F.hash("key").alias("check"), "doc_id", "place")
    ordered = hashed.repartitionByRange("hash", "check", "doc_id").sortWithinPartitions("hash", "check", F.desc("doc_id"), "place")
    ordered = stored(ordered, "line-hashes")

    holders = ordered.groupBy("hash", "check", "doc_id").agg(F.min("place"))
    shared = holders.groupBy("hash", "check").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_documents)
    dropped = ordered.join(shared, ["hash", "check"]).where("doc_id != keeper")
    places = dropped.groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("dropped"))
    # The last run ends with the text, whose length only the text itself tells.
    return places.select("doc_id", F.size("dropped").alias("n_dropped"), _keep_runs(F.col("dropped"), F.lit((1 << 31) - 1)).alias("keep"))


def _kept_text(text: Column, keep: Column) -> Column:
    lines = _lines(text)
    return F.array_join(F.flatten(F.transform(keep, lambda run: F.slice(lines, run["start"] + 1, run["length"]))), "\n")


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """`docs` with shared lines left only in their last holder; other texts stay as they are."""
    keep, key = unused_name(docs, "keep"), unused_name(docs, "kept_doc_id")
    bitmaps = line_bitmaps(docs, min_chars, min_documents).select(F.col("doc_id").alias(key), F.col("keep").alias(keep))
    text = F.when(F.col(keep).isNull(), F.col("text")).otherwise(_kept_text(F.col("text"), F.col(keep)))
    return docs.join(bitmaps, F.col("doc_id") == F.col(key), "left").withColumn("text", text).select(docs.columns)


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of lines, how many it loses, and the digest of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = docs.join(line_bitmaps(docs), "doc_id", "left")
    text = F.when(F.col("keep").isNull(), F.coalesce("text", F.lit(""))).otherwise(_kept_text(F.col("text"), F.col("keep")))
    return found.select(
        "doc_id",
        F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(text, 256).alias("kept_sha256"),
    )


# The same report as one query over a table `documents`.
SHARED_LINE_REPORT_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT k.*, s.keeper IS NOT NULL AND s.keeper <> k.doc_id AS dropped FROM keyed k LEFT JOIN shared s USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
