r"""How the sources of each language differ in their words.

A term is a run of letters: `[^\x00-\x40\x5B-\x60\x7B-\x7F]+` with A-Z lower-cased. A language keeps
the terms of at least `min_documents` of its documents. A term's rate in a source is its smoothed
share of the kept terms there, in parts per billion, in exact integer arithmetic. Two sources differ by the
sum of all differences in rate; a source's terms stand out by how far their rate exceeds the language's.

The leading terms come from a dominance skyband. A term that is more frequent in the source, less
frequent in the language and earlier in UTF-8 order than another never ranks behind it. Every task
therefore keeps only terms that fewer than `top` others beat in this way, and those are ranked.

Null texts, languages and sources are read as ''. Repeated rows count each time. A language without kept terms has
distances of 0 and no leading terms. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfheat.llm.columns import in_small_batches, stored

MIN_DOCUMENTS = 30
TOP_TERMS = 50
PER_BILLION = 1_000_000_000
SMOOTHING = 5

_LETTERS = {*range(128, 256), *string.ascii_letters.encode()}
_TO_TERMS = bytes(byte if byte in _LETTERS else 32 for byte in range(256)).lower()
_TERMS_HELD = 200_000
_CHUNK = 512


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of every term by language and source, summed up within the task."""
    uses, holders = defaultdict(Counter), defaultdict(Counter)

    def counted() -> pd.DataFrame:
        rows = [(*group, term.decode(), n, holders[group][term]) for group, terms in uses.items() for term, n in terms.items()]
        uses.clear(), holders.clear()
        return pd.DataFrame(rows, columns=["lang", "source", "term", "uses", "documents"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            terms = text.encode().translate(_TO_TERMS).split()
            uses[lang, source].update(terms)
            holders[lang, source].update(set(terms))
        if sum(map(len, uses.values())) > _TERMS_HELD:
            yield counted()
    yield counted()


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every kept term of a language: lang, term, lang_uses, held (its uses in each source that has it)."""
    texts = in_small_batches(docs).select("lang", "source", "text")
    counts = texts.mapInPandas(_count_terms, "lang string, source string, term string, uses long, documents long")
    # Both groupings need a term's rows of one language together, so one shuffle serves them.
    by_source = counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    return by_source.groupBy("lang", "term").agg(
        F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents"),
        F.collect_list(F.struct("source", "uses")).alias("held"),
    ).where(F.col("documents") >= min_documents).drop("documents")


def rate(uses: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 * (uses + 5) / (total + 5 * terms)), exact for any number of uses."""
    wide = "decimal(28,0)"
    above = (uses + SMOOTHING).cast(wide) * F.lit(PER_BILLION).cast("decimal(10,0)")
    return F.call_function("div", above, (total + SMOOTHING * terms).cast(wide)) + 1


def _summed_differences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every two sources of a language, the differences in rate summed over the task's terms.

    A row is a term: `places` and `rates` of the sources that have it, and `absent`, the rate of a term that is
    absent, for every source. A task holds one number for each pair of sources, as the result itself does.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, terms in batch.groupby("lang", sort=False):
            absent = np.asarray(terms["absent"].iloc[0], np.int64)
            rates = np.tile(absent, (len(terms), 1))
            rows = np.repeat(np.arange(len(terms)), terms["places"].map(len))
            rates[rows, np.concatenate(terms["places"].to_list())] = np.concatenate(terms["rates"].to_list())
            total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
            for place in range(len(absent)):
                total[place] += np.abs(rates - rates[:, place, None]).sum(0)
    for lang, total in sums.items():
        for place, values in enumerate(total):
            yield pd.DataFrame({"lang": lang, "place": place, "other": np.arange(len(total)), "value": values})


def skyband(uses: np.ndarray, lang_uses: np.ndarray, terms: np.ndarray, k: int) -> np.ndarray:
    """Places of the terms that fewer than `k` others dominate.

    One dominates another if it has at least as many uses here, at most as many in the language, and comes earlier.
    """
    names = np.empty(len(terms), np.int64)
    names[np.argsort(terms, kind="stable")] = np.arange(len(terms))
    # Sorted like this, a term's dominators all stand before it.
    order = np.lexsort((names, lang_uses, -uses))
    kept = np.empty(0, np.int64)
    for start in range(0, len(order), _CHUNK):
        chunk = order[start : start + _CHUNK]
        # A dropped term's dominators number k or more and also dominate whatever it dominates, so counting those kept is enough.
        before = (lang_uses[kept] <= lang_uses[chunk, None]) & (names[kept] < names[chunk, None])
        within = np.tril((lang_uses[chunk] <= lang_uses[chunk, None]) & (names[chunk] < names[chunk, None]), -1)
        kept = np.concatenate([kept, chunk[before.sum(1) + within.sum(1) < k]])
    return kept


def _leading_terms(k: int):
    """Reduces a task's terms to the skyband of every language and source."""

    def reduced(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [
            part.iloc[skyband(part["uses"].to_numpy(), part["lang_uses"].to_numpy(), part["term"].to_numpy(), k)]
            for _, part in rows.groupby(["lang", "source"], sort=False)
        ]
        return pd.concat(parts) if parts else rows

    def lead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, waiting, n = None, [], 0
        for batch in batches:
            waiting.append(batch)
            n += len(batch)
            if n > max(50_000, 0 if held is None else len(held)):
                held, waiting, n = reduced(pd.concat([held, *waiting])), [], 0
        if waiting:
            held = reduced(pd.concat([held, *waiting]))
        if held is not None:
            yield held

    return lead


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Every source of every language beside the language's other sources, and its leading terms.

    Columns: lang, source, part ('pair' or 'term'), item (the other source, or the term), value (the
    difference in parts per billion) and rank, from 1 for the largest; ties go by the item's UTF-8 order.
    """
    texts = docs.select(*(F.coalesce(column, F.lit("")).alias(column) for column in ("lang", "source", "text")))
    kept = stored(term_counts(texts, min_documents), "source-terms")
    uses = kept.select("lang", "term", "lang_uses", F.inline("held"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    in_order = Window.partitionBy("lang").orderBy("source")
    groups = stored(groups.select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"), "terms", "lang_total",
        (F.row_number().over(in_order) - 1).alias("place")), "source-groups")

    rated = uses.join(groups, ["lang", "source"]).withColumn("rate", rate(F.col("uses"), F.col("total"), F.col("terms")))
    absent = groups.where("terms is not null").groupBy("lang").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("place", rate(F.lit(0), F.col("total"), F.col("terms")).alias("rate")))),
        lambda group: group["rate"]).alias("absent"))
    by_term = rated.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "rate")).alias("cells")).select(
        "lang", F.col("cells.place").alias("places"), F.col("cells.rate").alias("rates"))
    sums = by_term.join(absent, "lang").mapInPandas(
        _summed_differences, "lang string, place int, other int, value long",
    ).groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = groups.join(others, "lang").where("place != other").join(sums, ["lang", "place", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    lang_rate = rate(F.col("lang_uses"), F.col("lang_total"), F.col("terms"))
    above = rated.withColumn("value", F.col("rate") - lang_rate).where("value > 0")
    columns = above.select("lang", "source", "term", "uses", "lang_uses", "value")
    leading = columns.mapInPandas(_leading_terms(top), columns.schema).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(ranked)).union(
        leading.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the table `documents` differ."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))


# The same result as one query over a table `documents`.
DOCUMENT_SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(terms) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), sizes AS (
    SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY ALL
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM uses SEMI JOIN kept USING (lang, term) GROUP BY ALL
), totals AS (
    SELECT lang, source, sum(n) AS n FROM counts GROUP BY ALL
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), rates AS (
    SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
           1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 5)) // (coalesce(t.n, 0) + 5 * s.v) AS p,
           1 + (1000000000::HUGEINT * (k.n + 5)) // (s.n + 5 * s.v) AS q
    FROM groups g JOIN kept k USING (lang) JOIN sizes s USING (lang)
    LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
    LEFT JOIN totals t ON t.lang = g.lang AND t.source = g.source
), differences AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM rates a JOIN rates b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN differences d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM rates WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS INTEGER) AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""
