"""Source divergence against its SQL and a search of all dominating terms."""

from __future__ import annotations

import duckdb
import numpy as np

from shelfheat.llm import source_divergence


def test_result_equals_its_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        tables = duckdb.connect()
        tables.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
        want = sorted(tables.execute(source_divergence.DOCUMENT_SOURCE_DIVERGENCE_SQL).fetchall())
        assert sorted(map(tuple, source_divergence.document_source_divergence(spark, folder).collect())) == want


def test_skyband_keeps_terms_with_few_dominators():
    draw = np.random.default_rng(5)
    n = 1500
    uses, lang_uses = draw.integers(0, 40, n), draw.integers(0, 60, n)
    terms = np.array([f"t{number:05d}" for number in draw.permutation(n)], object)
    for k in (1, 3, 50):
        dominators = [sum((uses >= uses[at]) & (lang_uses <= lang_uses[at]) & (terms < terms[at])) for at in range(n)]
        assert sorted(source_divergence.skyband(uses, lang_uses, terms, k)) == [at for at in range(n) if dominators[at] < k]


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, source string, value long, rank int, term string"
    # Made up: a null source, a language with one source, texts without letters and a very common word.
    rows = [(k, text, lang, source, 1, 1, "x") for k, (text, lang, source) in enumerate([
        ("Sea sea, SEA", "en", "a"), ("sea shore", "en", None), (None, "en", "a"), ("12 34", "de", "b"), ("é", None, "c"),
        ("sea " * 50_000, "en", "a")])]
    docs = spark.createDataFrame(rows, schema)
    found = {tuple(row) for row in source_divergence.source_divergence(docs, min_documents=2).collect()}
    # 'sea' is the only kept term, so its rate is 10^9 + 1 wherever it is used or not: (uses + 5) / (uses + 5).
    assert found == {("en", "", "pair", "a", 0, 1), ("en", "a", "pair", "", 0, 1)}
    assert source_divergence.source_divergence(docs.where("false")).count() == 0


def test_rates_are_exact_for_huge_counts(spark):
    uses, total, terms = 3_000_000_000_000_001, 9_000_000_000_000_000, 12_345
    row = spark.createDataFrame([(uses, total, terms)], "uses long, total long, terms long")
    got = row.select(source_divergence.rate(row.uses, row.total, row.terms)).first()[0]
    assert got == 1 + 10**9 * (uses + 5) // (total + 5 * terms)
