"""Matching jobs: what a wrong code meant, and which items are the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfheat.functions.codes import normalize_primary_code
from shelfheat.operators import matching
from shelfheat.plans import reference_views as rv
from shelfheat.plans.common import catalog, layout, tables


def misread_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that may be meant by each scanned or hand-keyed code that identifies none.

    Proposed is every item with a code one slip away. How often the code occurs on shelves and in the
    stocktaking tells which codes to correct first.
    """
    t = tables(spark, data_dir)
    held = catalog(t).select(*matching.ITEM_KEY, F.explode(F.array("primary_key", "alt_key")).alias("meant_code")).filter(
        "meant_code IS NOT NULL").distinct()
    seen = layout(t).select(F.col("scan_code").alias("code"), F.lit(1).alias("facing"), F.lit(0).alias("count")).union(
        t.stock_counts.select(normalize_primary_code("code"), F.lit(0), F.lit(1)))
    codes = seen.filter("code IS NOT NULL").groupBy("code").agg(F.sum("facing").alias("facings"), F.sum("count").alias("counts"))
    unknown = codes.join(held.select(F.col("meant_code").alias("code")), "code", "left_anti")
    proposed = matching.meant_codes(unknown, held).join(held, "meant_code").groupBy("code", *matching.ITEM_KEY).agg(
        F.min("meant_code").alias("meant_code"))
    candidates = proposed.groupBy("code").agg(F.count(F.lit(1)).alias("candidates"))
    return proposed.join(candidates, "code").join(unknown, "code").select(
        "code", *matching.ITEM_KEY, "meant_code", "candidates", "facings", "counts")


def duplicate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of item keys whose labels have at least four fifths of their words in common.

    Such items are usually one product listed twice, which splits its sales.
    """
    return matching.similar_items(matching.item_words(tables(spark, data_dir).item_master))


# Reference SQL of the jobs above (DuckDB), used by the tests. Both compare all pairs.

MISREAD_CODES_SQL = rv.with_(*rv.LAYOUT_STEPS, rv.CATALOG) + f"""
, held AS (
  SELECT DISTINCT item_pk, item_cpk, unnest([primary_key, alt_key]) AS meant FROM catalog
), seen AS (
  SELECT scan_code AS code, 1 AS facing, 0 AS counted FROM layout
  UNION ALL SELECT {rv.PRIMARY_KEY_EXPR.format(c="code")}, 0, 1 FROM stock_counts
), unknown AS (
  SELECT code, sum(facing) AS facings, sum(counted) AS counts FROM seen
  WHERE code IS NOT NULL AND code NOT IN (SELECT meant FROM held WHERE meant IS NOT NULL) GROUP BY code
), proposed AS (
  SELECT u.code, h.item_pk, h.item_cpk, min(h.meant) AS meant_code, any_value(u.facings) AS facings, any_value(u.counts) AS counts
  FROM unknown u JOIN held h ON damerau_levenshtein(CAST(u.code AS VARCHAR), CAST(h.meant AS VARCHAR)) = 1 GROUP BY ALL
)
SELECT code, item_pk, item_cpk, meant_code, count(*) OVER (PARTITION BY code) AS candidates,
       CAST(facings AS BIGINT) AS facings, CAST(counts AS BIGINT) AS counts FROM proposed
"""

DUPLICATE_ITEMS_SQL = r"""
WITH labels AS (
  SELECT item_pk, item_cpk, unnest(regexp_extract_all(lower(concat_ws(' ', brand, name, size)), '\p{L}+|[0-9]+')) AS word FROM item_master
), items AS (
  SELECT item_pk, item_cpk, list(DISTINCT word) AS words FROM labels GROUP BY ALL
), pairs AS (
  SELECT a.item_pk AS a_pk, a.item_cpk AS a_cpk, b.item_pk AS b_pk, b.item_cpk AS b_cpk,
         len(list_intersect(a.words, b.words)) AS common, len(a.words) + len(b.words) AS total
  FROM items a JOIN items b ON (a.item_pk, a.item_cpk) < (b.item_pk, b.item_cpk)
)
SELECT a_pk, a_cpk, b_pk, b_cpk, common / (total - common) AS similarity FROM pairs WHERE 100 * common >= 80 * (total - common)
"""
