"""Catalog jobs: load the item master, build the chain catalog, and audit its codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfheat.functions.codes import normalize_alt_code as alt_key_of
from shelfheat.functions.codes import normalize_primary_code as primary_key_of
from shelfheat.operators import catalog as cat
from shelfheat.plans import reference_views as rv
from shelfheat.plans.common import catalog as build, layout, tables
from shelfheat.sources import storage
from shelfheat.sources.tables import read_pos_table as read_checked


def read_pos_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item master rows with the declared schema; writes those with a NULL key part to a quarantine."""
    rows, quarantine = read_checked(spark, data_dir, "item_master")
    storage.write_snapshot(quarantine, out_dir or storage.table_dir(spark, "item_master_quarantine", data_dir))
    return rows


def item_master_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item master rows with a NULL store or item key part."""
    _rows, quarantine = read_checked(spark, data_dir, "item_master")
    return quarantine


def join_alt_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return cat.join_alt_codes(t.item_master, t.alt_codes)


def distinct_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return cat.distinct_catalog(t.item_master, t.alt_codes)


def normalize_primary_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct primary code text with its numeric lookup key."""
    codes = tables(spark, data_dir).item_master.select("primary_code").distinct()
    return codes.select("primary_code", primary_key_of("primary_code").alias("primary_key"))


def normalize_alt_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct alternate code text with its numeric lookup key."""
    codes = tables(spark, data_dir).alt_codes.select("alt_code").distinct()
    return codes.select("alt_code", alt_key_of("alt_code").alias("alt_key"))


def build_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the chain catalog; returns the written table."""
    out = out_dir or storage.table_dir(spark, "catalog", data_dir)
    return storage.replace_table(build(tables(spark, data_dir)), out)


def search_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose code text contains a code scanned on a current display."""
    t = tables(spark, data_dir)
    return cat.search_catalog(cat.distinct_catalog(t.item_master, t.alt_codes), layout(t))


def catalog_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_code_conflicts(build(tables(spark, data_dir)))


def invalid_catalog_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.invalid_catalog_codes(tables(spark, data_dir).item_master)


def code_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.code_conflict_groups(build(tables(spark, data_dir)))


# Reference SQL of the jobs above (DuckDB), used by the tests.

READ_POS_TABLE_SQL = """
SELECT store_id, item_pk, item_cpk, primary_code, brand, name, size FROM item_master
WHERE store_id IS NOT NULL AND item_pk IS NOT NULL AND item_cpk IS NOT NULL
"""

JOIN_ALT_CODES_SQL = """
SELECT i.store_id, i.item_pk, i.item_cpk, i.primary_code, i.brand, i.name, i.size, a.alt_code
FROM item_master i LEFT JOIN alt_codes a ON a.item_pk = i.item_pk AND a.item_cpk = i.item_cpk
"""

DISTINCT_CATALOG_SQL = f"""
SELECT DISTINCT item_pk, item_cpk, primary_code, brand, name, size, alt_code
FROM ({JOIN_ALT_CODES_SQL})
"""

NORMALIZE_PRIMARY_CODE_SQL = f"""
SELECT primary_code, {rv.PRIMARY_KEY_EXPR.format(c='primary_code')} AS primary_key
FROM (SELECT DISTINCT primary_code FROM item_master)
"""

NORMALIZE_ALT_CODE_SQL = f"""
SELECT alt_code, {rv.ALT_KEY_EXPR.format(c='alt_code')} AS alt_key
FROM (SELECT DISTINCT alt_code FROM alt_codes)
"""

BUILD_CATALOG_SQL = rv.with_(rv.CATALOG) + "SELECT * FROM catalog"

SEARCH_CATALOG_SQL = rv.with_(*rv.LAYOUT_STEPS, rv.CATALOG) + """
SELECT DISTINCT c.item_pk, c.item_cpk, c.primary_code, c.brand, c.name, c.size, c.alt_code
FROM catalog c
WHERE EXISTS (
  SELECT 1 FROM (SELECT DISTINCT CAST(scan_code AS VARCHAR) AS t FROM layout
                 WHERE scan_code IS NOT NULL) s
  WHERE contains(c.primary_code, s.t) OR contains(c.alt_code, s.t))
"""

CATALOG_CODE_CONFLICTS_SQL = rv.with_(rv.CATALOG, rv.BY_PRIMARY, rv.BY_ALT) + """
, held AS (
  SELECT primary_key AS code, item_pk, item_cpk, true AS as_p FROM catalog WHERE primary_key IS NOT NULL
  UNION ALL
  SELECT alt_key, item_pk, item_cpk, false FROM catalog WHERE alt_key IS NOT NULL
), per_code AS (
  SELECT code,
         count(DISTINCT item_pk::VARCHAR || ':' || item_cpk::VARCHAR) AS items,
         count(DISTINCT item_pk::VARCHAR || ':' || item_cpk::VARCHAR) FILTER (WHERE as_p) AS as_primary,
         count(DISTINCT item_pk::VARCHAR || ':' || item_cpk::VARCHAR) FILTER (WHERE NOT as_p) AS as_alternate
  FROM held GROUP BY code
)
SELECT pc.code, pc.items, pc.as_primary, pc.as_alternate,
       COALESCE(p.item_pk, a.item_pk) AS chosen_pk,
       CASE WHEN p.item_pk IS NOT NULL THEN p.item_cpk ELSE a.item_cpk END AS chosen_cpk
FROM per_code pc
LEFT JOIN by_primary p ON p.code = pc.code
LEFT JOIN by_alt a ON a.code = pc.code
WHERE pc.items >= 2
"""

INVALID_CATALOG_CODES_SQL = f"""
SELECT item_pk, item_cpk, primary_code,
       CASE WHEN primary_code IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(trim(primary_code, ' '), '[0-9]+') THEN 'not_digits'
            ELSE 'overflow' END AS reason,
       count(DISTINCT store_id) AS stores
FROM item_master
WHERE {rv.PRIMARY_KEY_EXPR.format(c='primary_code')} IS NULL
GROUP BY item_pk, item_cpk, primary_code
"""

CODE_CONFLICT_GROUPS_SQL = "WITH RECURSIVE " + rv.with_(rv.CATALOG)[len("WITH "):] + """
, codes AS (
  SELECT DISTINCT primary_key AS code, item_pk, item_cpk FROM catalog WHERE primary_key IS NOT NULL
  UNION
  SELECT DISTINCT alt_key, item_pk, item_cpk FROM catalog WHERE alt_key IS NOT NULL
), links AS (
  SELECT DISTINCT a.item_pk AS pk1, a.item_cpk AS cpk1, b.item_pk AS pk2, b.item_cpk AS cpk2
  FROM codes a JOIN codes b ON a.code = b.code
  WHERE a.item_pk <> b.item_pk OR a.item_cpk <> b.item_cpk
), reach AS (
  SELECT pk1, cpk1, pk2, cpk2 FROM links
  UNION
  SELECT r.pk1, r.cpk1, l.pk2, l.cpk2 FROM reach r JOIN links l ON l.pk1 = r.pk2 AND l.cpk1 = r.cpk2
), members AS (
  SELECT pk1, cpk1, pk2, cpk2 FROM reach
  UNION
  SELECT pk1, cpk1, pk1, cpk1 FROM reach
)
SELECT pk1 AS item_pk, cpk1 AS item_cpk,
       min({'p': pk2, 'c': cpk2}).p AS group_pk, min({'p': pk2, 'c': cpk2}).c AS group_cpk,
       count(*) AS group_size
FROM members GROUP BY pk1, cpk1
"""
