"""Identification jobs: which catalog item each facing shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfheat.operators import catalog as cat
from shelfheat.plans import reference_views as rv
from shelfheat.plans.common import catalog, facings, layout, tables

FACING = ["store_id", "display_id", "shelf", "slot", "scan_code"]
LOOKED_UP = ["item_pk", "item_cpk", "brand", "name", "size"]


def lookup_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return cat.lookup_primary(layout(t), catalog(t)).select(*FACING, *["p_" + c for c in LOOKED_UP])


def lookup_alternate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return cat.lookup_alternate(layout(t), catalog(t)).select(*FACING, *["a_" + c for c in LOOKED_UP])


def coalesce_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    cg = catalog(t)
    merged = cat.coalesce_identity(cat.lookup_alternate(cat.lookup_primary(layout(t), cg), cg))
    return merged.select(*FACING, "item_pk", "item_cpk", "match_kind", "brand", "name", "size")


def default_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    return facings(tables(spark, data_dir))


def facing_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return facings(tables(spark, data_dir))


# Reference SQL of the jobs above (DuckDB), used by the tests.

_LOOKUP_STEPS = (*rv.LAYOUT_STEPS, rv.CATALOG, rv.BY_PRIMARY, rv.BY_ALT)

LOOKUP_PRIMARY_SQL = rv.with_(*_LOOKUP_STEPS) + """
SELECT l.store_id, l.display_id, l.shelf, l.slot, l.scan_code, p.item_pk AS p_item_pk,
       p.item_cpk AS p_item_cpk, p.brand AS p_brand, p.name AS p_name, p.size AS p_size
FROM layout l LEFT JOIN by_primary p ON l.scan_code = p.code
"""

LOOKUP_ALTERNATE_SQL = rv.with_(*_LOOKUP_STEPS) + """
SELECT l.store_id, l.display_id, l.shelf, l.slot, l.scan_code, a.item_pk AS a_item_pk,
       a.item_cpk AS a_item_cpk, a.brand AS a_brand, a.name AS a_name, a.size AS a_size
FROM layout l LEFT JOIN by_alt a ON l.scan_code = a.code
"""

COALESCE_IDENTITY_SQL = rv.with_(*_LOOKUP_STEPS) + """
SELECT l.store_id, l.display_id, l.shelf, l.slot, l.scan_code,
       COALESCE(p.item_pk, a.item_pk) AS item_pk, COALESCE(p.item_cpk, a.item_cpk) AS item_cpk,
       CASE WHEN p.item_pk IS NOT NULL THEN 'primary'
            WHEN a.item_pk IS NOT NULL THEN 'alternate' ELSE 'none' END AS match_kind,
       COALESCE(p.brand, a.brand) AS brand, COALESCE(p.name, a.name) AS name,
       COALESCE(p.size, a.size) AS size
FROM layout l LEFT JOIN by_primary p ON l.scan_code = p.code LEFT JOIN by_alt a ON l.scan_code = a.code
"""

FACING_IDENTITY_SQL = rv.with_(*rv.FACING_STEPS) + "SELECT * FROM facings"

DEFAULT_UNMATCHED_SQL = FACING_IDENTITY_SQL
