"""Layout jobs: scanner exports in, shelf coordinates of every facing out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfheat.functions.periods import ts_literal
from shelfheat.operators import catalog as cat
from shelfheat.operators import layout as lay
from shelfheat.plans import reference_views as rv
from shelfheat.plans.common import catalog, layout, tables
from shelfheat.sources import storage

# Moment at which display_layout_as_of reconstructs the layouts by default.
LAYOUT_AS_OF = "2024-01-01 00:00:00"


def parse_scan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return lay.parse_scan_files(tables(spark, data_dir).scan_files)


def scan_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return lay.scan_file_validation(tables(spark, data_dir).scan_files)


def ingest_scan_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse each display's current export, write the scans and quarantine tables.

    Returns the scans table as written. Rerunning over the same files writes an
    identical snapshot, so the current table is unchanged.
    """
    scans, quarantine = lay.ingest_scan_files(tables(spark, data_dir).scan_files)
    out = out_dir or storage.table_dir(spark, "scans", data_dir)
    storage.write_snapshot(quarantine, f"{out}/quarantine")
    return storage.replace_table(scans, f"{out}/scans")


def expand_facings(spark: SparkSession, data_dir: str) -> DataFrame:
    scans, _ = lay.ingest_scan_files(tables(spark, data_dir).scan_files)
    return lay.expand_facings(scans)


def assign_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    scans, _ = lay.ingest_scan_files(tables(spark, data_dir).scan_files)
    return lay.assign_shelves(lay.expand_facings(scans))


def drop_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    scans, _ = lay.ingest_scan_files(tables(spark, data_dir).scan_files)
    return lay.drop_markers(lay.assign_shelves(lay.expand_facings(scans)))


def assign_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout(tables(spark, data_dir))


def display_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout(tables(spark, data_dir))


def display_layout_as_of(spark: SparkSession, data_dir: str, as_of: str = LAYOUT_AS_OF) -> DataFrame:
    """Layout of every display from the latest export made by ``as_of``."""
    scans, _ = lay.ingest_scan_files(tables(spark, data_dir).scan_files, ts_literal(as_of))
    laid = lay.lay_out(scans)
    ids = scans.select("store_id", "display_id", "scan_id").distinct()
    return laid.join(ids, ["store_id", "display_id"]).select(
        "store_id", "display_id", "scan_id", "shelf", "slot", "seq", "facing_no", "scan_code")


def grid_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return lay.grid_extent(layout(tables(spark, data_dir)))


def complete_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return lay.complete_grid(layout(tables(spark, data_dir)))


def layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lay.layout_changes(tables(spark, data_dir).scan_files)


def display_item_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a display's assortment, export by export.

    Each export of a display is compared with the one before it: one row per
    code whose facings changed, with the item the code identifies (primary
    code first, then alternate; NULL key and match_kind 'none' when unknown).
    Unlike layout_changes, which looks at the two latest exports only, this
    keeps the whole history, so resets can be counted and dated per display.
    """
    t = tables(spark, data_dir)
    cat_rows = catalog(t)
    changes = lay.export_history_changes(t.scan_files)
    ident = cat.coalesce_identity(cat.lookup_alternate(cat.lookup_primary(changes, cat_rows), cat_rows))
    return ident.select(
        *lay.DISPLAY, "scan_id", "exported_at", "prev_scan_id", "prev_exported_at", "scan_code",
        "item_pk", "item_cpk", "match_kind", "old_facings", "new_facings", "change")


# Reference SQL of the jobs above (DuckDB), used by the tests.

PARSE_SCAN_FILES_SQL = rv.with_(rv.EXPORTS, rv.EXPORT_LINES, rv.PARSED) + """
SELECT scan_id, store_id, display_id, seq, scan_code, facings FROM parsed
"""

SCAN_FILE_VALIDATION_SQL = rv.with_(rv.EXPORTS, rv.EXPORT_LINES, rv.PARSED, rv.EXPORT_CHECKS) + """
SELECT c.scan_id, c.store_id, c.display_id, c.exported_at, c.data_lines, c.bad_codes,
       c.bad_counts, d.deliveries, c.bad_counts = 0 AS valid,
       row_number() OVER (PARTITION BY c.store_id, c.display_id
                          ORDER BY c.exported_at DESC, c.scan_id DESC) = 1 AS is_current
FROM export_checks c
JOIN (SELECT scan_id, count(*) AS deliveries FROM scan_files GROUP BY scan_id) d
  ON d.scan_id = c.scan_id
"""

_UP_TO_INGESTED = rv.LAYOUT_STEPS[:6]

INGEST_SCAN_FILES_SQL = rv.with_(*_UP_TO_INGESTED) + """
SELECT store_id, display_id, scan_id, seq, scan_code, facings FROM ingested
"""

EXPAND_FACINGS_SQL = rv.with_(*_UP_TO_INGESTED, rv.EXPANDED) + """
SELECT store_id, display_id, seq, facing_no, scan_code FROM expanded
"""

ASSIGN_SHELVES_SQL = rv.with_(*_UP_TO_INGESTED, rv.EXPANDED, rv.SHELVED) + """
SELECT store_id, display_id, seq, facing_no, scan_code, is_marker, shelf FROM shelved
"""

DROP_MARKERS_SQL = rv.with_(*_UP_TO_INGESTED, rv.EXPANDED, rv.SHELVED) + """
SELECT store_id, display_id, seq, facing_no, scan_code, shelf FROM shelved WHERE NOT is_marker
"""

DISPLAY_LAYOUT_SQL = rv.with_(*rv.LAYOUT_STEPS) + """
SELECT store_id, display_id, shelf, slot, seq, facing_no, scan_code FROM layout
"""

ASSIGN_SLOTS_SQL = DISPLAY_LAYOUT_SQL

DISPLAY_LAYOUT_AS_OF_SQL = rv.with_(
    *rv.LAYOUT_STEPS[:4],
    rv.CURRENT_EXPORTS.replace(
        "FROM export_checks)", f"FROM export_checks WHERE exported_at <= TIMESTAMP '{LAYOUT_AS_OF}')"),
    *rv.LAYOUT_STEPS[5:],
) + """
SELECT l.store_id, l.display_id, c.scan_id, l.shelf, l.slot, l.seq, l.facing_no, l.scan_code
FROM layout l JOIN current_exports c ON c.store_id = l.store_id AND c.display_id = l.display_id
"""

GRID_EXTENT_SQL = rv.with_(*rv.LAYOUT_STEPS) + """
SELECT store_id, display_id, max(slot) AS width, max(shelf) AS height, count(*) AS facings,
       count(DISTINCT shelf) AS shelves
FROM layout GROUP BY store_id, display_id
"""

COMPLETE_GRID_SQL = rv.with_(*rv.LAYOUT_STEPS) + """
SELECT store_id, display_id, shelf, slot, false AS is_filler, seq, facing_no, scan_code FROM layout
UNION ALL
SELECT s.store_id, s.display_id, s.shelf, CAST(g.slot AS INTEGER), true, NULL, NULL, NULL
FROM (SELECT store_id, display_id, shelf, max(slot) AS n FROM layout GROUP BY ALL) s
JOIN (SELECT store_id, display_id, max(slot) AS w FROM layout GROUP BY ALL) d
  ON d.store_id = s.store_id AND d.display_id = s.display_id,
LATERAL (SELECT unnest(generate_series(s.n + 1, d.w)) AS slot) g
WHERE s.n < d.w
"""

LAYOUT_CHANGES_SQL = rv.with_(rv.EXPORTS, rv.EXPORT_LINES, rv.PARSED) + """
, ranked AS (
  SELECT scan_id, store_id, display_id,
         row_number() OVER (PARTITION BY store_id, display_id ORDER BY exported_at DESC, scan_id DESC) AS rk,
         count(*) OVER (PARTITION BY store_id, display_id) AS n
  FROM exports
), per_code AS (
  SELECT r.store_id, r.display_id, p.scan_code,
         sum(CASE WHEN r.rk = 2 THEN p.facings ELSE 0 END) AS old_facings,
         sum(CASE WHEN r.rk = 1 THEN p.facings ELSE 0 END) AS new_facings
  FROM ranked r JOIN parsed p ON p.scan_id = r.scan_id
  WHERE r.rk <= 2 AND r.n >= 2 AND p.scan_code IS NOT NULL
    AND NOT (p.scan_code BETWEEN 77985 AND 77999) AND p.facings IS NOT NULL AND p.facings >= 0
  GROUP BY r.store_id, r.display_id, p.scan_code
)
SELECT store_id, display_id, scan_code, CAST(old_facings AS BIGINT) AS old_facings,
       CAST(new_facings AS BIGINT) AS new_facings,
       CASE WHEN old_facings = 0 THEN 'added' WHEN new_facings = 0 THEN 'removed' ELSE 'changed' END AS change
FROM per_code WHERE old_facings <> new_facings
"""

DISPLAY_ITEM_CHURN_SQL = rv.with_(rv.EXPORTS, rv.EXPORT_LINES, rv.PARSED, rv.CATALOG, rv.BY_PRIMARY,
                                  rv.BY_ALT) + """
, ordered AS (
  SELECT scan_id, store_id, display_id, exported_at,
         lag(scan_id) OVER w AS prev_scan_id, lag(exported_at) OVER w AS prev_exported_at
  FROM exports WINDOW w AS (PARTITION BY store_id, display_id ORDER BY exported_at, scan_id)
), counted AS (
  SELECT scan_id, scan_code, sum(facings) AS facings FROM parsed
  WHERE scan_code IS NOT NULL AND NOT (scan_code BETWEEN 77985 AND 77999)
    AND facings IS NOT NULL AND facings >= 0
  GROUP BY ALL
), codes AS (
  SELECT o.scan_id AS export, c.scan_code FROM ordered o JOIN counted c ON c.scan_id = o.scan_id
  WHERE o.prev_scan_id IS NOT NULL
  UNION
  SELECT o.scan_id AS export, c.scan_code FROM ordered o JOIN counted c ON c.scan_id = o.prev_scan_id
), pairs AS (
  SELECT o.store_id, o.display_id, o.scan_id, o.exported_at, o.prev_scan_id, o.prev_exported_at,
         k.scan_code, CAST(COALESCE(p.facings, 0) AS BIGINT) AS old_facings,
         CAST(COALESCE(n.facings, 0) AS BIGINT) AS new_facings
  FROM ordered o JOIN codes k ON k.export = o.scan_id
  LEFT JOIN counted n ON n.scan_id = o.scan_id AND n.scan_code = k.scan_code
  LEFT JOIN counted p ON p.scan_id = o.prev_scan_id AND p.scan_code = k.scan_code
)
SELECT x.store_id, x.display_id, x.scan_id, x.exported_at, x.prev_scan_id, x.prev_exported_at, x.scan_code,
       COALESCE(bp.item_pk, ba.item_pk) AS item_pk, COALESCE(bp.item_cpk, ba.item_cpk) AS item_cpk,
       CASE WHEN bp.item_pk IS NOT NULL THEN 'primary' WHEN ba.item_pk IS NOT NULL THEN 'alternate'
            ELSE 'none' END AS match_kind,
       x.old_facings, x.new_facings,
       CASE WHEN x.old_facings = 0 THEN 'added' WHEN x.new_facings = 0 THEN 'removed' ELSE 'changed' END AS change
FROM pairs x LEFT JOIN by_primary bp ON bp.code = x.scan_code LEFT JOIN by_alt ba ON ba.code = x.scan_code
WHERE x.old_facings <> x.new_facings
"""
