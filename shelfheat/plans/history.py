"""Jobs over all layouts a display has had."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfheat.operators import catalog as cat
from shelfheat.operators import history, worklist
from shelfheat.operators import layout as lay
from shelfheat.operators.grid import scale_heat
from shelfheat.plans import reference_views as rv
from shelfheat.plans.common import catalog, tables
from shelfheat.sources.tables import SourceTables

EXPORT = [*lay.DISPLAY, "scan_id"]


def identified_exports(t: SourceTables, exports: DataFrame) -> DataFrame:
    """Facings of each valid export among ``exports`` with the item they show."""
    return cat.facing_identity(lay.layouts_of_exports(exports), catalog(t), facing_key=[*EXPORT, "shelf", "slot"])


def heatmap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat map of every layout a display has had, each with the units sold while it stood.

    Sales before a re-layout stay with the layout they were made on, so a moved or new
    product isn't judged by what its place sold before.
    """
    t = tables(spark, data_dir)
    exports = lay.exports_in_force(t.scan_files)
    facings = identified_exports(t, exports)
    units = history.units_while_in_force(t.trans_lines, facings, exports)
    known = facings.join(units, ["scan_id", *cat.ITEM_KEY, "store_id"], "left").withColumn(
        "units", F.when(F.col("match_kind") == "none", 0).otherwise(F.coalesce("units", F.lit(0))).cast("decimal(28,3)"))
    times = exports.select("scan_id", "in_force_from", "in_force_to")
    return scale_heat(known, ["scan_id"]).join(times, "scan_id").select(
        *EXPORT, "in_force_from", "in_force_to", "shelf", "slot", "scan_code", "item_pk", "item_cpk", "match_kind", "units", "heat")


def reset_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work at the shelf to turn each display's last valid layout but one into its newest.

    Displays with a single valid export have no rows.
    """
    t = tables(spark, data_dir)
    newest_first = Window.partitionBy(*lay.DISPLAY).orderBy(F.desc("exported_at"), F.desc("scan_id"))
    valid = lay.with_export_checks(lay.distinct_exports(t.scan_files)).filter("valid").select(*t.scan_files.columns)
    last_two = valid.withColumn("age", F.row_number().over(newest_first)).filter("age <= 2")
    compared = last_two.withColumn("layouts", F.count(F.lit(1)).over(Window.partitionBy(*lay.DISPLAY))).filter("layouts = 2")
    ages = compared.select("scan_id", "age")
    facings = identified_exports(t, compared).join(ages, "scan_id")
    return worklist.reset_worklist(facings.filter("age = 2"), facings.filter("age = 1"))


# Reference SQL of the jobs above (DuckDB), used by the tests.

# Facings of every valid export; the entries for current displays hold one export per display only.
EXPORT_FACINGS = f"""
export_shelves AS (
  SELECT p.scan_id, p.store_id, p.display_id, p.exported_at, p.seq, g.facing_no, p.scan_code,
         COALESCE(p.scan_code BETWEEN {rv.MARKER_LOW} AND {rv.MARKER_HIGH}, false) AS is_marker,
         CAST(1 + sum(CASE WHEN p.scan_code BETWEEN {rv.MARKER_LOW} AND {rv.MARKER_HIGH} THEN 1 ELSE 0 END)
              OVER (PARTITION BY p.scan_id ORDER BY p.seq, g.facing_no ROWS UNBOUNDED PRECEDING) AS INTEGER) AS shelf
  FROM parsed p JOIN export_checks c ON c.scan_id = p.scan_id AND c.bad_counts = 0,
       LATERAL (SELECT unnest(generate_series(1, p.facings)) AS facing_no) g
  WHERE p.facings > 0
), export_layouts AS (
  SELECT scan_id, store_id, display_id, shelf, scan_code,
         CAST(row_number() OVER (PARTITION BY scan_id, shelf ORDER BY seq, facing_no) AS INTEGER) AS slot
  FROM export_shelves WHERE NOT is_marker
), export_facings AS (
  SELECT l.*, COALESCE(p.item_pk, a.item_pk, {rv.UNMATCHED_SENTINEL}) AS item_pk,
         COALESCE(p.item_cpk, a.item_cpk, {rv.UNMATCHED_SENTINEL}) AS item_cpk,
         CASE WHEN p.item_pk IS NOT NULL THEN 'primary' WHEN a.item_pk IS NOT NULL THEN 'alternate' ELSE 'none' END AS match_kind
  FROM export_layouts l LEFT JOIN by_primary p ON l.scan_code = p.code LEFT JOIN by_alt a ON l.scan_code = a.code
)"""

EXPORT_STEPS = (rv.EXPORTS, rv.EXPORT_LINES, rv.PARSED, rv.EXPORT_CHECKS, rv.CATALOG, rv.BY_PRIMARY, rv.BY_ALT, EXPORT_FACINGS)

HEATMAP_HISTORY_SQL = rv.with_(*EXPORT_STEPS, rv.LINES) + f"""
, in_force AS (
  SELECT scan_id, exported_at AS in_force_from,
         lead(exported_at) OVER (PARTITION BY store_id, display_id ORDER BY exported_at, scan_id) AS in_force_to
  FROM exports
), sold AS (
  SELECT f.scan_id, f.item_pk, f.item_cpk, sum(l.quantity) AS units
  FROM (SELECT DISTINCT scan_id, store_id, item_pk, item_cpk FROM export_facings WHERE match_kind <> 'none') f
  JOIN in_force i ON i.scan_id = f.scan_id
  JOIN lines l ON l.store_id = f.store_id AND l.item_pk = f.item_pk AND l.item_cpk = f.item_cpk
   AND l.start_ts >= i.in_force_from AND (i.in_force_to IS NULL OR l.start_ts < i.in_force_to)
  WHERE {rv.VALID_CONDITION} GROUP BY ALL
), with_sold AS (
  SELECT f.*, i.in_force_from, i.in_force_to,
         CAST(CASE WHEN f.match_kind = 'none' THEN 0 ELSE COALESCE(s.units, 0) END AS DECIMAL(28,3)) AS units
  FROM export_facings f JOIN in_force i ON i.scan_id = f.scan_id
  LEFT JOIN sold s ON s.scan_id = f.scan_id AND s.item_pk = f.item_pk AND s.item_cpk = f.item_cpk
)
SELECT store_id, display_id, scan_id, in_force_from, in_force_to, shelf, slot, scan_code, item_pk, item_cpk, match_kind, units,
       CASE WHEN max(units) OVER w = min(units) OVER w THEN 0.5
            ELSE CAST(units - min(units) OVER w AS DOUBLE) / CAST(max(units) OVER w - min(units) OVER w AS DOUBLE) END AS heat
FROM with_sold WINDOW w AS (PARTITION BY scan_id)
"""
