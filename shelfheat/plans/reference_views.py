r"""Reference SQL (DuckDB dialect) of the shared steps, as WITH-clause entries.

The jobs' own reference queries (top-level ``*_SQL`` constants beside each job)
are ``WITH <entries> SELECT ...`` over the source tables registered as views
under their table names. They state what each job returns in plain SQL, with
window functions and joins where the jobs use their own plan shapes, and the
tests compare every job with its reference query.
"""

from __future__ import annotations

from shelfheat.constants import FILLER_RGB, HEAT_ANCHORS, MARKER_HIGH, MARKER_LOW, UNMATCHED_SENTINEL


def with_(*entries: str) -> str:
    """``WITH a AS (...), b AS (...)`` from entries given in dependency order."""
    return "WITH " + ",\n".join(e.strip() for e in entries) + "\n"


EXPORTS = """
exports AS (
  SELECT DISTINCT scan_id, store_id, display_id, exported_at, content FROM scan_files
)"""

EXPORT_LINES = r"""
export_lines AS (
  SELECT scan_id, store_id, display_id, exported_at,
         row_number() OVER (PARTITION BY scan_id ORDER BY pos) - 1 AS seq, line
  FROM (
    SELECT scan_id, store_id, display_id, exported_at,
           regexp_replace(unnest(parts), '\r$', '') AS line,
           generate_subscripts(parts, 1) AS pos
    FROM (SELECT *, string_split(content, chr(10)) AS parts FROM exports)
  )
  WHERE pos > 4 AND line <> ''
)"""

PARSED = """
parsed AS (
  SELECT scan_id, store_id, display_id, exported_at, CAST(seq AS BIGINT) AS seq,
    CASE WHEN regexp_full_match(trim(split_part(line, chr(9), 1), ' '), '[0-9]+')
         THEN TRY_CAST(trim(split_part(line, chr(9), 1), ' ') AS BIGINT) END AS scan_code,
    CASE WHEN len(string_split(line, chr(9))) >= 2
          AND regexp_full_match(trim(string_split(line, chr(9))[2], ' '), '-?[0-9]+')
         THEN TRY_CAST(trim(string_split(line, chr(9))[2], ' ') AS INTEGER) END AS facings
  FROM export_lines
)"""

EXPORT_CHECKS = """
export_checks AS (
  SELECT e.scan_id, e.store_id, e.display_id, e.exported_at,
         count(p.seq) AS data_lines,
         count(p.seq) FILTER (WHERE p.scan_code IS NULL) AS bad_codes,
         count(p.seq) FILTER (WHERE p.facings IS NULL OR p.facings < 0) AS bad_counts
  FROM exports e LEFT JOIN parsed p ON p.scan_id = e.scan_id
  GROUP BY e.scan_id, e.store_id, e.display_id, e.exported_at
)"""

CURRENT_EXPORTS = """
current_exports AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, display_id
                                 ORDER BY exported_at DESC, scan_id DESC) AS rk
    FROM export_checks) WHERE rk = 1
)"""

INGESTED = """
ingested AS (
  SELECT p.store_id, p.display_id, p.scan_id, p.seq, p.scan_code, p.facings
  FROM parsed p JOIN current_exports c ON c.scan_id = p.scan_id
  WHERE c.bad_counts = 0
)"""

EXPANDED = """
expanded AS (
  SELECT store_id, display_id, seq, CAST(g.facing_no AS INTEGER) AS facing_no, scan_code
  FROM ingested, LATERAL (SELECT unnest(generate_series(1, facings)) AS facing_no) g
  WHERE facings > 0
)"""

SHELVED = f"""
shelved AS (
  SELECT store_id, display_id, seq, facing_no, scan_code,
         COALESCE(scan_code BETWEEN {MARKER_LOW} AND {MARKER_HIGH}, false) AS is_marker,
         CAST(1 + sum(CASE WHEN COALESCE(scan_code BETWEEN {MARKER_LOW} AND {MARKER_HIGH}, false)
                           THEN 1 ELSE 0 END)
              OVER (PARTITION BY store_id, display_id ORDER BY seq, facing_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS shelf
  FROM expanded
)"""

LAYOUT = """
layout AS (
  SELECT store_id, display_id, shelf,
         CAST(row_number() OVER (PARTITION BY store_id, display_id, shelf
                                 ORDER BY seq, facing_no) AS INTEGER) AS slot,
         seq, facing_no, scan_code
  FROM shelved WHERE NOT is_marker
)"""

LAYOUT_STEPS = (EXPORTS, EXPORT_LINES, PARSED, EXPORT_CHECKS, CURRENT_EXPORTS, INGESTED, EXPANDED,
                SHELVED, LAYOUT)

PRIMARY_KEY_EXPR = ("CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]+') "
                    "THEN TRY_CAST(trim({c}, ' ') AS BIGINT) END")
ALT_KEY_EXPR = "TRY_CAST(NULLIF(regexp_extract({c}, '[0-9]+', 0), '') AS BIGINT)"

CATALOG = f"""
catalog AS (
  SELECT i.item_pk, i.item_cpk, i.primary_code, i.brand, i.name, i.size, a.alt_code,
         {PRIMARY_KEY_EXPR.format(c='i.primary_code')} AS primary_key,
         {ALT_KEY_EXPR.format(c='a.alt_code')} AS alt_key
  FROM (SELECT DISTINCT item_pk, item_cpk, primary_code, brand, name, size FROM item_master) i
  LEFT JOIN (SELECT DISTINCT item_pk, item_cpk, alt_code FROM alt_codes) a
    ON a.item_pk = i.item_pk AND a.item_cpk = i.item_cpk
)"""

_FIRST_BY_CODE = """
{name} AS (
  SELECT {key} AS code, item_pk, item_cpk, brand, name, size FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY item_pk ASC NULLS LAST,
             item_cpk ASC NULLS LAST, brand ASC NULLS LAST, name ASC NULLS LAST,
             size ASC NULLS LAST) AS rk
    FROM catalog WHERE {key} IS NOT NULL) WHERE rk = 1
)"""

BY_PRIMARY = _FIRST_BY_CODE.format(name="by_primary", key="primary_key")
BY_ALT = _FIRST_BY_CODE.format(name="by_alt", key="alt_key")

FACINGS = f"""
facings AS (
  SELECT l.store_id, l.display_id, l.shelf, l.slot, l.scan_code,
         CASE WHEN p.item_pk IS NULL AND a.item_pk IS NULL THEN {UNMATCHED_SENTINEL}
              ELSE COALESCE(p.item_pk, a.item_pk) END AS item_pk,
         CASE WHEN p.item_pk IS NULL AND a.item_pk IS NULL THEN {UNMATCHED_SENTINEL}
              ELSE COALESCE(p.item_cpk, a.item_cpk) END AS item_cpk,
         CASE WHEN p.item_pk IS NOT NULL THEN 'primary'
              WHEN a.item_pk IS NOT NULL THEN 'alternate' ELSE 'none' END AS match_kind,
         COALESCE(p.brand, a.brand) AS brand, COALESCE(p.name, a.name) AS name,
         COALESCE(p.size, a.size) AS size
  FROM layout l
  LEFT JOIN by_primary p ON l.scan_code = p.code
  LEFT JOIN by_alt a ON l.scan_code = a.code
)"""

FACING_STEPS = (*LAYOUT_STEPS, CATALOG, BY_PRIMARY, BY_ALT, FACINGS)

LINES = """
lines AS (SELECT DISTINCT * FROM trans_lines)"""

VALID_CONDITION = "line_type IS NOT NULL AND line_type <> 4 AND line_void = 0 AND txn_void = 0"
KEYED_CONDITION = "item_pk IS NOT NULL AND item_cpk IS NOT NULL"


def period_condition(start: str, end: str) -> str:
    return f"start_ts >= TIMESTAMP '{start}' AND end_ts <= TIMESTAMP '{end}'"


def item_sales(name: str, start: str, end: str) -> str:
    return f"""
{name} AS (
  SELECT store_id, item_pk, item_cpk, CAST(sum(quantity) AS DECIMAL(28,3)) AS units,
         count(*) AS lines
  FROM lines
  WHERE {period_condition(start, end)} AND {VALID_CONDITION} AND {KEYED_CONDITION}
  GROUP BY store_id, item_pk, item_cpk
)"""


ITEM_SALES = item_sales("item_sales", "2024-01-01 00:00:00", "2024-12-31 23:59:59")

WITH_UNITS = """
with_units AS (
  SELECT f.store_id, f.display_id, f.shelf, f.slot, f.scan_code, f.item_pk, f.item_cpk,
         f.match_kind, f.brand, f.name, f.size,
         CAST(CASE WHEN f.match_kind = 'none' THEN 0 ELSE COALESCE(s.units, 0) END
              AS DECIMAL(28,3)) AS units
  FROM facings f LEFT JOIN item_sales s
    ON s.store_id = f.store_id AND s.item_pk = f.item_pk AND s.item_cpk = f.item_cpk
)"""

UNIT_STEPS = (*FACING_STEPS, LINES, ITEM_SALES, WITH_UNITS)

def heat_steps(source: str = "with_units", extra: tuple[str, ...] = ()) -> tuple[str, str, str, str]:
    """heated, cells and colored entries over ``source``, scaled and padded per display.

    ``extra`` names leading key columns (such as a request id) that scale and pad
    independently of each other.
    """
    keys = ", ".join([*extra, "store_id", "display_id"])
    sel = "".join(f"{c}, " for c in extra)
    on = " AND ".join(f"d.{c} = s.{c}" for c in [*extra, "store_id", "display_id"])
    s_sel = "".join(f"s.{c}, " for c in extra)
    heated = f"""
heated AS (
  SELECT *, CASE WHEN max(units) OVER w = min(units) OVER w THEN 0.5
                 ELSE CAST(units - min(units) OVER w AS DOUBLE)
                      / CAST(max(units) OVER w - min(units) OVER w AS DOUBLE) END AS heat
  FROM {source} WINDOW w AS (PARTITION BY {keys})
)"""
    cells = f"""
cells AS (
  SELECT {sel}store_id, display_id, shelf, slot, false AS is_filler, scan_code, item_pk, item_cpk,
         match_kind, brand, name, size, units, heat
  FROM heated
  UNION ALL
  SELECT {s_sel}s.store_id, s.display_id, s.shelf, CAST(g.slot AS INTEGER), true, NULL, NULL, NULL,
         NULL, NULL, NULL, NULL, NULL, NULL
  FROM (SELECT {keys}, shelf, max(slot) AS n FROM heated GROUP BY ALL) s
  JOIN (SELECT {keys}, max(slot) AS w FROM heated GROUP BY ALL) d ON {on},
  LATERAL (SELECT unnest(generate_series(s.n + 1, d.w)) AS slot) g
  WHERE s.n < d.w
)"""
    ramp = """
ramp AS (
  SELECT *, least(9, (10 * i) // 255) AS k, 10 * i - 255 * least(9, (10 * i) // 255) AS w
  FROM (SELECT *, CAST(least(255, floor(heat * 256)) AS INTEGER) AS i FROM cells)
)"""
    colored = f"""
colored AS (
  SELECT {sel}store_id, display_id, shelf, slot, is_filler, scan_code, item_pk, item_cpk, match_kind,
         brand, name, size, units, heat,
         {_channel(0)} AS red, {_channel(1)} AS green, {_channel(2)} AS blue
  FROM ramp
)"""
    return heated, cells, ramp, colored


def _anchor_list(channel: int) -> str:
    return "[" + ", ".join(str(a[channel]) for a in HEAT_ANCHORS) + "]"


def _channel(channel: int) -> str:
    a = _anchor_list(channel)
    return (f"CAST(CASE WHEN is_filler THEN {FILLER_RGB[channel]} ELSE "
            f"({a}[k + 1] * (255 - w) + {a}[k + 2] * w) // 255 END AS INTEGER)")


CELL_STEPS = (*UNIT_STEPS, *heat_steps())

PER_ITEM = """
per_item AS (
  SELECT store_id, display_id, item_pk, item_cpk, count(*) AS facings, max(units) AS units
  FROM with_units WHERE match_kind <> 'none'
  GROUP BY store_id, display_id, item_pk, item_cpk
)"""
