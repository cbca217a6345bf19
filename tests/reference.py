"""Run a job and its reference SQL (DuckDB) over the same tables and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("stores", "item_master", "alt_codes", "scan_files", "trans_lines", "period_requests",
          "heatmap_comparisons", "store_profiles", "stock_counts")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.001"))))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("s", str(v))


def rows_of_spark(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return list(df.columns), Counter(tuple(_norm(v) for v in r) for r in rows)


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def compare(spark, job, sql: str, data_dir: str) -> None:
    """Assert the job's rows equal the reference SQL's rows, as multisets."""
    cols, got = rows_of_spark(job(spark, data_dir))
    ref_cols, want = rows_of_sql(duck(data_dir), sql)
    assert cols == ref_cols, f"columns {cols} != {ref_cols}"
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} reference rows missing, {sum(extra.values())} extra rows; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
