"""The shared-line report equals its SQL over the same table."""

from __future__ import annotations

import duckdb

from shelfheat.llm import shared_lines


def test_shared_line_report_equals_its_sql(spark, small_dir):
    tables = duckdb.connect()
    tables.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small_dir}/documents.parquet')")
    want = sorted(tables.execute(shared_lines.SHARED_LINE_REPORT_SQL).fetchall())
    assert sorted(map(tuple, shared_lines.shared_line_report(spark, small_dir).collect())) == want
