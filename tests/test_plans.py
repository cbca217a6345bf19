"""Physical plans stay on the JVM and stay distributed.

But for the few that compare or arrange whole shelves or series, no job may run Python, and none may pair every row with every other
(cartesian or nested-loop joins), or funnel its rows through one partition.
Jobs that write a table return a plain read of it, so the plans they write
from are checked as well.
"""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from shelfheat.plans import (
    catalog, estimates, heatmap, history, identity, layout, matching, merchandising, placement, planning, quality, sales, totals,
)
from shelfheat.plans.common import tables

FORBIDDEN = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
    "SinglePartition",
]

PYTHON = {"BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"}

MODULES = [catalog, estimates, heatmap, history, identity, layout, matching, merchandising, placement, planning, quality, sales, totals]
WRITERS = {"shelf_heatmap", "write_reports", "shelf_heatmap_reports", "request_heatmaps",
           "ingest_trans_lines", "ingest_scan_files", "running_item_totals"}
# Jobs whose step for a whole shelf, display or series of weeks has no built-in function.
WITH_PYTHON = {"history.reset_worklist", "placement.display_arrangement", "planning.sales_level_breaks"}


def _jobs():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in WRITERS:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


def _write_plans():
    yield "heatmap.cells_for", lambda spark, d: heatmap.cells_for(tables(spark, d))
    yield "heatmap.reports_for", lambda spark, d: heatmap.reports_for(tables(spark, d))
    yield "heatmap.request_cells", lambda spark, d: heatmap.request_cells(tables(spark, d))
    yield "sales.clean_lines", lambda spark, d: sales.clean_lines(tables(spark, d).trans_lines)


CASES = [*_jobs(), *_write_plans()]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_every_job_is_checked():
    assert len(CASES) > 50


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_plan_has_no_forbidden_node(spark, small_dir, name, job):
    plan = _plan(job(spark, small_dir))
    found = [node for node in FORBIDDEN if node in plan and not (node in PYTHON and name in WITH_PYTHON)]
    assert not found, f"{name}: {found}"


def test_line_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = _plan(heatmap.cells_for(tables(spark, small_dir)))
    scan = next(block for block in plan.split("\n\n") if "trans_lines.parquet" in block)
    assert "PushedFilters: [" in scan and "EqualTo(line_void,0)" in scan
    read_schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    assert "posted_at" not in read_schema and "txn_id" not in read_schema
