"""Written reports: one document per display, in its store and display folder."""

from __future__ import annotations

import os
import tempfile

from shelfheat.plans import heatmap
from shelfheat.plans.common import tables


def test_written_reports_are_the_assembled_reports(spark, small_dir):
    out = tempfile.mkdtemp(prefix="shelfheat-reports-")
    written = heatmap.write_reports(spark, small_dir, out)
    got = sorted(tuple(r) for r in written.select("store_id", "display_id", "html").collect())
    want = sorted(tuple(r) for r in heatmap.reports_for(tables(spark, small_dir)).collect())
    assert got == want
    assert len({(s, d) for s, d, _ in got}) == len(got)

    # One text file per display folder, holding one line: that display's document.
    files = []
    for folder, _, names in os.walk(out):
        parts = [n for n in names if n.startswith("part-")]
        if parts:
            assert len(parts) == 1, folder
            files.append(os.path.join(folder, parts[0]))
    assert len(files) == len(got)
    for path in files:
        with open(path, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert len(lines) == 1 and lines[0].startswith("<!DOCTYPE html>")


def test_writing_again_replaces_the_reports(spark, small_dir):
    out = tempfile.mkdtemp(prefix="shelfheat-reports-")
    first = heatmap.write_reports(spark, small_dir, out).count()
    second = heatmap.write_reports(spark, small_dir, out)
    assert second.count() == first


def test_request_reports_show_the_request_s_own_dates_and_cells(spark, small_dir):
    from pyspark.sql import functions as F

    from shelfheat.operators import report

    out = tempfile.mkdtemp(prefix="shelfheat-reports-")
    reports = {(r.request_id, r.store_id, r.display_id): r for r in heatmap.request_reports(spark, small_dir, out).collect()}
    cells = heatmap.request_cells(tables(spark, small_dir)).select(
        "request_id", "store_id", "display_id", "shelf", "slot", "is_filler", report.cell_html().alias("markup"))
    per_report = {}
    for c in cells.orderBy("shelf", "slot").collect():
        per_report.setdefault((c.request_id, c.store_id, c.display_id), []).append(c)
    assert set(reports) == set(per_report) != set()
    for key, own in per_report.items():
        page = reports[key]
        assert "".join(c.markup for c in own) in page.html
        assert page.width == max(c.slot for c in own) and page.products == sum(not c.is_filler for c in own)
        assert f"{page.period_from} to {page.period_to}" in page.html
    invalid = [n for n in os.listdir(f"{out}/invalid_requests")]
    bad = spark.read.parquet(f"{out}/invalid_requests/{invalid[0]}")
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_rows_set_aside_are_written(spark, small_dir):
    from shelfheat.plans import catalog, sales
    from shelfheat.sources import storage

    out = tempfile.mkdtemp(prefix="shelfheat-aside-")
    catalog.read_pos_table(spark, small_dir, f"{out}/items")
    assert "item_pk" in storage.read_current(spark, f"{out}/items").columns
    requests = sales.resolve_periods(spark, small_dir, f"{out}/requests")
    assert storage.read_current(spark, f"{out}/requests").count() == requests.filter("NOT valid").count()
    heatmap.shelf_heatmap(spark, small_dir, f"{out}/cells")
    assert "reason" in storage.read_current(spark, f"{out}/cells-quarantine").columns


def test_documents_are_files_of_their_own_in_partition_folders(spark):
    from shelfheat.sources import storage

    # Made up for the test: names that folders can't hold as they are.
    rows = [(1, "tea", "<p>a</p>"), (1, "café / 50%", "<p>b</p>"), (2, "a=b #1?", "<p>ü</p>"), (2, None, "<p>c</p>")]
    out = tempfile.mkdtemp(prefix="shelfheat-documents-")
    path = storage.write_documents(spark.createDataFrame(rows, "store_id INT, display_id STRING, html STRING"), out, "html", ["store_id", "display_id"])
    assert storage.current_snapshot(spark, out) == path
    written = spark.read.text(path)
    assert sorted(map(str, written.select("store_id", "display_id", "value").collect())) == sorted(
        map(str, spark.createDataFrame(rows, "store_id INT, display_id STRING, value STRING").collect()))
    assert len(written.inputFiles()) == len(rows)
