"""Publishing writes the documents of new and changed displays, and nothing else."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfheat.operators import publishing, report
from shelfheat.plans.common import REPORT_PERIOD, period_columns, tables
from shelfheat.plans.heatmap import cells_for
from shelfheat.sources import storage


def _files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names}


def test_only_changes_are_published(spark, small_dir, tmp_path):
    t, root = tables(spark, small_dir), str(tmp_path / "reports")
    cells = storage.replace_table(cells_for(t), str(tmp_path / "cells"))
    publish = lambda cells: publishing.publish_reports(cells, t.stores, *period_columns(REPORT_PERIOD), root)
    displays = sorted(map(tuple, cells.select("store_id", "display_id").distinct().collect()))
    is_display = lambda at: (F.col("store_id") == displays[at][0]) & (F.col("display_id") == displays[at][1])
    assert publish(cells) == len(displays) > 2
    files = _files(root)
    assert publish(cells.repartition(3)) == 0 and _files(root) == files

    first_cell = is_display(0) & (F.col("shelf") == cells.filter(is_display(0)).agg(F.min("shelf")).first()[0]) & (F.col("slot") == 1)
    altered = cells.filter(~is_display(1)).withColumn("units", F.when(first_cell, F.col("units") + 1).otherwise(F.col("units")).cast("decimal(28,3)"))
    assert publish(altered) == 1 and files < _files(root)
    index = {(row.store_id, row.display_id): row.documents for row in publishing.published(spark, root).collect()}
    assert set(index) == {*displays} - {displays[1]}
    assert len(set(index.values())) == 2
    assert {tuple(row)[:2] for row in report.read_reports(spark, index[displays[0]]).collect()} == {displays[0]}
    changes = {tuple(row) for row in publishing.report_changes(cells, altered).collect()}
    assert {change for change in changes if change[2] != "unchanged"} == {
        (*displays[0], "changed", 1), (*displays[1], "gone", cells.filter(is_display(1)).count())}


def test_display_names_come_back_as_they_were(spark, tmp_path):
    # Made up: names that are empty, hold signs of paths or differ only in case.
    rows = [(1, name, f"<p>{name}</p>") for name in ("", "a/b", "Tea", "tea", "é=%2F", "7")]
    path = report.write_reports(spark.createDataFrame(rows, "store_id long, display_id string, html string"), str(tmp_path))
    assert sorted(map(tuple, report.read_reports(spark, path).collect())) == sorted(rows)
