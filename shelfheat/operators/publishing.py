"""Publish only the reports that changed since they were last published.

The index of published reports has one row per display: a digest of its cells and the snapshot that holds
its document. Publishing compares digests, writes documents for new and changed displays only, and
then the new index. Unchanged displays keep their document, and those that are gone leave the index.
Without any change nothing is written. An interrupted run leaves the index as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfheat.operators import report
from shelfheat.operators.layout import DISPLAY
from shelfheat.sources import storage

INDEX_SCHEMA = "store_id BIGINT, display_id STRING, digest STRING, documents STRING"
CELL_KEY = [*DISPLAY, "shelf", "slot"]


def _shown(cells: DataFrame) -> Column:
    return F.struct(*(column for column in cells.columns if column not in CELL_KEY))


def cell_digests(cells: DataFrame) -> DataFrame:
    """One digest per display, equal exactly when all its cells are. A display holds one export file's cells."""
    entry = F.struct("shelf", "slot", _shown(cells).alias("cell"))
    return cells.groupBy(*DISPLAY).agg(F.sha2(F.to_json(F.array_sort(F.collect_list(entry))), 256).alias("digest"))


def published(spark: SparkSession, root: str) -> DataFrame:
    """The index of the reports published under ``root``; empty before the first publication."""
    path = storage.current_snapshot(spark, f"{root}/index")
    return spark.createDataFrame([], INDEX_SCHEMA) if path is None else spark.read.schema(INDEX_SCHEMA).parquet(path)


def publish_reports(cells: DataFrame, stores: DataFrame, start: Column, end: Column, root: str) -> int:
    """Bring the reports under ``root`` up to date with ``cells``; returns how many documents were written."""
    before = published(cells.sparkSession, root).withColumnRenamed("digest", "old_digest")
    compared = cell_digests(cells).join(before, DISPLAY, "full")
    is_due = F.col("digest").isNotNull() & ~F.col("digest").eqNullSafe(F.col("old_digest"))
    written, gone = compared.agg(F.count_if(is_due), F.count_if(F.col("digest").isNull())).first()
    if written:
        markup = report.format_cells(cells.join(compared.filter(is_due).select(*DISPLAY), DISPLAY, "left_semi"))
        documents = F.lit(report.write_reports(report.assemble_reports(markup, stores, start, end), f"{root}/documents"))
    if written or gone:
        place = F.when(F.col("digest") == F.col("old_digest"), F.col("documents"))
        index = compared.filter("digest IS NOT NULL").select(*DISPLAY, "digest", (F.coalesce(place, documents) if written else place).alias("documents"))
        storage.write_snapshot(index, f"{root}/index")
    return written


def report_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Per display with cells at either time: 'new', 'gone', 'changed' or 'unchanged', and how many cells differ."""
    sides = [side.select(*CELL_KEY, _shown(side).alias(name)) for side, name in ((before, "old"), (now, "new"))]
    cells = sides[0].join(sides[1], CELL_KEY, "full").groupBy(*DISPLAY).agg(
        F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("changed_cells"), F.count("old").alias("old"), F.count("new").alias("new"))
    status = (F.when(F.col("old") == 0, "new").when(F.col("new") == 0, "gone")
              .when(F.col("changed_cells") > 0, "changed").otherwise("unchanged"))
    return cells.select(*DISPLAY, status.alias("status"), "changed_cells")
