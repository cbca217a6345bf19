"""Keep each display's current shelf layout as scanner exports arrive as a stream.

Every micro-batch lays out the latest export that it has for each display and appends the
facings first and a record of the export last. A display's current layout is that of its newest
recorded export (greatest exported_at, then scan_id), so readers switch to a new layout in one
step. A repeated delivery or an older export changes nothing, and no micro-batch reads what
earlier ones wrote. An invalid export leaves its display without facings and is also
written to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfheat.operators import layout as lay
from shelfheat.sources import schemas, storage
from shelfheat.streaming.lines import source_glob

DISPLAY = lay.DISPLAY

VERSIONS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("display_id", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("scan_id", T.LongType()),
    T.StructField("valid", T.BooleanType()),
])

LAYOUT_ROWS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("display_id", T.StringType()),
    T.StructField("scan_id", T.LongType()),
    T.StructField("shelf", T.IntegerType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("facing_no", T.IntegerType()),
    T.StructField("scan_code", T.LongType()),
])


def current_versions(spark: SparkSession, out: str) -> DataFrame:
    """Per display, the newest export seen."""
    exports = storage.read_batches(spark, f"{out}/exports", VERSIONS, [*DISPLAY, "scan_id", "exported_at"])
    newest = exports.groupBy(*DISPLAY).agg(F.max(F.struct("exported_at", "scan_id", "valid")).alias("_v"))
    return newest.select(*DISPLAY, "_v.exported_at", "_v.scan_id", "_v.valid")


def apply_exports(spark: SparkSession, batch: DataFrame, out: str, batch_id: int) -> None:
    """Lay out the newest export that one micro-batch of files has for each display."""
    latest = lay.select_exports(batch).persist()
    scans = lay.explode_lines(latest.filter("valid"))
    rows = lay.lay_out(scans.select("store_id", "display_id", "scan_id", "seq", "scan_code", "facings"))
    ids = latest.select(*DISPLAY, "scan_id")
    storage.append_batch(rows.join(ids, DISPLAY).select(*LAYOUT_ROWS.fieldNames()), f"{out}/facings", batch_id)
    storage.append_batch(
        latest.filter(~F.col("valid")).select(*DISPLAY, "scan_id", "exported_at", "bad_counts",
                                              F.lit("facings count missing or negative").alias("reason")),
        f"{out}/quarantine", batch_id)
    storage.append_batch(latest.select(*VERSIONS.fieldNames()), f"{out}/exports", batch_id)
    latest.unpersist()


def start_scan_layouts(spark: SparkSession, source: str, out: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(schemas.SCAN_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(source_glob(source))
    writer = (files.writeStream.foreachBatch(lambda df, bid: apply_exports(spark, df, out, bid))
              .option("checkpointLocation", f"{out}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_layout(spark: SparkSession, out: str) -> DataFrame:
    """Facings of every display's current export; none where it is invalid."""
    versions = current_versions(spark, out).filter("valid").select(*DISPLAY, "scan_id")
    rows = storage.read_batches(spark, f"{out}/facings", LAYOUT_ROWS, [*DISPLAY, "scan_id", "shelf", "slot"])
    return rows.join(versions, [*DISPLAY, "scan_id"], "left_semi").select(
        "store_id", "display_id", "shelf", "slot", "seq", "facing_no", "scan_code")
