"""Structured Streaming over point-of-sale lines as they reach the extract.

Lines may arrive in any order and be delivered again at any time. The stream's state holds
the id of every line counted so far, so each line counts once however late it or its repeat
arrives, and a micro-batch costs what it brings rather than what came before it. The state
lies in RocksDB on the executors' disks and is saved with the stream's checkpoint.

Each micro-batch appends the sums of its new lines, and readers add these up. A micro-batch
repeated after a stop starts from the same state and files, so it appends the same rows again,
and readers count them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfheat.functions.periods import in_period, ts_literal
from shelfheat.operators.sales import SALE_KEY, keyed, shuffle_parts, valid_condition
from shelfheat.sources import schemas
from shelfheat.sources.storage import append_batch, read_batches

# Days after the end of a sale day in which its lines still count.
CLOSE_AFTER_DAYS = 4
DAY_KEY = [*SALE_KEY, "sale_date"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def source_glob(path: str) -> str:
    """File-source path for a folder of arriving files or for one existing file."""
    head, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and "{" not in name and "*" not in name:
        return f"{head}/{{{name}}}"
    return path


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """trans_lines as a stream of Parquet files, with the declared schema."""
    reader = spark.readStream.schema(schemas.TRANS_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_glob(path))


def _sums(lines: DataFrame, keys: list[str]) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.sum("quantity").cast("decimal(28,3)").alias("units"), F.count(F.lit(1)).alias("lines"))


def _added_up(spark: SparkSession, root: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Per key, the total of what the micro-batches appended."""
    # A key's rows are few and meet in one part, so they need no second shuffle to be added up.
    return read_batches(spark, root, schema, ["batch", *keys], keys).groupBy(*keys).agg(
        F.sum("units").cast("decimal(28,3)").alias("units"), F.sum("lines").alias("lines"))


def _run(lines: DataFrame, apply, checkpoint: str, available_now: bool):
    """Start a stream that hands ``apply`` the lines that no earlier micro-batch had."""
    first_deliveries = lines.dropDuplicates(["line_id"])
    writer = first_deliveries.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A stream keeps the settings that its session has when it starts.
    conf = lines.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        if before is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, before)


def start_item_units(spark: SparkSession, source: str, out: str, period: tuple[str, str],
                     available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the item-units stream; every micro-batch adds its new lines to the totals."""
    in_report = in_period(F.col("start_ts"), F.col("end_ts"), ts_literal(period[0]), ts_literal(period[1]))
    lines = keyed(read_line_stream(spark, source, max_files_per_trigger).filter(valid_condition() & in_report))

    def apply(new: DataFrame, batch_id: int) -> None:
        append_batch(_sums(new, SALE_KEY), f"{out}/item_units", batch_id)

    return _run(lines.select("line_id", *SALE_KEY, "quantity"), apply, f"{out}/checkpoint", available_now)


def current_item_units(spark: SparkSession, out: str) -> DataFrame:
    return _added_up(spark, f"{out}/item_units", schemas.ITEM_UNITS, SALE_KEY)


def start_daily_units(spark: SparkSession, source: str, out: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    """Start the daily-units stream: day totals and the late-lines table.

    A line counts for its sale day only if it was posted before the day closes
    (``CLOSE_AFTER_DAYS`` days after the sale date at 00:00, i.e. 72 hours after
    the day ends); otherwise it goes to the late table. The rule depends only on
    the line itself. Every micro-batch also records the last posting day it saw:
    sale days up to ``CLOSE_AFTER_DAYS`` before it are final once all files posted
    by then have arrived.
    """
    sale_date = F.to_date("end_ts")
    lines = keyed(read_line_stream(spark, source, max_files_per_trigger).filter(valid_condition()))

    def apply(new: DataFrame, batch_id: int) -> None:
        new = new.withColumn("sale_date", sale_date).withColumn(
            "closes_at", F.date_add(sale_date, CLOSE_AFTER_DAYS).cast("timestamp_ntz")).persist()
        in_time = F.col("posted_at") < F.col("closes_at")
        by_day = new.filter(in_time).repartition(shuffle_parts(new), *DAY_KEY)
        append_batch(_sums(by_day, DAY_KEY), f"{out}/units_by_day", batch_id)
        append_batch(new.filter(~in_time).select(*schemas.LATE_LINES.fieldNames()), f"{out}/late", batch_id)
        closed = new.agg(F.date_sub(F.to_date(F.max("posted_at")), CLOSE_AFTER_DAYS).alias("closed_through"))
        append_batch(closed, f"{out}/closed_days", batch_id)
        new.unpersist()

    return _run(lines, apply, f"{out}/checkpoint", available_now)


def current_daily_units(spark: SparkSession, out: str) -> DataFrame:
    return _added_up(spark, f"{out}/units_by_day", schemas.DAILY_UNITS, DAY_KEY)


def late_lines(spark: SparkSession, out: str) -> DataFrame:
    """Valid lines that were posted after their sale day closed."""
    return read_batches(spark, f"{out}/late", schemas.LATE_LINES, ["line_id"]).drop("batch")
