"""Keep a store-item-day units table current by merging daily batches of posted lines.

A batch is the set of lines posted on one calendar day; batches are merged in date order.
Merging appends the batch's new lines to the list of merged lines, then their sums per store,
item and sale day, and last a row per merged day. The units table adds up the sums of the runs
that recorded their days, so a run that stops part-way counts for nothing and the next one starts
at the first day that isn't recorded.

A line delivered again in a later batch is found among the merged lines. They are partitioned
by sale month, and a repeat has the same sale day as its original, so a batch reads only the
months it touches. A day that has grown since it was merged is merged again, which adds only its
new lines.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfheat.operators.sales import SALE_KEY, keyed, valid_condition
from shelfheat.sources import schemas
from shelfheat.sources.storage import path_exists

DAY_KEY = [*SALE_KEY, "sale_date"]
RUN = T.StructField("run", T.StringType())
MERGED_DAYS = T.StructType([T.StructField("batch_day", T.DateType()), T.StructField("delivered", T.LongType()), RUN])
MERGED_UNITS = T.StructType([*schemas.DAILY_UNITS.fields, RUN])
MERGED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    *[f for f in schemas.TRANS_LINES.fields if f.name in ("store_id", "item_pk", "item_cpk", "quantity")],
    T.StructField("sale_date", T.DateType()),
    RUN,
    T.StructField("sale_month", T.DateType()),
])


def _merged(spark: SparkSession, out: str, table: str, schema: T.StructType) -> DataFrame:
    """Rows of the runs that finished."""
    if not path_exists(spark, f"{out}/days"):
        return spark.createDataFrame([], schema)
    finished = spark.read.schema(MERGED_DAYS).parquet(f"{out}/days").select("run").distinct()
    return spark.read.schema(schema).parquet(f"{out}/{table}").join(finished, "run", "left_semi").select(*schema.fieldNames())


def committed_runs(spark: SparkSession, out: str) -> int:
    """How many merge runs have finished."""
    return _merged(spark, out, "days", MERGED_DAYS).select("run").distinct().count()


def committed_days(spark: SparkSession, out: str) -> dict[dt.date, int]:
    """The merged posting days with the valid lines each had."""
    days = _merged(spark, out, "days", MERGED_DAYS).groupBy("batch_day").agg(F.max("delivered").alias("delivered"))
    return {row["batch_day"]: row["delivered"] for row in days.collect()}


def _sums(units: DataFrame, quantity: str, lines) -> DataFrame:
    return units.groupBy(*DAY_KEY).agg(F.sum(quantity).cast("decimal(28,3)").alias("units"), lines.alias("lines"))


def current_table(spark: SparkSession, out: str) -> DataFrame:
    """The units table after the last merged batch."""
    return _sums(_merged(spark, out, "units", MERGED_UNITS), "units", F.sum("lines"))


def batch_lines(lines: DataFrame) -> DataFrame:
    """Valid keyed lines with their batch (posting day) and sale day."""
    return keyed(lines.filter(valid_condition())).select(
        "line_id", *SALE_KEY, "quantity",
        F.to_date("end_ts").alias("sale_date"), F.to_date("posted_at").alias("batch_day"),
        F.trunc(F.to_date("end_ts"), "month").alias("sale_month"))


def merge_run(spark: SparkSession, lines: DataFrame, days: dict[dt.date, int], out: str) -> None:
    """Merge the batches of ``days`` (pending posting days with the valid lines each has)."""
    run = uuid.uuid4().hex
    posted = batch_lines(lines).filter(F.col("batch_day").between(F.lit(min(days)), F.lit(max(days))) & F.col("batch_day").isin(list(days)))
    earlier = _merged(spark, out, "lines", MERGED_LINES)
    new = posted.dropDuplicates(["line_id"]).join(earlier, ["sale_month", "sale_date", "line_id"], "left_anti")
    # By range, each task writes few months, and a busy month is still split across tasks.
    (new.withColumn("run", F.lit(run)).select(*MERGED_LINES.fieldNames()).repartitionByRange("sale_date", "line_id")
     .write.mode("append").partitionBy("sale_month", "run").parquet(f"{out}/lines"))
    written = spark.read.schema(MERGED_LINES).parquet(f"{out}/lines").filter(F.col("run") == run)
    _sums(written, "quantity", F.count(F.lit(1))).withColumn("run", F.lit(run)).write.mode("append").parquet(f"{out}/units")
    finished = spark.createDataFrame([(day, n, run) for day, n in days.items()], MERGED_DAYS)
    finished.coalesce(1).write.mode("append").parquet(f"{out}/days")


def incremental_upsert(spark: SparkSession, lines: DataFrame, out: str, max_batches: int | None = None,
                       batches_per_run: int = 366) -> DataFrame:
    """Merge pending posting-day batches in date order; returns the current table.

    ``max_batches`` bounds how many batches this call merges (None: all pending);
    ``batches_per_run`` bounds how many are merged by one Spark job.
    """
    done = committed_days(spark, out)
    found = batch_lines(lines).groupBy("batch_day").count().orderBy("batch_day").collect()
    pending = [(r["batch_day"], r["count"]) for r in found if done.get(r["batch_day"]) != r["count"]]
    for i in range(0, len(pending[:max_batches]), batches_per_run):
        merge_run(spark, lines, dict(pending[:max_batches][i:i + batches_per_run]), out)
    return current_table(spark, out)
