"""Small DataFrame helpers of the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfheat.sources import storage

TEXTS_PER_BATCH = 1000
BYTES_PER_READING_TASK = 64 * 1024 * 1024


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_small_batches(df: DataFrame) -> DataFrame:
    """`df`, after limiting the rows that reach Python at once in its session.

    Ten thousand long texts, Spark's default batch, take more memory than a worker has to spare.
    A smaller limit that the session already has stays.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= TEXTS_PER_BATCH:
        conf.set(key, str(TEXTS_PER_BATCH))
    return df


def reading_tasks(index: DataFrame, size: str) -> int:
    """How many tasks should read what an index lists, by the bytes in its column `size`.

    Spark would deal out the index by its own few bytes, however much there is to read.
    """
    return 1 + (index.agg(F.sum(size)).first()[0] or 0) // BYTES_PER_READING_TASK


def new_folder(df: DataFrame, job: str) -> str:
    """A folder name of its own for this run, in the shared folder that all executors see."""
    return f"{storage.shared_dir(df.sparkSession)}/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written once to the shared folder and read back, so that later steps don't redo it
    and survive the loss of any executor."""
    folder = new_folder(df, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
