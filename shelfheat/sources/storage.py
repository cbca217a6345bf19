"""Where jobs write their tables, and how a table is replaced without deleting.

A job's output table is a folder of snapshots, ``<root>/snapshot=<stamp>/``, each
written whole by Spark's committer (which leaves ``_SUCCESS`` when the write
commits). The current table is the newest committed snapshot. Writing a new
snapshot therefore replaces the table for every reader in one step, a failed or
interrupted write is never visible, and no earlier output is removed: retention
of old snapshots is left to the storage's own lifecycle rules.

Tables live under the shared folder the cluster names in ``spark.checkpoint.dir``
(or ``spark.shelfheat.outputDir`` when set). Only a local-mode session without
either setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfheat.llm.files import located, open_file

OUTPUT_DIR_CONF = "spark.shelfheat.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# Scratch folder of a local-mode session without a checkpoint folder; kept in
# the session's own settings because spark.checkpoint.dir is fixed at start.
LOCAL_SCRATCH_CONF = "spark.shelfheat.localScratchDir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir``. If it is unset and the session runs in local
    mode, a fresh scratch folder is created and recorded in the session; on a
    cluster an unset folder is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    value = _conf(spark, CHECKPOINT_DIR_CONF) or _conf(spark, LOCAL_SCRATCH_CONF)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_DIR_CONF} must name a shared folder on a cluster")
    value = tempfile.mkdtemp(prefix="shelfheat-")
    spark.conf.set(LOCAL_SCRATCH_CONF, value)
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    value = _conf(spark, OUTPUT_DIR_CONF)
    if value:
        return value.rstrip("/")
    return f"{shared_dir(spark)}/shelfheat-tables"


def table_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable folder for a job's output over one input folder."""
    tag = uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip("/")).hex[:12]
    return f"{output_root(spark)}/{job}/input={tag}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def append_batch(df: DataFrame, root: str, batch: int) -> None:
    """Append a micro-batch's rows, with its number in ``batch``, to the Parquet table at ``root``."""
    df.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(root)


def read_batches(spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
                 together: list[str] | None = None) -> DataFrame:
    """The rows that micro-batches appended, one for each value of ``keys``.

    A micro-batch repeated after a stop appends the same rows again, which this undoes. Rows that
    agree in ``together`` (some of the keys; default: all) lie in one of the session's shuffle parts.
    """
    numbered = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], numbered)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spark.read.schema(numbered).parquet(root).repartition(parts, *(together or keys)).dropDuplicates(keys)


def new_snapshot_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"snapshot={stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of the table at ``root``; returns its path."""
    path = f"{root.rstrip('/')}/{new_snapshot_name()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def folder_value(value) -> str:
    """A column's value in a folder's name, as Spark names the folders of partitions."""
    if value is None or value == "":
        return "__HIVE_DEFAULT_PARTITION__"
    return re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda found: f"%{ord(found[0]):02X}", str(value))


def write_documents(df: DataFrame, root: str, text: str, folders: list[str]) -> str:
    """Write each row's ``text`` to a file of its own as a new snapshot at ``root``; returns its path.

    The columns ``folders`` name a document's folder, as with ``partition_by``. Tasks create the files themselves:
    Spark's writers take tens of milliseconds for a folder's file, and the driver then moves all files one by one.
    A file has its text's digest as its name, so a repeated task writes the same files again.
    """
    path = f"{root.rstrip('/')}/{new_snapshot_name()}"

    def write(rows) -> None:
        files, base = located(path)
        for row in rows:
            folder = "/".join([base, *(f"{name}={folder_value(row[name])}" for name in folders)])
            document = f"{row[text]}\n".encode()
            files.create_dir(folder, recursive=True)
            with files.open_output_stream(f"{folder}/{hashlib.sha256(document).hexdigest()}.txt", compression=None) as out:
                out.write(document)

    df.select(*folders, text).foreachPartition(write)
    # Readers take the snapshot for complete from now on.
    open_file(f"{path}/_SUCCESS", "wb").close()
    return path


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed snapshot of the table at ``root``."""
    committed = [
        name for name in list_children(spark, root)
        if name.startswith("snapshot=") and path_exists(spark, f"{root}/{name}/_SUCCESS")
    ]
    return f"{root.rstrip('/')}/{max(committed)}" if committed else None


def read_current(spark: SparkSession, root: str, fmt: str = "parquet", schema=None) -> DataFrame:
    path = current_snapshot(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written Parquet snapshot with the schema it was written from.

    Partition columns get their declared types rather than inferred ones, and
    the columns come back in the original order.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def replace_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table's new current snapshot and return the table read back."""
    path = write_snapshot(df, root, partition_by=partition_by)
    return read_written(df.sparkSession, path, df.schema)
