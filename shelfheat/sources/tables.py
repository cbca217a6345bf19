"""Readers for the point-of-sale extract and scanner-export tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. A read first
compares the stored schema with the declared one (a footer read, no data scan),
then scans with the declared schema so Catalyst can prune columns and push
filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfheat.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {stored[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one declared table; extra stored columns are ignored."""
    declared, _ = schemas.TABLES[name]
    path = table_path(data_dir, name)
    if check:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def null_key_condition(columns: tuple[str, ...] | list[str]) -> Column:
    """True where any of the key columns is NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def split_null_keys(df: DataFrame, key_columns: tuple[str, ...] | list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (usable, quarantined); quarantined rows have a NULL key part."""
    bad = null_key_condition(key_columns)
    return df.filter(~bad), df.filter(bad)


def read_pos_table(spark: SparkSession, data_dir: str, name: str = "item_master") -> tuple[DataFrame, DataFrame]:
    """Load a point-of-sale extract table with its declared schema and checked keys.

    Returns (rows, quarantine). Rows keep every value and every repetition; rows
    with a NULL in a required key column go to the quarantine instead.
    """
    _, required = schemas.TABLES[name]
    return split_null_keys(read_table(spark, data_dir, name), required)


@dataclass
class SourceTables:
    """Lazy handles on the source tables of one extract folder."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def stores(self) -> DataFrame:
        return self._get("stores")

    @property
    def item_master(self) -> DataFrame:
        return self._get("item_master")

    @property
    def alt_codes(self) -> DataFrame:
        return self._get("alt_codes")

    @property
    def scan_files(self) -> DataFrame:
        return self._get("scan_files")

    @property
    def trans_lines(self) -> DataFrame:
        return self._get("trans_lines")

    @property
    def period_requests(self) -> DataFrame:
        return self._get("period_requests")

    @property
    def heatmap_comparisons(self) -> DataFrame:
        return self._get("heatmap_comparisons")

    @property
    def store_profiles(self) -> DataFrame:
        return self._get("store_profiles")

    @property
    def stock_counts(self) -> DataFrame:
        return self._get("stock_counts")
