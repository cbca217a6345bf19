"""Shared building blocks of the jobs: the catalog, layout, identified facings and units.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the extract tables
as ``<name>.parquet``, builds one lazy plan and returns its DataFrame. Jobs whose
purpose includes persisting a table also write it (see ``sources.storage``) and
return the table as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfheat.functions.periods import ts_literal, year_bounds
from shelfheat.operators import catalog as cat
from shelfheat.operators import layout as lay
from shelfheat.operators import sales
from shelfheat.sources.tables import SourceTables

# Default report period of the jobs: calendar year 2024.
REPORT_YEAR = 2024
REPORT_PERIOD = year_bounds(REPORT_YEAR)

IDENTITY_COLUMNS = ["store_id", "display_id", "shelf", "slot", "scan_code", "item_pk", "item_cpk",
                    "match_kind", "brand", "name", "size"]


def tables(spark: SparkSession, data_dir: str) -> SourceTables:
    return SourceTables(spark, data_dir)


def catalog(t: SourceTables) -> DataFrame:
    return cat.build_catalog(t.item_master, t.alt_codes)


def layout(t: SourceTables, as_of: Column | None = None) -> DataFrame:
    return lay.display_layout(t.scan_files, as_of)


def facings(t: SourceTables) -> DataFrame:
    """Identified facings of every current display (facing_identity)."""
    return cat.facing_identity(layout(t), catalog(t))


def period_columns(period: tuple[str, str]) -> tuple[Column, Column]:
    return ts_literal(period[0]), ts_literal(period[1])


def item_sales(t: SourceTables, period: tuple[str, str] = REPORT_PERIOD) -> DataFrame:
    start, end = period_columns(period)
    return sales.item_sales_in_period(t.trans_lines, start, end)


def facings_with_units(t: SourceTables, period: tuple[str, str] = REPORT_PERIOD) -> DataFrame:
    """attach_sales over the period: every facing with its item's store total."""
    return sales.attach_sales(facings(t), item_sales(t, period))


def identified_items(fac: DataFrame) -> DataFrame:
    """Distinct identified items per display."""
    return cat.identified(fac).select("store_id", "display_id", "item_pk", "item_cpk").distinct()


def lit_ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")
