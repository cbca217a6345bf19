"""Point-of-sale lines -> valid units per store and item.

``trans_lines`` is the large table. Every filter here is a plain comparison on
stored columns, so it is pushed into the Parquet scan, and only the columns a
step needs are read. Lines delivered more than once are identical copies; they
are removed by ``line_id`` after filtering and projection, so the one shuffle of
line-level rows is hashed on ``line_id`` (uniform, unaffected by hot items or
stores) and carries narrow rows. Totals per item then use map-side partial
aggregation, so a very busy item costs one small row per partition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfheat.constants import EXCLUDED_LINE_TYPES
from shelfheat.functions.periods import effective_end_day, in_period, ts_literal

SALE_KEY = ["store_id", "item_pk", "item_cpk"]
LINE_COLUMNS = ["line_id", "txn_id", "store_id", "item_pk", "item_cpk", "quantity", "start_ts",
                "end_ts", "line_type", "line_void", "txn_void", "posted_at"]


def shuffle_parts(rows: DataFrame) -> int:
    """How many parts the session shuffles into.

    Given to a repartition outright, the number is kept. Otherwise adaptive execution joins parts until
    each holds tens of megabytes of packed rows: millions of narrow lines, whose hash tables take a gigabyte a task.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each line_id once (repeated deliveries are identical rows).

    Few lines are repeated, so they are dealt out first and not gathered in the tasks that read them.
    """
    return lines.repartition(shuffle_parts(lines), "line_id").dropDuplicates(["line_id"])


def filter_store(lines: DataFrame, store_ids: Iterable[int] | DataFrame) -> DataFrame:
    """Lines of the chosen stores, given as ids or as a DataFrame with ``store_id``."""
    if isinstance(store_ids, DataFrame):
        return lines.join(store_ids.select("store_id").distinct(), "store_id", "left_semi").select(*lines.columns)
    return lines.filter(F.col("store_id").isin([int(s) for s in store_ids]))


def _ts(value) -> Column:
    return value if isinstance(value, Column) else ts_literal(value)


def filter_period(lines: DataFrame, start, end) -> DataFrame:
    """Lines of transactions that both start and end inside [start, end]."""
    return lines.filter(in_period(F.col("start_ts"), F.col("end_ts"), _ts(start), _ts(end)))


def on_days(lines: DataFrame, first, last) -> DataFrame:
    """Lines whose sale day is one of first..last (dates), as a filter that reaches the scan."""
    end = (F.col("end_ts") >= F.lit(first).cast("timestamp_ntz")) & (
        F.col("end_ts") < F.date_add(F.lit(last), 1).cast("timestamp_ntz"))
    return lines.filter(end)


def valid_condition(excluded_types: Iterable[int] = EXCLUDED_LINE_TYPES) -> Column:
    """Line type set and not excluded, line and transaction not voided; NULL fails."""
    return (F.col("line_type").isNotNull()
            & ~F.col("line_type").isin(list(excluded_types))
            & (F.col("line_void") == 0)
            & (F.col("txn_void") == 0))


def filter_valid_sales(lines: DataFrame, excluded_types: Iterable[int] = EXCLUDED_LINE_TYPES) -> DataFrame:
    """Drop excluded line types, voided lines and lines of voided transactions."""
    return lines.filter(valid_condition(excluded_types))


def keyed(lines: DataFrame) -> DataFrame:
    """Lines whose item key is complete."""
    return lines.filter(F.col("item_pk").isNotNull() & F.col("item_cpk").isNotNull())


def total_units(lines: DataFrame, by: list[str]) -> DataFrame:
    """units (sum of non-NULL quantities, NULL if none) and lines per group of distinct lines."""
    return lines.groupBy(*by).agg(
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def total_day_units(lines: DataFrame, by: list[str]) -> DataFrame:
    """total_units for groups of a few lines each, such as an item's day, which are not worth summing up before the shuffle."""
    return total_units(lines.repartition(shuffle_parts(lines), *by), by)


def sum_item_sales(lines: DataFrame) -> DataFrame:
    """Valid-line totals per (store_id, item_pk, item_cpk) of already filtered lines."""
    narrow = keyed(lines).select("line_id", *SALE_KEY, "quantity")
    return total_units(distinct_lines(narrow), SALE_KEY)


def item_sales_in_period(lines: DataFrame, start, end,
                         excluded_types: Iterable[int] = EXCLUDED_LINE_TYPES) -> DataFrame:
    """Valid units and lines per store and item over one period."""
    return sum_item_sales(filter_valid_sales(filter_period(lines, start, end), excluded_types))


def restrict_to_displayed(lines: DataFrame, facings: DataFrame) -> DataFrame:
    """Distinct lines of items shown on some display of the same store.

    A left semi-join on store and item key, so a line matching several facings
    appears once. The display side is reduced to distinct keys first; a hot
    item on the line side is split by adaptive skew-join handling.
    """
    shown = (facings.filter(F.col("match_kind") != "none").select(*SALE_KEY).distinct())
    return distinct_lines(lines.join(shown, SALE_KEY, "left_semi").select(*lines.columns))


def attach_sales(facings: DataFrame, item_sales: DataFrame) -> DataFrame:
    """Every facing gets its item's whole store total (0 if none; always 0 when unknown)."""
    sales = item_sales.select(*SALE_KEY, F.col("units").alias("_units"))
    joined = facings.join(sales, SALE_KEY, "left")
    units = F.when(F.col("match_kind") == "none", F.lit(0)).otherwise(F.coalesce(F.col("_units"), F.lit(0)))
    return joined.select(*facings.columns, units.cast("decimal(28,3)").alias("units"))


def daily_item_units(lines: DataFrame, excluded_types: Iterable[int] = EXCLUDED_LINE_TYPES) -> DataFrame:
    """Valid units and lines per store, item and sale_date (the date of end_ts)."""
    valid = keyed(filter_valid_sales(lines, excluded_types)).select(
        "line_id", *SALE_KEY, "quantity", F.to_date("end_ts").alias("sale_date"))
    return total_day_units(distinct_lines(valid), [*SALE_KEY, "sale_date"])


def period_day_units(lines: DataFrame, excluded_types: Iterable[int] = EXCLUDED_LINE_TYPES) -> DataFrame:
    """Valid units per store, item, start day and effective end day.

    Any day-aligned period [d1 00:00:00, d2 23:59:59] contains a transaction
    exactly when ``start_day >= d1`` and ``end_day <= d2``, so this one
    pre-aggregate answers every such period without touching line rows again.
    """
    valid = keyed(filter_valid_sales(lines, excluded_types)).select(
        "line_id", *SALE_KEY, "quantity",
        F.to_date("start_ts").alias("start_day"),
        effective_end_day(F.col("end_ts")).alias("end_day"))
    return total_day_units(distinct_lines(valid), [*SALE_KEY, "start_day", "end_day"])
