"""Running totals per item, from which the sales of any period are read instead of added up.

A period of whole days holds a line exactly when the line's day lies in it, unless the sale
crosses midnight or ends within a day's last second. Those few lines are set apart. For
all others a period's sales are the running total at its end less that before its start: two
lookups per item, however long the period is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfheat.constants import EXCLUDED_LINE_TYPES
from shelfheat.functions.periods import effective_end_day
from shelfheat.operators import sales

UNITS = "decimal(28,3)"
PERIOD = ["store_id", "period_start", "period_end"]
# Besides units and lines, the lines with a quantity: without any, a period's units are NULL and not 0.
SUMS = ["units", "lines", "with_quantity"]


def _sums() -> list[Column]:
    return [F.coalesce(F.sum("quantity"), F.lit(0)).cast(UNITS).alias("units"), F.count(F.lit(1)).alias("lines"),
            F.count("quantity").alias("with_quantity")]


def split_lines(lines: DataFrame, excluded_types: Iterable[int] = EXCLUDED_LINE_TYPES) -> tuple[DataFrame, DataFrame]:
    """Distinct valid lines within one day, and those set apart."""
    valid = sales.keyed(sales.filter_valid_sales(lines, excluded_types)).select(
        "line_id", *sales.SALE_KEY, "quantity", "start_ts", "end_ts")
    within = F.to_date("start_ts") == effective_end_day(F.col("end_ts"))
    return sales.distinct_lines(valid.filter(within)), sales.distinct_lines(valid.filter(~within))


def running_totals(within_days: DataFrame) -> DataFrame:
    """Per store, item and day with a line: running_units, running_lines and running_with_quantity."""
    daily = within_days.groupBy(*sales.SALE_KEY, F.to_date("end_ts").alias("sale_date")).agg(*_sums())
    so_far = Window.partitionBy(*sales.SALE_KEY).orderBy("sale_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(*sales.SALE_KEY, "sale_date", F.sum("units").over(so_far).cast(UNITS).alias("running_units"),
                        *(F.sum(name).over(so_far).alias(f"running_{name}") for name in SUMS[1:]))


def totals_on(running: DataFrame, days: DataFrame) -> DataFrame:
    """Every item's running totals as of each asked (store_id, day); items without sales until then have no row.

    A total holds from its day until the item's next one. Totals and days meet by store and month, so a day is
    compared with an item's rows of one month and not with its whole history.
    """
    last = running.agg(F.max("sale_date")).first()[0]
    asked = days.select("store_id", "day", F.least("day", F.lit(last).cast("date")).alias("_at")).distinct()
    following = F.lead("sale_date").over(Window.partitionBy(*sales.SALE_KEY).orderBy("sale_date"))
    held = running.withColumn("_last", F.coalesce(F.date_sub(following, 1), F.lit(last).cast("date")))
    months = F.sequence(F.trunc("sale_date", "month"), F.trunc("_last", "month"), F.make_ym_interval(F.lit(0), F.lit(1)))
    by_month = held.withColumn("_month", F.explode(months))
    return by_month.join(asked.withColumn("_month", F.trunc("_at", "month")), ["store_id", "_month"]).filter(
        "_at BETWEEN sale_date AND _last").select("day", *sales.SALE_KEY, *(F.col(f"running_{name}").alias(name) for name in SUMS))


def sales_of_requests(requests: DataFrame, running: DataFrame, set_apart: DataFrame) -> DataFrame:
    """Valid units and lines per request and item, from running totals and the lines set apart."""
    ok = requests.filter(F.col("valid") & (F.col("period_start") <= F.col("period_end"))).select("request_id", *PERIOD)
    periods = ok.select(*PERIOD).distinct()
    first, last = F.to_date("period_start"), F.to_date("period_end")
    bounds = periods.select(*PERIOD, F.explode(F.array(
        F.struct(last.alias("day"), F.lit(1).alias("sign")), F.struct(F.date_sub(first, 1).alias("day"), F.lit(-1).alias("sign")),
    )).alias("bound")).select(*PERIOD, "bound.*")
    between = bounds.join(totals_on(running, bounds), ["store_id", "day"]).select(
        *PERIOD, *sales.SALE_KEY[1:], *((F.col("sign") * F.col(name)).alias(name) for name in SUMS))
    apart = set_apart.groupBy(*sales.SALE_KEY, F.to_date("start_ts").alias("_first"), effective_end_day(F.col("end_ts")).alias("_last"))
    whole = apart.agg(*_sums()).join(periods, "store_id").filter((F.col("_first") >= first) & (F.col("_last") <= last))
    totals = between.union(whole.select(between.columns)).groupBy(*PERIOD, *sales.SALE_KEY[1:]).agg(*(F.sum(name).alias(name) for name in SUMS))
    units = F.when(F.col("with_quantity") > 0, F.col("units")).cast(UNITS).alias("units")
    return ok.join(totals.filter("lines > 0"), PERIOD).select("request_id", *sales.SALE_KEY, units, "lines")
