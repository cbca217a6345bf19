"""Weeks in which an item's sales settled at a new level: the cheapest division of its series into level segments."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfheat.operators import sales

LEAST_WEEKS = 8
PENALTY = 3.0

_BREAKS = T.ArrayType(T.StructType([
    T.StructField("week", T.IntegerType()), T.StructField("mean_before", T.DoubleType()), T.StructField("mean_after", T.DoubleType())]))


def level_breaks(series: np.ndarray, least_weeks: int = LEAST_WEEKS, penalty: float = PENALTY) -> list[list[int]]:
    """For each row of ``series``, the places where a new segment starts.

    The squared distances of all weeks from their segment's mean, summed, plus a penalty for each break are as
    small as can be. The penalty follows the usual change from week to week, so it grows with an item's noise.
    """
    count, weeks = series.shape
    level = series - series.mean(1, keepdims=True)
    noise = (np.diff(series) ** 2).mean(1) / 2 if weeks > 1 else np.zeros(count)
    price = penalty * math.log(weeks) * noise
    one, two = (np.concatenate([np.zeros((count, 1)), np.cumsum(values, 1)], 1) for values in (level, level**2))
    # Differences below the rounding of sums are no gain, so equal costs have the fewest breaks.
    rounding = 1e-9 * two[:, -1]
    cost, last = np.zeros((count, weeks + 1)), np.zeros((count, weeks + 1), int)
    for end in range(1, weeks + 1):
        cost[:, end] = two[:, end] - one[:, end] ** 2 / end
        starts = np.arange(least_weeks, end - least_weeks + 1)
        if len(starts):
            inner = two[:, end, None] - two[:, starts] - (one[:, end, None] - one[:, starts]) ** 2 / (end - starts)
            split = cost[:, starts] + inner + price[:, None]
            best = split.argmin(1)
            least = split[np.arange(count), best]
            better = least < cost[:, end] - rounding
            cost[better, end], last[better, end] = least[better], starts[best[better]]
    found = []
    for row in last:
        at, breaks = weeks, []
        while at := int(row[at]):
            breaks.append(at)
        found.append(breaks[::-1])
    return found


def _breaks_udf(weeks: int):
    @F.pandas_udf(_BREAKS)
    def breaks(sold: pd.Series) -> pd.Series:
        series = np.zeros((len(sold), weeks))
        for row, entries in enumerate(sold):
            for entry in entries:
                series[row, entry["week"]] = entry["units"] or 0
        out = []
        for units, starts in zip(series, level_breaks(series)):
            means = [part.mean() for part in np.split(units, starts)]
            out.append([{"week": at, "mean_before": a, "mean_after": b} for at, a, b in zip(starts, means, means[1:])])
        return pd.Series(out)

    return breaks


def sales_level_breaks(lines: DataFrame, first_week: dt.date, weeks: int) -> DataFrame:
    """One row per store, item and break: the Monday it starts, and the mean weekly units before and after.

    Lines are reduced to a row per item and week before an item's series, which has at most ``weeks`` entries, meets.
    """
    days = sales.daily_item_units(sales.on_days(lines, first_week, first_week + dt.timedelta(days=7 * weeks - 1)))
    week = F.floor(F.datediff("sale_date", F.lit(first_week)) / 7).cast("int")
    # An item's days, at most seven a week, meet in one part and are summed up and gathered there.
    dealt = days.repartition(sales.shuffle_parts(days), *sales.SALE_KEY)
    weekly = dealt.groupBy(*sales.SALE_KEY, week.alias("week")).agg(F.sum("units").cast("double").alias("units"))
    series = weekly.groupBy(*sales.SALE_KEY).agg(F.collect_list(F.struct("week", "units")).alias("sold"))
    found = series.select(*sales.SALE_KEY, F.inline(_breaks_udf(weeks)("sold")))
    return found.select(*sales.SALE_KEY, F.date_add(F.lit(first_week), 7 * F.col("week")).alias("week_start"), "mean_before", "mean_after")
