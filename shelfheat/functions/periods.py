"""Report periods: day-aligned bounds from 00:00:00 on the first day to 23:59:59 on the last.

A transaction counts in a period only when it both starts and ends inside it,
bounds included, so one that crosses a bound, or ends at 23:59:59.5 on the last
day, is in neither neighbouring period.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def end_of_day() -> Column:
    """The 23:59:59 offset from midnight, as a day-time interval."""
    return F.make_dt_interval(F.lit(0), F.lit(23), F.lit(59), F.lit(59))


def ts_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A TIMESTAMP_NTZ literal (the extract's timestamps carry no zone)."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = f"{value.isoformat()} 00:00:00"
    return F.lit(value).cast("timestamp_ntz")


def day_start(date_col: Column) -> Column:
    """00:00:00 of a DATE, as TIMESTAMP_NTZ."""
    return date_col.cast("timestamp_ntz")


def day_end(date_col: Column) -> Column:
    """23:59:59 of a DATE, as TIMESTAMP_NTZ."""
    return date_col.cast("timestamp_ntz") + end_of_day()


def year_bounds(year: int) -> tuple[str, str]:
    """Calendar-year period bounds as text."""
    return f"{year:04d}-01-01 00:00:00", f"{year:04d}-12-31 23:59:59"


def in_period(start_ts: Column, end_ts: Column, start: Column, end: Column) -> Column:
    """Transaction lies wholly inside [start, end], bounds included."""
    return (start_ts >= start) & (end_ts <= end)


def effective_end_day(end_ts: Column) -> Column:
    """Last day whose 23:59:59 bound the transaction end does not pass.

    An end up to 23:59:59.000000 belongs to its own date; a later fraction of that
    second only fits a period whose last day is the next date.
    """
    d = F.to_date(end_ts)
    past_bound = end_ts > (d.cast("timestamp_ntz") + end_of_day())
    return F.when(past_bound, F.date_add(d, 1)).otherwise(d)
