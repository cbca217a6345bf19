"""Report requests -> period bounds.

A request names a calendar year, a year to date (1 January of the request day's
year up to the end of the day before), or custom first and last dates. Bounds
run from 00:00:00 on the first day to 23:59:59 on the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfheat.functions.periods import day_end, day_start


def resolve_periods(requests: DataFrame) -> DataFrame:
    """Add norm_kind, period_start, period_end, valid and reason to each request.

    An unknown or NULL kind, or a NULL field that the kind needs, makes the
    request invalid with NULL bounds and a reason. A period whose end precedes
    its start (year to date on 1 January, reversed custom dates) is valid and
    simply matches no line.
    """
    kind = F.lower(F.trim(F.col("kind")))
    year_first = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    year_last = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    ytd_first = F.trunc(F.col("as_of"), "year")
    ytd_last = F.date_sub(F.col("as_of"), 1)
    first = (F.when(kind == "year", year_first)
             .when(kind == "ytd", ytd_first)
             .when(kind == "custom", F.col("start_date")))
    last = (F.when(kind == "year", year_last)
            .when(kind == "ytd", ytd_last)
            .when(kind == "custom", F.col("end_date")))
    reason = (F.when(F.col("kind").isNull(), "kind missing")
              .when(~kind.isin("year", "ytd", "custom"), "unknown kind")
              .when((kind == "year") & F.col("year").isNull(), "year missing")
              .when((kind == "ytd") & F.col("as_of").isNull(), "as_of missing")
              .when((kind == "custom") & (F.col("start_date").isNull() | F.col("end_date").isNull()),
                    "custom dates missing"))
    valid = reason.isNull()
    return requests.select(
        "request_id",
        kind.alias("norm_kind"),
        F.when(valid, day_start(first)).alias("period_start"),
        F.when(valid, day_end(last)).alias("period_end"),
        valid.alias("valid"),
        "store_id",
        reason.alias("reason"),
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Requests that name no period, with the reason."""
    return resolve_periods(requests).filter(~F.col("valid")).select("request_id", "store_id", "norm_kind", "reason")
