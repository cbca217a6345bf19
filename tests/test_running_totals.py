"""Running totals answer period requests as adding up the lines does."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfheat.operators import periods, running
from shelfheat.plans import sales as sales_jobs
from shelfheat.plans import totals
from shelfheat.sources import storage
from tests.builders import line, lines
from tests.reference import rows_of_spark


def test_request_sales_equal_those_added_up_from_lines(spark, small_dir, odd_dir, tmp_path):
    for number, folder in enumerate((small_dir, odd_dir)):
        out = str(tmp_path / str(number))
        totals.running_item_totals(spark, folder, out)
        _, got = rows_of_spark(storage.read_current(spark, f"{out}/request_sales"))
        _, want = rows_of_spark(sales_jobs.request_item_sales(spark, folder))
        assert got == want and want


def test_hand_worked_periods(spark):
    day = lambda d, h=12, m=0, s=0: dt.datetime(2024, 3, d, h, m, s)
    sold = lines(spark, [
        line(1, 11, 5, 2, day(1), day(1)), line(1, 11, 5, 2, day(1), day(1)),  # delivered twice
        line(2, 11, 5, 3, day(4), day(4)), line(3, 11, 5, -1, day(9), day(9)),
        line(4, 11, 5, 10, day(4, 23, 59), day(5, 0, 1)),  # crosses midnight
        line(5, 11, 6, None, day(4), day(4)), line(6, 12, 5, 7, day(4), day(4)),
    ])
    within, apart = running.split_lines(sold)
    assert [row.line_id for row in apart.collect()] == [4]
    asked = [(1, 2, 4), (2, 4, 5), (3, 5, 5), (4, 1, 31), (5, 10, 31), (6, 9, 2)]
    requests = spark.createDataFrame(
        [(number, "custom", None, dt.date(2024, 3, a), dt.date(2024, 3, b), None, 11) for number, a, b in asked],
        "request_id long, kind string, year int, start_date date, end_date date, as_of date, store_id long")
    got = running.sales_of_requests(periods.resolve_periods(requests), running.running_totals(within), apart)
    found = {(r.request_id, r.item_pk): (None if r.units is None else float(r.units), r.lines) for r in got.collect()}
    assert found == {(1, 5): (3, 1), (1, 6): (None, 1), (2, 5): (13, 2), (2, 6): (None, 1), (4, 5): (14, 4), (4, 6): (None, 1)}


def test_no_lines(spark):
    within, apart = running.split_lines(lines(spark, []))
    requests = spark.createDataFrame([(1, 11, True)], "request_id long, store_id long, valid boolean").select(
        "*", F.lit("2024-01-01").cast("timestamp_ntz").alias("period_start"), F.lit("2024-01-02").cast("timestamp_ntz").alias("period_end"))
    assert running.sales_of_requests(requests, running.running_totals(within), apart).count() == 0
