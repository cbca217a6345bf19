"""Incremental and streaming jobs: stopping, resuming and rerunning never change the answer."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from shelfheat.operators import sales
from shelfheat.sources.tables import SourceTables
from shelfheat.streaming import jobs, upsert
from tests import builders as b

KEY = ["store_id", "item_pk", "item_cpk", "sale_date"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*KEY, "units", "lines").collect())


def _batch_answer(lines, up_to: dt.date | None = None):
    if up_to is not None:
        lines = lines.filter(F.to_date("posted_at") <= F.lit(up_to))
    return _rows(sales.daily_item_units(lines))


def test_upsert_stops_resumes_and_reruns(spark, small_dir):
    lines = SourceTables(spark, small_dir).trans_lines
    out = tempfile.mkdtemp(prefix="shelfheat-upsert-")

    first = upsert.incremental_upsert(spark, lines, out, max_batches=5)
    done = sorted(upsert.committed_days(spark, out))
    assert len(done) == 5
    assert _rows(first) == _batch_answer(lines, done[-1])

    # Resume in several runs; the result equals the batch answer over everything.
    resumed = upsert.incremental_upsert(spark, lines, out, batches_per_run=100)
    assert _rows(resumed) == _batch_answer(lines)
    runs = upsert.committed_runs(spark, out)
    assert runs > 2

    # A rerun finds nothing pending: no new run and the same table.
    again = upsert.incremental_upsert(spark, lines, out)
    assert upsert.committed_runs(spark, out) == runs
    assert _rows(again) == _rows(resumed)


def test_upsert_counts_a_line_delivered_again_later_once(spark):
    # Made-up lines: line 1 arrives again two days after its first delivery.
    sold = dt.datetime(2024, 3, 1, 10, 0)
    rows = [
        b.line(1, 5, 100, 2, sold, sold, posted=dt.datetime(2024, 3, 1, 10, 5)),
        b.line(2, 5, 100, 3, sold, sold, posted=dt.datetime(2024, 3, 1, 10, 6)),
        b.line(1, 5, 100, 2, sold, sold, posted=dt.datetime(2024, 3, 3, 8, 0)),
        b.line(3, 5, 100, 4, sold, sold, posted=dt.datetime(2024, 3, 3, 8, 1)),
    ]
    lines = b.lines(spark, rows)
    out = tempfile.mkdtemp(prefix="shelfheat-upsert-")
    table = upsert.incremental_upsert(spark, lines, out)
    assert len(upsert.committed_days(spark, out)) == 2
    got = table.collect()
    assert len(got) == 1
    assert float(got[0]["units"]) == 9.0
    assert got[0]["lines"] == 3


def test_streaming_item_units_rerun_changes_nothing(spark, small_dir):
    out = tempfile.mkdtemp(prefix="shelfheat-stream-")
    cols = ["store_id", "item_pk", "item_cpk", "units", "lines"]
    first = sorted(tuple(r) for r in jobs.streaming_item_units(spark, small_dir, out).select(*cols).collect())
    second = sorted(tuple(r) for r in jobs.streaming_item_units(spark, small_dir, out).select(*cols).collect())
    assert first == second
    assert first


def test_streaming_item_units_equal_the_batch_totals(spark, small_dir):
    from shelfheat.plans import sales as sales_plans

    out = tempfile.mkdtemp(prefix="shelfheat-stream-")
    cols = ["store_id", "item_pk", "item_cpk", "units", "lines"]
    got = sorted(tuple(r) for r in jobs.streaming_item_units(spark, small_dir, out).select(*cols).collect())
    want = sorted(tuple(r) for r in sales_plans.sum_item_sales(spark, small_dir).select(*cols).collect())
    assert got == want


def test_streaming_heatmap_equals_the_batch_cells_also_after_a_restart(spark, small_dir):
    from shelfheat.plans import heatmap as heatmap_plans
    from shelfheat.plans.common import tables

    out = tempfile.mkdtemp(prefix="shelfheat-stream-")
    want = sorted(tuple(r) for r in heatmap_plans.cells_for(tables(spark, small_dir)).collect())
    for _ in range(2):
        assert sorted(tuple(r) for r in jobs.streaming_shelf_heatmap(spark, small_dir, out).collect()) == want


def test_a_repeated_micro_batch_counts_once(spark):
    from shelfheat.sources import schemas, storage
    from shelfheat.streaming import lines

    out = tempfile.mkdtemp(prefix="shelfheat-stream-")
    assert lines.current_item_units(spark, out).count() == 0
    # Made-up sums; the second micro-batch is written again after a stop.
    for batch, units in ((0, 5), (1, 7), (1, 7), (2, None)):
        sums = spark.createDataFrame([(5, 100, 1, units, 2)], "store_id long, item_pk long, item_cpk long, units long, lines long")
        sums = sums.withColumn("units", F.col("units").cast("decimal(28,3)"))
        storage.append_batch(sums.select(*schemas.ITEM_UNITS.fieldNames()), f"{out}/item_units", batch)
    (total,) = lines.current_item_units(spark, out).collect()
    assert (float(total["units"]), total["lines"]) == (12.0, 6)


def test_starting_a_stream_leaves_the_session_as_it_was(spark, small_dir):
    from shelfheat.streaming import lines

    before = spark.conf.get(lines.STATE_STORE, None)
    jobs.streaming_daily_units(spark, small_dir, tempfile.mkdtemp(prefix="shelfheat-stream-"))
    assert spark.conf.get(lines.STATE_STORE, None) == before


def test_streaming_layouts_equal_the_batch_layout(spark, small_dir):
    from shelfheat.plans import layout as layout_plans

    out = tempfile.mkdtemp(prefix="shelfheat-stream-")
    cols = ["store_id", "display_id", "shelf", "slot", "scan_code"]
    got = sorted(tuple(r) for r in jobs.streaming_scan_layouts(spark, small_dir, out).select(*cols).collect())
    want = sorted(tuple(r) for r in layout_plans.display_layout(spark, small_dir).select(*cols).collect())
    assert got == want


def _posted(spark, folder, day, line_id, quantity):
    # Made-up sale of one item, delivered as a file of its own.
    sold = dt.datetime(2024, day.month, day.day, 9, 0)
    row = b.line(line_id, 5, 100, quantity, sold, sold, posted=dt.datetime(2024, day.month, day.day, 9, 5))
    b.lines(spark, [row]).coalesce(1).write.mode("append").parquet(folder)


def test_lines_count_once_in_any_arrival_order_and_across_restarts(spark):
    from shelfheat.streaming import lines as streams

    folder, out, daily = (tempfile.mkdtemp(prefix="shelfheat-arrivals-") for _ in range(3))
    source = f"{folder}/lines"
    period = ("2024-01-01 00:00:00", "2024-12-31 23:59:59")
    days = [dt.date(2024, 6, 1), dt.date(2024, 6, 2), dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 6, 3)]
    for number, day in enumerate(days):
        _posted(spark, source, day, number, number + 1)
        if number in (2, 4):
            streams.start_item_units(spark, source, out, period, max_files_per_trigger=1).awaitTermination()
            streams.start_daily_units(spark, source, daily, max_files_per_trigger=1).awaitTermination()
    _posted(spark, source, days[2], 2, 3)  # delivered again months later
    streams.start_item_units(spark, source, out, period, max_files_per_trigger=1).awaitTermination()
    streams.start_daily_units(spark, source, daily, max_files_per_trigger=1).awaitTermination()
    (total,) = streams.current_item_units(spark, out).collect()
    assert (float(total["units"]), total["lines"]) == (15.0, 5)
    assert streams.current_daily_units(spark, daily).count() == 5


def test_upsert_merges_lines_added_to_a_merged_day(spark):
    sold = dt.datetime(2024, 3, 1, 10, 0)
    rows = [b.line(k, 5, 100 + k % 2, k, sold, sold, posted=dt.datetime(2024, 3, 1, 10, k)) for k in range(1, 7)]
    out = tempfile.mkdtemp(prefix="shelfheat-upsert-")
    for known in (2, 3, 5, 6):
        lines = b.lines(spark, rows[:known])
        assert _rows(upsert.incremental_upsert(spark, lines, out)) == _batch_answer(lines)
    runs = upsert.committed_runs(spark, out)
    upsert.incremental_upsert(spark, lines, out)
    assert upsert.committed_runs(spark, out) == runs == 4


def test_a_repeated_layout_batch_changes_nothing(spark, small_dir):
    from shelfheat.streaming import layouts

    files = SourceTables(spark, small_dir).scan_files
    out = tempfile.mkdtemp(prefix="shelfheat-layouts-")
    cells = lambda: sorted(tuple(r) for r in layouts.current_layout(spark, out).collect())
    layouts.apply_exports(spark, files, out, 0)
    before = cells()
    for _ in range(3):
        layouts.apply_exports(spark, files, out, 0)
        assert cells() == before != []


def test_an_older_export_arriving_later_changes_nothing(spark, small_dir):
    from shelfheat.plans import layout as layout_plans
    from shelfheat.streaming import layouts

    files = SourceTables(spark, small_dir).scan_files
    middle = files.agg(F.percentile_approx("scan_id", 0.5)).first()[0]
    out = tempfile.mkdtemp(prefix="shelfheat-layouts-")
    for batch, part in enumerate((files.filter(F.col("scan_id") > middle), files.filter(F.col("scan_id") <= middle), files)):
        layouts.apply_exports(spark, part, out, batch)
    got = sorted(tuple(r) for r in layouts.current_layout(spark, out).collect())
    columns = layouts.current_layout(spark, out).columns
    assert got == sorted(tuple(r) for r in layout_plans.display_layout(spark, small_dir).select(columns).collect())


def test_a_long_chain_of_shared_codes_is_one_group(spark):
    from shelfheat.operators import catalog

    # Made-up catalog: each item shares a code with the next.
    rows = [(k, 1, k, k + 1) for k in range(500)]
    chain = spark.createDataFrame(rows, "item_pk long, item_cpk long, primary_key long, alt_key long")
    groups = catalog.code_conflict_groups(chain).collect()
    assert len(groups) == 500
    assert {(g["group_pk"], g["group_size"]) for g in groups} == {(0, 500)}
