"""Steps on single sales lines keep all parts of the shuffle, so that a task's memory doesn't grow with the table."""

from __future__ import annotations

import datetime as dt

from shelfheat.operators import sales
from tests import builders as b


def _parts(rows) -> int:
    return rows.rdd.getNumPartitions()


def _lines(spark):
    """Lines of five days, each delivered twice."""
    days = [dt.datetime(2024, 3, 1 + n % 5, 10) for n in range(40)]
    rows = [b.line(n, 1, n % 4, 2, day, day) for n, day in enumerate(days)]
    return b.lines(spark, rows + rows)


def test_period_totals_use_all_parts(spark):
    totals = sales.period_day_units(_lines(spark))
    assert _parts(totals) == _parts(sales.distinct_lines(_lines(spark))) == sales.shuffle_parts(totals) > 1
    assert sum(row.lines for row in totals.collect()) == 40


def test_daily_totals_use_all_parts(spark):
    totals = sales.daily_item_units(_lines(spark))
    assert _parts(totals) == sales.shuffle_parts(totals)
    assert sum(row.lines for row in totals.collect()) == 40


def test_clean_lines_use_all_parts(spark):
    from shelfheat.plans.sales import clean_lines

    clean = clean_lines(_lines(spark))
    assert _parts(clean) == sales.shuffle_parts(clean)
    assert clean.count() == 40


def test_request_cells_use_all_parts(spark, small_dir):
    from shelfheat.plans import common, heatmap

    cells = heatmap.request_cells(common.tables(spark, small_dir))
    assert _parts(cells) == sales.shuffle_parts(cells)


def test_weekly_display_units_use_all_parts(spark, small_dir):
    from shelfheat.plans import merchandising

    weekly = merchandising.weekly_display_units(spark, small_dir)
    assert _parts(weekly) == sales.shuffle_parts(weekly)


def test_level_breaks_use_all_parts(spark):
    from shelfheat.operators import breaks

    found = breaks.sales_level_breaks(_lines(spark), dt.date(2024, 1, 1), 20)
    assert _parts(found) == sales.shuffle_parts(found)


def test_compared_heat_maps_use_all_parts(spark, small_dir):
    from shelfheat.plans import planning

    changes = planning.request_heatmap_changes(spark, small_dir)
    assert _parts(changes) == sales.shuffle_parts(changes)


def test_streamed_totals_use_all_parts(spark, tmp_path):
    from shelfheat.sources import schemas, storage
    from shelfheat.streaming import lines

    daily = sales.daily_item_units(_lines(spark))
    storage.append_batch(daily, f"{tmp_path}/units_by_day", 0)
    storage.append_batch(daily, f"{tmp_path}/units_by_day", 1)
    totals = lines.current_daily_units(spark, str(tmp_path))
    assert _parts(totals) == sales.shuffle_parts(totals) and totals.columns == schemas.DAILY_UNITS.fieldNames()
    assert sum(row.lines for row in totals.collect()) == 80
