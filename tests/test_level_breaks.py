"""Breaks in sales levels: the cheapest division of all, planted breaks, and steady series."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from shelfheat.operators import breaks
from tests.builders import line, lines


def _cost(series, starts, penalty):
    noise = (np.diff(series) ** 2).mean() / 2
    parts = np.split(series, starts)
    return sum(((part - part.mean()) ** 2).sum() for part in parts) + len(starts) * penalty * math.log(len(series)) * noise


def test_no_division_costs_less():
    draw = np.random.default_rng(3)
    series = np.concatenate([draw.integers(0, 9, (60, 14)), draw.integers(0, 3, (60, 14)) + np.repeat([[0, 7]], 7, 1)]).astype(float)
    for units, found in zip(series, breaks.level_breaks(series, 3, 0.5)):
        allowed = [list(starts) for n in range(5) for starts in combinations(range(1, 14), n)
                   if all(b - a >= 3 for a, b in zip([0, *starts], [*starts, 14]))]
        assert found in allowed
        assert _cost(units, found, 0.5) == pytest.approx(min(_cost(units, starts, 0.5) for starts in allowed))


def test_planted_breaks_are_found_and_steady_series_have_none():
    draw = np.random.default_rng(1)
    steady = np.full((1, 104), 0.1)
    noisy = draw.normal(20, 2, (1, 104))
    stepped = noisy + np.where(np.arange(104) < 40, 0, np.where(np.arange(104) < 75, 15, -8))
    assert breaks.level_breaks(np.concatenate([steady, noisy, stepped, stepped * 1000])) == [[], [], [40, 75], [40, 75]]


def test_weeks_run_from_monday_and_copies_count_once(spark):
    monday = dt.datetime(2024, 1, 1, 10)
    sold = [line(k, 11, 5, 2 if k < 10 else 9, monday + dt.timedelta(days=7 * k + k % 7), monday + dt.timedelta(days=7 * k + k % 7)) for k in range(20)]
    got = breaks.sales_level_breaks(lines(spark, [*sold, *sold]), monday.date(), 20).collect()
    assert [tuple(row) for row in got] == [(11, 5, 1, dt.date(2024, 3, 11), 2.0, 9.0)]
    assert breaks.sales_level_breaks(lines(spark, []), monday.date(), 20).count() == 0
