"""Every job with a reference query returns exactly the reference query's rows.

Runs on the smallest extract and on the copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import re

import pytest

from shelfheat.plans import (
    catalog, heatmap, history, identity, layout, matching, merchandising, placement, planning, publishing, quality, sales, totals,
)
from shelfheat.streaming import jobs as streaming
from tests.reference import compare

MODULES = (catalog, layout, identity, sales, heatmap, history, matching, merchandising, placement, planning, publishing, quality,
           totals, streaming)


def _pairs():
    out = []
    for mod in MODULES:
        for const in dir(mod):
            m = re.fullmatch(r"([A-Z_]+)_SQL", const)
            if not m or const.startswith("_"):
                continue
            name = m.group(1).lower()
            job = getattr(mod, name, None)
            if callable(job):
                out.append(pytest.param(job, getattr(mod, const), id=name))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_reference_small(spark, small_dir, job, sql):
    compare(spark, job, sql, small_dir)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_reference_odd(spark, odd_dir, job, sql):
    compare(spark, job, sql, odd_dir)
