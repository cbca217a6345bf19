"""The estimate jobs stay within their stated error bounds of the exact answers.

The exact answers are computed with DuckDB over the same tables.
"""

from __future__ import annotations

import bisect
import datetime as dt
import tempfile

import pytest

from shelfheat.plans import estimates, reference_views as rv
from tests.reference import duck

VALID = f"{rv.VALID_CONDITION} AND {rv.KEYED_CONDITION}"
IN_2024 = rv.period_condition("2024-01-01 00:00:00", "2024-12-31 23:59:59")


@pytest.fixture(scope="module", params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _by_key(rows, n_keys):
    return {tuple(r[:n_keys]): r[n_keys:] for r in rows}


def test_display_reach_within_five_percent(spark, data_dir):
    got = _by_key(estimates.approx_display_reach(spark, data_dir).collect(), 2)
    sql = rv.with_(*rv.FACING_STEPS, rv.LINES) + f"""
    , items AS (SELECT DISTINCT store_id, display_id, item_pk, item_cpk FROM facings WHERE match_kind <> 'none')
    SELECT i.store_id, i.display_id,
           count(DISTINCT l.txn_id) FILTER (WHERE l.line_id IS NOT NULL) AS reach
    FROM items i LEFT JOIN (SELECT * FROM lines WHERE {VALID} AND {IN_2024}) l
      ON l.store_id = i.store_id AND l.item_pk = i.item_pk AND l.item_cpk = i.item_cpk
    GROUP BY i.store_id, i.display_id
    """
    exact = _by_key(duck(data_dir).sql(sql).fetchall(), 2)
    assert got.keys() == exact.keys()
    for k, (reach,) in exact.items():
        if reach == 0:
            assert got[k][0] == 0
        else:
            assert abs(got[k][0] - reach) <= 0.05 * reach, (k, got[k][0], reach)


def test_distinct_items_per_store_day_within_five_percent(spark, data_dir):
    got = _by_key(estimates.approx_distinct_items_per_store_day(spark, data_dir).collect(), 2)
    sql = rv.with_(rv.LINES) + f"""
    SELECT store_id, CAST(end_ts AS DATE) AS sale_date,
           count(DISTINCT item_pk::VARCHAR || ':' || item_cpk::VARCHAR) AS items
    FROM lines WHERE {VALID} GROUP BY ALL
    """
    exact = _by_key(duck(data_dir).sql(sql).fetchall(), 2)
    assert got.keys() == exact.keys()
    for k, (items,) in exact.items():
        assert abs(got[k][0] - items) <= 0.05 * items, (k, got[k][0], items)


def test_line_quantity_quantiles_within_rank_tolerance(spark, data_dir):
    got = _by_key(estimates.approx_line_quantity_quantiles(spark, data_dir).collect(), 3)
    sql = rv.with_(rv.LINES) + f"""
    SELECT store_id, item_pk, item_cpk, list(quantity ORDER BY quantity) AS qs
    FROM lines WHERE {VALID} AND {IN_2024} AND quantity > 0 GROUP BY ALL
    """
    exact = _by_key(duck(data_dir).sql(sql).fetchall(), 3)
    assert got.keys() == exact.keys()

    def quantile(qs, p):
        n = len(qs)
        p = min(max(p, 0.0), 1.0)
        for v in qs:
            if sum(1 for x in qs if x <= v) >= p * n:
                return v
        return qs[-1]

    for k, (qs,) in exact.items():
        lines, q50, q90 = got[k]
        assert lines == len(qs)
        for p, v in ((0.5, q50), (0.9, q90)):
            assert v in qs
            assert quantile(qs, p - 0.01) <= v <= quantile(qs, min(1.0, p + 0.01)), (k, p, v)


def test_heavy_items_meet_thresholds(spark, data_dir):
    got = _by_key(estimates.approx_heavy_items(spark, data_dir).collect(), 3)
    sql = rv.with_(rv.LINES, rv.ITEM_SALES) + """
    SELECT s.store_id, s.item_pk, s.item_cpk, s.lines, t.n
    FROM item_sales s JOIN (SELECT store_id, sum(lines) AS n FROM item_sales GROUP BY store_id) t USING (store_id)
    """
    for store, pk, cpk, c, n in duck(data_dir).sql(sql).fetchall():
        key = (store, pk, cpk)
        if c > 0.01 * n:
            assert key in got, key
        if c < 0.005 * n:
            assert key not in got, key
        if key in got:
            assert abs(got[key][0] - c) <= 0.005 * n


def test_demand_forecast_beats_mean_baseline(spark, data_dir):
    fc = estimates.item_demand_forecast(spark, data_dir)
    rows = fc.collect()
    assert all(r["forecast_units"] is not None and r["forecast_units"] >= 0 for r in rows)
    con = duck(data_dir)
    daily = rv.with_(rv.LINES) + f"""
    , daily AS (
      SELECT store_id, item_pk, item_cpk, CAST(end_ts AS DATE) AS sale_date, sum(quantity) AS units
      FROM lines WHERE {VALID} GROUP BY ALL
    ), active AS (
      SELECT store_id, item_pk, item_cpk, sum(COALESCE(units, 0)) / 28.0 AS mean
      FROM daily WHERE sale_date BETWEEN DATE '2024-11-03' AND DATE '2024-11-30' GROUP BY ALL
    )
    SELECT a.store_id, a.item_pk, a.item_cpk, d.day::DATE AS sale_date, a.mean,
           COALESCE(x.units, 0) AS actual
    FROM active a, range(DATE '2024-12-01', DATE '2025-01-01', INTERVAL 1 DAY) d(day)
    LEFT JOIN daily x ON x.store_id = a.store_id AND x.item_pk = a.item_pk AND x.item_cpk = a.item_cpk
      AND x.sale_date = d.day::DATE
    """
    truth = {(r[0], r[1], r[2], r[3]): (float(r[4]), float(r[5])) for r in con.sql(daily).fetchall()}
    got = {(r["store_id"], r["item_pk"], r["item_cpk"], r["sale_date"]): r["forecast_units"] for r in rows}
    assert got.keys() == truth.keys()
    assert all(isinstance(k[3], dt.date) for k in got)
    model = sum(abs(got[k] - a) for k, (_, a) in truth.items())
    baseline = sum(abs(m - a) for (m, a) in truth.values())
    assert model <= baseline, (model, baseline)


def test_display_hourly_reach_within_five_percent(spark, data_dir):
    got = _by_key(estimates.approx_display_hourly_reach(spark, data_dir).collect(), 3)
    sql = rv.with_(*rv.FACING_STEPS, rv.LINES) + f"""
    , items AS (SELECT DISTINCT store_id, display_id, item_pk, item_cpk FROM facings WHERE match_kind <> 'none')
    SELECT i.store_id, i.display_id, hour(l.end_ts) AS hour, count(DISTINCT l.txn_id) AS reach
    FROM items i JOIN (SELECT * FROM lines WHERE {VALID} AND {IN_2024}) l
      ON l.store_id = i.store_id AND l.item_pk = i.item_pk AND l.item_cpk = i.item_cpk
    GROUP BY ALL
    """
    exact = _by_key(duck(data_dir).sql(sql).fetchall(), 3)
    assert got.keys() == exact.keys()
    for k, (reach,) in exact.items():
        assert abs(got[k][0] - reach) <= 0.05 * reach, (k, got[k][0], reach)


def test_chain_heat_is_the_share_of_facings_selling_at_most_as_much(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = estimates.chain_heat(spark, folder, tempfile.mkdtemp(prefix="shelfheat-heat-")).collect()
        units = sorted(row.units for row in rows)
        heat = {}
        for row in rows:
            below, upto = bisect.bisect_left(units, row.units) / len(units), bisect.bisect_right(units, row.units) / len(units)
            assert max(0, below - 0.01) <= row.chain_heat <= min(1, upto + 0.01)
            assert heat.setdefault(row.units, row.chain_heat) == row.chain_heat
        assert [heat[at] for at in sorted(heat)] == sorted(heat.values())
