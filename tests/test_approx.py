"""Approximate reports stay within their error bounds of the exact answers."""

import os

import pytest

from eventloom.plans import reports
from tests.compare import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def within(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2 if exact < 40 else 0)


def test_daily_users(spark, tables_dir):
    got = {r.event_date: r.users_estimate for r in reports.approx_daily_users(spark, tables_dir).collect()}
    exact = dict(duckdb_rows(tables_dir, "SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE), count(DISTINCT user_id) FROM store_events WHERE event_time IS NOT NULL GROUP BY 1"))
    assert set(got) == set(exact)
    assert all(within(got[d], exact[d]) for d in exact)


def test_sessions_by_brand(spark, tables_dir):
    got = {r.brand: r.sessions_estimate for r in reports.approx_distinct_sessions_by_brand(spark, tables_dir).collect()}
    exact = dict(duckdb_rows(tables_dir, "SELECT brand, count(DISTINCT user_session) FROM store_events WHERE user_session IS NOT NULL GROUP BY 1"))
    assert set(got) == set(exact)
    assert all(within(got[b], exact[b]) for b in exact)


def test_price_quantiles(spark, tables_dir):
    rows = duckdb_rows(
        tables_dir,
        "SELECT NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[1], ''), price "
        "FROM (SELECT DISTINCT * FROM store_events) WHERE price IS NOT NULL AND NOT isnan(price)",
    )
    groups = {}
    for key, price in rows:
        groups.setdefault(key, []).append(price)
    got = {r.main_category: r for r in reports.approx_price_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(groups)
    for key, prices in groups.items():
        prices.sort()
        n = len(prices)
        row = got[key]
        assert row.prices == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks, (key, q, value)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_top_products(spark, tables_dir):
    exact = dict(duckdb_rows(tables_dir, "SELECT product_id, count(*) FROM store_events WHERE event_type = 'view' AND product_id IS NOT NULL GROUP BY 1"))
    n = sum(exact.values())
    got = {r.product_id: r.views_estimate for r in reports.approx_top_products(spark, tables_dir).collect()}
    assert {p for p, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)
