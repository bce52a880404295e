"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest

from tablecast.plans import houses
from tests.conftest import duck_views


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r.column: r.distinct_estimate for r in houses.approx_house_distinct_levels(spark, folder).collect()}
    con = duck_views(folder)
    columns = [r[0] for r in con.sql("SELECT column_name FROM information_schema.columns WHERE table_name = 'houses_train'").fetchall()]
    assert set(got) == set(columns) and len(got) == 62
    for c in columns:
        exact = con.sql(f'SELECT count(DISTINCT "{c}") FROM houses_train').fetchall()[0][0]
        assert abs(got[c] - exact) <= 0.05 * exact + 1, (c, got[c], exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quantiles_within_rank_error(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = sorted(houses.approx_price_quantiles(spark, folder).collect(), key=lambda r: r.p)
    assert [r.p for r in rows] == houses.PRICE_QUANTILES
    con = duck_views(folder)
    prices = [r[0] for r in con.sql("SELECT SalePrice FROM houses_train WHERE Id > 0 AND SalePrice IS NOT NULL").fetchall()]
    n = len(con.sql("SELECT 1 FROM houses_train WHERE Id > 0").fetchall())
    present = set(prices)
    for r in rows:
        below = sum(1 for x in prices if x < r.price)
        at_most = sum(1 for x in prices if x <= r.price)
        assert r.price in present
        assert below <= (r.p + 0.01) * n and at_most >= (r.p - 0.01) * n
    assert all(a.price <= b.price for a, b in zip(rows, rows[1:]))
