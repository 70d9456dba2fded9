"""Estimates for skipped months, on prices made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pricelens.plans.missing_prices import missing_prices

PRICES = "price_date date, region_name string, market_name string, commodity_name string, unit string, price_type string, price_php double"


def report(market, k, php, kind="Retail", unit="KG"):
    return dt.date(2019 + k // 12, k % 12 + 1, 15), "Region III - Central Luzon", market, "Rice", unit, kind, float(php)


def estimates(spark, rows):
    return {(r.market_name, r.month_date): (r.other_markets, r.estimated_price) for r in missing_prices(spark.createDataFrame(rows, PRICES)).collect()}


def test_markets_that_move_together_are_estimated_exactly(spark):
    rng = random.Random(3)
    true = [20 * rng.uniform(0.5, 2) for _ in range(36)]
    kept = {m: sorted({0, 35, *rng.sample(range(36), 9)}) for m in "BCDE"} | {"A": range(36)}
    factor = dict(zip("ABCDE", (1, 0.3, 2, 5, 1.1)))
    rows = [report(m, k, true[k] * factor[m]) for m, months in kept.items() for k in months]
    got = estimates(spark, rows)
    want = {(m, report(m, k, 1)[0].replace(day=1)): (sum(k in kept[o] for o in kept), true[k] * factor[m]) for m in "BCDE" for k in range(36) if k not in kept[m]}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    scaled = estimates(spark, [(*r[:-1], r[-1] * 7) for r in rows])
    assert all(scaled[k] == pytest.approx((n, 7 * p)) for k, (n, p) in got.items())


def test_a_market_alone_grows_steadily(spark):
    rows = [report("A", 0, 10), report("A", 3, 80), report("A", 1, 500, "Wholesale"), report("A", 1, 500, unit="SACK"), report(None, 1, 5), report("A", 3, 80)]
    assert estimates(spark, rows) == {("A", dt.date(2019, 2, 1)): pytest.approx((0, 20)), ("A", dt.date(2019, 3, 1)): pytest.approx((0, 40))}
    assert estimates(spark, rows[:1]) == {}
