"""Nearest markets against a search of all pairs, and premiums worked out by hand; markets and prices are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from pricelens.plans.neighbours import nearest_markets, neighbour_premium

REGION = "Region III - Central Luzon"
PRICES = ("price_date date, region_name string, market_name string, commodity_name string, unit string, price_type string, price_php double, "
          "latitude double, longitude double")


def metres(a, b):
    (lat, lon), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return round(2 * 6371000 * math.asin(min(1, math.sqrt(half))))


def test_nearest_markets_match_all_pairs(spark):
    rng = random.Random(4)
    places = {(f"m{k}", "r"): (rng.uniform(5, 19), rng.uniform(117, 126)) for k in range(120)}
    places |= {(f"dense{k}", "r"): (14.5 + rng.random() / 10, 121 + rng.random() / 10) for k in range(40)}
    places |= {("east", "r"): (0.0, 179.99), ("west", "r"): (0.0, -179.99), ("pole", "r"): (90.0, 10.0), ("m1", "s"): places["m1", "r"], ("far", "r"): (-60.0, -60.0)}
    got = {}
    for r in nearest_markets(spark.createDataFrame([(*k, *p) for k, p in places.items()], "market_name string, region_name string, lat double, lon double")).collect():
        got.setdefault((r.market_name, r.region_name), set()).add((r.metres, r.near_market, r.near_region))
    want = {a: set(sorted((metres(p, q), *b) for b, q in places.items() if a != b)[:5]) for a, p in places.items()}
    assert got == want
    assert got["m1", "r"] >= {(0, "m1", "s")} and {r[1] for r in got["east", "r"]} >= {"west"}


def test_premium_over_neighbours(spark):
    def row(market, k, php, lat, lon=121.0, unit="KG"):
        return dt.date(2020 + k // 12, k % 12 + 1, 15), REGION, market, "Rice", unit, "Retail", float(php), lat, lon

    rows = []
    for k in range(13):
        rows += [row("dear", k, 33 if k else 27, 15.0), row("b", k, 20, 15.1), row("c", k, 40, 15.2)]
    rows += [row("short", k, 30, 15.3) for k in range(20, 31)]  # no month shared with another market
    rows += [row("nowhere", k, 900, None) for k in range(13)] + [row("wrong", k, 900, 95.0) for k in range(13)]
    rows += [row("dear", 0, 27, 15.0, unit="SACK"), row("dear", 1, 33, 15.0, 200.0)]
    got = {r.market_name: (r.months, r.premium_pct, r.months_dearer) for r in neighbour_premium(spark.createDataFrame(rows, PRICES)).collect()}
    assert got == {"dear": pytest.approx((13, (12 * 10 - 10) / 13, 12)), "b": pytest.approx((13, sum(100 * (20 / ((p + 40) / 2) - 1) for p in [27] + [33] * 12) / 13, 0)),
                   "c": pytest.approx((13, sum(100 * (40 / ((p + 20) / 2) - 1) for p in [27] + [33] * 12) / 13, 13))}
