"""Hand-checked cases for the pipeline's traps, on a tiny landed dataset made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from landed_fixture import clean_prices, price_line, tag_line, write_landed
from pricelens.plans import layers
from pricelens.plans.layers import PriceModel


@pytest.fixture(scope="module")
def dirty(spark, scratch):
    f = "food_prices_202001_000.csv"
    rows = [tag_line(f),
            price_line(f, 3, "2020-01-15", " region vi ", "Market A", "Rice", "KG", "40"),
            price_line(f, 4, "2020-01-15", "Region VI", "Market A", "Rice ", "KG", "41"),
            price_line(f, 5, "not-a-date", "Region VI", "Market A", "Rice", "KG", "42"),
            price_line(f, 6, "2020-01-15", "Region VI", "Market A", "Rice", "KG", "0"),
            price_line(f, 7, "2020-01-15", "Region VI", "Market A", "Rice", "KG", "-1"),
            price_line(f, 8, "2020-01-15", "Region VI", "Market A", "Rice", "KG", "abc"),
            price_line(f, 9, "2020-01-15", "Region VI", "Market A", "Rice", "KG", "NaN"),
            price_line(f, 10, "2020-01-15", "Region VI", "Market A", "Rice", "KG", None),
            price_line(f, 11, "2020-01-15", "Region VI", "Market A", "Sugar", None, "55"),
            price_line(f, 12, None, "Region VI", "Market A", "Rice", "KG", "43"),
            price_line(f, 13, "2020-01-15", "National Capital Region (NCR)", "Market B", "Rice", "kg", "44")]
    history = [(dt.date(2020, 1, 1), 2020, 1, "Jan", 50.0, 21, "bsp_historical_file"),
               (dt.date(2020, 3, 1), 2020, 3, "Mar", 0.0, 20, "bsp_historical_file")]
    quotes = [(1, dt.datetime(2020, 1, 5, 9, 0), '{"usd": {"php": 99.0}}'),   # month already in history
              (2, dt.datetime(2020, 2, 5, 9, 0), '{"usd": {"php": 51.23455}}'),
              (2, dt.datetime(2020, 2, 5, 9, 0), '{"usd": {"php": 51.23455}}'),  # the same fetch landed twice
              (3, dt.datetime(2020, 2, 1, 9, 0), '{"usd": {"php": "n/a"}}'),
              (4, dt.datetime(2020, 4, 1, 9, 0), '{"usd": {"php": 52'),
              (5, dt.datetime(2020, 4, 2, 9, 0), None),
              (6, dt.datetime(2020, 4, 3, 9, 0), '{"usd": {"eur": 0.9}}')]
    return PriceModel.from_source(spark, write_landed(spark, os.path.join(scratch, "dirty_landed"), rows,
                                                      history=history, quotes=quotes))


def test_bad_prices_dropped_and_bad_dates_kept(dirty):
    silver = dirty.silver_prices.collect()
    assert sorted(r["price_php"] for r in silver) == [40.0, 41.0, 42.0, 44.0, 55.0]
    undated = [r for r in silver if r["price_php"] == 42.0][0]
    assert undated["price_date"] is None and undated["price_year"] is None


def test_labels_and_units_are_standardized(dirty):
    rows = {r["price_php"]: r for r in dirty.silver_prices.collect()}
    assert rows[40.0]["region_name"] == "Region VI - Western Visayas" and rows[40.0]["island_group"] == "Visayas"
    assert rows[44.0]["region_name"] == "National Capital Region" and rows[44.0]["island_group"] == "Luzon"
    assert rows[44.0]["unit"] == "KG"
    # a trailing space is trimmed from the commodity name
    assert rows[41.0]["commodity_name"] == "Rice"


def test_null_unit_gets_a_key_but_never_joins(dirty):
    dims = dirty.dim_commodity.filter(F.col("unit").isNull()).collect()
    assert len(dims) == 1 and dims[0]["commodity_key"]
    fact = dirty.fact.filter(F.col("commodity_name") == "Sugar").collect()
    assert len(fact) == 1 and fact[0]["commodity_key"] is None


def test_quotes_fill_only_missing_months(dirty):
    months = {(r["year"], r["month"]): r for r in dirty.rate_history.collect()}
    assert months[(2020, 1)]["usd_php_rate"] == 50.0 and months[(2020, 1)]["source"] == "bsp_historical_file"
    feb = months[(2020, 2)]
    assert (feb["usd_php_rate"], feb["num_trading_days"], feb["source"], feb["month_name"]) == \
        (51.2346, 1, "bsp_live_api", "Feb")
    assert (2020, 4) not in months and len(months) == 3


def test_zero_rate_kept_in_silver_and_falls_back_in_fact(dirty):
    rates = {r["rate_month"]: r["usd_php_rate"] for r in dirty.silver_rates.collect()}
    assert rates[3] == 0.0
    f = dirty.fact.filter(F.col("price_php") == 40.0).first()
    assert f["current_usd_php_rate"] == 50.0 and f["price_usd_current_rate"] == pytest.approx(0.8)


def test_rerun_of_history_with_same_quotes_adds_nothing(spark, dirty):
    again = layers.new_quote_months(dirty.rate_history, dirty.landed.fx_quotes)
    assert again.count() == 0


def test_clean_fixture_fact_rows_equal_silver_rows(spark, scratch):
    model = PriceModel.from_source(spark, write_landed(spark, os.path.join(scratch, "clean_semantics"), clean_prices()))
    assert model.fact.count() == model.silver_prices.count() == 4
