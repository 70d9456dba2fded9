"""Market reports against rows worked out by hand, over prices made up for these tests."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from pricelens.plans.markets import (change_drivers, fixed_basket_index, monthly_retail_prices, official_and_market_inflation,
                                     reporting_gaps, retail_series, yearly_growth_alerts)

PRICES = ("price_date date, region_name string, market_name string, commodity_category string, commodity_name string, unit string, "
          "price_type string, price_php double")


REGION = "Region III - Central Luzon"


def price(year, month, php, commodity="Rice", unit="KG", region=REGION, market="A", category="Cereals", kind="Retail"):
    return dt.date(year, month, 15), region, market, category, commodity, unit, kind, float(php)


def test_reporting_gaps(spark):
    rows = [price(2020, 3, 1), price(2020, 7, 1), price(2020, 7, 2, unit="50 KG"),  # April to June are missing
            price(2020, 1, 1, market="B"), price(2020, 2, 1, market="B", region="MIMAROPA"), price(2020, 4, 1, market="B"),
            price(2019, 11, 1, market="C"), price(2019, 12, 1, market="C", kind="Wholesale"),  # stopped for good
            price(2020, 1, 1, market="D", region="MIMAROPA"), price(2020, 5, 1, market="D", region="Region IV-B (Mimaropa)"),
            price(2019, 1, 1, market=None), price(2019, 1, 1, region=None), price(2019, 1, 1, commodity=None)]
    rows += [(None, *rows[0][1:])]
    got = {(r.market_name, r.region_name, r.gap_start, r.gap_months, r.resumed) for r in reporting_gaps(spark.createDataFrame(rows * 2, PRICES)).collect()}
    island = next(r[1] for r in got if r[0] == "D")  # one region, whatever its label
    assert {r for r in got if r[0] == "A"} == {("A", REGION, dt.date(2020, 4, 1), 3, dt.date(2020, 7, 1))}
    assert {r for r in got if r[0] == "B"} == {("B", REGION, dt.date(2020, 5, 1), 3, None), ("B", island, dt.date(2020, 3, 1), 5, None)}
    assert {r[2:] for r in got if r[0] == "C"} == {(dt.date(2020, 1, 1), 7, None)}
    assert {r[2:] for r in got if r[0] == "D"} == {(dt.date(2020, 2, 1), 3, dt.date(2020, 5, 1))}


def test_growth_is_measured_against_earlier_months(spark):
    level = [100 + (7 * k) % 5 for k in range(12)] + [0] * 14
    for k in range(12, 26):
        level[k] = level[k - 12] * (1.01 + 0.01 * (k % 3))
    level[25] *= 1.5
    rows = [price(2020 + k // 12, k % 12 + 1, p) for k, p in enumerate(level)]
    rows += [price(2020, 1, 900, kind="Wholesale"), price(2020, 1, 900, unit=None)]
    growth = [level[k] / level[k - 12] - 1 for k in range(12, 26)]
    got = sorted(yearly_growth_alerts(spark.createDataFrame(rows, PRICES)).collect(), key=lambda r: r.month_date)
    assert [r.month_date for r in got] == [dt.date(2022, 1, 1), dt.date(2022, 2, 1)]
    for r, n in zip(got, (12, 13)):
        usual, std = statistics.mean(growth[:n]), statistics.stdev(growth[:n])
        assert (r.growth, r.usual_growth, r.growth_std, r.score) == pytest.approx((growth[n], usual, std, (growth[n] - usual) / std))
    assert [r.alert for r in got] == [False, True]
    cut = yearly_growth_alerts(spark.createDataFrame(rows[:25], PRICES)).collect()
    assert cut == got[:1]


def test_equal_growth_has_no_score(spark):
    rows = [price(2015 + k // 12, k % 12 + 1, 10 * 1.1 ** (k // 12)) for k in range(48)]
    got = yearly_growth_alerts(spark.createDataFrame(rows, PRICES)).collect()
    assert len(got) == 24 and all(r.score is None and r.growth_std == 0 and not r.alert for r in got)


def test_fixed_basket_index(spark):
    rows = [price(2018, 1, 40), price(2018, 2, 60), price(2019, 1, 3000, unit="50 KG"),  # rice: base 50, then 60 a kilogram
            price(2018, 1, 10, "Milk", "500 ML"), price(2019, 1, 30, "Milk", "L"), price(2019, 1, 50, "Milk", "L"),  # base 20, then 40
            price(2019, 1, 5, "New", "KG"), price(2018, 1, 5, "Eggs", "Piece"), price(2018, 1, 5, "Soap", "KG", category="Non-food"),
            price(2018, 1, 5, "Odd", "0 KG"), price(2018, 1, 5, "Rice", kind="Wholesale"), price(2018, 1, 5, "Nothing", category=None)]
    index = spark.createDataFrame([(REGION, 2018, 1, 90.0), (REGION, 2018, 2, 110.0), (REGION, 2019, 1, 120.0)],
                                  "region_name string, cpi_year int, cpi_month_num int, avg_food_cpi double")
    got = {r.month_date: tuple(r)[2:] for r in fixed_basket_index(spark.createDataFrame(rows, PRICES), index).collect()}
    assert got == {dt.date(2018, 1, 1): pytest.approx((90, 2, 90, 0)), dt.date(2018, 2, 1): pytest.approx((120, 1, 110, 10)),
                   dt.date(2019, 1, 1): pytest.approx((160, 2, 120, 40))}


def test_market_and_official_inflation(spark):
    cordillera = "Cordillera Administrative Region"
    rows = [price(2020, 1, 90, region=cordillera, category="Meat, Fish And Eggs"), price(2020, 1, 110, region=cordillera, category="Meat, Fish And Eggs"),
            price(2021, 1, 150, region=cordillera, category="Meat, Fish And Eggs"),  # 50 %
            price(2020, 1, 10, "Eggs", region=cordillera, category="Meat, Fish And Eggs"),
            price(2021, 1, 11, "Eggs", region=cordillera, category="Meat, Fish And Eggs"),  # 10 %
            price(2021, 1, 99, "New", region=cordillera, category="Meat, Fish And Eggs"), price(2021, 2, 150, region=cordillera, category="Meat, Fish And Eggs"),
            price(2020, 3, 10, category="Oil And Fats"), price(2021, 3, 9, category="Oil And Fats"),
            price(2020, 3, 10, "Soap", category="Non-food"), price(2021, 3, 10, "Soap", category="Non-food"),
            price(2020, 3, 10, "Milk", category="Milk And Dairy", kind="Wholesale"), price(2021, 3, 10, "Milk", category="Milk And Dairy")]
    index = [("CAR", "01.1.2", 2020, 1, 100.0), ("CAR", "01.1.2", 2021, 1, 105.0), (cordillera, "01.1.3", 2020, 1, 50.0), ("CAR", "01.1.3", 2021, 1, 60.0),
             ("CAR", "01.1.1", 2020, 1, 1.0), ("CAR", "01.1.1", 2021, 1, 9.0), (REGION, "01.1.5", 2020, 3, 0.0), (REGION, "01.1.5", 2021, 3, 5.0),
             (REGION, "01.1.5", 2021, None, 5.0)]
    index = spark.createDataFrame(index, "region_name string, commodity_code string, cpi_year int, cpi_month_num int, cpi_value double")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in official_and_market_inflation(spark.createDataFrame(rows, PRICES), index).collect()}
    assert got == {(cordillera, "Meat, Fish And Eggs", dt.date(2021, 1, 1)): pytest.approx((30, 2, 12.5, 17.5)),
                   (REGION, "Oil And Fats", dt.date(2021, 3, 1)): (pytest.approx(-10), 1, None, None)}


FACTS = "price_year int, market_name string, region_name string, commodity_name string, commodity_category string, unit string, price_type string, price_php double"


def test_change_drivers_add_up(spark):
    def fact(year, php, name, category, unit="KG"):
        return year, "A", REGION, name, category, unit, "Retail", float(php)

    rows = [fact(2018, 10, "Rice", "Cereals"), fact(2018, 30, "Corn", "Cereals"), fact(2018, 20, "Odd", None, None),
            fact(2018, 40, "Fish", "Meat"), fact(2023, 12, "Rice", "Cereals"), fact(2023, 12, "Rice", "Cereals"), fact(2023, 66, "Beef", "Meat"),
            fact(2023, 26, "Odd", None, None), fact(2020, 1000, "Rice", "Cereals")]
    got = {r.commodity_category: tuple(r)[1:] for r in change_drivers(spark.createDataFrame(rows, FACTS)).collect()}
    level = (25 + 29) / 2
    assert got == {"Cereals": pytest.approx((0.375 * 2, 0.25 * (11 - level), -0.25 * (30 - level))), None: pytest.approx((0.25 * 6, 0, 0)),
                   "Meat": pytest.approx((0, 0, 0.25 * (66 - level) - 0.25 * (40 - level)))}
    assert sum(map(sum, got.values())) == pytest.approx(29 - 25)
    assert change_drivers(spark.createDataFrame(rows[:4], FACTS)).isEmpty()


def test_every_price_weighs_the_same_whatever_its_region_label(spark):
    rows = [price(2020, 1, 10, region="MIMAROPA"), price(2020, 1, 20, region="MIMAROPA"), price(2020, 1, 60, region="Region IV-B (Mimaropa)")]
    got = monthly_retail_prices(spark.createDataFrame(rows, PRICES), ["region_name", "commodity_name"]).collect()
    assert [r.price for r in got] == [30]


def test_units_are_read_after_prices_are_added_up(spark, capsys):
    food_index = spark.createDataFrame([], "region_name string, cpi_year int, cpi_month_num int, avg_food_cpi double")
    fixed_basket_index(spark.createDataFrame([price(2018, 1, 10)], PRICES), food_index).explain("simple")
    lines = capsys.readouterr().out.splitlines()
    lowest_sum = max(k for k, line in enumerate(lines) if "HashAggregate" in line and "sum(price_php" in line)
    assert not any("regexp_extract" in line for line in lines[lowest_sum:])


def test_regions_are_named_once_per_label(spark, capsys):
    retail_series(spark.createDataFrame([price(2020, 1, 10)], PRICES), ["market_name", "region_name"]).explain("simple")
    # Only the step that reduces prices to labels names them, and the plan does not print what such a step computes.
    assert "upper(" not in capsys.readouterr().out
