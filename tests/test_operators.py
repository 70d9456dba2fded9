"""Generic operators on small rows built here, including NULLs, repeats and ties."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from pricelens import presets
from pricelens.functions import (
    calendar_labels,
    convert_currency,
    extract_code,
    month_number,
    parse_number,
    price_to_index_ratio,
    surrogate_key,
)
from pricelens.operators import clean, crosstab, explore, star
from pricelens.plans import layers


def test_scalar_edge_cases(spark):
    rows = [("01.1 - FOOD", "Jan", "100", 100.0, 1.9, 50.0, 50.0, 120.0),
            ("NON-FOOD", "JAN", "NaN", 100.0, 1.9, 0.0, 50.0, 0.0),
            ("ALL ITEMS", "January", " 12.5 ", 100.0, 1.9, None, 50.0, None)]
    df = spark.createDataFrame(rows, "c string, m string, v string, price double, usd double, rate double, "
                                     "p double, idx double")
    out = df.select(extract_code("c").alias("code"), month_number("m").alias("mn"), parse_number("v").alias("num"),
                    convert_currency("price", "rate", "usd").alias("conv"),
                    price_to_index_ratio("p", "idx").alias("ratio")).collect()
    assert [r["code"] for r in out] == ["01.1", "NON", None]
    assert [r["mn"] for r in out] == [1, None, None]
    assert [r["num"] for r in out] == [100.0, None, 12.5]
    assert [r["conv"] for r in out] == [2.0, 1.9, 1.9]
    assert [r["ratio"] for r in out] == [41.6667, None, None]


def test_keys_and_calendar(spark):
    df = spark.createDataFrame([(2020, 1, None)], "y int, m int, u string")
    row = df.select(surrogate_key("y", "m").alias("k"), surrogate_key("y", "u").alias("k2"),
                    *[v.alias(n) for n, v in calendar_labels("y", "m").items()]).first()
    assert row["k"] == "6f12f41af04c2b8e1e85c875571c6778"
    assert row["month_name"] == "January" and row["quarter"] == "Q1"
    import hashlib
    assert row["k2"] == hashlib.md5(f"2020-{presets.SURROGATE_NULL}".encode()).hexdigest()


@pytest.mark.parametrize("label, name, group", [
    (" region vi ", "Region VI - Western Visayas", "Visayas"), (" Atlantis ", "Atlantis", "Mindanao"),
    ("National Capital Region (NCR)", "National Capital Region", "Luzon"), ("REGION IV-A\t", "Region IV-A - CALABARZON", "Luzon"),
    (None, None, "Mindanao")])
def test_price_regions(spark, label, name, group):
    df = spark.createDataFrame([(label,)], "l string")
    region = layers.price_region("l")
    row = df.select(region.alias("r"), layers.island_group(region).alias("g")).first()
    assert (row["r"], row["g"]) == (name, group)


@pytest.mark.parametrize("label, corrected, as_written", [
    ("Region IX (Zamboanga Peninsula)", "Region IX - Zamboanga Peninsula", "Region I - Ilocos"),
    ("Region VII (Central Visayas)", "Region VII - Central Visayas", "Region V - Bicol"),
    ("Region XIII (Caraga)", "Region XIII - Caraga", "Region X - Northern Mindanao"),
    ("MIMAROPA Region", "Region IV-B - MIMAROPA", "Region IV-B - MIMAROPA"),
    ("NCR - National Capital Region", "National Capital Region", "National Capital Region"),
    ("PHILIPPINES", presets.NATIONAL, presets.NATIONAL), ("CAR", "CAR", "CAR")])
def test_index_region_rules(spark, label, corrected, as_written):
    df = spark.createDataFrame([(label,)], "l string")
    row = df.select(layers.index_region("l", "corrected").alias("c"), layers.index_region("l", "as_written").alias("w")).first()
    assert (row["c"], row["w"]) == (corrected, as_written)


def test_cleaning_operators(spark):
    df = spark.createDataFrame([("#date", "1"), (None, "2"), ("2020-01-15", "abc"), ("2020-01-15", "0"),
                                ("2020-02-15", "5")], "d string, v string")
    kept = clean.drop_junk_rows(df, "d", starts_with=["#"])
    assert kept.count() == 4
    typed = clean.safe_cast(kept, {"d": "date", "v": "double"})
    valid = clean.filter_valid(typed, not_null=["d"], positive=["v"])
    assert [r["v"] for r in valid.collect()] == [5.0]
    assert clean.slice_rows(typed, since={"v": 1}).count() == 2
    stamped = clean.add_lineage(df, source="landed", run_ts=dt.datetime(2024, 1, 1))
    assert stamped.select("source", "created_at").distinct().count() == 1


def test_dedupe_keeps_one_whole_row_per_key_with_nulls_equal(spark):
    rows = [("a", None, 1.0, "x"), ("a", None, 2.0, "y"), ("a", None, 1.0, "x"), ("b", "u", 3.0, "z")]
    df = spark.createDataFrame(rows, "k string, k2 string, v double, w string")
    out = {(r["k"], r["k2"]): r for r in clean.dedupe_rows(df, ["k", "k2"], ["v", "w"]).collect()}
    assert out[("a", None)]["rows_in_group"] == 3 and (out[("a", None)]["v"], out[("a", None)]["w"]) in {(1.0, "x"), (2.0, "y")}
    assert out[("b", "u")]["rows_in_group"] == 1


def test_crosstab_unpivot_fixture(spark):
    f = "cpi_x.xlsx"
    cells = [(f, "CPI", True, 2, 2, "n", "2020"), (f, "CPI", True, 2, 5, "n", "2021"),
             (f, "CPI", True, 3, 2, "s", "Jan"), (f, "CPI", True, 3, 3, "s", "Feb"), (f, "CPI", True, 3, 4, "s", "Ave"),
             (f, "CPI", True, 3, 5, "s", "Jan"),
             (f, "CPI", True, 4, 0, "s", "Region VI (Western Visayas)"), (f, "CPI", True, 4, 1, "s", "01.1 - FOOD"),
             (f, "CPI", True, 4, 2, "n", "100"), (f, "CPI", True, 4, 3, "n", "102"), (f, "CPI", True, 4, 4, "n", "101"),
             (f, "CPI", True, 4, 5, "n", "110"),
             (f, "CPI", True, 5, 1, "s", "01.1.1 - Cereals"), (f, "CPI", True, 5, 2, "n", "98"),
             (f, "CPI", True, 5, 3, "s", ".."), (f, "CPI", True, 5, 4, "n", "98"), (f, "CPI", True, 5, 5, "s", "n/a"),
             (f, "CPI", True, 6, 0, "s", "PHILIPPINES"),
             (f, "CPI", True, 7, 1, "s", "01.1 - FOOD"), (f, "CPI", True, 7, 2, "n", "101"), (f, "CPI", True, 7, 4, "n", "101"),
             (f, "CPI", True, 7, 5, "n", "108")]
    from pricelens.sources.tables import SHEET_CELLS_SCHEMA
    df = spark.createDataFrame(cells, SHEET_CELLS_SCHEMA)
    got = sorted((r["region"], r["commodity"], r["year"], r["month"], r["cpi_value"]) for r in crosstab.unpivot_crosstab(df).collect())
    assert got == sorted([("Region VI (Western Visayas)", "01.1 - FOOD", 2020, "Jan", 100.0),
                          ("Region VI (Western Visayas)", "01.1 - FOOD", 2020, "Feb", 102.0),
                          ("Region VI (Western Visayas)", "01.1 - FOOD", 2021, "Jan", 110.0),
                          ("Region VI (Western Visayas)", "01.1.1 - Cereals", 2020, "Jan", 98.0),
                          ("PHILIPPINES", "01.1 - FOOD", 2020, "Jan", 101.0),
                          ("PHILIPPINES", "01.1 - FOOD", 2021, "Jan", 108.0)])


def test_crosstab_cells_stay_spread_over_tasks(spark, capsys):
    cells = spark.createDataFrame([("cpi_a.xlsx", 4, 2, "1.5")], "source_file string, row_idx int, col_idx int, cell_text string")
    crosstab.unpivot_crosstab(cells).explain("simple")
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_food_index_matches_substring_and_code(spark):
    rows = [("R", "01.1 - FOOD", "01.1", 2020, 1, 100.0), ("R", "NON-FOOD", "NON", 2020, 1, 120.0)]
    df = spark.createDataFrame(rows, "region_name string, commodity_description string, commodity_code string, "
                                     "cpi_year int, cpi_month_num int, cpi_value double")
    keys = ["region_name", "cpi_year", "cpi_month_num"]
    assert star.index_by_period(df, keys, "cpi_value", "commodity_description").first()["avg_value"] == 110.0
    by_code = star.index_by_period(df, keys, "cpi_value", "commodity_description", code_col="commodity_code", code="01.1")
    assert by_code.first()["avg_value"] == 100.0


def test_means_extremes_and_ranks(spark):
    df = spark.createDataFrame([("A", 10.0), ("A", 10.0), ("A", 10.0), ("B", 30.0), (None, 99.0), ("C", 30.0)],
                               "k string, v double")
    means = explore.group_mean(df, ["k"], "v", "m")
    flagged = {r["k"]: r for r in explore.compare_to_group_average(means, "m").collect()}
    assert math.isclose(flagged["A"]["national_avg"], 70.0 / 3) and flagged["B"]["above"] and not flagged["A"]["above"]
    ext = explore.group_extremes(means, "k", "m").first()
    assert (ext["highest_region"], ext["lowest_region"], ext["spread"]) == ("B", "A", 20.0)
    tb = {(r["side"], r["rank"]): r["k"] for r in explore.top_bottom_groups(means, "k", "m", 2).collect()}
    assert tb[("top", 1)] == "B" and tb[("top", 2)] == "C" and tb[("bottom", 1)] == "A"
    vol = {r["k"]: r["volatility_rank"] for r in explore.volatility(df, "k", "v").collect()}
    assert sorted(vol.values()) == [1, 2, 3] and vol["A"] == 1


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    q = {r["prob"]: r["value"] for r in explore.exact_quantiles(df, ["x"], [0.25, 0.5, 0.75, 0.0, 1.0]).collect()}
    assert q == {0.25: 1.75, 0.5: 3.0, 0.75: 5.5, 0.0: 1.0, 1.0: 10.0}


def test_exact_quantiles_with_a_hot_value(spark):
    values = [5.0] * 500 + [float(i) for i in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    got = {r["prob"]: r["value"] for r in explore.exact_quantiles(df, ["x"], [0.1, 0.5, 0.9]).collect()}
    s = sorted(values)
    for p, v in got.items():
        pos = p * (len(s) - 1)
        lo, hi = s[math.floor(pos)], s[math.ceil(pos)]
        assert math.isclose(v, lo + (pos - math.floor(pos)) * (hi - lo))


def test_month_spine_marks_gaps(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 15),), (dt.date(2020, 3, 2),), (None,)], "d date")
    rows = [(r["month_date"], r["price_rows"], r["observed"]) for r in star.month_spine(df, "d").orderBy("month_date").collect()]
    assert rows == [(dt.date(2020, 1, 1), 1, True), (dt.date(2020, 2, 1), 0, False), (dt.date(2020, 3, 1), 1, True)]


def test_append_missing_periods_first_write_wins(spark):
    hist = spark.createDataFrame([(2020, 1, 50.0), (2020, 2, None)], "year int, month int, rate double")
    new = spark.createDataFrame([(2020, 2, 51.0), (2020, 3, 52.0)], "year int, month int, rate double")
    fresh = star.append_missing_periods(hist, new, ["year", "month"]).collect()
    assert [(r["year"], r["month"]) for r in fresh] == [(2020, 3)]
    again = star.append_missing_periods(star.union_batches([hist, spark.createDataFrame(fresh)]), new, ["year", "month"])
    assert again.count() == 0


def test_series_helpers(spark):
    a = spark.createDataFrame([(dt.date(2020, 1, 1), 1.0), (dt.date(2020, 2, 1), 2.0)], "d date, x double")
    b = spark.createDataFrame([(dt.date(2020, 2, 1), 20.0), (dt.date(2020, 3, 1), 30.0)], "d date, y double")
    assert star.align_series(a, b, ["d"]).count() == 1
    assert explore.preview_rows(a, "d", 1, tail=True).first()["x"] == 2.0
    assert [r["x"] for r in explore.sort_rows(a, ["x"], descending=["x"]).collect()] == [2.0, 1.0]
