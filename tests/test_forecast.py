"""Forecasts recover planted trend, seasonality and regressor effects, and are deterministic."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_for
from pricelens.operators.forecast import ForecastSpec, backtest, fit_predict, forecast, forecast_summary
from pricelens.plans import forecasts
from pricelens.plans.reference_sql import reference_sql


def _synthetic(n=72, noise=0.5, seed=1, slope=0.5, amp=0.1, x_effect=0.0):
    rng = np.random.default_rng(seed)
    ds = pd.date_range("2018-01-01", periods=n, freq="MS") + pd.Timedelta(days=14)
    t = np.arange(n)
    x = np.linspace(45, 58, n) + rng.normal(0, 0.3, n)
    y = (50 + slope * t) * (1 + amp * np.sin(2 * np.pi * t / 12) + x_effect * (x - x.mean())) + rng.normal(0, noise, n)
    return ds, t, x, y


def test_recovers_trend_and_seasonality():
    ds, t, _, y = _synthetic()
    fut = pd.Series(pd.date_range("2024-01-01", periods=12, freq="MS") + pd.Timedelta(days=14))
    out = fit_predict(pd.Series(ds), pd.Series(y), None, fut, None, ForecastSpec(), 7)
    truth = (50 + 0.5 * np.arange(72, 84)) * (1 + 0.1 * np.sin(2 * np.pi * np.arange(72, 84) / 12))
    got = out[out.is_future].yhat.to_numpy()
    assert np.mean(np.abs(got - truth) / truth) < 0.03
    hist = out[~out.is_future]
    coverage = np.mean((hist.yhat_lower <= y) & (y <= hist.yhat_upper))
    assert 0.85 <= coverage <= 1.0


def test_regressor_effect_is_learned():
    ds, _, x, y = _synthetic(slope=0.0, amp=0.0, x_effect=0.02, noise=0.1)
    fut = pd.Series(pd.date_range("2024-02-01", periods=12, freq="MS"))
    with_x = fit_predict(pd.Series(ds), pd.Series(y), x[:, None], fut, np.repeat(x[-1:, None], 12, axis=0),
                         ForecastSpec(), 3)
    without = fit_predict(pd.Series(ds), pd.Series(y), None, fut, None, ForecastSpec(), 3)
    err_x = np.mean(np.abs(with_x[~with_x.is_future].yhat - y))
    err = np.mean(np.abs(without[~without.is_future].yhat - y))
    assert err_x < err


def test_grouped_forecast_is_deterministic_and_has_horizon(spark):
    rows = []
    for g, base in (("a", 50.0), ("b", 80.0)):
        ds, t, _, y = _synthetic(n=30, seed=2)
        rows += [(g, d.date(), float(v + base)) for d, v in zip(ds, y)]
    rows.append(("c", dt.date(2020, 1, 15), 10.0))  # a single point gives no forecast
    df = spark.createDataFrame(rows, "g string, ds date, y double")
    one = forecast(df, by=["g"], spec=ForecastSpec(horizon=12, samples=200)).orderBy("g", "ds").collect()
    two = forecast(df, by=["g"], spec=ForecastSpec(horizon=12, samples=200)).orderBy("g", "ds").collect()
    assert one == two
    futures = {g: sum(1 for r in one if r["g"] == g and r["is_future"]) for g in ("a", "b", "c")}
    assert futures == {"a": 12, "b": 12, "c": 0}
    last_hist = max(r["ds"] for r in one if r["g"] == "a" and not r["is_future"])
    first_future = min(r["ds"] for r in one if r["g"] == "a" and r["is_future"])
    assert first_future == (pd.Timestamp(last_hist) + pd.offsets.MonthBegin(1)).date()
    summary = forecast_summary(forecast(df, by=["g"], spec=ForecastSpec(samples=50)), ["g"]).collect()
    assert {r["g"] for r in summary} == {"a", "b"} and all(r["future_months"] == 12 for r in summary)


@pytest.fixture(scope="module")
def duck(sf):
    return duck_for(sf)


def test_forecast_calendar_matches_reference(spark, sf, duck):
    assert_same_rows(forecasts.forecast_calendar(spark, sf), duck, reference_sql("forecast_calendar"))


def test_forecast_jobs_run(spark, sf):
    national = forecasts.rice_price_forecast(spark, sf)
    n_future = national.filter("is_future").count()
    assert n_future == 12
    cmp = forecasts.compare_forecasts(spark, sf).first()
    assert cmp["meaningful"] == (cmp["abs_difference"] > 2)
    bounds = forecasts.forecast_intervals(spark, sf).filter(F.col("yhat_lower") > F.col("yhat_upper")).count()
    assert bounds == 0
    islands = forecasts.island_rice_forecasts(spark, sf).select("island_group").distinct().count()
    assert islands >= 1


def _planted_prices(n: int = 96) -> list[tuple]:
    """A rising line times a yearly pattern without noise, and a rate known from the third year on."""
    pattern = [1.0, 1.04, 0.95, 0.9, 1.08, 1.12, 1.0, 0.93, 0.97, 1.05, 1.1, 0.86]
    return [(dt.date(2015 + k // 12, k % 12 + 1, 15), (40 + 0.4 * k) * pattern[k % 12], 45.0 + k % 7 if k >= 24 else None) for k in range(n)]


def test_backtest_predicts_held_out_months(spark):
    rows = _planted_prices()
    got = backtest(spark.createDataFrame(rows, "ds date, y double, rate double"), {"base": [], "with_rate": ["rate"]}, ForecastSpec(samples=1)).collect()
    assert {r.cutoff for r in got} == {dt.date(y, 12, 15) for y in range(2015, 2022)}
    assert len(got) == 2 * 7 * 12
    prices = {ds: y for ds, y, _ in rows}
    for r in got:
        assert r.actual == prices[r.ds] and r.last_actual == prices[r.cutoff]
        assert (r.forecast is None) == (r.model == "with_rate" and r.cutoff < dt.date(2017, 12, 15))
        if r.cutoff >= dt.date(2017, 12, 15):  # 36 months or more
            assert r.model == "with_rate" or r.abs_error < 0.05 * r.actual


def test_backtest_sees_no_later_row(spark):
    rows = _planted_prices(60)
    changed = [(ds, y * (3 if ds > dt.date(2017, 12, 15) else 1), x if x is None or ds <= dt.date(2017, 12, 15) else 99.0) for ds, y, x in rows]
    first, second = ({(r.model, r.cutoff, r.ds): r.forecast for r in backtest(
        spark.createDataFrame(x, "ds date, y double, rate double"), {"base": [], "with_rate": ["rate"]}, ForecastSpec(samples=1)).collect()
        if r.cutoff <= dt.date(2017, 12, 15)} for x in (rows, changed))
    assert first == second and len(first) == 2 * 3 * 12


def test_planted_components_are_found_again(spark):
    """Trend and season of a planted series, in the held-out year as well."""
    rows = [(ds, y) for ds, y, _ in _planted_prices()]
    got = forecast(spark.createDataFrame(rows, "ds date, y double"), spec=ForecastSpec(samples=50)).collect()
    for r in got:
        months = (r.ds.year - 2015) * 12 + r.ds.month - 1 + (r.ds.day - 15) / 30
        assert r.trend == pytest.approx(40 + 0.4 * months, rel=0.03)
        if not r.is_future:
            assert r.yhat == pytest.approx(r.y, rel=0.03) and 1 + r.yearly == pytest.approx(r.y / (40 + 0.4 * months), abs=0.03)


def test_series_of_one_point_is_kept(spark):
    got = forecast(spark.createDataFrame([("a", dt.date(2020, 1, 15), 10.0)], "g string, ds date, y double"), by=["g"]).collect()
    assert [(r.g, r.y, r.is_future, r.yhat) for r in got] == [("a", 10.0, False, None)]
