"""Rice price forecasts, with and without the exchange rate, nationally and per island group.

The series are built from the published fact (one row per date), then each
is fitted by the grouped forecast operator.  ``series_forecasts`` fits every
commodity and region series with enough history in one grouped plan.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import explore
from pricelens.operators.forecast import ForecastSpec, backtest, forecast, forecast_summary as summarize
from pricelens.plans.published import published
from pricelens.plans.reports import rice_series

NATIONAL = ForecastSpec(interval_width=0.95)
REGIONAL = ForecastSpec(interval_width=0.90)
MIN_POINTS = 12
MEANINGFUL = 2.0

OUTPUT = ["ds", "y", "is_future", "yhat", "yhat_lower", "yhat_upper", "trend", "yearly", "regressor_effect"]


def _rice(spark: SparkSession, sf_dir: str, by: list[str] | None = None) -> DataFrame:
    return rice_series(published(spark, sf_dir).analysis_rows(), by=by)


def forecast_calendar(spark: SparkSession, sf_dir: str, horizon: int = 12) -> DataFrame:
    """The rice series' dates plus the next twelve month starts, with the rate regressor for each."""
    series = _rice(spark, sf_dir)
    history = series.select("ds", F.lit(False).alias("is_future"), "bsp_rate")
    last = series.agg(F.max("ds").alias("last_ds"),
                      F.max_by("bsp_rate", F.when(F.col("bsp_rate").isNotNull(), F.col("ds"))).alias("last_rate"))
    steps = F.sequence(F.lit(1), F.lit(horizon))
    future = last.filter(F.col("last_ds").isNotNull()).select(
        F.explode(F.transform(steps, lambda k: F.add_months(F.trunc("last_ds", "MM"), k))).alias("ds"),
        F.lit(True).alias("is_future"), F.col("last_rate").alias("bsp_rate"))
    return history.unionByName(future)


def rice_price_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Twelve-month forecast of the national rice price from its own history, 95% bounds."""
    return forecast(_rice(spark, sf_dir), spec=NATIONAL).select(*OUTPUT)


def rice_forecast_with_fx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rice forecast with the monthly rate as a regressor, trained on dates that have a rate."""
    return forecast(_rice(spark, sf_dir), regressors=["bsp_rate"], spec=NATIONAL).select(*OUTPUT)


def _island_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    series = _rice(spark, sf_dir, by=["island_group"]).filter(F.col("island_group").isNotNull())
    return explore.require_min_periods(series, ["island_group"], MIN_POINTS, "points")


def island_rice_forecasts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One rice forecast per island group with twelve or more points, 90% bounds, with last actual and mean."""
    fc = forecast(_island_series(spark, sf_dir), by=["island_group"], spec=REGIONAL)
    per = summarize(fc, ["island_group"]).select("island_group", "last_actual", "future_mean")
    return fc.join(per, "island_group").select("island_group", *OUTPUT, "last_actual", "future_mean")


def forecast_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast bounds: 95% for the national rice forecast, 90% for each island group."""
    national = forecast(_rice(spark, sf_dir), spec=NATIONAL) \
        .select(F.lit("national").alias("forecast"), F.lit(None).cast("string").alias("island_group"), "*",
                F.lit(NATIONAL.interval_width).alias("interval_width"))
    islands = forecast(_island_series(spark, sf_dir), by=["island_group"], spec=REGIONAL) \
        .select(F.lit("island_group").alias("forecast"), "*", F.lit(REGIONAL.interval_width).alias("interval_width"))
    cols = ["forecast", "island_group", "ds", "is_future", "yhat", "yhat_lower", "yhat_upper", "interval_width"]
    return national.select(*cols).unionByName(islands.select(*cols))


def forecast_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trend and yearly seasonal component per date of the fitted national rice forecast."""
    return forecast(_rice(spark, sf_dir), spec=NATIONAL).select("ds", "is_future", "trend", "yearly", "yhat")


def forecast_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per forecast: last actual price, mean forecast over future months, and the change between them."""
    series = _rice(spark, sf_dir)
    plain = summarize(forecast(series, spec=NATIONAL)).select(F.lit("rice_national").alias("forecast"), "*")
    with_fx = summarize(forecast(series, regressors=["bsp_rate"], spec=NATIONAL)) \
        .select(F.lit("rice_national_with_fx").alias("forecast"), "*")
    islands = summarize(forecast(_island_series(spark, sf_dir), by=["island_group"], spec=REGIONAL),
                        ["island_group"]).select(F.concat(F.lit("rice_"), F.lower("island_group")).alias("forecast"),
                                                 "last_actual_date", "last_actual", "future_mean", "future_months",
                                                 "pct_change")
    return plain.unionByName(with_fx).unionByName(islands)


def compare_forecasts(spark: SparkSession, sf_dir: str, threshold: float = MEANINGFUL) -> DataFrame:
    """Difference of the twelve-month means with and without the rate, meaningful when above 2."""
    series = _rice(spark, sf_dir)
    a = summarize(forecast(series, spec=NATIONAL)).select(F.col("future_mean").alias("mean_without_fx"))
    b = summarize(forecast(series, regressors=["bsp_rate"], spec=NATIONAL)) \
        .select(F.col("future_mean").alias("mean_with_fx"))
    both = a.select("mean_without_fx", F.lit(None).cast("double").alias("mean_with_fx")) \
        .unionByName(b.select(F.lit(None).cast("double").alias("mean_without_fx"), "mean_with_fx")) \
        .agg(F.max("mean_without_fx").alias("mean_without_fx"), F.max("mean_with_fx").alias("mean_with_fx"))
    diff = F.abs(F.col("mean_with_fx") - F.col("mean_without_fx"))
    return both.select("mean_without_fx", "mean_with_fx", diff.alias("abs_difference"),
                       (diff > threshold).alias("meaningful"))


def series_forecasts(spark: SparkSession, sf_dir: str, min_points: int = MIN_POINTS) -> DataFrame:
    """Twelve-month forecasts of every commodity and region series with enough points, fitted in parallel."""
    rows = published(spark, sf_dir).analysis_rows().filter(F.col("commodity_name").isNotNull()
                                                           & F.col("region_name").isNotNull())
    by = ["commodity_name", "region_name"]
    series = explore.period_series(rows, "price_date", "price_php", None, by=by, names=("y", "", "n_rows")) \
        .withColumnRenamed("price_date", "ds")
    kept = explore.require_min_periods(series, by, min_points, "points")
    return forecast(kept, by=by, spec=replace(REGIONAL, interval_width=0.90))


def forecast_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both rice forecasts refitted at every year's end and compared with the twelve months that followed."""
    return backtest(_rice(spark, sf_dir), {"base": [], "with_fx": ["bsp_rate"]}, replace(NATIONAL, samples=1), MIN_POINTS)
