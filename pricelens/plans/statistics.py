"""Does the exchange rate move food prices?  Correlation, lag and regression jobs.

All of them start from monthly series: the fact rows are first reduced to one
row per date (and series key), then tested.  Per-group jobs test every
category or commodity-region series in one grouped plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import explore, stats
from pricelens.plans.published import published
from pricelens.plans.reports import national_series

LAGS = range(7)
REGRESSION_LAGS = range(4)


def _national(spark: SparkSession, sf_dir: str) -> DataFrame:
    return national_series(published(spark, sf_dir).analysis_rows())


def fx_price_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Same-month Pearson correlation of the rate and the national mean price, with its p-value."""
    return stats.pearson_test(_national(spark, sf_dir), "fx_rate", "avg_price_php")


def fx_price_lag_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlation of the rate k series rows earlier with the national mean price, lags 0 to 6."""
    return stats.lag_correlation(_national(spark, sf_dir), "price_date", "fx_rate", "avg_price_php", LAGS)


def fx_price_lag_correlation_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lag correlation where the lag counts calendar months, lags 0 to 6."""
    return stats.lag_correlation(_national(spark, sf_dir), "price_date", "fx_rate", "avg_price_php", LAGS,
                                 calendar=True)


def _group_series(spark: SparkSession, sf_dir: str, by: list[str], min_points: int = 12) -> DataFrame:
    rows = published(spark, sf_dir).analysis_rows().filter(F.col("current_usd_php_rate").isNotNull())
    for k in by:
        rows = rows.filter(F.col(k).isNotNull())
    series = explore.period_series(rows, "price_date", "price_php", "current_usd_php_rate", by=by)
    return explore.require_min_periods(series, by, min_points, "points")


def category_fx_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Same-month correlation per commodity category with at least twelve points."""
    return stats.pearson_test(_group_series(spark, sf_dir, ["commodity_category"]), "fx_rate", "avg_price_php",
                              ["commodity_category"])


def series_fx_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Same-month correlation for every commodity and region series with at least twelve points."""
    by = ["commodity_name", "region_name"]
    return stats.pearson_test(_group_series(spark, sf_dir, by), "fx_rate", "avg_price_php", by)


def _lag_pairs(spark: SparkSession, sf_dir: str, lags) -> DataFrame:
    return stats.lag_pairs(_national(spark, sf_dir), "price_date", "fx_rate", "avg_price_php", lags)


def lagged_fx_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least-squares line of national mean price on the rate k rows earlier, lags 0 to 3."""
    pairs = _lag_pairs(spark, sf_dir, REGRESSION_LAGS)
    fitted = stats.lagged_regression(pairs, "x_lag", "y", ["lag"])
    lags = spark.createDataFrame([(k,) for k in REGRESSION_LAGS], "lag int")
    out = lags.join(fitted, "lag", "left")
    return out.select(F.col("lag").cast("int"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      "slope", "intercept", "r2")


def regression_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fitted national mean price from the one-month-lagged rate, with in-sample R squared and MAE."""
    pairs = _lag_pairs(spark, sf_dir, [1])
    coefs = stats.lagged_regression(pairs, "x_lag", "y", ["lag"])
    fit = stats.regression_fit(pairs, coefs, "x_lag", "y", ["lag"])
    return fit.select("price_date", F.col("x_lag").alias("lagged_fx_rate"), F.col("y").alias("avg_price_php"),
                      "fitted", "r2", "mae")
