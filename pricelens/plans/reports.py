"""Exploratory reports over the analysis rows of the price fact.

Each job takes a session and the folder of landed inputs and returns the
report as a DataFrame.  The fact is planned from the landed inputs, so
Catalyst prunes every report down to the columns it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import presets
from pricelens.operators import explore
from pricelens.plans.layers import FACT_COLUMNS
from pricelens.plans.published import published

PRICE = "price_php"
DESCRIBED = ["price_php", "price_usd", "current_usd_php_rate", "regional_food_cpi", "price_to_cpi_ratio"]


def _analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return published(spark, sf_dir).analysis_rows()


# ---------------------------------------------------------------- profiles

def dataset_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count, date range, distinct regions, commodities and markets, and the price range."""
    return explore.dataset_profile(_analysis(spark, sf_dir), "price_date",
                                   {"regions": "region_name", "commodities": "commodity_name",
                                    "markets": "market_name"}, PRICE)


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL count and share for every fact column."""
    return explore.null_profile(_analysis(spark, sf_dir), [c for c in FACT_COLUMNS if c != "created_at"])


def describe_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the price, rate and index columns."""
    return explore.describe_numeric(_analysis(spark, sf_dir), DESCRIBED)


# ---------------------------------------------------------------- regions and categories

def _region_means(rows: DataFrame) -> DataFrame:
    return explore.group_mean(rows, ["region_name"], PRICE, "mean_price_php")


def region_mean_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean market price per region, all units and commodities mixed, rows weighing equally."""
    return _region_means(_analysis(spark, sf_dir))


def regions_above_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regions whose mean price is above the unweighted mean of the regional means."""
    means = _region_means(_analysis(spark, sf_dir)).select("region_name", "mean_price_php")
    return explore.compare_to_group_average(means, "mean_price_php")


def category_monthly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean price per exact observation date and commodity category."""
    return explore.group_mean(_analysis(spark, sf_dir), ["price_date", "commodity_category"], PRICE,
                              "mean_price_php")


def category_island_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean price by commodity category (rows) and island group (columns)."""
    return explore.pivot_mean(_analysis(spark, sf_dir), "commodity_category", "island_group", PRICE,
                              presets.ISLAND_GROUP_NAMES)


def region_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The dearest and cheapest regions by mean price and the spread between them."""
    return explore.group_extremes(_region_means(_analysis(spark, sf_dir)), "region_name", "mean_price_php")


def commodity_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Commodities ranked by the sample deviation of their prices."""
    return explore.volatility(_analysis(spark, sf_dir), "commodity_name", PRICE)


def price_change_between_years(spark: SparkSession, sf_dir: str, start: int = presets.START_YEAR,
                               end: int = presets.END_YEAR) -> DataFrame:
    """Percentage change of the mean price over all fact rows between two years."""
    fact = published(spark, sf_dir).fact
    out = explore.period_change(fact, PRICE, F.col("price_year"), start, end)
    return out.select(F.lit(start).alias("start_year"), F.lit(end).alias("end_year"), "start_mean", "end_mean",
                      "pct_change")


def category_price_change(spark: SparkSession, sf_dir: str, start: int = presets.START_YEAR,
                          end: int = presets.END_YEAR) -> DataFrame:
    """Per category, percentage change between two years of the mean of daily mean prices."""
    trend = category_monthly_trend(spark, sf_dir)
    return explore.period_change(trend, "mean_price_php", F.year("price_date"), start, end,
                                 by=["commodity_category"])


def island_premium(spark: SparkSession, sf_dir: str, group_a: str = "Luzon", group_b: str = "Mindanao") -> DataFrame:
    """Percentage by which mean prices in one island group exceed those in another."""
    return explore.group_premium(_analysis(spark, sf_dir), "island_group", group_a, group_b, PRICE)


# ---------------------------------------------------------------- inflation gap

GAP_COLUMNS = ["price_date", "price_year", "region_name", "island_group", "market_name", "commodity_name", "unit",
               "price_php", "regional_food_cpi"]


def gap_rows(rows: DataFrame) -> DataFrame:
    """Rows with an index, with ``inflation_gap = price_php - regional_food_cpi``."""
    return rows.filter(F.col("regional_food_cpi").isNotNull()).select(
        *GAP_COLUMNS, (F.col("price_php") - F.col("regional_food_cpi")).alias("inflation_gap"))


def inflation_gap_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every analysis row that has a regional food index, with its inflation gap."""
    return gap_rows(_analysis(spark, sf_dir))


def _gap_means(rows: DataFrame) -> DataFrame:
    return explore.group_mean(rows, ["region_name"], "inflation_gap", "mean_gap")


def inflation_gap_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean inflation gap per region: where prices run furthest above the official index."""
    return _gap_means(inflation_gap_rows(spark, sf_dir))


def gap_top_bottom_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three regions with the largest and the three with the smallest mean gap."""
    return explore.top_bottom_groups(inflation_gap_by_region(spark, sf_dir), "region_name", "mean_gap", 3)


def gap_top_region_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean gap per date for the five regions of largest absolute mean gap."""
    rows = inflation_gap_rows(spark, sf_dir)
    return explore.trend_of_top_groups(rows, _gap_means(rows), "region_name", "price_date", "inflation_gap", 5) \
        .select("price_date", "region_name", "mean_gap", "n_rows")


def gap_region_year_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean inflation gap by region (rows) and year (columns, 2018 to 2025)."""
    years = list(range(presets.ANALYSIS_SINCE_YEAR, 2026))
    return explore.pivot_mean(inflation_gap_rows(spark, sf_dir), "region_name", "price_year", "inflation_gap", years)


# ---------------------------------------------------------------- series

def national_series(rows: DataFrame) -> DataFrame:
    with_rate = rows.filter(F.col("current_usd_php_rate").isNotNull())
    return explore.period_series(with_rate, "price_date", PRICE, "current_usd_php_rate")


def national_monthly_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National series: mean price and the rate per observation date, over rows that have a rate."""
    return national_series(_analysis(spark, sf_dir))


def fx_depreciation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First and last monthly rate of the national series, their percentage change and the rate range."""
    return explore.endpoint_change(national_monthly_series(spark, sf_dir), "price_date", "fx_rate")


def rice_series(rows: DataFrame, commodity: str = presets.RICE, by: list[str] | None = None) -> DataFrame:
    """Series of one commodity: mean price ``y`` and smallest rate ``bsp_rate`` per date ``ds``."""
    picked = rows.filter(F.col("commodity_name") == commodity)
    out = explore.period_series(picked, "price_date", PRICE, "current_usd_php_rate", by=by or [],
                                names=("y", "bsp_rate", "n_rows"))
    return out.select(*(by or []), F.col("price_date").alias("ds"), "y", "bsp_rate")


def rice_monthly_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly series of the rice commodity, the input of the forecasts."""
    return rice_series(_analysis(spark, sf_dir))


def recent_rice_months(spark: SparkSession, sf_dir: str, n: int = 6) -> DataFrame:
    """The last six dates of the rice series with their rate."""
    return rice_monthly_series(spark, sf_dir).orderBy(F.col("ds").desc()).limit(n)


def eligible_commodity_series(spark: SparkSession, sf_dir: str, min_months: int = 12) -> DataFrame:
    """Mean price per commodity and date, for commodities with at least twelve dates."""
    rows = _analysis(spark, sf_dir).filter(F.col("commodity_name").isNotNull())
    series = explore.period_series(rows, "price_date", PRICE, None, by=["commodity_name"])
    kept = explore.require_min_periods(series, ["commodity_name"], min_months)
    return kept.select("commodity_name", "price_date", "avg_price_php", F.col("months").cast("bigint"))


# ---------------------------------------------------------------- findings

def key_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headline findings as (metric, label, value) rows."""
    model = published(spark, sf_dir)
    rows = model.analysis_rows()
    change = explore.period_change(model.fact, PRICE, F.col("price_year"), presets.START_YEAR, presets.END_YEAR)
    fx = explore.period_change(rows, "current_usd_php_rate", F.col("price_year"), presets.START_YEAR,
                               presets.END_YEAR)
    extremes = explore.group_extremes(_region_means(rows), "region_name", "mean_price_php")
    gaps = _gap_means(gap_rows(rows))
    gap_top = gaps.filter(F.col("mean_gap").isNotNull()) \
        .agg(F.min(F.struct((-F.col("mean_gap")).alias("neg"), F.col("region_name").alias("k"))).alias("g"))
    vol = explore.volatility(rows, "commodity_name", PRICE).filter(F.col("volatility_rank") == 1)
    parts = [
        change.select(F.lit("price_change_pct").alias("metric"), F.lit(None).cast("string").alias("label"),
                      F.col("pct_change").alias("value")),
        fx.select(F.lit("fx_change_pct").alias("metric"), F.lit(None).cast("string").alias("label"),
                  F.col("pct_change").alias("value")),
        extremes.select(F.lit("dearest_region").alias("metric"), F.col("highest_region").alias("label"),
                        F.col("highest_mean").alias("value")),
        extremes.select(F.lit("cheapest_region").alias("metric"), F.col("lowest_region").alias("label"),
                        F.col("lowest_mean").alias("value")),
        gap_top.select(F.lit("largest_gap_region").alias("metric"), F.col("g.k").alias("label"),
                       (-F.col("g.neg")).alias("value")),
        vol.select(F.lit("most_volatile_commodity").alias("metric"), F.col("commodity_name").alias("label"),
                   F.col("price_std").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
