"""Estimate the prices of months that a market skipped.

The prices of one good move together across markets, so a market's own neighbouring reports are carried along the
monthly movement of all markets that report the good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricelens.functions.dates import first_of_month
from pricelens.plans.markets import retail_series
from pricelens.plans.published import published

GOOD = ["commodity_name", "unit"]
SERIES = ["market_name", "region_name", *GOOD]


def price_movement(monthly: DataFrame) -> DataFrame:
    """``moved``: the logarithm of each good's price level, for every month from its first to its last report.

    Each month adds the mean change of the markets that report it and the month before, so markets that
    come and go don't move the level.  The less markets agree on their changes, and the fewer there are, the
    less of a mean change counts: it may be chance.  Where no market reports two months in a row, the level
    stays.  ``markets`` counts the reports of the month.
    """
    before = W.partitionBy(*SERIES).orderBy("month").rangeBetween(-1, -1)
    steps = (monthly.withColumn("step", F.log("price") - F.first(F.log("price")).over(before))
             .groupBy(*GOOD, "month").agg(F.avg("step").alias("step"), F.var_pop("step").alias("spread"), F.count("step").alias("n"), F.count("*").alias("markets")))
    good = W.partitionBy(*GOOD)
    chance = F.coalesce(F.try_divide(F.sum(F.expr("spread * n")).over(good), F.sum(F.expr("if(n > 0, n - 1, 0)")).over(good)), F.lit(0.0))
    shared = F.greatest(F.avg(F.expr("step * step")).over(good) - F.col("chance") * F.avg(F.expr("if(n > 0, 1 / n, null)")).over(good), F.lit(0.0))
    steps = (steps.withColumn("chance", chance).withColumn("shared", shared)
             .withColumn("step", F.coalesce(F.expr("step * try_divide(shared, shared + chance / if(n > 0, n, 1))"), F.lit(0.0))))
    by_month = W.partitionBy(*GOOD).orderBy("month")
    levels = steps.select(*GOOD, "month", "markets", F.sum("step").over(by_month).alias("moved"), F.lead("month").over(by_month).alias("next"))
    return levels.select(*GOOD, F.explode(F.sequence("month", F.coalesce(F.col("next") - 1, "month"))).alias("at"), "month", "markets", "moved").select(
        *GOOD, F.col("at").alias("month"), "moved", F.when(F.col("at") == F.col("month"), F.col("markets")).otherwise(0).alias("markets"))


def missing_prices(prices: DataFrame) -> DataFrame:
    """One row for each month without a report between a series' first and last, with an estimate of its mean price.

    A series is one good and unit at one market.  The estimate starts from the reports before and after the
    gap, each moved to the missing month as the good's prices moved elsewhere, and weighs the nearer one
    more.  Without other markets that is a constant rate of growth across the gap.
    """
    monthly = retail_series(prices, SERIES).groupBy(*SERIES, "month").agg(F.avg("price_php").alias("price"))
    movement = price_movement(monthly)
    by_month = W.partitionBy(*SERIES).orderBy("month")
    # What sets a market apart from the movement changes slowly, so it is drawn as a straight line across a gap.
    gaps = (monthly.join(movement.drop("markets"), [*GOOD, "month"]).withColumn("own", F.log("price") - F.col("moved"))
            .select(*SERIES, F.col("month").alias("last"), "own", F.lead("month").over(by_month).alias("next"), F.lead("own").over(by_month).alias("next_own"))
            .filter("next > last + 1").withColumn("month", F.explode(F.expr("sequence(last + 1, next - 1)"))))
    own = F.expr("own + (next_own - own) * (month - last) / (next - last)")
    return gaps.join(movement, [*GOOD, "month"]).select(
        *SERIES, first_of_month("month").alias("month_date"), F.col("markets").cast("bigint").alias("other_markets"),
        F.exp(own + F.col("moved")).alias("estimated_price"))


def estimate_missing_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated retail prices for the months that markets skipped, so that series can be compared without holes."""
    return missing_prices(published(spark, sf_dir).silver_prices)
