"""Compare each market with the markets around it.

Markets are placed on a sphere and dealt into cubic cells, so that the nearest ones are searched in the
surrounding cells instead of among all markets.  Only markets with too few others nearby go on to larger cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricelens.plans.markets import retail_series
from pricelens.plans.published import published
from pricelens.sources.storage import ensure_checkpoint_dir

EARTH_KM = 6371.0
CELLS_KM = (60.0, 600.0, 2 * EARTH_KM + 1)  # the last one spans the sphere
NEIGHBOURS = 5
MIN_MONTHS = 12
MARKET = ["market_name", "region_name"]


def market_positions(prices: DataFrame) -> DataFrame:
    """``lat`` and ``lon`` of each market: the mean of its different valid coordinate pairs."""
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return (prices.filter(valid).select(*MARKET, "latitude", "longitude").distinct()
            .groupBy(*MARKET).agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon")))


def nearest_markets(positions: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """Each market with its ``count`` nearest others, ``near_market`` and ``near_region``, and their distance in ``metres``.

    Equal distances go by name.  Where fewer other markets exist, all of them are returned.
    """
    ensure_checkpoint_dir(positions.sparkSession)
    lat, lon = F.radians("lat"), F.radians("lon")
    places = positions.select(*MARKET, lat.alias("lat"), lon.alias("lon"), (EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"),
                              (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_KM * F.sin(lat)).alias("z")).checkpoint()
    names = {"market_name": "near_market", "region_name": "near_region"}
    others = places.select(*[F.col(c).alias(names.get(c, f"near_{c}")) for c in places.columns])
    half = F.pow(F.sin((F.col("near_lat") - F.col("lat")) / 2), 2) \
        + F.cos("lat") * F.cos("near_lat") * F.pow(F.sin((F.col("near_lon") - F.col("lon")) / 2), 2)
    metres = F.round(2000 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half))))
    nearest_first = W.partitionBy(*MARKET).orderBy("metres", "near_market", "near_region")

    found, open_ = None, places
    for size in CELLS_KM:
        def cell(axis: str, size: float = size):
            return F.floor(F.col(axis) / size)

        around = open_
        for axis in "xyz":
            around = around.withColumn(f"cell_{axis}", F.explode(F.array(*[cell(axis) + k for k in (-1, 0, 1)])))
        dealt = others.select("*", *[cell(f"near_{axis}").alias(f"cell_{axis}") for axis in "xyz"])
        near = (around.join(dealt, ["cell_x", "cell_y", "cell_z"])
                .filter((F.col("market_name") != F.col("near_market")) | (F.col("region_name") != F.col("near_region")))
                .withColumn("metres", metres).withColumn("rank", F.row_number().over(nearest_first)).filter(F.col("rank") <= count)
                .select(*MARKET, "near_market", "near_region", "metres", "rank"))
        if size != CELLS_KM[-1]:
            # Whatever lies outside the surrounding cells is further away than a cell is wide.
            sure = near.groupBy(*MARKET).agg(F.max("rank").alias("found"), F.max("metres").alias("furthest")).filter(
                (F.col("found") == count) & (F.col("furthest") < 1000 * size - 1)).select(*MARKET)
            near = near.join(sure, MARKET, "left_semi")
        near = near.checkpoint()
        found = near if found is None else found.union(near)
        open_ = open_.join(near, MARKET, "left_anti").checkpoint()
        if open_.isEmpty():
            break
    return found.drop("rank")


def neighbour_premium(prices: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """By how many percent a market's retail prices exceed the mean of its five nearest markets, good by good.

    Prices are compared within a month, over the months in which the market and a neighbour report the good;
    goods with fewer than ``min_months`` of them are left out, as are markets without valid coordinates.
    """
    good = ["commodity_name", "unit", "month"]
    rows = retail_series(prices, [*MARKET, "commodity_name", "unit"])
    monthly = rows.groupBy(*MARKET, *good).agg(F.avg("price_php").alias("price"))
    near = nearest_markets(market_positions(rows)).drop("metres")
    around = (monthly.withColumnsRenamed({"market_name": "near_market", "region_name": "near_region"}).join(near, ["near_market", "near_region"])
              .groupBy(*MARKET, *good).agg(F.avg("price").alias("usual")))
    premium = monthly.join(around, [*MARKET, *good]).withColumn("premium", 100 * (F.col("price") / F.col("usual") - 1))
    return (premium.groupBy(*MARKET, "commodity_name", "unit")
            .agg(F.count("*").alias("months"), F.avg("premium").alias("premium_pct"), F.count_if(F.round("premium", 6) > 0).alias("months_dearer"))
            .filter(F.col("months") >= min_months))


def market_neighbour_premium(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Markets that charge persistently more, or less, than the markets around them for the same good."""
    return neighbour_premium(published(spark, sf_dir).silver_prices)
