"""What market prices say once goods, units and coverage are held fixed.

The reports start from the stored prices, with regions named as the index names them, and reduce them to
one row per series and month, or item and year, before anything is ordered or compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricelens import presets
from pricelens.functions.dates import first_of_month, month_count
from pricelens.plans import layers
from pricelens.plans.published import published
from pricelens.plans.units import base_unit

GAP_MONTHS = 3
GROWTH_MONTHS = 12
ALERT_SCORE = 2.0
BASE_YEAR = 2018


def with_index_regions(prices: DataFrame) -> DataFrame:
    """Prices that have a region, named as the index names it; each label is looked at once, not once per price."""
    named = prices.select("region_name").distinct().select("region_name", layers.index_region("region_name").alias("_named"))
    return (prices.join(F.broadcast(named), "region_name")  # one row per region label
            .withColumn("region_name", F.col("_named")).drop("_named"))


def retail_series(prices: DataFrame, series: list[str]) -> DataFrame:
    """Dated retail prices with every column of ``series``, their ``month`` and the region named as the index names it."""
    return (with_index_regions(prices.filter("price_type = 'Retail'").dropna(subset=["price_date", *series]))
            .withColumn("month", month_count("price_date")))


def monthly_retail_prices(prices: DataFrame, series: list[str]) -> DataFrame:
    """``price``: the mean retail price of each ``series`` and ``month``, with the region named as the index names it.

    Prices are added up first, so a region is named once per series and month and not once per price.
    """
    sums = (prices.filter("price_type = 'Retail'").dropna(subset=["price_date", *series])
            .groupBy(*series, month_count("price_date").alias("month")).agg(F.sum("price_php").alias("total"), F.count("price_php").alias("n")))
    return (sums.withColumn("region_name", layers.index_region("region_name"))
            .groupBy(*series, "month").agg(F.try_divide(F.sum("total"), F.sum("n")).alias("price")))


def reporting_gaps(prices: DataFrame, min_months: int = GAP_MONTHS) -> DataFrame:
    """Runs of ``min_months`` or more months without a report, for each market and commodity.

    Neighbouring reports are compared, so no month without a row is ever built.  A series that stopped is
    missing up to the latest month of all ``prices``; months before its first report are no gap.
    """
    series = ["market_name", "region_name", "commodity_name"]
    reports = (with_index_regions(prices).dropna(subset=["price_date", *series])
               .select(*series, month_count("price_date").alias("month")).distinct())
    latest = reports.agg(F.max("month")).first()[0]
    following = F.lead("month").over(W.partitionBy(*series).orderBy("month"))
    missing = F.coalesce(F.col("next") - 1, F.lit(latest)) - F.col("month")
    return (reports.withColumn("next", following).withColumn("gap_months", missing.cast("int")).filter(F.col("gap_months") >= min_months)
            .select(*series, first_of_month(F.col("month") + 1).alias("gap_start"), "gap_months", first_of_month(F.col("next")).alias("resumed")))


def market_reporting_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Markets that stopped reporting a commodity for three months or more, and when they resumed."""
    return reporting_gaps(published(spark, sf_dir).silver_prices)


def yearly_growth_alerts(prices: DataFrame) -> DataFrame:
    """How unusual a month's yearly price growth is, measured against all earlier months of its series.

    Series are region, commodity and unit.  Months with fewer than twelve earlier growths are left out.
    Growths that differ by rounding only count as equal and have no score.
    """
    series = ["region_name", "commodity_name", "unit"]
    monthly = monthly_retail_prices(prices, series).withColumnRenamed("price", "avg_price")
    by_month = W.partitionBy(*series).orderBy("month")
    year_ago = F.first("avg_price").over(by_month.rangeBetween(-12, -12))
    grown = monthly.withColumn("growth", F.col("avg_price") / year_ago - 1).filter("growth is not null")
    earlier = by_month.rowsBetween(W.unboundedPreceding, -1)
    spread = F.stddev_samp("growth").over(earlier)
    rated = (grown.withColumn("known", F.count("*").over(earlier)).withColumn("usual_growth", F.avg("growth").over(earlier))
             .withColumn("growth_std", F.when(spread < 1e-12, 0.0).otherwise(spread)).filter(F.col("known") >= GROWTH_MONTHS))
    score = F.when(F.col("growth_std") > 0, (F.col("growth") - F.col("usual_growth")) / F.col("growth_std"))
    return rated.select(*series, first_of_month("month").alias("month_date"), "avg_price", "growth", "usual_growth", "growth_std",
                        score.alias("score"), F.coalesce(score > ALERT_SCORE, F.lit(False)).alias("alert"))


def price_spike_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regions where a commodity's retail price rises unusually fast over a year."""
    return yearly_growth_alerts(published(spark, sf_dir).silver_prices)


def fixed_basket_index(prices: DataFrame, food_index: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Food prices of each region and month against their own ``base_year``, beside the official index on that year.

    Only retail prices per kilogram or litre count.  Every item that a region priced in the base year
    weighs the same, so neither a new good nor another pack size moves the index.
    """
    base, quantity = base_unit(F.col("unit"))
    # Prices are added up first, so regions and units are read once per item and month and not once per price.
    sums = (prices.filter("price_type = 'Retail' and commodity_category <> 'Non-food'")
            .groupBy("region_name", "commodity_name", "unit", month_count("price_date").alias("month"))
            .agg(F.sum("price_php").alias("total"), F.count("price_php").alias("n")))
    food = sums.select(layers.index_region("region_name").alias("region_name"), "commodity_name", "month", base.alias("measure"),
                       F.when(quantity > 0, F.col("total") / quantity).alias("total"), "n").dropna()
    items = food.groupBy("region_name", "commodity_name", "measure", "month").agg((F.sum("total") / F.sum("n")).alias("price"))

    def base_mean(value: str, month: Column) -> Column:
        return F.avg(F.when(F.floor(month / 12) == base_year, F.col(value)))

    item = W.partitionBy("region_name", "commodity_name", "measure")
    index = (items.withColumn("base_price", base_mean("price", F.col("month")).over(item)).filter("base_price is not null")
             .groupBy("region_name", "month").agg(F.avg(100 * F.col("price") / F.col("base_price")).alias("price_index"), F.count("*").alias("items")))
    official = food_index.select("region_name", (F.col("cpi_year") * 12 + F.col("cpi_month_num") - 1).alias("month"), "avg_food_cpi")
    scaled = official.withColumn("base_cpi", base_mean("avg_food_cpi", F.col("month")).over(W.partitionBy("region_name"))).select(
        "region_name", "month", F.when((F.col("avg_food_cpi") != 0) & (F.col("base_cpi") != 0), 100 * F.col("avg_food_cpi") / F.col("base_cpi"))
        .alias("official_index"))
    return index.join(scaled, ["region_name", "month"], "left").select(
        "region_name", first_of_month("month").alias("month_date"), "price_index", "items", "official_index",
        (F.col("price_index") - F.col("official_index")).alias("index_gap"))


def regional_unit_price_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fixed-basket food price index per region and month, with its distance from the official index."""
    model = published(spark, sf_dir)
    return fixed_basket_index(model.silver_prices, model.food_index)


def _yearly_growth(monthly: DataFrame, series: list[str], value: str) -> DataFrame:
    """``growth``: percentage change from the same month a year earlier, for the months that have one."""
    year_ago = F.first(value).over(W.partitionBy(*series).orderBy("month").rangeBetween(-12, -12))
    return (monthly.withColumn("growth", F.when(year_ago != 0, 100 * (F.col(value) / year_ago - 1)))
            .filter("growth is not null").select(*series, "month", "growth"))


def official_and_market_inflation(prices: DataFrame, index: DataFrame, groups: dict[str, list[str]] = presets.OFFICIAL_FOOD_GROUPS) -> DataFrame:
    """Yearly price growth of each region and food category beside that of its official index series.

    ``groups`` names the official series of each category.  Goods and units are compared with themselves a year
    earlier, so a changed assortment is no inflation.  ``official_inflation`` is NULL where no series covers the month.
    """
    goods = ["region_name", "commodity_category", "commodity_name", "unit"]
    monthly = monthly_retail_prices(prices.filter(F.col("commodity_category").isin(list(groups))), goods)
    group = ["region_name", "commodity_category", "month"]
    market = _yearly_growth(monthly, goods, "price").groupBy(*group).agg(F.avg("growth").alias("market_inflation"), F.count("*").alias("items"))

    covers = prices.sparkSession.createDataFrame([(name, code) for name, codes in groups.items() for code in codes],
                                                 "commodity_category string, commodity_code string")
    region = F.when(F.col("region_name") == "CAR", presets.CAR).otherwise(F.col("region_name"))
    levels = (index.select(region.alias("region_name"), "commodity_code", (F.col("cpi_year") * 12 + F.col("cpi_month_num") - 1).alias("month"), "cpi_value")
              .dropna().groupBy("region_name", "commodity_code", "month").agg(F.avg("cpi_value").alias("level")))
    official = (_yearly_growth(levels, ["region_name", "commodity_code"], "level")
                .join(F.broadcast(covers), "commodity_code")
                .groupBy(*group).agg(F.avg("growth").alias("official_inflation")))
    return market.join(official, group, "left").select(
        "region_name", "commodity_category", first_of_month("month").alias("month_date"), "market_inflation", "items", "official_inflation",
        (F.col("market_inflation") - F.col("official_inflation")).alias("gap"))


def category_official_inflation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether official inflation keeps up with market prices, food group by food group."""
    model = published(spark, sf_dir)
    return official_and_market_inflation(model.silver_prices, model.silver_index)


def change_drivers(fact: DataFrame, start: int = presets.START_YEAR, end: int = presets.END_YEAR) -> DataFrame:
    """Split the change of the mean price between two years into real price changes and changed data.

    An item is one good, unit and price type at one market.  Per category, ``price_effect`` is what items
    priced in both years add by their own prices, ``mix_effect`` what they add by holding another share of the
    rows, and ``coverage_effect`` what items bring that appear or disappear.  All effects of all rows add up
    to the change of the mean.  Without rows in either year the result is empty.
    """
    item = ["market_name", "region_name", "commodity_name", "commodity_category", "unit", "price_type"]

    def price(year: int) -> Column:
        return F.when(F.col("price_year") == year, F.col("price_php"))

    measures = [F.count(price(start)).alias("start_rows"), F.avg(price(start)).alias("start"),
                F.count(price(end)).alias("end_rows"), F.avg(price(end)).alias("end")]
    rows = fact.filter(F.col("price_year").isin(start, end))
    total = rows.agg(*measures).select(F.col("start_rows").alias("all_start"), F.col("end_rows").alias("all_end"),
                                       ((F.col("start") + F.col("end")) / 2).alias("level")).filter("level is not null")
    shares = (rows.groupBy(*item).agg(*measures).crossJoin(F.broadcast(total))  # one row of totals
              .withColumn("start_share", F.col("start_rows") / F.col("all_start")).withColumn("end_share", F.col("end_rows") / F.col("all_end")))
    both = F.col("start").isNotNull() & F.col("end").isNotNull()
    effects = {"price_effect": F.when(both, F.expr("(start_share + end_share) / 2 * (end - start)")),
               "mix_effect": F.when(both, F.expr("(end_share - start_share) * ((start + end) / 2 - level)")),
               "coverage_effect": F.when(~both, F.expr("coalesce(end_share * (end - level), -start_share * (start - level))"))}
    return shares.groupBy("commodity_category").agg(*[F.coalesce(F.sum(e), F.lit(0.0)).alias(name) for name, e in effects.items()])


def price_change_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of the headline price change is real, and how much comes from changed markets, goods and units."""
    return change_drivers(published(spark, sf_dir).fact)
