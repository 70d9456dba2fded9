"""Unit-aware price views and delivery-lateness monitoring.

Regional and yearly means in the reports mix every unit a commodity is sold
in (a 50 KG sack beside a kilogram).  ``price_per_base_unit`` converts units
that state a mass or volume into kilograms or litres, so prices of one
commodity become comparable; units such as ``Piece`` or ``Can`` stay
unconverted.  ``late_arrival_profile`` measures how many kept observations
each delivery month carries for earlier months and how late they are, the
input for sizing incremental refreshes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.text import parse_iso_date, parse_number
from pricelens.plans import layers
from pricelens.plans.layers import delivery_month
from pricelens.plans.published import published
from pricelens.sources.tables import read_landed

# Units of mass and volume and their size in the base unit (kilogram, litre).
UNIT_FACTORS = {"KG": ("KG", 1.0), "G": ("KG", 0.001), "L": ("L", 1.0), "ML": ("L", 0.001)}
UNIT_PATTERN = r"^([0-9]+(?:\.[0-9]+)?)?\s*(KG|G|L|ML)$"


def base_unit(unit: Column) -> tuple[Column, Column]:
    """(base unit, quantity in base units) of a unit text such as ``50 KG`` or ``350 ML``; NULLs otherwise."""
    count = F.regexp_extract(unit, UNIT_PATTERN, 1)
    symbol = F.regexp_extract(unit, UNIT_PATTERN, 2)
    base = F.lit(None).cast("string")
    factor = F.lit(None).cast("double")
    for sym, (b, f) in UNIT_FACTORS.items():
        base = F.when(symbol == sym, F.lit(b)).otherwise(base)
        factor = F.when(symbol == sym, F.lit(f)).otherwise(factor)
    qty = F.when(symbol != "", F.coalesce(F.when(count != "", count.cast("double")), F.lit(1.0)) * factor)
    return F.when(symbol != "", base), qty


def price_per_base_unit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per commodity and unit over the analysis rows: mean price and mean price per kilogram or litre."""
    rows = published(spark, sf_dir).analysis_rows().filter(F.col("commodity_name").isNotNull())
    base, qty = base_unit(F.col("unit"))
    per = rows.groupBy("commodity_name", "unit").agg(F.count(F.lit(1)).alias("n_rows"),
                                                    F.avg("price_php").alias("mean_price_php"))
    return per.select("commodity_name", "unit", base.alias("base_unit"), qty.alias("base_quantity"), "n_rows",
                      "mean_price_php", F.try_divide("mean_price_php", qty).alias("mean_price_per_base_unit"))


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delivery month: kept price lines, those observed in an earlier month, and how many months late."""
    bronze = layers.bronze_prices(read_landed(spark, sf_dir, "price_rows"))
    price = parse_number("value")
    date = parse_iso_date("obs_date")
    kept = bronze.filter(F.col("obs_date").isNotNull() & (price > 0) & date.isNotNull()) \
        .select(delivery_month("source_file").alias("delivery"), date.alias("d"))
    lag = (F.floor(F.col("delivery") / 100) * 12 + F.col("delivery") % 100) - (F.year("d") * 12 + F.month("d"))
    with_lag = kept.filter(F.col("delivery").isNotNull()).withColumn("lag", lag.cast("int"))
    out = with_lag.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("kept_rows"), F.count_if(F.col("lag") > 0).alias("late_rows"),
        F.max("lag").alias("max_months_late"), F.avg(F.when(F.col("lag") > 0, F.col("lag"))).alias("mean_months_late"))
    return out.select(F.col("delivery").cast("int").alias("delivery_month"), "kept_rows", "late_rows",
                      (F.col("late_rows") * 100.0 / F.col("kept_rows")).alias("late_pct"),
                      F.col("max_months_late").cast("int"), "mean_months_late")
