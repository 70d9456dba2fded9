"""Bronze, silver and gold tables as DataFrame functions of their inputs.

Each function is a lazy plan; nothing here writes.  ``PriceModel`` wires them
together for one set of landed inputs so reports and jobs share one definition.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import presets
from pricelens.functions.dates import calendar_labels
from pricelens.functions.money import convert_currency, price_to_index_ratio
from pricelens.functions.regions import (
    classify_groups,
    standardize_exact,
    standardize_numerals,
    standardize_patterns,
)
from pricelens.functions.text import (
    extract_code,
    month_number,
    parse_iso_date,
    parse_number,
    title_words,
    trim_blanks,
    trim_whitespace,
)
from pricelens.operators.clean import run_timestamp
from pricelens.operators.crosstab import unpivot_crosstab
from pricelens.operators.star import append_missing_periods, build_dimension, index_by_period, lookup_join, union_members
from pricelens.sources.quotes import first_quote_per_month, quote_rates
from pricelens.sources.tables import Landed

INDEX_WORKBOOK_PREFIX = "cpi_"
WORKBOOK_SUFFIX = ".xlsx"


# ---------------------------------------------------------------- bronze

def bronze_prices(price_rows: DataFrame) -> DataFrame:
    """Landed price lines without their tag lines (dates starting with ``#``); NULL dates stay."""
    return price_rows.filter(F.col("obs_date").isNull() | ~F.col("obs_date").startswith("#"))


def delivery_month(source_file):
    """The delivery month ``YYYYMM`` of a landed price file ``food_prices_YYYYMM_NNN.csv``; NULL for other names."""
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(col, r"_(\d{6})_", 1).try_cast("int")


def index_workbook_cells(sheet_cells: DataFrame, prefix: str = INDEX_WORKBOOK_PREFIX) -> DataFrame:
    """Active-sheet cells of the index workbooks (``cpi_*.xlsx``)."""
    return sheet_cells.filter(F.col("is_active") & F.col("source_file").startswith(prefix)
                              & F.col("source_file").endswith(WORKBOOK_SUFFIX))


def bronze_index(sheet_cells: DataFrame, require_files: bool = True) -> DataFrame:
    """One record per numeric index cell of every index workbook's active sheet.

    Raises ``FileNotFoundError`` when no index workbook is present.
    """
    cells = index_workbook_cells(sheet_cells)
    if require_files and cells.select("source_file").limit(1).isEmpty():
        raise FileNotFoundError("no index workbook (cpi_*.xlsx) among the landed workbook cells")
    return unpivot_crosstab(cells)


def rate_history_with_quotes(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """The rate history plus one row per month that only a valid live quote covers (first write wins)."""
    return history.unionByName(new_quote_months(history, quotes))


def new_quote_months(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Rows for months with a valid quote and no history row; the earliest quote of a month wins."""
    firsts = first_quote_per_month(quote_rates(quotes))
    fresh = append_missing_periods(history, firsts, ["year", "month"])
    return fresh.select(
        F.make_date("year", "month", F.lit(1)).alias("month_date"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMM").alias("month_name"),
        F.bround("rate", 4).alias("usd_php_rate"),
        F.lit(1).cast("int").alias("num_trading_days"),
        F.lit("bsp_live_api").alias("source"),
    )


# ---------------------------------------------------------------- silver

def price_region(label):
    """Standard region name of a price-file region label."""
    return standardize_exact(label, presets.PRICE_REGION_ALIASES)


def island_group(region_name):
    return classify_groups(region_name, presets.ISLAND_GROUPS, presets.DEFAULT_ISLAND_GROUP)


def index_region(label, rules: str = "corrected"):
    """Standard region name of an index-workbook label; ``rules`` is ``corrected`` or ``as_written``."""
    if rules == "as_written":
        return standardize_patterns(label, presets.INDEX_REGION_RULES_AS_WRITTEN)
    if rules != "corrected":
        raise ValueError(f"unknown index region rules: {rules}")
    return standardize_numerals(label, presets.REGION_NUMERAL_NAMES, presets._LEADING_RULES,
                                presets.INDEX_REGION_NICKNAMES)


SILVER_PRICE_COLUMNS = ["price_date", "price_year", "price_month", "region_name", "island_group",
                        "province_name", "market_name", "latitude", "longitude", "commodity_category",
                        "commodity_name", "unit", "price_type", "price_php", "price_usd", "created_at"]


def price_rejections() -> list[tuple[str, Column]]:
    """Why a landed price line is left out of the silver table, in the order in which reasons are given."""
    price = parse_number("value")
    return [("missing date", F.col("obs_date").isNull()),
            ("missing price", F.coalesce(trim_whitespace("value"), F.lit("")) == ""),
            ("unreadable price", price.isNull()),
            ("price not positive", price <= 0)]


def silver_prices(bronze: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Typed, standardized price rows with a date and a positive price; repeats stay."""
    price = parse_number("value")
    kept = bronze.filter(F.col("obs_date").isNotNull() & (price > 0))
    date = parse_iso_date("obs_date")
    region = price_region("adm1_name")
    return kept.select(
        date.alias("price_date"),
        F.year(date).cast("int").alias("price_year"),
        F.month(date).cast("int").alias("price_month"),
        region.alias("region_name"),
        island_group(region).alias("island_group"),
        trim_blanks("adm2_name").alias("province_name"),
        trim_blanks("market_name").alias("market_name"),
        parse_number("geo_lat").alias("latitude"),
        parse_number("geo_lon").alias("longitude"),
        title_words(trim_blanks("item_type")).alias("commodity_category"),
        trim_blanks("item_name").alias("commodity_name"),
        F.upper(trim_blanks("item_unit")).alias("unit"),
        title_words(trim_blanks("item_price_type")).alias("price_type"),
        price.alias("price_php"),
        parse_number("value_usd").alias("price_usd"),
        run_timestamp(run_ts).alias("created_at"),
    )


def silver_index(bronze: DataFrame, rules: str = "corrected", run_ts: datetime | None = None) -> DataFrame:
    """Standardized long index with region names, commodity codes and month numbers."""
    month = trim_whitespace("month")
    kept = bronze.filter(F.col("region").isNotNull() & F.col("commodity").isNotNull()
                         & F.col("cpi_value").isNotNull() & month.isNotNull() & (month != "Ave"))
    return kept.select(
        index_region("region", rules).alias("region_name"),
        trim_whitespace("commodity").alias("commodity_description"),
        extract_code("commodity").alias("commodity_code"),
        F.col("year").cast("int").alias("cpi_year"),
        month.alias("cpi_month"),
        month_number("month").alias("cpi_month_num"),
        F.col("cpi_value").cast("double").alias("cpi_value"),
        trim_whitespace("source_file").alias("source_file"),
        run_timestamp(run_ts).alias("created_at"),
    )


def silver_rates(history: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Typed monthly rates with a month and a rate (a zero rate is kept; repeats stay)."""
    kept = history.filter(F.col("month_date").isNotNull() & F.col("usd_php_rate").isNotNull())
    return kept.select(
        F.col("month_date").alias("rate_month_date"),
        F.col("year").cast("int").alias("rate_year"),
        F.col("month").cast("int").alias("rate_month"),
        trim_whitespace("month_name").alias("rate_month_name"),
        F.col("usd_php_rate").cast("double").alias("usd_php_rate"),
        F.col("num_trading_days").cast("int").alias("num_trading_days"),
        trim_whitespace("source").alias("data_source"),
        run_timestamp(run_ts).alias("created_at"),
    )


# ---------------------------------------------------------------- gold

def dim_region(prices: DataFrame, index: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    names = union_members([(prices, ()), (index, (presets.NATIONAL,))], "region_name")
    return build_dimension(names, ["region_name"], "region_key", ["region_name"],
                           extra={"island_group": island_group("region_name"),
                                  "created_at": run_timestamp(run_ts)})


def dim_commodity(prices: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    return build_dimension(prices, ["commodity_name", "commodity_category", "unit"], "commodity_key",
                           ["commodity_name", "unit"], required=["commodity_name"],
                           extra={"created_at": run_timestamp(run_ts)})


def dim_market(prices: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    return build_dimension(prices, ["market_name", "region_name", "province_name", "latitude", "longitude"],
                           "market_key", ["market_name", "region_name"], required=["market_name"],
                           extra={"created_at": run_timestamp(run_ts)})


def dim_date(prices: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    months = prices.select(F.col("price_year").alias("year"), F.col("price_month").alias("month"))
    labels = calendar_labels("year", "month")
    return build_dimension(months, ["year", "month"], "date_key", ["year", "month"], required=["year", "month"],
                           extra={**labels, "created_at": run_timestamp(run_ts)})


def regional_food_index(index: DataFrame) -> DataFrame:
    """Mean food index per (region, year, month) over series whose description contains ``FOOD``."""
    out = index_by_period(index, ["region_name", "cpi_year", "cpi_month_num"], "cpi_value",
                          "commodity_description", contains="FOOD", require_not_null=["cpi_month_num"])
    # The mean is rounded to ten decimals so that it, and the ratio rounded from
    # it in the fact, do not depend on the order in which partitions are summed.
    return out.select("region_name", "cpi_year", "cpi_month_num",
                      F.round("avg_value", 10).alias("avg_food_cpi"), F.col("series").cast("bigint"))


FACT_COLUMNS = ["region_key", "commodity_key", "market_key", "date_key", "price_date", "price_year",
                "price_month", "region_name", "island_group", "market_name", "province_name", "commodity_name",
                "commodity_category", "unit", "price_type", "price_php", "price_usd", "price_usd_current_rate",
                "current_usd_php_rate", "regional_food_cpi", "price_to_cpi_ratio", "created_at"]


def fact_prices(prices: DataFrame, regions: DataFrame, commodities: DataFrame, markets: DataFrame,
                dates: DataFrame, food_index: DataFrame, rates: DataFrame,
                run_ts: datetime | None = None) -> DataFrame:
    """Silver prices with four dimension keys, the month's rate, converted price, food index and ratio.

    Lookups are left joins with plain equality; a key with several lookup rows
    multiplies the price row.  The date, index and rate lookups hold at most
    one row per (region,) month and are broadcast; the other dimensions grow
    with the data and are left to the planner's measured-size choice.
    """
    f = prices.drop("created_at")
    f = lookup_join(f, regions, {"region_name": "region_name"}, {"region_key": "region_key"})
    f = lookup_join(f, commodities, {"commodity_name": "commodity_name", "unit": "unit"},
                    {"commodity_key": "commodity_key"})
    f = lookup_join(f, markets, {"market_name": "market_name", "region_name": "region_name"},
                    {"market_key": "market_key"})
    f = lookup_join(f, dates, {"price_year": "year", "price_month": "month"}, {"date_key": "date_key"},
                    broadcast=True)
    f = lookup_join(f, food_index, {"region_name": "region_name", "price_year": "cpi_year",
                                    "price_month": "cpi_month_num"},
                    {"avg_food_cpi": "regional_food_cpi"}, broadcast=True)
    f = lookup_join(f, rates, {"price_year": "rate_year", "price_month": "rate_month"},
                    {"usd_php_rate": "current_usd_php_rate"}, broadcast=True)
    f = f.withColumn("price_usd_current_rate", convert_currency("price_php", "current_usd_php_rate", "price_usd")) \
         .withColumn("price_to_cpi_ratio", price_to_index_ratio("price_php", "regional_food_cpi")) \
         .withColumn("created_at", run_timestamp(run_ts))
    return f.select(*FACT_COLUMNS)


class PriceModel:
    """All layers of one pipeline run over a set of landed inputs, built lazily and shared."""

    def __init__(self, landed: Landed, index_rules: str = "corrected", run_ts: datetime | None = None,
                 rate_history: DataFrame | None = None):
        self.landed = landed
        self.index_rules = index_rules
        self.run_ts = run_ts
        if rate_history is not None:
            self.__dict__["rate_history"] = rate_history

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str, **kw) -> "PriceModel":
        return cls(Landed.read(spark, source_dir), **kw)

    @cached_property
    def bronze_prices(self) -> DataFrame:
        return bronze_prices(self.landed.price_rows)

    @cached_property
    def bronze_index(self) -> DataFrame:
        return bronze_index(self.landed.sheet_cells)

    @cached_property
    def rate_history(self) -> DataFrame:
        return rate_history_with_quotes(self.landed.fx_history, self.landed.fx_quotes)

    @cached_property
    def silver_prices(self) -> DataFrame:
        return silver_prices(self.bronze_prices, self.run_ts)

    @cached_property
    def silver_index(self) -> DataFrame:
        return silver_index(self.bronze_index, self.index_rules, self.run_ts)

    @cached_property
    def silver_rates(self) -> DataFrame:
        return silver_rates(self.rate_history, self.run_ts)

    @cached_property
    def dim_region(self) -> DataFrame:
        return dim_region(self.silver_prices, self.silver_index, self.run_ts)

    @cached_property
    def dim_commodity(self) -> DataFrame:
        return dim_commodity(self.silver_prices, self.run_ts)

    @cached_property
    def dim_market(self) -> DataFrame:
        return dim_market(self.silver_prices, self.run_ts)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.silver_prices, self.run_ts)

    @cached_property
    def food_index(self) -> DataFrame:
        return regional_food_index(self.silver_index)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_prices(self.silver_prices, self.dim_region, self.dim_commodity, self.dim_market,
                           self.dim_date, self.food_index, self.silver_rates, self.run_ts)

    def analysis_rows(self, since_year: int = presets.ANALYSIS_SINCE_YEAR) -> DataFrame:
        """Fact rows from ``since_year`` on, the input of the exploratory reports."""
        return self.fact.filter(F.col("price_year") >= since_year)
