"""Landed raw tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

PRICE_ROWS_SCHEMA = T.StructType([
    T.StructField("source_file", S, True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("obs_date", S, True),
    T.StructField("adm1_name", S, True),
    T.StructField("adm2_name", S, True),
    T.StructField("market_name", S, True),
    T.StructField("geo_lat", S, True),
    T.StructField("geo_lon", S, True),
    T.StructField("item_type", S, True),
    T.StructField("item_name", S, True),
    T.StructField("item_unit", S, True),
    T.StructField("item_price_type", S, True),
    T.StructField("value", S, True),
    T.StructField("value_usd", S, True),
])

SHEET_CELLS_SCHEMA = T.StructType([
    T.StructField("source_file", S, True),
    T.StructField("sheet_name", S, True),
    T.StructField("is_active", T.BooleanType(), True),
    T.StructField("row_idx", T.IntegerType(), True),
    T.StructField("col_idx", T.IntegerType(), True),
    T.StructField("cell_type", S, True),
    T.StructField("cell_text", S, True),
])

FX_HISTORY_SCHEMA = T.StructType([
    T.StructField("month_date", T.DateType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("month", T.IntegerType(), True),
    T.StructField("month_name", S, True),
    T.StructField("usd_php_rate", T.DoubleType(), True),
    T.StructField("num_trading_days", T.IntegerType(), True),
    T.StructField("source", S, True),
])

FX_QUOTES_SCHEMA = T.StructType([
    T.StructField("quote_id", T.LongType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
    T.StructField("payload", S, True),
])

LANDED_SCHEMAS = {
    "price_rows": PRICE_ROWS_SCHEMA,
    "sheet_cells": SHEET_CELLS_SCHEMA,
    "fx_history": FX_HISTORY_SCHEMA,
    "fx_quotes": FX_QUOTES_SCHEMA,
}


def landed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table ``<root>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(landed_path(root, name))


@dataclass(frozen=True)
class Landed:
    """The four landed inputs of one pipeline run."""

    price_rows: DataFrame
    sheet_cells: DataFrame
    fx_history: DataFrame
    fx_quotes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Landed":
        return cls(*(read_landed(spark, root, n) for n in ("price_rows", "sheet_cells", "fx_history", "fx_quotes")))
