"""The monthly rate history: every landed month, and months accepted from live quotes.

Only accepted months are stored, so the landed history can grow or be corrected at any time.
Each acceptance appends one file, which is either there as a whole or not at all; a run stopped
half-way is repaired by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators.star import append_missing_periods
from pricelens.plans import layers
from pricelens.sources.storage import Warehouse, path_exists, write_table
from pricelens.sources.tables import FX_HISTORY_SCHEMA, read_landed


def accepted_path(spark: SparkSession, sf_dir: str) -> str:
    return Warehouse.for_source(spark, sf_dir).path("bronze", "quote_months")


def with_accepted_months(history: DataFrame, path: str) -> DataFrame:
    """``history`` and the months accepted under ``path`` that it still lacks."""
    spark = history.sparkSession
    if not path_exists(spark, path):
        return history
    accepted = spark.read.schema(FX_HISTORY_SCHEMA).parquet(path)
    return history.unionByName(append_missing_periods(history, accepted, ["year", "month"]))


def accept_quotes(history: DataFrame, quotes: DataFrame, path: str) -> int:
    """Store the first valid quote of each month that neither ``history`` nor ``path`` holds; how many."""
    fresh = layers.new_quote_months(with_accepted_months(history, path), quotes)
    # At most one row per calendar month, taken before the append changes what it was read from.
    rows = fresh.collect()
    return write_table(history.sparkSession.createDataFrame(rows, fresh.schema).coalesce(1), path, mode="append") if rows else 0


def rate_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The history that silver and gold are built from, with quotes that no run has accepted yet."""
    known = with_accepted_months(read_landed(spark, sf_dir, "fx_history"), accepted_path(spark, sf_dir))
    return layers.rate_history_with_quotes(known, read_landed(spark, sf_dir, "fx_quotes"))
