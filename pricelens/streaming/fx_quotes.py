"""Append each month's first valid live quote to the rate history as quotes land.

Each micro-batch keeps the earliest valid quote per month and appends only
months the stored history lacks (an anti-join against the history), so the
history itself remembers what was written: a replayed batch after a restart
adds nothing twice, and a later quote never revises a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricelens.plans.rates import accept_quotes, accepted_path, with_accepted_months
from pricelens.sources.storage import Warehouse
from pricelens.sources.tables import FX_QUOTES_SCHEMA, landed_path, read_landed
from pricelens.streaming.landing import read_landing


def start_quote_stream(history: DataFrame, landing: str, accepted: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the quote stream; months that ``history`` lacks are stored under ``accepted``."""
    quotes = read_landing(history.sparkSession, landing, FX_QUOTES_SCHEMA, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        accept_quotes(history, batch, accepted)

    return quotes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()


def stream_fx_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the quote stream over every landed quote and return the landed history with the accepted months."""
    history, accepted = read_landed(spark, sf_dir, "fx_history"), accepted_path(spark, sf_dir)
    checkpoint = Warehouse.for_source(spark, sf_dir).checkpoint("quote_months")
    start_quote_stream(history, landed_path(sf_dir, "fx_quotes"), accepted, checkpoint).awaitTermination()
    return with_accepted_months(history, accepted)
