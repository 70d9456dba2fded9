"""Clean price lines into the silver price table as their files land, exactly once.

The file source records which files each micro-batch took in the checkpoint,
and the Parquet sink commits each batch in its own metadata log, so a stop
at any point and a restart neither repeats nor skips a line.  The cleaning
is the batch job's own plan, applied per micro-batch (it is stateless).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricelens.plans import layers
from pricelens.sources.storage import Warehouse
from pricelens.sources.tables import PRICE_ROWS_SCHEMA, landed_path
from pricelens.streaming.landing import read_landing


def start_price_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from a landing path of price files into a silver Parquet sink."""
    lines = read_landing(spark, landing, PRICE_ROWS_SCHEMA, max_files_per_trigger)
    silver = layers.silver_prices(layers.bronze_prices(lines))
    writer = silver.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def stream_price_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the price stream over everything landed so far and return the silver table it appends to."""
    wh = Warehouse.for_source(spark, sf_dir)
    sink = wh.path("streams", "silver_prices")
    query = start_price_stream(spark, landed_path(sf_dir, "price_rows"), sink, wh.checkpoint("stream_price_files"))
    query.awaitTermination()
    return spark.read.parquet(sink)
