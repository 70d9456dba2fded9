"""Streaming ingestion gives the batch results exactly once across stops and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_for
from pricelens.plans.rates import with_accepted_months
from pricelens.plans.reference_sql import reference_sql
from pricelens.sources.tables import read_landed
from pricelens.streaming.fx_quotes import start_quote_stream
from pricelens.streaming.price_files import start_price_stream


def _land(spark, df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "stage", name))
    src = os.path.join(folder, "stage", name)
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.makedirs(os.path.join(folder, "landing"), exist_ok=True)
    os.replace(os.path.join(src, part), os.path.join(folder, "landing", f"{name}.parquet"))


def test_price_stream_resumes_without_loss_or_repeat(spark, small, scratch):
    folder = os.path.join(scratch, "price_stream")
    rows = read_landed(spark, small, "price_rows")
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    half = len(files) // 2
    _land(spark, rows.filter(F.col("source_file").isin(files[:half])), folder, "batch_a")
    sink, ck = os.path.join(folder, "silver"), os.path.join(folder, "ck")
    start_price_stream(spark, os.path.join(folder, "landing"), sink, ck, max_files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(sink).count()
    # the rest lands after the stop; the restart takes only the new file
    _land(spark, rows.filter(~F.col("source_file").isin(files[:half])), folder, "batch_b")
    start_price_stream(spark, os.path.join(folder, "landing"), sink, ck).awaitTermination()
    start_price_stream(spark, os.path.join(folder, "landing"), sink, ck).awaitTermination()
    out = spark.read.parquet(sink)
    assert 0 < first < out.count()
    assert_same_rows(out, duck_for(small), reference_sql("silver_prices"))


def test_quote_stream_matches_batch_history(spark, small, scratch):
    folder = os.path.join(scratch, "quote_stream")
    quotes = read_landed(spark, small, "fx_quotes").orderBy("fetched_at", "quote_id")
    ordered = [r for r in quotes.collect()]
    cut = len(ordered) // 2
    early = spark.createDataFrame(ordered[:cut], quotes.schema)
    late = spark.createDataFrame(ordered[cut:], quotes.schema)
    history, accepted = read_landed(spark, small, "fx_history"), os.path.join(folder, "accepted")
    ck = os.path.join(folder, "ck")
    _land(spark, early, folder, "q1")
    start_quote_stream(history, os.path.join(folder, "landing"), accepted, ck).awaitTermination()
    _land(spark, late, folder, "q2")
    start_quote_stream(history, os.path.join(folder, "landing"), accepted, ck).awaitTermination()
    start_quote_stream(history, os.path.join(folder, "landing"), accepted, ck).awaitTermination()
    assert_same_rows(with_accepted_months(history, accepted), duck_for(small), reference_sql("rate_history"))


def test_stream_jobs_over_landed_tables(spark, small):
    from pricelens.streaming.fx_quotes import stream_fx_quotes
    from pricelens.streaming.price_files import stream_price_files
    duck = duck_for(small)
    assert_same_rows(stream_price_files(spark, small), duck, reference_sql("silver_prices"))
    assert_same_rows(stream_price_files(spark, small), duck, reference_sql("silver_prices"))
    assert_same_rows(stream_fx_quotes(spark, small), duck, reference_sql("rate_history"))
    assert_same_rows(stream_fx_quotes(spark, small), duck, reference_sql("rate_history"))
