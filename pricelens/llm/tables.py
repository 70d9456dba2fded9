"""Intermediate tables in the shared checkpoint folder, compressed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pricelens.sources.storage import ensure_checkpoint_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` and read them back: later steps start from plain files that any executor can read."""
    path = f"{ensure_checkpoint_dir(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
