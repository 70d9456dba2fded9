"""Gapless row numbers within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricelens.sources.storage import ensure_checkpoint_dir


def number_within(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Add the long column ``name``: 0, 1, 2... within each value of ``group``, which is never NULL.

    Rows are numbered where they are: each task sorts its own rows by group, and only the count of
    each task and group is shared.  The checkpoint fixes the order, so a repeated task changes nothing.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = (rows.sortWithinPartitions(group).withColumn("_at", F.monotonically_increasing_id())
              .withColumn("_task", F.shiftright("_at", 33)).checkpoint())
    before = W.partitionBy(group).orderBy("_task").rowsBetween(W.unboundedPreceding, -1)
    blocks = (placed.groupBy("_task", group).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
              .select("_task", group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (placed.join(blocks, ["_task", group])
            .select(*rows.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias(name)))
