"""Connected components of a link table, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.sources.storage import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component_id`` (the smallest id reachable) for every end of a link.

    ``links`` has long columns ``a`` and ``b``; rows may repeat or point to themselves.  Each round
    gives a node the smallest label among its neighbours, then the label of that label.  What one
    node gave up for a smaller label all others give up too, so long chains halve in whatever
    order their ids stand.  Labels are checkpointed every round: lineage stays short and a lost executor
    costs one round.  Without links the result is empty.
    """
    ensure_checkpoint_dir(links.sparkSession)
    # One pass over the links, whose plan may be long: each gives both of its directions.
    both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("label")).withColumn("was", F.col("label")).checkpoint()
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "id").select("id", F.least("label", "near").alias("next"), "label")
        jump = (labels.select(F.inline(F.array(*[F.struct(F.col(c).alias("next"), F.col("label").alias("jumped")) for c in ("id", "was")])))
                .groupBy("next").agg(F.min("jumped").alias("jumped")))
        moved = lower.join(jump, "next").select("id", F.least("next", "jumped").alias("label"), F.col("label").alias("was"),
                                                (F.col("next") < F.col("label")).alias("changed")).checkpoint()
        labels = moved.select("id", "label", "was")
        if moved.filter("changed").isEmpty():
            return labels.select("id", F.col("label").alias("component_id"))
