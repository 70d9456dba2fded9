"""Link similar sets through shared keys, without comparing all members of a large group.

Each key first compares its members with one of them only, the pivot.  What is linked by then counts
as one component, and only members of different components that still share keys are compared pair
by pair.  A group of thousands of copies costs one comparison each; no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.llm.words import lists
from pricelens.sources.storage import ensure_checkpoint_dir

SETS = "id long, items array<long>, sketch array<long>"
SKETCH_SLOTS = 2048


def odd_slots(items: np.ndarray, owner: np.ndarray | None = None, owners: int = 1, slots: int = 256) -> np.ndarray:
    """For each owner's set, which hash slots hold an odd number of members, as words of 64 bits.

    Two sets differ in at least as many members as in slots, which rules most dissimilar pairs out
    without looking at the members.
    """
    at = (items & np.uint64(slots - 1)).astype(np.int64) + (0 if owner is None else owner * slots)
    counts = np.bincount(at, minlength=owners * slots).reshape(owners, slots)
    return np.packbits(counts & 1 == 1, axis=1).view(np.uint64)


def set_batch(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of ``SETS``: each set of distinct hashes with a finer sketch than its keys' table holds."""
    sketches = [odd_slots(items, slots=SKETCH_SLOTS)[0] for items in sets]
    return pa.RecordBatch.from_arrays([ids, lists(sets), lists(sketches)], ["id", "items", "sketch"])


def near_enough(differ: Column, total: Column, percent: int) -> Column:
    """Whether two sets with ``total`` members in all can be similar when their odd slots ``differ`` so often."""
    return differ * (100 + percent) <= total * (100 - percent)


def similar_pairs(pairs: DataFrame, load_sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Pairs ``a, b`` whose sets reach a Jaccard similarity of ``percent`` / 100, compared exactly."""
    pairs = pairs.checkpoint()
    sets = load_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()).checkpoint()

    def with_sets(rows: DataFrame, column: str) -> DataFrame:
        for end in ("a", "b"):
            rows = rows.join(sets.select(F.col("id").alias(end), F.size("items").alias(f"size_{end}"),
                                         F.col(column).alias(f"{column}_{end}")), end)
        return rows.withColumn("total", F.col("size_a") + F.col("size_b"))

    # A loop over the words: written out, the condition is too long for the JVM to compile.
    differ = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, k: n + k)
    close = with_sets(pairs, "sketch").filter(near_enough(differ, F.col("total"), percent)).select("a", "b")
    shared = F.size(F.array_intersect("items_a", "items_b"))
    return with_sets(close, "items").filter(shared * (100 + percent) >= F.col("total") * percent).select("a", "b")


def linked_components(members: DataFrame, load_sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``id, component_id`` of every set linked to another one.

    ``members`` is a stored table with one row per set: ``id``, ``size``, ``keys``, ``required`` (keys two
    sets must share, the smaller of both counts), ``pull`` (members with more of it are the better
    pivots) and ``parity`` (see ``odd_slots``).  ``load_sets`` returns rows of ``SETS`` (see
    ``set_batch``) for at least the ids it is given.
    """
    ensure_checkpoint_dir(members.sparkSession)
    postings = members.select(F.explode("keys").alias("key"), "id", "pull")
    pivots = (postings.groupBy("key").agg(F.count("*").alias("members"), F.max(F.struct("pull", -F.col("id"))).alias("pivot"))
              .filter("members > 1").select("key", (-F.col("pivot.col2")).alias("pivot")))
    shared = postings.select("key", "id").join(pivots, "key").checkpoint()
    facts = members.join(shared.select("id").distinct(), "id", "left_semi").select("id", "size", "required", "parity").checkpoint()

    differ = sum(F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k])) for k in range(4))
    possible = ((F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
                & near_enough(differ, F.col("size_a") + F.col("size_b"), percent))

    def side(rows: DataFrame, s: str) -> DataFrame:
        return rows.select(*[F.col(c).alias(c if c == "key" else f"{c}_{s}") for c in rows.columns])

    first = (shared.filter("id <> pivot").select(F.col("pivot").alias("id_a"), F.col("id").alias("id_b")).distinct()
             .join(side(facts, "a"), "id_a").join(side(facts, "b"), "id_b").filter(possible)
             .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    links = similar_pairs(first, load_sets, percent).checkpoint()
    joined = connected_components(links)

    tagged = (shared.select("key", "id").join(joined, "id", "left")
              .withColumn("component_id", F.coalesce("component_id", "id")).checkpoint())
    mixed = (tagged.groupBy("key").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
             .filter("low < high").select("key"))
    open_ = tagged.join(mixed, "key", "left_semi").join(facts, "id")
    rest = (side(open_, "a").join(side(open_, "b"), "key")
            .filter((F.col("id_a") < F.col("id_b")) & (F.col("component_id_a") != F.col("component_id_b")) & possible)
            .groupBy(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
            .agg(F.count("*").alias("keys"), F.first(F.least("required_a", "required_b")).alias("required"))
            .filter("keys >= required").select("a", "b"))
    return connected_components(joined.toDF("a", "b").union(similar_pairs(rest, load_sets, percent)))
