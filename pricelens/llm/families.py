"""Find families of similar things through shared keys, when each thing has few keys and there are many things.

Postings travel packed, by bucket of keys.  Of the things that share a key one is the pivot, and the others
are compared with it alone.  Batches choose their own pivots first, so a key held by a large part of the table
sends one posting a batch.  What is linked by then is one component, and only keys that still join different
components have their members compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.llm.keyfilter import key_bitmap, maybe_in, short_keys
from pricelens.llm.linking import near_enough
from pricelens.llm.tables import stored
from pricelens.llm.words import distinct, mix


def _pivots(keys: np.ndarray, ids: np.ndarray, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The postings in the order of their keys, and the place of each one's pivot: most pull, then smallest id."""
    order = np.lexsort((ids, -pull, keys))
    new = np.ones(len(order), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    return order, order[np.flatnonzero(new)[np.cumsum(new) - 1]]


def _pairs(pivots: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """The different pairs of a pivot and another member."""
    other = pivots != ids
    pairs = np.unique(np.stack([pivots[other], ids[other]], axis=1), axis=0) if other.any() else np.zeros((0, 2), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _postings(batch: pa.RecordBatch, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    owner = np.repeat(np.arange(batch.num_rows), batch.column("keys").value_lengths().to_numpy())
    keys = short_keys(batch.column("keys").flatten().to_numpy().view(np.uint64), buckets)
    return keys, batch.column("id").to_numpy()[owner], batch.column("pull").to_numpy()[owner]


def pivot_pairs(members: DataFrame, buckets: int) -> DataFrame:
    """``a, b``: each member with the pivots of its keys."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, pull = _postings(batch, buckets)
            order, pivots = _pivots(keys, ids, pull)
            yield _pairs(ids[pivots], ids[order])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, pull = _postings(batch, buckets)
            order, pivots = _pivots(keys, ids, pull)
            own = order[order == pivots]
            cuts = np.searchsorted(keys[own] >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
            used = np.flatnonzero(np.diff(cuts))
            columns = [values[own] for values in (keys.astype(np.uint32), ids, pull.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array([c[cuts[k]:cuts[k + 1]].tobytes() for k in used], pa.binary()) for c in columns)],
                                             ["bucket", "keys", "ids", "pull"])

    def match(bucket: pa.Table) -> pa.Table:
        keys, ids, pull = (np.frombuffer(b"".join(bucket.column(c).to_pylist()), t) for c, t in (("keys", np.uint32), ("ids", np.int64), ("pull", np.int32)))
        order, pivots = _pivots(keys, ids, pull)
        return pa.Table.from_batches([_pairs(ids[pivots], ids[order])])

    members = members.select("id", "keys", "pull")
    far = members.mapInArrow(send, "bucket long, keys binary, ids binary, pull binary").groupBy("bucket").applyInArrow(match, "a long, b long")
    return members.mapInArrow(near, "a long, b long").union(far).distinct()


def mixed_keys(tagged: DataFrame, buckets: int) -> DataFrame:
    """``key``: the ``short_keys`` that members of different components share."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = np.repeat(np.arange(batch.num_rows), batch.column(0).value_lengths().to_numpy())
            keys = short_keys(batch.column(0).flatten().to_numpy().view(np.uint64), buckets)
            marks = (mix(batch.column(1).to_numpy().view(np.uint64)) >> np.uint64(32))[owner]
            # Each component counts once for a key and batch.
            order = np.lexsort((marks, keys))
            keys, marks = keys[order], marks[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (marks[1:] != marks[:-1])
            keys, both = keys[new], (keys << np.uint64(32) | marks)[new]
            cuts = np.searchsorted(keys >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
            used = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([both[cuts[k]:cuts[k + 1]].tobytes() for k in used], pa.binary())],
                                             ["bucket", "marked"])

    def match(bucket: pa.Table) -> pa.Table:
        keys = distinct(np.frombuffer(b"".join(bucket.column("marked").to_pylist()), np.uint64)) >> np.uint64(32)
        again = np.unique(keys[1:][keys[1:] == keys[:-1]]).astype(np.int64)
        return pa.table({"key": again + (bucket.column("bucket")[0].as_py() << 32)})

    return tagged.select("keys", "component_id").mapInArrow(send, "bucket long, marked binary").groupBy("bucket").applyInArrow(match, "key long")


def open_postings(tagged: DataFrame, buckets: int) -> DataFrame:
    """``key, id, component_id`` of all members of mixed keys; a few others may slip in."""
    keys = mixed_keys(tagged, buckets).checkpoint()
    mixed = key_bitmap(keys, "key", keys.count())

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy())
            keys = batch.column(1).flatten().to_numpy()
            hit = maybe_in(mixed.value, short_keys(keys.view(np.uint64), buckets))
            at = pa.array(owner[hit])
            yield pa.RecordBatch.from_arrays([pa.array(keys[hit]), batch.column(0).take(at), batch.column(2).take(at)], ["key", "id", "component_id"])

    return tagged.select("id", "keys", "component_id").mapInArrow(choose, "key long, id long, component_id long")


def family_components(members: DataFrame, similar: Callable[[DataFrame], DataFrame], percent: int, buckets: int) -> DataFrame:
    """``id, component_id`` of every member linked to another one.

    ``members`` is a stored table: ``id``, ``keys``, ``size``, ``parity`` (see ``odd_slots``) and ``pull`` (an int:
    members with more of it are the better pivots).  ``similar`` returns those of the pairs ``a, b`` it is
    given that are similar.
    """
    facts = members.select("id", "size", "parity")

    def side(rows: DataFrame, s: str) -> DataFrame:
        return rows.select(*[F.col(c).alias(c if c == "key" else f"{c}_{s}") for c in rows.columns])

    # A loop over the words: written out, the condition is too long for the JVM to compile.
    differ = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, k: n + k)
    possible = ((F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
                & near_enough(differ, F.col("size_a") + F.col("size_b"), percent))
    first = (pivot_pairs(members, buckets).select(F.col("a").alias("id_a"), F.col("b").alias("id_b"))
             .join(side(facts, "a"), "id_a").join(side(facts, "b"), "id_b").filter(possible))
    links = stored(similar(first.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))), "links")
    joined = connected_components(links)
    tagged = stored(members.select("id", "keys").join(joined, "id", "left")
                    .select("id", "keys", F.coalesce("component_id", "id").alias("component_id")), "tagged")
    open_ = open_postings(tagged, buckets).join(facts, "id")
    rest = (side(open_, "a").join(side(open_, "b"), "key")
            .filter((F.col("id_a") < F.col("id_b")) & (F.col("component_id_a") != F.col("component_id_b")) & possible)
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())
    return connected_components(joined.toDF("a", "b").union(similar(rest)))
