"""A bitmap of keys, small enough to broadcast whatever the size of the key table.

The bitmap only spares work: it never misses a key, and a key it lets through by chance is removed
by the join that follows.  Each key sets three bits, so that few others pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 64 << 20  # of text
MEGABYTE = 1 << 17  # in words of 64 bits
SLOTS_A_KEY = 20  # three other keys in a thousand pass
MOST_MEGABYTES = 60
STEPS = (1, 3, 5)  # a key's bits are its remainders by the number of slots less these


def key_bitmap(keys: DataFrame, column: str, expected: int = 1_500_000) -> Broadcast:
    """Broadcast a bitmap of the long column ``column``, with room for about as many keys as ``expected``."""
    words = MEGABYTE * min(MOST_MEGABYTES, 1 + expected * SLOTS_A_KEY // (MEGABYTE * 64))
    slots = F.explode(F.array(*[F.pmod(F.col(column), F.lit(words * 64 - k)) for k in STEPS]))
    rows = (keys.select(slots.alias("slot")).groupBy((F.col("slot") / 64).cast("int").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toPandas())
    bitmap = np.zeros(words, np.int64)
    bitmap[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return keys.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def maybe_in(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` may be in the bitmap."""
    flat = keys.reshape(-1).view(np.int64)
    at = np.arange(len(flat))
    for k in STEPS:
        slot = np.mod(flat[at], len(bitmap) * 64 - k)
        at = at[(bitmap[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) == 1]
    hit = np.zeros(len(flat), bool)
    hit[at] = True
    return hit.reshape(keys.shape)


def short_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket number above 32 bits of hash: long enough to find candidates, which are compared later."""
    return (hashes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def bucket_count(docs: DataFrame) -> int:
    """How many buckets the keys of ``docs`` need for each to fit a task, however large the table."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)


PACKED = "bucket long, keys binary"


def pack_keys(hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Rows of ``PACKED``: 64-bit hashes as ``short_keys`` of four bytes, by bucket, each at most twice.

    So a key held by every row costs no task more than any other.
    """
    keys = np.sort(short_keys(hashes, buckets))
    third = np.zeros(len(keys), bool)
    third[2:] = keys[2:] == keys[:-2]
    keys = keys[~third]
    cuts = np.searchsorted(keys >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
    packed, used = keys.astype(np.uint32), np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array([packed[cuts[k]:cuts[k + 1]].tobytes() for k in used], pa.binary())], ["bucket", "keys"])


def repeated_keys(packed: DataFrame) -> DataFrame:
    """``key``: the ``short_keys`` that all ``PACKED`` rows together hold twice or more."""
    def match(bucket: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(bucket.column("keys").to_pylist()), np.uint32))
        again = np.unique(keys[1:][keys[1:] == keys[:-1]]).astype(np.int64)
        return pa.table({"key": again + (bucket.column("bucket")[0].as_py() << 32)})

    return packed.groupBy("bucket").applyInArrow(match, "key long")
