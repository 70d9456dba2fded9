"""Near-duplicate documents by 64-bit fingerprints that differ in few bits.

Cut into a ring of segments, two fingerprints within the allowed distance always have a segment from
which the differences, added up segment by segment, never exceed their proportional share of that
distance.  A chain within its budget holds several equal segments near its start.  They are the keys
under which fingerprints meet; pairs whose chain goes over budget are dropped, the others compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.sources.storage import ensure_checkpoint_dir

WIDTH = 4  # words in a shingle
SEED = 42
SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
EQUAL = 3  # equal segments that make a key: 24 bits, so chance meetings stay rare in billions of fingerprints
CROWD = 4096  # fingerprints compared in one go; fuller keys are split
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, width: int = WIDTH) -> int:
    """One bit per majority among the hashes of all runs of ``width`` words, A-Z folded; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(width, len(words))
    starts = [0, *ends[:len(words) - width].tolist()]
    shingles = map(joined.__getitem__, map(slice, starts, (ends[width - 1:] - 1).tolist()))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(column, minlength=256) @ _BITS_OF_BYTE for column in hashes.T])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def budget(segments: int, distance: int) -> int:
    """How many bits may differ in the first ``segments`` of a chain."""
    return segments * distance // SEGMENTS


def chain_keys(distance: int) -> list[tuple[int, int]]:
    """``(start, mask)``: the equal segments to expect, one set at least for any pair within ``distance``.

    Of the first ``n`` segments at most ``budget(n)`` can differ, which says how late each equal one comes.
    """
    latest = [next(n for n in range(1, SEGMENTS + 1) if n - budget(n, distance) > k) - 1 for k in range(EQUAL)]
    places = [p for p in combinations(range(SEGMENTS), EQUAL) if all(a <= b for a, b in zip(p, latest))]
    segment = (1 << SEGMENT_BITS) - 1
    return [(start, sum(segment << SEGMENT_BITS * ((start + k) % SEGMENTS) for k in p)) for start in range(SEGMENTS) for p in places]


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs, turned so that their chain starts at the lowest bit, are within ``distance``."""
    differ = a ^ b
    half = SEGMENTS // 2 + 1
    near = np.bitwise_count(differ & np.uint64((1 << half * SEGMENT_BITS) - 1)) <= budget(half, distance)
    near[near] = np.bitwise_count(differ[near]) <= distance
    return near


def _spread(ids: np.ndarray, prints: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that hold together what is linked among ``prints``: each is reached once, not from all sides."""
    ends, others, left = [], [], np.arange(len(ids))
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            near = _near(prints[at], prints[left], distance)
            reached = left[near]
            if len(reached):
                ends.append(np.full(len(reached), ids[at]))
                others.append(ids[reached])
                todo += reached.tolist()
                left = left[~near]
    return ends, others


def fingerprint_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between rows of ``nodes`` (``id``, ``print``: different fingerprints), enough to join all that are near."""
    keys = chain_keys(distance)
    starts = F.array(*[F.lit(start) for start, _ in keys])
    masks = [F.col("print").bitwiseAND(F.lit(int(np.uint64(mask).astype(np.int64)))) for _, mask in keys]
    postings = nodes.select("id", "print", F.posexplode(F.array(*masks)).alias("way", "bits"))
    # Most keys have one fingerprint and end here. The counts are stored, so that a join with a hot key can be split.
    shared = postings.groupBy("way", "bits").agg(F.count("*").alias("n")).filter("n > 1").checkpoint()
    blocks = F.ceil(F.col("n") / CROWD).cast("int")
    met = (postings.join(shared, ["way", "bits"]).withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    crowds = (met.groupBy("way", "bits", F.least("block", "other"), F.greatest("block", "other"))
              .agg(F.collect_list("id").alias("ids"), F.collect_list("print").alias("prints"))
              .select(F.element_at(starts, F.col("way") + 1).alias("start"), "ids", "prints"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            ids = batch.column(1).flatten().to_numpy()
            prints = batch.column(2).flatten().to_numpy().view(np.uint64)
            turn = np.repeat(batch.column(0).to_numpy().astype(np.uint64) * np.uint64(SEGMENT_BITS), sizes)
            prints = prints >> turn | prints << (np.uint64(64) - turn & np.uint64(63))
            # Mostly all of a crowd are near its first member, which one pass over the batch finds.
            first = np.repeat(bounds[:-1], sizes)
            near = _near(prints[first], prints, distance)
            ends, others = [ids[first[near]]], [ids[near]]
            for k in np.flatnonzero(np.bincount(np.repeat(np.arange(len(sizes)), sizes)[~near], minlength=len(sizes))):
                crowd = slice(bounds[k], bounds[k + 1])
                if sizes[k] > 2:
                    more = _spread(ids[crowd], prints[crowd], distance)
                    ends += more[0]
                    others += more[1]
            a, b = np.concatenate(ends), np.concatenate(others)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return crowds.mapInArrow(link, "a long, b long").distinct()


def fingerprint_components(docs: DataFrame, distance: int = 4, width: int = WIDTH) -> DataFrame:
    """Group documents linked by fingerprints that differ in at most ``distance`` bits.

    ``docs`` needs ``doc_id`` (unique long) and ``text``; other columns are ignored, whatever their
    names.  Returns one row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links.  A bit is set when more than half of
    the hashes of all runs of ``width`` words have it.  Shorter texts are one run; NULL, empty and blank
    texts have the fingerprint zero and are linked like any other.
    """
    if not 0 <= distance < SEGMENTS - 2:
        raise ValueError(f"distance must be from 0 to {SEGMENTS - 3}")
    ensure_checkpoint_dir(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), width) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    signed = docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, print long").checkpoint()
    nodes = signed.groupBy("print").agg(F.min("doc_id").alias("id")).checkpoint()
    joined = connected_components(fingerprint_links(nodes, distance))
    groups = nodes.join(joined, "id", "left").select("print", F.coalesce("component_id", "id").alias("component_id")).checkpoint()
    return signed.join(groups, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
