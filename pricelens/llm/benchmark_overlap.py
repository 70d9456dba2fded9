"""Find benchmark passages in training documents, even with some words replaced.

A spaced seed hashes only some words of a window, in a fixed pattern, so a replaced word under a gap
changes nothing.  Seeds of documents are joined with seeds of the benchmark, and around each hit the
two texts are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.keyfilter import key_bitmap, maybe_in
from pricelens.llm.words import hashed_words, lists, mix
from pricelens.sources.storage import ensure_checkpoint_dir

# Which words of a window count (1). Eight of twelve each, so two windows agree by chance about never.
MASKS = ("111010110101", "110110011101", "101101101011")
SPAN = len(MASKS[0])


def seeds(words: np.ndarray) -> np.ndarray:
    """One row of seed hashes for each mask, one column for each start of a window."""
    starts = max(0, len(words) - SPAN + 1)
    out = np.zeros((len(MASKS), starts), np.uint64)
    for row, mask in enumerate(MASKS):
        out[row] = row + 1
        for k, used in enumerate(mask):
            if used == "1":
                out[row] = out[row] * np.uint64(0x9E3779B97F4A7C15) + words[k:k + starts]
    return mix(out)


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """``item_id, words, seeds``: word hashes of each item, and its seeds in order of mask, then start."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w for part in hashed_words(batch.column(1), lower=True) for _, w in part.texts()]
            yield pa.RecordBatch.from_arrays([batch.column(0), lists(words), lists([seeds(w).ravel() for w in words])],
                                             ["item_id", "words", "seeds"])

    return (benchmark.select("item_id", "text").filter("item_id is not null")
            .mapInArrow(sign, "item_id long, words array<long>, seeds array<long>"))


def longest_overlap(a: np.ndarray, b: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The longest aligned stretch with four fifths equal words: its start in ``a``, its length, and equal words in it.

    ``b`` begins at word ``shift`` of ``a``. The stretch begins and ends with an equal word.
    """
    low, high = max(0, shift), min(len(a), shift + len(b))
    equal = a[low:high] == b[low - shift:high - shift]
    at = np.flatnonzero(equal)
    if not len(at):
        return low, 0, 0
    # Four fifths are equal where the sum of +1 for equal and -4 for other words is not negative.
    sums = np.concatenate(([0], np.cumsum(np.where(equal, 1, -4))))
    lowest = np.minimum.accumulate(sums[at])
    starts = at[np.searchsorted(-lowest, -sums[at + 1])]  # the first start whose sum is no higher than the end's
    best = int(np.argmax(at + 1 - starts))
    start, end = int(starts[best]), int(at[best]) + 1
    return low + start, end - start, int(equal[start:end].sum())


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_words: int = 12) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) found in ``docs`` (``doc_id`` unique, ``text``).

    Returns one row for each document, item and place: ``doc_id``, ``item_id``, ``start`` (in words of the
    document), ``length`` and ``equal_words``.  A match has at least ``min_words`` words, four fifths of
    them equal after folding A-Z.  Items under ``SPAN`` words are too short to tell from chance and never
    match; NULL texts have no words; repeated items each match.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    items = benchmark_seeds(benchmark).checkpoint()
    flat = items.select("item_id", F.size("words").alias("size"), F.posexplode("seeds").alias("k", "seed")).select(
        "item_id", "seed", (F.col("k") % F.greatest(F.lit(1), F.col("size") - SPAN + 1)).alias("item_start"))
    maybe = key_bitmap(flat, "seed")
    surely = key_bitmap(flat.select(F.shiftrightunsigned("seed", 20).alias("seed")), "seed")
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, firsts, around, places, hits = [], [], [], [], []
            for part in hashed_words(batch.column(1), lower=True):
                found = seeds(part.hashes)
                ok = maybe_in(maybe.value, found) & maybe_in(surely.value, found >> np.uint64(20))
                mask, at = np.nonzero(ok)
                order = np.argsort(at, kind="stable")
                mask, at = mask[order], at[order]
                text = np.searchsorted(part.bounds, at, "right") - 1
                inside = at + SPAN <= part.bounds[text + 1]
                mask, at, text = mask[inside], at[inside], text[inside]
                if not len(at):
                    continue
                # Hits that an item could span share one stretch of the document.
                cuts = np.flatnonzero((np.diff(at) > longest) | (np.diff(text) > 0)) + 1
                for m, p, t in zip(np.split(mask, cuts), np.split(at, cuts), np.split(text, cuts)):
                    low = max(int(part.bounds[t[0]]), int(p[0]) - longest)
                    high = min(int(part.bounds[t[0] + 1]), int(p[-1]) + SPAN + longest)
                    rows.append(part.first + int(t[0]))
                    firsts.append(low - int(part.bounds[t[0]]))
                    around.append(part.hashes[low:high])
                    places.append(p - low)
                    hits.append(found[m, p])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(firsts, pa.int64()),
                                              lists(around), lists(places), lists(hits)], ["doc_id", "first", "words", "places", "seeds"])

    found = docs.select("doc_id", "text").mapInArrow(
        probe, "doc_id long, first long, words array<long>, places array<long>, seeds array<long>").checkpoint()
    aligned = (found.select("doc_id", "first", F.explode(F.arrays_zip("places", "seeds")).alias("hit"))
               .select("doc_id", "first", F.col("hit.places").alias("place"), F.col("hit.seeds").alias("seed"))
               .join(flat, "seed").select("doc_id", "first", "item_id", (F.col("place") - F.col("item_start")).alias("shift")).distinct())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = ["doc_id", "item_id", "start", "length", "equal_words"]
            rows = []
            for doc_id, first, item_id, shift, words, item in zip(*(c.to_pylist() for c in batch.columns)):
                start, length, equal = longest_overlap(np.array(words), np.array(item), shift)
                if length >= min_words:
                    rows.append((doc_id, item_id, first + start, length, equal))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 5)], names)

    return (aligned.join(found.select("doc_id", "first", "words"), ["doc_id", "first"])
            .join(items.select("item_id", F.col("words").alias("item")), "item_id")
            .select("doc_id", "first", "item_id", "shift", "words", "item")
            .mapInArrow(compare, "doc_id long, item_id long, start long, length long, equal_words long").distinct())


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    return docs.join(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
