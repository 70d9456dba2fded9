"""Near-duplicate documents by Jaccard similarity of their word shingles, with adaptive prefixes.

Two sets of shingles can only be similar if their rarest members overlap.  A document therefore posts
a prefix of its shingles, rarest first, and is compared with documents that share enough of them.
One shared shingle is enough for the shortest prefix; a prefix longer by ``k`` shingles needs ``k``
more shared ones.  Each document takes the length whose estimated work is least: unusual texts stay
short, texts made of common passages grow longer and meet fewer false candidates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.keyfilter import key_bitmap, maybe_in
from pricelens.llm.linking import SETS, linked_components, odd_slots, set_batch
from pricelens.llm.words import distinct, hashed_words, lists, mix, window_hashes
from pricelens.sources.storage import ensure_checkpoint_dir

COUNT_BITS = 17
COUNTS = 1 << COUNT_BITS
CHANCE = 0.01  # expected partners of a shingle that looks unique


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of the whole text when it is shorter."""
    if 0 < len(words) < width:
        return mix(window_hashes(words, len(words)) ^ np.uint64(len(words)))
    return window_hashes(words, width)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def frequency_table(docs: DataFrame, width: int) -> Broadcast:
    """What to expect of words and shingles by hash slot: two rows of ``COUNTS`` numbers, whatever the input.

    Chance meetings of a shingle follow from how common its words are: the product of the first row's
    entries.  Copied passages show as a shingle slot fuller than its neighbours: the second row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * COUNTS, np.int64)
        for batch in batches:
            for part in hashed_words(batch.column(0), lower=True):
                totals[:COUNTS] += np.bincount(_slots(part.hashes), minlength=COUNTS)
                totals[COUNTS:] += np.bincount(_slots(window_hashes(part.hashes, width)), minlength=COUNTS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["slot", "n"])

    rows = (docs.select("text").mapInArrow(count, "slot long, n long")
            .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(2 * COUNTS)
    counts[rows["slot"].to_numpy(np.int64)] = rows["n"].to_numpy(np.float64)
    words, items = counts.reshape(2, COUNTS)
    total, usual = max(1.0, words.sum()), np.median(items)
    return docs.sparkSession.sparkContext.broadcast(
        np.stack([words / total * total ** (1 / width), items - usual - 5 * np.sqrt(usual) - 1]))


def expected_postings(words: np.ndarray, items: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Roughly how many other texts hold each shingle of a text with these words."""
    share, copies = table[0][_slots(words)], table[1][_slots(items)]
    chance = np.ones(len(items))
    for k in range(len(words) - len(items) + 1):
        chance *= share[k:k + len(items)]
    return np.maximum(chance, copies)


def prefix(items: np.ndarray, expected: np.ndarray, percent: int) -> tuple[np.ndarray, int, int, float]:
    """The shingles to post, the set's size, how many a partner must share, and how common they are.

    A partner shares at least ``needed`` of the set.  Of those, the ``k`` rarest lie among the
    ``size - needed + k`` rarest shingles of either set.
    """
    order = np.lexsort((items, expected))
    new = np.ones(len(items), bool)
    new[1:] = items[order[1:]] != items[order[:-1]]
    order = order[new]
    size = len(order)
    if 100 * size < percent * (size + 1):  # too small for any partner but an equal set
        return items[:0], size, 1, 0.0
    needed = -(-percent * size // 100)
    extra = 2 ** np.arange(max(3, size // 8).bit_length())
    extra = extra[extra <= needed]
    met = np.cumsum(expected[order] + CHANCE)[size - needed + extra - 1]
    work = size - needed + extra + met * (1 + size / 10 / extra)  # postings, and comparisons of whole sets
    best = int(extra[np.argmin(work)])
    length = size - needed + best
    return items[order[:length]], size, best, float(expected[order[:length]].mean())


def document_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` (unique long) and ``text``; other columns are ignored, whatever their
    names.  Returns one row per document: ``doc_id``, ``n_shingles`` (distinct shingles) and
    ``component_id``, the smallest ``doc_id`` reachable over links.  A-Z are folded to lower case.
    NULL, empty and blank texts have no shingles and are linked with nothing; texts shorter than
    ``width`` words are one shingle.  Equal sets are compared once.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select("doc_id", "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for part in hashed_words(batch.column(1), lower=True):
                for _, words in part.texts():
                    items = distinct(shingles(words, width))
                    sizes.append(len(items))
                    keys.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest() if len(items) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary())],
                                             ["doc_id", "n_shingles", "same"])

    signed = docs.mapInArrow(sign, "doc_id long, n_shingles long, same binary").checkpoint()
    classes = signed.filter("same is not null").groupBy("same").agg(F.min("doc_id").alias("id"))
    table = frequency_table(docs, width)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, sizes, required, pull, parity = [], [], [], [], [], []
            for part in hashed_words(batch.column(1), lower=True):
                for row, words in part.texts():
                    items = shingles(words, width)
                    chosen, size, share, common = prefix(items, expected_postings(words, items, table.value), percent)
                    if len(chosen):
                        rows.append(row)
                        keys.append(chosen)
                        sizes.append(size)
                        required.append(share)
                        pull.append(common)
                        parity.append(odd_slots(distinct(items))[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), lists(keys), pa.array(sizes, pa.int64()),
                 pa.array(required, pa.int32()), pa.array(pull, pa.float64()), lists(parity)],
                ["id", "keys", "size", "required", "pull", "parity"])

    members = (docs.mapInArrow(post, "id long, keys array<long>, size long, required int, pull double, parity array<long>")
               .join(classes.select("id"), "id", "left_semi").checkpoint())

    def load_sets(ids: DataFrame) -> DataFrame:
        wanted = key_bitmap(ids, "id")

        def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(pa.array(maybe_in(wanted.value, batch.column(0).to_numpy())))
                sets = [distinct(shingles(words, width)) for part in hashed_words(batch.column(1), lower=True)
                        for _, words in part.texts()]
                yield set_batch(batch.column(0), sets)

        return docs.mapInArrow(load, SETS)

    linked = linked_components(members, load_sets, percent)
    groups = classes.join(linked, "id", "left").select("same", F.coalesce("component_id", "id").alias("component_id"))
    return (signed.join(groups, "same", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-copies: of each group of linked documents the smallest ``doc_id`` stays."""
    groups = document_components(docs, width, percent)
    return docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
