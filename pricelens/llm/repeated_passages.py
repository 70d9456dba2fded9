"""Remove passages that an earlier document already holds, word for word.

Every document is cut into blocks of half a passage that do not overlap, and each block is an anchor.
All runs of words of that length, at every position, probe the anchors.  A repeated passage covers at
least one whole anchor of either document, so only text around anchors found elsewhere is looked at
further: there, hits grow to maximal repeats by comparing every full-length window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.keyfilter import key_bitmap, maybe_in, short_keys
from pricelens.llm.words import Words, hashed_words, lists, window_hashes
from pricelens.sources.storage import ensure_checkpoint_dir


def _windows(part: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the windows that lie inside one text, their offset in it, and their hashes."""
    lengths = np.diff(part.bounds)
    place = np.arange(len(part.hashes)) - np.repeat(part.bounds[:-1], lengths)
    starts = np.flatnonzero(place + width <= np.repeat(lengths, lengths))
    return starts, place[starts], window_hashes(part.hashes, width)[starts]


def repeated_anchors(docs: DataFrame, width: int) -> DataFrame:
    """Short keys of all anchors that also occur at another place of the corpus.

    Each batch sends its different keys once, four bytes each, so a passage held by every document
    costs no task more than any other.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, anchors = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
            for part in hashed_words(batch.column(0)):
                _, place, hashes = _windows(part, width)
                keys.append(short_keys(hashes, buckets))
                anchors.append(place % width == 0)
            keys, anchors = np.concatenate(keys), np.concatenate(anchors)
            # A key's lowest bit is given up to mark anchors, which then sort behind plain windows.
            marked = np.sort(keys & ~np.uint64(1) | anchors)
            plain = marked >> np.uint64(1)
            last = np.ones(len(plain), bool)
            last[:-1] = plain[1:] != plain[:-1]
            several = np.zeros(len(plain), bool)
            several[1:] = ~last[:-1]
            ends = np.flatnonzero(last)
            found, here = marked[ends], several[ends] & (marked[ends] & np.uint64(1) == 1)
            cuts = np.searchsorted(found >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
            packed = found.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(buckets)), pa.array([packed[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                 pa.array([packed[a:b][here[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["bucket", "keys", "sure"])

    def match(bucket: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(bucket.column("keys").to_pylist()), np.uint32))
        plain = keys >> np.uint32(1)
        same = np.flatnonzero(plain[1:] == plain[:-1])
        met = same[keys[same + 1] & np.uint32(1) == 1]
        sure = np.frombuffer(b"".join(bucket.column("sure").to_pylist()), np.uint32) >> np.uint32(1)
        found = np.unique(np.concatenate((plain[met], sure))).astype(np.int64)
        return pa.table({"key": found + (bucket.column("bucket")[0].as_py() << 31)})

    return (docs.select("text").mapInArrow(probe, "bucket long, keys binary, sure binary")
            .groupBy("bucket").applyInArrow(match, "key long"))


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, starts``: where windows of ``width`` words start that a smaller ``doc_id`` also holds."""
    half = width // 2
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchors = key_bitmap(repeated_anchors(docs, half), "key")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, firsts, runs = [], [], []
            for part in hashed_words(batch.column(1)):
                starts, place, hashes = _windows(part, half)
                block = place % half == 0
                met = maybe_in(anchors.value, short_keys(hashes[block], buckets) >> np.uint64(1))
                near = np.zeros(len(part.hashes) + 1, np.int32)  # windows that hold a whole anchor found elsewhere
                at = starts[block][met]
                np.add.at(near, np.maximum(at - (width - half), 0), 1)
                np.add.at(near, at + 1, -1)
                starts, place, hashes = _windows(part, width)
                chosen = np.flatnonzero(np.cumsum(near)[starts] > 0)
                if not len(chosen):
                    continue
                cuts = np.flatnonzero(np.diff(starts[chosen]) != 1) + 1
                for run in np.split(chosen, cuts):
                    rows.append(part.first + int(np.searchsorted(part.bounds, starts[run[0]], "right")) - 1)
                    firsts.append(int(place[run[0]]))
                    runs.append(hashes[run])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(firsts, pa.int64()),
                                              lists(runs)], ["doc_id", "first", "hashes"])

    windows = (docs.select("doc_id", "text").mapInArrow(extend, "doc_id long, first long, hashes array<long>").checkpoint()
               .select("doc_id", "first", F.posexplode("hashes").alias("k", "window")))
    earliest = (windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                .filter("low < high").select("window", "low"))
    return (windows.join(earliest, "window").filter("doc_id > low")
            .groupBy("doc_id").agg(F.collect_list((F.col("first") + F.col("k")).cast("int")).alias("starts")))


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Drop every word covered by ``width`` consecutive words that also stand in an earlier document.

    ``docs`` needs ``doc_id`` (unique long) and ``text``; other columns are ignored, whatever their
    names.  Earlier means a smaller ``doc_id``; windows are judged on the texts as given, so a passage
    survives in the first document that holds it.  Returns one row per document: ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the words that stay joined by one space.  NULL and blank
    texts have no words and give an empty text; repeats inside one document are left alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    repeats = repeated_windows(docs, width).checkpoint()
    affected = key_bitmap(repeats, "doc_id")
    schema = "doc_id long, n_words long, n_removed long, text string"

    def part_of(hit: bool):
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(maybe_in(affected.value, batch.column(0).to_numpy()) == hit))
        return choose

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            columns = batch.to_pydict()
            for text, starts in zip(columns["text"], columns.get("starts") or [None] * batch.num_rows):
                words = (text or "").encode().split()
                counts.append(len(words))
                if starts:
                    edges = np.zeros(len(words) + 1, np.int32)
                    np.add.at(edges, np.array(starts), 1)
                    np.add.at(edges, np.array(starts) + width, -1)
                    words = [w for w, covered in zip(words, np.cumsum(edges)[:-1] > 0) if not covered]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut(part_of(False)(batches))

    touched = docs.mapInArrow(part_of(True), "doc_id long, text string").join(repeats, "doc_id", "left")
    return docs.mapInArrow(untouched, schema).union(touched.mapInArrow(cut, schema))
