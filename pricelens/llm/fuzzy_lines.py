"""Remove lines that are nearly the same as an earlier line anywhere in the corpus.

Lines are sets of character shingles.  MinHash signatures cut into bands bring lines of high similarity
together, their exact Jaccard similarity decides, and of each connected group one line stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.families import family_components
from pricelens.llm.keyfilter import bucket_count, key_bitmap, maybe_in, short_keys
from pricelens.llm.linking import odd_slots
from pricelens.llm.tables import stored
from pricelens.llm.words import distinct, mix
from pricelens.sources.storage import ensure_checkpoint_dir

SHINGLE = 5  # one changed character leaves lines of 49 characters or more similar
BANDS, ROWS = 19, 6  # finds a pair of similarity 0.8 with probability 0.997
SLICE_CHARACTERS = 1 << 17  # what fits a core's cache is hashed faster
PAIRS_AT_ONCE = 2048
MOST_BUCKETS = 1 << 16  # bucket, key and mark fit 64 bits
SKETCH_SLOTS = 1024  # long lines fill fewer slots, and then unlike pairs pass
BROADCAST_LINES = 500_000  # 16 bytes each
BROADCAST_DROPS = 4_000_000  # 8 bytes each
_PLACES = np.random.default_rng(5).integers(1, 1 << 62, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _line_hashes(lines: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shingle hashes of consecutive lines: number of the first line, hashes, where each line begins.

    A line shorter than a shingle is one shingle by itself, so every line that is not empty has some.
    """
    first = 0
    while first < len(lines):
        last, size = first, 0
        while last < len(lines) and (size < SLICE_CHARACTERS or last == first):
            size += max(len(lines[last]), SHINGLE)
            last += 1
        codes = np.frombuffer("".join(x.ljust(SHINGLE, "\0") for x in lines[first:last]).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.array([max(len(x), SHINGLE) for x in lines[first:last]])
        ends = np.cumsum(lengths)
        inside = np.ones(len(codes), bool)
        for k in range(1, SHINGLE):
            inside[ends - k] = False
        wide, starts = codes.astype(np.uint64), len(codes) - SHINGLE + 1
        sums = np.zeros(starts, np.uint64)
        for k, weight in enumerate(_PLACES):
            sums += wide[k:k + starts] * weight
        yield first, mix(sums[inside[:starts]]), np.concatenate(([0], np.cumsum(lengths - SHINGLE + 1)))
        first = last


def _bands(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The band keys of each line: equal for lines whose smallest hashes agree in a whole band; the last one stands for all bands."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    mixed = np.empty_like(short)  # memory asked for again and again costs as much as the work in it
    lowest = np.empty((BANDS * ROWS, len(starts)), np.uint32)
    for m, low in zip(_MULTIPLIERS, lowest):
        np.minimum.reduceat(np.multiply(short, m, out=mixed), starts, out=low)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(starts), axis=1)
    for r in range(ROWS):
        keys = mix(keys ^ lowest[r::ROWS].astype(np.uint64)) + np.uint64(1)
    return np.concatenate((keys, mix(keys.sum(axis=0, dtype=np.uint64))[None])).T.copy()


def _short_bands(bands: np.ndarray, buckets: int) -> np.ndarray:
    """``short_keys`` of bands; those that stand for all bands have buckets of their own, behind the others."""
    keys = short_keys(bands, buckets)
    keys[:, BANDS] += np.uint64(buckets << 32)
    return keys


def _facts(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many different shingles each line has, and their ``odd_slots``."""
    lines = len(bounds) - 1
    room = np.uint64(63 - lines.bit_length())  # bits of hash left beside the number of the line
    owner = np.repeat(np.arange(lines, dtype=np.uint64), np.diff(bounds))
    members = distinct(owner << room | hashes & ((np.uint64(1) << room) - np.uint64(1)))
    owner = (members >> room).astype(np.int64)
    return np.bincount(owner, minlength=lines), odd_slots(members, owner, lines, SKETCH_SLOTS)


def _line_id(line: str) -> int:
    """The same number for equal lines."""
    return int.from_bytes(blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _split(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(values.view(np.int64)))


def shared_bands(docs: DataFrame, buckets: int) -> DataFrame:
    """``key``: the ``_short_bands`` that different lines share.

    Equal lines share the key that stands for all bands, and need no other: a mark of 16 bits beside each band
    key tells their bands from those of other lines.
    """
    def pack(marked: np.ndarray, first: int) -> pa.RecordBatch:
        # Two different marks say that a key is shared, however many lines of the batch hold it.
        third = np.zeros(len(marked), bool)
        third[2:] = marked[2:] >> np.uint64(16) == marked[:-2] >> np.uint64(16)
        marked = marked[~third]
        cuts = np.searchsorted(marked >> np.uint64(48), np.arange(buckets + 1, dtype=np.uint64))
        used = np.flatnonzero(np.diff(cuts))
        columns = [(marked >> np.uint64(16)).astype(np.uint32), marked.astype(np.uint16)]
        return pa.RecordBatch.from_arrays([pa.array(used + first), *(pa.array([c[cuts[k]:cuts[k + 1]].tobytes() for k in used], pa.binary()) for c in columns)],
                                          ["bucket", "keys", "marks"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [line for text in batch.column(0).to_pylist() for line in (text or "").split("\n") if line and not line.isspace()]
            if lines:
                bands = np.concatenate([_bands(hashes, bounds[:-1]) for _, hashes, bounds in _line_hashes(lines)])
                marks = mix(bands[:, :BANDS] ^ bands[:, BANDS:]) >> np.uint64(48)
                yield pack(distinct((short_keys(bands[:, :BANDS], buckets) << np.uint64(16) | marks).ravel()), 0)
                yield pack(np.sort(short_keys(bands[:, BANDS], buckets)) << np.uint64(16), buckets)

    def match(bucket: pa.Table) -> pa.Table:
        at = bucket.column("bucket")[0].as_py()
        keys, marks = (np.frombuffer(b"".join(bucket.column(c).to_pylist()), t).astype(np.uint64) for c, t in (("keys", np.uint32), ("marks", np.uint16)))
        marked = keys << np.uint64(16) | marks
        keys = (distinct(marked) if at < buckets else np.sort(marked)) >> np.uint64(16)
        return pa.table({"key": np.unique(keys[1:][keys[1:] == keys[:-1]]).astype(np.int64) + (at << 32)})

    return docs.select("text").mapInArrow(sign, "bucket long, keys binary, marks binary").groupBy("bucket").applyInArrow(match, "key long")


def lines_with_company(docs: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, line, id, size, keys, parity, text``: the lines that share a band with another one, and which bands.

    Of equal lines in a batch only the first has its keys, parity and text.  Most lines of a corpus resemble no other.  They are found by their band keys, which are computed
    twice rather than stored, as they take more room than the text.
    """
    keys = shared_bands(docs, buckets).checkpoint()
    shared = key_bitmap(keys, "key", keys.count())

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc_id, at, line) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns))
                     for at, line in enumerate((text or "").split("\n")) if line and not line.isspace()]
            chosen, facts = [], []
            for first, hashes, bounds in _line_hashes([line for _, _, line in found]):
                bands = _bands(hashes, bounds[:-1])
                hit = maybe_in(shared.value, _short_bands(bands, buckets))
                rows = np.flatnonzero(hit.any(axis=1))
                if not len(rows):
                    continue
                wanted = np.repeat(hit.any(axis=1), np.diff(bounds))
                sizes, parity = _facts(hashes[wanted], np.concatenate(([0], np.cumsum(np.diff(bounds)[rows]))))
                chosen += [found[first + k] for k in rows.tolist()]
                facts.append((sizes, hit[rows].sum(axis=1), bands[hit], parity))
            if not chosen:
                continue
            doc_ids, at, texts = zip(*chosen)
            ids = [_line_id(line) for line in texts]
            home: dict[int, tuple[int, int]] = {}
            for i, place in zip(ids, zip(doc_ids, at)):
                home[i] = min(place, home.get(i, place))
            at_home = np.array([home[i] == place for i, place in zip(ids, zip(doc_ids, at))])
            sizes, counts, keys, parity = (np.concatenate(c) for c in zip(*facts))
            keys, counts = keys[np.repeat(at_home, counts)], counts * at_home
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(at, pa.int64()), pa.array(ids, pa.int64()), pa.array(sizes),
                 _split(counts, keys), _split(at_home * parity.shape[1], parity[at_home].ravel()), pa.array(texts, pa.string(), mask=~at_home)],
                ["doc_id", "line", "id", "size", "keys", "parity", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        choose, "doc_id long, line long, id long, size long, keys array<long>, parity array<long>, text string")


def _similar(a: list[str], b: list[str], percent: int) -> np.ndarray:
    """Which pairs of lines have shingle sets with a Jaccard similarity of ``percent`` / 100."""
    room = np.uint64(64 - max(1, len(a).bit_length()))  # bits of hash left beside the number of the pair

    def members(lines: list[str]) -> np.ndarray:
        parts = []
        for first, hashes, bounds in _line_hashes(lines):
            owner = np.repeat(np.arange(first, first + len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
            parts.append(distinct(owner << room | hashes >> (np.uint64(64) - room)))
        return np.concatenate(parts)

    both = np.sort(np.concatenate((members(a), members(b))))
    shared = np.bincount((both[1:][both[1:] == both[:-1]] >> room).astype(np.int64), minlength=len(a))
    total = np.bincount((both >> room).astype(np.int64), minlength=len(a))
    return shared * (100 + percent) >= total * percent


def similar_lines(pairs: DataFrame, load_texts: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Pairs ``a, b`` of line ids that are similar; their shingles exist only while they are compared."""
    pairs = pairs.checkpoint()
    texts = load_texts(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, PAIRS_AT_ONCE) for k in range(0, whole.num_rows, PAIRS_AT_ONCE)):
                near = pa.array(_similar(batch.column(2).to_pylist(), batch.column(3).to_pylist(), percent))
                yield batch.select(["a", "b"]).filter(near)

    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(end), F.col("text").alias(f"line_{end}")), end)
    return pairs.select("a", "b", "line_a", "line_b").mapInArrow(compare, "a long, b long")


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, drop``: the numbers of the lines that repeat an earlier one, for documents that have any."""
    ensure_checkpoint_dir(docs.sparkSession)
    buckets = min(bucket_count(docs), MOST_BUCKETS)
    rows = stored(lines_with_company(docs, buckets), "line-places").withColumn("place", F.struct("doc_id", "line"))
    # Variants gather around the line they were made from, which mostly is the one repeated most often.
    lines = stored(rows.groupBy("id").agg(F.min("place").alias("first"), F.count("*").alias("n"), F.first("size").alias("size"),
                                          *[F.first(F.when(F.size("keys") > 0, F.col(c)), ignorenulls=True).alias(c) for c in ("keys", "parity")])
                   .withColumn("pull", F.least("n", F.lit(1 << 30)).cast("int")), "lines")

    def load_texts(ids: DataFrame) -> DataFrame:
        # A text is read where the line stands first: its id and the document's make one key.
        homes = lines.join(ids, "id", "left_semi").select("id", "first.doc_id").checkpoint()
        n = homes.count()
        wanted = key_bitmap(homes.select(F.col("id").bitwiseXOR(F.col("doc_id")).alias("key")), "key", n)
        few = n <= BROADCAST_LINES

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(maybe_in(wanted.value, batch.column(0).to_numpy() ^ batch.column(1).to_numpy())))

        return (rows.select("id", "doc_id", "text").filter("text is not null").mapInArrow(choose, "id long, doc_id long, text string")
                .join(F.broadcast(homes) if few else homes, ["id", "doc_id"], "left_semi").drop("doc_id"))

    groups = family_components(lines, lambda pairs: similar_lines(pairs, load_texts, percent), percent, buckets)
    owned = lines.select("id", "first", "n").join(groups, "id", "left").withColumn("group", F.coalesce("component_id", "id"))
    keep = owned.groupBy("group").agg(F.min("first").alias("keep"), F.sum("n").alias("lines")).filter("lines > 1")
    again = owned.join(keep, "group").select("id", "keep")
    return (rows.select("id", "place").join(again, "id").filter(F.col("place") != F.col("keep"))
            .groupBy(F.col("place.doc_id").alias("doc_id")).agg(F.collect_list("place.line").alias("drop")))


def remove_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without lines that are similar to an earlier one (by ``doc_id``, then line).

    ``docs`` needs ``doc_id`` (unique long) and ``text``; all its columns are returned, ``n_chars``, if
    there, fitted to the new text, and the number of removed lines as ``n_lines_removed``, which replaces a
    column of that name.  Lines are
    similar when their sets of 5-character shingles reach a Jaccard similarity of ``percent`` / 100;
    shorter lines only when equal.  Blank lines and NULL texts are left as they are; a document all of
    whose lines are repeats keeps an empty text.
    """
    drops = stored(repeated_lines(docs, percent).withColumnRenamed("drop", "_drop"), "repeated-lines")
    # While few lines go, their numbers are sent to the documents; otherwise both are dealt by document.
    if (drops.agg(F.sum(F.size("_drop") + 2)).first()[0] or 0) <= BROADCAST_DROPS:
        drops = F.broadcast(drops)
    left = F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("_drop", k.cast("long")))
    out = docs.join(drops, "doc_id", "left").withColumn(
        "text", F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_drop").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long")))
    return out.select(*[c for c in docs.columns if c != "n_lines_removed"], F.coalesce(F.size("_drop"), F.lit(0)).alias("n_lines_removed"))
