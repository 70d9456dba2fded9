"""Pack tokenized documents into fixed-length training sequences with as little padding as possible.

Only the histogram of lengths decides how sequences are filled, and it has no more entries than a
sequence has tokens.  Patterns of two or three lengths that fill a sequence exactly are fitted to the
histogram by non-negative least squares and rounded; what is left is packed by best fit.
"""

from __future__ import annotations

import base64
import json
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.numbering import number_within

# How a byte-level BPE of this kind cuts text before merging bytes.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 1_000_000
FIT_ROUNDS = 200


class _OddSpacing(Exception):
    """A word cannot be encoded on its own."""


def byte_level_pieces(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a vocabulary that writes printable bytes as themselves and others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(other)}
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for name, k in vocabulary.items():
        pieces[k] = bytes(value[c] for c in name) if all(c in value for c in name) else name.encode()
    return pieces


class TokenIds(dict):
    """Token ids of words as little-endian bytes, remembered so that common words are encoded once.

    Between two visible characters, a single space or line break is always a cut, so the ids of a text
    are those of its words one after another.  Texts spaced in any other way are encoded whole.
    """

    START, BREAK = "\1", "\2"  # stand before the first word and the first word of a line

    def __init__(self, path: str):
        import tiktoken

        added: dict[str, int] = {}
        if path.endswith(".json"):
            with open(path, encoding="utf-8") as file:
                tokenizer = json.load(file)
            added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
            ids = {name: k for name, k in tokenizer["model"]["vocab"].items() if name not in added}
            ranks = {piece: k for k, piece in enumerate(byte_level_pieces(ids)) if piece}
        else:
            with open(path, "rb") as lines:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.added = tuple(added)
        self.encoding = tiktoken.Encoding(path, pat_str=CUTS, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str) -> bytes:
        whole = any(map(text.__contains__, self.added))
        return array("I", self.encoding.encode(text, allowed_special="all") if whole else self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        lead = {self.START: "", self.BREAK: "\n"}.get(word[:1], " ")
        visible = word if lead == " " else word[1:]
        if not visible or visible[0].isspace() or visible[-1].isspace():
            raise _OddSpacing
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode(lead + visible)
        return ids

    def of(self, text: str) -> bytes:
        if self.START not in text and self.BREAK not in text:
            try:
                return b"".join(map(self.__getitem__, (self.START + text.replace("\n", " " + self.BREAK)).split(" ")))
            except _OddSpacing:
                pass
        return self.encode(text)


_loaded: dict[str, TokenIds] = {}


def token_ids(path: str) -> TokenIds:
    """The encoder of a tokenizer file, loaded once in each Python process."""
    if path not in _loaded:
        _loaded[path] = TokenIds(path)
    return _loaded[path]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32``.

    A document is its ids and ``end_id``.  Longer ones are cut into pieces of ``capacity``; the first
    piece takes what is over.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encoder.of(text or "") + end
                cuts = [0, *range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def exact_patterns(counts: np.ndarray) -> np.ndarray:
    """All pairs and triples of present lengths that fill a sequence, largest first; 0 stands for none."""
    capacity = len(counts) - 1
    present = np.flatnonzero(counts[:capacity])
    a, b = np.meshgrid(present, present, indexing="ij")
    c = capacity - a - b
    keep = (a >= b) & (b >= c) & (c >= 0) & ((c == 0) | (counts[np.maximum(c, 0)] > 0))
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by accelerated projected gradient."""
    target = counts.astype(float)
    target[[0, -1]] = 0
    used = np.bincount(patterns.ravel(), minlength=len(counts)).astype(float)
    used[0] = 0
    step = 1 / max(1.0, 3 * used.max())
    x = y = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(FIT_ROUNDS):
        fitted = sum(np.bincount(column, y, len(counts)) for column in patterns.T)
        short = target - fitted
        short[0] = 0
        new = np.maximum(0, y + step * short[patterns].sum(axis=1))
        following = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        x, y, momentum = new, new + (momentum - 1) / following * (new - x), following
    return x


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """``(repeats, lengths)``: how to fill sequences so that each piece of the histogram is used once.

    ``counts[n]`` is the number of pieces of length ``n``; the last entry is a full sequence.
    """
    left, plan = counts.astype(np.int64).copy(), []
    capacity = len(left) - 1
    if left[capacity]:
        plan.append((int(left[capacity]), [capacity]))
        left[capacity] = 0
    patterns = exact_patterns(left)
    if len(patterns):
        for pattern, repeats in zip(patterns.tolist(), fit_repeats(patterns, left).tolist()):
            lengths = [n for n in pattern if n]
            n = min(int(repeats), *(int(left[k]) // lengths.count(k) for k in set(lengths)))
            if n:
                plan.append((n, lengths))
                left[lengths] -= [n * lengths.count(k) for k in lengths]
    open_ = np.flatnonzero(left).tolist()
    while open_:
        gap, lengths, spare = capacity, [], left.copy()
        while (at := bisect_right(open_, gap)) and gap:
            while at and not spare[open_[at - 1]]:
                at -= 1
            if not at:
                break
            lengths.append(open_[at - 1])
            spare[lengths[-1]] -= 1
            gap -= lengths[-1]
        n = min(int(left[k]) // lengths.count(k) for k in set(lengths))
        plan.append((n, lengths))
        for k in lengths:
            left[k] -= n
        open_ = [k for k in open_ if left[k]]
    return plan


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` (unique long) and ``text``; other columns are ignored, whatever their
    names.  ``tokenizer`` is a byte-level BPE that every worker can read: a ``tokenizers`` file (``.json``)
    whose ids are its ranks, or a plain rank file.  The first reads its added tokens, such as an end marker, in
    texts as well; a rank file has none.
    Returns one row per piece: ``doc_id``, ``piece``, ``start`` and ``length`` (its span in the
    document's ids), ``ids_crc32``, and its place, ``sequence_id`` and ``offset``.  NULL and empty texts
    are just the end token; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = number_within(token_pieces(docs, tokenizer, end_id, capacity), "length", "rank").checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").agg(F.count("*")).collect():  # at most ``capacity`` rows
        counts[length] = n

    taken, runs, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for repeats, lengths in plan_sequences(counts):
        offset = 0
        for length in lengths:
            runs.append((length << 44 | int(taken[length]), sequence - int(taken[length]), offset))
            taken[length] += repeats
            offset += length
        sequence += repeats
    places = spark.sparkContext.broadcast(np.array(sorted(runs), np.int64).reshape(-1, 3))

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, base, offset = places.value.T
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            run = np.searchsorted(first, batch.column("length").to_numpy() << 44 | rank, "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(base[run] + rank), pa.array(offset[run])],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])

    return pieces.mapInArrow(put, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                  "sequence_id long, offset long")
