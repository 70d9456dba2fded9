"""Align the tokens of two tokenizers over the same texts, and find which tokens usually stand for each other.

Both tokenizers cut the same bytes.  As-of merges find, for every token of either side, the token of the
other side that covers its start; together they give all overlaps.  Where two tokens start at the same byte,
those before them ended together, and a new group begins.  Tokens of one group are linked.  How many
documents link two tokens is counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import uuid
from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.packing import byte_level_pieces
from pricelens.llm.words import lists
from pricelens.sources.storage import ensure_checkpoint_dir

CACHED_WORDS = 500_000
SLICE_CHARACTERS = 1 << 20
ID_BITS = 21  # three numbers of this size fit a long
CHUNK_BITS = 11  # documents whose counts are looked up together: 2048
BIG_GROUP = 64  # links; equal tokens of bigger groups are counted before they are paired

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, n_links long, groups_sha256 string, "
           "pairs array<long>, links array<long>")
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, n_links long, n_best long, count_sum long, groups_sha256 string"


class _OddSpacing(Exception):
    """A word cannot be encoded on its own."""


class Encoder(dict):
    """Ids of a tokenizer for a space and a text, remembered by word, and the bytes of each id.

    A single space between visible characters always starts a token, so such texts are encoded word by word.
    """

    def __init__(self, encode: Callable[[str], list[int]], pieces: list[bytes]):
        self.encode, self.pieces = encode, pieces
        self.sizes = np.array([len(p) for p in pieces], np.int64)

    def whole(self, text: str) -> bytes:
        """The ids as 32-bit numbers; none when their bytes are not those of the text."""
        ids = self.encode(text)
        same = b"".join(map(self.pieces.__getitem__, ids)) == b" " + text.encode()
        return array("i", ids if same else []).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _OddSpacing
        ids = self.whole(word)
        if not ids:
            raise _OddSpacing
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        try:
            return b"".join(map(self.__getitem__, text.split(" ")))
        except _OddSpacing:
            return self.whole(text)


def byte_level_encoder(path: str) -> Encoder:
    """A byte-level BPE in a ``tokenizers`` file; names of special tokens in a text are ordinary text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return Encoder(lambda text: tokenizer.encode(" " + text, add_special_tokens=False).ids, byte_level_pieces(tokenizer.get_vocab()))


def piece_encoder(path: str) -> Encoder:
    """A sentencepiece model, which puts a space before the text by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    pieces = [bytes([int(n[3:5], 16)]) if model.is_byte(k) else n.replace("▁", " ").encode() for k, n in enumerate(names)]
    return Encoder(model.encode, pieces)


_loaded: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, ``.json`` or ``.model``, loaded once in each Python process."""
    if path not in _loaded:
        _loaded[path] = (byte_level_encoder if path.endswith(".json") else piece_encoder)(path)
    return _loaded[path]


class Side(NamedTuple):
    """One tokenizer's tokens of several documents in a row."""

    ids: np.ndarray
    doc: np.ndarray
    start: np.ndarray  # in bytes, counted through all documents


def side_of(encoded: list[bytes], sizes: np.ndarray) -> Side:
    ids = np.frombuffer(b"".join(encoded), np.int32).astype(np.int64)
    lengths = sizes[ids]
    return Side(ids, np.repeat(np.arange(len(encoded)), [len(e) // 4 for e in encoded]), np.cumsum(lengths) - lengths)


def covering(tokens: Side, others: Side) -> np.ndarray:
    """For each token, the number of the other side's token that covers its first byte."""
    left = pd.DataFrame({"start": tokens.start, "doc": tokens.doc})
    right = pd.DataFrame({"start": others.start, "doc": others.doc, "at": np.arange(len(others.ids))})
    return pd.merge_asof(left, right, on="start", by="doc")["at"].to_numpy(np.int64)


def _counted(group: np.ndarray, ids: np.ndarray, big: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens by group, each with a count: equal tokens of a ``big`` group are one row."""
    inside = big[group]
    if not inside.any():
        return group, ids, np.ones(len(ids), np.int64)
    keys, n = np.unique(group[inside] << ID_BITS | ids[inside], return_counts=True)
    group = np.concatenate((group[~inside], keys >> ID_BITS))
    order = np.argsort(group, kind="stable")
    ids = np.concatenate((ids[~inside], keys & (1 << ID_BITS) - 1))
    return group[order], ids[order], np.concatenate((np.ones(len(inside) - inside.sum(), np.int64), n))[order]


def linked_pairs(a: Side, b: Side, group_a: np.ndarray, group_b: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """``document, a, b`` as one number for each linked pair of ids, in ascending order, and its number of links."""
    doc_of = np.zeros(groups, np.int64)
    doc_of[group_a] = a.doc
    big = np.bincount(group_a, minlength=groups) * np.bincount(group_b, minlength=groups) > BIG_GROUP
    (ga, ia, na), (gb, ib, nb) = _counted(group_a, a.ids, big), _counted(group_b, b.ids, big)
    partners = np.bincount(gb, minlength=groups)
    first = np.cumsum(partners) - partners
    times = partners[ga]
    left = np.repeat(np.arange(len(ga)), times)
    right = first[ga[left]] + np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times)
    keys = (doc_of[ga[left]] << ID_BITS | ia[left]) << ID_BITS | ib[right]
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
    return keys[new], np.add.reduceat((na[left] * nb[right])[order], new) if len(new) else keys


def align(encoded_a: list[bytes], encoded_b: list[bytes], a_sizes: np.ndarray, b_sizes: np.ndarray, texts: list[bytes]) -> dict:
    """Columns of ``ALIGNED``, without the ids, for documents whose tokens of both sides have the same bytes.

    ``texts`` holds each number after a comma, then after a semicolon, then after a bar.
    """
    a, b = side_of(encoded_a, a_sizes), side_of(encoded_b, b_sizes)
    docs, names = len(encoded_a), len(texts) // 3
    new_a, new_b = (x.start == y.start[covering(x, y)] for x, y in ((a, b), (b, a)))
    group_a, group_b = np.cumsum(new_a) - 1, np.cumsum(new_b) - 1
    groups = int(new_a.sum())
    in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    doc_of = a.doc[new_a]

    def per_doc(of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(of, weights, minlength=docs).astype(np.int64)

    # Written out group by group: the tokens of a, then those of b.
    order = np.empty(len(a.ids) + len(b.ids), np.int64)
    order[np.arange(len(a.ids)) + (np.cumsum(in_b) - in_b)[group_a]] = a.ids + np.where(new_a, names, 0)
    order[np.arange(len(b.ids)) + np.cumsum(in_a)[group_b]] = b.ids + np.where(new_b, 2 * names, 0)
    n_a, n_b = per_doc(a.doc), per_doc(b.doc)
    ends = np.concatenate(([0], np.cumsum(n_a + n_b)))
    written = [b"".join(map(texts.__getitem__, order[x:y].tolist()))[1:] for x, y in zip(ends, ends[1:])]
    keys, links = linked_pairs(a, b, group_a, group_b, groups)
    cuts = np.searchsorted(keys >> 2 * ID_BITS, np.arange(docs + 1))
    keys &= (1 << 2 * ID_BITS) - 1
    # A start on both sides gives the same overlap from either direction.
    return {"n_a": n_a, "n_b": n_b, "n_groups": per_doc(doc_of), "n_overlaps": n_a + n_b - per_doc(doc_of),
            "n_links": per_doc(doc_of, in_a * in_b), "groups_sha256": [hashlib.sha256(w).hexdigest() if w else "" for w in written],
            "pairs": [keys[x:y] for x, y in zip(cuts, cuts[1:])], "links": [links[x:y] for x, y in zip(cuts, cuts[1:])]}


def aligned_documents(docs: DataFrame, a: str, b: str) -> DataFrame:
    """``ALIGNED``: each document's digest, and how often it links which ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = encoder(a), encoder(b)
        numbers = [str(k).encode() for k in range(max(len(one.pieces), len(other.pieces)))]
        texts = [mark + n for mark in (b",", b";", b"|") for n in numbers]
        for batch in batches:
            first, column = 0, batch.column(1).fill_null("")
            lengths = np.cumsum(pa.compute.utf8_length(column).to_numpy())
            while first < len(column):
                done = lengths[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(lengths, done + SLICE_CHARACTERS, "right")))
                part = [(one.of(t), other.of(t)) if t else (b"", b"") for t in column.slice(first, last - first).to_pylist()]
                part = [(x, y) if x and y else (b"", b"") for x, y in part]
                found = align([x for x, _ in part], [y for _, y in part], one.sizes, other.sizes, texts)
                columns = [lists(v) if k in ("pairs", "links") else pa.array(v) for k, v in found.items()]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *columns], ["doc_id", *found])
                first = last

    return docs.select("doc_id", "text").mapInArrow(read, ALIGNED)


def _look_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of the links of a chunk of documents."""
    order = np.argsort(counts.column("pair").to_numpy())
    known, texts, best = (counts.column(c).to_numpy()[order] for c in ("pair", "texts", "best"))
    pairs, links = (docs.column(c).combine_chunks() for c in ("pairs", "links"))
    owner = np.repeat(np.arange(docs.num_rows), pairs.value_lengths().to_numpy())
    at, links = np.searchsorted(known, pairs.flatten().to_numpy()), links.flatten().to_numpy()
    sums = [np.zeros(docs.num_rows, np.int64) for _ in range(2)]
    np.add.at(sums[0], owner, links * (texts[at] == best[at]))
    np.add.at(sums[1], owner, links * texts[at])
    kept = docs.drop_columns(["chunk", "pairs", "links", "groups_sha256"])
    return (kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))
            .append_column("groups_sha256", docs.column("groups_sha256")))


def align_tokenizers(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Align the tokens of ``a`` and ``b`` in every document and rate the links by the whole corpus.

    ``docs`` needs ``doc_id`` (unique long) and ``text``; other columns are ignored, whatever their names.
    ``a`` and ``b`` are tokenizer files that every worker can read, a byte-level BPE (``.json``) or a
    sentencepiece model (``.model``).  Both encode a space and the text.  Returns for each document
    ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_overlaps``, ``n_links``, ``n_best`` (links whose pair of ids is
    linked in as many documents as any pair of the same ``a`` id), ``count_sum`` (documents that link
    the pair, added up over the links) and ``groups_sha256``.  NULL and empty texts, and texts that a tokenizer
    does not keep byte for byte, have no tokens: zeros and an empty string.
    """
    spark = docs.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/aligned-{uuid.uuid4().hex}"
    rows = aligned_documents(docs, a, b).withColumn("chunk", F.shiftright(F.monotonically_increasing_id(), CHUNK_BITS))
    rows.write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    # Counted in each chunk first: what is sent on grows with the different pairs, not with the texts.
    local = rows.select("chunk", F.explode("pairs").alias("pair")).groupBy("chunk", "pair").agg(F.count("*").alias("n")).checkpoint()
    totals = local.groupBy("pair").agg(F.sum("n").alias("texts")).withColumn("a", F.shiftright("pair", ID_BITS)).checkpoint()
    rated = totals.join(totals.groupBy("a").agg(F.max("texts").alias("best")), "a").select("pair", "texts", "best")
    counts = local.select("chunk", "pair").join(rated, "pair").select("chunk", "pair", "texts", "best")
    return rows.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(_look_up, COUNTED)
