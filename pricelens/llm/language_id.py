"""Name the language of a text with error-correcting output codes over byte n-grams.

Every language gets a codeword.  One two-sided n-gram classifier per bit guesses that bit, and the
language whose codeword loses least against all guesses wins, each bit weighted by how well it
separates its two sides.  When two codewords lose about the same, the text is marked ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import text_slices

GRAM = 4
SLOT_BITS = 15
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # n-gram slots x bits: evidence for 1
    separation: np.ndarray  # bits: the evidence an ordinary text of either side shows


def gram_slots(data: np.ndarray) -> np.ndarray:
    """A hash slot for the bytes at each place and the ``GRAM - 1`` after it, A-Z folded."""
    low = data.astype(np.uint32)
    low[(low > 64) & (low < 91)] += 32
    grams = np.zeros(max(0, len(low) - GRAM + 1), np.uint32)
    for k in range(GRAM):
        grams |= low[k:k + len(grams)] << np.uint32(8 * k)
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)


def codewords(n: int) -> np.ndarray:
    """Codes for ``n`` languages: every way to split up to five in two, random splits beyond that."""
    if n <= 5:
        splits = np.arange(1, max(2, 1 << (n - 1)))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(n)
    halves = np.where(np.arange(n) < n // 2, 1, -1)
    return np.stack([rng.permutation(halves) for _ in range(8 * int(np.ceil(np.log2(n))))], axis=1)


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all rows with ``text`` and a non-null ``lang``: n-gram counts, added up in Spark.

    The counts that reach the driver have a fixed size for each language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for first, data, bounds in text_slices(batch.column(1)):
                slots = gram_slots(data)
                texts: dict[str, list[np.ndarray]] = {}
                for lang, a, b in zip(langs[first:], bounds, bounds[1:]):
                    texts.setdefault(lang, []).append(slots[a:max(a, b - GRAM + 1)])
                for lang, parts in texts.items():
                    totals[lang] = totals.get(lang, 0) + np.bincount(np.concatenate(parts), minlength=1 << SLOT_BITS)
        for lang, seen in totals.items():
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(seen[used])],
                                             ["lang", "slot", "n"])

    rows = (docs.filter("lang is not null").select("lang", "text").mapInArrow(count, "lang string, slot long, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), 1 << SLOT_BITS), 0.5)
    np.add.at(counts, (np.searchsorted(languages, rows["lang"]), rows["slot"].to_numpy(np.int64)), rows["n"].to_numpy(float))
    share = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages)) if languages else np.zeros((0, 1))
    sides = [(codes == sign).T @ share / np.maximum(1, (codes == sign).sum(axis=0))[:, None] for sign in (1, -1)]
    tiny = 1e-9
    evidence = np.log((sides[0] + tiny) / (sides[1] + tiny))
    separation = np.maximum(tiny, ((sides[0] - sides[1]) * evidence).sum(axis=1) / 2)
    return LanguageModel(languages, codes, evidence.T.astype(np.float32), separation)


def decode(margins: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The best language of each row and its share of the belief, from the mean evidence for each bit."""
    guesses = np.clip(margins / model.separation, -3, 3)
    losses = np.exp(-guesses[:, None, :] * model.codes[None]) @ (model.separation / model.separation.sum())
    belief = np.exp(-4 * (losses - losses.min(axis=1, keepdims=True)))
    return losses.argmin(axis=1), belief.max(axis=1) / belief.sum(axis=1)


def identify_languages(docs: DataFrame, model: LanguageModel, sure: float = 0.6) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row of ``docs``, from its whole ``text`` alone.

    NULL and texts without a letter, and all texts when the model knows no language, are ``und`` with
    score 0.  ``score`` runs from 0 to 1; under ``sure`` the text is ambiguous.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            margins = np.zeros((batch.num_rows, known.weights.shape[1]))
            for first, data, bounds in text_slices(batch.column(1)):
                slots = gram_slots(data)
                for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    grams = slots[a:max(a, b - GRAM + 1)]
                    if len(grams) > 1 << SLOT_BITS:  # counted first: memory does not grow with the text
                        margins[first + k] = np.bincount(grams, minlength=1 << SLOT_BITS) @ known.weights / len(grams)
                    elif len(grams):
                        margins[first + k] = known.weights[grams].mean(axis=0)
            lettered = np.array([any(map(str.isalpha, t or "")) for t in batch.column(1).to_pylist()], bool)
            if known.languages:
                best, score = decode(margins, known)
            else:
                best, score, lettered = np.zeros(batch.num_rows, int), np.zeros(batch.num_rows), lettered & False
            names = [known.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
            score = np.where(lettered, score, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(score < sure)],
                                             ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
