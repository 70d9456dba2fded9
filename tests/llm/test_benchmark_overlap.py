"""Benchmark passages with many replaced words, in texts made up for these tests."""

from __future__ import annotations

import numpy as np

from pricelens.llm.benchmark_overlap import benchmark_matches, longest_overlap


def test_passages_four_fifths_equal_are_found(spark):
    long, short = [f"l{k}" for k in range(50)], [f"s{k}" for k in range(15)]
    fifths = [w if k % 5 != 4 else "other" for k, w in enumerate(long)]
    two = [w if k not in (4, 9) else "other" for k, w in enumerate(short)]
    around = [f"x{k}" for k in range(30)]
    docs = spark.createDataFrame([(k, " ".join(around + t + around)) for k, t in enumerate((fifths, two, around))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(long)), (8, " ".join(short))], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start, r.length, r.equal_words) for r in benchmark_matches(docs, benchmark).collect()}
    assert got == {(0, 7, 30, 49, 40), (1, 8, 30, 15, 13)}


def test_longest_overlap_matches_all_stretches():
    rng = np.random.default_rng(1)
    for _ in range(300):
        a = np.arange(rng.integers(1, 40))
        b = np.where(rng.random(len(a)) < 0.3, -1, a)
        spans = [(j - i, -i) for i in range(len(a)) for j in range(i + 1, len(a) + 1)
                 if a[i] == b[i] and a[j - 1] == b[j - 1] and 5 * (a[i:j] == b[i:j]).sum() >= 4 * (j - i)]
        length, start = max(spans, default=(0, 0))
        assert longest_overlap(a, b, 0) == (-start, length, int((a[-start:length - start] == b[-start:length - start]).sum()))
