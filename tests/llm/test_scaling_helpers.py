"""The helpers that keep large corpora affordable: few rounds for long chains, few keys that pass by chance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.llm.keyfilter import key_bitmap, maybe_in


def test_shuffled_chain_takes_few_rounds(spark, monkeypatch):
    ids = np.random.default_rng(3).permutation(600).tolist()
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    saved, save = [], type(links).checkpoint
    monkeypatch.setattr(type(links), "checkpoint", lambda rows, *a: saved.append(1) or save(rows, *a))
    assert {tuple(r) for r in connected_components(links).collect()} == {(k, 0) for k in range(600)}
    assert len(saved) < 20


def test_bitmap_lets_few_other_keys_pass(spark):
    keys = spark.range(800_000).select(F.xxhash64("id").alias("key"))
    bitmap = key_bitmap(keys, "key").value
    assert maybe_in(bitmap, keys.limit(20_000).toPandas()["key"].to_numpy()).all()
    others = np.random.default_rng(4).integers(-1 << 63, 1 << 63 - 1, (50_000, 2))
    assert maybe_in(bitmap, others).mean() < 0.006
