"""Fingerprint groups against all pairs, on texts and fingerprints made up for these tests."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from pricelens.llm import fingerprints
from pricelens.llm.components import connected_components
from pricelens.llm.fingerprints import fingerprint_components, fingerprint_links


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: dict[int, int], distance: int) -> dict[int, int]:
    label = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= distance)
            if low < label[a]:
                label[a], changed = low, True
    return label


def test_documents_match_all_pairs(spark):
    rng = random.Random(3)
    words = [a + b for a in ("ba", "De", "fi", "gö") for b in ("n", "r", "s", "t")]
    texts = {k: " ".join(rng.choices(words, k=rng.choice([1, 3, 4, 5, 300]))) for k in range(60)}
    for k in range(60, 120):  # copies with one word changed
        copy = texts[rng.randrange(60)].split()
        copy[rng.randrange(len(copy))] = "changed"
        texts[k] = "\n".join(copy)
    texts |= {200: None, 201: "", 202: " \t\n", 203: texts[5], 204: texts[5].upper(), 205: "one\x0btwo\x1cthree four"}
    rows = [(k, t, 1, 2) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int, id int").repartition(3)
    got = {r.doc_id: r for r in fingerprint_components(docs).collect()}
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    assert {k: r.fingerprint for k, r in got.items()} == {k: f"{p:016x}" for k, p in prints.items()}
    assert {k: r.component_id for k, r in got.items()} == smallest_reachable(prints, 4)
    assert len(set(r.component_id for r in got.values())) < len(set(prints.values()))  # the test has near copies


@pytest.mark.parametrize("distance, crowd", [(4, 4096), (4, 3), (5, 4096), (1, 4096), (0, 4096)])
def test_no_link_is_lost(spark, monkeypatch, distance, crowd):
    """Families around a few centres, some of them just out of reach, also when full keys are split."""
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for centre in list(prints)[:15]:
        for _ in range(14):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))))
    prints = dict(enumerate(sorted(prints)))
    nodes = spark.createDataFrame([(k, p - (p >> 63 << 64)) for k, p in prints.items()], "id long, print long")
    links = fingerprint_links(nodes, distance)
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= distance for r in links.collect())
    joined = {r.id: r.component_id for r in connected_components(links).collect()}
    assert {k: joined.get(k, k) for k in prints} == smallest_reachable(prints, distance)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    result = fingerprint_components(empty)
    assert result.columns == ["doc_id", "fingerprint", "component_id"] and result.count() == 0


def test_group_of_copies_is_one_component(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same four or more words").alias("text"))
    assert fingerprint_components(docs).select("component_id").distinct().collect() == [(0,)]
