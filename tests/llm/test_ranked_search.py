"""Ranked search against a plain version, over small texts made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pricelens.llm import ranked_search
from pricelens.llm.ranked_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs: dict, queries: dict, best: int) -> list[tuple]:
    counts = {k: Counter(terms_of(t)) for k, t in docs.items()}
    held = Counter(t for c in counts.values() for t in c)
    texts, length = sum(1 for c in counts.values() if c), sum(sum(c.values()) for c in counts.values())
    out = []
    for item, query in queries.items():
        scores = []
        for doc, count in counts.items():
            score = 0
            for t in set(terms_of(query)) & set(count):
                weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * held[t] + 1)))
                room = 100 - 50 + 50 * sum(count.values()) * texts // length
                score += weight * (1000000000 * count[t] // (1000 * count[t] + 20 * room))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(4)
    words = [f"w{k}" for k in range(60)] + ["Ñandú", "ñandú", "ÉTÉ", "x_y", "a-b", "　wide", "3rd"]
    out = {k: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=int(rng.paretovariate(0.7)) + 1)) for k in range(-40, 160)}
    return out | {500: None, 501: "", 502: " .,;", 503: out[3], 504: out[3], 505: "w1 " * 5000}


@pytest.mark.parametrize("block, bundle", [(8192, 256), (7, 2)])
def test_matches_plain_search(spark, monkeypatch, texts, block, bundle):
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "BUNDLE", bundle)
    queries = {1: "W1 w2, w3; w2", 2: texts[3], 3: "ñandú x y", 4: "nowhere", 5: None, 6: "", 7: "été ÉTÉ wide 3rd", 8: "w1"}
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in texts.items()], "doc_id long, text string, term int, block int").repartition(3)
    items = spark.createDataFrame([(k, t, 1) for k, t in queries.items()] + [(None, "w1", 1)], "item_id long, text string, doc_id int")
    got = sorted(tuple(r) for r in search_documents(docs, items, best=9).collect())
    assert got == plain_search(texts, queries, 9)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
