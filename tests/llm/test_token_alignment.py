"""Token alignment against a plain version, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pricelens.llm import token_alignment
from pricelens.llm.token_alignment import align_tokenizers, encoder


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(8)
    words = "the cat sat on an unbelievably long été naïve 日本語 🙂🙃 1234567 don't x=y+z; <s> <|endoftext|> mississippi".split()
    out = {k: " ".join(rng.choices(words, k=rng.randrange(1, 60))) for k in range(60)}
    return out | {100: None, 101: "", 102: " ", 103: "\n", 104: " two  spaces ", 105: "a ▁ mark that one side reads as a space", 106: "a\n\nb \n c\td",
                  107: "=" * 900, 108: "ab" * 700, 109: out[3], 110: " \xa0odd　blanks\x1c here", 111: "the", 112: "the"}


def plain(texts: dict, files: tuple[str, str]) -> dict[int, tuple]:
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    pieces_a = encoder(files[0]).pieces
    groups, counts = {}, Counter()
    for k, text in texts.items():
        groups[k] = []
        if not text:
            continue
        a = [(i, pieces_a[i]) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
        names = [(i, model.id_to_piece(i)) for i in model.encode(text)]
        b = [(i, bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode()) for i, n in names]
        if any(b"".join(p for _, p in side) != (" " + text).encode() for side in (a, b)):
            continue
        while a:
            left, right = [a.pop(0)], [b.pop(0)]
            while (n := sum(len(p) for _, p in left) - sum(len(p) for _, p in right)):
                (right if n > 0 else left).append((b if n > 0 else a).pop(0))
            groups[k].append(([i for i, _ in left], [i for i, _ in right]))
        counts.update({(x, y) for left, right in groups[k] for x in left for y in right})
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    out = {}
    for k, found in groups.items():
        links = [counts[x, y] == best[x] for left, right in found for x in left for y in right]
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in found)
        out[k] = (sum(len(left) for left, _ in found), sum(len(right) for _, right in found), len(found), len(links), sum(links),
                  sum(counts[x, y] for left, right in found for x in left for y in right),
                  hashlib.sha256(written.encode()).hexdigest() if written else "")
    return out


@pytest.mark.parametrize("slice_characters, big", [(1 << 20, 64), (50, 0)])
def test_matches_plain_alignment(spark, monkeypatch, texts, files, slice_characters, big):
    monkeypatch.setattr(token_alignment, "SLICE_CHARACTERS", slice_characters)
    monkeypatch.setattr(token_alignment, "BIG_GROUP", big)
    docs = spark.createDataFrame([(k, t, 1, 2, 3) for k, t in texts.items()], "doc_id long, text string, chunk int, pairs int, a int").repartition(3)
    rows = align_tokenizers(docs, *files).collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows}
    want = plain(texts, files)
    assert got == want and len(rows) == len(texts)
    assert want[105][0] == 0 and want[104][0] > 0 and max(n[3] for n in want.values()) > 100


def test_overlaps_come_from_both_directions(files):
    one, other = encoder(files[0]), encoder(files[1])
    text = "unbelievably naïve mississippi"
    a, b = (token_alignment.side_of([x.of(text)], x.sizes) for x in (one, other))
    spans = [[(s, s + size) for s, size in zip(x.start, e.sizes[x.ids])] for x, e in ((a, one), (b, other))]
    want = {(i, j) for i, (s, e) in enumerate(spans[0]) for j, (u, v) in enumerate(spans[1]) if s < v and u < e}
    both = set(enumerate(token_alignment.covering(a, b))) | {(i, j) for j, i in enumerate(token_alignment.covering(b, a))}
    assert both == want


def test_empty_table(spark, files):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
