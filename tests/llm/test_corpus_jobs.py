"""Corpus jobs against plain Python over small documents made up for these tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelens.llm.benchmark_overlap import benchmark_matches, without_benchmark
from pricelens.llm.components import connected_components
from pricelens.llm.fuzzy_lines import remove_repeated_lines
from pricelens.llm.language_id import identify_languages, learn_languages
from pricelens.llm.ngram_join import document_components, keep_one_per_group
from pricelens.llm.packing import pack_documents, plan_sequences, token_ids
from pricelens.llm.page_text import extract_main_text
from pricelens.llm.repeated_passages import remove_repeated_passages
from pricelens.llm.shards import shard_documents
from pricelens.llm.text_quality import judge_documents
from pricelens.llm.token_counts import WordCounts, count_tokens, read_pieces

VOCABULARY = [a + b for a in "ba de fi go lu ma ne pi ro su".split() for b in "n r s t l".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    long = prose(1, 400)
    near = long.split()
    near[200] = "changed"
    return {1: long, 2: long, 3: " ".join(near), 4: None, 5: "", 6: " \n\t", 7: "two words", 8: "two words", 9: prose(2, 120),
            10: prose(3, 30) + "\n" + " ".join(long.split()[50:130]) + "\n" + prose(4, 30), 11: prose(5, 9), 12: prose(6, 3000)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "xx", 1, 2, 3) for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id int, keys int, shard int").repartition(3)


@pytest.fixture(scope="module")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates_match_all_pairs(docs, texts):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()

    sets = {k: shingles(t) for k, t in texts.items()}
    want = {k: min([k] + [o for o in sets if sets[k] and 100 * len(sets[k] & sets[o]) >= 90 * len(sets[k] | sets[o])]) for k in sets}
    got = by_id(document_components(docs, width=3, percent=90))
    assert {k: r.component_id for k, r in got.items()} == want
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    assert {r.doc_id for r in keep_one_per_group(docs).collect()} == {1, 4, 5, 6, 7, 9, 10, 11, 12}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80)], "a long, b long")
    got = {r.id: r.component_id for r in connected_components(links).collect()}
    assert got == {k: 0 for k in range(41)} | {80: 80, 90: 80}


def test_repeated_passages_match_all_windows(docs, texts):
    words = {k: (t or "").split() for k, t in texts.items()}
    first: dict = {}
    for k in sorted(words):
        for a in range(len(words[k]) - 49):
            first.setdefault(tuple(words[k][a:a + 50]), k)
    got = by_id(remove_repeated_passages(docs))
    for k, w in words.items():
        gone = {b for a in range(len(w) - 49) if first[tuple(w[a:a + 50])] < k for b in range(a, a + 50)}
        assert (got[k].n_words, got[k].n_removed) == (len(w), len(gone))
        assert got[k].text == " ".join(x for b, x in enumerate(w) if b not in gone)


def test_quality_counts(spark):
    rows = [(1, "a b c d e x a b c d e\n y\n y\n\n#$ ö", "xx"), (2, None, None), (3, "", "xx"), (4, "word " * 40, None)]
    got = by_id(judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    r = got[1]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (15, 16, 2, 1, 10, True)
    assert [got[k].kept for k in (2, 3, 4)] == [False, False, False] and got[4].n_repeat_words == 40


def test_packing_is_an_exact_round_trip(docs, texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")
    rows = pack_documents(docs, path).collect()
    for k, text in texts.items():
        spans = sorted((r.start, r.length) for r in rows if r.doc_id == k)
        assert sum(n for _, n in spans) == len(token_ids(path).of(text or "")) // 4 + 1
        assert all(n == 1024 for _, n in spans[1:]) and spans[0][0] == 0
    filled: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024


def test_plan_uses_every_piece_once():
    counts = np.random.default_rng(0).integers(0, 30, 65)
    counts[0] = 0
    used, sequences = Counter(), 0
    for repeats, lengths in plan_sequences(counts):
        assert sum(lengths) <= 64
        sequences += repeats
        used.update({k: repeats * lengths.count(k) for k in set(lengths)})
    assert used == Counter({k: int(n) for k, n in enumerate(counts) if n})
    assert sequences <= 1.03 * (counts @ np.arange(65)) / 64 + 1


def test_token_counts_equal_the_tokenizer(docs, texts, tokenizers_dir):
    from tokenizers import Tokenizer, models, pre_tokenizers

    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    pieces = read_pieces(path)
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0)] + pieces, 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    counts, rng = WordCounts(pieces), random.Random(1)
    for _ in range(500):
        text = "".join(rng.choices(["a", "The", " ", "\n", ".", "ing", "é", "龘", "\x05", "▁"], k=rng.randrange(12)))
        assert counts.of(text) == len(tokenizer.encode(text).ids), repr(text)
    assert by_id(count_tokens(docs, path))[9].n_tokens == len(tokenizer.encode(texts[9]).ids)


def test_languages_on_held_out_texts(spark):
    words = {"aa": "lorem dolor amet sit".split(), "bb": "quick brown foxes jump".split(), "cc": "zwölf boxkämpfer jagen viktor".split()}
    rows = [(k, " ".join(random.Random(k).choices(words[lang], k=30)), lang) for k, lang in enumerate(list(words) * 20)]
    model = learn_languages(spark.createDataFrame(rows[:45], "doc_id long, text string, lang string"))
    new = spark.createDataFrame(rows[45:] + [(100, None, None), (101, "12 !", None)], "doc_id long, text string, lang string")
    got = by_id(identify_languages(new, model))
    assert all(got[k].lang_pred == lang for k, _, lang in rows[45:])
    assert got[100].lang_pred == got[101].lang_pred == "und" and got[100].score == 0


def test_shards_only_move_into_the_new_one(spark):
    rows = by_id(shard_documents(spark.range(3000).selectExpr("id as doc_id", "if(id = 7, null, 'é') as text").repartition(4)))
    assert {r.grown_shard for r in rows.values() if r.grown_shard != r.shard} == {16}
    for s, n in Counter(r.shard for r in rows.values()).items():
        assert sorted(r.slot for r in rows.values() if r.shard == s) == list(range(n)) and 120 < n < 260
    assert (rows[7].size, rows[7].text_crc32, rows[8].size) == (1, 0, 3)


def test_benchmark_passages_are_found_with_replaced_words(spark):
    item = prose(50, 30).split()
    changed = [w if k not in (7, 19) else "other" for k, w in enumerate(item)]
    rows = [(1, prose(51, 80) + " " + " ".join(changed) + " " + prose(52, 40)), (2, prose(53, 200)), (3, None), (4, " ".join(item).upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "too short")], "item_id long, text string")
    got = by_id(benchmark_matches(docs, benchmark))
    assert set(got) == {1, 4} and (got[1].start, got[1].length, got[1].equal_words) == (80, 30, 28)
    assert {r.doc_id for r in without_benchmark(docs, benchmark).collect()} == {2, 3}


def test_similar_lines_keep_the_first(spark):
    line = prose(60, 40)
    rows = [(1, f"{line}\n\nown line of one"), (2, f"{line}!\nown line of two\nshort"), (3, "short\nshort"), (4, None)]
    got = by_id(remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[k].text for k in (1, 2, 3, 4)] == [rows[0][1], "own line of two\nshort", "", None]


def test_pages_lose_template_and_marked_parts(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu {0}</nav><div>On every page</div><article><h1>Head {0}</h1><p>One{0} &amp;<b>two</b>"
            "<br>three <p>four{0}</p><form>mail</form><div class='comment-list'>me too {0}</div></article><footer>end</footer>")
    rows = [(k, f"http://a.example/{k}", page.format(k), 0) for k in range(12)]
    rows += [(20, None, None, 0), (21, "http://b.example/", "<div>On every page</div> &lt;ok", 0),
             (22, "http://a.example/22", "<div>On every page</div><p>plain</p>", 0)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, key int")).collect()}
    assert got[3] == "Head 3 One3 &two three four3"
    assert (got[20], got[21], got[22]) == ("", "On every page <ok", "plain")


def test_empty_tables(spark, tokenizers_dir):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    for job in (document_components, remove_repeated_passages, judge_documents, shard_documents, remove_repeated_lines,
                lambda d: pack_documents(d, os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")),
                lambda d: identify_languages(d, learn_languages(d)),
                lambda d: benchmark_matches(d, spark.createDataFrame([], "item_id long, text string"))):
        assert job(empty).count() == 0


def test_packed_ids_are_those_of_the_named_tokenizer(spark, texts, tokenizers_dir):
    """Added tokens in a text are read as such, and each piece's checksum is that of its ids."""
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = {50: "see <|endoftext|> here", 51: "<|endoftext|>", 52: "a<|endoftext|>b  c\n <|endoftext|>", 53: " it's  ½\u3000x \n\n y", 54: "日本 🙂 naïve"}
    every = texts | odd
    docs = spark.createDataFrame([(k, t) for k, t in every.items()], "doc_id long, text string")
    got = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in pack_documents(docs, path).collect()}
    want = {}
    for k, text in every.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = sorted({0, *range(len(ids), 0, -1024)})
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[k, piece] = (a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
    assert got == want


def test_language_of_texts_without_letters_and_of_long_ones(spark):
    rows = [(k, " ".join(["the house and the tree", "das Haus und der Baum"][k % 2].split() * 3), "en" if k % 2 == 0 else "de") for k in range(40)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = {1: "½ ² 12", 2: "the house " * 20000, 3: "der Baum " * 20000, 4: None, 5: "", 6: "ª the tree"}
    got = by_id(identify_languages(spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, score int"), model))
    assert [got[k].lang_pred for k in texts] == ["und", "en", "de", "und", "und", "en"]
