"""Short lines that differ in one character or number, made up for these tests."""

from __future__ import annotations

import random

from pricelens.llm.fuzzy_lines import lines_with_company, remove_repeated_lines


def test_short_lines_with_one_change_are_linked(spark):
    lines = ["Copyright 2023 Example Press, all rights reserved in all countries", "Copyright 2024 Example Press, all rights reserved in all countries",
             "Read the whole story in our printed Sunday edition 7", "Read the whole story in our printed Sunday edition 8",
             "Read the latest news about trains and harbours today"]
    got = remove_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.text} == {0, 2, 4}


def test_groups_match_all_pairs(spark):
    """Every line is compared with every other one; similarities lie well above or below the limit, or are exact copies."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(400)]
    lines = [" ".join(rng.choices(words, k=rng.choice([1, 2, 12, 40]))) for _ in range(120)]
    for _ in range(180):
        line = rng.choice(lines[:120])
        at = rng.randrange(len(line))
        lines.append(rng.choice([line, line[:at] + "#" + line[at + 1:], f"{line} {rng.choice(words)}"]))
    rng.shuffle(lines)
    docs = {k: "\n".join([*lines[k * 5:k * 5 + 5], "", " \t"]) for k in range(60)}
    sets = [{line[k:k + 5] for k in range(max(1, len(line) - 4))} for line in lines]

    def similar(a: int, b: int) -> bool:
        return lines[a] == lines[b] or 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])

    group = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            if group[a] != group[b] and similar(a, b):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    want = {k: "\n".join([*[lines[n] for n in range(k * 5, k * 5 + 5) if group[n] == n], "", " \t"]) for k in docs}
    rows = spark.createDataFrame([(k, t, "clash", 7) for k, t in docs.items()], "doc_id long, text string, line string, n_lines_removed int")
    got = {r.doc_id: r for r in remove_repeated_lines(rows).collect()}
    assert {k: r.text for k, r in got.items()} == want
    assert sum(r.n_lines_removed for r in got.values()) == sum(g != n for n, g in enumerate(group)) > 100


def test_lines_that_only_share_words_are_left_alone(spark):
    """Lines of a small vocabulary, made up for this test, have some shingles in common but resemble no other line."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(200)]
    lines = [" ".join(rng.choices(words, k=40)) for _ in range(3000)]
    docs = spark.createDataFrame([(k, "\n".join(lines[k * 10:k * 10 + 10])) for k in range(300)], "doc_id long, text string")
    assert lines_with_company(docs, 8).count() < 200
