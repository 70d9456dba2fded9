"""Verdicts on small texts made up for these tests, in languages with few documents."""

from __future__ import annotations

import random

from pricelens.llm.text_quality import judge_documents

USUAL = {"en": "the the the the of of and and to in a is that", "es": "de de de de la la que que el en y los se las",
         "pl": "nie jest na do co jak ale"}


def made_up(seed: int, lang: str) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices([a + b for a in "bako fime gota lupi".split() for b in "rak sut len".split()], k=200)
                    + rng.choices(USUAL[lang].split(), k=45)) + "."


def test_clean_text_of_rare_languages_is_kept(spark):
    rows = [(k, made_up(k, lang), lang) for k, lang in enumerate(["en"] * 40 + ["es"] * 5 + ["pl"] * 5)]
    noise = " ".join(f"{k}#%{k * 7}|" for k in range(60))
    rows += [(100, noise, "en"), (101, noise, "es")]
    got = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in got if not r.kept} == {100, 101}
