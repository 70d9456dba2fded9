"""Judge documents by how far their characters and common words stray from ordinary text of a language.

A language's reference is the mix of character classes and of common words in its documents, measured
on the corpus itself and, for the languages of ``ORDINARY``, steadied by known shares, so that a few
documents are enough.  A document is kept when some language's reference is near enough in
Jensen-Shannon distance.  Everything is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.sources.storage import ensure_checkpoint_dir

SPACES = r"[\x09-\x0D ]+"
SYMBOLS = r"[#*$%&|<>]"
CHARACTER_CLASSES = {"symbol": SYMBOLS, "upper": r"[A-Z]", "digit": r"[0-9]", "stop": r"[.,;:!?]"}
# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = ("the of and to in a is that it was for on "
                "der die und den von zu das mit sich des auf ist "
                "de la le et les des en un du une que est "
                "el y los se del las por con no para su al").split()
MIN_LANGUAGE_DOCS = 20  # for a reference without known shares
ORDINARY_DOCS = 20  # known shares weigh as much as so many documents
# Ordinary text of a language: shares of ``CHARACTER_CLASSES``, and how often common words occur in 1000 words.
ORDINARY = {
    "de": ([0.0, 0.015, 0.0009, 0.0261],
           "in 15.5 der 49.0 die 25.7 und 20.8 den 13.4 von 10.3 zu 9.0 das 8.7 mit 7.4 sich 7.0 des 5.7 auf 5.8 ist 4.6 en 3.2"),
    "en": ([0.0, 0.0174, 0.0013, 0.0292],
           "the 50.0 of 26.2 and 21.6 to 15.7 in 10.7 a 12.6 is 9.7 that 8.3 it 7.3 was 6.3 for 7.2 on 6.1 en 2.5"),
    "es": ([0.0, 0.0153, 0.0012, 0.0283],
           "de 51.2 la 25.5 en 13.2 un 6.2 que 20.5 el 14.8 y 10.2 los 9.4 se 7.8 del 6.6 las 7.8 por 6.3 con 5.1 no 4.7 para 4.4 "
           "su 4.5 al 4.1"),
    "fr": ([0.0, 0.0132, 0.0022, 0.0291],
           "on 2.1 des 11.6 de 50.1 la 26.9 le 19.9 et 14.9 les 12.3 en 9.9 un 8.6 du 7.5 une 6.4 que 5.9 est 5.8"),
}


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def repeated_words(words: Column, width: int) -> Column:
    """How many words lie in runs of ``width`` words that occur more than once in the text."""
    def covered(runs: Column) -> Column:
        same = lambda k, other: runs[k]["run"] == F.get(runs, other)["run"]
        at = F.sort_array(F.transform(
            F.filter(F.sequence(F.lit(0), F.size(runs) - 1), lambda k: F.coalesce(same(k, k - 1), F.lit(False)) | F.coalesce(same(k, k + 1), F.lit(False))),
            lambda k: runs[k]["at"]))
        return let(at, lambda a: F.aggregate(
            a, F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
            lambda sofar, k: F.struct((sofar["n"] + F.least(F.lit(width), k - sofar["last"])).alias("n"), k.alias("last")),
            lambda sofar: sofar["n"]))

    hashes = let(F.transform(words, lambda word: F.xxhash64(word)), lambda each: F.transform(
        F.sequence(F.lit(0), F.size(each) - width), lambda k: F.xxhash64(*[each[k + j] for j in range(width)])))
    found = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
        let(F.sort_array(F.transform(h, lambda run, k: F.struct(run.alias("run"), k.alias("at")))), covered)))
    return F.when(F.size(words) < width, 0).otherwise(found).cast("long")


def measures(docs: DataFrame, common: Sequence[str]) -> DataFrame:
    """The counts behind both verdicts, one row per document, text read once."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x09-\x0D ]"))
    usual = F.filter("words", lambda w: w.isin(*common))
    classes = [F.regexp_count("text", F.lit(c)) for c in CHARACTER_CLASSES.values()]
    rows = docs.select("doc_id", "lang", text.alias("text"), words_of(F.col("text")).alias("words"))
    rows = rows.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words"), 5).alias("n_repeat_words"),
        F.array(*classes).alias("classes"),
        let(usual, lambda u: F.array(*[F.size(u) - F.size(F.array_remove(u, w)) for w in common])).alias("common"))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return rows.withColumn("n_symbols", F.col("classes")[0].cast("long")).withColumn("base_failed", failed)


def shares(counts: Column, total: Column) -> Column:
    """Counts as shares of ``total``, with the rest as the last entry."""
    rest = F.aggregate(counts, total.cast("double"), lambda left, n: left - n)
    return F.transform(F.concat(F.transform(counts, lambda n: n.cast("double")), F.array(F.greatest(rest, F.lit(0.0)))),
                       lambda n: n / F.greatest(total, F.lit(1)))


def distance(p: Column, q: list[float]) -> Column:
    """Jensen-Shannon distance, from 0 (equal) to 1 (nothing in common)."""
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    terms = F.zip_with(p, F.array(*map(F.lit, q)), lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda x, y: x + y) / 2))


def ordinary_shares(lang: str, common: Sequence[str]) -> dict[str, list[float]] | None:
    """Known shares of a language, laid out as in ``judge_documents``; None if the language or a word is not covered."""
    if lang not in ORDINARY or set(common) - set(COMMON_WORDS):
        return None
    classes, words = ORDINARY[lang]
    often = dict(zip(words.split()[::2], map(float, words.split()[1::2])))
    usual = [often.get(word, 0.0) / 1000 for word in common]
    return {"classes": [*classes, 1 - sum(classes)], "common": [*usual, 1 - sum(usual)]}


def language_references(rows: DataFrame, common: Sequence[str]) -> dict[str, dict[str, list[float]]]:
    """The mean ``classes`` and ``common`` of each language in ``rows`` that has enough documents or known shares."""
    size = {"classes": len(CHARACTER_CLASSES) + 1, "common": len(common) + 1}
    sums = [F.sum(F.col(c)[k]).alias(f"{c}{k}") for c, n in size.items() for k in range(n)]
    # Failed documents count for nothing, but their language is still one of the corpus.
    usable = rows.filter("lang is not null").select("lang", "base_failed", *[F.when(~F.col("base_failed"), F.col(c)).alias(c) for c in size])
    references = {}
    for r in usable.groupBy("lang").agg(F.count_if(~F.col("base_failed")).alias("docs"), *sums).collect():
        known = ordinary_shares(r["lang"], common)
        if known or r["docs"] >= MIN_LANGUAGE_DOCS:
            weight = ORDINARY_DOCS if known else 0
            references[r["lang"]] = {c: [((r[f"{c}{k}"] or 0.0) + (weight * known[c][k] if known else 0.0)) / (r["docs"] + weight)
                                         for k in range(n)] for c, n in size.items()}
    return references


def judge_documents(docs: DataFrame, max_distance: float = 0.42,
                    min_words: int = 30, common: Sequence[str] = tuple(dict.fromkeys(COMMON_WORDS))) -> DataFrame:
    """Count signs of poor text and decide which documents to keep.

    ``docs`` needs ``doc_id`` (unique long), ``text`` and ``lang``; other columns are ignored, whatever
    their names.  Returns one row per document: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 10 words, or over a fifth of them in
    repeated runs of 5), ``class_distance`` and ``word_distance`` to the nearest language, and ``kept``: not
    ``base_failed`` and both distances together at most ``max_distance``.
    Texts under ``min_words`` are too short for a distance and kept unless ``base_failed``.  NULL and
    empty texts have no words and are rejected.  A language has a reference if it is in ``ORDINARY`` or has
    ``MIN_LANGUAGE_DOCS`` documents; documents of other languages are rejected for ``base_failed`` only.
    Documents without ``lang`` are compared with all languages of the corpus.  ``common`` are the words
    whose shares are compared; give others for corpora in other languages.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", "lang")
    rows = (measures(docs, common).withColumn("classes", shares(F.col("classes"), F.col("word_chars")))
            .withColumn("common", shares(F.col("common"), F.col("n_words"))).checkpoint())
    references = language_references(rows, common)
    both = [F.struct(distance(F.col("common"), r["common"]).alias("word_distance"),
                     distance(F.col("classes"), r["classes"]).alias("class_distance")) for r in references.values()]
    nearest = F.array_min(F.array(*both)) if both else F.lit(None).cast("struct<word_distance:double,class_distance:double>")
    comparable = F.col("lang").isNull() | F.col("lang").isin(*references)
    far = comparable & (F.col("nearest.word_distance") + F.col("nearest.class_distance") > max_distance)
    return (rows.withColumn("nearest", nearest)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ((F.col("n_words") < min_words) | ~F.coalesce(far, F.lit(False)))).alias("kept"),
                    "nearest.class_distance", "nearest.word_distance"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns."""
    return docs.join(judge_documents(docs).filter("kept").select("doc_id"), "doc_id", "left_semi")
