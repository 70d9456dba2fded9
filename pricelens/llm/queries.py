"""The corpus jobs over a folder of tables: each reads its whole table and returns its digest columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.benchmark_overlap import benchmark_matches
from pricelens.llm.fingerprints import fingerprint_components
from pricelens.llm.fuzzy_lines import remove_repeated_lines
from pricelens.llm.language_id import identify_languages, learn_languages
from pricelens.llm.ngram_join import document_components
from pricelens.llm.packing import pack_documents
from pricelens.llm.page_text import extract_main_text
from pricelens.llm.ranked_search import search_documents
from pricelens.llm.repeated_passages import remove_repeated_passages
from pricelens.llm.shards import shard_documents
from pricelens.llm.text_quality import judge_documents
from pricelens.llm.token_alignment import align_tokenizers
from pricelens.llm.token_counts import count_tokens


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents sharing at least nine tenths of their three-word shingles, as components."""
    return document_components(table(spark, source_dir, "documents"), width=3, percent=90)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(table(spark, source_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where documents hold passages of benchmark items."""
    return benchmark_matches(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 words held by an earlier document are cut out."""
    return (remove_repeated_passages(table(spark, source_dir, "documents"), width=50)
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signs of poor text in every document, and whether it is ordinary text of some language."""
    return judge_documents(table(spark, source_dir, "documents"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, filled with whole documents where they fit."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, source_dir, "documents"), tokenizer, end_id=2, capacity=1024)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, source_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    predicted = identify_languages(docs, learn_languages(docs.filter("not held_out")))
    return predicted.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many unigram tokens each document has."""
    return count_tokens(table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A shard out of 16 for every document, and where it would go with a seventeenth."""
    return shard_documents(table(spark, source_dir, "documents"), shards=16).withColumn("law", F.lit("key"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with one line left of every group of similar lines."""
    return remove_repeated_lines(table(spark, source_dir, "documents")).select("doc_id", "text", "n_lines_removed")


def similar_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents whose 64-bit fingerprints differ in four bits or fewer, as components."""
    return fingerprint_components(table(spark, source_dir, "documents"), distance=4)


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), best=50)


def aligned_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary correspond in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(table(spark, source_dir, "documents"), *files)
