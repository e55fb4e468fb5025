"""The corpus jobs over the tables of a folder.

Each takes ``(spark, data_dir)``, reads ``documents``, ``pages`` or ``labels`` there, and
returns a digest of its operator's result for every row of the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binforge.llm import (
    exact_duplicates,
    html_text,
    jaccard_join,
    mixing,
    near_duplicates,
    packing,
    phrases,
    quality_classifier,
    quality_rules,
    ranked_search,
)
from binforge.llm import token_counts as counting
from binforge.llm.storage import read_corpus


def tokenizer_file(name: str) -> str:
    """The tokenizer ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 3 bits, linked on and on."""
    groups = near_duplicates.near_duplicate_groups(read_corpus(spark, data_dir, "documents", "doc_id", "text"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix that weighs sources 5, 2 and 1 in turn."""
    return mixing.mix_sources(read_corpus(spark, data_dir, "documents", "doc_id", "text", "source"))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Exact token counts of whole documents, and which exceed the limit."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    return counting.token_counts(docs, tokenizer_file("byte_bpe_50k.json"), limit)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_corpus(spark, data_dir, "pages", "page_id", "url", "html"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents equal but for white space, and which row of each stays."""
    groups = exact_duplicates.duplicate_groups(read_corpus(spark, data_dir, "documents", "doc_id", "text"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The probability that a document is of good quality, learned without the held-out fifth."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels", "doc_id", "quality")
    scores = quality_classifier.score_quality(docs, quality_classifier.train_classifier(docs, labels, ~held_out()))
    return scores.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that the rules look at."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels", "doc_id", "quality")
    return quality_rules.apply_rules(docs, quality_rules.train_rules(docs, labels))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that have four fifths of their five-word sequences in common, linked on and on."""
    return jaccard_join.similar_groups(read_corpus(spark, data_dir, "documents", "doc_id", "text"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two to four words that hold together best in each language."""
    return phrases.collocations(read_corpus(spark, data_dir, "documents", "text", "lang"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their terms."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    return ranked_search.search(docs, read_corpus(spark, data_dir, "benchmark", "item_id", "text"))
