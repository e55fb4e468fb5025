"""From raw documents to packed training sequences, one stage after another.

Every stage takes ``(spark, docs, data_dir)``, works on all documents that the one before
it kept, and returns a DataFrame. ``run`` writes each result as Parquet and reads it again,
so that a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binforge.llm import exact_duplicates, mixing, near_duplicates, packing, quality_classifier
from binforge.llm.jobs import held_out, tokenizer_file
from binforge.llm.storage import discard, read_corpus, save, saved_tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects; it learns from the labels in ``data_dir``."""
    labels = read_corpus(spark, data_dir, "labels", "doc_id", "quality")
    return quality_classifier.keep_good(docs, quality_classifier.train_classifier(docs, labels, ~held_out()))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents equal but for white space, one stays."""
    return exact_duplicates.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates, one document stays."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give the tokens of every document their place in a training sequence.

    The Python workers still hold memory from earlier stages, so they remember fewer words.
    """
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True, remembered=200_000)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``.

    Tables that only served to make a stage's result are deleted once that is saved.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    before = saved_tables()
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "-"))
        discard(spark, [folder for folder in saved_tables()[:-1] if folder not in before])
    return docs
