"""Exact duplicates, with very frequent texts resolved without a shuffle.

A Misra-Gries summary finds the digests that may be frequent. Their exact winners and
counts are few, so they are broadcast and every copy is settled where it lies. All other
digests have few copies each and go through an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binforge.llm.storage import SPACE, prepare_workers, save, split_by_id


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text without its white space, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE}]+", ""), 256))


def misra_gries(batches: Iterator[pa.RecordBatch], size: int) -> dict[bytes, int]:
    """At most ``size`` values with a lower bound of their counts.

    Every value that makes up more than one in ``size + 1`` of the rows is among them.
    """
    counts: dict[bytes, int] = {}
    for batch in batches:
        for entry in pc.value_counts(batch.column(0)):
            value = entry["values"].as_py()
            counts[value] = counts.get(value, 0) + entry["counts"].as_py()
        if len(counts) > size:
            cut = sorted(counts.values(), reverse=True)[size]
            counts = {value: n - cut for value, n in counts.items() if n > cut}
    return counts


def frequent_digests(digests: DataFrame, size: int = 1000) -> DataFrame:
    """At most ``size`` values of column ``digest``, among them all very frequent ones.

    The summary of each partition is summed per value; a value with more than two in
    ``size`` of all rows is always found.
    """
    prepare_workers(digests.sparkSession)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = misra_gries(batches, size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["digest", "seen"]
        )

    found = digests.select("digest").mapInArrow(summarise, "digest binary, seen bigint")
    totals = found.groupBy("digest").agg(F.sum("seen").alias("seen")).where("seen > 1")
    return totals.orderBy(F.desc("seen"), "digest").limit(size)


def _winners(digests: DataFrame) -> DataFrame:
    """Per digest the row that stays and the number of rows."""
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    best = digests.groupBy("digest").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    return best.select("digest", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"))


def duplicate_groups(docs: DataFrame, frequent: int = 1000) -> DataFrame:
    """Group documents whose texts are equal but for white space, and pick one of each.

    Takes ``doc_id, text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``keep_id`` (of the row that stays: the longest original text, then the
    smallest id, null last), ``group_size``, ``kept`` and ``digest``. Null and empty texts
    are equal. Of rows that are repeated whole, exactly one is kept.
    """
    n_chars = F.coalesce(F.length("text"), F.lit(0))
    digests = docs.select("doc_id", n_chars.alias("n_chars"), text_digest().alias("digest"))
    digests = save(digests.withColumn("row", F.monotonically_increasing_id()), "digests")
    heavy = F.broadcast(frequent_digests(digests, frequent).select("digest"))
    heavy = F.broadcast(save(_winners(digests.join(heavy, "digest")), "frequent"))
    settled = digests.join(heavy, "digest")
    rest = digests.join(heavy, "digest", "left_anti")
    others = rest.join(_winners(rest), "digest")
    return settled.unionByName(others).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest"
    )


def drop_duplicates(docs: DataFrame, frequent: int = 1000) -> DataFrame:
    """The documents without exact copies; columns and rows that stay are unchanged."""
    groups = save(duplicate_groups(docs, frequent).select("doc_id", "digest", "kept"), "groups")
    single, others = split_by_id(docs, groups.where("not kept"))
    rows = others.withColumn("digest", text_digest("doc.text")).alias("d")
    same = F.expr("d.doc_id <=> k.doc_id and d.digest = k.digest")
    chosen = rows.join(groups.where("kept").alias("k"), same, "left_semi").dropDuplicates(["doc_id", "digest"])
    return single.select("doc.*").unionByName(chosen.select("doc.*"))
