"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; texts that share most of their word sequences get fingerprints
that differ in few bits. Close fingerprints are found by blocks: cut into more blocks than
bits may differ, two close fingerprints agree on all but a few blocks, so joining on every
choice of agreeing blocks misses no pair. Each candidate's true distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from binforge.llm.components import component_roots
from binforge.llm.storage import prepare_workers, save, split_by_id

BITS = 64
#: Shingles hashed at a time, so that a very long text needs little memory.
PIECE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text, as a signed 64-bit integer.

    A to Z count as lower case. A bit is set when more than half of the shingles have it
    set in their XXH64 (seed 42). A text with fewer words than a shingle is one shingle;
    a text without words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    if not width:
        return 0
    n_shingles = len(words) - width + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, PIECE):
        part = words[start : start + PIECE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)), strict=False))
        hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n_shingles).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (bigint) of every row; a null text counts as empty."""
    prepare_workers(docs.sparkSession)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        hash_texts, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint"
    )


def agreeing_masks(blocks: int, max_distance: int) -> list[int]:
    """Bit masks, each leaving out ``max_distance`` of ``blocks`` equal parts of a fingerprint."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    kept = (sum(parts) - sum(left_out) for left_out in combinations(parts, max_distance))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in kept]


def _with_blocks(prints: DataFrame, masks: list[int]) -> DataFrame:
    return prints.select("print", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select(
        "print", F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask"))).alias("block")
    )


def _close_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    left = members.select("block", F.col("print").alias("a"))
    right = members.select("block", F.col("print").alias("b"))
    return left.join(right, "block").where((F.col("a") < F.col("b")) & close).select("a", "b")


def close_fingerprints(
    prints: DataFrame, max_distance: int = 3, blocks: int = 6, fine_blocks: int = 16, crowd: int = 500
) -> DataFrame:
    """Pairs ``a < b`` of the distinct values in column ``print`` that differ in few bits.

    With six blocks, candidates agree on three whole blocks, about 32 bits. A block value
    that more than ``crowd`` fingerprints share would give ever more candidates per
    fingerprint as the corpus grows. Its members are compared over ``fine_blocks`` smaller
    blocks instead: these leave only 12 bits open, so a fingerprint has a fixed number of
    possible partners. Both ways find every close pair; a pair may be listed repeatedly.
    """
    keyed = _with_blocks(prints, agreeing_masks(blocks, max_distance))
    shared = keyed.groupBy("block").agg(F.count("*").alias("size")).where("size > 1")
    members = save(keyed.join(shared, "block"), "blocks")
    crowded = members.where(F.col("size") > crowd).select("print").distinct()
    finer = save(_with_blocks(crowded, agreeing_masks(fine_blocks, max_distance)), "blocks")
    return _close_pairs(members.where(F.col("size") <= crowd), max_distance).union(_close_pairs(finer, max_distance))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, blocks: int = 6, crowd: int = 500
) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Takes ``doc_id, text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the smallest ``doc_id`` in
    the group (null if no member has one). Null and empty texts share fingerprint 0 and
    link like any others; repeated rows are repeated in the result.
    """
    prints = save(fingerprints(docs, shingle_words), "fingerprints")
    classes = prints.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first_id"))
    links = close_fingerprints(classes.select("print"), max_distance, blocks, crowd=crowd)
    roots = component_roots(links).withColumnRenamed("node", "print")
    rooted = classes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("print", "root").join(firsts, "root").select(F.col("print").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """The documents without near-duplicates: the smallest ``doc_id`` of each group stays.

    All columns are kept as they are. A row without a ``doc_id`` cannot be named as a copy
    and stays. ``settings`` are those of :func:`near_duplicate_groups`.
    """
    groups = near_duplicate_groups(docs, **settings)
    copies = groups.groupBy("doc_id").agg(F.max("component_id").alias("first_id")).where("first_id < doc_id")
    copies = save(copies.select("doc_id"), "copies")
    single, others = split_by_id(docs, copies)
    return single.select("doc.*").unionByName(others.join(copies, "doc_id", "left_anti").select("doc.*"))
