"""Packing tokenised documents into sequences of fixed length.

Documents are cut only where they exceed a whole sequence. Which lengths share a sequence
depends on lengths alone, and there are at most as many of them as a sequence has tokens.
So the packing is worked out for the counts of each length, however many documents there
are; Spark then numbers the documents of each length and gives each its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binforge.llm.storage import prepare_workers, save
from binforge.llm.vocabulary import REMEMBERED, word_ids

#: Groups into which documents of one length are dealt, so that no task numbers them all.
BUCKETS = 256


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096, with_ids: bool = False, remembered: int = REMEMBERED
) -> DataFrame:
    """Tokenise the texts and cut what exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` per piece. The checksum is taken
    over the ids as little-endian 32-bit integers; ``with_ids`` adds the ``ids`` themselves.
    """
    prepare_workers(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer, remembered)
        for batch in batches:
            rows, values, parts = [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = words.text_ids(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    values.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        parts.append(np.frombuffer(part, "<i4"))
            columns = np.array(values, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32))]
                + [pa.array(column) for column in columns[1:]]
                + [pa.array(parts, pa.list_(pa.int32()))] * with_ids,
                names,
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        cut, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    )


def best_two_fit(counts: np.ndarray, capacity: int) -> Iterator[tuple[int, dict[int, int]]]:
    """Fill bins from ``counts[length]`` items; yields (number of bins, items per length).

    A bin takes the longest item that still fits, again and again. Then its smallest item
    gives way to two unpacked ones if these fill the larger gap better. The same filling is
    used for as many bins as the counts allow.
    """
    counts = counts.copy()
    lengths = np.arange(capacity + 1)
    while counts.any():
        left, gap, items = counts.copy(), capacity, {}
        while gap and (fitting := np.flatnonzero(left[: gap + 1])).size:
            length = int(fitting[-1])
            n = min(gap // length, int(left[length]))
            items[length] = n
            left[length] -= n
            gap -= n * length
        smallest = min(items)
        room = gap + smallest
        available = np.maximum.accumulate(np.where(left > 0, lengths, 0))
        first = np.flatnonzero(left[:room])
        second = available[room - first]
        # An item cannot pair with itself: take the next shorter one where only one is left.
        alone = (second == first) & (left[first] < 2)
        second = np.where(alone, available[np.maximum(first - 1, 0)], second)
        pairs = np.where(second > 0, first + second, 0)
        if gap and pairs.size and pairs.max() > smallest:
            best = int(pairs.argmax())
            items[smallest] -= 1
            for length in (int(first[best]), int(second[best])):
                items[length] = items.get(length, 0) + 1
            items = {length: n for length, n in items.items() if n}
        bins = min(int(counts[length]) // n for length, n in items.items())
        for length, n in items.items():
            counts[length] -= bins * n
        yield bins, items


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the items of each length go, as ranges of their numbers.

    Rows are (length, first number, end number, items per sequence, first sequence, first
    offset). The number of rows depends on the capacity, not on the number of items.
    """
    plan, placed, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for bins, items in best_two_fit(counts, capacity):
        offset = 0
        for length, n in sorted(items.items(), reverse=True):
            start = int(placed[length])
            placed[length] += bins * n
            plan.append((length, start, int(placed[length]), n, sequence, offset))
            offset += n * length
        sequence += bins
    return plan


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096, with_ids: bool = False, remembered: int = REMEMBERED
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Takes ``doc_id, text``; other columns are ignored. A document is its token ids and
    ``end_id``; null counts as empty. Returns one row per piece: ``doc_id``, ``piece``,
    ``start`` (ids of the document before it), ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset`` in the sequence. Repeated rows are packed as often as they occur.

    ``with_ids`` adds the token ``ids`` of each piece: a sequence is the ids of its pieces in
    order of ``offset``. Each Python worker keeps the ids of up to ``remembered`` words, about
    150 bytes each; fewer take less memory and more time.
    """
    spark = docs.sparkSession
    pieces = save(token_pieces(docs, tokenizer, end_id, capacity, with_ids, remembered), "pieces")
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BUCKETS))
    pieces = pieces.withColumn("bucket", bucket)
    groups = save(pieces.groupBy("length", "bucket").agg(F.count("*").alias("n")), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in groups.groupBy("length").agg(F.sum("n")).collect():  # at most `capacity` rows
        counts[length] = n
    plan = spark.createDataFrame(
        packing_plan(counts, capacity),
        "plan_length bigint, first bigint, end bigint, per_sequence bigint, sequence bigint, place bigint",
    )
    before = F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")
    starts = groups.select("length", "bucket", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece"))
    numbered = pieces.withColumn("within", within - 1).join(starts, ["length", "bucket"])
    numbered = numbered.withColumn("number", F.col("before") + F.col("within"))
    place = (F.col("length") == F.col("plan_length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end"))
    nth = F.col("number") - F.col("first")
    return numbered.join(F.broadcast(plan), place).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("place") + nth % F.col("per_sequence") * F.col("length")).alias("offset"), *["ids"] * with_ids,
    )
