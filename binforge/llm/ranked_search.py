"""The documents that match given items best, without an index of the documents.

The terms of all items form one automaton, which finds every occurrence in a text in a
single pass. Each term has a guard on both sides, so that it only matches whole terms.
Items are few against the documents: they go to the workers in blocks of bounded size, and
each block reads all documents once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from binforge.llm.storage import prepare_workers, save

#: What is no part of a term becomes the guard, a space; A to Z count as lower case.
_GUARDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Bytes of item texts in one block.
BLOCK_BYTES = 1 << 20
#: Scores held at a time.
CELLS = 1 << 21
_NO_ID = np.iinfo(np.int64).max


def terms(text: str) -> list[str]:
    """The terms of a text in order: runs of letters, digits and whatever is not ASCII."""
    return [term.decode() for term in text.encode().translate(_GUARDED).split()]


def occurrences(docs: DataFrame, wanted: list[str]) -> DataFrame:
    """``doc_id, n, found, tf``: the number of terms, which of ``wanted`` the text has and how often."""
    prepare_workers(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        automaton.add_word("\n", -1)  # never in a guarded text; without any word there is no automaton
        for number, term in enumerate(wanted):
            automaton.add_word(f" {term} ", number)
        automaton.make_automaton()
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch.column(1):
                guarded = (text.as_py() or b"").translate(_GUARDED)
                sizes.append(len(guarded.split()))
                hits = np.fromiter((number for _, number in automaton.iter(f" {guarded.decode()} ")), np.int32)
                for column, values in zip((found, times), np.unique(hits, return_counts=True), strict=True):
                    column.append(values)
            lists = [pa.array(column, pa.list_(pa.int64())) for column in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "found", "tf"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(scan, "doc_id bigint, n bigint, found array<bigint>, tf array<bigint>")


class Best:
    """The best documents of every item so far."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.least = np.ones(items, np.int64)
        self.rows = np.zeros((3, 0), np.int64)

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Take a table of scores, a row per item and a column per document."""
        item, doc = np.nonzero(scores >= self.least[:, None])
        self.rows = np.concatenate([self.rows, [item, -scores[item, doc], doc_ids[doc]]], axis=1)
        self.rows = self.rows[:, np.lexsort(self.rows[::-1])]
        starts = np.searchsorted(self.rows[0], np.arange(len(self.least)))
        place = np.arange(self.rows.shape[1]) - starts[self.rows[0]]
        last = self.rows[:, place == self.top - 1]
        self.least[last[0]] = -last[1]
        self.rows = self.rows[:, place < self.top]


def _best_documents(found: DataFrame, questions: list[Counter], wanted: list[str], top: int) -> DataFrame:
    """``item, doc_id, score``: at least the best ``top`` documents of each question, numbered as listed."""
    total = found.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = total.docs, total.terms or 1
    weight = np.zeros(len(wanted), np.int64)
    for number, df in found.select(F.explode("found").alias("term")).groupBy("term").count().collect():  # a row per wanted term
        weight[number] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    number_of = {term: number for number, term in enumerate(wanted)}
    asked = sorted((number_of[term], item, times) for item, question in enumerate(questions) for term, times in question.items())
    term_of, item_of, times_of = np.array(asked, np.int64).reshape(-1, 3).T
    first = np.searchsorted(term_of, np.arange(len(wanted) + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = Best(len(questions), top), max(1, CELLS // max(1, len(questions)) // 16)
        for batch in (batch.slice(at, step) for batch in batches for at in range(0, batch.num_rows, step)):
            doc_ids, sizes = (column.fill_null(_NO_ID).to_numpy(zero_copy_only=False) for column in batch.columns[:2])
            term, tf = (column.flatten().to_numpy() for column in batch.columns[2:])
            doc = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())
            m = 25 + 75 * sizes[doc] * n_docs // n_terms
            value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            # Each term counts for all items that have it.
            items = first[term + 1] - first[term]
            entry = np.arange(items.sum()) + np.repeat(first[term] - np.cumsum(items) + items, items)
            scores = np.zeros((len(questions), batch.num_rows), np.int64)
            np.add.at(scores.reshape(-1), item_of[entry] * batch.num_rows + np.repeat(doc, items), np.repeat(value, items) * times_of[entry])
            best.add(scores, doc_ids)
        item, lost, doc_id = best.rows
        columns = [pa.array(item), pa.array(doc_id, mask=doc_id == _NO_ID), pa.array(-lost)]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return found.where("size(found) > 0").mapInArrow(score, "item bigint, doc_id bigint, score bigint")


def _search(docs: DataFrame, rows: list[Row], id_type: str, top: int) -> DataFrame:
    questions = [Counter(terms(row.text)) for row in rows]
    wanted = sorted(set().union(*questions))
    best = _best_documents(save(occurrences(docs, wanted), "occurrences"), questions, wanted, top)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame([(number, row.item_id) for number, row in enumerate(rows)], f"item bigint, item_id {id_type}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents for the text of each item, by how rare and how frequent their common terms are.

    ``docs`` has ``doc_id`` (bigint) and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored. Returns ``item_id, rank, doc_id, score``; documents that share no term of
    weight with an item are not listed. Equal scores are ranked by ``doc_id``, null last. Null texts
    have no terms. Items repeated whole count once; different texts under one id are ranked
    separately. A single item must fit into the memory of a worker.
    """
    asked = items.select("item_id", "text").where("text is not null").distinct()
    n_blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    id_type = items.schema["item_id"].dataType.simpleString()
    found = None
    for block in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).orderBy("item_id", "text").collect()
        part = _search(docs, rows, id_type, top)
        found = part if found is None else found.unionByName(part)
    return found
