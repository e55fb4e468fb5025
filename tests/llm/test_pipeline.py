"""The corpus pipeline from raw documents to training sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from binforge.llm.storage import saved_tables, split_by_id


def test_sequences_can_be_built_from_the_result_alone(spark, sf0001, tokenizer_dir):
    before = saved_tables()
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert len([folder for folder in saved_tables() if folder not in before]) == 1
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    sequences, copies = defaultdict(dict), defaultdict(list)
    for row in rows:
        assert len(row.ids) == row.length and zlib.crc32(np.array(row.ids, "<u4").tobytes()) == row.ids_crc32
        sequences[row.sequence_id][row.offset] = row.ids
        copies[row.doc_id, row.start].append(row.ids)
    for parts in sequences.values():
        ids = [token for offset in sorted(parts) for token in parts[offset]]
        assert len(ids) <= 4096 and sorted(parts) == list(np.cumsum([0, *(len(parts[o]) for o in sorted(parts))])[:-1])
    for doc_id in {doc_id for doc_id, _ in copies}:
        ids = [token for key in sorted(k for k in copies if k[0] == doc_id) for token in copies[key][0]]
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
    kept = ["".join((texts[doc_id] or "").split()) for doc_id in {doc_id for doc_id, _ in copies}]
    assert 0 < len(kept) == len(set(kept)) < len(texts)


def test_rows_outside_the_filter_need_no_join(spark, documents):
    docs = documents([(i, "x") for i in range(1000)] + [(None, "y")])
    single, others = split_by_id(docs, spark.range(0, 50).toDF("doc_id"))
    found = {row.doc_id for row in others.collect()}
    assert {None, *range(50)} <= found and len(found) < 60
    assert {row.doc_id for row in single.collect()} == set(range(1000)) - found
    assert single.select("doc.*").columns == docs.columns
