"""A bounded sample of labelled documents for fitting quality models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binforge.llm.storage import save
from binforge.llm.text_stats import SHARES, text_stats


def labelled_shares(
    docs: DataFrame, labels: DataFrame, rows: int, learn_from: Column | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Text shares and labels of at most ``rows`` labelled documents, to fit a model on the driver.

    ``labels`` has ``doc_id, quality``. Where more documents are labelled, those with the
    smallest hash of their id are taken, so that reruns agree. ``learn_from`` is a condition
    on ``doc_id``. Rows with a null id or label are not used.
    """
    known = labels.where("doc_id is not null and quality is not null")
    if learn_from is not None:
        known = known.where(learn_from)
    chosen = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(save(chosen, "labels")), "doc_id")
    stats = text_stats(docs.sparkSession)
    found = texts.select("doc_id", "quality", stats.alias("stats")).select("doc_id", "quality", *(f"stats.{c}" for c in SHARES))
    table = found.toPandas().sort_values(["doc_id", "quality", *SHARES])
    return table[list(SHARES)].to_numpy(float), table["quality"].to_numpy(float)
