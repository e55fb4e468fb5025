"""Quality rules: plain limits first, then boosted trees for what passes them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from binforge.llm.labelled import labelled_shares
from binforge.llm.text_stats import COUNTS, SHARES, text_stats
from binforge.llm.trees import Trees, fit_trees

#: More of these never makes a text better, whatever the sample says.
NEVER_BETTER = ("symbol_share", "dup_line_share", "repeat_share")


def train_rules(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> Trees | None:
    """Fit the trees to at most ``rows`` labelled documents; None where there are none."""
    shares, quality = labelled_shares(docs, labels, rows)
    if not len(shares):
        return None
    return fit_trees(shares, quality, np.array([-(name in NEVER_BETTER) for name in SHARES]))


def apply_rules(
    docs: DataFrame, trees: Trees | None, min_words: int = 20, max_repeat_percent: int = 30, min_score: float = 0.5
) -> DataFrame:
    """Judge every document by its whole text.

    Takes ``doc_id, text``; null counts as empty. Returns one row per input row: ``doc_id``,
    the counts ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``,
    ``base_failed`` (too few words, or too many of them in repeated runs), ``score`` and
    ``kept``. A document is kept if it passes the limits and the trees score it at
    ``min_score`` or more; without trees the limits alone decide.
    """

    @pandas_udf("double")
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for shares in batches:
            yield pd.Series(trees.probability(shares.to_numpy(float)) if trees else np.ones(len(shares)))

    counts = docs.select("doc_id", text_stats(docs.sparkSession).alias("stats"))
    repeated = 100 * F.col("stats.n_repeat_words") > max_repeat_percent * F.col("stats.n_words")
    judged = counts.select(
        "doc_id", *(f"stats.{name}" for name in COUNTS),
        ((F.col("stats.n_words") < min_words) | repeated).alias("base_failed"),
        score(F.struct(*(f"stats.{name}" for name in SHARES))).alias("score"),
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
