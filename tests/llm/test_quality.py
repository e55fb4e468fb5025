"""Quality models: accuracy on held-out rows, and that their parts do what they promise."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from binforge.llm.quality_classifier import fit_rules, keep_good, lasso_logistic, rule_matrix, score_quality, train_classifier
from binforge.llm.quality_rules import apply_rules, train_rules
from binforge.llm.text_stats import SHARES
from binforge.llm.trees import fit_trees, sigmoid


def made_up_text(rng: random.Random, good: bool) -> str:
    """Made up for the test: plain words, or words full of symbols and repeats."""
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(rng.randrange(30, 120))]
    return " ".join(words) if good else " ".join(w + "###" for w in words[:12] * 4)


@pytest.fixture(scope="module")
def corpus(spark, documents):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, i % 4 > 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)], "doc_id bigint, quality int")
    return documents([*rows, (9000, None), (9001, ""), (None, "a b")]), labels


def test_rules_score_unseen_documents(corpus):
    docs, labels = corpus
    model = train_classifier(docs, labels, F.col("doc_id") % 5 != 0)
    assert model.rules and len(model.rules) < 60
    scores = score_quality(docs, model).collect()
    assert len(scores) == 603 and all(0 <= row.score <= 1 for row in scores)
    unseen = [row for row in scores if row.doc_id is not None and row.doc_id < 600 and row.doc_id % 5 == 0]
    assert np.mean([(row.score >= 0.3) == (row.doc_id % 4 > 0) for row in unseen]) > 0.97
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in scores if r.score >= 0.3}


def test_without_labels_nothing_is_learned(corpus):
    docs, labels = corpus
    model = train_classifier(docs, labels.limit(0))
    assert {row.score for row in score_quality(docs, model).collect()} == {0.5}
    verdicts = apply_rules(docs, train_rules(docs, labels.limit(0))).collect()
    assert all(row.kept != row.base_failed for row in verdicts)


def test_rule_columns_equal_their_matrix(spark):
    rng = np.random.default_rng(2)
    rows = rng.random((400, len(SHARES)))
    model = fit_rules(rows, (rows[:, 2] + rows[:, 5] > 1).astype(float))
    margin = rule_matrix(model.rules, rows) @ np.array(model.weights) + model.intercept
    table = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(rows)], ["i", *SHARES])
    got = table.select("i", F.struct(*SHARES).alias("stats")).select(model.score().alias("score"), "i").orderBy("i").collect()
    assert [row.score for row in got] == pytest.approx(list(sigmoid(margin)))


def test_lasso_finds_the_columns_that_matter():
    rng = np.random.default_rng(3)
    x = (rng.random((3000, 30)) < 0.5).astype(float)
    labels = (rng.random(3000) < sigmoid(3 * x[:, 4] - 3 * x[:, 9])).astype(float)
    weights, _ = lasso_logistic(x, labels, 0.02)
    assert set(np.flatnonzero(weights)) == {4, 9} and weights[4] > 1 > -1 > weights[9]


def test_constrained_scores_never_rise_with_the_feature():
    rng = np.random.default_rng(4)
    rows = rng.random((2000, 3))
    labels = (rng.random(2000) < 0.5 + 0.4 * np.sin(9 * rows[:, 0]) * rows[:, 1]).astype(float)
    trees = fit_trees(rows, labels, np.array([-1, 0, 0]), depth=4)
    steps = np.linspace(0, 1, 200)
    for other in rng.random((30, 2)):
        scores = trees.probability(np.column_stack([steps, np.tile(other, (200, 1))]))
        assert (np.diff(scores) <= 1e-12).all()
    free = fit_trees(rows, labels, depth=4)
    assert np.mean((free.probability(rows) > 0.5) == labels) > np.mean((trees.probability(rows) > 0.5) == labels)


def test_verdicts_on_limits_and_labels(corpus):
    docs, labels = corpus
    rows = {row.doc_id: row for row in apply_rules(docs, train_rules(docs, labels)).collect()}
    assert len(rows) == 603
    assert np.mean([rows[i].kept == (i % 4 > 0) for i in range(600)]) > 0.97
    for doc_id in (9000, 9001, None):
        assert rows[doc_id].base_failed and not rows[doc_id].kept
