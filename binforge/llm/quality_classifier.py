"""A quality classifier made of weighted rules.

Boosted trees over text statistics suggest rules: every path from a root is a conjunction
of comparisons. Logistic regression with an L1 penalty keeps the few that matter and
weighs them. The result is a sum of conditions that Spark evaluates as a column.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binforge.llm.labelled import labelled_shares
from binforge.llm.text_stats import SHARES, text_stats
from binforge.llm.trees import Trees, fit_trees, sigmoid

#: A comparison: position of the feature, whether it must be above, and the threshold.
Comparison = tuple[int, bool, float]
Rule = tuple[Comparison, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules over ``features``, a weight for each, and the log-odds where none holds."""

    features: tuple[str, ...]
    rules: list[Rule]
    weights: list[float]
    intercept: float

    def score(self, stats: str = "stats") -> Column:
        """The probability of label 1 from the struct column ``stats``."""
        margin = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            margin = margin + F.when(self._holds(rule, stats), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-margin))

    def _holds(self, rule: Rule, stats: str) -> Column:
        condition = F.lit(True)
        for feature, above, threshold in rule:
            value = F.col(f"{stats}.{self.features[feature]}")
            condition = condition & (value > threshold if above else value <= threshold)
        return condition


def tree_rules(trees: Trees) -> list[Rule]:
    """Every path from a root to another node, without repeats."""
    rules: dict[Rule, None] = {}
    for feature, threshold in zip(trees.feature, trees.threshold, strict=True):
        todo: list[tuple[int, Rule]] = [(0, ())]
        while todo:
            node, path = todo.pop()
            if path:
                rules[path] = None
            if feature[node] >= 0:
                for above in (False, True):
                    step = (int(feature[node]), above, float(threshold[node]))
                    todo.append((2 * node + 1 + above, (*path, step)))
    return list(rules)


def rule_matrix(rules: list[Rule], rows: np.ndarray) -> np.ndarray:
    """1 where the rule (column) holds for the row."""
    holds = np.ones((len(rows), len(rules)))
    for column, rule in enumerate(rules):
        for feature, above, threshold in rule:
            holds[:, column] *= (rows[:, feature] > threshold) == above
    return holds


def lasso_logistic(x: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression with an L1 penalty on the weights.

    Accelerated proximal gradient descent: a gradient step on the mean loss, then every
    weight moves towards zero by the penalty.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    size = 4 / max(np.linalg.norm(x.T @ x / len(x), 2), 1e-9)
    shrink = np.full(x.shape[1], size * penalty)
    shrink[-1] = 0
    weights = ahead = np.zeros(x.shape[1])
    pace = 1.0
    for _ in range(steps):
        moved = ahead - size * (x.T @ (sigmoid(x @ ahead) - labels)) / len(x)
        new = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = new + (pace - 1) / next_pace * (new - weights)
        weights, pace = new, next_pace
    return weights[:-1], float(weights[-1])


def fit_rules(rows: np.ndarray, labels: np.ndarray, features: tuple[str, ...] = SHARES, penalty: float = 1e-3) -> RuleEnsemble:
    """Fit an ensemble. Without rows every text scores 0.5."""
    if not len(rows):
        return RuleEnsemble(features, [], [], 0.0)
    rules = tree_rules(fit_trees(rows, labels, n_trees=40, depth=3, row_share=0.5))
    weights, intercept = lasso_logistic(rule_matrix(rules, rows), labels, penalty)
    used = np.flatnonzero(weights)
    return RuleEnsemble(features, [rules[i] for i in used], [float(weights[i]) for i in used], intercept)


def train_classifier(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, rows: int = 20_000) -> RuleEnsemble:
    """Fit the rules to at most ``rows`` labelled documents; see :func:`labelled_shares`."""
    return fit_rules(*labelled_shares(docs, labels, rows, learn_from))


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``doc_id, score`` of every row, from its whole text alone; a null text counts as empty."""
    measured = docs.select("doc_id", text_stats(docs.sparkSession).alias("stats"))
    return measured.select("doc_id", model.score().alias("score"))


def keep_good(docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3) -> DataFrame:
    """The documents that score ``threshold`` or more; columns and rows that stay are unchanged."""
    measured = docs.select(F.struct("*").alias("doc"), "text").select("doc", text_stats(docs.sparkSession).alias("stats"))
    return measured.where(model.score() >= threshold).select("doc.*")
