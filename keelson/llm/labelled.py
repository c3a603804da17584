"""Labelled documents for training and judging the corpus classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: str = "doc_id") -> Column:
    """0 to 4 from the id alone; fold 0 is held out from all training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS, F.lit(0)).cast("int")


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of all rows that may be learnt from, one per document."""
    return labels.filter((fold() != 0) & F.col(label).isNotNull()).groupBy("doc_id").agg(
        F.max(F.col(label).cast("int")).alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int,
                    folds: tuple[int, ...] = (1, 2, 3, 4)) -> list[tuple[str, int]]:
    """At most ``most`` (text, label) pairs, spread over the table by hash. The
    sampled ids are few, so the documents are searched in place."""
    chosen = training_labels(labels, label).filter(fold().isin(*folds)).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text")
    return [(r["text"] or "", r["label"]) for r in rows.collect()][:most]


def logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression (the last one is the intercept), by
    Newton's method. Without both labels it gives the share of label 1."""
    x = np.column_stack([features, np.ones(len(labels))])
    w = np.zeros(x.shape[1])
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(np.unique(labels)) < 2:
        w[-1] = np.log(share / (1 - share))
        return w
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + penalty * w
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        w -= np.clip(np.linalg.solve(curve, slope), -5, 5)
    return w


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
