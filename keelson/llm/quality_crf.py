"""Document quality from a conditional random field over lines.

Every line is labelled good or bad from its own features and those of its
neighbours, in a linear chain in which neighbouring labels depend on each
other. The forward-backward marginals of a document's lines, weighted by
length, give its quality, which a logistic curve turns into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import read_table
from keelson.llm.labelled import fold, labelled_sample, logistic, probability
from keelson.llm.text_arrays import SPACE, RangeHash, counted, pieces, word_bounds

# Labelled documents the field is fitted on, at most.
TRAINED_ON = 2000
STEPS = 120
# Nine of a line, the same of its neighbours, and a constant.
N_FEATURES = 19

CLASSES = {name: np.isin(np.arange(256), codes) for name, codes in {
    "capitals": range(65, 91), "letters": [*range(65, 91), *range(97, 123), *range(128, 256)],
    "digits": range(48, 58), "marks": [ord(c) for c in "#*$%&<>"], "bars": [ord("|")],
    "shouts": [ord("!")]}.items()}


def line_features(data: np.ndarray, offsets: np.ndarray, hashes: RangeHash) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, length in bytes, document) of every line that is not blank."""
    n = len(data)
    start = np.zeros(n + 1, bool)
    start[offsets] = start[n] = True
    start[1:] |= data == 10
    bounds = np.flatnonzero(start)
    within = lambda mask: np.diff(counted(mask)[bounds])
    solid = within(~SPACE[data])
    full = np.flatnonzero(solid)
    bounds_of = bounds[full], bounds[full + 1] - (data[bounds[full + 1] - 1] == 10)
    doc = np.searchsorted(offsets, bounds[full], "right") - 1
    solid = solid[full].astype(float)
    share = {k: within(mask[data])[full] / solid for k, mask in CLASSES.items()}
    content = hashes.load(data).of(*bounds_of)
    starts, stops, _ = word_bounds(data, offsets)
    word = hashes.of(starts, stops)
    again = np.zeros(n, bool)
    again[starts[1:][word[1:] == word[:-1]]] = True
    _, kind, times = np.unique(np.stack([doc.astype(np.uint64), content]), axis=1, return_inverse=True,
                               return_counts=True)
    begins = np.zeros(n, bool)
    begins[starts] = True
    words = np.maximum(within(begins)[full], 1)
    own = np.column_stack([
        within(again)[full] / words * 3,
        share["marks"] * 5, share["bars"] * 5, share["shouts"] * 5, share["digits"],
        share["capitals"] / np.maximum(share["letters"], 1e-9), times[kind.ravel()] > 1,
        np.log1p(words) / 3, np.minimum(solid / words, 30) / 10])
    # The lines before and after, where they belong to the same document.
    near = np.zeros_like(own)
    same = doc[1:] == doc[:-1] if len(doc) else np.empty(0, bool)
    near[1:][same] += own[:-1][same] / 2
    near[:-1][same] += own[1:][same] / 2
    return np.column_stack([own, near, np.ones(len(own))]), solid, doc


def marginals(odds: np.ndarray, first: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``odds`` are the log-odds of good per line, chains lie end to end from
    ``first`` on, and ``stay`` is the 2x2 table of transition scores. Returns
    the chance of good per line, and the expected number of each transition.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    move = np.exp(stay)
    node = np.exp(np.stack([-np.clip(odds, -30, 30) / 2, np.clip(odds, -30, 30) / 2], axis=1))
    alpha, beta = np.ones((len(odds), 2)), np.ones((len(odds), 2))
    active = [int(np.searchsorted(-length, -t, "left")) for t in range(int(length.max(initial=0)))]
    for t, k in enumerate(active):
        at = begin[:k] + t
        now = node[at] if t == 0 else (alpha[at - 1] @ move) * node[at]
        alpha[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        at = begin[:active[t + 1]] + t
        now = (beta[at + 1] * node[at + 1]) @ move.T
        beta[at] = now / now.sum(axis=1, keepdims=True)
    both = alpha * beta
    inner = np.ones(len(odds), bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(inner)
    pair = alpha[at - 1][:, :, None] * move * (node[at] * beta[at])[:, None, :]
    pair /= pair.sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(axis=1), pair.sum(axis=0)


@dataclass
class LineField:
    """Line weights, transition scores and the curve from the weighted share
    of good lines to a probability."""

    weights: np.ndarray
    stay: np.ndarray
    curve: np.ndarray
    empty: float

    def shares(self, features: np.ndarray, size: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
        """Length-weighted log-odds of good lines of each of ``n`` documents."""
        good, _ = marginals(features @ self.weights, np.searchsorted(doc, np.arange(n + 1)), self.stay)
        total = np.bincount(doc, size, n)
        share = np.bincount(doc, size * good, n) / np.maximum(total, 1)
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))

    def scores(self, data: np.ndarray, offsets: np.ndarray, hashes: RangeHash) -> np.ndarray:
        features, size, doc = line_features(data, offsets, hashes)
        n = len(offsets) - 1
        scores = probability(self.shares(features, size, doc, n)[:, None], self.curve)
        return np.where(np.bincount(doc, minlength=n) > 0, scores, self.empty)


def fit_line_field(sample: list[tuple[str, int]]) -> LineField:
    """Fit to documents whose label holds for each of their lines. Every
    document counts the same whatever its number of lines."""
    labels = np.array([y for _, y in sample], float)
    parts, hashes, n = [], RangeHash(), 0
    for _, data, offsets in pieces(pa.array([t for t, _ in sample], pa.string())):
        features, size, doc = line_features(data, offsets, hashes)
        parts.append((features, size, doc + n))
        n += len(offsets) - 1
    features, size, doc = (np.concatenate(x) for x in zip(*parts)) if parts else (
        np.empty((0, N_FEATURES)), np.empty(0), np.empty(0, np.int64))
    first = np.searchsorted(doc, np.arange(len(sample) + 1))
    label = labels[doc].astype(int)
    weight = 1 / np.maximum(np.diff(first), 1)[doc]
    theta, stay = np.zeros(features.shape[1]), np.zeros((2, 2))
    pace = np.zeros(features.shape[1])
    inner = np.diff(first).clip(1) - 1
    seen = np.diag([inner[labels == k].sum() for k in (0, 1)]).astype(float)
    for step in range(STEPS if len(label) else 0):
        good, pairs = marginals(features @ theta, first, stay)
        slope = features.T @ (weight * (label - good)) / len(sample) - 1e-3 * theta
        pace = 0.9 * pace + slope
        theta = theta + pace
        stay = np.clip(stay + (seen - pairs) / max(1.0, seen.sum()), -2, 2)
    share = (labels.sum() + 1) / (len(labels) + 2)
    field = LineField(theta, stay, np.array([1.0, 0.0]), float(share))
    odds = field.shares(features, size, doc, len(sample)) if len(sample) else np.empty(0)
    lined = np.diff(first) > 0
    field.curve = logistic(odds[lined][:, None], labels[lined])
    return field


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """(doc_id, score) of every row of (doc_id, text). A text without words gets
    the share of good documents in training; other columns are ignored."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RangeHash()
        for batch in batches:
            scores = [field.scores(data, offsets, hashes) for _, data, offsets in pieces(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.empty(0), *scores]))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Quality of all documents, learnt from the labels outside fold 0.

    Returns doc_id, held_out (fold 0), score and predicted (1 from
    ``threshold`` on), one row per input row.
    """
    field = fit_line_field(labelled_sample(docs, labels, "quality", TRAINED_ON))
    return score_quality(docs, field).select(
        "doc_id", (fold() == 0).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents of a data folder."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def drop_bad_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without those scored below ``threshold``, all columns kept."""
    field = fit_line_field(labelled_sample(docs, labels, "quality", TRAINED_ON))

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        hashes = RangeHash()
        column = pa.array(texts, pa.string(), from_pandas=True)
        return pd.Series(np.concatenate(
            [np.empty(0), *(field.scores(data, offsets, hashes) for _, data, offsets in pieces(column))]))

    return docs.filter(quality("text") >= threshold)
