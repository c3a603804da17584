"""Toxicity from two language models, one per class.

A Kneser-Ney model of toxic and one of ordinary documents give each word a
probability after the word before it. Both are learnt from a sample of labelled
documents, in which equal texts count once. A pair of words is discounted and
leaves the rest to the word alone, which counts by the number of different
words before it; that again leaves the rest to a backoff that both classes
share, the word's share of all words of the whole corpus.

Pairs and words whose documents differ no more than chance allows tell
nothing: a pair is then judged by its word, and a word not at all. The
difference of the two log-likelihoods per word is turned into a probability by
a logistic curve.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import read_table
from keelson.llm.labelled import fold, logistic, probability, training_labels
from keelson.llm.text_arrays import RangeHash, mix, normal_letters, pieces, word_bounds
from keelson.session import written

# Labelled documents of each class that the models learn from, at most.
LEARN_FROM = 10_000
DISCOUNT = 0.75
# Standard deviations by which a toxic count must differ from its share; there
# are far more pairs than words to differ by chance.
CHANCE, PAIR_CHANCE = 3.0, 6.0
# Documents the logistic curve is fitted on, at most; the models don't see them.
CURVE_ON = 2000
CURVE_FOLD = 4
CLASSES = ("toxic", "ordinary")
# In place of the word before: a text's start, and any word.
START, ANY = 0, 1


def _words(data: np.ndarray, offsets: np.ndarray, hashes: RangeHash) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, the word before each or START, first word of each
    text and their number)."""
    data, offsets = normal_letters(data, offsets)
    starts, ends, first = word_bounds(data, offsets)
    words = hashes.load(data).of(starts, ends).view(np.int64)
    before = np.zeros_like(words)
    before[1:] = words[:-1]
    before[first[:-1][first[:-1] < len(words)]] = START
    return words, before, first


def _pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(before.view(np.uint64)) + word.view(np.uint64)).view(np.int64)


def _documents_holding(before: np.ndarray, word: np.ndarray, doc: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Different documents of either class per pair."""
    order = np.lexsort((doc, word, before))
    word, before, doc = word[order], before[order], doc[order]
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (before[1:] != before[:-1])
    other = new.copy()
    other[1:] |= doc[1:] != doc[:-1]
    new = np.flatnonzero(new)
    toxic, both = (np.add.reduceat(x, new, dtype=np.int64) for x in (other & (labels[doc] == 1), other))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (before[new], word[new], toxic, both - toxic)],
                                      ["before", "word", *CLASSES])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either class that hold a word after another, and those that
    hold it at all (after ANY)."""
    hashes = RangeHash()
    for batch in batches:
        labels = batch.column(1).to_numpy()
        for row, data, offsets in pieces(batch.column(0)):
            word, before, first = _words(data, offsets, hashes)
            doc = row + np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            if len(word):
                yield _documents_holding(before, word, doc, labels)
                yield _documents_holding(np.full_like(before, ANY), word, doc, labels)


def learning_sample(docs: DataFrame, labels: DataFrame, most: int = LEARN_FROM) -> DataFrame:
    """(text, label) of at most ``most`` documents of each class, equal texts
    once. Only ids are sent around, so no text is shuffled."""
    known = training_labels(labels, "toxic").filter(fold() != CURVE_FOLD)
    chosen = [known.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (1, 0)]
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    once = hashed.drop("text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").groupBy("text_hash").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    return hashed.join(F.broadcast(once), ["doc_id", "text_hash"]).select("text", "label")


def _beyond_chance(toxic: Column, both: Column, share: Column, chance: float) -> Column:
    expected = both * share
    return F.abs(toxic - expected) > chance * F.sqrt(expected + 1)


@dataclass
class ToxicityModel:
    """Log-probability under the toxic model less that under the ordinary one,
    for all telling words and pairs, by sorted hashes; and the curve."""

    words: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    word_ratios: np.ndarray = field(default_factory=lambda: np.empty(0))
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    pair_ratios: np.ndarray = field(default_factory=lambda: np.empty(0))
    curve: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0]))

    def difference(self, texts: pa.Array) -> np.ndarray:
        """Log-likelihood difference per word of every text; none without words."""
        out, hashes = [np.empty(0)], RangeHash()
        for _, data, offsets in pieces(texts):
            words, before, first = _words(data, offsets, hashes)
            ratio = np.zeros(len(words))
            for known, ratios, keys in ((self.words, self.word_ratios, words),
                                        (self.pairs, self.pair_ratios, _pair_key(before, words))):
                if len(known):
                    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    found = known[at] == keys
                    ratio[found] = ratios[at[found]]
            total = np.concatenate(([0.0], np.cumsum(ratio)))
            out.append((total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1))
        return np.concatenate(out)


def _occurrences(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the ``wanted`` words (sorted hashes) by number, and all words as -1."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = RangeHash(), np.zeros(len(wanted) + 1, np.int64)
        for batch in batches:
            for _, data, offsets in pieces(batch.column(0)):
                words, _, _ = _words(data, offsets, hashes)
                at = np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)
                counts[:-1] += np.bincount(at[wanted[at] == words], minlength=len(wanted))
                counts[-1] += len(words)
        numbers = np.append(np.arange(len(wanted)), -1)
        yield pa.RecordBatch.from_arrays([pa.array(x[counts > 0]) for x in (numbers, counts)], ["word", "n"])

    return compute


def _discounted(count: np.ndarray, total: np.ndarray | int, kinds: np.ndarray | int, rest: np.ndarray) -> np.ndarray:
    """Kneser-Ney probability: the discounted share, and what was taken off
    spread by ``rest``. Without any count it is ``rest``."""
    total_or_one = np.maximum(total, 1)
    return np.where(np.asarray(total) > 0, np.maximum(count - DISCOUNT, 0) / total_or_one
                    + DISCOUNT * kinds / total_or_one * rest, rest)


def fit_models(docs: DataFrame, labels: DataFrame, most: int = LEARN_FROM) -> ToxicityModel:
    """The two models, without the curve. Without documents of both classes
    nothing tells them apart."""
    counts = written(learning_sample(docs, labels, most).mapInArrow(
        _count_pairs, "before long, word long, toxic long, ordinary long").groupBy("before", "word").agg(
            *[F.sum(c).alias(c) for c in CLASSES]), "toxicity")
    pairs, alone = counts.filter(F.col("before") != ANY), F.col("before") == ANY
    words = written(counts.groupBy("word").agg(
        *[F.count_if(~alone & (F.col(c) > 0)).alias(c) for c in CLASSES],
        *[F.sum(F.when(alone, F.col(c))).alias(f"{c}_documents") for c in CLASSES]), "toxicity")
    n = words.agg(*[F.sum(c).alias(c) for x in CLASSES for c in (x, f"{x}_documents")],
                  *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in CLASSES]).first()
    if not n["toxic"] or not n["ordinary"]:
        return ToxicityModel()

    both = lambda x, suffix="": F.col(f"{x}toxic{suffix}") + F.col(f"{x}ordinary{suffix}")
    # Documents are compared: different words before it grow more slowly than a class does.
    telling = _beyond_chance(F.col("toxic_documents"), both("", "_documents"), F.lit(
        n["toxic_documents"] / (n["toxic_documents"] + n["ordinary_documents"])), CHANCE)
    telling_pairs = pairs.alias("p").join(words.alias("w"), "word").filter(_beyond_chance(
        F.col("p.toxic"), both("p."), F.col("w.toxic_documents") / both("w.", "_documents"), PAIR_CHANCE))
    histories = pairs.groupBy("before").agg(
        *[F.sum(c).alias(f"{c}_after") for c in CLASSES],
        *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in CLASSES])
    found = telling_pairs.select("before", "word", "p.toxic", "p.ordinary").join(histories, "before").toArrow()
    found = {c: found[c].to_numpy() for c in found.column_names}
    of_pairs = docs.sparkSession.createDataFrame(
        pa.table({"word": pa.array(np.unique(found["word"]), pa.int64())}))
    known = words.filter(telling).withColumn("telling", F.lit(True)).union(
        words.filter(~telling).withColumn("telling", F.lit(False)).join(of_pairs, "word", "left_semi")).toArrow()
    known = {c: known[c].to_numpy() for c in ("word", "telling", *CLASSES)}
    if not len(known["word"]):
        return ToxicityModel()
    order = np.argsort(known["word"])
    known = {c: v[order] for c, v in known.items()}

    used = np.zeros(len(order) + 1)
    for r in docs.select("text").mapInArrow(_occurrences(known["word"]), "word long, n long").groupBy("word").agg(
            F.sum("n").alias("n")).toArrow().to_pylist():
        used[r["word"]] = r["n"]
    shared = (used[:-1] + 1) / (used[-1] + len(order))
    alone = {c: _discounted(known[c], n[c], n[f"{c}_kinds"], shared) for c in CLASSES}
    at = np.searchsorted(known["word"], found["word"])
    after = {c: _discounted(found[c], found[f"{c}_after"], found[f"{c}_kinds"], alone[c][at]) for c in CLASSES}
    keys = _pair_key(found["before"], found["word"])
    by_key = np.argsort(keys)
    return ToxicityModel(
        known["word"][known["telling"]], np.log(alone["toxic"] / alone["ordinary"])[known["telling"]],
        keys[by_key], np.log(after["toxic"] / after["ordinary"])[by_key])


def _differences(docs: DataFrame, model: ToxicityModel, other: str) -> DataFrame:
    """(``other``, apart) of every document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.difference(batch.column(1)))], [other, "apart"])

    return docs.select(other, "text").mapInArrow(compute, f"{other} {dict(docs.dtypes)[other]}, apart double")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    model = fit_models(docs, labels)
    chosen = training_labels(labels, "toxic").filter(fold() == CURVE_FOLD).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(CURVE_ON)
    judged = _differences(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), model, "label").orderBy(
        "apart", "label").toArrow()
    model.curve = logistic(judged["apart"].to_numpy()[:, None] * 100, judged["label"].to_numpy().astype(float))
    return model


def judge_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of all documents of (doc_id, text), learnt from the labels
    outside fold 0.

    Returns doc_id, held_out (fold 0), score and predicted (1 from 0.5 on), one
    row per input row. Missing texts and those without words get the score of a
    text that tells nothing. Other columns are ignored.
    """
    model = fit_toxicity(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = probability(model.difference(batch.column(1))[:, None] * 100, model.curve)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents of a data folder."""
    return judge_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
