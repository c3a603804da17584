"""Find documents that hold benchmark passages, edited ones too.

Three unchanged words in a row are a seed, and so are two pairs of words with at
most one word between them, since a copy with every third word replaced has
nothing longer. Each item is looked up by its rarest seeds only, so that a
wording which many items share leads to none of them. A document that holds a
rare seed is aligned with its item around that place (Smith-Waterman over
words), and the score says how much of the item it repeats. Every such place is
aligned; equal places in neighbouring documents share one alignment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import read_table
from keelson.llm.text_arrays import RangeHash, mix, normal_letters, pieces, word_bounds

# Characters of test items searched for in one pass over the documents; a
# larger benchmark takes more passes, so what is broadcast stays bounded.
ITEM_CHARS = 8_000_000
MATCH, MISMATCH, GAP = 2, -1, -1
# Words of the longest seed.
SEED_WORDS = 5
# Share of an item's seeds that it is looked up by at least: the rarest among
# all items, and every other seed as rare as the last of them.
RARE_SHARE = 0.25
# Words of text aligned at a time; a longer place is aligned alone.
ALIGNED_AT_ONCE = 1 << 14


def _words(hashes: RangeHash, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the first word of each text."""
    data, offsets = normal_letters(data, offsets)
    starts, ends, first = word_bounds(data, offsets)
    return hashes.load(data).of(starts, ends), first


def _seeds(grams: RangeHash, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first word, end) of all seeds. Two pairs have the same hash with
    and without a word between them, so a word can also be added or left out."""
    grams.load(words)
    triples, pairs = grams.every(3), grams.every(2)
    values, lengths = [triples], [np.full(len(triples), 3)]
    for length in (SEED_WORDS - 1, SEED_WORDS):
        n = max(0, len(words) - length + 1)
        values.append(mix(pairs[:n] * np.uint64(3) + pairs[length - 2:length - 2 + n]))
        lengths.append(np.full(n, length))
    at = np.concatenate([np.arange(len(v)) for v in values])
    return np.concatenate(values), at, at + np.concatenate(lengths)


def rare_seeds(seeds: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Which of the (seed, item) pairs, each given once, are among the rarest
    ``RARE_SHARE`` of their item, by the number of items that hold the seed."""
    _, which, held_by = np.unique(seeds, return_inverse=True, return_counts=True)
    held_by = held_by[which]
    order = np.lexsort((held_by, item))
    _, first, n = np.unique(item[order], return_index=True, return_counts=True)
    last_rare = held_by[order][first + np.ceil(n * RARE_SHARE).astype(np.int64) - 1]
    return held_by <= np.repeat(last_rare, n)[np.argsort(order)]


class Items:
    """Test items as word hashes, with a sorted table of the rare seeds of
    those that have ``least_words`` words."""

    def __init__(self, texts: list[str], least_words: int):
        hashes, grams = RangeHash(), RangeHash()
        self.words, table = [], []
        for i, text in enumerate(texts):
            data = np.frombuffer(text.encode(), np.uint8)
            words, _ = _words(hashes, data, np.array([0, len(data)]))
            self.words.append(words)
            values = np.unique(_seeds(grams, words)[0]) if len(words) >= least_words else np.empty(0, np.uint64)
            table.append(np.stack([values, np.full(len(values), i, np.uint64)], axis=1))
        table = np.concatenate([np.empty((0, 2), np.uint64), *table])
        table = table[rare_seeds(table[:, 0], table[:, 1])]
        table = table[np.argsort(table[:, 0], kind="stable")]
        self.grams, self.item = table[:, 0].copy(), table[:, 1].astype(np.int64)
        self.length = np.array([len(w) for w in self.words], np.int64)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.grams & np.uint64(0xFFFF)] = True


def align(item: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of ``item`` with each text, as a share of the score
    of a full copy."""
    width = max(map(len, texts))
    rows = np.zeros((len(texts), width), item.dtype)
    inside = np.zeros(rows.shape, bool)
    for i, text in enumerate(texts):
        rows[i, :len(text)], inside[i, :len(text)] = text, True
    slope = np.arange(width) * -GAP
    score, best = np.zeros((len(texts), width + 1), np.int64), np.zeros(len(texts), np.int64)
    for word in item:
        step = np.where((rows == word) & inside, MATCH, MISMATCH)
        now = np.maximum(np.maximum(score[:, :-1] + step, score[:, 1:] + GAP), 0)
        # A gap in the text carries the best score so far to the right.
        now = np.maximum.accumulate(now + slope, axis=1) - slope
        score[:, 1:] = now
        best = np.maximum(best, now.max(axis=1))
    return best / (MATCH * len(item))


def _align_places(items: Items, item: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """Score of every text against its item; equal pairs are aligned once."""
    pairs: dict[tuple[int, bytes], int] = {}
    which = np.array([pairs.setdefault((i, t.tobytes()), len(pairs)) for i, t in zip(item.tolist(), texts)])
    by_item: dict[int, list[tuple[int, np.ndarray]]] = {}
    for (i, text), k in pairs.items():
        by_item.setdefault(i, []).append((k, np.frombuffer(text, np.uint64)))
    scores = np.zeros(len(pairs))
    for i, group in by_item.items():
        group.sort(key=lambda x: -len(x[1]))
        while group:
            n = max(1, ALIGNED_AT_ONCE // len(group[0][1]))
            part, group = group[:n], group[n:]
            scores[[k for k, _ in part]] = align(items.words[i], [t for _, t in part])
    return scores[which]


def leaks(items: Items, least_score: float, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, items, scores) of the places where a text shares rare seeds with
    an item and, aligned with the words around it, scores ``least_score`` or more."""
    hashes, grams = RangeHash(), RangeHash()
    for row, data, offsets in pieces(texts):
        words, first = _words(hashes, data, offsets)
        values, begin, stop = _seeds(grams, words)
        hit = np.flatnonzero(items.maybe[values & np.uint64(0xFFFF)])
        low, high = (np.searchsorted(items.grams, values[hit], side) for side in ("left", "right"))
        n = high - low
        hit, entry = np.repeat(hit, n), np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = begin[hit]
        doc = np.searchsorted(first, at, "right") - 1
        inside = stop[hit] <= first[doc + 1]
        at, entry, doc = at[inside], entry[inside], doc[inside]
        order = np.lexsort((at, items.item[entry], doc))
        at, doc, item = at[order], doc[order], items.item[entry[order]]
        if not len(at):
            continue
        length = items.length[item]
        new = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])
                                             | (at[1:] - at[:-1] > 2 * length[1:]))))
        last = np.append(new[1:], len(at))
        start = np.maximum(first[doc[new]], at[new] - length[new])
        end = np.minimum(first[doc[new] + 1], at[last - 1] + SEED_WORDS + length[new])
        scores = _align_places(items, item[new], [words[a:b] for a, b in zip(start, end)])
        high = np.flatnonzero(scores >= least_score)
        yield row + doc[new[high]], item[new[high]], scores[high]


def _scored(items: Items, least_score: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, item, scores in leaks(items, least_score, batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(item), pa.array(scores)],
                    ["doc_id", "item", "score"])

    return compute


def _item_parts(benchmark: DataFrame) -> list[DataFrame]:
    """The items in parts of about ``ITEM_CHARS`` characters."""
    items = benchmark.select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = max(1, -(-chars // ITEM_CHARS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return [items.filter(part == i) for i in range(n)] if n > 1 else [items]


def _search(docs: DataFrame, items: DataFrame, least_words: int, least_score: float) -> DataFrame:
    spark, id_type = docs.sparkSession, dict(docs.dtypes)["doc_id"]
    known = items.collect()
    table = Items([r["text"] or "" for r in known], least_words)
    scored = docs.select("doc_id", "text").mapInArrow(
        _scored(table, least_score), f"doc_id {id_type}, item long, score double")
    ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(known)],
                                f"item long, item_id {dict(items.dtypes)['item_id']}")
    return scored.join(ids, "item").groupBy("doc_id", "item_id").agg(
        F.max("score").alias("score"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, least_words: int = 5,
                       least_score: float = 0.5) -> DataFrame:
    """(doc_id, item_id, score) of every document of (doc_id, text) that repeats
    a test item of (item_id, text) with at least ``least_score`` of the score of
    a full copy. A copy with a fifth of its words replaced scores about 0.7.

    Case and punctuation are ignored. Missing and empty texts match nothing,
    and items shorter than ``least_words`` words are not searched for, since those
    occur by chance. Rows that repeat an id give one result. Other columns are
    ignored; without documents or items there are no rows.
    """
    return reduce(DataFrame.union, [_search(docs, items, least_words, least_score) for items in _item_parts(benchmark)])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of a data folder that hold passages of its benchmark."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def _is_clean(items: Items, least_score: float) -> Callable[[str], Column]:
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        kept = np.ones(len(texts), bool)
        for rows, _, _ in leaks(items, least_score, pa.array(texts, pa.string(), from_pandas=True)):
            kept[rows] = False
        return pd.Series(kept)

    return clean


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 5,
                      least_score: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text repeats a test item, as
    ``find_contamination`` finds them, all columns kept.

    Each row is judged by its own text, so rows that share an id, or have none,
    stay or go apart. Missing and empty texts stay.
    """
    for items in _item_parts(benchmark):
        table = Items([r["text"] or "" for r in items.collect()], least_words)
        docs = docs.filter(_is_clean(table, least_score)("text"))
    return docs
