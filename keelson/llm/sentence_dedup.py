"""Remove sentences that repeat from earlier documents, in runs.

Every run of consecutive sentences is hashed; a run that occurs more than once
keeps its first occurrence (smallest document id, then position), and every
sentence that another occurrence covers is removed. Single repeated sentences
and short passages stay, as common phrases and licence lines do no harm. The
length that counts is that of the whole passage, so lists and verse are found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import read_table
from keelson.llm.text_arrays import LOWER, PUNCTUATION, SPACE, RangeHash, counted, pieces
from keelson.session import written

STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def sentence_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of all sentences, plus the end. A sentence ends after a line
    break, or after '.', '!' or '?' before a space; none crosses a document."""
    n = len(data)
    start = np.zeros(n + 1, bool)
    start[offsets] = True
    start[1:n] |= (data[:-1] == 10) | (STOPS[data[:-1]] & SPACE[data[1:]])
    start[n] = True
    return np.flatnonzero(start)


class _Sentences:
    """Sentences with a letter or digit: their document and range."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        bounds = sentence_bounds(data, offsets)
        solid = ~(PUNCTUATION | SPACE)[data]
        self.letters = LOWER[data[solid]]
        place = counted(solid)[bounds]
        full = np.flatnonzero(place[1:] > place[:-1])
        self.start = bounds[full]
        self.low, self.high = place[full], place[full + 1]
        self.doc = np.searchsorted(offsets, self.start, "right") - 1
        # What stands between two sentences belongs to the first.
        self.end = np.minimum(np.append(self.start[1:], len(data))[:len(full)], offsets[self.doc + 1])
        self.first = np.searchsorted(self.doc, np.arange(len(offsets)))


def _runs(run: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RangeHash()
        for batch in batches:
            for row, data, offsets in pieces(batch.column(2)):
                s = _Sentences(data, offsets)
                begin = np.arange(max(0, len(s.doc) - run + 1))
                begin = begin[s.doc[begin] == s.doc[begin + run - 1]]
                values = hashes.load(s.letters).of(s.low[begin], s.high[begin + run - 1])
                rows = pa.array(row + s.doc[begin])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array((begin - s.first[s.doc[begin]]).astype(np.int32)), pa.array(values.view(np.int64))],
                    ["doc_id", "doc_key", "position", "run"])

    return compute


def _without(run: int, least_letters: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, repeated in zip(batch.column(1), batch.column(2)):
                if not text.is_valid:
                    out.append((0, 0, None))
                    continue
                raw = text.as_buffer().to_pybytes()
                data = np.frombuffer(raw, np.uint8)
                s = _Sentences(data, np.array([0, len(data)]))
                gone = np.zeros(len(s.start), bool)
                if repeated.is_valid:
                    at = repeated.values.to_numpy()
                    for k in range(run):
                        gone[at + k] = True
                    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
                    for a, b in edges.reshape(-1, 2).tolist():
                        gone[a:b] = s.high[b - 1] - s.low[a] >= least_letters
                kept, last = [], 0
                for start, end in zip(s.start[gone].tolist(), s.end[gone].tolist()):
                    kept.append(raw[last:start])
                    last = end
                out.append((len(gone), int(gone.sum()), b"".join([*kept, raw[last:]]).decode("utf-8", "replace")))
            n, removed, texts = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_sentences", "n_removed", "text"])

    return compute


def remove_repeated_sentences(docs: DataFrame, run: int = 2, least_letters: int = 40) -> DataFrame:
    """Documents of (doc_id, text) without sentences that repeat in runs of
    ``run`` sentences, where adjoining runs have ``least_letters`` bytes of
    letters and digits or more together. The measure is the same for languages
    that put no spaces between words; 0 removes every repeated run.

    Returns doc_id, n_sentences, n_removed and the remaining text, one row per
    input row; a missing text stays missing. Case, spaces and punctuation are
    ignored when comparing. Rows equal in id and text are one document, so
    each keeps what the other keeps. Other columns are ignored.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    id_type = dict(docs.dtypes)["doc_id"]
    runs = rows.mapInArrow(_runs(run), f"doc_id {id_type}, doc_key long, position int, run long")
    place = F.struct("doc_id", "doc_key", "position")
    # Written first, so that Spark can split the join where one run is very common.
    repeated = written(runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter(
        "first <> last").select("run", "first"), "sentences")
    later = runs.join(repeated, "run").filter(place != F.col("first"))
    lists = later.groupBy("doc_key").agg(F.collect_set("position").alias("repeated"))
    return rows.join(lists, "doc_key", "left").select("doc_id", F.col("text").cast("binary"), "repeated").mapInArrow(
        _without(run, least_letters), f"doc_id {id_type}, n_sentences long, n_removed long, text string")


def documents_without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder without repeated runs of sentences."""
    return remove_repeated_sentences(read_table(spark, data_dir, "documents"))
