"""Find stretches of a text that repeat one phrase over and over.

Periods below ``SMALL`` words are found by comparing the text with itself at
that distance. Longer ones are found at scales that double: a scale of t words
looks for periods from t to 2t. It hashes all windows of t words and selects
those positions whose window, or the one t words on, has the least hash of all
windows between. The choice depends on the next 2t words alone, so repeated
phrases select the same places in every copy, at about 2 of t positions. Two
selected places in a row with the same 2t words propose their distance as a
period, which is followed to both sides as far as the words agree. Windows of
much smaller period have equal hashes everywhere, so they are left out; the
runs found before tell where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.text_arrays import PrimeHash, counted

SMALL = 8
# A run repeats its phrase four times or more and has six words or more.
REPEATS, LEAST_WORDS = 4, 6
# Words of texts handled together; a longer text is handled alone.
AT_ONCE = 1 << 18
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _long_enough(length: np.ndarray, period: np.ndarray | int) -> np.ndarray:
    return length >= np.maximum(LEAST_WORDS, REPEATS * period)


def _small_periods(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of all stretches with a period below SMALL."""
    found = []
    for period in range(1, min(SMALL, len(words))):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        turns = np.flatnonzero(np.diff(same))
        start, length = turns[::2], turns[1::2] - turns[::2] + period
        keep = _long_enough(length, period)
        found.append(np.stack([start[keep], length[keep], np.full(keep.sum(), period)], axis=1))
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` + 1 values in a row; ``width`` is a power of two."""
    low, reach = values, 1
    while reach < width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[:-1], values[width:])


def _selected(hashes: PrimeHash, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions chosen by the hashes of the 2 * ``scale`` words after them."""
    window = hashes.every(scale)
    periodic = runs[(runs[:, 2] * REPEATS <= scale) & (runs[:, 1] >= scale)]
    if len(periodic):
        inside = np.zeros(len(window) + 1, np.int64)
        np.add.at(inside, periodic[:, 0], 1)
        np.add.at(inside, periodic[:, 0] + periodic[:, 1] - scale + 1, -1)
        window[np.cumsum(inside[:-1]) > 0] = NEVER
    least = _least(window, scale)
    return np.flatnonzero((least != NEVER) & ((window[:len(least)] == least) | (window[scale:] == least)))


def _agreement(hashes: PrimeHash, left: np.ndarray, right: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
    """How many words (at most ``most``) agree from ``left`` and ``right`` on, forwards or
    backwards, by binary search."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        if way > 0:
            same = hashes.of(left, left + middle) == hashes.of(right, right + middle)
        else:
            same = hashes.of(left - middle, left) == hashes.of(right - middle, right)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def periodic_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """(start, length, period) of all runs in a sequence of word numbers, by
    start and period: maximal stretches with that smallest period. Runs are
    known to have at most ``longest`` words."""
    runs, n, scale = _small_periods(words), len(words), SMALL
    longest = n if longest is None else longest
    hashes = PrimeHash().load(words) if longest >= REPEATS * scale else None
    while longest >= REPEATS * scale:
        at = _selected(hashes, scale, runs)
        if len(at):
            context = hashes.of(at, at + 2 * scale)
            order = np.argsort(context, kind="stable")
            here, there = at[order[:-1]], at[order[1:]]
            near = (context[order[:-1]] == context[order[1:]]) & (there - here >= scale) & (there - here < 2 * scale)
            here, there = here[near], there[near]
            period = there - here
            before = _agreement(hashes, here, there, here, -1)
            length = before + period + _agreement(hashes, here, there, n - there, 1)
            keep = _long_enough(length, period)
            runs = np.concatenate([runs, np.stack([here - before, length, period], axis=1)[keep]])
        scale *= 2
    # A stretch also has all multiples of its smallest period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _batched(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in groups of about AT_ONCE words."""
    group, size = [], 0
    for text in texts.cast(pa.large_binary()):
        words = (text.as_py() or b"").split()
        if group and size + len(words) > AT_ONCE:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words) + 1
    if group:
        yield group


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """One sequence of word numbers, each text ended by a number of its own,
    and where the texts start."""
    seen: dict[bytes, int] = {}
    ends = np.cumsum([len(words) + 1 for words in texts])
    numbers = np.empty(ends[-1], np.int64)
    start, fresh = 0, count(len(texts))
    for k, (words, end) in enumerate(zip(texts, ends.tolist())):
        numbers[start:end - 1] = np.fromiter(map(seen.setdefault, words, fresh), np.int64, len(words))
        numbers[end - 1] = k
        start = end
    return numbers, np.concatenate(([0], ends))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        row = 0
        for texts in _batched(batch.column(1)):
            numbers, starts = _numbered(texts)
            runs = periodic_runs(numbers, max(map(len, texts)))
            repeats = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
            repeated = np.cumsum(repeats[:-1]) > 0
            lost, first = counted(repeated)[starts], np.searchsorted(runs[:, 0], starts)
            listed, collapsed = [], []
            for k, words in enumerate(texts):
                own = runs[first[k]:first[k + 1]] - [starts[k], 0, 0]
                listed.append([dict(zip(("start", "length", "period"), run)) for run in own.tolist()])
                if lost[k] < lost[k + 1]:
                    gone = repeated[starts[k]:starts[k + 1]].tolist()
                    words = [word for word, drop in zip(words, gone) if not drop]
                collapsed.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, len(texts)), pa.array([len(words) for words in texts], pa.int64()),
                pa.array(listed, run_type), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])
            row += len(texts)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated phrases in every document of (doc_id, text).

    A run is a stretch of words in which words ``period`` apart are equal, for
    no smaller period, which no neighbouring word extends, and which has four
    periods and six words or more. Words are separated by ASCII spaces and
    compared as they are.

    Returns doc_id, n_words, runs (start, length, period; by start and period)
    and collapsed, the words joined by single spaces once each run is cut to
    its first period. One row per input row, repeated or not; missing and
    empty texts have no words and no runs, and other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _find, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, "
               "runs array<struct<start: long, length: long, period: long>>, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run that repeats its phrase most often; the first of equal ones, null without runs."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest run and digests of all runs and of the
    collapsed text, for every document of (doc_id, text)."""
    found = find_periodic_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), *[F.col(f"best.{c}") for c in ("start", "length", "period")],
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
