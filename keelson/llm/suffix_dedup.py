"""Remove byte strings of a minimum length that occur anywhere else.

Prefix doubling ranks text positions by a short prefix, then repeatedly by
pairs of ranks at a growing offset, and drops a position as soon as its rank
is unique. Ranks here are hashes of the content, so equal strings get equal
ranks in every task and a round is one grouping in Spark.

Ranking every byte would move many times the input, so the first round ranks
one position of each window: the seed (a short prefix) with the least hash.
Equal windows have the same seed at the same place. Consecutive windows with
the same seed form a block:

1. Seeds that occur once drop out with all their windows.
2. Blocks that are equal as a whole are repeated as a whole.
3. Where blocks with equal seeds differ (at the edges of a repeated passage),
   one block of each kind is split into short blocks, whose seed is all that
   their windows have in common, and these go through the same two steps.
4. What is still open is ranked window by window: by the rank of the short
   block's seed and the few bytes that the window has around it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import read_table
from keelson.llm.text_arrays import RangeHash, mix, pieces
from keelson.session import written

SEED_BYTES = 64
# Windows of a short block.
SHORT = 16


def _least_position(ranks: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` ranks, the position of its least one, the
    leftmost of equals."""
    n = len(ranks)
    keyed = (ranks & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = keyed
    rows = padded.reshape(-1, width)
    so_far = np.minimum.accumulate(rows, axis=1).ravel()
    to_come = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - width + 1
    return (np.minimum(to_come[:windows], so_far[width - 1:width - 1 + windows])
            & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _blocks(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    seed_bytes = min(SEED_BYTES, length)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RangeHash()
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, data, offsets in pieces(batch.column(1)):
                if len(data) < length:
                    continue
                seeds = hashes.load(data).every(seed_bytes)
                at = _least_position(seeds, length - seed_bytes + 1)
                start = np.arange(len(at))
                doc = np.searchsorted(offsets, start, "right") - 1
                inside = start + length <= offsets[doc + 1]
                start, doc, at = start[inside], doc[inside], at[inside]
                if not len(start):
                    continue
                new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (doc[1:] != doc[:-1]))))
                last = np.append(new[1:], len(start)) - 1
                low, high, at, doc = start[new], start[last], at[new], doc[new]
                block = mix(hashes.of(low, high + length) + (at - low).astype(np.uint64))
                begin = offsets[doc]
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[row + doc]), *(pa.array((x - begin).astype(np.int32)) for x in (low, high, at)),
                    pa.array(seeds[at].view(np.int64)), pa.array(block.view(np.int64))],
                    ["doc_key", "low", "high", "at", "seed", "block"])

    return compute


def _short_blocks(length: int, short: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Split blocks into those of at most ``short`` windows, at places counted
    from the old seed, so that equal windows meet again. The new seed starts
    ``at`` the last of these windows and ends with the first; ``before`` and
    ``after`` are the bytes of the block around it."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RangeHash()
        for batch in batches:
            for key, text, spans in zip(*batch.columns):
                raw = text.as_buffer().to_pybytes()
                hashes.load(np.frombuffer(raw, np.uint8))
                low, high, at = (spans.values.field(c).to_numpy() for c in ("low", "high", "at"))
                least = (at - high) // short
                n = (at - low) // short - least + 1
                low, high, at = (np.repeat(x, n).astype(np.int64) for x in (low, high, at - short * least))
                at -= short * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
                low, high, end = np.maximum(low, at - short + 1), np.minimum(high, at), at - short + 1 + length
                block = mix(hashes.of(low, high + length) + (at - low).astype(np.uint64))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(at), key.as_py())), *(pa.array(x.astype(np.int32)) for x in (low, high, at)),
                    pa.array([raw[i:j] for i, j in zip(low.tolist(), at.tolist())], pa.binary()),
                    pa.array([raw[i:j] for i, j in zip(end.tolist(), (high + length).tolist())], pa.binary()),
                    pa.array(hashes.of(at, end).view(np.int64)), pa.array(block.view(np.int64))],
                    ["doc_key", "low", "high", "at", "before", "after", "seed", "block"])

    return compute


def _joined_by(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """A join that both sides are shuffled for. Tables of hashes take many times
    their file size in memory, so Spark would broadcast tables that the driver
    cannot hold."""
    return left.join(right.hint("merge"), list(keys), how)


def _sifted(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks that are repeated as a whole, and of those whose seed occurs in
    different blocks one of each kind."""
    seeds = blocks.groupBy("seed").agg(F.count("*").alias("n"), F.min("block").alias("a"), F.max("block").alias("b"))
    # Written first, so that Spark can split the join where one seed has many rows.
    seeds = written(seeds.filter("n > 1").select("seed", (F.col("a") != F.col("b")).alias("mixed")), "suffixes")
    repeated = written(_joined_by(blocks, seeds, "seed"), "suffixes")
    mixed = repeated.filter("mixed")
    place = [c for c in blocks.columns if c not in ("seed", "block")]
    kinds = written(mixed.groupBy("seed", "block").agg(
        F.count("*").alias("n"), F.min(F.struct(*place)).alias("one")), "suffixes")
    whole = repeated.filter("not mixed").select("doc_key", "low", "high").union(
        _joined_by(mixed, kinds.filter("n > 1").select("seed", "block"), "seed", "block").select(
            "doc_key", "low", "high"))
    return whole, kinds.select("seed", "one.*")


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_key, start, end) of byte ranges of (doc_key, text) whose every byte
    lies in a string of ``length`` bytes that also starts elsewhere. Ranges may
    overlap; together they hold all such bytes."""
    place = "doc_key long, low int, high int, at int"
    whole, left = _sifted(docs.mapInArrow(_blocks(length), f"{place}, seed long, block long"))

    short = min(SHORT, length)
    wanted = left.groupBy("doc_key").agg(F.collect_list(F.struct("low", "high", "at")).alias("spans"))
    parts = written(_joined_by(docs, wanted, "doc_key").select("doc_key", F.col("text").cast("binary"), "spans").mapInArrow(
        _short_blocks(length, short), f"{place}, before binary, after binary, seed long, block long"), "suffixes")
    short_whole, left = _sifted(parts)

    ahead = F.col("at") - F.col("start")
    windows = left.select("*", F.explode(F.sequence("low", "high")).alias("start")).select(
        "doc_key", "start", F.xxhash64(
            "seed", ahead, F.substring("before", F.length("before") - ahead + 1, ahead),
            F.substring("after", F.lit(1), short - 1 - ahead)).alias("rank"))
    pairs = written(windows.groupBy("rank").count().filter("count > 1").select("rank"), "suffixes")
    edges = _joined_by(windows, pairs, "rank").select("doc_key", F.col("start").alias("low"), F.col("start").alias("high"))
    return whole.union(short_whole).union(edges).select(
        "doc_key", F.col("low").cast("bigint").alias("start"), (F.col("high") + length).cast("bigint").alias("end"))


def _joined(spans: np.ndarray) -> np.ndarray:
    """Overlapping or touching (start, end) rows as maximal runs."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.concatenate(([True], spans[1:, 0] > reach[:-1])))
    return np.stack([spans[first, 0], np.append(reach[first[1:] - 1], reach[-1])], axis=1)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, starts, ends in zip(*(batch.column(i) for i in (1, 2, 3))):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            runs = np.empty((0, 2), np.int64)
            if starts.is_valid:
                runs = _joined(np.stack([starts.values.to_numpy(), ends.values.to_numpy()], axis=1))
            kept, at = [], 0
            for start, end in runs.tolist():
                kept.append(data[at:start])
                at = end
            kept = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string()),
             pa.array(columns[4], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """What is left of every document of (doc_id, text) once each byte covered
    by a string of ``length`` bytes that also starts elsewhere is removed.

    Every occurrence goes, the first too, and matches never cross documents.
    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and kept (the remaining bytes), one row per input row. A
    missing text counts as empty. Repeated rows are copies of each other, so
    they lose all strings long enough. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    spans = repeated_spans(rows.select("doc_key", F.coalesce("text", F.lit("")).alias("text")), length)
    lists = spans.groupBy("doc_key").agg(F.collect_list(F.struct("start", "end")).alias("s"))
    joined = _joined_by(rows, lists, "doc_key", how="left").select(
        "doc_id", F.col("text").cast("binary"), F.col("s.start").alias("starts"), F.col("s.end").alias("ends"))
    return joined.mapInArrow(_cut, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, "
                                   "n_spans long, kept_sha256 string, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and digests of all documents of a data folder once strings of
    200 bytes that occur elsewhere are removed."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).drop("kept")
