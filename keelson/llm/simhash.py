"""Near copies by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
the document's word shingles. Two fingerprints that differ in at most d bits
agree in at least one of s segments to within d // s bits. So every
fingerprint is stored under its segments, looks up the small Hamming ball
around each of its own segments, and compares whole fingerprints on a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import read_table
from keelson.llm.components import connected_components
from keelson.session import written

BITS = 64
SEED = 42
# Shingles whose bits are counted at a time, which bounds a task's memory.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text. Letters A-Z are
    lower-cased; a text shorter than a shingle is one shingle, a text without
    words has fingerprint zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(shingle, len(words)))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at:at + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, fingerprint), row by row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            values = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, shingle) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(compute, f"doc_id {dict(docs.dtypes)['doc_id']}, fingerprint long")


def near_fingerprints(distinct: DataFrame, distance: int = 3, segments: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most
    ``distance`` bits. Complete: no pair is missed or capped.

    Of two segments an odd number of bits apart exactly one has an odd number
    of ones, so only that one looks up the odd flips. The join is never a
    broadcast: a ball has many times the rows that Spark estimates for it.
    """
    width = -(-BITS // segments)

    def flips(sizes: range) -> Column:
        return F.array(*[F.lit(sum(1 << b for b in bits)).cast("bigint")
                         for r in sizes for bits in combinations(range(width), r)])

    most = distance // segments
    even, every = flips(range(0, most + 1, 2)), flips(range(most + 1))
    segment = F.explode(F.array(*[F.struct(
        F.lit(k).alias("segment"),
        F.shiftrightunsigned("fingerprint", k * width).bitwiseAND((1 << width) - 1).alias("value"))
        for k in range(segments)]))
    table = distinct.select(F.col("fingerprint").alias("b"), segment.alias("s")).select("b", "s.*")
    ball = F.when(F.bit_count("s.value") % 2 == 1, every).otherwise(even)
    probes = distinct.select(F.col("fingerprint").alias("a"), segment.alias("s")).select(
        "a", "s.segment", F.explode(F.transform(ball, lambda x: x.bitwiseXOR(F.col("s.value")))).alias("value"))
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return probes.hint("merge").join(
        table, (probes["segment"] == table["segment"]) & (probes["value"] == table["value"]) & near).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_copy_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Groups of near copies among documents of (doc_id, text).

    Returns doc_id, fingerprint and component_id: the smallest doc_id that can
    be reached over fingerprints at most ``distance`` bits apart. One row per
    input row; copies share a fingerprint and are compared once. Missing and
    empty texts have fingerprint zero and link like any other. Missing ids are
    never a component's id unless it has no other. Other columns are ignored.
    """
    marked = written(fingerprints(docs.select("doc_id", "text"), shingle), "simhash")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    components = connected_components(near_fingerprints(distinct.select("fingerprint"), distance))
    grouped = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_fingerprint = grouped.join(first, "component").select("fingerprint", "component_id")
    return marked.join(of_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents of a data folder, the
    fingerprint written as 16 hexadecimal digits."""
    groups = near_copy_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` without near copies: the document with the smallest id of every
    group stays, with all its columns. Of rows equal in id and text one stays.
    Documents without an id stay apart from those with one, so only their exact
    copies go."""
    groups = near_copy_groups(docs.filter("doc_id is not null"), shingle, distance)
    first = groups.select(F.col("component_id").alias("_kept_id")).distinct()
    kept = docs.join(first, docs["doc_id"] == first["_kept_id"], "left_semi")
    return (kept.unionByName(docs.filter("doc_id is null")).withColumn("_text_hash", F.xxhash64("text"))
            .dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash"))
