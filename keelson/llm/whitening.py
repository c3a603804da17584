"""Whiten embeddings: centre them, turn them onto their main directions and
give each direction unit variance.

Entries are first rounded to whole numbers, so that the statistics are exact
and the same for any partitioning. The sums of products that the covariance
needs come from bits: each dimension's values, less their minimum in a block
of vectors, are cut into bit planes and every plane is packed over the vectors
into 64-bit words. The product sum of two dimensions is then the number of
common bits of each pair of their planes, weighted by the planes' places.
Blocks are added up in Spark; only sums, whose number follows the dimension
and not the data, reach the session.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import read_table
from keelson.session import written

# Steps per unit that entries are rounded down to, and what is added to them.
STEPS, SHIFT = 64, 1_000_000
# Entries are held within this size, so that sums of their products stay exact.
LARGEST = 1 << 52
COMPONENTS = 16
SUM = "decimal(38,0)"


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` with entries as whole numbers in a column ``x``. Vectors
    that are missing or hold missing, infinite or undefined entries are left
    out, and so are those of another length than the longest vector."""
    usable = vectors.filter(_usable(F.col(column)))
    longest = usable.agg(F.max(F.size(column))).first()[0] or 0
    entry = lambda c: F.greatest(F.least(F.floor(STEPS * c.cast("double")), F.lit(LARGEST)), F.lit(-LARGEST)) + SHIFT
    return usable.filter(F.size(column) == longest).withColumn("x", F.transform(column, entry))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def product_sums(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns of non-negative whole
    numbers, from the common bits of their bit planes."""
    rows, d = x.shape
    padded = np.zeros((-(-rows // 64) * 64, d), np.int64)
    padded[:rows] = x
    places, planes = [], []
    for place in range(int(x.max(initial=0)).bit_length()):
        bits = np.packbits((padded >> place & 1).astype(np.uint8), axis=0)
        places.append(place)
        planes.append(np.ascontiguousarray(bits.T).view(np.uint64))
    out = np.zeros((d, d), object)
    for i, p in enumerate(places):
        for j in range(i, len(places)):
            common = np.stack([np.bitwise_count(one & planes[j]).sum(axis=1, dtype=np.int64) for one in planes[i]])
            both = common if i == j else common + common.T
            out += both.astype(object) << (p + places[j])
    return out


def _block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(i, j, total): sums of products of dimensions i <= j; j = -1 holds the
    sum of dimension i and i = -1 the number of vectors."""
    n, sums, products = 0, 0, 0
    for batch in batches:
        if not len(batch):
            continue
        x = _matrix(batch.column(0))
        low = x.min(axis=0).astype(object)
        rest = x - x.min(axis=0)
        rest_sums = rest.sum(axis=0, dtype=np.int64).astype(object)
        products = products + product_sums(rest) + np.outer(low, rest_sums) + np.outer(rest_sums, low) + (
            len(x) * np.outer(low, low))
        sums, n = sums + rest_sums + len(x) * low, n + len(x)
    if n:
        i, j = np.triu_indices(len(sums))
        totals = [n, *sums, *products[i, j]]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate(([-1], np.arange(len(sums)), i)), pa.int32()),
            pa.array(np.concatenate(([-1], np.full(len(sums), -1), j)), pa.int32()),
            pa.array([int(t) for t in totals], pa.decimal128(38, 0))], ["i", "j", "total"])


@dataclass
class Whitening:
    """n vectors with exact ``sums`` per dimension, covariance eigenvalues by
    falling size with their unit vectors (as columns), and the trace."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, as exact whole numbers."""
        if self.n * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))), 1) < 1 << 61:
            return self.n * x - self.sums.astype(np.int64)
        return self.n * x.astype(object) - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x) / self.n).astype(float) @ self.directions / np.sqrt(self.values)


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Mean and main directions of the vectors ``x``; None without vectors.

    Directions without variance can't be whitened and are left out.
    """
    totals = {(r["i"], r["j"]): int(r["total"]) for r in distinct.select("x").mapInArrow(
        _block_sums, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(
            F.sum("total").cast(SUM).alias("total")).collect()}
    if not totals:
        return None
    n = totals[-1, -1]
    d = sum(j == -1 for _, j in totals) - 1
    sums = np.array([totals[i, -1] for i in range(d)], object)
    covariance = np.array([[(n * totals[min(i, j), max(i, j)] - sums[i] * sums[j]) / (n * n) for j in range(d)]
                           for i in range(d)], float)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    varied = values[:components] > max(values[0], 0) * d * np.finfo(float).eps
    return Whitening(n, sums, values[:components][varied], directions[:, :components][:, varied],
                     float(np.trace(covariance)))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity:
    the largest absolute difference of any entry."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            white = model.apply(_matrix(batch.column(0)))
            total = total + white.T @ white
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["k", "v"])

    k = len(model.values)
    found = {r["k"]: r["v"] for r in distinct.select("x").mapInArrow(products, "k long, v double").groupBy("k").agg(
        F.sum("v").alias("v")).collect()}
    covariance = np.array([found[i] for i in range(k * k)]).reshape(k, k) / model.n
    return float(np.abs(covariance - np.eye(k)).max(initial=0.0))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of the vectors of (vec_id, embedding).

    Mean and covariance are those of the distinct vectors, so copies count
    once. Returns, per usable row and component (from 1, by falling variance),
    vec_id, component, n (distinct vectors), deviation (the sum over all
    dimensions of the squared n-fold distance from the mean, exact), whitened,
    explained (the component's share of the variance) and identity_error (of
    all whitened distinct vectors). Rows without a usable vector, see
    ``whole_vectors``, are left out; repeated rows are returned as often as
    they occur. Without two different vectors there is no component and no
    row. Other columns are ignored.
    """
    rows = whole_vectors(vectors.select("vec_id", "embedding")).select("vec_id", "x")
    schema = (f"vec_id {dict(vectors.dtypes)['vec_id']}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    distinct = written(rows.select("x").distinct(), "whitening")
    model = fit_whitening(distinct, components)
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], schema)
    error, k = identity_error(distinct, model), len(model.values)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            away = model.centred(x)
            if away.dtype != object and np.abs(away).max() ** 2.0 * away.shape[1] >= 1 << 62:
                away = away.astype(object)
            deviation = pa.array([int(v) for v in (away * away).sum(axis=1)], pa.decimal128(38, 0))
            each, n = np.repeat(np.arange(len(x)), k), len(x) * k
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(n, model.n)), deviation.take(pa.array(each)), pa.array(model.apply(x).ravel()),
                pa.array(np.tile(model.values / model.trace, len(x))), pa.array(np.full(n, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(compute, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of all embeddings of a data folder."""
    white = whiten(read_table(spark, data_dir, "embeddings"))
    return white.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
