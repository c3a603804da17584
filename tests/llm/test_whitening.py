"""Whitened embeddings against exact fractions and NumPy."""

import random
from fractions import Fraction

import numpy as np
import pytest

from keelson.llm.whitening import product_sums, whiten, whitened_embeddings


@pytest.mark.parametrize("bits", [1, 7, 20, 45])
def test_product_sums_are_exact(bits):
    rng = random.Random(bits)
    x = np.array([[rng.randrange(1 << bits) for _ in range(5)] for _ in range(130)])
    exact = [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j])) for j in range(5)] for i in range(5)]
    assert product_sums(x).tolist() == exact


def check(rows, vectors, components=16):
    """``rows`` of whitened components against ``vectors``, a list of (id, entries)."""
    whole = [(i, tuple(int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v)) for i, v in vectors]
    fit = sorted({x for _, x in whole})
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(x, sums)] for x in fit])
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    assert len(rows) == len(whole) * len(values)
    got = {(r["vec_id"], r["component"]): r for r in rows}
    signs = {}
    for i, x in whole:
        away = np.array([float(Fraction(n * c - s, n)) for c, s in zip(x, sums)])
        for k, value in enumerate(values):
            r, want = got[i, k + 1], away @ directions[:, k] / np.sqrt(value)
            if abs(want) > 1e-6:
                assert signs.setdefault(k, np.sign(want * r["whitened"])) == np.sign(want * r["whitened"])
            assert abs(r["whitened"]) == pytest.approx(abs(want), abs=1e-6)
            assert r["explained"] == pytest.approx(value / np.trace(covariance), rel=1e-9)
            assert (r["n"], int(r["deviation"])) == (n, sum((n * c - s) ** 2 for c, s in zip(x, sums)))
            assert r["identity_error"] < 1e-9


def test_odd_vectors(spark):
    rng = random.Random(2)
    good = [(i, [rng.gauss(0, 1) * (d + 1) for d in range(6)]) for i in range(200)]
    good += [(200 + i, good[i][1]) for i in range(20)] + [(300, [1e3, -1e3, 0.0, 0.0, 0.0, 0.0])]
    bad = [(400, None), (401, []), (402, [None] * 6), (403, [float("nan")] + [0.0] * 5), (404, [float("inf")] * 6),
           (405, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, 1, "clash") for i, v in good + bad],
                                  "vec_id long, embedding array<float>, n int, x string")
    check(whiten(table).collect(), good)
    check(whiten(table, 3).collect(), good, 3)


def test_huge_entries(spark):
    table = spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 1.0]), (3, [5.0, 9.0])], "vec_id int, embedding array<float>")
    # Beside such entries the second direction has no variance that a double can tell.
    assert [r["component"] for r in whiten(table).collect()] == [1, 1, 1]


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, vectors):
    assert whiten(spark.createDataFrame(vectors, "vec_id long, embedding array<float>")).count() == 0


def test_job_over_a_data_folder(spark, sf01):
    vectors = spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding").collect()
    check(whitened_embeddings(spark, sf01).collect(), [tuple(r) for r in vectors if r["embedding"]])
