"""Repeated phrases against a search over all periods. All texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from keelson.llm.periodic_runs import find_periodic_runs, periodic_runs, run_report


def expected(words):
    """All maximal stretches of four periods and six words, the smallest period of each."""
    runs, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                runs.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, length, p) for (s, length), p in runs.items())


def with_phrases(rng, letters, n):
    words = [rng.choice(letters) for _ in range(n)]
    for _ in range(rng.randrange(4)):
        start, period = rng.randrange(n), rng.randrange(1, n // 3)
        for i in range(start + period, min(n, start + rng.randrange(2, 9) * period)):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("letters", ["ab", "abc", "abcdefghijklmnop"])
def test_all_runs_are_found(letters):
    rng = random.Random(len(letters))
    for n in [6, 7, 31, 32, 33, 64, 200, 333, 700] * 12:
        words = with_phrases(rng, letters, n)
        numbers = np.array([ord(w) for w in words])
        assert [tuple(r) for r in periodic_runs(numbers).tolist()] == expected(words)


def test_regular_patterns_are_no_runs():
    # The Thue-Morse sequence repeats nothing three times in a row.
    numbers = np.array([bin(i).count("1") % 2 for i in range(1 << 14)])
    assert len(periodic_runs(numbers)) == 0
    assert periodic_runs(np.tile(numbers[:1 << 11], 5)).tolist() == [[0, 5 << 11, 1 << 11]]


def collapsed(words):
    gone = {i for s, length, p in expected(words) for i in range(s + p, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    rows = {i: " ".join(with_phrases(rng, ["a", "b", "é", "dd"], rng.randrange(6, 300))) for i in range(60)}
    return rows | {60: None, 61: "", 62: " \n\t", 63: "one", 64: "no no " * 9, 65: "x\n\ny\t" * 2000,
                   66: " ".join(str(i % 3000) for i in range(13000)), 67: "z " * 300_000}


def test_documents(spark, texts):
    rows = [(i, t, "clash", 3) for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, runs string, n_words int")
    got = find_periodic_runs(docs).collect()
    assert len(got) == len(rows) + 5
    for r in got:
        words = [w.decode() for w in (texts[r["doc_id"]] or "").encode().split()]
        assert r["n_words"] == len(words)
        if r["doc_id"] == 67:
            assert [tuple(x) for x in r["runs"]] == [(0, 300_000, 1)] and r["collapsed"] == "z"
        elif r["doc_id"] == 66:
            assert [tuple(x) for x in r["runs"]] == [(0, 13000, 3000)]
        else:
            assert [tuple(x) for x in r["runs"]] == expected(words)
            assert r["collapsed"] == collapsed(words)


def test_report(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in texts.items() if i < 65], "doc_id long, text string")
    for r in run_report(docs).collect():
        words = [w.decode() for w in (texts[r["doc_id"]] or "").encode().split()]
        runs = expected(words)
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None,) * 3)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert tuple(r) == (
            r["doc_id"], len(runs), *best, best[1] and 1000 * best[1] // best[2],
            digest("".join("%d,%d,%d\n" % x for x in runs)), digest(collapsed(words)))


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
