"""Shared lines against a plain-Python version. All texts are made up."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelson.llm.line_dedup import documents_without_common_lines, drop_common_lines, line_bitmaps

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(SPACES).translate(LOWER)


def expected(texts, least):
    times = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or times[key(x)] < least]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    pool = ["Home | About", " home | about\t", "HOME | ABOUT", "Ünique", "ünique", "", "  ", "\x0b", "all rights reserved",
            "É", "x", " x", "a\rb"]
    texts = ["\n".join(rng.choice(pool) if rng.random() < 0.6 else f"line {rng.randrange(40)}"
                       for _ in range(rng.randrange(1, 30))) for _ in range(120)]
    texts += [None, "", "\n", "x\n", "\nx", "x\n" * 5000 + "end", "\n".join(f"own {i}" for i in range(3000))]
    ids = [*range(len(texts) - 1), None]
    return [*zip(ids, texts), *zip(ids[:3], texts[:3]), (0, "another text\nx")]


@pytest.mark.parametrize("least", [1, 2, 10, 100])
def test_lines_of_many_documents_go(spark, rows, least):
    docs = spark.createDataFrame([(i, t, 7, "clash", "other") for i, t in rows],
                                 "doc_id long, text string, n_lines int, kept string, `a.b` string")
    got = drop_common_lines(docs, least)
    assert sorted(got.columns) == sorted(["doc_id", "kept", "a.b", "text", "n_lines", "n_dropped"])
    got = Counter((r["doc_id"], r["n_lines"], r["n_dropped"], r["text"] or "", r["kept"]) for r in got.collect())
    assert got == Counter((i, *x, "clash") for (i, _), x in zip(rows, expected([t for _, t in rows], least)))


def test_first_lines_can_stay(spark):
    docs = spark.createDataFrame([(3, "a\nb\na"), (1, "c\nA"), (2, "b\nd\nc")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in drop_common_lines(docs, 1, keep_first=True).collect()}
    assert got == {1: "c\nA", 2: "b\nd", 3: ""}


def test_bitmaps_hold_runs_of_kept_lines(spark):
    text = "keep\nshared\nshared\nkeep too\nand this\nshared"
    docs = spark.createDataFrame([("a", text), ("b", "shared"), ("c", "nothing")], "doc_id string, text string")
    got = {r["id"]: (r["n_lines"], r["n_dropped"], [tuple(x) for x in r["kept"]]) for r in line_bitmaps(docs, 2).collect()}
    assert got == {"a": (6, 3, [(0, 1), (3, 2)]), "b": (1, 1, [])}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_common_lines(docs).count() == 0


def test_job_over_a_data_folder(spark, sf01):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf01}/documents.parquet").select(
        "doc_id", "text").collect()]
    want = {i: (n, gone, hashlib.sha256(text.encode()).hexdigest())
            for (i, _), (n, gone, text) in zip(docs, expected([t for _, t in docs], 10))}
    got = documents_without_common_lines(spark, sf01)
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in got.collect()} == want
    assert got.filter(F.col("n_dropped") > 0).count() > 50
