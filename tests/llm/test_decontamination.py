"""Benchmark passages in documents, against an alignment of every document with
every item."""

import random

import numpy as np

from keelson.llm import decontamination
from keelson.llm.text_arrays import RangeHash

OPENING = "which of the following is"


def items_with_opening(rng, n):
    words = [f"term{i}" for i in range(400)]
    return [f"{OPENING} {' '.join(rng.choices(words, k=rng.randrange(6, 20)))}" for _ in range(n)]


def edited(rng, text):
    """``text`` with about a fifth of its words replaced, left out or doubled."""
    out = []
    for word in text.split():
        out += rng.choice([["other"], [], [word, "more"]]) if rng.random() < 0.2 else [word]
    return " ".join(out)


def word_hashes(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return decontamination._words(RangeHash(), data, np.array([0, len(data)]))[0]


def test_copies_of_items_with_a_common_opening(spark):
    rng = random.Random(3)
    items = items_with_opening(rng, 150)
    filler = lambda: " ".join(rng.choices(["river", "stone", "garden", "letter", "music"], k=rng.randrange(0, 30)))
    texts = [f"{filler()} {edited(rng, item)} {filler()}" for item in items[:100]]
    texts += [f"{filler()} {OPENING} {filler()}" for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["score"]
           for r in decontamination.find_contamination(docs, benchmark).collect()}
    rows = [word_hashes(t) for t in texts]
    full = {(d, i): score for i, item in enumerate(items)
            for d, score in enumerate(decontamination.align(word_hashes(item), rows)) if score >= 0.5}
    assert got.keys() <= full.keys() and len(full) >= 90
    assert len(got) >= 0.95 * len(full)
    assert all(score <= full[pair] for pair, score in got.items())


def test_a_common_opening_is_no_rare_seed():
    """Documents that hold only the opening are aligned with no item."""
    items = decontamination.Items(items_with_opening(random.Random(4), 500), 5)
    seeds = decontamination._seeds(RangeHash(), word_hashes(OPENING))[0]
    assert not np.isin(seeds, items.grams).any()
    assert len(np.unique(items.item)) == 500


def test_equal_items_keep_their_seeds(spark):
    text = "one item that stands in the benchmark more than once"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, text) for i in range(5)], "item_id long, text string")
    assert decontamination.find_contamination(docs, benchmark).count() == 5


def test_rows_are_dropped_by_their_own_text(spark):
    item = "a passage of the benchmark that nobody else would write"
    docs = spark.createDataFrame(
        [(None, f"before {item} after", "x"), (None, "a clean text", "x"), (None, None, None), (1, item, "y"),
         (1, "another clean text", "y"), (2, "", "y")], "doc_id long, text string, item string")
    benchmark = spark.createDataFrame([(7, item), (None, None)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r["text"] or "" for r in kept.collect()) == ["", "", "a clean text", "another clean text"]
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 6
    assert decontamination.drop_contaminated(docs.limit(0), benchmark).count() == 0
