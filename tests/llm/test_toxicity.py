"""The toxicity models against a plain-Python version. All texts are made up."""

import math
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from keelson.llm.toxicity import fit_models

CHANCE, PAIR_CHANCE, DISCOUNT = 3.0, 6.0, 0.75


def words_of(text):
    return text.lower().translate(str.maketrans("", "", string.punctuation)).split()


def expected(texts, labels):
    """Mean log-ratio of both models per word of every text."""
    learn = {texts[i]: y for i, y in labels.items() if zlib.crc32(str(i).encode()) % 5 not in (0, 4)}
    pairs, documents = [Counter(), Counter()], [Counter(), Counter()]
    for text, y in learn.items():
        words = words_of(text)
        pairs[y].update(set(zip([None, *words], words)))
        documents[y].update(set(words))
    before, after, kinds = ([defaultdict(int), defaultdict(int)] for _ in range(3))
    for y in (0, 1):
        for (h, w), n in pairs[y].items():
            before[y][w] += 1
            after[y][h] += n
            kinds[y][h] += 1
    total = [sum(before[y].values()) for y in (0, 1)]
    beyond = lambda toxic, both, share, chance=CHANCE: abs(toxic - both * share) > chance * math.sqrt(both * share + 1)
    held = [sum(documents[y].values()) for y in (0, 1)]
    telling = {w for w in {*before[0], *before[1]} if beyond(
        documents[1][w], documents[0][w] + documents[1][w], held[1] / sum(held))}
    telling_pairs = {(h, w) for h, w in {*pairs[0], *pairs[1]} if beyond(
        pairs[1][h, w], pairs[0][h, w] + pairs[1][h, w], documents[1][w] / (documents[0][w] + documents[1][w]), PAIR_CHANCE)}
    used = Counter(w for t in texts.values() for w in words_of(t or ""))
    wanted = telling | {w for _, w in telling_pairs}

    def alone(y, w):
        shared = (used[w] + 1) / (sum(used.values()) + len(wanted))
        return (max(before[y][w] - DISCOUNT, 0) + DISCOUNT * len([v for v in before[y].values() if v]) * shared) / total[y]

    def paired(y, h, w):
        if not after[y][h]:
            return alone(y, w)
        return (max(pairs[y][h, w] - DISCOUNT, 0) + DISCOUNT * kinds[y][h] * alone(y, w)) / after[y][h]

    def ratio(h, w):
        if (h, w) in telling_pairs:
            return math.log(paired(1, h, w) / paired(0, h, w))
        return math.log(alone(1, w) / alone(0, w)) if w in telling else 0.0

    scores = {}
    for i, text in texts.items():
        words = words_of(text or "")
        scores[i] = sum(map(ratio, [None, *words], words)) / max(len(words), 1)
    return scores, telling, telling_pairs


def test_models_equal_plain_python(spark):
    rng = random.Random(4)
    texts, labels = {}, {}
    common = "you are all so very nice today we hate love the old town".split() + [f"word{i}" for i in range(60)]
    for i in range(700):
        words = [rng.choice(common) for _ in range(40)]
        labels[i] = int(i % 3 == 0)
        if labels[i]:
            # Made-up toxic texts: one telling word, and a pair of words that are ordinary apart.
            words.insert(rng.randrange(40), rng.choice(["Blorf!", "blorf,"]))
            at = rng.randrange(39)
            words[at:at + 2] = ["hate", "you"]
        else:
            words = [w if p != "hate" else "the" for p, w in zip([None, *words], words)]
        texts[i] = " ".join(words)
    texts |= {700 + i: texts[3] for i in range(50)}
    labels |= {700 + i: 1 for i in range(50)}
    texts |= {800: "", 801: None, 802: "blorf hate you", 803: "nice town", 804: "?! ..."}
    want, telling, telling_pairs = expected(texts, labels)
    assert "blorf" in telling and ("hate", "you") in telling_pairs
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    model = fit_models(docs, spark.createDataFrame([*labels.items()], "doc_id long, toxic int"))
    got = model.difference(pa.array([*texts.values()], pa.string()))
    assert np.allclose(got, [want[i] for i in texts], atol=1e-9)


def test_one_class_tells_nothing(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string")
    model = fit_models(docs, spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int"))
    assert model.difference(pa.array(["text 1", None])).tolist() == [0.0, 0.0]
