"""Model adapters: tokenizer output goes in, labels and pooled unit vectors
come out. A stand-in session and tokenizer, made up for the test, replace the
exported model files."""

from types import SimpleNamespace

import numpy as np
from keelson.operators.models import TransformerEncoder, TransformerSentiment


class FakeTokenizer:
    """One token per word plus a start token, padded to the longest text."""

    def encode_batch(self, texts):
        out = []
        width = max(len(t.split()) for t in texts) + 1
        for t in texts:
            n = len(t.split()) + 1
            out.append(SimpleNamespace(ids=[1] * n + [0] * (width - n),
                                       attention_mask=[1] * n + [0] * (width - n)))
        return out


class FakeClassifier:
    """Logits favour POSITIVE for texts of more than two words."""

    def get_inputs(self):
        return [SimpleNamespace(name="input_ids"), SimpleNamespace(name="attention_mask")]

    def run(self, _, feeds):
        n = feeds["attention_mask"].sum(axis=1) - 1
        return [np.stack([np.where(n > 2, 0.0, 1.0), np.where(n > 2, 1.0, 0.0)], axis=1)]


class FakeEncoder(FakeClassifier):
    """Token states: position-dependent vectors; padding states are huge so
    that a wrong mask would show."""

    def run(self, _, feeds):
        mask = feeds["attention_mask"]
        b, t = mask.shape
        states = np.zeros((b, t, 3))
        states[:, :, 0] = 1.0
        states[:, :, 1] = np.arange(t)[None, :]
        states[mask == 0] = 1000.0
        return [states]


def test_sentiment_adapter_labels():
    model = TransformerSentiment(session=FakeClassifier(), tokenizer=FakeTokenizer())
    assert model.predict(["bad", "a fine long day", "two words"]) == \
        ["NEGATIVE", "POSITIVE", "NEGATIVE"]


def test_encoder_adapter_pools_over_mask():
    model = TransformerEncoder(session=FakeEncoder(), tokenizer=FakeTokenizer())
    vecs = model.encode(["one", "one two three"])
    assert np.allclose(np.linalg.norm(vecs, axis=1), 1.0)
    first = np.array([1.0, 0.5, 0.0])
    assert np.allclose(vecs[0], first / np.linalg.norm(first))
    second = np.array([1.0, 1.5, 0.0])
    assert np.allclose(vecs[1], second / np.linalg.norm(second))
