"""Adapters for exported transformer models, to plug into the sentiment and
embedding jobs as model factories.

A team that has exported its classifier (for example a DistilBERT model tuned
for review polarity) or its sentence encoder (for example MiniLM-L6) to ONNX,
with the matching ``tokenizer.json``, passes a factory such as
``lambda: TransformerSentiment("/models/sst2.onnx", "/models/tokenizer.json")``.
The factory runs once per Python worker; ``onnxruntime`` and ``tokenizers`` are
imported only when an adapter is built.
"""

from __future__ import annotations

import numpy as np


def _load(model_path, tokenizer_path, max_length, session, tokenizer):
    if session is None:
        import onnxruntime
        session = onnxruntime.InferenceSession(model_path, providers=["CPUExecutionProvider"])
    if tokenizer is None:
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.enable_truncation(max_length)
        tokenizer.enable_padding()
    return session, tokenizer


def _feeds(session, tokenizer, texts: list[str]):
    encoded = tokenizer.encode_batch(list(texts))
    ids = np.asarray([e.ids for e in encoded], dtype=np.int64)
    mask = np.asarray([e.attention_mask for e in encoded], dtype=np.int64)
    wanted = {i.name for i in session.get_inputs()}
    feeds = {"input_ids": ids, "attention_mask": mask,
             "token_type_ids": np.zeros_like(ids)}
    return {k: v for k, v in feeds.items() if k in wanted}, mask


class TransformerSentiment:
    """Binary classifier: the arg-max of the model's logits names the label
    (``labels`` in the model's output order)."""

    def __init__(self, model_path: str | None = None, tokenizer_path: str | None = None,
                 labels=("NEGATIVE", "POSITIVE"), max_length: int = 512,
                 session=None, tokenizer=None):
        self.session, self.tokenizer = _load(model_path, tokenizer_path, max_length,
                                             session, tokenizer)
        self.labels = list(labels)

    def predict(self, texts: list[str]) -> list[str]:
        if not texts:
            return []
        feeds, _ = _feeds(self.session, self.tokenizer, texts)
        logits = np.asarray(self.session.run(None, feeds)[0])
        return [self.labels[i] for i in logits.argmax(axis=1)]


class TransformerEncoder:
    """Sentence vectors: token states averaged over the attention mask, then
    scaled to unit length."""

    def __init__(self, model_path: str | None = None, tokenizer_path: str | None = None,
                 max_length: int = 256, session=None, tokenizer=None):
        self.session, self.tokenizer = _load(model_path, tokenizer_path, max_length,
                                             session, tokenizer)

    def encode(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros((0, 0))
        feeds, mask = _feeds(self.session, self.tokenizer, texts)
        states = np.asarray(self.session.run(None, feeds)[0], dtype=np.float64)
        weights = mask[:, :, None].astype(np.float64)
        pooled = (states * weights).sum(axis=1) / np.clip(weights.sum(axis=1), 1e-9, None)
        norms = np.linalg.norm(pooled, axis=1, keepdims=True)
        return pooled / np.clip(norms, 1e-12, None)
