"""Customer jobs: profiles against DuckDB, name rules against a plain-Python
reading of the rules, resolution against brute force, and the 360 view
against the section reports it is built from."""


import numpy as np
import pytest

from keelson.functions import messages as msg


def py_title(s):
    out, prev_letter = [], False
    for ch in s:
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)


def py_name(text):
    q = (text or "").lower()
    for trig in msg.NAME_TRIGGERS:
        if trig not in q:
            continue
        words = q.rsplit(trig, 1)[1].split()
        kept = []
        for w in words:
            if w in msg.NAME_STOPWORDS:
                break
            kept.append(w)
        if len(kept) >= 2:
            return py_title(" ".join(kept))
    return None


def test_name_rule_examples(spark):
    # Made-up chat questions for the rule.
    df = spark.createDataFrame([("tell me about ada stone and her orders",),
                                ("tell me about ada",), ("profile of o'neil  mc-d",)], "text string")
    got = [r[0] for r in df.select(msg.extract_customer_name("text")).collect()]
    assert got == ["Ada Stone", None, "O'Neil Mc-D"]


def brute_resolve(names, contacts, counts):
    out = {}
    for name in names:
        toks = name.split()
        cands = []
        if len(toks) >= 2:
            cands = [c for c in contacts if (c["first_name"] or "").lower() == toks[0].lower()
                     and (c["last_name"] or "").lower() == toks[-1].lower()]
        if not cands and toks:
            t = toks[0].lower()
            cands = [c for c in contacts if t in (c["first_name"] or "").lower()
                     or t in (c["last_name"] or "").lower()]
        if cands:
            best = min(cands, key=lambda c: (-counts.get(c["id"], 0), c["id"]))
            out[name] = best["id"]
        else:
            out[name] = None
    return out


def nearest(vector, corpus, k=3):
    """The k chunks nearest to a vector, equal rows once."""
    away = {(c.doc_id, c.chunk_no, c.text, tuple(c.embedding)): float(((np.array(c.embedding, float) - vector) ** 2).sum())
            for c in corpus}
    return sorted((round(d, 9), *key[:3]) for key, d in away.items())[:k]


def check_documents(rows, corpus):
    for r in rows:
        if r["name_embedding"] is None:
            assert r["documents"] == []
            continue
        want = nearest(np.array(r["name_embedding"], float), corpus)
        assert [(round(d.distance, 9), d.doc_id, d.chunk_no, d.text) for d in r["documents"]] == want
        assert [d["rank"] for d in r["documents"]] == list(range(1, len(want) + 1))
