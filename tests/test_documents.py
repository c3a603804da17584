"""Document and retrieval jobs: gate and chunk rules, extraction, and search
against a NumPy brute force over every question-chunk pair."""

import io
import re
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.operators import documents as docs
from keelson.plans import documents as jobs

WS = re.compile(r"^[\s\x1c-\x1f]*$")


def test_chunk_lengths(spark):
    rows = [("a", "x" * 0), ("b", "x" * 700), ("c", "x" * 701), ("d", "x" * 800), ("e", "x" * 1500),
            ("f", "   \xa0\x1c" * 300 + "y")]
    df = spark.createDataFrame(rows, "doc_id string, text string")
    got = {}
    for r in docs.chunk_text(df, 800, 100).orderBy("doc_id", "chunk_no").collect():
        got.setdefault(r.doc_id, []).append(len(r.text))
    assert got.get("a") is None
    assert got["b"] == [700] and got["c"] == [701, 1] and got["d"] == [800, 100]
    assert got["e"] == [800, 800, 100]
    assert len(got["f"]) == 1
    with pytest.raises(ValueError):
        docs.chunk_text(df, 100, 100)


def py_chunks(text, size, overlap):
    out = []
    for start in range(0, len(text), size - overlap):
        w = text[start:start + size]
        if not WS.match(w):
            out.append((start, w))
    return out


def test_extract_and_chunk_match_python(spark, sf01):
    blobs = spark.read.parquet(f"{sf01}/doc_blobs.parquet").collect()
    got = {r.path: r for r in jobs.extract_text(spark, sf01).collect()}
    assert set(got) == {b.path for b in blobs}
    for b in blobs:
        r = got[b.path]
        content = bytes(b.content)
        assert r.kind == docs.sniff(content)
        if r.kind == "text":
            assert r.text == content.decode("utf-8", errors="ignore") and r.error is None
        elif r.kind == "empty":
            assert r.text is None
        elif r.kind in ("pdf", "image", "ole"):
            assert r.text is None and r.error
    chunks = {}
    for r in jobs.chunk_text(spark, sf01).collect():
        chunks.setdefault(r.doc_id, []).append((r.chunk_no, r.start, r.text))
    for r in got.values():
        if r.text is None:
            continue
        expected = [(i, s, w) for i, (s, w) in enumerate(py_chunks(r.text, 800, 100))]
        assert sorted(chunks.get(r.doc_id, [])) == expected


def test_word_paragraphs(spark):
    # A minimal Word file made up for the test.
    buf = io.BytesIO()
    xml = ('<w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main">'
           '<w:body><w:p><w:r><w:t>Tom &amp; Jo</w:t></w:r><w:r><w:t> 0</w:t></w:r></w:p>'
           '<w:p/><w:p><w:r><w:t>end</w:t></w:r></w:p></w:body></w:document>')
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", xml)
    df = spark.createDataFrame([("x/docs/D1.docx", bytearray(buf.getvalue()))],
                               "path string, content binary")
    r = docs.extract_text(df).first()
    assert (r.doc_id, r.kind, r.text) == ("D1", "word", "Tom & Jo 0\n\nend\n")


def test_admit_rules(spark):
    rows = [("d/a.PDF", 10 * 1024 * 1024), ("d/b.pdf", 10 * 1024 * 1024 + 1), ("d/c.txt", 0),
            ("d/a.csv", 5), ("d/noext", 5)]
    df = spark.createDataFrame(rows, "path string, length long")
    got = {r.path: (r.extension, r.reject_reason) for r in docs.admit_files(df).collect()}
    assert got == {"d/a.PDF": ("pdf", None), "d/b.pdf": ("pdf", "too large"),
                   "d/c.txt": ("txt", "empty"), "d/a.csv": ("csv", "type not allowed"),
                   "d/noext": (None, "type not allowed")}


def brute_knn(questions, chunks, k=10):
    out = {}
    for q in questions:
        qv = np.asarray(q.embedding, dtype=np.float64)
        scored = sorted(((float(((np.asarray(c.embedding, dtype=np.float64) - qv) ** 2).sum()),
                          c.doc_id, c.chunk_no) for c in chunks))
        out[q.query_id] = scored[:k]
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_knn_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    questions = spark.read.parquet(f"{data_dir}/chat_questions.parquet").collect()
    corpus = (spark.read.parquet(f"{data_dir}/chunk_index.parquet")
              .filter("source = 'corpus'").dropDuplicates().collect())
    expected = brute_knn(questions, corpus)
    got = {}
    for r in jobs.knn_search(spark, data_dir).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.distance, r.doc_id, r.chunk_no))
    for qid, exp in expected.items():
        rows = sorted(got.get(qid, []))
        assert [x[0] for x in rows] == list(range(1, len(exp) + 1))
        assert [(x[2], x[3]) for x in rows] == [(e[1], e[2]) for e in exp]
        assert np.allclose([x[1] for x in rows], [e[0] for e in exp], atol=1e-9)
    context = {r.query_id: r for r in jobs.retrieve_context(spark, data_dir).collect()}
    assert set(context) == {q.query_id for q in questions}
    texts = {(c.doc_id, c.chunk_no): c.text for c in corpus}
    for qid, exp in expected.items():
        assert context[qid].chunks == [texts[(e[1], e[2])] for e in exp]
        assert context[qid].context == "\n".join(context[qid].chunks)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_session_search_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    questions = spark.read.parquet(f"{data_dir}/chat_questions.parquet").collect()
    chunks = spark.read.parquet(f"{data_dir}/chunk_index.parquet").dropDuplicates().collect()
    got = {}
    for r in jobs.session_search(spark, data_dir).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.searched, r.doc_id, r.chunk_no))
    for q in questions:
        own = [c for c in chunks if c.source == "session_upload" and c.session_id is not None
               and c.session_id == q.session_id]
        searched = "session" if own else "corpus"
        pool = own or [c for c in chunks if c.source == "corpus"]
        exp = brute_knn([q], pool)[q.query_id]
        rows = sorted(got.get(q.query_id, []))
        assert [(s, d, n) for _, s, d, n in rows] == [(searched, e[1], e[2]) for e in exp]


def test_read_blobs_and_corpus(spark, sf01):
    meta = {r.id: r for r in jobs.document_metadata(spark, sf01).collect()}
    blobs = spark.read.parquet(f"{sf01}/doc_blobs.parquet").collect()
    expected = {}
    for m in meta.values():
        for b in blobs:
            if b.path.endswith("/" + m.s3_path) and b.length > 0:
                expected[m.id] = b.path
    got = {r.id: r for r in jobs.read_document_blobs(spark, sf01).collect()}
    assert set(got) == set(expected)
    corpus = jobs.build_doc_corpus(spark, sf01).collect()
    assert {r.source for r in corpus} <= {"corpus"}
    assert all(len(r.text) <= 500 and abs(np.linalg.norm(r.embedding) - 1) < 1e-3 for r in corpus)
    added = {r.doc_id: r.chunks_added for r in jobs.append_session_uploads(spark, sf01).collect()}
    assert added and all(v >= 0 for v in added.values())


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_ann_recall_and_exact_distances(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    questions = spark.read.parquet(f"{data_dir}/chat_questions.parquet").collect()
    corpus = (spark.read.parquet(f"{data_dir}/chunk_index.parquet")
              .filter("source = 'corpus'").dropDuplicates().collect())
    expected = brute_knn(questions, corpus)
    vectors = {(c.doc_id, c.chunk_no): np.asarray(c.embedding, dtype=np.float64) for c in corpus}
    qv = {q.query_id: np.asarray(q.embedding, dtype=np.float64) for q in questions}
    got = {}
    for r in jobs.ann_search(spark, data_dir).collect():
        got.setdefault(r.query_id, []).append(r)
    recalls = []
    for qid, exp in expected.items():
        rows = sorted(got.get(qid, []), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len({(r.doc_id, r.chunk_no) for r in rows}) == len(rows)
        dists = [r.distance for r in rows]
        assert dists == sorted(dists)
        for r in rows:
            true = float(((vectors[(r.doc_id, r.chunk_no)] - qv[qid]) ** 2).sum())
            assert abs(r.distance - true) < 1e-9
        found = {(r.doc_id, r.chunk_no) for r in rows}
        recalls.append(len(found & {(e[1], e[2]) for e in exp}) / max(1, len(exp)))
    assert sum(recalls) / len(recalls) >= 0.9


def test_session_upload_replacement_is_idempotent(spark):
    schema = ("doc_id string, chunk_no int, text string, source string, session_id string, "
              "embedding array<float>")
    corpus = spark.createDataFrame([
        ("A", 0, "old a0", "session_upload", "s1", [1.0]),
        ("A", 1, "old a1", "session_upload", "s1", [1.0]),
        ("C", 0, "old c0", "session_upload", "s1", [1.0]),
        ("B", 0, "b0", "session_upload", "s1", [1.0]),
        ("A", 0, "other a0", "session_upload", "s2", [1.0]),
        ("A", 0, "corpus a0", "corpus", None, [1.0]),
    ], schema)
    new = spark.createDataFrame([("A", 0, "new a0", "session_upload", "s1", [2.0])], schema)
    uploaded = spark.createDataFrame([("A",), ("C",)], "doc_id string")
    once = docs.replace_session_chunks(corpus, new, "s1", uploaded)
    got = sorted((r.doc_id, r.session_id or "", r.text) for r in once.collect())
    assert got == [("A", "", "corpus a0"), ("A", "s1", "new a0"), ("A", "s2", "other a0"),
                   ("B", "s1", "b0")]
    twice = docs.replace_session_chunks(once, new, "s1", uploaded)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())



@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_read_blobs_against_duckdb(spark, request, folder):
    from tests.conftest import assert_same_rows, duck_for, duck_rows, rows_of
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(rows_of(jobs.read_document_blobs(spark, data_dir)),
                     duck_rows(duck_for(data_dir), jobs.DOCUMENT_FILES_SQL))


def test_search_in_the_rebuilt_corpus(spark, sf001, tmp_path):
    from keelson.sources.snapshots import SnapshotStore
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.write("chunk_index", spark.createDataFrame([("old", 0)], "doc_id string, chunk_no int"))
    found = jobs.search_rebuilt_corpus(spark, sf001, store=store).collect()
    corpus = store.read("chunk_index").collect()
    assert corpus and "old" not in {c.doc_id for c in corpus}
    assert store.read("corpus_skipped").count() > 0
    by_question = {}
    for r in found:
        by_question.setdefault(r.query_id, []).append(r)
    assert len(by_question) == spark.read.parquet(f"{sf001}/chat_questions.parquet").count()
    for rows in by_question.values():
        question = np.array(rows[0].question_embedding, float)
        away = sorted((round(float(((np.array(c.embedding, float) - question) ** 2).sum()), 9), c.doc_id, c.chunk_no)
                      for c in corpus)
        rows.sort(key=lambda r: r["rank"])
        assert [(round(r.distance, 9), r.doc_id, r.chunk_no) for r in rows] == away[:10]


def test_an_upload_rewrites_its_own_session(spark, sf001, tmp_path):
    import os

    from keelson.sources.snapshots import SnapshotStore
    store = SnapshotStore(spark, str(tmp_path / "store"))
    jobs.append_session_uploads(spark, sf001, "first", store=store)
    before = {tuple(r)[:5] for r in store.read("session_corpus").collect()}
    added = jobs.append_session_uploads(spark, sf001, "second", store=store).agg(F.sum("chunks_added")).first()[0]
    after = store.read("session_corpus").collect()
    assert {tuple(r)[:5] for r in after if r.session_id != "second"} == before
    assert sum(r.session_id == "second" for r in after) == added > 0
    assert len([f for f in os.listdir(store.path("session_corpus", 1)) if f.startswith("_part=")]) == 1
