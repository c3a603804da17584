"""Document files: admission gate, text extraction and chunking.

Extraction is the one step that needs Python: the file type is sniffed from
the bytes and Word files are unzipped. It runs in ``mapInPandas`` over Arrow
batches of file rows; everything around it (gating, joining to metadata,
chunking) is plain Spark.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.messages import WHITESPACE

# File types accepted for upload, and the size limit (10 MiB).
ALLOWED_EXTENSIONS = ["pdf", "docx", "txt", "doc", "ppt", "pptx", "xls", "xlsx"]
MAX_UPLOAD_BYTES = 10 * 1024 * 1024

EXTRACT_SCHEMA = "doc_id string, path string, kind string, text string, error string"
_WORD_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def file_extension(path: Column) -> Column:
    name = file_name(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def admit_files(blobs: DataFrame) -> DataFrame:
    """path, extension, length and the first failed check ('type not
    allowed', 'too large', 'empty') or NULL when the file is admitted."""
    ext = file_extension(F.col("path"))
    reason = (F.when(ext.isNull() | ~ext.isin(ALLOWED_EXTENSIONS), F.lit("type not allowed"))
              .when(F.col("length") > MAX_UPLOAD_BYTES, F.lit("too large"))
              .when(F.col("length") == 0, F.lit("empty")))
    return blobs.select("path", ext.alias("extension"), "length", reason.alias("reject_reason"))


def sniff(content: bytes) -> str:
    """File kind from its leading bytes."""
    if not content:
        return "empty"
    if content[:4] == b"%PDF":
        return "pdf"
    if content[:4] == b"PK\x03\x04":
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                if "word/document.xml" in z.namelist():
                    return "word"
        except zipfile.BadZipFile:
            pass
        return "text"
    if content[:8] == b"\x89PNG\r\n\x1a\n" or content[:3] == b"\xff\xd8\xff":
        return "image"
    if content[:4] == b"\xd0\xcf\x11\xe0":
        return "ole"
    return "text"


def word_text(content: bytes) -> str:
    """Each body paragraph's text followed by a newline."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        root = ElementTree.fromstring(z.read("word/document.xml"))
    body = root.find(f"{_WORD_NS}body")
    lines = []
    for para in (body if body is not None else root).iter(f"{_WORD_NS}p"):
        lines.append("".join(t.text or "" for t in para.iter(f"{_WORD_NS}t")) + "\n")
    return "".join(lines)


def _decode(kind: str, content: bytes, decoders: dict[str, Callable[[bytes], str]]):
    if kind == "empty":
        return None, None
    if kind == "text":
        return content.decode("utf-8", errors="ignore"), None
    if kind == "word":
        try:
            return word_text(content), None
        except Exception as exc:
            return None, f"word: {type(exc).__name__}: {exc}"
    decoder = decoders.get(kind)
    if decoder is None:
        return None, f"no decoder for {kind}"
    try:
        return decoder(content), None
    except Exception as exc:
        return None, f"{kind}: {type(exc).__name__}: {exc}"


def extract_text(blobs: DataFrame, decoders: dict[str, Callable[[bytes], str]] | None = None) -> DataFrame:
    """doc_id, path, kind, text and error for every file.

    ``decoders`` maps 'pdf', 'image' or 'ole' to a function of the file's
    bytes; kinds without one give NULL text and an error. The doc_id is the
    file name without its extension.
    """
    decoders = dict(decoders or {})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kinds, texts, errors = [], [], []
            for content in batch["content"]:
                data = bytes(content) if content is not None else b""
                kind = sniff(data)
                text, error = _decode(kind, data, decoders)
                kinds.append(kind)
                texts.append(text)
                errors.append(error)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "path": batch["path"],
                                "kind": kinds, "text": texts, "error": errors})

    name = file_name(F.col("path"))
    doc_id = F.when(name.contains("."),
                    F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
    return blobs.select(doc_id.alias("doc_id"), "path", "content").mapInPandas(run, EXTRACT_SCHEMA)


def is_blank(text: Column) -> Column:
    return F.regexp_replace(text, WHITESPACE, "") == ""


def chunk_text(docs: DataFrame, size: int = 800, overlap: int = 100,
               text_col: str = "text") -> DataFrame:
    """Overlapping character windows of every document's text.

    Windows start at every multiple of ``size - overlap`` below the text
    length and hold up to ``size`` characters; whitespace-only windows are
    dropped and chunk_no numbers the kept ones from 0. Built from array
    functions, so it runs as one projection with no Python.
    """
    if not 0 <= overlap < size:
        raise ValueError("overlap must be at least 0 and below size")
    step = size - overlap
    text = F.col(text_col)
    n = F.length(text)
    starts = F.when(n > 0, F.sequence(F.lit(0), n - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>"))
    windows = F.transform(starts, lambda s: F.struct(
        s.alias("start"), F.substring(text, s + 1, size).alias("text")))
    kept = F.filter(windows, lambda w: ~is_blank(w["text"]))
    keep_cols = [c for c in docs.columns if c != text_col]
    exploded = docs.filter(text.isNotNull()).select(
        *keep_cols, F.posexplode(kept).alias("chunk_no", "w"))
    return exploded.select(*keep_cols, F.col("chunk_no").cast("int"),
                           F.col("w.start").cast("int").alias("start"),
                           F.col("w.text").alias("text"))


def read_document_blobs(documents: DataFrame, blobs: DataFrame) -> DataFrame:
    """Each document with the bytes of the file whose path ends with
    '/' + s3_path; empty and missing files give no row.

    The suffix test is turned into an equi-join on the last two path
    segments (``docs/<file>``), then checked exactly. Files are chosen by path
    alone; their bytes are read for the chosen paths only and take part in one
    join.
    """
    key = F.regexp_extract(F.col("path"), r"([^/]+/[^/]+)$", 1)
    paths = blobs.filter(F.col("length") > 0).select(key.alias("_key"), "path")
    matched = documents.join(paths, documents.s3_path == paths._key, "inner").filter(
        F.col("path").endswith(F.concat(F.lit("/"), F.col("s3_path"))))
    # Should two stored files end with the same path, the one with the
    # smallest full path is used, so each document appears once.
    chosen = matched.groupBy("id", "title", "file_extension", "s3_path").agg(F.min("path").alias("path"))
    return chosen.join(blobs.select("path", "length", "content"), "path").select(
        "id", "title", "file_extension", "s3_path", "length", "content")


def replace_session_chunks(corpus: DataFrame, new_chunks: DataFrame, session_id: str,
                           uploaded_ids: DataFrame | None = None) -> DataFrame:
    """The corpus with one session's chunks of the uploaded documents
    replaced by ``new_chunks`` (same columns as the corpus). ``uploaded_ids``
    (a ``doc_id`` column) names every uploaded document, including those
    that produced no chunk; it defaults to the documents in ``new_chunks``.
    Rows of other sessions, of the main corpus and of documents not uploaded
    again stay, so uploading the same set twice gives the same corpus."""
    ids = uploaded_ids if uploaded_ids is not None else new_chunks
    uploaded = ids.select("doc_id").distinct().withColumn("_up", F.lit(True))
    marked = corpus.join(uploaded, "doc_id", "left")
    same_session = F.coalesce(F.col("session_id") == F.lit(session_id), F.lit(False))
    kept = marked.filter(~(F.coalesce(F.col("_up"), F.lit(False)) & same_session))
    return kept.select(*corpus.columns).unionByName(new_chunks.select(*corpus.columns))


def document_files_sql(documents_sql: str) -> str:
    """DuckDB statement of :func:`read_document_blobs` over the documents that
    ``documents_sql`` returns."""
    return f"""
WITH docs AS ({documents_sql}), matched AS (
  SELECT d.id, d.title, d.file_extension, d.s3_path, b.length, b.content,
         row_number() OVER (PARTITION BY d.id ORDER BY b.path) AS rk
  FROM docs d JOIN doc_blobs b ON ends_with(b.path, '/' || d.s3_path) AND b.length > 0
)
SELECT id, title, file_extension, s3_path, length, content FROM matched WHERE rk = 1
"""


ADMIT_FILES_SQL = """
SELECT path,
       CASE WHEN regexp_extract(path, '[^/]*$') LIKE '%.%'
            THEN lower(regexp_extract(path, '\\.([^./]*)$', 1)) END AS extension,
       length,
       CASE WHEN NOT coalesce(lower(regexp_extract(path, '\\.([^./]*)$', 1))
                               IN ('pdf','docx','txt','doc','ppt','pptx','xls','xlsx')
                             AND regexp_extract(path, '[^/]*$') LIKE '%.%', false)
              THEN 'type not allowed'
            WHEN length > 10485760 THEN 'too large'
            WHEN length = 0 THEN 'empty' END AS reject_reason
FROM doc_blobs
"""
