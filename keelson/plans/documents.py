"""Document and retrieval jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import documents as docs
from keelson.operators import embedding as emb
from keelson.operators import ingest as ing
from keelson.operators import retrieval as ret
from keelson.operators.sentiment import score_sentiment as score
from keelson.session import new_run_dir, shared_dir
from keelson.sources.snapshots import SnapshotStore, part_of
from keelson.sources.tables import Tables

CORPUS_SIZE, CORPUS_OVERLAP = 500, 100
# DuckDB statement of the document files job over synced document metadata.
DOCUMENT_FILES_SQL = docs.document_files_sql(ing.SYNC_DOCUMENTS_SQL)
UPLOAD_SIZE, UPLOAD_OVERLAP = 800, 100
DEFAULT_SESSION = "sess-0-00000"


def admit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.admit_files(Tables(spark, data_dir).doc_blobs)


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.extract_text(Tables(spark, data_dir).doc_blobs)


def chunk_text(spark: SparkSession, data_dir: str) -> DataFrame:
    extracted = extract_text(spark, data_dir).filter(F.col("text").isNotNull())
    return docs.chunk_text(extracted.select("doc_id", "text"), 800, 100)


def document_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document metadata merged from the ContentVersion change records."""
    pages = Tables(spark, data_dir).change_pages
    _, columns = ing.FEED_TABLES["ContentVersion"]
    return ing.public(ing.sync_feed(None, pages, "ContentVersion"), columns)


def read_document_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.read_document_blobs(document_metadata(spark, data_dir),
                                    Tables(spark, data_dir).doc_blobs)


def embed_text(spark: SparkSession, data_dir: str, model_factory=None) -> DataFrame:
    """Sentence vector of every chat question (see ``operators.models`` for
    plugging in an exported encoder)."""
    return emb.embed_text(Tables(spark, data_dir).chat_questions, "text", "query_id",
                          model_factory)


def score_sentiment(spark: SparkSession, data_dir: str, model_factory=None) -> DataFrame:
    """Fresh sentiment label of every interaction (see ``operators.models``
    for plugging in an exported classifier)."""
    return score(Tables(spark, data_dir).transcripts, model_factory)


def build_doc_corpus(spark: SparkSession, data_dir: str, model_factory=None,
                     store: SnapshotStore | None = None) -> DataFrame:
    """Fetch synced documents' files, extract, chunk at 500/100, embed and
    replace the store's corpus by the result.

    Files that fail or give no text are reported as ``corpus_skipped`` with
    the reason, committed together with the corpus. Searches that read the
    store (``store.read("chunk_index")``) see the old corpus until then and
    only the new one afterwards.
    """
    store = store or SnapshotStore(spark, new_run_dir(spark, "doc-corpus"))
    latest = store.latest_version("chunk_index")
    version = 0 if latest is None else latest + 1
    files = read_document_blobs(spark, data_dir).select(
        F.col("id").alias("doc_id"), F.col("s3_path").alias("path"), "content")
    extracted = docs.extract_text(files.select("path", "content")).persist()
    skipped = extracted.filter(F.col("text").isNull() | docs.is_blank(F.col("text"))).select(
        "doc_id", "path", "kind",
        F.coalesce("error", F.lit("no text")).alias("reason"))
    store.write("corpus_skipped", skipped, version, commit=False, read_back=False)
    chunks = docs.chunk_text(extracted.filter(F.col("text").isNotNull())
                             .select("doc_id", "text"), CORPUS_SIZE, CORPUS_OVERLAP)
    corpus = chunks.select(
        "doc_id", "chunk_no", "text", F.lit("corpus").alias("source"),
        emb.embedding_column(F.col("text"), model_factory).alias("embedding"))
    store.write("chunk_index", corpus, version, commit=False, read_back=False)
    extracted.unpersist()
    store.commit([("corpus_skipped", version), ("chunk_index", version)])
    return store.read("chunk_index").select("doc_id", "chunk_no", "text", "source", "embedding")


def search_rebuilt_corpus(spark: SparkSession, data_dir: str, k: int = ret.K, model_factory=None,
                          store: SnapshotStore | None = None) -> DataFrame:
    """Rebuild the corpus from the synced files, then find every chat
    question's ``k`` nearest chunks in the corpus just saved.

    The same encoder embeds chunks and questions, so a change of model takes
    effect in one run; vectors stored earlier play no part.
    """
    corpus = build_doc_corpus(spark, data_dir, model_factory, store)
    questions = embed_text(spark, data_dir, model_factory).checkpoint()
    near = ret.knn_candidates(spark, questions, corpus, k)
    return near.join(questions.withColumnRenamed("embedding", "question_embedding"), "query_id").join(
        corpus.select("doc_id", "chunk_no", F.col("embedding").alias("chunk_embedding")), ["doc_id", "chunk_no"]).select(
            "query_id", F.col("rank").cast("int").alias("rank"), "doc_id", "chunk_no", "text", "distance",
            "question_embedding", "chunk_embedding")


def append_session_uploads(spark: SparkSession, data_dir: str, session_id: str = DEFAULT_SESSION,
                           model_factory=None, store: SnapshotStore | None = None) -> DataFrame:
    """Chunk uploaded text and Word files at 800/100 into one session's
    corpus, replacing that session's earlier chunks of the same documents;
    returns chunks added per uploaded document.

    The store's ``session_corpus`` is cut into parts by session, so an upload
    reads and rewrites one part; a new store starts with the stored uploads.
    """
    tables = Tables(spark, data_dir)
    store = store or SnapshotStore(spark, new_run_dir(spark, "session-uploads"))
    uploads = (docs.extract_text(tables.doc_blobs)
               .filter(F.col("kind").isin("text", "word")).select("doc_id", "text"))
    new_chunks = docs.chunk_text(uploads.filter(F.col("text").isNotNull()),
                                 UPLOAD_SIZE, UPLOAD_OVERLAP)
    new_rows = new_chunks.select(
        "doc_id", "chunk_no", "text", F.lit("session_upload").alias("source"),
        F.lit(session_id).alias("session_id"),
        emb.embedding_column(F.col("text"), model_factory).alias("embedding"))
    version, stored = store.latest_version("session_corpus"), tables.chunk_index.filter(F.col("source") == "session_upload")
    if version is not None:
        part = spark.range(1).select(part_of(F.lit(session_id))).first()[0]
        stored = store.read("session_corpus", parts=[part])
    store.write_parts("session_corpus", docs.replace_session_chunks(stored, new_rows, session_id, uploads),
                      "session_id", 0 if version is None else version + 1)
    counts = new_chunks.groupBy("doc_id").agg(F.count(F.lit(1)).cast("int").alias("n"))
    return (uploads.select("doc_id").distinct().join(counts, "doc_id", "left")
            .select("doc_id", F.coalesce("n", F.lit(0)).cast("int").alias("chunks_added")))


def knn_search(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ret.knn_search(spark, t.chat_questions, t.chunk_index)


def retrieve_context(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ret.retrieve_context(spark, t.chat_questions, t.chunk_index)


def session_search(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ret.session_search(spark, t.chat_questions, t.chunk_index)


def ann_search(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    t = Tables(spark, data_dir)
    return ret.ann_search(spark, t.chat_questions, t.chunk_index)
