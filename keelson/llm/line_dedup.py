"""Drop lines that many documents share, such as menus, notices and licenses.

Lines are compared by hashes of their keys. The hashes are dealt by range and
sorted by document and position within each hash, so one pass over them sees
the first occurrence in every document, and a line that half of all documents
hold still lies in many small ranges. The result is a bitmap of the lines that
stay in each document, compressed to its runs of kept lines; texts are read
again only to apply it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.common import let, read_table
from keelson.session import written

SPACES = " \t\n\x0b\x0c\r"
RUN = "struct<start: int, length: int>"


def text_lines(text: Column) -> Column:
    """The lines of a text; a missing or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _keyed_lines(docs: DataFrame, least_length: int) -> DataFrame:
    """(hash, check, id, text_hash, n_lines, position) of every line whose key
    has ``least_length`` characters. Two hashes keep chance matches out."""
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    lines = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"),
                        F.split(lower, "\n", -1).alias("lines"))
    lines = lines.select("id", "text_hash", F.size("lines").alias("n_lines"),
                         F.posexplode("lines").alias("position", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(SPACES))).filter(F.length("line") >= least_length)
    return lines.select(F.xxhash64("line").alias("hash"), F.hash("line").alias("check"),
                        "id", "text_hash", "n_lines", "position")


def _kept_runs(dropped: Column, n_lines: Column) -> Column:
    """Runs of lines between the ``dropped`` positions, which are sorted."""
    ends = F.concat(dropped, F.array(n_lines))
    runs = let(ends, lambda e: F.transform(e, lambda end, i: let(
        F.when(i == 0, 0).otherwise(F.get(e, i - 1) + 1),
        lambda start: F.struct(start.alias("start"), (end - start).alias("length")))))
    return F.filter(runs, lambda r: r["length"] > 0)


def line_bitmaps(docs: DataFrame, min_documents: int = 10, keep_first: bool = False,
                 least_length: int = 1) -> DataFrame:
    """Which lines stay in the documents of (doc_id, text) that lose any.

    A line's key is the line without ASCII spaces at its ends, A-Z in lower
    case. Keys of at least ``least_length`` characters found in ``min_documents``
    documents or more lose all their lines, or all but the first one (by id,
    then text hash and position) if ``keep_first`` is set; with 1 document and
    ``keep_first`` every line stays once in the whole table.

    Returns id and text_hash (the document), n_lines, n_dropped and kept, the
    runs of lines that stay as (start, length). Documents that lose no line have no row. A
    repeated row counts as another document and shares its copy's bitmap; a
    missing text has one empty line, whose key is too short.
    """
    document = ["id", "text_hash"]
    in_document = Window.partitionBy("hash", "check", *document).orderBy("position")
    lines = _keyed_lines(docs, max(least_length, 1)).repartitionByRange("hash", "check", *document)
    # Copies of a row tie, so each of them counts.
    lines = written(lines.withColumn("first", F.rank().over(in_document) == 1), "lines")
    common = written(lines.groupBy("hash", "check").agg(
        F.count_if("first").alias("documents"), F.min(F.struct(*document, "position")).alias("origin")).filter(
            F.col("documents") >= min_documents).select("hash", "check", "origin"), "lines")
    dropped = lines.join(common, ["hash", "check"])
    if keep_first:
        dropped = dropped.filter(~F.struct(*document, "position").eqNullSafe(F.col("origin")))
    positions = dropped.groupBy(*document).agg(
        F.first("n_lines").alias("n_lines"), F.array_sort(F.collect_set("position")).alias("dropped"))
    return positions.select(*document, "n_lines", F.size("dropped").alias("n_dropped"),
                            _kept_runs(F.col("dropped"), F.col("n_lines")).alias("kept"))


def kept_text(text: Column, kept: Column) -> Column:
    """The text's lines that a bitmap keeps; all of them without a bitmap."""
    left = let(text_lines(text), lambda lines: F.array_join(F.flatten(F.transform(
        kept, lambda run: F.slice(lines, run["start"] + 1, run["length"]))), "\n"))
    return F.when(kept.isNull(), text).otherwise(left)


def drop_common_lines(docs: DataFrame, min_documents: int = 10, keep_first: bool = False,
                      least_length: int = 1) -> DataFrame:
    """``docs`` without the lines that ``line_bitmaps`` drops, and how many
    lines each text had and lost (n_lines, n_dropped).

    Every row and other column stays, whatever its name. A document that loses
    all lines has an empty text, a missing text stays missing, and an empty
    table gives an empty one.
    """
    bitmaps = line_bitmaps(docs, min_documents, keep_first, least_length).select(
        F.struct("id", "text_hash").alias("_document"), F.col("n_dropped").alias("_dropped"), F.col("kept").alias("_kept"))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = docs.withColumn("_document", F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")))
    return rows.join(bitmaps, "_document", "left").select(
        *others, kept_text(F.col("text"), F.col("_kept")).alias("text"),
        F.size(text_lines(F.col("text"))).cast("bigint").alias("n_lines"),
        F.coalesce("_dropped", F.lit(0)).cast("bigint").alias("n_dropped"))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and digests of all documents of a data folder once lines found
    in ten documents or more are dropped."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
