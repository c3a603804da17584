"""Corpus preparation from raw documents to a source mixture.

Each stage takes (spark, documents, data folder) and returns a DataFrame. Its
result is written as Parquet and read back as the next stage's documents, so a
lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import read_table
from keelson.llm.decontamination import drop_contaminated
from keelson.llm.mixing import mix_sources
from keelson.llm.quality_crf import drop_bad_documents
from keelson.llm.secrets import find_secrets, mask_secrets
from keelson.llm.simhash import keep_one_per_group
from keelson.session import written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are mostly good."""
    return drop_bad_documents(docs, read_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return keep_one_per_group(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` brought up to date."""
    masked = find_secrets(docs, spans="_spans").withColumn("text", mask_secrets(F.col("text"), F.col("_spans")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text").cast("bigint"))
                                   .otherwise(F.col("n_chars")))
    return masked.select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How often the mixture takes each remaining document."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secret scan", documents_without_secrets),
    ("source mixture", mixed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus")
    return docs
