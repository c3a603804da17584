"""Helpers shared by the corpus jobs: reading, document keys and expression building."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a longest run of characters other than the six ASCII spaces.
SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often (and
    in however many lambdas) the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key that joins a document to its own results. Rows that share an id
    but not a text stay apart, and a missing id equals another missing one."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"))
