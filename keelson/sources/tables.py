"""Schemas of the stored CRM tables and a reader that applies them.

Every table is read with its declared schema instead of an inferred one, so a
job never depends on what the files of one folder happen to contain, and the
Parquet scan only decodes the columns a plan keeps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, type_, True) for name, type_ in fields])


def _strings(*names):
    return [(n, S) for n in names]


ACCOUNT = _schema(*_strings("id", "name", "industry", "phone", "billing_city",
                            "billing_country"), ("last_modified", TS))
CONTACT = _schema(*_strings("id", "first_name", "last_name", "email", "phone",
                            "account_id"), ("last_modified", TS))
OPPORTUNITY = _schema(*_strings("id", "name", "stage", "amount", "close_date",
                                "account_id"), ("last_modified", TS))
CRM_ORDER = _schema(*_strings("id", "wc_order_id_c", "account_id", "status",
                              "effective_date"), ("last_modified", TS))
ORDER_ITEM = _schema(*_strings("id", "order_id", "quantity", "unit_price",
                               "total_price"), ("last_modified", TS))
CASE_TABLE = _schema(*_strings("id", "subject", "status", "priority", "account_id"),
                     ("last_modified", TS))
B2B_COLUMNS = [
    "id", "name", "account_type", "industry", "annual_revenue", "phone", "fax",
    "website", "account_source", "description", "number_of_employees", "owner_id",
    "parent_id", "billing_street", "billing_city", "billing_state",
    "billing_postal_code", "billing_country", "shipping_street", "shipping_city",
    "shipping_state", "shipping_postal_code", "shipping_country", "record_type_id",
    "record_type_developer_name", "raw",
]
B2B_ACCOUNTS = _schema(*_strings(*B2B_COLUMNS), ("created_date", TS), ("last_modified", TS))
TRANSCRIPTS = _schema(*_strings("id", "object_type", "subject", "description", "who_id",
                                "what_id", "customer_id", "sentiment"),
                      ("last_modified", TS))
CHANGE_PAGES = _schema(("page_id", T.LongType()), ("feed", S), ("landed_at", TS), ("body", S))
DOC_BLOBS = _schema(("path", S), ("modificationTime", TS), ("length", T.LongType()),
                    ("content", T.BinaryType()))
VECTOR = T.ArrayType(T.FloatType())
CHUNK_INDEX = _schema(("doc_id", S), ("chunk_no", T.IntegerType()), ("text", S),
                      ("source", S), ("session_id", S), ("embedding", VECTOR))
CHAT_QUESTIONS = _schema(("query_id", S), ("session_id", S), ("asked_at", TS),
                         ("text", S), ("embedding", VECTOR))
RAW_OBJECTS = _schema(*_strings("id", "object_name", "data"), ("last_modified", TS))
DOCUMENTS = _schema(*_strings("id", "title", "file_extension", "linked_entity_id",
                              "s3_path"), ("last_modified", TS))
SYNC_METADATA = _schema(("object_name", S), ("last_sync_time", TS))

SCHEMAS: dict[str, T.StructType] = {
    "account": ACCOUNT,
    "contact": CONTACT,
    "opportunity": OPPORTUNITY,
    "crm_order": CRM_ORDER,
    "order_item": ORDER_ITEM,
    "case_table": CASE_TABLE,
    "b2b_accounts": B2B_ACCOUNTS,
    "transcripts": TRANSCRIPTS,
    "change_pages": CHANGE_PAGES,
    "doc_blobs": DOC_BLOBS,
    "chunk_index": CHUNK_INDEX,
    "chat_questions": CHAT_QUESTIONS,
}

# The eight keyed tables that hold one row per CRM id.
KEYED_TABLES = ["account", "contact", "opportunity", "crm_order", "order_item",
                "case_table", "b2b_accounts", "transcripts"]


def table_location(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in a data folder: ``<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).contact``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
