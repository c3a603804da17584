"""Interaction report jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import interactions as ops
from keelson.operators import phrases
from keelson.operators.documents import extract_text
from keelson.sources.tables import Tables


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sentiment_summary(Tables(spark, data_dir).transcripts)


def sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sentiment_by_month(Tables(spark, data_dir).transcripts)


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sentiment_share(Tables(spark, data_dir).transcripts)


def customers_sentiment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.customers_sentiment_revenue(t.transcripts, t.contact, t.opportunity)


def customers_by_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.customers_by_interactions(t.transcripts, t.contact)


def customer_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_sentiment_summary(Tables(spark, data_dir).transcripts)


def common_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.common_subjects(Tables(spark, data_dir).transcripts)


def negative_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.negative_contacts(t.transcripts, t.contact)


def sentiment_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.sentiment_by_industry(t.transcripts, t.contact, t.account, t.b2b_accounts)


def transcripts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.transcripts_by_type(Tables(spark, data_dir).transcripts)


def approx_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_customers_by_month(Tables(spark, data_dir).transcripts)


def transcripts_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.transcripts_by_sentiment(t.transcripts, t.contact)


def search_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.search_transcripts(t.transcripts, t.contact)


def voicemail_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.voicemail_transcripts(t.transcripts, t.contact)


def sample_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.sample_transcripts(t.transcripts, t.contact)


def transcript_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.transcript_history(Tables(spark, data_dir).transcripts)


def customer_conversations(spark: SparkSession, data_dir: str,
                           customer_id: str | None = None) -> DataFrame:
    """One customer's latest interactions; without an id, those of the
    customer with the most interactions (ties by id)."""
    transcripts = Tables(spark, data_dir).transcripts
    if customer_id is None:
        busiest = (transcripts.filter(F.col("customer_id").isNotNull())
                   .groupBy("customer_id").count()
                   .orderBy(F.col("count").desc(), F.col("customer_id")).first())
        customer_id = busiest["customer_id"] if busiest else ""
    return ops.customer_conversations(transcripts, customer_id)


def transcripts_for_name(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.transcripts_for_name(t.transcripts, t.contact)


def complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and phrases that set negative interactions apart from the others."""
    return phrases.complaint_phrases(Tables(spark, data_dir).transcripts)


def contact_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts named in interactions, chat questions and document files."""
    t = Tables(spark, data_dir)
    return phrases.contact_mentions(t.contact, {
        "transcripts": t.transcripts.select(F.col("id").alias("source_id"), "subject", "description"),
        "chat_questions": t.chat_questions.select(F.col("query_id").cast("string").alias("source_id"), "text"),
        "doc_blobs": extract_text(t.doc_blobs).select(F.col("path").alias("source_id"), "text")})
