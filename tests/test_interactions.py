"""Interaction reports against DuckDB, plus the sketch-based distinct count
against the exact count."""

import pytest
from pyspark.sql import functions as F

from keelson.operators import interactions as ops
from keelson.plans import interactions as jobs
from tests.conftest import assert_same_rows, duck_for, duck_rows, rows_of

CASES = [
    ("sentiment_summary", ops.SENTIMENT_SUMMARY_SQL, True),
    ("sentiment_by_month", ops.SENTIMENT_BY_MONTH_SQL, True),
    ("sentiment_share", ops.SENTIMENT_SHARE_SQL, True),
    ("customers_sentiment_revenue", ops.CUSTOMERS_SENTIMENT_REVENUE_SQL, True),
    ("customers_by_interactions", ops.CUSTOMERS_BY_INTERACTIONS_SQL, True),
    ("customer_sentiment_summary", ops.CUSTOMER_SENTIMENT_SUMMARY_SQL, False),
    ("common_subjects", ops.COMMON_SUBJECTS_SQL, True),
    ("negative_contacts", ops.NEGATIVE_CONTACTS_SQL, True),
    ("sentiment_by_industry", ops.SENTIMENT_BY_INDUSTRY_SQL, True),
    ("transcripts_by_type", ops.TRANSCRIPTS_BY_TYPE_SQL, True),
    ("transcripts_by_sentiment", ops.TRANSCRIPTS_BY_SENTIMENT_SQL, True),
    ("search_transcripts", ops.SEARCH_TRANSCRIPTS_SQL, True),
    ("voicemail_transcripts", ops.VOICEMAIL_TRANSCRIPTS_SQL, True),
    ("sample_transcripts", ops.SAMPLE_TRANSCRIPTS_SQL, True),
    ("transcript_history", ops.TRANSCRIPT_HISTORY_SQL, False),
    ("customer_conversations", ops.BUSIEST_CUSTOMER_CONVERSATIONS_SQL, True),
    ("transcripts_for_name", ops.TRANSCRIPTS_FOR_NAME_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_against_duckdb(spark, request, folder, name, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    actual = rows_of(getattr(jobs, name)(spark, data_dir))
    expected = duck_rows(duck_for(data_dir), sql)
    assert_same_rows(actual, expected, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approx_customers_within_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.month, r.sentiment): r.customers
           for r in jobs.approx_customers_by_month(spark, data_dir).collect()}
    t = spark.read.parquet(f"{data_dir}/transcripts.parquet")
    exact = (t.filter("customer_id IS NOT NULL AND last_modified IS NOT NULL")
             .groupBy(F.trunc(F.to_date("last_modified"), "month").alias("m"),
                      F.upper(F.trim("sentiment")).alias("s"))
             .agg(F.countDistinct("customer_id").alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[(r.m, r.s)] - r.n) <= max(2, 0.05 * r.n)


def test_customer_conversations_undated_first(spark):
    # Interactions made up for the test.
    rows = [("t1", "c", None), ("t2", "c", "2024-01-02 00:00:00"), ("t3", "c", "2024-02-01 00:00:00"),
            ("t4", "d", None)]
    df = (spark.createDataFrame(rows, "id string, customer_id string, ts string")
          .select("id", "customer_id", F.lit(None).cast("string").alias("subject"),
                  F.lit(None).cast("string").alias("description"),
                  F.lit(None).cast("string").alias("sentiment"),
                  F.lit("Task").alias("object_type"),
                  F.col("ts").cast("timestamp").alias("last_modified")))
    assert [r.id for r in ops.customer_conversations(df, "c").collect()] == ["t1", "t3", "t2"]
    assert [r.id for r in ops.transcript_history(df).filter("customer_id = 'c'")
            .orderBy("rank").collect()] == ["t3", "t2", "t1"]
    assert ops.customer_conversations(df, "nobody").count() == 0


def test_transcripts_for_name_needs_two_words(spark, sf01):
    t = spark.read.parquet(f"{sf01}/transcripts.parquet")
    c = spark.read.parquet(f"{sf01}/contact.parquet")
    out = ops.transcripts_for_name(t, c, name="Orlena")
    assert out.count() == 0
    assert out.columns == ["id", "first_name", "last_name", "subject", "description",
                           "sentiment", "object_type", "last_modified"]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_fanout_reproduces_joined_counts(spark):
    # Contacts, interactions and deals made up for the test.
    transcripts = spark.createDataFrame(
        [("t1", "c1", "NEGATIVE"), ("t2", "c1", "NEGATIVE"), ("t3", "c2", "positive")],
        "id string, customer_id string, sentiment string")
    contact = spark.createDataFrame([("c1", "Ann", "Lee", None, "a1"), ("c2", "Bo", "Yu", None, "a2")],
                                    "id string, first_name string, last_name string, "
                                    "email string, account_id string")
    opportunity = spark.createDataFrame(
        [("o1", "10", "a1"), ("o2", "20", "a1"), ("o3", " 30 ", "a1"), ("o4", "n/a", "a1")],
        "id string, amount string, account_id string")
    plain = ops.customers_sentiment_revenue(transcripts, contact, opportunity).collect()
    assert [(r.id, r.interaction_count, str(r.total_revenue)) for r in plain] == [("c1", 2, "60.00")]
    fan = ops.customers_sentiment_revenue(transcripts, contact, opportunity, fanout=True).collect()
    assert [(r.id, r.interaction_count, str(r.total_revenue)) for r in fan] == [("c1", 6, "120.00")]
