"""Interaction (task, call and meeting transcript) reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.columns import contains_pattern, label_or_unknown, num, utc_month
from keelson.functions.messages import split_words
from keelson.operators.accounts import all_accounts
from keelson.operators.common import bounded_lookup, top_n, top_n_per_key

TRANSCRIPT_COLUMNS = ["id", "subject", "description", "sentiment", "object_type",
                      "last_modified"]


def newest_first():
    """Newest first, undated rows before all dated ones, then id."""
    return [F.col("last_modified").desc_nulls_first(), F.col("id")]


def newest_first_undated_last():
    return [F.col("last_modified").desc_nulls_last(), F.col("id")]


def sentiment_summary(transcripts: DataFrame, include_null: bool = False) -> DataFrame:
    """Interaction count per stored sentiment text, compared exactly."""
    rows = transcripts if include_null else transcripts.filter(F.col("sentiment").isNotNull())
    return (rows.groupBy("sentiment").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("sentiment").asc_nulls_last()))


def sentiment_by_month(transcripts: DataFrame) -> DataFrame:
    """Positive, negative, neutral and total interactions per UTC month."""
    label = F.upper(F.col("sentiment"))
    rows = transcripts.filter(F.col("sentiment").isNotNull() & F.col("last_modified").isNotNull())
    return (rows.groupBy(utc_month("last_modified").alias("month"))
            .agg(F.count_if(label == "POSITIVE").alias("positive"),
                 F.count_if(label == "NEGATIVE").alias("negative"),
                 F.count_if(label == "NEUTRAL").alias("neutral"),
                 F.count(F.lit(1)).alias("total"))
            .orderBy("month"))


def sentiment_share(transcripts: DataFrame) -> DataFrame:
    """Interactions per upper-cased label and their percentage of all
    labelled interactions, rounded half up to two places.

    The grand total is a window over the handful of aggregated label rows,
    not over the interactions.
    """
    counts = (transcripts.filter(F.col("sentiment").isNotNull())
              .groupBy(F.upper("sentiment").alias("sentiment"))
              .agg(F.count(F.lit(1)).alias("interactions")))
    total = F.sum("interactions").over(Window.partitionBy())
    pct = F.round(F.col("interactions").cast("decimal(38,6)") * 100 / total, 2).cast("double")
    return (counts.withColumn("pct", pct)
            .orderBy(F.col("interactions").desc(), F.col("sentiment")))


def _matching_sentiment(transcripts: DataFrame, sentiment: str) -> DataFrame:
    return transcripts.filter(F.upper(F.col("sentiment")) == F.lit(sentiment.upper()))


def customers_sentiment_revenue(transcripts: DataFrame, contact: DataFrame,
                                opportunity: DataFrame, sentiment: str = "NEGATIVE",
                                fanout: bool = False) -> DataFrame:
    """Contacts with interactions of one sentiment, with their interaction
    count and the readable opportunity revenue of their account.

    Both sides are reduced to one row per key before joining (transcripts per
    customer and label, opportunities per account), so a transcript is never
    paired with an opportunity. ``fanout=True`` reproduces what joining the
    raw rows would report: count times opportunities, revenue times
    transcripts.
    """
    t = (_matching_sentiment(transcripts, sentiment)
         .filter(F.col("customer_id").isNotNull())
         .groupBy("customer_id", "sentiment").agg(F.count(F.lit(1)).alias("n")))
    opp = (opportunity.select("account_id", num("amount").alias("v"))
           .filter(F.col("v").isNotNull() & F.col("account_id").isNotNull())
           .groupBy("account_id").agg(F.sum("v").alias("revenue"), F.count(F.lit(1)).alias("opps")))
    people = contact.select("id", "first_name", "last_name", "email", "account_id")
    joined = (t.join(people, t.customer_id == people.id, "inner")
              .join(opp, "account_id", "inner"))
    count = F.col("n") * F.col("opps") if fanout else F.col("n")
    revenue = F.col("revenue") * F.col("n") if fanout else F.col("revenue")
    return (joined.select("id", "first_name", "last_name", "email", "sentiment",
                          count.cast("bigint").alias("interaction_count"),
                          revenue.cast("decimal(38,2)").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), F.col("id"), F.col("sentiment")))


def customers_by_interactions(transcripts: DataFrame, contact: DataFrame,
                              sentiment: str = "NEGATIVE", min_count: int = 5) -> DataFrame:
    """Contacts with more than ``min_count`` interactions of one sentiment.
    Customers that are not contacts fall into one NULL-contact group per
    stored label."""
    t = (_matching_sentiment(transcripts, sentiment)
         .filter(F.col("customer_id").isNotNull())
         .groupBy("customer_id", "sentiment").agg(F.count(F.lit(1)).alias("n")))
    people = contact.select("id", "first_name", "last_name", "email")
    joined = t.join(people, t.customer_id == people.id, "left")
    return (joined.groupBy("id", "first_name", "last_name", "email", "sentiment")
            .agg(F.sum("n").cast("bigint").alias("interactions"))
            .filter(F.col("interactions") > min_count)
            .orderBy(F.col("interactions").desc(), F.col("id").asc_nulls_last(),
                     F.col("sentiment")))


def customer_sentiment_counts(transcripts: DataFrame) -> DataFrame:
    """Interaction count per customer and stored sentiment (NULL kept)."""
    return (transcripts.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id", "sentiment").agg(F.count(F.lit(1)).alias("count")))


def customer_sentiment_summary(transcripts: DataFrame) -> DataFrame:
    """:func:`customer_sentiment_counts`, each customer's most frequent first."""
    return (customer_sentiment_counts(transcripts)
            .orderBy(F.col("customer_id"), F.col("count").desc(),
                     F.col("sentiment").asc_nulls_first()))


def common_subjects(transcripts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent non-empty subjects, compared exactly."""
    counts = (transcripts.filter(F.col("subject").isNotNull() & (F.col("subject") != ""))
              .groupBy("subject").agg(F.count(F.lit(1)).alias("count")))
    ranked = top_n(counts, n, [F.col("count").desc(), F.col("subject")])
    return ranked.select("rank", "subject", "count").orderBy("rank")


def negative_contacts(transcripts: DataFrame, contact: DataFrame) -> DataFrame:
    """Contacts with interactions labelled exactly 'NEGATIVE', most first."""
    t = (transcripts.filter(F.col("sentiment") == "NEGATIVE")
         .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    people = contact.select("id", "first_name", "last_name", "email")
    return (t.join(people, t.customer_id == people.id, "inner")
            .select("id", "first_name", "last_name", "email",
                    F.col("n").alias("negative_interaction_count"))
            .orderBy(F.col("negative_interaction_count").desc(), F.col("id")))


def sentiment_by_industry(transcripts: DataFrame, contact: DataFrame, account: DataFrame,
                          b2b_accounts: DataFrame, sentiment: str = "NEGATIVE") -> DataFrame:
    """Interactions of one sentiment per industry label of the customer's
    account. Counts are reduced per customer, then per account, before the
    account join."""
    t = (transcripts.filter(F.upper(F.trim(F.col("sentiment"))) == F.lit(sentiment.upper()))
         .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    per_account = (t.join(contact.select("id", "account_id"), t.customer_id == contact.id, "inner")
                   .filter(F.col("account_id").isNotNull())
                   .groupBy("account_id").agg(F.sum("n").alias("n")))
    accounts = all_accounts(account, b2b_accounts).select("id", "industry")
    return (per_account.join(accounts, per_account.account_id == accounts.id, "inner")
            .groupBy(label_or_unknown("industry").alias("industry"))
            .agg(F.sum("n").cast("bigint").alias("interactions"))
            .orderBy(F.col("interactions").desc(), F.col("industry")))


def transcripts_by_type(transcripts: DataFrame) -> DataFrame:
    """Interaction count per object type."""
    return (transcripts.groupBy("object_type").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("object_type")))


def approx_customers_by_month(transcripts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per UTC month and trimmed upper-cased
    sentiment (HyperLogLog++ sketches merged across partitions; ``rsd`` is
    the relative standard deviation)."""
    rows = transcripts.filter(F.col("customer_id").isNotNull()
                              & F.col("last_modified").isNotNull())
    return (rows.groupBy(utc_month("last_modified").alias("month"),
                         F.upper(F.trim(F.col("sentiment"))).alias("sentiment"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
            .orderBy("month", F.col("sentiment").asc_nulls_first()))


def _with_names(top: DataFrame, contact: DataFrame, n: int) -> DataFrame:
    """Attach contact first and last names to at most ``n`` rows. The contact
    table is filtered by a broadcast of those rows' customer ids, so it is
    not shuffled."""
    people = bounded_lookup(top, n, contact.select("id", "first_name", "last_name"),
                            "customer_id", "id")
    return top.join(people.withColumnRenamed("id", "_cid"),
                    top.customer_id == F.col("_cid"), "left").drop("_cid")


def _newest_with_names(rows: DataFrame, contact: DataFrame, n: int,
                       columns: list[str]) -> DataFrame:
    # Both joins below read these n rows; kept once, they cost one scan.
    top = top_n(rows, n, newest_first(), rank_col="_rank").checkpoint(eager=True)
    return _with_names(top, contact, n).orderBy("_rank").select(*columns)


TRANSCRIPT_LISTING = ["id", "customer_id", "first_name", "last_name", "subject", "description",
                      "sentiment", "object_type", "last_modified"]


def transcripts_by_sentiment(transcripts: DataFrame, contact: DataFrame,
                             sentiment: str = "negative", n: int = 20) -> DataFrame:
    """The ``n`` newest interactions whose upper-cased label equals the
    parameter upper-cased (undated first), with the contact's name."""
    return _newest_with_names(_matching_sentiment(transcripts, sentiment), contact, n,
                              TRANSCRIPT_LISTING)


def search_transcripts(transcripts: DataFrame, contact: DataFrame, keyword: str = "refund",
                       n: int = 20) -> DataFrame:
    """The ``n`` newest interactions whose subject or description contains
    ``keyword`` ignoring case ('%' and '_' are wildcards)."""
    hit = contains_pattern("subject", keyword) | contains_pattern("description", keyword)
    return _newest_with_names(transcripts.filter(hit), contact, n, TRANSCRIPT_LISTING)


def voicemail_transcripts(transcripts: DataFrame, contact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest interactions mentioning a voicemail."""
    hit = contains_pattern("subject", "voicemail") | contains_pattern("description", "voicemail")
    return _newest_with_names(transcripts.filter(hit), contact, n,
                              [c for c in TRANSCRIPT_LISTING if c != "customer_id"])


def sample_transcripts(transcripts: DataFrame, contact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest interactions with a description over 100 characters."""
    return _newest_with_names(transcripts.filter(F.length("description") > 100), contact, n,
                              [c for c in TRANSCRIPT_LISTING if c != "customer_id"])


def transcript_history(transcripts: DataFrame, n: int = 20) -> DataFrame:
    """Latest ``n`` interactions of every customer (undated last, then id).
    The per-customer limit runs before the shuffle, so the hot customer sends
    at most ``n`` rows per map task."""
    rows = transcripts.filter(F.col("customer_id").isNotNull())
    ranked = top_n_per_key(rows, "customer_id", n, newest_first_undated_last())
    return ranked.select("customer_id", "rank", *TRANSCRIPT_COLUMNS)


def customer_conversations(transcripts: DataFrame, customer_id: str, n: int = 20) -> DataFrame:
    """One customer's ``n`` latest interactions, undated ones first."""
    rows = transcripts.filter(F.col("customer_id") == F.lit(customer_id))
    return top_n(rows, n, newest_first()).select("rank", *TRANSCRIPT_COLUMNS).orderBy("rank")


def transcripts_for_name(transcripts: DataFrame, contact: DataFrame,
                         name: str = "Orlena Quessard", n: int = 20) -> DataFrame:
    """The ``n`` newest interactions of every contact whose first and last
    name equal the first and last token of ``name`` ignoring case."""
    tokens = split_words(name)
    columns = ["id", "first_name", "last_name", "subject", "description", "sentiment",
               "object_type", "last_modified"]
    if len(tokens) < 2:
        people = contact.select(F.col("id").alias("_cid"), "first_name", "last_name")
        return (transcripts.join(people, transcripts.customer_id == people._cid, "inner")
                .limit(0).select(*columns))
    people = (contact.filter((F.lower("first_name") == F.lit(tokens[0].lower()))
                             & (F.lower("last_name") == F.lit(tokens[-1].lower())))
              .select(F.col("id").alias("_cid"), "first_name", "last_name"))
    rows = transcripts.join(people, transcripts.customer_id == people._cid, "inner")
    return top_n(rows, n, newest_first(), rank_col="_rank").orderBy("_rank").select(*columns)


SENTIMENT_SUMMARY_SQL = """
SELECT sentiment, CAST(count(*) AS BIGINT) AS count FROM transcripts
WHERE sentiment IS NOT NULL GROUP BY 1 ORDER BY count DESC, sentiment
"""

SENTIMENT_BY_MONTH_SQL = """
SELECT date_trunc('month', last_modified AT TIME ZONE 'UTC')::DATE AS month,
  CAST(count(*) FILTER (WHERE upper(sentiment) = 'POSITIVE') AS BIGINT) AS positive,
  CAST(count(*) FILTER (WHERE upper(sentiment) = 'NEGATIVE') AS BIGINT) AS negative,
  CAST(count(*) FILTER (WHERE upper(sentiment) = 'NEUTRAL') AS BIGINT) AS neutral,
  CAST(count(*) AS BIGINT) AS total
FROM transcripts WHERE sentiment IS NOT NULL AND last_modified IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

SENTIMENT_SHARE_SQL = """
WITH c AS (SELECT upper(sentiment) AS sentiment, count(*) AS n FROM transcripts
           WHERE sentiment IS NOT NULL GROUP BY 1)
SELECT sentiment, CAST(n AS BIGINT) AS interactions,
       CAST(round(CAST(n AS DECIMAL(38,6)) * 100 / sum(n) OVER (), 2) AS DOUBLE) AS pct
FROM c ORDER BY interactions DESC, sentiment
"""

CUSTOMERS_SENTIMENT_REVENUE_SQL = """
WITH t AS (SELECT customer_id, sentiment, count(*) AS n FROM transcripts
           WHERE upper(sentiment) = 'NEGATIVE' GROUP BY 1, 2),
o AS (SELECT account_id, sum(TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2))) AS revenue FROM opportunity
      WHERE TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) IS NOT NULL GROUP BY 1)
SELECT c.id, c.first_name, c.last_name, c.email, t.sentiment, CAST(t.n AS BIGINT) AS interaction_count,
       CAST(o.revenue AS DECIMAL(38,2)) AS total_revenue
FROM t JOIN contact c ON c.id = t.customer_id JOIN o ON o.account_id = c.account_id
ORDER BY total_revenue DESC, c.id, t.sentiment
"""

CUSTOMERS_BY_INTERACTIONS_SQL = """
SELECT c.id, c.first_name, c.last_name, c.email, t.sentiment, CAST(count(*) AS BIGINT) AS interactions
FROM transcripts t LEFT JOIN contact c ON c.id = t.customer_id
WHERE upper(t.sentiment) = 'NEGATIVE' AND t.customer_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 5
ORDER BY interactions DESC, c.id NULLS LAST, t.sentiment
"""

CUSTOMER_SENTIMENT_SUMMARY_SQL = """
SELECT customer_id, sentiment, CAST(count(*) AS BIGINT) AS count FROM transcripts
WHERE customer_id IS NOT NULL GROUP BY 1, 2
"""

COMMON_SUBJECTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, subject COLLATE "C") AS INTEGER) AS rank, subject,
       CAST(n AS BIGINT) AS count
FROM (SELECT subject, count(*) AS n FROM transcripts WHERE subject IS NOT NULL AND subject <> ''
      GROUP BY 1) t
ORDER BY n DESC, subject COLLATE "C" LIMIT 20
"""

NEGATIVE_CONTACTS_SQL = """
SELECT c.id, c.first_name, c.last_name, c.email, CAST(count(*) AS BIGINT) AS negative_interaction_count
FROM transcripts t JOIN contact c ON c.id = t.customer_id
WHERE t.sentiment = 'NEGATIVE' GROUP BY 1, 2, 3, 4
ORDER BY negative_interaction_count DESC, c.id
"""

SENTIMENT_BY_INDUSTRY_SQL = """
WITH accts AS (
  SELECT id, industry FROM account
  UNION ALL
  SELECT id, industry FROM b2b_accounts b WHERE NOT EXISTS (SELECT 1 FROM account a WHERE a.id = b.id)
)
SELECT coalesce(nullif(trim(a.industry, ' '), ''), 'Unknown') AS industry,
       CAST(count(*) AS BIGINT) AS interactions
FROM transcripts t JOIN contact c ON c.id = t.customer_id JOIN accts a ON a.id = c.account_id
WHERE upper(trim(t.sentiment)) = 'NEGATIVE'
GROUP BY 1 ORDER BY interactions DESC, industry
"""

TRANSCRIPTS_BY_TYPE_SQL = """
SELECT object_type, CAST(count(*) AS BIGINT) AS count FROM transcripts
GROUP BY 1 ORDER BY count DESC, object_type
"""

_LISTING = """
SELECT t.id, {extra} c.first_name, c.last_name, t.subject, t.description, t.sentiment, t.object_type,
       t.last_modified
FROM transcripts t LEFT JOIN contact c ON c.id = t.customer_id
WHERE {where}
ORDER BY t.last_modified DESC NULLS FIRST, t.id LIMIT {n}
"""

TRANSCRIPTS_BY_SENTIMENT_SQL = _LISTING.format(
    extra="t.customer_id,", where="upper(t.sentiment) = 'NEGATIVE'", n=20)
SEARCH_TRANSCRIPTS_SQL = _LISTING.format(
    extra="t.customer_id,", where="lower(t.subject) LIKE '%refund%' OR lower(t.description) LIKE '%refund%'",
    n=20)
VOICEMAIL_TRANSCRIPTS_SQL = _LISTING.format(
    extra="", where="lower(t.subject) LIKE '%voicemail%' OR lower(t.description) LIKE '%voicemail%'",
    n=20)
SAMPLE_TRANSCRIPTS_SQL = _LISTING.format(extra="", where="length(t.description) > 100", n=5)

TRANSCRIPT_HISTORY_SQL = """
SELECT customer_id, CAST(rk AS INTEGER) AS rank, id, subject, description, sentiment, object_type,
       last_modified
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY last_modified DESC NULLS LAST, id) AS rk
      FROM transcripts WHERE customer_id IS NOT NULL) t
WHERE rk <= 20
"""

BUSIEST_CUSTOMER_CONVERSATIONS_SQL = """
WITH top AS (
  SELECT customer_id FROM transcripts WHERE customer_id IS NOT NULL
  GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1
)
SELECT CAST(row_number() OVER (ORDER BY last_modified DESC NULLS FIRST, id) AS INTEGER) AS rank,
       id, subject, description, sentiment, object_type, last_modified
FROM transcripts WHERE customer_id = (SELECT customer_id FROM top)
ORDER BY last_modified DESC NULLS FIRST, id LIMIT 20
"""

TRANSCRIPTS_FOR_NAME_SQL = """
SELECT t.id, c.first_name, c.last_name, t.subject, t.description, t.sentiment, t.object_type,
       t.last_modified
FROM transcripts t JOIN contact c ON c.id = t.customer_id
WHERE lower(c.first_name) = 'orlena' AND lower(c.last_name) = 'quessard'
ORDER BY t.last_modified DESC NULLS FIRST, t.id LIMIT 20
"""
