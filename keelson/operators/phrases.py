"""Words and names in interactions, questions and documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run of letters, combining marks and digits from its first letter or digit on.
TEXT_WORD = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"
SENTIMENTS = ["POSITIVE", "NEGATIVE", "NEUTRAL"]


def text_words(text: Column) -> Column:
    """The words of a text in lower case; none for a missing text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TEXT_WORD), F.lit(0))
    return F.transform(found, F.lower)


def word_runs(words: Column, length: Column | int) -> Column:
    """All runs of ``length`` successive words, each joined by one space."""
    length = F.lit(length) if isinstance(length, int) else length
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " "))


def complaint_phrases(transcripts: DataFrame) -> DataFrame:
    """Words and two-word phrases by how typical they are of negative interactions.

    Returns phrase, negative_count, other_count (interactions that contain it)
    and score: the log odds ratio over its standard error, each of the four
    counts raised by a half. Positive scores are typical of complaints.
    """
    label = F.upper(F.trim("sentiment"))
    labelled = transcripts.filter(label.isin(SENTIMENTS)).select(
        (label == "NEGATIVE").alias("negative"), text_words(F.col("subject")).alias("subject"),
        text_words(F.col("description")).alias("description"))
    counts = labelled.select("negative", F.explode(F.array_distinct(F.concat(
        "subject", "description", word_runs(F.col("subject"), 2), word_runs(F.col("description"), 2)))).alias("phrase")).groupBy(
            "phrase").agg(F.count_if("negative").alias("negative_count"), F.count_if(~F.col("negative")).alias("other_count"))
    negative = transcripts.filter(label == "NEGATIVE").agg(F.count("*")).scalar()
    other = transcripts.filter(label.isin([s for s in SENTIMENTS if s != "NEGATIVE"])).agg(F.count("*")).scalar()
    a, b = F.col("negative_count") + 0.5, F.col("other_count") + 0.5
    c, d = negative - F.col("negative_count") + 0.5, other - F.col("other_count") + 0.5
    return counts.withColumn("score", F.round(F.log(a * d / (b * c)) / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d), 6))


COMPLAINT_PHRASES_SQL = rf"""
WITH labelled AS (
  SELECT id, upper(trim(sentiment, ' ')) = 'NEGATIVE' AS negative, subject, description
  FROM transcripts WHERE upper(trim(sentiment, ' ')) IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL')
), texts AS (
  SELECT id, negative, list_transform(regexp_extract_all(text, '{TEXT_WORD}'), lambda w: lower(w)) AS words
  FROM (SELECT id, negative, subject AS text FROM labelled
        UNION ALL SELECT id, negative, description FROM labelled)
), phrases AS (
  SELECT id, negative, unnest(words) AS phrase FROM texts
  UNION
  SELECT id, negative, unnest(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) FROM texts
), counts AS (
  SELECT phrase, count(*) FILTER (negative) AS n, count(*) FILTER (NOT negative) AS o FROM phrases GROUP BY phrase
), totals AS (
  SELECT count(*) FILTER (negative) AS negatives, count(*) FILTER (NOT negative) AS others FROM labelled
), odds AS (
  SELECT phrase, n, o, n + 0.5::DOUBLE AS a, o + 0.5::DOUBLE AS b, negatives - n + 0.5::DOUBLE AS c,
         others - o + 0.5::DOUBLE AS d FROM counts, totals
)
SELECT phrase, n AS negative_count, o AS other_count, round(ln(a * d / (b * c)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d), 6) AS score
FROM odds
"""


def contact_mentions(contacts: DataFrame, texts: dict[str, DataFrame]) -> DataFrame:
    """Contacts whose full name stands in a text.

    ``texts`` has, by source name, rows of source_id and any number of text
    columns. Returns source, source_id, contact_id and mentions, the number of
    places where the words of the contact's first and last name follow each
    other in one text. Contacts who share a name are all listed; contacts
    without a word in either name are not looked for.
    """
    first, last = text_words(F.col("first_name")), text_words(F.col("last_name"))
    named = contacts.filter((F.size(first) > 0) & (F.size(last) > 0)).select(
        F.col("id").alias("contact_id"), F.concat(first, last).alias("words"))
    lengths = named.agg(F.collect_set(F.size("words"))).scalar()
    rows = reduce(DataFrame.union, [
        df.select(F.lit(source).alias("source"), "source_id",
                  F.explode(F.array(*[F.col(c) for c in df.columns if c != "source_id"])).alias("text"))
        for source, df in texts.items()])
    runs = rows.select("source", "source_id", text_words(F.col("text")).alias("words"), lengths.alias("lengths")).select(
        "source", "source_id", F.explode(F.flatten(F.transform(
            "lengths", lambda n: word_runs(F.col("words"), n)))).alias("name"))
    names = named.select("contact_id", F.array_join("words", " ").alias("name"))
    return runs.join(names, "name").groupBy("source", "source_id", "contact_id").agg(F.count("*").alias("mentions"))
