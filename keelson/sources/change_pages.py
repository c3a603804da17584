"""Landed CRM change pages: one row per landed reply body.

A body is the source's JSON reply ``{"totalSize", "done", "nextRecordsUrl",
"records": [...]}``. Bodies are parsed once into Spark's VARIANT type (binary
JSON, parsed in the JVM) and the records array is exploded with its
position. Replies that are not a JSON object with a records array (error
arrays, truncated files, objects without records) go to a rejects output
instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.columns import source_ts_strict


# A JSON number and everything since the one before it, strings taken whole.
# Numbers are quoted before parsing so that their digits stay as written.
NUMBER = r"""\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)"""


def _v(path: str, col: str = "rec", type_: str | None = None) -> Column:
    if type_ is None:
        return F.expr(f"try_variant_get({col}, '{path}')")
    return F.expr(f"try_variant_get({col}, '{path}', '{type_}')")


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with the records array ``recs``, their texts and a
    ``reject_reason`` (NULL for a usable page).

    A body is parsed as the only entry of an array, because the parser stops
    at the end of a value: text after the reply then makes the page unusable.
    Of a repeated key the last value counts, which Spark offers as a session
    setting only; it is switched on here.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = pages.withColumn("v", F.expr("try_variant_get(try_parse_json(concat('[', body, ']')), '$', 'array<variant>')"))
    parsed = parsed.withColumn("v", F.when(F.size("v") == 1, F.get("v", F.lit(0))))
    recs = _v("$.records", "v", "array<variant>")
    kind = F.expr("schema_of_variant(v)")
    texts = F.from_json(F.regexp_replace("body", NUMBER, '$1"$2"'), "records array<string>")["records"]
    reason = (F.when(F.col("v").isNull(), F.lit("body is not valid JSON"))
              .when(kind.startswith("ARRAY"), F.lit("error reply (JSON array)"))
              .when(~kind.startswith("OBJECT"), F.lit("body is not a JSON object"))
              .when(recs.isNull(), F.lit("no records array")))
    return parsed.select("page_id", "feed", "landed_at", recs.alias("recs"), texts.alias("texts"),
                         reason.alias("reject_reason"))


def rejected_pages(pages: DataFrame) -> DataFrame:
    """page_id, feed, landed_at and reason of every unusable page (once per
    page_id)."""
    return rejects_from_parsed(parsed_pages(pages))


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    """Rejected pages of an already parsed page table."""
    return (parsed.filter(F.col("reject_reason").isNotNull())
            .select("page_id", "feed", "landed_at", F.col("reject_reason").alias("reason"))
            .dropDuplicates(["page_id"]))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of every usable page: page_id, feed, landed_at,
    position, record_id (non-empty string Id or NULL), ``rec`` (VARIANT) and
    ``rec_text`` (the record's JSON with its numbers quoted as written).

    Copies of a page (rows sharing a page_id) are not removed here: the
    keyed merges keep one version per id and copies tie exactly, so they
    collapse in the merge's own aggregation without an extra shuffle of the
    page bodies. Listings that must show each record once call
    :func:`distinct_pages` first.
    """
    return records_from_parsed(parsed_pages(pages))


def records_from_parsed(parsed: DataFrame) -> DataFrame:
    """Records of an already parsed page table (see :func:`page_records`)."""
    good = parsed.filter(F.col("reject_reason").isNull())
    exploded = good.select("page_id", "feed", "landed_at",
                           F.posexplode(F.arrays_zip("recs", "texts")).alias("position", "r"))
    exploded = exploded.select("page_id", "feed", "landed_at", "position", F.col("r.recs").alias("rec"),
                               F.col("r.texts").alias("rec_text"))
    is_text = F.expr("schema_of_variant(try_variant_get(rec, '$.Id'))") == "STRING"
    record_id = F.when(is_text, _v("$.Id", type_="string"))
    return exploded.select(
        "page_id", "feed", "landed_at", F.col("position").cast("int").alias("position"),
        F.when(record_id != "", record_id).alias("record_id"), "rec", "rec_text")


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page_id (rows sharing a page_id are copies)."""
    return pages.dropDuplicates(["page_id"])


def record_json(rec: str = "rec") -> Column:
    """The record as JSON text."""
    return F.expr(f"to_json({rec})")


def field_text(path: str, rec: str = "rec") -> Column:
    """A record field as text: strings exactly, JSON numbers as written,
    NULL when absent or JSON null.

    VARIANT keeps the value of a number but not its digits (``17.50``, ``1e6``),
    so the numbers of a record's own fields are read from its text.
    """
    value = _v(path, rec)
    text = _v(path, rec, "string")
    kind = F.expr(f"schema_of_variant(try_variant_get({rec}, '{path}'))")
    field = re.fullmatch(r"\$\.(\w+)", path)
    number = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT", "BIGINT")
    is_null = value.isNull() | F.expr(f"is_variant_null(try_variant_get({rec}, '{path}'))")
    out = F.when(is_null, F.lit(None).cast("string"))
    if field:
        written = F.from_json(f"{rec}_text", f"`{field[1]}` string")[field[1]]
        out = out.when(number, F.coalesce(written, text))
    return out.otherwise(text)


def modified_at(rec: str = "rec") -> Column:
    """LastModifiedDate parsed strictly as a UTC instant."""
    return source_ts_strict(_v("$.LastModifiedDate", rec, "string"))
