"""From landed change records to keyed CRM tables.

Each source feed has a field map from source names to table columns. A
record becomes a typed row plus its arrival position (stored table first,
then pages by landed_at, page_id and position). ``merge_newest`` keeps one
row per id: the version with the newest LastModifiedDate, an unparseable or
missing time counting as oldest, ties going to the later arrival. The merge
is one ``groupBy(id)`` with ``max_by`` over a struct, which Spark aggregates
partially before the shuffle, so copies of a page and repeated versions of
a hot id collapse map-side. Because the winner depends only on the versions
and never on the order batches arrive in, replaying a page or restarting a
stream cannot change the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.columns import source_ts_lenient, source_ts_strict
from keelson.operators.sentiment import label_column
from keelson.sources.change_pages import (
    distinct_pages, field_text, modified_at, page_records, record_json)
from keelson.sources.tables import B2B_COLUMNS

# Source field of every table column, per feed.
FEED_FIELDS: dict[str, dict[str, str]] = {
    "Account": {"name": "Name", "industry": "Industry", "phone": "Phone",
                "billing_city": "BillingCity", "billing_country": "BillingCountry"},
    "Contact": {"first_name": "FirstName", "last_name": "LastName", "email": "Email",
                "phone": "Phone", "account_id": "AccountId"},
    "Opportunity": {"name": "Name", "stage": "StageName", "amount": "Amount",
                    "close_date": "CloseDate", "account_id": "AccountId"},
    "Order": {"account_id": "AccountId", "status": "Status", "effective_date": "EffectiveDate"},
    "OrderItem": {"order_id": "OrderId", "quantity": "Quantity", "unit_price": "UnitPrice",
                  "total_price": "TotalPrice"},
    "Case": {"subject": "Subject", "status": "Status", "priority": "Priority",
             "account_id": "AccountId"},
    "Account_B2B": {"name": "Name", "account_type": "Type", "industry": "Industry",
                    "annual_revenue": "AnnualRevenue", "phone": "Phone", "fax": "Fax",
                    "website": "Website", "account_source": "AccountSource",
                    "description": "Description", "number_of_employees": "NumberOfEmployees",
                    "owner_id": "OwnerId", "parent_id": "ParentId",
                    "billing_street": "BillingStreet", "billing_city": "BillingCity",
                    "billing_state": "BillingState", "billing_postal_code": "BillingPostalCode",
                    "billing_country": "BillingCountry", "shipping_street": "ShippingStreet",
                    "shipping_city": "ShippingCity", "shipping_state": "ShippingState",
                    "shipping_postal_code": "ShippingPostalCode",
                    "shipping_country": "ShippingCountry", "record_type_id": "RecordTypeId",
                    "record_type_developer_name": "RecordType.DeveloperName"},
    "ContentVersion": {"title": "Title", "file_extension": "FileExtension",
                       "linked_entity_id": "FirstPublishLocationId"},
}

# Stored table of each feed and its columns after id (last_modified last).
FEED_TABLES = {
    "Account": ("account", ["name", "industry", "phone", "billing_city", "billing_country"]),
    "Contact": ("contact", ["first_name", "last_name", "email", "phone", "account_id"]),
    "Opportunity": ("opportunity", ["name", "stage", "amount", "close_date", "account_id"]),
    "Order": ("crm_order", ["wc_order_id_c", "account_id", "status", "effective_date"]),
    "OrderItem": ("order_item", ["order_id", "quantity", "unit_price", "total_price"]),
    "Case": ("case_table", ["subject", "status", "priority", "account_id"]),
    "Account_B2B": ("b2b_accounts", B2B_COLUMNS[1:] + ["created_date"]),
    "ContentVersion": ("documents", ["title", "file_extension", "linked_entity_id", "s3_path"]),
}
CRM_FEEDS = ["Account", "Contact", "Opportunity", "Order", "OrderItem", "Case"]
INTERACTION_FEEDS = ["Task", "Event"]
TRANSCRIPT_COLUMNS = ["object_type", "subject", "description", "who_id", "what_id",
                      "customer_id", "sentiment"]
TRANSCRIPT_FROZEN = ["object_type", "who_id", "what_id", "customer_id"]
BUSINESS_RECORD_TYPE = "Business_Account"

ARRIVAL = ["_src", "_landed", "_page", "_pos"]
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _path(field: str) -> str:
    return "$." + field


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def arrival_from_page() -> list[Column]:
    """Arrival columns of a page record: after every stored row, then by
    landed_at, page_id and position."""
    return [F.lit(1).alias("_src"), F.col("landed_at").alias("_landed"),
            F.col("page_id").alias("_page"), F.col("position").alias("_pos")]


def feed_records(pages: DataFrame, feeds: list[str]) -> DataFrame:
    """Usable records of the given feeds that carry a non-empty Id."""
    return (page_records(pages.filter(F.col("feed").isin(feeds)))
            .filter(F.col("record_id").isNotNull()))


def counted(records: DataFrame, feeds: list[str]) -> DataFrame:
    """Records (from :func:`page_records` or a parsed batch) of the given
    feeds that carry a non-empty Id."""
    return records.filter(F.col("feed").isin(feeds) & F.col("record_id").isNotNull())


def normalize(records: DataFrame, feed: str) -> DataFrame:
    """Typed rows of one feed with their arrival columns.

    Absent or JSON-null fields are NULL, strings are kept exactly and JSON
    numbers keep the text they were written with.
    """
    recs = records.filter(F.col("feed") == feed)
    cols: list[Column] = [F.col("record_id").alias("id")]
    if feed in FEED_FIELDS:
        table, columns = FEED_TABLES[feed]
        fields = FEED_FIELDS[feed]
        for c in columns:
            if c in fields:
                cols.append(field_text(_path(fields[c])).alias(c))
            elif c == "wc_order_id_c":
                cols.append(F.coalesce(_blank_to_null(field_text("$.WC_Order_ID__c")),
                                       field_text("$.WC_Order_ID_c")).alias(c))
            elif c == "raw":
                cols.append(record_json().alias(c))
            elif c == "created_date":
                cols.append(source_ts_strict(field_text("$.CreatedDate")).alias(c))
            elif c == "s3_path":
                ext = _blank_to_null(field_text("$.FileExtension"))
                cols.append(F.concat_ws(".", F.concat(F.lit("docs/"), F.col("record_id")), ext)
                            .alias(c))
        if feed == "Account_B2B":
            recs = recs.filter(field_text("$.RecordType.DeveloperName") == BUSINESS_RECORD_TYPE)
    elif feed in INTERACTION_FEEDS:
        who = field_text("$.WhoId")
        cols += [F.lit(feed).alias("object_type"),
                 _blank_to_null(field_text("$.Subject")).alias("subject"),
                 _blank_to_null(field_text("$.Description")).alias("description"),
                 who.alias("who_id"), field_text("$.WhatId").alias("what_id"),
                 F.coalesce(_blank_to_null(who), field_text("$.WhatId")).alias("customer_id"),
                 F.lit(None).cast("string").alias("sentiment")]
    else:
        raise ValueError(f"unknown feed {feed!r}")
    cols += [modified_at().alias("last_modified"), *arrival_from_page()]
    return recs.select(*cols)


def with_arrival(stored: DataFrame) -> DataFrame:
    """Stored rows, which arrived before every page, with arrival columns
    (kept as they are when the stored table already carries them)."""
    if "_src" in stored.columns:
        return stored
    return stored.select("*", F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("_landed"),
                         F.lit(None).cast("long").alias("_page"), F.lit(None).cast("int").alias("_pos"))


def _arrival_key() -> Column:
    return F.struct(F.col("_src").alias("src"), F.coalesce("_landed", F.lit(_EPOCH)).alias("landed"),
                    F.coalesce("_page", F.lit(-1).cast("long")).alias("page"),
                    F.coalesce("_pos", F.lit(-1)).alias("pos"))


def _first_arrival(df: DataFrame) -> Column:
    """When the frozen columns of a row arrived: with the row itself, or
    earlier if the row is the outcome of a merge."""
    own = _arrival_key()
    return (F.coalesce("_first", own) if "_first" in df.columns else own).alias("_first")


def version_key() -> Column:
    """Sorts the versions of an id from oldest to newest."""
    return F.struct(F.col("last_modified").isNotNull(),
                    F.coalesce("last_modified", F.lit(_EPOCH)), _arrival_key())


def merge_newest(stored: DataFrame | None, changes: DataFrame, columns: list[str],
                 frozen: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """One row per id: ``columns`` (and ``last_modified``) of the newest
    version; ``frozen`` columns instead come from the earliest arrival.
    The arrival columns (``_first`` for the frozen ones) and any ``extra``
    bookkeeping columns are kept so that the result can be merged again."""
    keep = ["id", *columns, "last_modified", *(extra or []), *ARRIVAL]
    first = lambda df: [_first_arrival(df)] if frozen else []
    rows = changes.select(*keep, *first(changes))
    if stored is not None:
        stored = with_arrival(stored)
        rows = stored.select(*keep, *first(stored)).unionByName(rows)
    payload = F.struct(*[F.col(c) for c in keep if c != "id"])
    aggs = [F.max_by(payload, version_key()).alias("_w")]
    if frozen:
        aggs.append(F.min_by(F.struct(*frozen, "_first"), F.col("_first")).alias("_f"))
    merged = rows.groupBy("id").agg(*aggs)
    out = []
    for c in keep:
        if c == "id":
            out.append(F.col("id"))
        elif frozen and c in frozen:
            out.append(F.col("_f")[c].alias(c))
        else:
            out.append(F.col("_w")[c].alias(c))
    if frozen:
        out.append(F.col("_f")["_first"].alias("_first"))
    return merged.select(*out)


def public(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select("id", *columns, "last_modified")


def sync_feed(stored: DataFrame | None, pages: DataFrame, feed: str) -> DataFrame:
    """Merged table (with arrival columns) of one CRM, business-account or
    document feed."""
    return sync_feed_records(stored, feed_records(pages, [feed]), feed)


def sync_feed_records(stored: DataFrame | None, records: DataFrame, feed: str) -> DataFrame:
    """As :func:`sync_feed`, from records that are already parsed."""
    _, columns = FEED_TABLES[feed]
    return merge_newest(stored, normalize(counted(records, [feed]), feed), columns)


def sync_transcripts(stored: DataFrame | None, pages: DataFrame,
                     model_factory=None) -> DataFrame:
    """Merged transcripts from raw pages (see :func:`sync_transcripts_records`)."""
    return sync_transcripts_records(stored, page_records(
        pages.filter(F.col("feed").isin(INTERACTION_FEEDS))), model_factory)


def sync_transcripts_records(stored: DataFrame | None, records: DataFrame,
                             model_factory=None) -> DataFrame:
    """Merged transcripts: subject, description, sentiment and last_modified
    of the newest version, the other columns as first stored or arrived.
    Only rows whose winning version is new are scored; stored rows keep
    their label."""
    changes = _interaction_changes_records(records).withColumn("_scored", F.lit(False))
    base = None
    if stored is not None:
        base = stored if "_scored" in stored.columns else stored.withColumn("_scored", F.lit(True))
    merged = merge_newest(base, changes, TRANSCRIPT_COLUMNS, frozen=TRANSCRIPT_FROZEN,
                          extra=["_scored"])
    # Scored and unscored rows are split rather than chosen with CASE WHEN:
    # a model UDF inside a conditional would still run on every row. Both
    # branches read the same merge, whose shuffle Spark reuses.
    kept = merged.filter(F.col("_scored"))
    fresh = merged.filter(~F.col("_scored")).withColumn(
        "sentiment", label_column(F.col("description"), F.col("subject"), model_factory))
    return kept.unionByName(fresh).withColumn("_scored", F.lit(True))


def all_interactions(pages: DataFrame) -> DataFrame:
    """Task and Event records merged into one interaction per id, without
    sentiment."""
    columns = [c for c in TRANSCRIPT_COLUMNS if c != "sentiment"]
    return public(merge_newest(None, _interaction_changes(pages), columns), columns)


def _interaction_changes(pages: DataFrame) -> DataFrame:
    return _interaction_changes_records(feed_records(pages, INTERACTION_FEEDS))


def _interaction_changes_records(records: DataFrame) -> DataFrame:
    recs = counted(records, INTERACTION_FEEDS)
    task, event = (normalize(recs, feed) for feed in INTERACTION_FEEDS)
    return task.unionByName(event)


def load_raw_objects(pages: DataFrame) -> DataFrame:
    """One raw JSON row per record id of the six CRM feeds: data and
    last_modified of the newest version, object_name of the earliest."""
    merged = merge_raw(None, feed_records(pages, CRM_FEEDS))
    return merged.select("id", "object_name", "data", "last_modified")


def merge_raw(previous: DataFrame | None, records: DataFrame) -> DataFrame:
    """Raw object table (with arrival columns) after merging parsed records
    of the six CRM feeds into ``previous``."""
    recs = counted(records, CRM_FEEDS).select(
        F.col("record_id").alias("id"), F.col("feed").alias("object_name"),
        record_json().alias("data"), modified_at().alias("last_modified"),
        *arrival_from_page())
    return merge_newest(previous, recs, ["object_name", "data"], frozen=["object_name"])


def cursor_name(feed: str) -> str:
    if feed in INTERACTION_FEEDS:
        return f"transcript_{feed}"
    if feed == "ContentVersion":
        return "documents_ContentVersion"
    return feed


def sync_cursors(pages: DataFrame) -> DataFrame:
    """Newest parsed LastModifiedDate per feed cursor among counted records
    (Account_B2B counts business-account records only)."""
    return cursors_from_records(page_records(pages))


def cursors_from_records(records: DataFrame) -> DataFrame:
    """As :func:`sync_cursors`, from records that are already parsed."""
    recs = counted(records, CRM_FEEDS + INTERACTION_FEEDS + ["ContentVersion", "Account_B2B"])
    business = field_text("$.RecordType.DeveloperName") == BUSINESS_RECORD_TYPE
    kept = recs.filter((F.col("feed") != "Account_B2B") | business)
    name = (F.when(F.col("feed").isin(INTERACTION_FEEDS), F.concat(F.lit("transcript_"), "feed"))
            .when(F.col("feed") == "ContentVersion", F.lit("documents_ContentVersion"))
            .otherwise(F.col("feed")))
    return (kept.groupBy(name.alias("object_name"))
            .agg(F.max(modified_at()).alias("last_sync_time")))


def advance_cursors(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Cursor table after a batch: each feed keeps the later of its old and
    new high-water marks."""
    rows = batch if previous is None else previous.unionByName(batch)
    return rows.groupBy("object_name").agg(F.max("last_sync_time").alias("last_sync_time"))


def scan_changes(pages: DataFrame, feed: str = "Contact", since: dt.datetime | None = None) -> DataFrame:
    """Records of one feed modified after ``since`` (all records, undated
    ones included, without a cursor). Page copies are listed once."""
    recs = feed_records(distinct_pages(pages), [feed]).select(
        "page_id", "position", F.col("record_id").alias("id"),
        modified_at().alias("last_modified"), record_json().alias("record"))
    if since is not None:
        recs = recs.filter(F.col("last_modified") > F.lit(since))
    return recs


def read_change_pages(pages: DataFrame) -> DataFrame:
    """One row per record of every usable page, page copies once."""
    return page_records(distinct_pages(pages)).select(
        "page_id", "feed", "landed_at", "position", "record_id", record_json().alias("record"))


def parse_source_timestamps(pages: DataFrame) -> DataFrame:
    """Raw LastModifiedDate text of every counted record beside its strict
    and lenient parse."""
    raw = F.expr("try_variant_get(rec, '$.LastModifiedDate', 'string')")
    return (page_records(distinct_pages(pages)).filter(F.col("record_id").isNotNull())
            .select("page_id", "position", raw.alias("raw"),
                    source_ts_strict(raw).alias("strict"), source_ts_lenient(raw).alias("lenient")))


_SQL_STRICT_TIME = """CASE WHEN regexp_full_match(json_extract_string(rec, '$.{field}'),
     '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.000\\+0000')
   THEN try_strptime(json_extract_string(rec, '$.{field}'), '%Y-%m-%dT%H:%M:%S.000+0000') END"""

_SQL_RECORDS = """
pages AS (
  SELECT page_id, any_value(feed) AS feed, any_value(landed_at) AS landed_at,
         any_value(body) AS body
  FROM change_pages WHERE feed IN ({feeds}) GROUP BY page_id
), good AS (
  SELECT * FROM pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.records') = 'ARRAY'
), recs AS (
  SELECT page_id, feed, landed_at, pos, json_extract(body, '$.records[' || pos || ']') AS rec
  FROM good, range(CAST(json_array_length(body, '$.records') AS BIGINT)) t(pos)
), counted AS (
  SELECT * FROM recs
  WHERE json_type(rec, '$.Id') = 'VARCHAR' AND json_extract_string(rec, '$.Id') <> ''
)"""


def _sql_field(c: str, fields: dict[str, str]) -> str:
    if c in fields:
        return f"json_extract_string(rec, '$.{fields[c]}')"
    if c == "wc_order_id_c":
        return ("coalesce(nullif(json_extract_string(rec, '$.WC_Order_ID__c'), ''), "
                "json_extract_string(rec, '$.WC_Order_ID_c'))")
    if c == "s3_path":
        return ("'docs/' || json_extract_string(rec, '$.Id') || CASE WHEN "
                "coalesce(json_extract_string(rec, '$.FileExtension'), '') <> '' "
                "THEN '.' || json_extract_string(rec, '$.FileExtension') ELSE '' END")
    raise ValueError(c)


def _merged_feed_sql(feed: str, with_stored: bool = True) -> str:
    """DuckDB statement of one feed's merge: usable pages once per page_id,
    records with a non-empty string Id, strict times, newest version per id
    with the stored row (when there is one) as the earliest arrival."""
    table, columns = FEED_TABLES[feed]
    fields = FEED_FIELDS[feed]
    cols = ", ".join(f"{_sql_field(c, fields)} AS {c}" for c in columns)
    plain = ", ".join(columns)
    stored = (f"""SELECT id, {plain},
         CAST(last_modified AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_modified, 0 AS src,
         NULL::TIMESTAMPTZ AS landed_at, NULL::BIGINT AS page_id, NULL::BIGINT AS pos
  FROM {table} UNION ALL"""
              if with_stored else "")
    return f"""
WITH {_SQL_RECORDS.format(feeds=repr(feed))}, versions AS (
  SELECT json_extract_string(rec, '$.Id') AS id, {cols},
         {_SQL_STRICT_TIME.format(field='LastModifiedDate')} AS last_modified,
         1 AS src, landed_at, page_id, pos
  FROM counted
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_modified IS NULL, last_modified DESC,
                               src DESC, landed_at DESC NULLS LAST, page_id DESC NULLS LAST,
                               pos DESC NULLS LAST) AS rk
  FROM ({stored} SELECT * FROM versions)
)
SELECT id, {plain}, last_modified FROM ranked WHERE rk = 1
"""


ALL_INTERACTIONS_SQL = f"""
WITH {_SQL_RECORDS.format(feeds="'Task', 'Event'")}, versions AS (
  SELECT json_extract_string(rec, '$.Id') AS id, feed AS object_type,
         nullif(json_extract_string(rec, '$.Subject'), '') AS subject,
         nullif(json_extract_string(rec, '$.Description'), '') AS description,
         json_extract_string(rec, '$.WhoId') AS who_id,
         json_extract_string(rec, '$.WhatId') AS what_id,
         coalesce(nullif(json_extract_string(rec, '$.WhoId'), ''),
                  json_extract_string(rec, '$.WhatId')) AS customer_id,
         {_SQL_STRICT_TIME.format(field='LastModifiedDate')} AS last_modified,
         landed_at, page_id, pos
  FROM counted
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_modified IS NULL, last_modified DESC,
                               landed_at DESC, page_id DESC, pos DESC) AS rk
  FROM versions
)
SELECT id, object_type, subject, description, who_id, what_id, customer_id, last_modified
FROM ranked WHERE rk = 1
"""

PARSED_SOURCE_TIMESTAMPS_SQL = f"""
WITH {_SQL_RECORDS.format(feeds="'Account', 'Contact', 'Opportunity', 'Order', 'OrderItem', 'Case', 'Task', 'Event', 'ContentVersion', 'Account_B2B'")}
SELECT page_id, CAST(pos AS INTEGER) AS position,
       json_extract_string(rec, '$.LastModifiedDate') AS raw,
       {_SQL_STRICT_TIME.format(field='LastModifiedDate')} AS strict,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.LastModifiedDate'),
              '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}[+-]\\d{{4}}')
            THEN try_strptime(json_extract_string(rec, '$.LastModifiedDate'),
                              '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' END AS lenient
FROM counted
"""

SYNC_CURSORS_SQL = f"""
WITH {_SQL_RECORDS.format(feeds="'Account', 'Contact', 'Opportunity', 'Order', 'OrderItem', 'Case', 'Task', 'Event', 'ContentVersion', 'Account_B2B'")}
SELECT CASE WHEN feed IN ('Task', 'Event') THEN 'transcript_' || feed
            WHEN feed = 'ContentVersion' THEN 'documents_ContentVersion'
            ELSE feed END AS object_name,
       max({_SQL_STRICT_TIME.format(field='LastModifiedDate')}) AS last_sync_time
FROM counted
WHERE feed <> 'Account_B2B'
   OR json_extract_string(rec, '$.RecordType.DeveloperName') = 'Business_Account'
GROUP BY 1
"""


# DuckDB statements of the sync merges, used as independent checks.
SYNC_ACCOUNTS_SQL = _merged_feed_sql("Account")
SYNC_CONTACTS_SQL = _merged_feed_sql("Contact")
SYNC_OPPORTUNITIES_SQL = _merged_feed_sql("Opportunity")
SYNC_ORDERS_SQL = _merged_feed_sql("Order")
SYNC_ORDER_ITEMS_SQL = _merged_feed_sql("OrderItem")
SYNC_CASES_SQL = _merged_feed_sql("Case")
SYNC_DOCUMENTS_SQL = _merged_feed_sql("ContentVersion", with_stored=False)
REBUILT_ORDERS_SQL = _merged_feed_sql("Order", with_stored=False)
PENDING_ACCOUNTS_SQL = _merged_feed_sql("Account", with_stored=False)
