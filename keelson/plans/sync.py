"""Sync jobs: merge landed change pages into the stored tables of a data
folder and write the results as new snapshots.

Every run writes under its own folder in the session's shared folder (see
``keelson.session.shared_dir``): the merged table, the rejected pages and
the advanced cursor table (``sync_metadata``). The returned DataFrame is the
written table read back, without the arrival bookkeeping columns.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import ingest as ing
from keelson.operators.schema import add_missing_columns
from keelson.session import new_run_dir
from keelson.sources.change_pages import (
    parsed_pages, records_from_parsed, rejected_pages, rejects_from_parsed)
from keelson.sources.snapshots import SnapshotStore
from keelson.sources.tables import KEYED_TABLES, Tables, read_table


def _store(spark: SparkSession, job: str, store: SnapshotStore | None) -> SnapshotStore:
    return store or SnapshotStore(spark, new_run_dir(spark, job))


def _after_watermark(store: SnapshotStore, pages: DataFrame, incremental: bool) -> DataFrame:
    """The pages landed after the store's landing watermark of their feed
    (all pages unless ``incremental`` and the store has run before)."""
    mark = store.read("landing_watermark") if incremental else None
    if mark is None:
        return pages
    # One row per feed (about ten), so the marks become a literal filter that
    # Spark pushes into the Parquet scan.
    marks = {r["feed"]: r["landed_at"] for r in mark.collect() if r["landed_at"] is not None}
    if not marks:
        return pages
    seen = F.lit(False)
    for feed, landed in marks.items():
        seen = seen | ((F.col("feed") == F.lit(feed)) & (F.col("landed_at") <= F.lit(landed)))
    return pages.filter(~seen)


def _write_watermark(store: SnapshotStore, pages: DataFrame) -> tuple[str, int]:
    """Write the newest landed_at per feed (never moving back); returns the
    uncommitted snapshot for the caller's commit."""
    landed = pages.groupBy("feed").agg(F.max("landed_at").alias("landed_at"))
    previous = store.read("landing_watermark")
    if previous is not None:
        landed = (previous.unionByName(landed).groupBy("feed")
                  .agg(F.max("landed_at").alias("landed_at")))
    version = _next_version(store, "landing_watermark")
    store.write("landing_watermark", landed, version=version, commit=False, read_back=False)
    return ("landing_watermark", version)


def _next_version(store: SnapshotStore, table: str) -> int:
    latest = store.latest_version(table)
    return 0 if latest is None else latest + 1


# The feeds that fill each kept table; documents have metadata only.
TABLE_FEEDS = {table: [feed] for feed, (table, _) in ing.FEED_TABLES.items()} | {
    "transcripts": ing.INTERACTION_FEEDS}


def _columns(table: str) -> list[str]:
    """Columns of a kept table between id and last_modified."""
    if table == "transcripts":
        return ing.TRANSCRIPT_COLUMNS
    return ing.FEED_TABLES[TABLE_FEEDS[table][0]][1]


def current_table(spark: SparkSession, data_dir: str, table: str,
                  store: SnapshotStore) -> DataFrame | None:
    """A kept table as it is now: the store's newest snapshot, or the data
    folder's table if the store has none. Documents start empty."""
    stored = store.read(table)
    if stored is None and table != "documents":
        stored = read_table(spark, data_dir, table)
    return stored


def _cursors(store: SnapshotStore, records: DataFrame, tables: list[str], rebuild: bool) -> DataFrame:
    """The cursor table after a run; a rebuild forgets the old cursors of its feeds."""
    previous, batch = store.read("sync_metadata"), ing.cursors_from_records(records)
    if previous is not None and rebuild:
        names = [ing.cursor_name(feed) for table in tables for feed in TABLE_FEEDS[table]]
        previous = previous.filter(~F.col("object_name").isin(names))
    return ing.advance_cursors(previous, batch)


def merge_pages(spark: SparkSession, data_dir: str, store: SnapshotStore, tables: list[str],
                incremental: bool = False, rebuild: bool = False, model_factory=None) -> None:
    """Merge the landed pages of several tables' feeds into new snapshots of
    them. The tables, the rejected pages, the cursors and the landing
    watermark are committed together, so readers see all of a run or nothing.

    With ``incremental`` and a store that has run before, only pages landed
    after that run's newest landed_at are read. With ``rebuild`` the tables
    are made from the landed records alone: nothing stored before is kept.
    """
    feeds = [feed for table in tables for feed in TABLE_FEEDS[table]]
    pages = _after_watermark(store, Tables(spark, data_dir).change_pages.filter(
        F.col("feed").isin(feeds)), incremental)
    # Pages are parsed once and kept (memory, spilling to disk) while all
    # tables are written from the parse.
    parsed = parsed_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    records, written = records_from_parsed(parsed), []

    def write(name: str, df: DataFrame) -> None:
        version = _next_version(store, name)
        store.write(name, df, version=version, commit=False, read_back=False)
        written.append((name, version))

    write("rejects", rejects_from_parsed(parsed))
    for table in tables:
        stored = None if rebuild else current_table(spark, data_dir, table, store)
        write(table, ing.sync_transcripts_records(stored, records, model_factory) if table == "transcripts"
              else ing.sync_feed_records(stored, records, TABLE_FEEDS[table][0]))
    write("sync_metadata", _cursors(store, records, tables, rebuild))
    written.append(_write_watermark(store, pages))
    parsed.unpersist()
    store.commit(written)


def sync_feed_job(spark: SparkSession, data_dir: str, feed: str,
                  store: SnapshotStore | None = None, incremental: bool = False) -> DataFrame:
    """Merge one feed into its stored table and return the new table.

    Since the merge does not depend on arrival order, an ``incremental`` run
    (see :func:`merge_pages`) gives what a full re-run gives as long as pages
    land with increasing landed_at.
    """
    store = _store(spark, f"sync-{feed}", store)
    table, columns = ing.FEED_TABLES[feed]
    merge_pages(spark, data_dir, store, [table], incremental)
    return ing.public(store.read(table), columns)


def sync_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync_feed_job(spark, data_dir, "Account")


def sync_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync_feed_job(spark, data_dir, "Contact")


def sync_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync_feed_job(spark, data_dir, "Opportunity")


def sync_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync_feed_job(spark, data_dir, "Order")


def sync_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync_feed_job(spark, data_dir, "OrderItem")


def sync_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync_feed_job(spark, data_dir, "Case")


def sync_b2b_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync_feed_job(spark, data_dir, "Account_B2B")


def sync_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document metadata from ContentVersion records (no stored table yet)."""
    return sync_feed_job(spark, data_dir, "ContentVersion")


def sync_transcripts(spark: SparkSession, data_dir: str, model_factory=None,
                     store: SnapshotStore | None = None, incremental: bool = False) -> DataFrame:
    """Merge Task and Event records into transcripts, scoring only rows whose
    winning version is new. ``incremental`` works as in :func:`merge_pages`."""
    store = _store(spark, "sync-transcripts", store)
    merge_pages(spark, data_dir, store, ["transcripts"], incremental, model_factory=model_factory)
    return ing.public(store.read("transcripts"), ing.TRANSCRIPT_COLUMNS)


def sync_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-water mark per feed, written as the cursor table."""
    store = _store(spark, "sync-cursors", None)
    pages = Tables(spark, data_dir).change_pages
    return store.write("sync_metadata", ing.sync_cursors(pages))


def load_raw_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON per record id, written partitioned by object_name."""
    store = _store(spark, "raw-objects", None)
    pages = Tables(spark, data_dir).change_pages.filter(F.col("feed").isin(ing.CRM_FEEDS))
    parsed = parsed_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    store.write("rejects", rejects_from_parsed(parsed), commit=False, read_back=False)
    raw = ing.merge_raw(None, records_from_parsed(parsed)).select(
        "id", "object_name", "data", "last_modified")
    store.write("salesforce_objects", raw, partition_by=["object_name"], commit=False,
                read_back=False)
    parsed.unpersist()
    store.commit([("rejects", 0), ("salesforce_objects", 0)])
    return store.read("salesforce_objects").select("id", "object_name", "data", "last_modified")


def read_change_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened records; rejected pages are written with their reason."""
    store = _store(spark, "read-pages", None)
    pages = Tables(spark, data_dir).change_pages
    store.write("rejects", rejected_pages(pages), read_back=False)
    return ing.read_change_pages(pages)


def scan_changes(spark: SparkSession, data_dir: str, feed: str = "Contact",
                 since: dt.datetime | None = None) -> DataFrame:
    return ing.scan_changes(Tables(spark, data_dir).change_pages, feed, since)


def parse_source_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.parse_source_timestamps(Tables(spark, data_dir).change_pages)


def all_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.all_interactions(Tables(spark, data_dir).change_pages)


def full_refresh(spark: SparkSession, data_dir: str, feed: str,
                 store: SnapshotStore | None = None) -> DataFrame:
    """Replace one feed's table in the store by one rebuilt from its landed
    records alone and reset the feed's cursor to the newest rebuilt
    last_modified; other tables and cursors are kept."""
    store = _store(spark, f"refresh-{feed}", store)
    table, columns = ing.FEED_TABLES[feed]
    merge_pages(spark, data_dir, store, [table], rebuild=True)
    return ing.public(store.read(table), columns)


def rebuild_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the order table from the landed Order records alone and reset
    the Order cursor to the newest rebuilt last_modified."""
    return full_refresh(spark, data_dir, "Order")


# Columns that tell nothing about a change: the whole source record, and a label that a model gives.
UNCOMPARED = {"raw", "sentiment"}


def table_changes(name: str, before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """One row on how a table differs from an earlier version of itself:
    table_name, rows_before, rows_after, and how many ids were removed, added
    or changed in any of ``columns``."""
    row = lambda df, side: df.select("id", F.struct(F.lit(1), *columns).alias(side))
    both = row(before, "old").join(row(after, "new"), "id", "full")
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(
        F.lit(name).alias("table_name"), F.count_if(old).alias("rows_before"), F.count_if(new).alias("rows_after"),
        F.count_if(~new).alias("removed"), F.count_if(~old).alias("added"),
        F.count_if(old & new & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"))


def rebuild_kept_tables(spark: SparkSession, data_dir: str, store: SnapshotStore | None = None,
                        model_factory=None) -> DataFrame:
    """Replace all eight kept tables by ones rebuilt from the landed records
    and report per table what changed.

    All tables and their feeds' cursors change in one commit. Use it when
    stored rows can't be trusted any more: rows that were never landed go, a
    table without landed records ends up empty. The report is kept in the
    store as ``rebuild_report``.
    """
    store = _store(spark, "rebuild-tables", store)
    before = {table: current_table(spark, data_dir, table, store) for table in KEYED_TABLES}
    merge_pages(spark, data_dir, store, KEYED_TABLES, rebuild=True, model_factory=model_factory)
    compared = {table: [c for c in [*_columns(table), "last_modified"] if c not in UNCOMPARED] for table in KEYED_TABLES}
    reports = [table_changes(table, before[table], store.read(table), compared[table]) for table in KEYED_TABLES]
    return store.write("rebuild_report", reduce(DataFrame.unionByName, reports),
                       version=_next_version(store, "rebuild_report"))


def sample_load_b2b(spark: SparkSession, data_dir: str, limit: int = 100,
                    full_refresh: bool = False) -> DataFrame:
    """Trial-load the ``limit`` business accounts with the smallest ids into
    the stored table; the Account_B2B cursor is neither read nor moved."""
    if full_refresh and limit is not None:
        raise ValueError("a trial load with a limit cannot also be a full refresh")
    store = _store(spark, "sample-load-b2b", None)
    tables = Tables(spark, data_dir)
    _, columns = ing.FEED_TABLES["Account_B2B"]
    candidates = ing.sync_feed(None, tables.change_pages, "Account_B2B")
    chosen = candidates.orderBy("id").limit(limit)
    merged = store.write("b2b_accounts", ing.merge_newest(tables.b2b_accounts, chosen, columns))
    return ing.public(merged, columns)


def evolve_b2b_schema(spark: SparkSession, data_dir: str,
                      new_columns: list[str] | None = None) -> DataFrame:
    """Rewrite b2b_accounts with each listed column that is missing added as
    an all-NULL string; running it again changes nothing."""
    store = _store(spark, "evolve-b2b", None)
    widened = add_missing_columns(Tables(spark, data_dir).b2b_accounts, new_columns or ["rating"])
    return store.write("b2b_accounts", widened)

