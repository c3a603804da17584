"""Ingest jobs against a plain-Python reading of the change pages: JSON
parsed with the standard library, versions compared one by one."""

import datetime as dt
import json
import re

import pytest

from keelson.operators import ingest as ing
from keelson.plans import sync as jobs
from tests.conftest import normalize

STRICT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.000\+0000$")
LENIENT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$")


def strict(text):
    if not isinstance(text, str) or not STRICT.match(text):
        return None
    return dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")


def lenient(text):
    if not isinstance(text, str) or not LENIENT.match(text):
        return None
    parsed = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f%z")
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


def as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return json.dumps(value)


def pages_of(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/change_pages.parquet").collect()
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: (r.landed_at, r.page_id)):
        if r.page_id in seen:
            continue
        seen.add(r.page_id)
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("records"), list):
            continue
        out.append((r, body["records"]))
    return out


def records_of(spark, data_dir, feeds):
    out = []
    for page, recs in pages_of(spark, data_dir):
        if page.feed not in feeds:
            continue
        for pos, rec in enumerate(recs):
            rid = rec.get("Id") if isinstance(rec, dict) else None
            if isinstance(rid, str) and rid:
                out.append((page, pos, rec))
    return out


def newest(versions):
    """versions: list of (last_modified, arrival, row); newest wins."""
    def key(v):
        lm, arrival, _ = v
        return (lm is not None, lm or dt.datetime.min, arrival)
    return max(versions, key=key)[2]


def brute_sync(spark, data_dir, feed, stored_rows):
    table, columns = ing.FEED_TABLES[feed]
    fields = ing.FEED_FIELDS[feed]
    versions = {}
    for r in stored_rows:
        versions.setdefault(r["id"], []).append(
            (r["last_modified"], (0, dt.datetime.min, -1, -1), r))
    for page, pos, rec in records_of(spark, data_dir, [feed]):
        if feed == "Account_B2B" and (rec.get("RecordType") or {}).get("DeveloperName") != "Business_Account":
            continue
        row = {"id": rec["Id"]}
        for c in columns:
            if c in fields:
                value = rec
                for part in fields[c].split("."):
                    value = value.get(part) if isinstance(value, dict) else None
                row[c] = as_text(value)
            elif c == "wc_order_id_c":
                a = as_text(rec.get("WC_Order_ID__c"))
                row[c] = a if a not in (None, "") else as_text(rec.get("WC_Order_ID_c"))
            elif c == "raw":
                row[c] = rec
            elif c == "created_date":
                row[c] = strict(rec.get("CreatedDate"))
            elif c == "s3_path":
                ext = as_text(rec.get("FileExtension"))
                row[c] = f"docs/{rec['Id']}" + (f".{ext}" if ext else "")
        row["last_modified"] = strict(rec.get("LastModifiedDate"))
        versions.setdefault(rec["Id"], []).append(
            (row["last_modified"], (1, page.landed_at, page.page_id, pos), row))
    return {k: newest(v) for k, v in versions.items()}, columns


def compare(actual_df, expected, columns):
    actual = {r["id"]: r.asDict() for r in actual_df.collect()}
    assert set(actual) == set(expected)
    for key, exp in expected.items():
        got = actual[key]
        for c in columns + ["last_modified"]:
            e, a = exp.get(c), got.get(c)
            if c in ("raw", "data") and a is not None:
                a, e = json.loads(a), (e if not isinstance(e, str) else json.loads(e))
            assert normalize(a) == normalize(e), (key, c, a, e)


FEED_JOBS = [("Account", "sync_accounts"), ("Contact", "sync_contacts"),
             ("Opportunity", "sync_opportunities"), ("Order", "sync_orders"),
             ("OrderItem", "sync_order_items"), ("Case", "sync_cases"),
             ("Account_B2B", "sync_b2b_accounts"), ("ContentVersion", "sync_documents")]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("feed,job", FEED_JOBS, ids=[j for _, j in FEED_JOBS])
def test_sync_feed_matches_brute_force(spark, request, folder, feed, job):
    data_dir = request.getfixturevalue(folder)
    table, _ = ing.FEED_TABLES[feed]
    stored = ([] if table == "documents" else
              [r.asDict() for r in spark.read.parquet(f"{data_dir}/{table}.parquet").collect()])
    expected, columns = brute_sync(spark, data_dir, feed, stored)
    compare(getattr(jobs, job)(spark, data_dir), expected, columns)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_listings_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pages = pages_of(spark, data_dir)
    flat = {(p.page_id, pos): rec for p, recs in pages for pos, rec in enumerate(recs)}
    got = {(r.page_id, r.position): r for r in jobs.read_change_pages(spark, data_dir).collect()}
    assert set(got) == set(flat)
    for k, rec in flat.items():
        assert json.loads(got[k].record) == rec
        rid = rec.get("Id") if isinstance(rec, dict) else None
        assert got[k].record_id == (rid if isinstance(rid, str) and rid else None)
    stamps = {(r.page_id, r.position): r for r in jobs.parse_source_timestamps(spark, data_dir).collect()}
    counted = {(p.page_id, pos): rec for p, pos, rec in records_of(spark, data_dir, {p.feed for p, _ in pages})}
    assert set(stamps) == set(counted)
    for k, rec in counted.items():
        raw = rec.get("LastModifiedDate")
        assert stamps[k].raw == raw
        assert stamps[k].strict == strict(raw) and stamps[k].lenient == lenient(raw)
    contacts = {(p.page_id, pos) for p, pos, _ in records_of(spark, data_dir, ["Contact"])}
    assert {(r.page_id, r.position) for r in jobs.scan_changes(spark, data_dir).collect()} == contacts


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_cursors_and_raw_objects(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {}
    for p, pos, rec in records_of(spark, data_dir, ing.CRM_FEEDS + ing.INTERACTION_FEEDS
                                  + ["ContentVersion", "Account_B2B"]):
        if p.feed == "Account_B2B" and (rec.get("RecordType") or {}).get("DeveloperName") != "Business_Account":
            continue
        name = ing.cursor_name(p.feed)
        lm = strict(rec.get("LastModifiedDate"))
        cur = expected.get(name, "absent")
        expected[name] = lm if cur == "absent" else (max(x for x in (cur, lm) if x is not None)
                                                     if (cur or lm) else None)
    got = {r.object_name: r.last_sync_time for r in jobs.sync_cursors(spark, data_dir).collect()}
    assert got == expected
    versions, first = {}, {}
    for p, pos, rec in records_of(spark, data_dir, ing.CRM_FEEDS):
        arrival = (1, p.landed_at, p.page_id, pos)
        lm = strict(rec.get("LastModifiedDate"))
        versions.setdefault(rec["Id"], []).append((lm, arrival, {"data": rec, "last_modified": lm}))
        if rec["Id"] not in first or arrival < first[rec["Id"]][0]:
            first[rec["Id"]] = (arrival, p.feed)
    raw = {r.id: r for r in jobs.load_raw_objects(spark, data_dir).collect()}
    assert set(raw) == set(versions)
    for k, v in versions.items():
        win = newest(v)
        assert json.loads(raw[k].data) == win["data"]
        assert raw[k].last_modified == win["last_modified"]
        assert raw[k].object_name == first[k][1]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_transcripts_freeze_first_arrival(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stored = {r.id: r.asDict() for r in spark.read.parquet(f"{data_dir}/transcripts.parquet").collect()}
    merged = {r.id: r for r in jobs.sync_transcripts(spark, data_dir).collect()}
    recs = records_of(spark, data_dir, ["Task", "Event"])
    ids = set(stored) | {rec["Id"] for _, _, rec in recs}
    assert set(merged) == ids
    firsts = {}
    for p, pos, rec in recs:
        if rec["Id"] not in stored:
            arrival = (p.landed_at, p.page_id, pos)
            if rec["Id"] not in firsts or arrival < firsts[rec["Id"]][0]:
                firsts[rec["Id"]] = (arrival, p.feed)
    for k, row in merged.items():
        assert row.sentiment in ("POSITIVE", "NEGATIVE", "NEUTRAL") or (
            k in stored and row.sentiment == stored[k]["sentiment"])
        if k in stored:
            assert row.object_type == stored[k]["object_type"]
            assert row.customer_id == stored[k]["customer_id"]
        else:
            assert row.object_type == firsts[k][1]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_rebuild_orders_uses_pages_only(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected, columns = brute_sync(spark, data_dir, "Order", [])
    compare(jobs.rebuild_orders(spark, data_dir), expected, columns)


def test_sample_load_takes_smallest_ids(spark, sf01):
    stored = [r.asDict() for r in spark.read.parquet(f"{sf01}/b2b_accounts.parquet").collect()]
    candidates, _ = brute_sync(spark, sf01, "Account_B2B", [])
    chosen = sorted(candidates)[:100]
    versions = {r["id"]: r for r in stored}
    loaded = {r.id: r for r in jobs.sample_load_b2b(spark, sf01).collect()}
    assert set(loaded) == set(versions) | set(chosen)
    with pytest.raises(ValueError):
        jobs.sample_load_b2b(spark, sf01, limit=5, full_refresh=True)


def test_only_new_winners_are_scored(spark, sf01):
    calls = spark.sparkContext.accumulator(0)

    class CountingModel:
        """Made-up classifier for the test that counts the rows it scores."""

        def predict(self, texts):
            calls.add(len(texts))
            return ["POSITIVE"] * len(texts)

    merged = ing.sync_transcripts(spark.read.parquet(f"{sf01}/transcripts.parquet"),
                                  spark.read.parquet(f"{sf01}/change_pages.parquet"),
                                  CountingModel)
    rows = merged.collect()
    changed = [r for r in rows if r["_src"] == 1]
    assert calls.value <= len(changed) < len(rows)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_scan_changes_after_cursor(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    since = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    pages = spark.read.parquet(f"{data_dir}/change_pages.parquet")
    got = {(r.page_id, r.position) for r in ing.scan_changes(pages, "Contact", since).collect()}
    naive = since.replace(tzinfo=None)
    expected = {(p.page_id, pos) for p, pos, rec in records_of(spark, data_dir, ["Contact"])
                if strict(rec.get("LastModifiedDate")) is not None
                and strict(rec.get("LastModifiedDate")) > naive}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_sync_writes_rejects_and_cursor(spark, request, folder, tmp_path):
    from keelson.sources.snapshots import SnapshotStore
    data_dir = request.getfixturevalue(folder)
    store = SnapshotStore(spark, str(tmp_path / "state"))
    jobs.sync_feed_job(spark, data_dir, "Contact", store)
    rows = spark.read.parquet(f"{data_dir}/change_pages.parquet").collect()
    bad = set()
    for r in rows:
        if r.feed != "Contact":
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            bad.add(r.page_id)
            continue
        if not isinstance(body, dict) or not isinstance(body.get("records"), list):
            bad.add(r.page_id)
    assert {r.page_id for r in store.read("rejects").collect()} == bad
    cursor = {r.object_name: r.last_sync_time for r in store.read("sync_metadata").collect()}
    times = [strict(rec.get("LastModifiedDate")) for _, _, rec in
             records_of(spark, data_dir, ["Contact"])]
    known = [t for t in times if t is not None]
    assert cursor == {"Contact": max(known) if known else None}
    # A second run on the same store merges into the first run's snapshot, gives the
    # same table (replayed pages change nothing) and keeps one cursor row per feed.
    first = {tuple(r) for r in ing.public(store.read("contact"), ing.FEED_TABLES["Contact"][1])
             .collect()}
    again = {tuple(r) for r in jobs.sync_feed_job(spark, data_dir, "Contact", store).collect()}
    assert again == first
    assert store.latest_version("contact") == 1
    assert store.read("sync_metadata").count() == 1


SQL_JOBS = [("sync_accounts", ing.SYNC_ACCOUNTS_SQL), ("sync_contacts", ing.SYNC_CONTACTS_SQL),
            ("sync_opportunities", ing.SYNC_OPPORTUNITIES_SQL), ("sync_orders", ing.SYNC_ORDERS_SQL),
            ("sync_order_items", ing.SYNC_ORDER_ITEMS_SQL), ("sync_cases", ing.SYNC_CASES_SQL),
            ("sync_documents", ing.SYNC_DOCUMENTS_SQL), ("rebuild_orders", ing.REBUILT_ORDERS_SQL),
            ("all_interactions", ing.ALL_INTERACTIONS_SQL), ("sync_cursors", ing.SYNC_CURSORS_SQL),
            ("parse_source_timestamps", ing.PARSED_SOURCE_TIMESTAMPS_SQL)]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j for j, _ in SQL_JOBS])
def test_sync_against_duckdb(spark, request, folder, job, sql):
    from tests.conftest import assert_same_rows, duck_for, duck_rows, rows_of
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(rows_of(getattr(jobs, job)(spark, data_dir)),
                     duck_rows(duck_for(data_dir), sql))


def test_incremental_sync_equals_full_sync(spark, sf01, tmp_path):
    from pyspark.sql import functions as F

    from keelson.sources.snapshots import SnapshotStore
    pages = spark.read.parquet(f"{sf01}/change_pages.parquet")
    cut = pages.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    first_dir, second_dir = tmp_path / "first", tmp_path / "second"
    # Land the older half first, then everything, as two data folders sharing the
    # stored tables.
    for folder in (first_dir, second_dir):
        folder.mkdir()
        for name in ["contact"]:
            spark.read.parquet(f"{sf01}/{name}.parquet").write.parquet(str(folder / f"{name}.parquet"))
    pages.filter(F.col("landed_at") <= F.lit(cut)).write.parquet(str(first_dir / "change_pages.parquet"))
    pages.write.parquet(str(second_dir / "change_pages.parquet"))
    store = SnapshotStore(spark, str(tmp_path / "state"))
    jobs.sync_feed_job(spark, str(first_dir), "Contact", store, incremental=True)
    stepwise = {tuple(r) for r in jobs.sync_feed_job(spark, str(second_dir), "Contact", store,
                                                       incremental=True).collect()}
    full = {tuple(r) for r in jobs.sync_contacts(spark, sf01).collect()}
    assert stepwise == full
    for folder in (first_dir, second_dir):
        spark.read.parquet(f"{sf01}/transcripts.parquet").write.parquet(
            str(folder / "transcripts.parquet"))
    tstore = SnapshotStore(spark, str(tmp_path / "tstate"))
    jobs.sync_transcripts(spark, str(first_dir), store=tstore, incremental=True)
    stepwise = {tuple(r) for r in jobs.sync_transcripts(spark, str(second_dir), store=tstore,
                                                          incremental=True).collect()}
    assert stepwise == {tuple(r) for r in jobs.sync_transcripts(spark, sf01).collect()}
