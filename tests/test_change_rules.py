"""Rules of landed pages, replays, failed feeds, search texts and ad-hoc
statements, on pages made up for the tests."""

import datetime as dt
import json

import pytest

from keelson.functions.columns import contains_pattern
from keelson.operators import ingest

SCHEMA = "page_id long, feed string, landed_at timestamp, body string"


def page(i, feed, records):
    body = records if isinstance(records, str) else json.dumps({"records": records})
    return i, feed, dt.datetime(2024, 1, i), body


def test_pages_are_judged_by_their_parsed_value(spark):
    pages = spark.createDataFrame([
        page(1, "Contact", '\n {"records": [{"Id": "A"}, {"Id": 123}, {"Id": ""}]}'),
        page(2, "Contact", '\n[{"errorCode": "X"}]')], SCHEMA)
    assert [(r["page_id"], r["record_id"]) for r in ingest.read_change_pages(pages).orderBy("position").collect()] == [
        (1, "A"), (1, None), (1, None)]


def test_numbers_keep_their_text(spark):
    amounts = ["17.50", "1250.00", "1e6", "17", "-0.10"]
    records = ", ".join(f'{{"Id": "{i}", "Amount": {a}}}' for i, a in enumerate(amounts))
    pages = spark.createDataFrame([page(1, "Opportunity", f'{{"records": [{records}]}}')], SCHEMA)
    got = ingest.sync_feed(None, pages, "Opportunity").orderBy("id").collect()
    assert [r["amount"] for r in got] == amounts


def test_replayed_page_keeps_the_first_arrival(spark):
    pages = [page(i, "Task", [{"Id": "T", "WhoId": who, "Subject": who,
                               "LastModifiedDate": f"2024-01-0{i}T00:00:00.000+0000"}]) for i, who in enumerate("ABC", 1)]
    merged = None
    for step in (pages, [pages[1]], [pages[2]]):
        merged = ingest.sync_transcripts(merged, spark.createDataFrame(step, SCHEMA))
        assert [(r["who_id"], r["subject"]) for r in merged.collect()] == [("A", "C")]


def test_backslash_in_search_text(spark):
    names = spark.createDataFrame([("a\\b",), ("ab",)], "name string")
    assert [r["name"] for r in names.filter(contains_pattern("name", "A\\b")).collect()] == ["a\\b"]


def test_repeated_keys_and_trailing_text(spark):
    from keelson.sources.change_pages import page_records, rejected_pages
    record = '{"Id": "a", "Name": "old", "Name": "new", "Amount": 1.50}'
    bodies = ['{"records": [%s]}' % record, ' {"done": true, "done": false, "records": [%s]}\n' % record,
              '{"records": [%s]} trailing' % record, '{"records": [%s]}, {"records": []}' % record, "", "[]"]
    pages = spark.createDataFrame([(i, "Account", None, b) for i, b in enumerate(bodies)],
                                  "page_id long, feed string, landed_at timestamp, body string")
    names = page_records(pages).selectExpr("page_id", "record_id", "try_variant_get(rec, '$.Name', 'string')").collect()
    assert sorted(map(tuple, names)) == [(0, "a", "new"), (1, "a", "new")]
    assert {r["page_id"] for r in rejected_pages(pages).collect()} == {2, 3, 4, 5}
