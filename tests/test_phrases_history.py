"""Field history against a replay of all versions, phrases against DuckDB, and
name mentions against a search of every text for every name."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from keelson.operators import history, phrases
from keelson.plans import documents, interactions
from keelson.sources.tables import Tables
from tests.conftest import assert_same_rows, duck_for, duck_rows, rows_of


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_changes_of_a_record(spark):
    rows = [("a", "x", None, 3, 0), ("a", "y", None, 4, 1), ("a", "y", None, 4, 1), ("a", None, "z", 5, 2),
            ("a", "first", None, None, 3), ("b", "only", None, 1, 0)]
    versions = spark.createDataFrame(rows, "id string, p string, q string, day int, pos int").selectExpr(
        "id", "p", "q", "timestamp_seconds(day * 86400) AS last_modified", "1 AS _src", "CAST(NULL AS timestamp) AS _landed",
        "1L AS _page", "pos AS _pos")
    got = {(r["id"], r["column_name"], r["change_no"]): (r["old_value"], r["new_value"], r["changed_at"].day)
           for r in history.record_changes(versions, ["p", "q"]).collect()}
    assert got == {("a", "p", 1): ("first", "x", 4), ("a", "p", 2): ("x", "y", 5), ("a", "p", 3): ("y", None, 6),
                   ("a", "q", 1): (None, "z", 6)}


def test_complaint_phrases(spark, data_dir):
    got = rows_of(interactions.complaint_phrases(spark, data_dir))
    assert got
    assert_same_rows(got, duck_rows(duck_for(data_dir), phrases.COMPLAINT_PHRASES_SQL))


def words_of(text):
    """Words by Unicode category, without regular expressions for them."""
    kept = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text or "")
    runs = [re.sub(r"^\W+", "", "".join(w)) if unicodedata.category(w[0])[0] == "M" else w for w in kept.split()]
    return [w.lower() for w in runs if w]


def test_contact_mentions(spark, data_dir):
    t = Tables(spark, data_dir)
    names = defaultdict(list)
    for r in t.contact.collect():
        first, last = words_of(r["first_name"]), words_of(r["last_name"])
        if first and last:
            names[tuple(first + last)].append(r["id"])
    texts = [("transcripts", r["id"], x) for r in t.transcripts.collect() for x in (r["subject"], r["description"])]
    texts += [("chat_questions", str(r["query_id"]), r["text"]) for r in t.chat_questions.collect()]
    texts += [("doc_blobs", r["path"], r["text"]) for r in documents.extract_text(spark, data_dir).collect()]
    expected = Counter()
    for source, key, text in texts:
        words = words_of(text)
        for n in {len(name) for name in names}:
            for i in range(len(words) - n + 1):
                expected.update((source, key, c) for c in names.get(tuple(words[i:i + n]), ()))
    got = {(r["source"], r["source_id"], r["contact_id"]): r["mentions"]
           for r in interactions.contact_mentions(spark, data_dir).collect()}
    assert got == dict(expected) and got


def test_names_in_made_up_texts(spark):
    contacts = spark.createDataFrame([("1", "Ana María", "López"), ("2", "ANA", "maría lópez"), ("3", " ", "Solo"),
                                      ("4", None, "López"), ("5", "Bo", "Bo")], "id string, first_name string, last_name string")
    texts = spark.createDataFrame([("t", "ana-maría\nLÓPEZ, Ana María", "López"), ("u", "Bo bo BO", None), ("v", None, "")],
                                  "source_id string, a string, b string")
    got = rows_of(phrases.contact_mentions(contacts, {"notes": texts}))
    assert sorted(got) == [("notes", "t", "1", 1), ("notes", "t", "2", 1), ("notes", "u", "5", 2)]
    assert phrases.contact_mentions(contacts.limit(0), {"notes": texts}).count() == 0
