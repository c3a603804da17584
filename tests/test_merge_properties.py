"""Properties of the newest-wins merge, on small generated version sets:
merging is idempotent, independent of how versions are split into batches
and of the order they arrive in; the chunker covers every non-blank
character."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keelson.operators import documents as docs
from keelson.operators import ingest as ing

SCHEMA = ("id string, name string, last_modified timestamp, _src int, _landed timestamp, "
          "_page long, _pos int")
TIMES = [None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)]

versions = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["x", "y", None, ""]),
              st.sampled_from(TIMES), st.integers(0, 3), st.integers(0, 5)),
    min_size=1, max_size=12)


def _frame(spark, rows):
    landed = dt.datetime(2024, 6, 1)
    data = [(i, n, t, 1, landed + dt.timedelta(days=d), p, k)
            for k, (i, n, t, d, p) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def _result(df):
    return sorted(tuple(r) for r in ing.public(df, ["name"]).collect())


SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=versions, cut=st.integers(0, 12), seed=st.integers(0, 1000))
def test_merge_is_batch_and_order_independent(spark, rows, cut, seed):
    changes = _frame(spark, rows)
    once = ing.merge_newest(None, changes, ["name"])
    data = changes.collect()
    random.Random(seed).shuffle(data)
    first, second = data[:cut], data[cut:]
    step = ing.merge_newest(None, spark.createDataFrame(first, SCHEMA), ["name"]) if first else None
    two = ing.merge_newest(step, spark.createDataFrame(second, SCHEMA), ["name"]) if second else step
    assert _result(once) == _result(two)
    again = ing.merge_newest(once, changes, ["name"])
    assert _result(again) == _result(once)


@SETTINGS
@given(text=st.text(alphabet=st.sampled_from(list("ab \xa0\x1c\n")), max_size=60),
       size=st.integers(2, 9), overlap=st.integers(0, 8))
def test_chunks_cover_non_blank_text(spark, text, size, overlap):
    if overlap >= size:
        overlap = size - 1
    df = spark.createDataFrame([("d", text)], "doc_id string, text string")
    chunks = docs.chunk_text(df, size, overlap).collect()
    covered = set()
    for c in chunks:
        assert text[c.start:c.start + size] == c.text
        covered.update(range(c.start, c.start + len(c.text)))
    for i, ch in enumerate(text):
        if not (ch.isspace() or "\x1c" <= ch <= "\x1f"):
            assert i in covered
    assert [c.chunk_no for c in sorted(chunks, key=lambda c: c.start)] == list(range(len(chunks)))
