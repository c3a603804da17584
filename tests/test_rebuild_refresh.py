"""Rebuilt tables, the incrementally refreshed customer view, and references
that lead nowhere."""

import pytest
from keelson.plans import sync
from keelson.sources.snapshots import SnapshotStore
from keelson.sources.tables import KEYED_TABLES, read_table


def contents(store, table):
    return {r["id"]: tuple(r) for r in store.read(table).collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rebuild_of_all_tables(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    store = SnapshotStore(spark, str(tmp_path / "store"))
    report = {r["table_name"]: r for r in sync.rebuild_kept_tables(spark, data_dir, store).collect()}
    assert sorted(report) == sorted(KEYED_TABLES)
    for table, r in report.items():
        stored = {x["id"]: x.asDict() for x in read_table(spark, data_dir, table).collect()}
        rebuilt = {x["id"]: x.asDict() for x in store.read(table).collect()}
        compared = [c for c in next(iter(stored.values())) if c not in ("raw", "sentiment")]
        assert (r["rows_before"], r["rows_after"]) == (len(stored), len(rebuilt))
        assert (r["removed"], r["added"]) == (len({*stored} - {*rebuilt}), len({*rebuilt} - {*stored}))
        assert r["changed"] == sum(any(stored[i][c] != rebuilt[i][c] for c in compared) for i in {*stored} & {*rebuilt})
    first = {table: contents(store, table) for table in KEYED_TABLES}
    again = sync.rebuild_kept_tables(spark, data_dir, store).collect()
    assert all((r["removed"], r["added"], r["changed"]) == (0, 0, 0) for r in again)
    sync.merge_pages(spark, data_dir, store, KEYED_TABLES, incremental=True)
    sync.merge_pages(spark, data_dir, store, KEYED_TABLES)
    assert {table: contents(store, table) for table in KEYED_TABLES} == first


def test_full_refresh_replaces_a_kept_table(spark, sf01, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    sync.sync_feed_job(spark, sf01, "Order", store)
    sync.sync_feed_job(spark, sf01, "Case", store)
    merged, cursors = store.read("crm_order").count(), store.read("sync_metadata").count()
    rebuilt = sync.full_refresh(spark, sf01, "Order", store).count()
    assert rebuilt == store.read("crm_order").count() < merged
    assert store.read("sync_metadata").count() == cursors == 2
