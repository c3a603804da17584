"""Keep a saved customer 360 view current at the cost of what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators.affected import affected_contacts, only_for
from keelson.operators.customers import customer_360
from keelson.plans.sync import current_table, merge_pages
from keelson.session import new_run_dir
from keelson.sources.snapshots import SnapshotStore, part_of
from keelson.sources.tables import KEYED_TABLES

def _write_view(store: SnapshotStore, rows: DataFrame) -> None:
    latest = store.latest_version("customer_view")
    store.write_parts("customer_view", rows, "id", 0 if latest is None else latest + 1)


def refresh_customer_360(spark: SparkSession, data_dir: str, store: SnapshotStore | None = None,
                         incremental: bool = False, model_factory=None) -> DataFrame:
    """Merge all landed changes into the kept tables, then rebuild the views of
    exactly the contacts those changes touch; returns these views.

    The views replace the old ones in the store's ``customer_view``, of which only
    the parts with affected contacts are rewritten. A store without a saved
    view gets one of the tables as they were before.
    """
    store = store or SnapshotStore(spark, new_run_dir(spark, "refresh-360"))
    before = {table: current_table(spark, data_dir, table, store) for table in KEYED_TABLES}
    if store.read("customer_view") is None:
        _write_view(store, customer_360(**before))
    merge_pages(spark, data_dir, store, KEYED_TABLES, incremental, model_factory=model_factory)
    after = {table: store.read(table) for table in KEYED_TABLES}
    runs = store.latest_version("affected_contacts")
    contacts = store.write("affected_contacts", affected_contacts(before, after), version=0 if runs is None else runs + 1)
    parts = [r[0] for r in contacts.select(part_of("id")).distinct().collect()]
    if parts:
        kept = store.read("customer_view", parts=parts).join(contacts, "id", "left_anti")
        _write_view(store, kept.unionByName(customer_360(**only_for(after, contacts))))
    return store.read("customer_view").join(contacts, "id", "left_semi")
