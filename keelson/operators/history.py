"""What changed in CRM records over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.ingest import FEED_TABLES, feed_records, normalize, version_key, with_arrival

# Tables without a history of their own: documents are kept as files.
HISTORY_FEEDS = {table: feed for feed, (table, _) in FEED_TABLES.items() if table != "documents"}


def record_changes(versions: DataFrame, columns: list[str]) -> DataFrame:
    """One row per change of one of ``columns`` between successive versions of
    an id: id, column_name, change_no, old_value, new_value and changed_at.

    ``versions`` has id, the columns (strings), last_modified and the arrival
    columns. They are ordered as a merge ranks them, so the last new value is
    the merged one. Equal versions in a row, such as those of a page that landed
    twice, are no change. All changes of an id take one shuffle and one sort.
    """
    order = Window.partitionBy("id").orderBy("version")
    before = versions.select("id", "last_modified", version_key().alias("version"), F.struct(*columns).alias("now")).withColumn(
        "old", F.lag("now").over(order))
    changed = F.array(*[F.col("old").isNotNull() & ~F.col("old")[c].eqNullSafe(F.col("now")[c]) for c in columns])
    flagged = before.withColumn("changed", changed).filter(F.exists("changed", lambda x: x))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = flagged.withColumn("change_no", F.array(*[
        F.count_if(F.col("changed")[i]).over(so_far).cast("int") for i in range(len(columns))]))
    changes = F.array(*[F.when(F.col("changed")[i], F.struct(
        F.lit(c).alias("column_name"), F.col("change_no")[i].alias("change_no"), F.col("old")[c].alias("old_value"),
        F.col("now")[c].alias("new_value"))) for i, c in enumerate(columns)])
    return counted.select("id", F.explode(F.array_compact(changes)).alias("change"), "last_modified").select(
        "id", "change.*", F.col("last_modified").alias("changed_at"))


def record_versions(stored: DataFrame, pages: DataFrame, feed: str) -> DataFrame:
    """Every version of a feed's records: the stored rows and all landed ones."""
    landed = normalize(feed_records(pages, [feed]), feed)
    return with_arrival(stored).select(*landed.columns).unionByName(landed)


def field_history(tables: dict[str, DataFrame], pages: DataFrame) -> DataFrame:
    """Every change to a text field of the stored CRM tables, with the old and
    the new value and the time of the later version. The raw record is left out."""
    def history(table: str, feed: str) -> DataFrame:
        versions = record_versions(tables[table], pages, feed)
        columns = [c for c, kind in versions.dtypes if kind == "string" and c not in ("id", "raw")]
        return record_changes(versions, columns).select(F.lit(table).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, [history(*item) for item in HISTORY_FEEDS.items()])
