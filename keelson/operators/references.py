"""References between the kept tables that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (table, column, tables that may hold the row it names).
REFERENCES = [
    ("contact", "account_id", ["account", "b2b_accounts"]),
    ("opportunity", "account_id", ["account", "b2b_accounts"]),
    ("crm_order", "account_id", ["account", "b2b_accounts"]),
    ("case_table", "account_id", ["account", "b2b_accounts"]),
    ("order_item", "order_id", ["crm_order"]),
    ("b2b_accounts", "parent_id", ["b2b_accounts"]),
    ("transcripts", "customer_id", ["account", "b2b_accounts", "case_table", "contact", "crm_order", "opportunity",
                                    "order_item", "transcripts"]),
]


def missing_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids that rows refer to but no table holds, to be fetched from the source.

    References are counted per id first, so a hot id is one row in the join.
    All references and all ids then meet in one join: each id carries the
    tables that hold it, each reference those that may. NULL and the empty
    string refer to nothing.
    """
    wanted = reduce(DataFrame.union, [
        tables[table].filter(F.col(column) != "").groupBy(F.col(column).alias("missing_id")).agg(
            F.count("*").alias("reference_count")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "missing_id", "reference_count",
                F.array(*map(F.lit, targets)).alias("targets"))
        for table, column, targets in REFERENCES])
    held = reduce(DataFrame.union, [df.select(F.col("id").alias("missing_id"), F.lit(name).alias("holder"))
                                    for name, df in tables.items()])
    held = held.groupBy("missing_id").agg(F.collect_set("holder").alias("holders"))
    return wanted.join(held, "missing_id", "left").filter(
        ~F.coalesce(F.arrays_overlap("targets", "holders"), F.lit(False))).select(
            "table_name", "column_name", "missing_id", "reference_count")


def _missing_sql(table: str, column: str, targets: list[str]) -> str:
    held = " UNION ALL ".join(f"SELECT id FROM {target}" for target in targets)
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, "
            f"count(*) AS reference_count FROM {table} WHERE {column} <> '' AND {column} NOT IN ({held}) GROUP BY {column}")


MISSING_REFERENCES_SQL = "\nUNION ALL\n".join(_missing_sql(*reference) for reference in REFERENCES)
