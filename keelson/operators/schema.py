"""Schema evolution for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_missing_columns(df: DataFrame, names: list[str], type_: str = "string") -> DataFrame:
    """Append each name not already a column (case-insensitively, as Spark
    resolves names) as an all-NULL column; existing columns and values are
    untouched and a repeated call is a no-op."""
    present = {c.lower() for c in df.columns}
    out = df
    for name in names:
        if name.lower() not in present:
            out = out.withColumn(name, F.lit(None).cast(type_))
            present.add(name.lower())
    return out


# DuckDB statement of widening the stored business accounts with ``rating``.
EVOLVED_B2B_ACCOUNTS_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS rating FROM b2b_accounts"
