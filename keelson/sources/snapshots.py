"""Versioned table snapshots under one folder, for jobs that rewrite a table.

Plain Parquet cannot be overwritten while it is being read, so every merge
writes a new snapshot directory ``<root>/<table>/v=<version>`` and then
records it in a small commit log (``<root>/_commits``). Readers take the
newest committed version. Writing a version that is already committed does
nothing, which makes a replayed micro-batch harmless. One writer per folder
is assumed; with a table format such as Delta, ``MERGE INTO`` replaces this.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables that change little by little are cut into this many parts by a hash of their key.
PARTS, PART = 64, "_part"

COMMIT_SCHEMA = "table string, version long, committed_at timestamp"


def part_of(key: str | Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: set[tuple[str, int]] | None = None

    def _committed(self) -> set[tuple[str, int]]:
        # The log is read once per store; this store's own writes are added
        # as they happen, so later lookups need no Spark job.
        if self._known is None:
            self._known = {(r.table, r.version) for r in self.commits().collect()}
        return self._known

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version:012d}"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def latest_version(self, table: str, before: int | None = None) -> int | None:
        versions = [v for t, v in self._committed()
                    if t == table and (before is None or v < before)]
        return max(versions) if versions else None

    def is_committed(self, table: str, version: int) -> bool:
        return (table, version) in self._committed()

    def write(self, table: str, df: DataFrame, version: int = 0,
              partition_by: list[str] | None = None, commit: bool = True,
              read_back: bool = True) -> DataFrame | None:
        """Write ``df`` as ``version`` of ``table`` unless already committed.
        With ``commit=False`` the snapshot is written but only becomes
        visible through a later :meth:`commit` (so several tables of one
        batch are committed together)."""
        if not self.is_committed(table, version):
            writer = df.write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(self.path(table, version))
            if commit:
                self.commit([(table, version)])
        return self.read(table, version) if read_back else None

    def commit(self, entries: list[tuple[str, int]]) -> None:
        """Record written snapshots in the commit log in one append."""
        todo = [(t, v) for t, v in entries if not self.is_committed(t, v)]
        if not todo:
            return
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(t, v, now) for t, v in todo]
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_commits"))
        self._committed().update(todo)

    def write_parts(self, table: str, rows: DataFrame, key: str, version: int, commit: bool = True) -> None:
        """Write ``rows`` as the new content of the parts of ``table`` that
        their ``key`` falls into. Other parts stay as earlier versions have them."""
        rows = rows.withColumn(PART, part_of(key)).repartition(PART)
        self.write(table, rows, version, partition_by=[PART], commit=commit, read_back=False)

    def read(self, table: str, version: int | None = None, parts: list[int] | None = None) -> DataFrame | None:
        """A version of a table (the newest by default), or None. Of a table
        written in parts, each part's newest content up to that version; with
        ``parts``, only these are read."""
        if version is None:
            version = self.latest_version(table)
            if version is None:
                return None
        df = self.spark.read.parquet(self.path(table, version))
        if PART not in df.columns:
            return df
        written = self.spark.read.parquet(f"{self.root}/{table}").filter(F.col("v").isin(
            [v for t, v in self._committed() | {(table, version)} if t == table and v <= version]))
        # At most PARTS rows; as literals they keep Spark from listing and reading other files.
        newest: dict[int, list[int]] = {}
        for r in written.groupBy(PART).agg(F.max("v").alias("v")).collect():
            if parts is None or r[PART] in parts:
                newest.setdefault(r["v"], []).append(r[PART])
        wanted = F.lit(False)
        for v, numbers in newest.items():
            wanted = wanted | ((F.col("v") == v) & F.col(PART).isin(numbers))
        return written.filter(wanted).drop("v", PART)
