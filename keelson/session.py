"""Session helpers: a configured local session for tools and tests, and the
shared folder that jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC times, adaptive execution with skew-join
# splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "keelson", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write tables and checkpoints under.

    It is the cluster's ``spark.checkpoint.dir``. Only when the session names
    none, and only on a local master, does this fall back to a folder under
    the SQL warehouse directory,
    registered with ``SparkContext.setCheckpointDir`` so that
    ``DataFrame.checkpoint`` works (the config itself cannot change at run
    time).
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        if not sc_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    if sc_dir:
        # SparkContext appends a random sub-folder to the directory it was given.
        return sc_dir.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    fallback = warehouse.rstrip("/") + "/keelson-shared"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/runs/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back, so
    that later steps neither repeat its work nor depend on one executor."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
