"""keelson: CRM analytics on Apache Spark.

Turns landed CRM change pages into keyed tables, reports on sales, business
accounts and interaction sentiment, builds a 360-degree customer view, and
extracts, chunks, embeds and searches documents, all as DataFrame, Spark SQL
and Structured Streaming jobs.

Layout:

- ``functions``: column expressions shared by every job (numeric text, labels,
  source timestamps, chat-message rules, JSON sanitising).
- ``sources``: readers for the stored tables, landed change pages, document
  blobs, and a small snapshot/commit store for the tables the jobs write.
- ``operators``: DataFrame-in, DataFrame-out building blocks (reports, merges,
  retrieval, text extraction).
- ``plans``: end-to-end jobs that take ``(spark, data_dir)``, read the tables
  of a data folder and return the result DataFrame.
- ``streaming``: Structured Streaming versions of the sync jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (document extraction, vector search,
# pluggable models) are shipped with the task by value, so executors do not
# need this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
