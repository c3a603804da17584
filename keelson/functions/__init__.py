"""Column expressions shared by the jobs. All are JVM-side Spark expressions."""

from keelson.functions.columns import (
    contains_pattern, date_bucket, date_text, label_or_unknown, num, source_ts_lenient,
    source_ts_strict, utc_date, utc_month,
)

__all__ = ["contains_pattern", "date_bucket", "date_text", "label_or_unknown", "num",
           "source_ts_lenient", "source_ts_strict", "utc_date", "utc_month"]
