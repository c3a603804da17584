"""Scalar column rules used across the reports and the ingest jobs.

Stored CRM tables keep numbers, dates and labels as text. These helpers turn
that text into typed values with one rule each, so every report reads a field
the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and counts are read as DECIMAL(18,2): 16 integer digits, 2 decimals.
NUMERIC_TYPE = "decimal(18,2)"

# Source modification times: exact form the CRM writes, and the wider form
# accepted by the lenient parser (any milliseconds, any +hhmm/-hhmm offset).
STRICT_TS_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.000\+0000$"
LENIENT_TS_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$"
SOURCE_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num(c, type_: str = NUMERIC_TYPE) -> Column:
    """Numeric text to an exact decimal; blank, 'n/a', grouped '12,500' or
    overflowing text becomes NULL. Surrounding spaces are ignored and an
    exponent ('4.5E6') is allowed; the value is rounded half-up to the scale."""
    return F.trim(_col(c)).try_cast(type_)


def label_or_unknown(c) -> Column:
    """Display label: only the space character is trimmed at both ends, and
    NULL or empty text becomes 'Unknown'. Case is kept."""
    return F.coalesce(F.nullif(F.trim(_col(c)), F.lit("")), F.lit("Unknown"))


def source_ts_strict(c) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss.000+0000` as a UTC instant; anything else,
    including other milliseconds or offsets, is NULL."""
    c = _col(c)
    return F.when(c.rlike(STRICT_TS_REGEX), F.try_to_timestamp(c, F.lit(SOURCE_TS_FORMAT)))


def source_ts_lenient(c) -> Column:
    """Like the strict parser but accepting any milliseconds and any offset,
    converted to UTC."""
    c = _col(c)
    return F.when(c.rlike(LENIENT_TS_REGEX), F.try_to_timestamp(c, F.lit(SOURCE_TS_FORMAT)))


def date_text(c) -> Column:
    """`yyyy-MM-dd` text to a DATE; impossible or differently formatted text
    ('2024-13-05', '2024/03/15', '') is NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))).cast("date")


def date_bucket(c, unit: str = "month") -> Column:
    """First day of the year, quarter, month or week of a ``yyyy-MM-dd``
    text column (NULL when the text is not a valid date)."""
    units = {"year": "year", "quarter": "quarter", "month": "month", "week": "week"}
    if unit not in units:
        raise ValueError(f"unit must be one of {sorted(units)}")
    return F.trunc(date_text(c), units[unit])


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def contains_pattern(c, text: str) -> Column:
    """Case-insensitive substring test in which '%' matches any run of
    characters and '_' any single character; a backslash stands for itself.
    NULL never matches."""
    return F.coalesce(_col(c).ilike("%" + text.replace("\\", "\\\\") + "%"), F.lit(False))
