"""Time expressions that do not depend on the session time zone.

Clicks are instants. Dates, days of month, months and years are taken in UTC by working from
epoch microseconds, so a job gives the same answer whatever ``spark.sql.session.timeZone`` the
cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

# The click-log time format: ISO date and time in whole seconds, then a literal Z for UTC.
LOG_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# The same format as a regular expression; a field must match it in full.
LOG_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
# Parsing pattern for text that already matched LOG_TIME_REGEX: X reads the Z as UTC.
UTC_PARSE_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column, dtype: DataType | None = None) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC, the fraction dropped.

    A ``timestamp_ntz`` column is read as a UTC wall clock.
    """
    c = _col(ts)
    if isinstance(dtype, TimestampNTZType):
        return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    return F.unix_seconds(c)


def utc_date(ts: str | Column, dtype: DataType | None = None) -> Column:
    """The UTC calendar date of an instant; of a ``timestamp_ntz`` (a UTC wall clock), its date."""
    if isinstance(dtype, TimestampNTZType):
        return F.to_date(_col(ts))
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_of_month(ts: str | Column, dtype: DataType | None = None) -> Column:
    """Day of month (1-31) of the UTC date."""
    return F.dayofmonth(utc_date(ts, dtype))


def utc_month(ts: str | Column, dtype: DataType | None = None) -> Column:
    """Month (1-12) of the UTC date."""
    return F.month(utc_date(ts, dtype))


def utc_year(ts: str | Column, dtype: DataType | None = None) -> Column:
    """Year of the UTC date."""
    return F.year(utc_date(ts, dtype))


def parse_log_time(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd'T'HH:mm:ss'Z'`` as UTC.

    Anything else gives null: another layout, fractions, offsets, a lower-case z, leading spaces
    or an impossible date such as 30 February.
    """
    c = _col(text)
    return F.when(c.rlike(LOG_TIME_REGEX), F.try_to_timestamp(c, F.lit(UTC_PARSE_PATTERN)))
