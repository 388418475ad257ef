"""ISO 8601 conversion, exact time differences and time buckets. The session time zone is UTC."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

RETENTION = timedelta(hours=24)

# Matches a date with an optional time and UTC offset. Group 1 captures everything but the offset.
ISO_TIME = (
    r"^((?!0000)\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?))"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to integer microseconds."""
    return duration // timedelta(microseconds=1)


def parse_iso_sql(text: str) -> str:
    """Return the SQL form of ``parse_iso``, for use inside a SQL lambda.

    A plain cast would accept ``2025`` and ``12:30:00`` but reject ``2025-03-14T10:11Z``, so the
    format is validated first and the UTC offset is applied arithmetically.
    """
    local_ts = f"try_cast(regexp_extract({text}, r'{ISO_TIME}') AS TIMESTAMP)"
    sign = f"substr({text}, -6, 1)"
    offset_minutes = f"""
        CASE WHEN endswith({text}, '+00:00') THEN 0
             WHEN {sign} IN ('+', '-') AND substr({text}, -3, 1) = ':'
                 THEN try_cast(substr({text}, -6, 3) AS INT) * 60
                      + try_cast({sign} || substr({text}, -2) AS INT)
             ELSE 0 END"""
    return f"timestamp_micros(unix_micros({local_ts}) - {offset_minutes} * 60000000L)"


def parse_iso(column: str) -> Column:
    """Parse ``YYYY-MM-DD[(T| )hh:mm[:ss[.ffffff]][Z|(+|-)hh:mm]]``; default UTC, null if invalid."""
    return F.expr(parse_iso_sql(column))


def format_iso(timestamp: Column | str) -> Column:
    """Format as ``YYYY-MM-DDThh:mm:ss.ffffff+00:00``, omitting fractional seconds if zero."""
    formatted = F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return F.replace(formatted, F.lit(".000000"))


def format_update_time(timestamp: Column | str) -> Column:
    """Format a timestamp for display, truncated to seconds, or ``N/A`` if null."""
    return F.coalesce(F.date_format(timestamp, "yyyy-MM-dd HH:mm:ss"), F.lit("N/A"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds as an exact integer, safe for threshold comparisons."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed seconds with microsecond precision."""
    return micros_between(start, end) / 1e6


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed time in fractional days."""
    return micros_between(start, end) / 86_400e6


def time_bucket_start(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Floor ``timestamp`` to the start of its time bucket, aligned to the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(micros(bucket_size)))
    )


def is_on_day(timestamp: Column, day: date) -> Column:
    """Check that ``timestamp`` is on a UTC date, using a range for Parquet predicate pushdown."""
    midnight = datetime.combine(day, time(), UTC)
    return (timestamp >= midnight) & (timestamp < midnight + timedelta(days=1))


def retention_cutoff(as_of: Column, horizon: timedelta = RETENTION) -> Column:
    """Return the latest timestamp that has expired at ``as_of``."""
    return F.timestamp_micros(F.unix_micros(as_of) - micros(horizon))
