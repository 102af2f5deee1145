"""Timestamp parsing and bucketing."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast also accepts "0417" as a year, "10:00" as a time today, and zones such as "PST".
_DATE_PATTERN = r"^\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?"


def parse_time(column: str, data_type: str = "timestamp") -> Column:
    """Parse an ISO 8601 timestamp, returning null if invalid. Values without an offset are UTC."""
    return F.expr(parse_time_sql(column, data_type))


def parse_time_sql(column: str, data_type: str = "timestamp") -> str:
    return rf"if({column} RLIKE r'{_DATE_PATTERN}(?:{_TIME_PATTERN})?\z', try_cast({column} AS {data_type}), NULL)"


def parse_date(column: str) -> Column:
    """Parse a yyyy-MM-dd string as a date, returning null for anything else."""
    text = F.col(column)
    return F.when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC, not system local time."""
    return F.lit(to_utc(dt))


def to_utc(dt: datetime) -> datetime:
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def poll_time() -> Column:
    """Return a reading's ``timestamp``: when it was polled, not when the station measured it."""
    return parse_time("fetch_timestamp").alias("timestamp")


def truncate_to_hour(column: str = "timestamp") -> Column:
    """Truncate a timestamp to the start of its hour."""
    return F.date_trunc("hour", column)


def epoch_hour(column: str) -> Column:
    """Return whole hours since the Unix epoch, so that consecutive hours differ by one."""
    return F.expr(f"floor(unix_seconds({column}) / 3600)")


def add_hours(timestamp: Column | str, hours: Column | str | int) -> Column:
    return F.timestamp_add(
        "hour", F.lit(hours) if isinstance(hours, int) else hours, timestamp
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
