"""Timestamp and calendar helpers. All results are in UTC, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    day,
    floor,
    lit,
    month,
    nullif,
    pmod,
    regexp_extract,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

from forgelake.functions.numbers import integer_divide

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
_SATURDAY = 5

# ISO 8601 calendar date and time, in extended or basic format. Capture groups: year, date separator, month, day,
# hour, minute, second, fractional seconds, and UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})(-?)(\d\d)\2(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_CANONICAL_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC and midnight. Return null for invalid input.

    A plain cast would accept ``2026`` and ``10:15``, and would use the session time zone when no offset is given.
    Week dates, ordinal dates, and fractional hours or minutes are not supported.
    """

    def extract_group(group: int, default: str | None) -> Column:
        return coalesce(
            nullif(regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), lit("")),
            lit(default),
        )

    date_parts = (
        extract_group(1, None),
        "-",
        extract_group(3, None),
        "-",
        extract_group(4, None),
    )
    time_parts = (
        extract_group(5, "00"),
        ":",
        extract_group(6, "00"),
        ":",
        extract_group(7, "00"),
        ".",
        extract_group(8, "0"),
        extract_group(9, "Z"),
    )
    normalized = concat(*map(lit, (*date_parts, "T", *time_parts)))
    return (
        when(text.rlike(_CANONICAL_TIMESTAMP_PATTERN), text)
        .otherwise(normalized)
        .try_cast("timestamp")
    )


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC, treating naive datetimes as already in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of a timestamp's time bucket, counting buckets of length ``seconds`` from the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_number(timestamp, SECONDS_PER_HOUR), 24).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Adding an interval would follow the session's daylight saving changes."""
    return timestamp_micros(
        unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return integer_divide(unix_micros(end) - unix_micros(start), MICROS_PER_SECOND)


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return week_start(utc_date(timestamp))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def is_weekend(date: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(date) >= _SATURDAY


def date_key(date: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer, the join key between fact tables and the date dimension."""
    return year(date) * 10_000 + month(date) * 100 + day(date)
