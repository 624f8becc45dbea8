"""Parsing of compact timestamp strings (yyyyMMddHHmmssSSS) and UTC time bucketing.

All functions use epoch arithmetic, so results don't depend on the session time zone, and
malformed strings never raise. Functions that take a ``str`` expect a column name.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Regex for valid Gregorian dates. Matching it costs a third of a timestamp parse, and most
# reports only need to validate a timestamp before taking substrings of it.
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = f"(?:[0-9][0-9]{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)0229"
_ORDINARY_DAY = (
    "(?!0000)[0-9]{4}(?:"
    "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])(?:29|30)"
    "|(?:0[13578]|1[02])31)"
)
_MINUTE_PREFIX = f"^(?:{_ORDINARY_DAY}|{_LEAP_DAY})(?:[01][0-9]|2[0-3])[0-5][0-9]"
_INSTANT_PREFIX = _MINUTE_PREFIX + "[0-5][0-9]{4}"


def starts_with_minute(col_name: str) -> Column:
    """Check whether the string starts with a valid yyyyMMddHHmm. False for null."""
    return expr(f"{col_name} IS NOT NULL AND {col_name} RLIKE '{_MINUTE_PREFIX}'")


def starts_with_instant(col_name: str) -> Column:
    """Check whether the string starts with a valid yyyyMMddHHmmssSSS. False for null."""
    return expr(f"{col_name} IS NOT NULL AND {col_name} RLIKE '{_INSTANT_PREFIX}'")


def epoch_day(col_name: str) -> Column:
    """Convert a string starting with a valid yyyyMMdd to days since the Unix epoch."""
    iso_date = f"concat_ws('-', substr({col_name}, 1, 4), substr({col_name}, 5, 2), substr({col_name}, 7, 2))"
    return expr(f"bigint(unix_date(try_cast({iso_date} AS date)))")


def epoch_minute(col_name: str) -> Column:
    """Convert a string that passes ``starts_with_minute`` to minutes since the Unix epoch."""
    return (
        epoch_day(col_name) * 1440
        + _parse_int_at(col_name, 9, 2) * 60
        + _parse_int_at(col_name, 11, 2)
    )


def epoch_millis(col_name: str) -> Column:
    """Convert a string that passes ``starts_with_instant`` to milliseconds since the Unix epoch."""
    return epoch_minute(col_name) * 60_000 + _parse_int_at(col_name, 13, 5)


def _parse_int_at(col_name: str, start: int, length: int) -> Column:
    return expr(f"try_cast(substr({col_name}, {start}, {length}) AS int)")


def time_bucket_index(timestamp: str | Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket containing the timestamp. ``width`` must be whole seconds."""
    return floor(unix_seconds(timestamp) / to_whole_seconds(width))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of a bucket, given its index from ``time_bucket_index``."""
    return timestamp_seconds(bucket_index * to_whole_seconds(width))


def shift_timestamp(timestamp: str | Column, delta: timedelta) -> Column:
    """Shift a timestamp by an exact duration. Adding an interval would count days in local time."""
    return timestamp_micros(unix_micros(timestamp) + delta // timedelta(microseconds=1))


def to_whole_seconds(duration: timedelta) -> int:
    """Convert a duration to seconds. Raises ``ValueError`` unless the result is a positive integer."""
    seconds, remainder = divmod(duration, timedelta(seconds=1))
    if remainder or seconds < 1:
        raise ValueError(
            f"Expected a positive whole number of seconds, got {duration}."
        )
    return seconds


def format_epoch_day(days_since_epoch: Column) -> Column:
    """Format days since the Unix epoch as yyyyMMdd."""
    return replace(
        date_from_unix_date(days_since_epoch.cast("int")).cast("string"), lit("-")
    )


def utc_day(timestamp: str | Column) -> Column:
    """Format a timestamp as yyyyMMdd in UTC."""
    return format_epoch_day(time_bucket_index(timestamp, DAY))


def utc_hour(timestamp: str | Column) -> Column:
    """Format a timestamp as yyyyMMddHH in UTC."""
    return concat(
        utc_day(timestamp),
        pad_two_digits(pmod(time_bucket_index(timestamp, HOUR), lit(24))),
    )


def pad_two_digits(number: Column) -> Column:
    """Format an hour or minute as a zero-padded two-digit string."""
    return lpad(number.cast("string"), 2, "0")
