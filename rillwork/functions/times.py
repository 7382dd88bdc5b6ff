"""Conversions between epoch milliseconds, timestamps and strings. The session time zone is UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_format,
    lit,
    signum,
    timestamp_millis,
    when,
)

HOUR_BUCKET_FORMAT = "yyyy-MM-dd--HH"
HOUR = timedelta(hours=1)

# Timestamps are signed 64-bit microseconds, which bounds their range on both sides of the epoch.
_MAX_EPOCH_MS = 2**63 // 1000

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?"


def millis(span: timedelta) -> int:
    return span // timedelta(milliseconds=1)


def micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def format_duration(span: timedelta) -> str:
    """Format a duration as an interval string for ``window``, ``withWatermark`` and ``trigger``."""
    return f"{millis(span)} milliseconds"


def is_valid_epoch_ms(column: str, spare: timedelta = timedelta(0)) -> Column:
    """Check that epoch milliseconds are in the timestamp range, even after adding ``spare``."""
    return col(column).between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS - millis(spare))


def has_valid_window_bounds(
    column: str, size: timedelta, slide: timedelta | None = None
) -> Column:
    """Check that every window containing the epoch milliseconds is in the timestamp range."""
    size_ms = millis(size)
    slide_ms = millis(slide or size)
    if min(size_ms, slide_ms) <= 0:
        raise ValueError("A window's size and slide must be a millisecond or more.")
    min_ms = (-_MAX_EPOCH_MS - 1) // slide_ms * slide_ms + size_ms
    max_ms = ((_MAX_EPOCH_MS - size_ms) // slide_ms + 1) * slide_ms - 1
    return col(column).between(min_ms, max_ms)


def period_number(value: Column, length: int) -> Column:
    """Return the index of the period containing an integer, using overflow-safe floor division."""
    return call_function("div", value, lit(length)) - (value % length < 0).cast("long")


def from_epoch_ms(column: str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return when(is_valid_epoch_ms(column), timestamp_millis(column))


def to_clamped_timestamp(column: str) -> Column:
    """Convert epoch milliseconds to a timestamp, clamping to the supported range."""
    bound = timestamp_millis(signum(column).cast("long") * _MAX_EPOCH_MS)
    return coalesce(from_epoch_ms(column), bound)


def hour_bucket(column: str) -> Column:
    """Format a timestamp as the name of its hourly partition directory."""
    return date_format(column, HOUR_BUCKET_FORMAT)


def parse_timestamp(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss[.SSS]``; null for other formats or invalid times."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), text.try_cast("timestamp")
    )


def parse_date(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd``; null for other formats or invalid dates."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))
