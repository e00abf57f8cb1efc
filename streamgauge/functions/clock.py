"""Epoch conversions, window bounds, latency, throughput, and timestamp formatting and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    reflect,
    regexp_extract,
    regexp_replace,
    struct,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    to_csv,
    try_add,
    try_subtract,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from streamgauge.functions.numbers import LONG_MAX, as_column, integer_divide, floor_to

WINDOW_SECONDS = 5
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

_TO_EPOCH = {"s": unix_seconds, "ms": unix_millis, "us": unix_micros}
_FROM_EPOCH = {"s": timestamp_seconds, "ms": timestamp_millis, "us": timestamp_micros}
_INSTANT_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
_MISSING_SECONDS_PATTERN = r"(T\d\d:\d\d)(?!:)"
_DAY_SECONDS = 86_400


def to_epoch(time: Column | str, unit: str = "ms") -> Column:
    """Convert to whole epoch seconds (``s``), milliseconds (``ms``) or microseconds (``us``)."""
    return _TO_EPOCH[unit](time)


def from_epoch(epoch_time: Column | str, unit: str = "ms") -> Column:
    """Convert an epoch time in the given unit to a timestamp."""
    return _FROM_EPOCH[unit](epoch_time)


def window_start(time: Column | str, seconds: int = WINDOW_SECONDS) -> Column:
    """Return the start of the half-open, epoch-aligned window containing ``time``."""
    return from_epoch(floor_to(to_epoch(time, "s"), seconds), "s")


def window_end_ms(epoch_ms: Column | str, seconds: int = WINDOW_SECONDS) -> Column:
    """Return the end of the window containing ``epoch_ms``, or null on 64-bit overflow."""
    window_ms = lit(seconds * 1000)
    return try_add(epoch_ms, window_ms - pmod(epoch_ms, window_ms))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    midnight = floor_to(to_epoch(time, "s"), _DAY_SECONDS)
    return date_from_unix_date(integer_divide(midnight, _DAY_SECONDS).cast("int"))


def wall_clock_ms() -> Column:
    """Read the executor's clock per row, unlike ``current_timestamp``, which is fixed per batch."""
    return reflect(lit("java.lang.System"), lit("currentTimeMillis")).cast("bigint")


def latency(
    clock_ms: Column | str, event_ms: Column | str, clamp: bool = False
) -> Column:
    """Return the milliseconds from ``event_ms`` to ``clock_ms``, or null if either is null.

    By default the result may be negative, and is null on overflow. With ``clamp`` it is clamped
    between 0 and ``LONG_MAX`` instead.
    """
    clock_ms = as_column(clock_ms)
    event_ms = as_column(event_ms)
    difference = try_subtract(clock_ms, event_ms)
    if not clamp:
        return difference
    return when(clock_ms <= event_ms, 0).when(
        clock_ms > event_ms, coalesce(difference, lit(LONG_MAX))
    )


def throughput(
    records: Column | str = "records", seconds: int = WINDOW_SECONDS
) -> Column:
    """Return records per second over the full window, even if data covers only part of it."""
    return as_column(records) / seconds


def format_time(time: Column | str, pattern: str = TIME_PATTERN) -> Column:
    """Format a timestamp in UTC."""
    time = as_column(time)
    # Unlike date_format, the CSV writer takes its time zone as an option.
    options = {"timestampFormat": pattern, "timeZone": "UTC", "sep": "\t"}
    return when(time.isNotNull(), to_csv(struct(time), options))


def parse_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null if it is invalid."""
    return concat(text, lit("Z")).try_cast("timestamp")


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp with a zone offset, returning null for any other input."""
    instant = regexp_extract(text, _INSTANT_PATTERN, 0)
    return regexp_replace(instant, _MISSING_SECONDS_PATTERN, "$1:00").try_cast(
        "timestamp"
    )
