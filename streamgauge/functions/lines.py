"""Formatting of window results as console and log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, format_string, lit, when

from streamgauge.functions.clock import format_time, to_epoch
from streamgauge.functions.numbers import two_decimals

# Label for printed result lines, and the placeholder key for unkeyed summary lines.
RESULT_LABEL = "WINDOW_STATS"
SUMMARY_KEY = "dummy_key"
# Prefix of the log line for a malformed message.
SKIPPED_MESSAGE_PREFIX = "Skipping malformed event:"

# The fields of a result line, in order, with their types.
RESULT_FIELDS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "records": "bigint",
    "avg_latency_ms": "double",
    "p50_ms": "bigint",
    "p95_ms": "bigint",
    "p99_ms": "bigint",
}


def window_line() -> Column:
    """Format the columns in ``RESULT_FIELDS`` as a result line.

    Empty windows use a short format, with their bounds in epoch milliseconds.
    """
    formatters = {"timestamp": format_time, "double": two_decimals, "bigint": col}
    full_line = _format_key_values(
        **{name: formatters[sql_type](name) for name, sql_type in RESULT_FIELDS.items()}
    )
    short_line = _format_key_values(
        window_start=to_epoch("window_start"),
        window_end=to_epoch("window_end"),
        records=lit(0),
    )
    return when(col("records") == 0, short_line).otherwise(full_line)


def summary_line(
    count: Column | str, mean: Column | str, key: Column | None = None
) -> Column:
    """Format a window's key, count and mean, with the mean to nine decimal places."""
    key = lit(SUMMARY_KEY) if key is None else key
    return format_string("key=%s, count=%d, avg=%.9f", key, count, mean)


def format_skipped_message(text: Column | str, error: Column | str) -> Column:
    """Format the log line for a malformed payload."""
    return format_string(f"{SKIPPED_MESSAGE_PREFIX} %s, error: %s", text, error)


def _format_key_values(**values: Column) -> Column:
    pairs = (
        concat(lit(f"{name}="), value.cast("string")) for name, value in values.items()
    )
    return concat_ws(", ", *pairs)
