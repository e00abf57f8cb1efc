"""Aggregations over half-open, epoch-aligned tumbling windows.

All support both batch and streaming DataFrames except :func:`exact_latency_metrics`. Streaming
queries keep :func:`window_histogram` as state and compute exact metrics when a window closes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    window,
)

from streamgauge.functions.clock import WINDOW_SECONDS, throughput
from streamgauge.operators.percentiles import REPORTED_PERCENTILES, Distribution

WINDOW_BOUND_COLUMNS = ("window_start", "window_end")
NUMERIC_WINDOW_SECONDS = 10
# Merging partial sketches adds error, so target a quarter of the guaranteed 1/10,000 rank error.
SKETCH_ACCURACY = 40_000


def per_window(
    rows: DataFrame,
    time: Column | str,
    seconds: int = WINDOW_SECONDS,
    keys: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Aggregate by key and non-empty window, returning the keys, window bounds and measures."""
    grouped = rows.groupBy(*keys, window(time, f"{seconds} seconds"))
    return flatten_window(
        grouped.agg(*(expr.alias(name) for name, expr in measures.items()))
    )


def flatten_window(rows: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end`` columns."""
    window_index = rows.columns.index("window")
    bounds = (
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    )
    return rows.select(
        *rows.columns[:window_index], *bounds, *rows.columns[window_index + 1 :]
    )


def window_sum(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    time: str,
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Sum ``value_col`` per key and window as ``total``, which is null if all values are null."""
    return per_window(rows, time, seconds, keys, total=F.sum(value_col))


def window_mean(
    rows: DataFrame, value_col: str, time: str, seconds: int = NUMERIC_WINDOW_SECONDS
) -> DataFrame:
    """Compute the count and mean of ``value_col`` per window. Both are 0 if all values are null."""
    return per_window(
        rows,
        time,
        seconds,
        value_count=count(value_col),
        avg_value=mean_or_zero(value_col),
    )


def mean_or_zero(value_col: str) -> Column:
    """Return the mean of the non-null values, or 0 if there are none."""
    return coalesce(avg(value_col), lit(0.0))


def mean_latency(
    rows: DataFrame, time: str, seconds: int = WINDOW_SECONDS, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the total row count and the mean of non-null latencies per key and window."""
    return per_window(
        rows, time, seconds, keys, records=count("*"), avg_latency_ms=avg("latency_ms")
    )


def approximate_latency_metrics(
    rows: DataFrame, time: str, seconds: int = WINDOW_SECONDS, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute total row count, latency percentiles (from one sketch), mean latency and throughput."""
    quantiles = [percentile / 100 for percentile in REPORTED_PERCENTILES]
    metrics_df = per_window(
        rows,
        time,
        seconds,
        keys,
        records=count("*"),
        estimates=percentile_approx("latency_ms", quantiles, SKETCH_ACCURACY),
        avg_latency_ms=avg("latency_ms"),
    )
    return metrics_df.select(
        *keys,
        *WINDOW_BOUND_COLUMNS,
        "records",
        *(
            col("estimates")[i].alias(f"p{p}_latency_ms")
            for i, p in enumerate(REPORTED_PERCENTILES)
        ),
        "avg_latency_ms",
        throughput("records", seconds).alias("throughput_rps"),
    )


def window_histogram(
    rows: DataFrame,
    time: Column | str,
    seconds: int = WINDOW_SECONDS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count ``records`` per key, window and distinct ``latency_ms``.

    Latency is part of the grouping key, so a hot key is distributed across all state stores.
    """
    return per_window(rows, time, seconds, [*keys, "latency_ms"], records=count("*"))


def exact_latency_metrics(histogram: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean latency and exact percentiles per key and window.

    ``histogram`` is the output of :func:`window_histogram`.
    """
    latencies = Distribution(
        histogram, [*keys, *WINDOW_BOUND_COLUMNS], "latency_ms", "records"
    )
    return latencies.summarize(
        records=latencies.count(),
        avg_latency_ms=latencies.mean(),
        **latencies.percentiles(),
    )
