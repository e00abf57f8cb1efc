"""Latency distribution metrics for each benchmark run, computed from its traces."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    inline,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from streamgauge.functions.numbers import integer_divide, floor_to_power_of_two
from streamgauge.operators.ordered import top_per_key
from streamgauge.operators.percentiles import Distribution, lower_position
from streamgauge.operators.sales import compute_trace_latencies
from streamgauge.operators.user_functions import KeyedWindow

SPECTRUM_PER_MILLE = (500, 900, 950, 990, 999)
OUTLIER_FACTOR = 3
TIMED_SALE_SCHEMA = "region string, amount int, event_time bigint, latency_ms bigint"
OUTLIER_SCHEMA = (
    "sale_id bigint, latency_ms bigint, median_ms bigint, window_records bigint"
)


def percentile_spectrum(
    traces: DataFrame, per_mille: Sequence[int] = SPECTRUM_PER_MILLE
) -> DataFrame:
    """Compute exact percentiles per run using the lower, nearest-rank and interpolated methods."""
    latencies = Distribution.of(
        compute_trace_latencies(traces), ["run_id"], "latency_ms"
    )
    size = latencies.size

    def build_percentile_struct(quantile: int) -> Column:
        position = lower_position(size, quantile, 1000)
        lower = latencies.at(position)
        upper = latencies.at(position + 1)
        fraction = (F.max(size) - 1) * quantile % 1000 / 1000
        return struct(
            lit(quantile).alias("per_mille"),
            F.max(size).alias("records"),
            lower.alias("lower_ms"),
            latencies.at(integer_divide(size * quantile - 1, 1000)).alias(
                "nearest_rank_ms"
            ),
            (lower + (upper - lower) * fraction).alias("interpolated_ms"),
        )

    percentiles = latencies.summarize(
        spectrum=array(*map(build_percentile_struct, per_mille))
    )
    return percentiles.select("run_id", inline("spectrum"))


def log2_histogram(traces: DataFrame) -> DataFrame:
    """Build a latency histogram per run with up to 64 buckets: [0, 1), [1, 2), [2, 4), etc."""
    buckets = (
        compute_trace_latencies(traces)
        .groupBy("run_id", floor_to_power_of_two("latency_ms").alias("low_ms"))
        .agg(count("*").alias("records"))
    )
    run_window = Window.partitionBy("run_id")
    total = F.sum("records").over(run_window)
    return buckets.withColumns(
        {
            "share": col("records") / total,
            "cumulative_share": F.sum("records").over(run_window.orderBy("low_ms"))
            / total,
        }
    )


def slowest(traces: DataFrame, limit: int = 5) -> DataFrame:
    """Return the slowest sales per run and region, ranked by each sale's maximum latency."""
    sales = (
        compute_trace_latencies(traces)
        .groupBy("run_id", "region", "sale_id")
        .agg(F.max("latency_ms").alias("latency_ms"))
    )
    top = top_per_key(
        sales, ["run_id", "region"], [desc("latency_ms"), asc("sale_id")], limit
    )
    return top.select("run_id", "region", "place", "sale_id", "latency_ms")


def sample_traces(traces: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Return a uniform sample of each run's distinct traces, with sampling weights.

    The traces with the lowest hashes are selected, so the sample is independent of row order.
    """
    key_cols = ["processing_time", "sale_id", "event_time"]
    population = (
        traces.where("event_time IS NOT NULL").select("run_id", *key_cols).distinct()
    )
    hash_order = [xxhash64(lit(seed), "run_id", *key_cols), *map(col, key_cols)]
    run_counts = population.groupBy("run_id").agg(count("*").alias("population"))
    sampled = top_per_key(population, ["run_id"], hash_order, size).join(
        run_counts, "run_id"
    )
    return compute_trace_latencies(sampled).select(
        "run_id",
        row_number()
        .over(Window.partitionBy("run_id").orderBy(*key_cols))
        .alias("sample_no"),
        "sale_id",
        "event_time",
        "processing_time",
        "latency_ms",
        (col("population") / least("population", lit(size))).alias("weight"),
    )


def time_sale(trace: dict) -> dict | None:
    """Add ``latency_ms`` to a trace. This is a record function for ``TIMED_SALE_SCHEMA``.

    Raises ``ValueError`` if the event time is null, and returns ``None`` if the amount is null.
    """
    if trace["event_time"] is None:
        raise ValueError("the sale has no event time")
    if trace["amount"] is None:
        return None
    return trace | {
        "latency_ms": max(trace["processing_time"] - trace["event_time"], 0)
    }


def window_outliers(
    window: KeyedWindow, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield the rows whose latency exceeds ``OUTLIER_FACTOR`` times the window's median.

    This is a window function for ``OUTLIER_SCHEMA``. Rows must be sorted by latency, so outliers
    follow the median and a single pass finds both.
    """
    median_offset = (window.size - 1) // 2
    median = None
    for frame in frames:
        latencies = frame["latency_ms"].to_numpy()
        if 0 <= median_offset < len(latencies):
            median = int(latencies[median_offset])
        median_offset -= len(latencies)
        if (
            median is not None
            and (is_outlier := latencies > OUTLIER_FACTOR * median).any()
        ):
            yield frame[is_outlier].assign(median_ms=median, window_records=window.size)
