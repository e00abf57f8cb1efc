"""Regression models for batch duration and for latency as a function of throughput."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_multiply,
    try_sum,
    when,
)

from streamgauge.analytics.progress import non_empty_batches
from streamgauge.functions.clock import WINDOW_SECONDS, throughput
from streamgauge.operators.sales import compute_trace_latencies, trace_window
from streamgauge.operators.spreading import join_lookup
from streamgauge.session import register_package_by_value
from streamgauge.sources.feed import MAX_PER_TRIGGER


def fit_batch_costs(
    reports: DataFrame, max_rows: int = MAX_PER_TRIGGER, min_batches: int = 5
) -> DataFrame:
    """Regress batch duration on row count per run; estimate capacity at ``max_rows`` per batch."""
    duration = col("trigger_execution_ms")
    rows = col("num_input_rows")
    # Detect a zero slope with exact integer arithmetic, so rounding error cannot make it nonzero.
    x = rows.cast("decimal(19,0)")
    y = duration.cast("decimal(19,0)")
    is_flat = try_multiply(count("*"), try_sum(x * y)) == try_multiply(
        F.sum(x), F.sum(y)
    )
    fits = (
        non_empty_batches(reports)
        .groupBy("run_id")
        .agg(
            count("*").alias("batches"),
            regr_intercept(duration, rows).alias("overhead_ms"),
            when(is_flat, 0.0)
            .otherwise(regr_slope(duration, rows))
            .alias("ms_per_row"),
            when(F.min(duration) < F.max(duration), regr_r2(duration, rows)).alias(
                "r_squared"
            ),
            (F.min(rows) < F.max(rows)).alias("sizes_vary"),
        )
        .where((col("batches") >= min_batches) & col("sizes_vary"))
        .drop("sizes_vary")
    )
    full_batch_ms = col("overhead_ms") + col("ms_per_row") * max_rows
    is_valid_fit = (col("ms_per_row") > 0) & (full_batch_ms > 0)
    return fits.withColumn(
        "capacity_rps", when(is_valid_fit, 1000.0 * max_rows / full_batch_ms)
    )


def fit_latency_curves(
    traces: DataFrame, runs: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Fit an isotonic (non-decreasing) regression of mean latency on throughput per engine.

    Windows with equal record counts are aggregated first. Having k distinct counts takes k(k+1)/2
    traces, so even a trillion traces yield under 1.5 million points for an engine's single task.
    """
    register_package_by_value()
    windows = (
        compute_trace_latencies(traces)
        .groupBy("run_id", trace_window(seconds))
        .agg(count("*").alias("window_records"), avg("latency_ms").alias("latency_ms"))
    )
    points = (
        join_lookup(windows, runs.select("run_id", "engine"), ["run_id"])
        .withColumn("throughput_rps", throughput("window_records", seconds))
        .groupBy("engine", "window_records", "throughput_rps")
        .agg(count("*").alias("windows"), avg("latency_ms").alias("observed_ms"))
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("window_records")
        return pdf.assign(
            fitted_ms=fit_isotonic_regression(pdf["observed_ms"], pdf["windows"])
        )

    return points.groupBy("engine").applyInPandas(
        fit, f"{points.schema.toDDL()}, fitted_ms double"
    )


def fit_isotonic_regression(values: pd.Series, weights: pd.Series) -> np.ndarray:
    """Fit a weighted isotonic regression using the pool adjacent violators algorithm (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights):
        length = 1
        while pools and pools[-1][0] > mean:
            prev_mean, prev_weight, prev_length = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight = weight + prev_weight
            length = length + prev_length
        pools.append((mean, weight, length))
    means, _, lengths = zip(*pools)
    return np.repeat(means, lengths)
