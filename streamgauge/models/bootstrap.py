"""Confidence intervals for the mean latency of a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array

from streamgauge.functions.clock import WINDOW_SECONDS
from streamgauge.functions.numbers import integer_divide, deterministic_randint
from streamgauge.operators.ordered import count_before, with_running_aggregates
from streamgauge.operators.sales import compute_trace_latencies, trace_window
from streamgauge.operators.spreading import replicate_rows, join_lookup
from streamgauge.storage import materialize


def bootstrap_latency_intervals(
    traces: DataFrame,
    seed: int = 0,
    resamples: int = 2000,
    confidence: float = 0.95,
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Compute each run's mean latency with a block bootstrap confidence interval.

    Adjacent records are correlated, so whole windows are resampled. This also makes the sampling
    cost scale with the number of windows rather than the number of traces.
    """
    window_totals = (
        compute_trace_latencies(traces)
        .groupBy("run_id", trace_window(seconds))
        .agg(
            count("*").alias("records"),
            F.sum(col("latency_ms").cast("double")).alias("total_ms"),
        )
    )
    indexed = with_running_aggregates(
        materialize(window_totals), ["run_id"], ["window_start"], pick=count_before()
    )
    windows = materialize(indexed)
    mean = F.sum("total_ms") / F.sum("records")
    runs = windows.groupBy("run_id").agg(
        count("*").alias("windows"), mean.alias("avg_latency_ms")
    )

    n_windows = col("windows")
    draws = replicate_rows(runs, n_windows * resamples, "draw_no").select(
        "run_id",
        integer_divide("draw_no", n_windows).alias("resample"),
        deterministic_randint(n_windows, seed, "window", "run_id", "draw_no").alias(
            "pick"
        ),
    )
    tail_count = int(resamples * (1 - confidence) / 2)
    means = sort_array(collect_list("mean"))
    intervals = (
        join_lookup(draws, windows, ["run_id", "pick"])
        .groupBy("run_id", "resample")
        .agg(mean.alias("mean"))
        .groupBy("run_id")
        .agg(
            means[tail_count].alias("low_ms"),
            means[resamples - 1 - tail_count].alias("high_ms"),
        )
    )
    return runs.join(intervals, "run_id")
