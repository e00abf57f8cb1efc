"""Time series analysis of result log windows: run phases, gaps, latency spikes and downsampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    get,
    inline,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    try_multiply,
    try_sum,
)

from streamgauge.functions.clock import WINDOW_SECONDS, from_epoch, to_epoch
from streamgauge.functions.numbers import integer_divide
from streamgauge.operators.ordered import (
    count_before,
    key_total,
    last_before,
    with_running_aggregates,
    with_bounded_window_columns,
)
from streamgauge.operators.percentiles import Distribution, lower_position
from streamgauge.operators.progress import deduplicate_polls
from streamgauge.operators.result_logs import (
    materialize_log_windows,
    parse_results,
    rollup_windows,
)
from streamgauge.operators.spreading import join_lookup
from streamgauge.storage import materialize


def summarize_run_phases(lines: DataFrame) -> DataFrame:
    """Summarize each log's catch-up and steady-state phases separately.

    Steady state begins at the first window whose latency is at most twice the log's median.
    """
    windows = materialize_log_windows(
        lines, "records", "throughput", "avg_latency", "p99", "worst_p99_ms"
    )
    latencies = Distribution.of(windows, ["log_id"], "avg_latency")
    medians = materialize(latencies.summarize(median=latencies.percentile(50)))
    steady_state_starts = materialize(
        join_lookup(windows, medians, ["log_id"])
        .filter("avg_latency <= 2 * median")
        .groupBy("log_id")
        .agg(F.min("window_start").alias("steady_from"))
    )
    with_phase = join_lookup(windows, steady_state_starts, ["log_id"]).withColumn(
        "phase", expr("if(window_start < steady_from, 'catch_up', 'steady')")
    )
    rate_histogram = with_phase.groupBy("log_id", "phase", "throughput").agg(
        count("*").alias("windows"),
        F.min("window_start").alias("first_window"),
        try_sum("records").alias("records"),
        F.sum("avg_latency").alias("latency_sum"),
        F.sum("p99").alias("p99_sum"),
        F.max("worst_p99_ms").alias("worst_p99_ms"),
    )
    rates = Distribution(rate_histogram, ["log_id", "phase"], "throughput", "windows")
    return rates.summarize(
        first_window=F.min("first_window"),
        windows=rates.count(),
        records=try_sum("records"),
        mean_throughput=rates.mean(),
        median_throughput=rates.percentile(50),
        peak_throughput=rates.greatest(),
        avg_latency=F.sum("latency_sum") / rates.count(),
        avg_p99=F.sum("p99_sum") / rates.count(),
        worst_p99_ms=F.max("worst_p99_ms"),
    )


def find_window_gaps(lines: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Find gaps between consecutive windows, with the p99 latency before and after each gap."""
    with_previous = with_running_aggregates(
        materialize_log_windows(lines, "records", "worst_p99_ms"),
        ["log_id"],
        ["window_start"],
        previous_start=last_before("window_start"),
        p99_before_ms=last_before("worst_p99_ms"),
    )
    gap_start = to_epoch("previous_start", "s") + seconds
    return with_previous.select(
        "log_id",
        from_epoch(gap_start, "s").alias("gap_start"),
        col("window_start").alias("gap_end"),
        (to_epoch("window_start", "s") - gap_start).alias("gap_seconds"),
        "p99_before_ms",
        col("worst_p99_ms").alias("p99_after_ms"),
        col("records").alias("records_after"),
    ).filter("gap_seconds > 0")


def latency_spikes(
    lines: DataFrame, history_seconds: int = 60, min_history: int = 6, factor: int = 3
) -> DataFrame:
    """Return windows whose p99 exceeds ``factor`` times the rolling median of preceding windows."""

    def collect_history(window: WindowSpec) -> dict[str, Column]:
        # Windows start on whole seconds, so the list has at most one entry per second of history.
        frame = window.rangeBetween(-history_seconds, -1)
        return {"history": sort_array(collect_list("p99_ms").over(frame))}

    windows = materialize_log_windows(
        lines, "records", col("worst_p99_ms").alias("p99_ms")
    )
    window_start_s = to_epoch("window_start", "s")
    median = get("history", lower_position(size("history"), 50).cast("int"))
    return (
        with_bounded_window_columns(
            windows, ["log_id"], window_start_s, collect_history, back=history_seconds
        )
        .filter(size("history") >= min_history)
        .withColumn("baseline_ms", median)
        .filter(col("p99_ms") > try_multiply("baseline_ms", lit(factor)))
        .drop("history")
    )


def downsample(lines: DataFrame, buckets: int = 20) -> DataFrame:
    """Downsample each log's p99 series to the first, last, min and max points per bucket."""
    indexed = with_running_aggregates(
        materialize_log_windows(lines, col("worst_p99_ms").alias("p99_ms")),
        ["log_id"],
        ["window_start"],
        position=count_before(),
        size=key_total(lit(1)),
    )
    bucket = integer_divide(col("position") * buckets, col("size")).cast("int")
    point = struct("window_start", "p99_ms")
    selected_points = array(
        F.min(point),
        F.max(point),
        min_by(point, struct("p99_ms", "position")),
        max_by(point, struct("p99_ms", -col("position"))),
    )
    return (
        indexed.groupBy("log_id", bucket.alias("bucket"))
        .agg(array_distinct(selected_points).alias("kept"))
        .select("log_id", "bucket", inline("kept"))
        .select("log_id", "window_start", "bucket", "p99_ms")
    )


def compare_throughput(result_lines: DataFrame, progress_lines: DataFrame) -> DataFrame:
    """Summarize throughput by job type across result logs and polled progress logs."""
    windows = rollup_windows(parse_results(result_lines)).select(
        lit("window_log").alias("kind"), "log_id", col("throughput").alias("rate")
    )
    polls = deduplicate_polls(progress_lines).select(
        "mode", "log_id", "processed_rows_per_second"
    )
    samples = materialize(windows.union(polls).filter("rate > 0"))
    log_counts = samples.groupBy("kind").agg(count_distinct("log_id").alias("logs"))
    rates = Distribution.of(samples, ["kind"], "rate")
    rate_stats = rates.summarize(
        samples=rates.count(),
        min_rps=rates.least(),
        mean_rps=rates.mean(),
        **rates.percentiles((50, 95), "p{}_rps"),
        max_rps=rates.greatest(),
    )
    return log_counts.join(rate_stats, "kind")
