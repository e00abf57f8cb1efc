"""Effects of clock choice and cross-region aggregation on reported latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from streamgauge.functions.clock import WINDOW_SECONDS, latency, to_epoch, window_start
from streamgauge.operators.percentiles import REPORTED_PERCENTILES, Distribution
from streamgauge.operators.sales import parse_sales, parse_sales_with_latency


def compare_clocks(messages: DataFrame) -> DataFrame:
    """Summarize latency per producer by record time, read time, and read time clamped at 0."""

    def signed_latency(clock: str) -> Column:
        # Fall back to the clamped latency on overflow, so every clock counts the same messages.
        clock_ms = to_epoch(clock)
        return coalesce(
            latency(clock_ms, "event_time"), latency(clock_ms, "event_time", True)
        )

    latency_by_clock = {
        "record": signed_latency("record_time"),
        "processing": signed_latency("read_time"),
        "clamped": latency(to_epoch("read_time"), "event_time", clamp=True),
    }
    structs = [
        struct(lit(clock).alias("clock"), value.alias("latency_ms"))
        for clock, value in latency_by_clock.items()
    ]
    unpivoted = parse_sales(messages, "event_time").select(
        "producer_id", inline(array(*structs))
    )
    latencies = Distribution.of(unpivoted, ["producer_id", "clock"], "latency_ms")
    return latencies.summarize(
        records=latencies.count(),
        negative_records=latencies.count(latencies.value < 0),
        min_ms=latencies.least(),
        avg_ms=latencies.mean(),
        **latencies.percentiles((50, 99)),
    )


def rollup_error(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Compare each window's exact percentiles with the mean of its per-region percentiles."""
    # Count each sale twice: in its region, and under a null scope for the window-level rollup.
    scoped = parse_sales_with_latency(messages).select(
        window_start("read_time", seconds).alias("window_start"),
        explode(array(struct("region"), lit(None))).alias("scope"),
        "latency_ms",
    )
    latencies = Distribution.of(scoped, ["window_start", "scope"], "latency_ms")
    percentiles = [
        struct(lit(p).alias("pct"), latencies.percentile(p).alias("ms"))
        for p in REPORTED_PERCENTILES
    ]
    regional_ms = when(col("scope").isNotNull(), col("ms"))
    return (
        latencies.summarize(found=array(*percentiles))
        .select("window_start", "scope", inline("found"))
        .groupBy("window_start", "pct")
        .agg(
            count(regional_ms).alias("regions"),
            F.max(when(col("scope").isNull(), col("ms"))).alias("pooled_ms"),
            avg(regional_ms).alias("averaged_ms"),
            F.min(regional_ms).alias("lowest_ms"),
            F.max(regional_ms).alias("highest_ms"),
        )
        .withColumn("ratio", try_divide("averaged_ms", "pooled_ms"))
    )
