"""Producer metrics from a captured topic: send rates, sessions and clock skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from streamgauge.functions.clock import from_epoch, to_epoch
from streamgauge.functions.numbers import integer_divide
from streamgauge.operators.ordered import max_before, with_running_aggregates
from streamgauge.operators.percentiles import Distribution
from streamgauge.operators.records import deduplicate_messages
from streamgauge.storage import materialize


def send_rates(messages: DataFrame) -> DataFrame:
    """Compute each producer's mean and peak send rate and its longest pause."""
    per_second = _active_seconds(messages, ["producer_id"])
    return per_second.groupBy("producer_id").agg(
        F.sum("sent").alias("messages"),
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        count("*").alias("active_seconds"),
        (F.sum("sent") / (F.max("second") - F.min("second") + 1)).alias("mean_rate"),
        F.max("sent").alias("peak_rate"),
        max_by("second", struct("sent", -col("second"))).alias("peak_second"),
        coalesce(F.max("pause"), lit(0)).alias("longest_pause_s"),
    )


def infer_plans(messages: DataFrame, max_pause_seconds: int = 10) -> DataFrame:
    """Infer one load plan per producer session to replay the captured load.

    A pause over ``max_pause_seconds`` ends a session. Rates round up so plans never under-send.
    """
    producer_keys = ["topic", "producer_id"]
    session_start = when(col("pause") <= max_pause_seconds, None).otherwise(
        col("second")
    )
    per_second = materialize(_active_seconds(messages, producer_keys))
    sessions = (
        with_running_aggregates(
            per_second, producer_keys, ["second"], opened=max_before(session_start)
        )
        .groupBy(*producer_keys, coalesce(session_start, "opened").alias("opened"))
        .agg(F.sum("sent").alias("messages"), F.max("second").alias("closed"))
    )
    duration = col("closed") - col("opened") + 1
    return sessions.select(
        xxhash64(*producer_keys, "opened").alias("plan_id"),
        *producer_keys,
        from_epoch("opened", "s").alias("start_time"),
        integer_divide(col("messages") + duration - 1, duration)
        .cast("int")
        .alias("rate_per_s"),
        duration.cast("int").alias("duration_s"),
        "messages",
    )


def clock_offsets(messages: DataFrame, tolerance_ms: int = 500) -> DataFrame:
    """Estimate how far each producer's clock runs ahead of the median producer's.

    Assumes best-case (p1) read latency is about the same for all producers. A clock that runs ahead
    understates latency, so a p1 below the median producer's indicates a positive clock offset.
    """
    read_latency = (to_epoch("read_time") - to_epoch("record_time")).alias("wait_ms")
    create_time_messages = deduplicate_messages(
        messages.filter("timestamp_type = 0"), "producer_id", read_latency
    )
    latencies = Distribution.of(create_time_messages, ["producer_id"], "wait_ms")
    producer_p1 = materialize(
        latencies.summarize(
            messages=latencies.count(), quickest_ms=latencies.percentile(1)
        )
    )
    p1_distribution = Distribution.of(producer_p1, [], "quickest_ms")
    median_p1_ms = (
        p1_distribution.summarize(typical=p1_distribution.percentile(50))
        .first()
        .typical
    )
    offset = lit(median_p1_ms) - col("quickest_ms")
    return producer_p1.withColumns(
        {"offset_ms": offset, "skewed": F.abs(offset) > tolerance_ms}
    )


def _active_seconds(messages: DataFrame, keys: list[str]) -> DataFrame:
    """Count messages ``sent`` per key and second, with the preceding idle seconds as ``pause``."""
    deduplicated = deduplicate_messages(
        messages, *keys, to_epoch("record_time", "s").alias("second")
    )
    per_second = materialize(
        deduplicated.groupBy(*keys, "second").agg(count("*").alias("sent"))
    )
    with_previous = with_running_aggregates(
        per_second, keys, ["second"], previous=max_before("second")
    )
    return with_previous.withColumn("pause", col("second") - col("previous") - 1).drop(
        "previous"
    )
