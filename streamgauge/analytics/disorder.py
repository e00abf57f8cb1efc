"""Analyze out-of-order events in a topic and the late data a watermark would drop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    try_subtract,
    xxhash64,
)

from streamgauge.functions.clock import WINDOW_SECONDS, to_epoch, window_end_ms
from streamgauge.operators.ordered import (
    BLOCK_WIDTH,
    block_of,
    max_before,
    with_running_aggregates,
)
from streamgauge.operators.records import deduplicate_messages
from streamgauge.operators.sales import parse_sales
from streamgauge.schemas import MESSAGE_ID

DELAYS_MS = (0, 500, 1000, 2000, 5000, 10_000, 60_000, 600_000)

_BLOCK = ("partition_id", "block")
_CROWDED_ROWS = 3 * BLOCK_WIDTH


def late_messages(
    messages: DataFrame, delay_ms: int = 2000, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return sales that miss their window, given a per-partition watermark delay of ``delay_ms``."""
    return (
        _with_prior_max_time(messages, seconds, "region", "amount")
        .withColumn("watermark_ms", _watermark(delay_ms))
        .filter("window_end_ms <= watermark_ms")
        .withColumn("late_by_ms", try_subtract("watermark_ms", "window_end_ms"))
        .drop("newest_ms")
    )


def sweep_watermark_delays(
    messages: DataFrame,
    delays_ms: Sequence[int] = DELAYS_MS,
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count late messages and affected windows for each candidate watermark delay."""
    late_cols = {delay: f"late_{index}" for index, delay in enumerate(delays_ms)}
    windows = (
        _with_prior_max_time(messages, seconds)
        .groupBy("window_end_ms")
        .agg(
            count("*").alias("messages"),
            *(
                count_if(col("window_end_ms") <= _watermark(d)).alias(late_cols[d])
                for d in late_cols
            ),
        )
    )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    delay_stats = [
        struct(
            lit(delay).cast("bigint").alias("delay_ms"),
            sum_or_zero("messages").alias("messages"),
            sum_or_zero(name).alias("late_messages"),
            try_divide(sum_or_zero(name), sum_or_zero("messages")).alias("late_share"),
            count_if(col(name) > 0).alias("windows_affected"),
        )
        for delay, name in late_cols.items()
    ]
    return windows.agg(array(*delay_stats).alias("outcomes")).select(inline("outcomes"))


def _with_prior_max_time(messages: DataFrame, seconds: int, *fields: str) -> DataFrame:
    """Return each message's event time, window end and the prior max event time in its partition.

    Rows are shuffled once, by offset block. Deduplication and the running max share a single sort
    per block. A seed row sorts first in each block and carries the max from earlier blocks.
    """
    block = block_of("msg_offset").alias("block")
    time_ms = coalesce("event_time", to_epoch("record_time")).alias("time_ms")
    rows = parse_sales(messages, *fields, "event_time").select(
        block, *MESSAGE_ID, *fields, time_ms
    )
    rows = _deduplicate_skewed_blocks(
        rows, messages.select("partition_id", block)
    ).repartition(*_BLOCK)
    # Both sides are co-partitioned, so the union needs no additional shuffle.
    seeded = rows.unionByName(
        _block_seed_rows(rows).repartition(*_BLOCK), allowMissingColumns=True
    )
    block_window = Window.partitionBy(*_BLOCK).orderBy(
        asc_nulls_first("msg_offset"), "time_ms"
    )
    prior_max_ms = F.max("time_ms").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deduplicate_messages(
            seeded, "block", "time_ms", *fields, "leads", within=_BLOCK
        )
        .withColumn("newest_ms", prior_max_ms)
        .filter(col("leads").isNull())
        .select(*MESSAGE_ID, *fields, "time_ms", "newest_ms")
        .withColumn("window_end_ms", window_end_ms("time_ms", seconds))
    )


def _deduplicate_skewed_blocks(rows: DataFrame, block_keys: DataFrame) -> DataFrame:
    """Deduplicate oversized blocks before the shuffle to avoid task skew.

    ``block_keys`` holds each row's block key, so blocks can be sized without reading payloads.
    """
    block_hash = xxhash64(*_BLOCK)
    skewed_blocks = (
        block_keys.groupBy(block_hash)
        .count()
        .filter(col("count") > _CROWDED_ROWS)
        .collect()
    )
    if not skewed_blocks:
        return rows
    is_skewed = block_hash.isin([block[0] for block in skewed_blocks])
    return rows.filter(~is_skewed).unionByName(rows.filter(is_skewed).distinct())


def _block_seed_rows(rows: DataFrame) -> DataFrame:
    """Build one seed row per block, with no offset and the max event time of all earlier blocks."""
    # Applying max_by to the full row lets Spark reuse the shuffle instead of reparsing the rows.
    block_max_ms = max_by(struct(*rows.columns), "time_ms")["time_ms"].alias("peak_ms")
    # The running aggregate reads the block maxima twice, so give them their own small shuffle.
    block_maxima = rows.groupBy(*_BLOCK).agg(block_max_ms).hint("rebalance", *_BLOCK)
    prior_maxima = with_running_aggregates(
        block_maxima, ["partition_id"], ["block"], time_ms=max_before("peak_ms")
    )
    return prior_maxima.select(*_BLOCK, "time_ms", lit(True).alias("leads"))


def _watermark(delay_ms: int) -> Column:
    return try_subtract("newest_ms", lit(delay_ms))
