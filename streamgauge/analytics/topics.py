"""Health metrics for a captured topic's offsets, partitions and consumer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from streamgauge.functions.clock import to_epoch, window_start
from streamgauge.functions.numbers import LONG_MIN
from streamgauge.operators.ordered import (
    last_before,
    min_before,
    with_running_aggregates,
    sum_before,
)
from streamgauge.operators.percentiles import Distribution
from streamgauge.operators.records import deduplicate_messages
from streamgauge.schemas import MESSAGE_ID
from streamgauge.storage import materialize


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report duplicate rows, offset gaps and out-of-order timestamps per partition."""
    deduplicated = messages.groupBy(*MESSAGE_ID, "record_time").agg(
        count("*").alias("copies")
    )
    message = struct("msg_offset", "record_time", "copies")
    with_previous = with_running_aggregates(
        deduplicated, ["partition_id"], ["msg_offset"], previous=last_before(message)
    )
    gap = coalesce(col("msg_offset") - col("previous.msg_offset") - 1, lit(0))
    return with_previous.groupBy("partition_id").agg(
        F.sum("copies").alias("stored_rows"),
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(gap > 0).alias("gaps"),
        F.sum(gap).alias("missing_offsets"),
        F.max(gap).alias("largest_gap"),
        count_if(col("record_time") < col("previous.record_time")).alias(
            "time_reversals"
        ),
    )


def find_stragglers(messages: DataFrame, factor: int = 2) -> DataFrame:
    """Compute the message count and median wait per minute and partition, and flag stragglers.

    A straggler's median wait is positive and exceeds ``factor`` times the topic's median.
    """
    waits = deduplicate_messages(
        messages,
        window_start("read_time", 60).alias("minute_start"),
        (to_epoch("read_time") - to_epoch("record_time")).alias("wait_ms"),
    )
    # Count each wait twice: in its partition, and under a null partition for the topic rollup.
    scoped = waits.withColumn("partition_id", explode(array("partition_id", lit(None))))
    wait_dist = Distribution.of(scoped, ["minute_start", "partition_id"], "wait_ms")
    medians = wait_dist.summarize(
        messages=wait_dist.count(), p50_wait_ms=wait_dist.percentile(50)
    )

    is_topic = col("partition_id").isNull()
    # After aggregation, each minute has only one row per topic partition.
    minute_window = Window.partitionBy("minute_start")
    topic_stats = F.max(when(is_topic, struct("messages", "p50_wait_ms"))).over(
        minute_window
    )
    partition_p50 = col("p50_wait_ms")
    topic_p50 = col("topic.p50_wait_ms")
    return (
        medians.withColumn("topic", topic_stats)
        .filter(~is_topic)
        .select(
            "minute_start",
            "partition_id",
            "messages",
            (col("messages") / col("topic.messages")).alias("share"),
            "p50_wait_ms",
            topic_p50.alias("topic_p50_wait_ms"),
            ((partition_p50 > 0) & (partition_p50 > factor * topic_p50)).alias(
                "straggler"
            ),
        )
    )


def group_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each consumer group's lag in every partition of the topics it has committed to.

    Committed offsets are unioned with the messages and each partition is scanned in descending
    offset order, so the work does not multiply by the number of groups.
    """
    partition_keys = ["topic", "partition_id"]
    commit_keys = ["group_name", *partition_keys]
    history = with_running_aggregates(
        commits, commit_keys, ["commit_id"], previous=last_before("next_offset")
    )
    committed_offsets = history.groupBy(*commit_keys).agg(
        max_by("next_offset", "commit_id").alias("committed_offset"),
        count_if(col("next_offset") < col("previous")).alias("rewinds"),
    )
    end_offsets = messages.groupBy(*partition_keys).agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )
    group_offsets = (
        commits.select("group_name", "topic")
        .distinct()
        .join(end_offsets, "topic")
        .join(committed_offsets, commit_keys, "left")
        .select(
            *partition_keys,
            coalesce("committed_offset", lit(LONG_MIN)).alias("msg_offset"),
            lit(0).alias("messages"),
            struct("group_name", "committed_offset", "end_offset", "rewinds").alias(
                "group"
            ),
        )
    )
    deduplicated = deduplicate_messages(messages, "topic", "record_time").withColumn(
        "messages", lit(1)
    )
    with_lag = with_running_aggregates(
        deduplicated.unionByName(materialize(group_offsets), allowMissingColumns=True),
        partition_keys,
        ["msg_offset", "messages"],
        descending=True,
        unread=sum_before("messages"),
        oldest_unread=min_before("record_time"),
    )
    return with_lag.filter("messages = 0").select(
        "group.group_name",
        *partition_keys,
        "group.committed_offset",
        "group.end_offset",
        "unread",
        "oldest_unread",
        coalesce("group.rewinds", lit(0)).alias("rewinds"),
    )
