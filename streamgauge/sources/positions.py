"""Resolve consumer starting offsets for each partition of a stored topic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, max_by, when

START_OFFSETS_SCHEMA = "partition_id bigint, start_offset bigint"


def get_latest_offsets(messages: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each partition's exclusive end offset, currently or at ``as_of`` if given."""
    is_available = lit(True) if as_of is None else col("read_time") < lit(as_of)
    end_offset = F.max(when(is_available, col("msg_offset"))) + 1
    return messages.groupBy("partition_id").agg(
        coalesce(end_offset, F.min("msg_offset")).alias("start_offset")
    )


def resolve_group_offsets(
    messages: DataFrame, commits: DataFrame, topic: str, offset_reset: str = "earliest"
) -> DataFrame:
    """Return per-partition resume offsets for each consumer group that committed to ``topic``.

    A group resumes from its last committed offset. If that is missing, expired or out of range,
    ``offset_reset`` selects the first offset (``earliest``) or the end offset (``latest``).
    """
    committed_offsets = (
        commits.filter(col("topic") == topic)
        .groupBy("topic", "group_name", "partition_id")
        .agg(max_by("next_offset", "commit_id").alias("saved"))
    )
    offset_bounds = messages.groupBy("partition_id").agg(
        first(lit(topic)).alias("topic"),
        F.min("msg_offset").alias("earliest"),
        (F.max("msg_offset") + 1).alias("latest"),
    )
    is_in_range = col("saved").between(col("earliest"), col("latest"))
    return (
        committed_offsets.select("topic", "group_name")
        .distinct()
        .join(offset_bounds, "topic")
        .join(committed_offsets, ["topic", "group_name", "partition_id"], "left")
        .select(
            "group_name",
            "partition_id",
            when(is_in_range, col("saved"))
            .otherwise(col(offset_reset))
            .alias("start_offset"),
        )
    )
