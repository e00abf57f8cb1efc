"""Queries on the integer key-value pairs in ``keyed_pairs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamgauge.analytics import sketches
from streamgauge.jobs import consumers, pairs
from streamgauge.plans.shared_sql import bounds
from streamgauge.sources.replay import Replay
from streamgauge.sources.tables import TableStream, read_table
from streamgauge.storage import create_scratch_folder
from streamgauge.streaming.runner import DRAIN_AND_CLOSE


def keyed_window_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the values per key over 5-second tumbling windows."""
    source = TableStream.named(data_dir, "keyed_pairs")
    scratch_dir = create_scratch_folder(spark, "pair-sums")
    return pairs.sum_pairs(spark, source, scratch_dir, trigger=DRAIN_AND_CLOSE).result()


KEYED_WINDOW_SUM_JOB_SQL = f"""
SELECT pair_key, {bounds("arrival_time")}, sum(pair_value)::BIGINT AS total
FROM keyed_pairs GROUP BY ALL"""


def replay_table_in_order(
    spark: SparkSession, data_dir: str, chunks: int = 5
) -> DataFrame:
    """Replay the pairs in arrival order and tag each with its micro-batch."""
    replay = Replay(
        read_table(spark, data_dir, "keyed_pairs"), ["arrival_time", "pair_id"], chunks
    )
    return consumers.record_batches(
        spark, replay, create_scratch_folder(spark, "replay")
    ).result()


def distinct_keys_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-minute and cumulative distinct key counts."""
    source = TableStream.named(data_dir, "keyed_pairs")
    scratch_dir = create_scratch_folder(spark, "key-counts")
    return pairs.estimate_distinct_keys(
        spark, source, scratch_dir, trigger=DRAIN_AND_CLOSE
    ).result()


def hot_keys_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for roughly 1% or more of the pairs."""
    return sketches.hot_keys(read_table(spark, data_dir, "keyed_pairs"))
