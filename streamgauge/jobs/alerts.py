"""Alerts for periods in which a region's tail latency stays above a threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from streamgauge.functions.clock import WINDOW_SECONDS, to_epoch
from streamgauge.operators.ordered import with_running_aggregates, sum_before
from streamgauge.operators.sales import parse_sales_with_latency
from streamgauge.operators.windows import exact_latency_metrics, window_histogram
from streamgauge.sources.feed import Source
from streamgauge.storage import materialize
from streamgauge.streaming import sinks
from streamgauge.streaming.runner import LIVE, Job, StreamRun, Trigger
from streamgauge.streaming.tables import BatchTable

LATENCY_LIMIT_MS = 2000
EPISODE_SCHEMA = (
    "region string, episode_start timestamp, episode_end timestamp, windows bigint, "
    "records bigint, worst_p99_ms bigint"
)


def alert_on_breaches(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    limit_ms: int = LATENCY_LIMIT_MS,
    min_windows: int = 2,
    seconds: int = WINDOW_SECONDS,
    lateness: str | None = None,
    trigger: Trigger = LIVE,
) -> Job:
    """Append to ``alerts`` each episode of consecutive regional windows with p99 over the limit.

    An episode alerts once, as soon as the next window closes without a breach, even if that window
    is empty. Until then it is persisted in the ``episodes`` table across batches and restarts.
    """
    run = StreamRun(spark, output, trigger)
    histogram = run.windowed(
        parse_sales_with_latency(run.read(source)).select(
            "read_time", "region", "latency_ms"
        ),
        "read_time",
        lambda sales: window_histogram(sales, "read_time", seconds, ["region"]),
        seconds,
        lateness,
    )
    episodes = BatchTable(
        spark, f"{output}/episodes", f"{EPISODE_SCHEMA}, ongoing boolean"
    )
    alerts = BatchTable(spark, f"{output}/alerts", EPISODE_SCHEMA)

    def read_open_episodes(batch_id: int) -> DataFrame:
        previous_ids = [n for n in episodes.batch_ids() if n < batch_id][-1:]
        return episodes.read(previous_ids).filter("ongoing").drop("ongoing")

    def is_ongoing(batch_id: int) -> Column:
        return to_epoch("episode_end") + seconds * 1000 > run.closed_until_ms(batch_id)

    def write_episodes_and_alerts(current_episodes: DataFrame, batch_id: int) -> None:
        episodes.write(
            current_episodes.withColumn("ongoing", is_ongoing(batch_id)), batch_id
        )
        ended = episodes.read([batch_id]).filter("NOT ongoing").drop("ongoing")
        alerts.write(ended.filter(col("windows") >= min_windows), batch_id)

    def update_episodes(closed_windows: DataFrame, batch_id: int) -> None:
        unmerged = read_open_episodes(batch_id).unionByName(
            find_breaches(closed_windows, limit_ms)
        )
        write_episodes_and_alerts(merge_adjacent_episodes(unmerged, seconds), batch_id)

    def close_expired(empty_batch: DataFrame, batch_id: int) -> None:
        if not read_open_episodes(batch_id).filter(~is_ongoing(batch_id)).isEmpty():
            write_episodes_and_alerts(read_open_episodes(batch_id), batch_id)

    return Job(
        run.start(
            histogram, sinks.foreach_batch_sink(update_episodes, if_empty=close_expired)
        ),
        alerts.read,
    )


def find_breaches(histogram: DataFrame, limit_ms: int) -> DataFrame:
    """Return each regional window whose p99 exceeds the limit as a single-window episode."""
    windows = exact_latency_metrics(histogram, ["region"]).filter(
        col("p99_ms") > limit_ms
    )
    return windows.select(
        "region",
        col("window_start").alias("episode_start"),
        col("window_end").alias("episode_end"),
        lit(1).cast("bigint").alias("windows"),
        "records",
        col("p99_ms").alias("worst_p99_ms"),
    )


def merge_adjacent_episodes(episodes: DataFrame, seconds: int) -> DataFrame:
    """Merge contiguous episodes within each region."""
    with_prior_windows = with_running_aggregates(
        materialize(episodes),
        ["region"],
        ["episode_start"],
        before=sum_before("windows"),
    )
    # Gaps and islands: the start minus the duration of earlier episodes is constant until a gap.
    island_key = to_epoch("episode_start", "s") - col("before") * seconds
    merged = with_prior_windows.groupBy("region", island_key.alias("series")).agg(
        F.min("episode_start").alias("episode_start"),
        F.max("episode_end").alias("episode_end"),
        F.sum("windows").alias("windows"),
        F.sum("records").alias("records"),
        F.max("worst_p99_ms").alias("worst_p99_ms"),
    )
    return merged.drop("series")
