"""Jobs that deduplicate and store messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    xxhash64,
)

from streamgauge.functions.clock import WINDOW_SECONDS, throughput, window_start
from streamgauge.schemas import MESSAGE_SCHEMA, MESSAGE_ID
from streamgauge.sources.feed import Source
from streamgauge.streaming import sinks
from streamgauge.streaming.runner import LIVE, Job, StreamRun, Trigger
from streamgauge.streaming.tables import BatchTable, DistinctTable

# Deduplication key: matching rows are copies of one send, regardless of partition or offset.
SEND_KEY = ("producer_id", "record_time", "payload")


def archive_messages(
    spark: SparkSession,
    sources: Sequence[Source],
    output: str,
    *,
    trigger: Trigger = LIVE,
) -> Job:
    """Write deduplicated raw messages to the ``archive`` table, partitioned by topic and date.

    The result is the archive's manifest: offsets and sizes per topic, date and partition.
    """
    run = StreamRun(spark, output, trigger)
    messages = reduce(DataFrame.unionByName, [run.read(source) for source in sources])
    # The key includes the record time because a recreated topic reuses its offsets.
    archive = DistinctTable(
        spark,
        f"{output}/archive",
        MESSAGE_SCHEMA,
        keys=["topic", *MESSAGE_ID, "record_time"],
        time="record_time",
        date="record_date",
        partition_by=["topic"],
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        archive.add(batch, lambda df: df.distinct())

    query = run.start(
        messages, sinks.foreach_batch_sink(write_batch, count_first=False)
    )
    return Job(query, lambda: build_manifest(archive.read()))


def build_manifest(archive: DataFrame) -> DataFrame:
    """Summarize message counts, offsets and payload sizes per topic, date and partition."""
    return archive.groupBy("topic", "record_date", "partition_id").agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(coalesce(length("payload"), lit(0))).alias("payload_bytes"),
        count_if(col("payload").isNull()).alias("null_payloads"),
    )


def drop_resends(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = WINDOW_SECONDS,
    trigger: Trigger = LIVE,
) -> Job:
    """Write the first copy of each send to ``clean``, dropping duplicates however late they arrive.

    The result compares received rows with distinct sends per record-time window.
    """
    run = StreamRun(spark, output, trigger)
    clean = DistinctTable(
        spark,
        f"{output}/clean",
        MESSAGE_SCHEMA,
        keys=SEND_KEY,
        time="record_time",
        date="record_date",
    )
    received = BatchTable(
        spark, f"{output}/received", "window_start timestamp, received bigint"
    )
    window = window_start("record_time", seconds).alias("window_start")

    def count_per_window(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(window).agg(count("*").alias(count_col))

    def deduplicate_sends(df: DataFrame) -> DataFrame:
        other_cols = [
            name for name in df.columns if name not in (*SEND_KEY, "read_time")
        ]
        # Group by the hash first so payloads are compared only when their hashes match.
        sends = df.groupBy(xxhash64(*SEND_KEY), *SEND_KEY)
        earliest = sends.agg(F.min(struct("read_time", *other_cols)).alias("first"))
        return earliest.select(*SEND_KEY, "first.*")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        time_range = clean.add(batch, deduplicate_sends)
        if time_range.days:
            received.write(count_per_window(batch, "received"), batch_id)

    def build_report() -> DataFrame:
        sends = clean.read().select(window, lit(1).alias("sends"))
        totals = (
            received.read()
            .unionByName(sends, allowMissingColumns=True)
            .groupBy("window_start")
            .agg(F.sum("received").alias("received"), F.sum("sends").alias("sends"))
        )
        # Exclude windows that are not yet in both tables, and rows with a null record time.
        return totals.dropna().withColumns(
            {
                "dropped": col("received") - col("sends"),
                "throughput_rps": throughput("sends", seconds),
            }
        )

    return Job(
        run.start(
            run.read(source), sinks.foreach_batch_sink(write_batch, count_first=False)
        ),
        build_report,
    )
