"""Jobs that aggregate, validate and count messages from the sales topic."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from streamgauge import storage
from streamgauge.functions.clock import WINDOW_SECONDS, from_epoch, to_epoch
from streamgauge.functions.payloads import decode
from streamgauge.operators.records import filter_above, split_malformed
from streamgauge.operators.sales import (
    LARGE_AMOUNT,
    parse_lenient,
    parse_sales,
    compute_regional_totals,
)
from streamgauge.operators.windows import per_window
from streamgauge.schemas import MESSAGE_ID
from streamgauge.sources.feed import Source, StartPosition
from streamgauge.streaming import sinks
from streamgauge.streaming.progress_log import ProgressLog
from streamgauge.streaming.runner import LIVE, Job, StreamRun, Trigger
from streamgauge.streaming.tables import BatchTable

_log = logging.getLogger(__name__)

WATERMARK_DELAY = "2 seconds"

TOTALS_SCHEMA = "region string, total_amount bigint, region_occurrence_count bigint"
_ORIGIN_SCHEMA = "partition_id bigint, msg_offset bigint, read_time timestamp"
VALID_SALE_SCHEMA = f"{_ORIGIN_SCHEMA}, region string, amount int, event_time bigint"
REJECT_SCHEMA = f"{_ORIGIN_SCHEMA}, payload binary, error string"
EVENT_WINDOW_SCHEMA = "window_start_ms bigint, window_end_ms bigint, records bigint"

_END_OF_YEAR_9999_MS = 253_402_300_799_999
_INPUT_COUNT_REPORT_SCHEMA = (
    "batchId bigint, observedMetrics struct<input: struct<received: bigint>>"
)


def keep_regional_totals(
    spark: SparkSession,
    source: Source,
    checkpoint: str,
    *,
    threshold: int = LARGE_AMOUNT,
    start: StartPosition = "earliest",
    show: bool = False,
    trigger: Trigger = LIVE,
) -> Job:
    """Maintain the per-region sum and count of sales above a threshold, across restarts.

    Each micro-batch writes a full snapshot to ``totals`` in the checkpoint directory and prints it
    if ``show`` is set. Only the last few snapshots are retained.
    """
    run = StreamRun(spark, checkpoint, trigger)
    large_sales = filter_above(
        parse_sales(run.read(source, start), "region", "amount"), "amount", threshold
    )
    totals = BatchTable(spark, f"{checkpoint}/totals", TOTALS_SCHEMA)
    sink = totals.sink(show, snapshots=True)
    return Job(
        run.start(compute_regional_totals(large_sales), sink, "complete"), totals.latest
    )


def quarantine_malformed(
    spark: SparkSession, source: Source, output: str, *, trigger: Trigger = LIVE
) -> Job:
    """Split the topic into ``sales`` and ``quarantine`` tables; the job's result is the latter.

    Every row is written to exactly one table. Rejected rows keep their raw payload and error.
    """
    run = StreamRun(spark, output, trigger)
    metadata_columns = (*MESSAGE_ID, "read_time")
    sale_columns = ("region", "amount", "event_time")
    rejected_payload = when(col("error").isNotNull(), col("payload")).alias("payload")
    parsed = parse_lenient(run.read(source)).select(
        *metadata_columns, *sale_columns, rejected_payload, "error"
    )
    sales = BatchTable(spark, f"{output}/sales", VALID_SALE_SCHEMA)
    quarantine = BatchTable(spark, f"{output}/quarantine", REJECT_SCHEMA)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = split_malformed(batch_df)
        sales.write(valid_df.drop("payload"), batch_id)
        quarantine.write(rejected_df.drop(*sale_columns), batch_id)

    return Job(
        run.start(parsed, sinks.foreach_batch_sink(route_batch)),
        lambda: quarantine.read().select(
            *metadata_columns, decode().alias("payload_text"), "error"
        ),
    )


def with_event_time(messages: DataFrame) -> DataFrame:
    """Add ``happened_at``: the event time, or the record time if it is null or out of range."""
    is_valid_time = col("event_time").between(0, _END_OF_YEAR_9999_MS)
    time_ms = when(is_valid_time, col("event_time")).otherwise(to_epoch("record_time"))
    return parse_sales(messages, "event_time").withColumn(
        "happened_at", from_epoch(time_ms)
    )


def count_by_event_time(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    disorder: str = WATERMARK_DELAY,
    seconds: int = WINDOW_SECONDS,
    min_batches: int = 4,
    trigger: Trigger = LIVE,
) -> Job:
    """Count sales per event-time window, keeping only open windows in state.

    Stored messages are replayed in read-time order over at least ``min_batches`` micro-batches,
    regardless of file layout, so a sale read within the watermark delay (``disorder``) is always
    counted.

    Once the watermark passes a window's end, the window is emitted and evicted, and its late rows
    are dropped. The reports under ``progress`` show drops per batch. When the input ends, the total
    is logged and written to the ``late`` table. It is exact unless reports were lost in a crash.
    """
    run = StreamRun(spark, output, trigger)
    messages = run.read(source, order_by=["read_time"], min_batches=min_batches)
    events = with_event_time(messages).select("happened_at")
    counts = run.windowed(
        events.observe("input", count("*").alias("received")),
        "happened_at",
        lambda df: per_window(df, "happened_at", seconds, records=count("*")),
        seconds,
        disorder,
    ).select(
        to_epoch("window_start").alias("window_start_ms"),
        to_epoch("window_end").alias("window_end_ms"),
        "records",
    )
    progress = ProgressLog(spark, f"{output}/progress")
    query = run.start(counts, sinks.files(f"{output}/windows"), progress=progress)
    if trigger.until == "closed" and not storage.exists(spark, f"{output}/late"):
        storage.write_whole(_count_late_rows(spark, output), f"{output}/late")
        _log.info(
            "late sales: %s", spark.read.parquet(f"{output}/late").first().asDict()
        )
    return Job(
        query,
        lambda: storage.read_folder(spark, f"{output}/windows", EVENT_WINDOW_SCHEMA),
    )


def _count_late_rows(spark: SparkSession, output: str) -> DataFrame:
    """Total the received, counted and dropped rows (Spark's metric counts partial aggregates)."""
    reports = storage.read_folder(
        spark, f"{output}/progress", _INPUT_COUNT_REPORT_SCHEMA, "json"
    )
    batch_counts = reports.groupBy("batchId").agg(
        F.max("observedMetrics.input.received").alias("received")
    )
    window_counts = storage.read_folder(spark, f"{output}/windows", EVENT_WINDOW_SCHEMA)
    totals = batch_counts.unionByName(window_counts, allowMissingColumns=True).agg(
        F.sum("received").alias("received"), F.sum("records").alias("counted")
    )
    return totals.fillna(0).withColumn("dropped", col("received") - col("counted"))
