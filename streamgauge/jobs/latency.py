"""Jobs that measure latency across the whole sales topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, window

from streamgauge import storage
from streamgauge.functions.clock import WINDOW_SECONDS, throughput
from streamgauge.operators.percentiles import Distribution
from streamgauge.operators.sales import (
    parse_sales,
    parse_sales_with_latency,
    with_latency,
)
from streamgauge.operators.windows import (
    WINDOW_BOUND_COLUMNS,
    approximate_latency_metrics,
    flatten_window,
)
from streamgauge.schemas import MESSAGE_ID
from streamgauge.sources.feed import MAX_PER_TRIGGER, Source, StartPosition
from streamgauge.streaming import sinks
from streamgauge.streaming.progress_log import (
    CONTINUOUS_SAMPLE,
    MICRO_BATCH_SAMPLE,
    ProgressLog,
)
from streamgauge.streaming.runner import EVERY_100_MS, LIVE, Job, StreamRun, Trigger
from streamgauge.streaming.tables import BatchTable

_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, records bigint"
GLOBAL_WINDOW_SCHEMA = (
    f"{_WINDOW_SCHEMA}, p50_latency_ms bigint, p95_latency_ms bigint, p99_latency_ms bigint, "
    "avg_latency_ms double, throughput_rps double"
)
TREND_SCHEMA = (
    f"{_WINDOW_SCHEMA}, throughput_rps double, avg_latency_ms double, p95_ms bigint, p99_ms bigint, "
    "max_ms bigint"
)


def measure_global_latency(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    start: StartPosition = "latest",
    clock: str = "read_time",
    seconds: int = WINDOW_SECONDS,
    max_per_trigger: int | None = MAX_PER_TRIGGER,
    show: bool = False,
    trigger: Trigger = EVERY_100_MS,
) -> Job:
    """Measure throughput, mean latency and approximate percentiles, windowed on ``clock``.

    Windows never close, so no message is dropped as late. Each micro-batch writes a snapshot of all
    windows to ``windows``, which retains the last few, and prints it if ``show`` is set. The
    ``max_per_trigger`` limit only delays messages. Progress samples are written to ``progress``.
    """
    run = StreamRun(spark, output, trigger)
    sales = parse_sales(
        run.read(source, start, max_per_trigger=max_per_trigger), "event_time"
    )
    metrics = approximate_latency_metrics(with_latency(sales, clock), clock, seconds)
    windows = BatchTable(spark, f"{output}/windows", GLOBAL_WINDOW_SCHEMA)
    progress = ProgressLog(spark, f"{output}/progress", MICRO_BATCH_SAMPLE)
    sink = windows.sink(show, snapshots=True)
    return Job(run.start(metrics, sink, "complete", progress), windows.latest)


def compute_record_latency(
    messages: DataFrame, clock: Column | str = "record_time"
) -> DataFrame:
    """Return each message's sale fields and latency, using only projections."""
    return with_latency(parse_sales(messages, map_only=True), clock).select(
        *MESSAGE_ID,
        "order_id",
        "amount",
        "region",
        "event_time",
        "processing_time",
        "latency_ms",
    )


def measure_record_latency(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    start: StartPosition = "latest",
    clock: str = "record_time",
    trigger: Trigger = LIVE,
) -> Job:
    """Append each message and its latency to ``records`` as a JSON line.

    If the producer sets the record timestamp, the default ``clock`` excludes time spent in the
    broker and this job. With the ``CONTINUOUS`` trigger, supported by Kafka and paced load sources,
    tasks write the lines directly and a restart may duplicate one second of output. Progress
    samples are written to ``progress``.
    """
    run = StreamRun(spark, output, trigger)
    records = compute_record_latency(run.read(source, start), clock)
    folder = f"{output}/records"
    progress = ProgressLog(spark, f"{output}/progress", CONTINUOUS_SAMPLE)
    if trigger.continuous:
        line = to_json(struct("*"), sinks.JSON_OPTIONS)
        output_df = sinks.write_lines_from_tasks(records, line, folder)
        sink = sinks.discard
    else:
        output_df = records
        sink = sinks.json_lines_sink(folder)
    return Job(
        run.start(output_df, sink, progress=progress),
        lambda: storage.read_folder(spark, folder, records.schema, "json"),
    )


def track_latency_trend(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = 60,
    step_seconds: int = WINDOW_SECONDS,
    lateness: str | None = None,
    trigger: Trigger = LIVE,
) -> Job:
    """Track throughput and exact tail latency over a sliding window on read time.

    Sales are pre-aggregated by slide interval and latency, so only the counts, not the individual
    sales, are replicated across overlapping windows.
    """
    if seconds % step_seconds:
        raise ValueError("the window must be a whole number of steps long")
    run = StreamRun(spark, output, trigger)
    sales = parse_sales_with_latency(run.read(source)).select("read_time", "latency_ms")
    slide = f"{step_seconds} seconds"

    def build_sliding_histogram(df: DataFrame) -> DataFrame:
        step_counts = df.groupBy(window("read_time", slide), "latency_ms").count()
        grouped = step_counts.groupBy(
            window("window", f"{seconds} seconds", slide), "latency_ms"
        )
        return flatten_window(grouped.agg(F.sum("count").alias("records")))

    histogram = run.windowed(
        sales, "read_time", build_sliding_histogram, step_seconds, lateness
    )
    trend = BatchTable(spark, f"{output}/trend", TREND_SCHEMA)

    def write_window_metrics(closed_windows: DataFrame, batch_id: int) -> None:
        latencies = Distribution(
            closed_windows, WINDOW_BOUND_COLUMNS, "latency_ms", "records"
        )
        windows = latencies.summarize(
            records=latencies.count(),
            throughput_rps=throughput(latencies.count(), seconds),
            avg_latency_ms=latencies.mean(),
            **latencies.percentiles((95, 99)),
            max_ms=latencies.greatest(),
        )
        trend.write(windows, batch_id)

    return Job(
        run.start(histogram, sinks.foreach_batch_sink(write_window_metrics)), trend.read
    )
