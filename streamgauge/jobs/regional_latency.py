"""Exact latency per region and window, written as text lines into one folder per run.

The streaming state is a latency histogram distributed across all state stores. Percentiles are
computed from it when a window closes, so a hot region's sales are never shuffled to a single task.
Malformed messages bypass the state and are written by the batch that reads them.
"""

from __future__ import annotations

import math
import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    format_string,
    lit,
    spark_partition_id,
)

from streamgauge.functions.clock import (
    WINDOW_SECONDS,
    from_epoch,
    to_epoch,
    wall_clock_ms,
)
from streamgauge.functions.lines import (
    RESULT_FIELDS,
    RESULT_LABEL,
    format_skipped_message,
    window_line,
)
from streamgauge.functions.payloads import decode
from streamgauge.operators.records import split_malformed
from streamgauge.operators.result_logs import (
    parse_results,
    rollup_windows,
    build_timeline,
)
from streamgauge.operators.sales import parse_lenient, with_latency
from streamgauge.operators.windows import exact_latency_metrics, window_histogram
from streamgauge.schemas import MESSAGE_ID
from streamgauge.sources.feed import Source, StartPosition
from streamgauge.sources.logs import read_logs
from streamgauge.streaming import sinks
from streamgauge.streaming.runner import LIVE, DRAIN_AND_CLOSE, Job, StreamRun, Trigger
from streamgauge.streaming.tables import BatchTable

OUTPUT_ROOT = "latency_output"
# Maximum number of rejected messages printed per batch. All of them are still stored.
MAX_SHOWN_REJECTS = 1000

_REJECT_COLUMNS = (*MESSAGE_ID, "payload", "error")
_METRICS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RESULT_FIELDS.items()
)
WINDOW_SCHEMA = f"region string, {_METRICS_SCHEMA}, line string, emitted_at timestamp"
REJECT_SCHEMA = "partition_id bigint, msg_offset bigint, payload binary, error string, copies bigint"


class RunFolder:
    """One run's output. Reading it as text returns only result lines; other tables are hidden."""

    def __init__(self, spark: SparkSession, path: str, show: bool = False):
        self.path = path
        self.lines = BatchTable(spark, path, "line string", "text")
        self.windows = BatchTable(spark, f"{path}/_windows", WINDOW_SCHEMA)
        self.rejects = BatchTable(spark, f"{path}/_rejects", REJECT_SCHEMA)
        self._show = show

    def emit(self, batch: DataFrame, batch_id: int) -> None:
        """Write a batch's rejected messages and the metrics for the windows it closed."""
        closed_windows, rejects = split_malformed(batch, "error")
        n_closed, n_rejects = batch.agg(count("records"), count("error")).first()
        if n_rejects:
            self._emit_rejects(rejects, batch_id)
        if n_closed:
            self._emit_windows(closed_windows, batch_id)

    def _emit_rejects(self, rejects: DataFrame, batch_id: int) -> None:
        reject_counts = rejects.groupBy(*_REJECT_COLUMNS).agg(
            count("*").alias("copies")
        )
        self.rejects.write(reject_counts, batch_id)
        if self._show:
            log_lines = self.rejects.read([batch_id]).select(
                format_skipped_message(decode(), "error")
            )
            sinks.print_rows(log_lines.limit(MAX_SHOWN_REJECTS))

    def _emit_windows(self, closed_windows: DataFrame, batch_id: int) -> None:
        metrics = exact_latency_metrics(closed_windows, ["region"])
        now = from_epoch(lit(time.time_ns() // 1_000_000))
        results = metrics.withColumns({"line": window_line(), "emitted_at": now})
        self.windows.write(results, batch_id)
        self.lines.write(self.windows.read([batch_id]).select("line"), batch_id)
        if self._show:
            prefixed_line = format_string(
                f"{RESULT_LABEL}:%d> %s", spark_partition_id() + 1, "line"
            )
            sinks.print_rows(self.lines.read([batch_id]).select(prefixed_line))


def measure_regional_latency(
    spark: SparkSession,
    source: Source,
    output_root: str = OUTPUT_ROOT,
    *,
    group: str | None = None,
    start: StartPosition = "earliest",
    clock: str = "read_time",
    seconds: int = WINDOW_SECONDS,
    lateness: str | None = None,
    on_wall_clock: bool = False,
    per_record_clock: bool = False,
    resume: str | None = None,
    show: bool = False,
    trigger: Trigger = LIVE,
) -> Job:
    """Report count, mean and exact latency percentiles per region, once as each window closes.

    Each run writes to a new folder ``output_root/yyyyMMdd_HHmmss``, unless ``resume`` names an
    earlier one. Malformed messages are quarantined with their errors. ``show`` also prints the lines.

    Latency and windows use the ``clock`` column, which is wall-clock time for a live source. With
    ``on_wall_clock``, stored messages are also windowed by processing time. A processing-time
    window closes shortly after its end even if the topic is idle.

    A micro-batch reads the wall clock once, at its start. With ``per_record_clock``, latency uses
    the executor's clock as each sale is parsed, so it includes the batch's own execution time.
    """
    path = (
        f"{output_root}/{resume}"
        if resume
        else sinks.create_run_folder(spark, output_root)
    )
    run = StreamRun(spark, path, trigger)
    sales, rejects = split_malformed(
        parse_lenient(run.read(source, start, group), clock)
    )
    handled_at = from_epoch(wall_clock_ms()) if per_record_clock else col(clock)
    sales_with_latency = with_latency(
        sales.withColumn("handled_at", handled_at), "handled_at", clamp=True
    )
    window_time = current_timestamp() if on_wall_clock else col(clock)
    histogram = run.windowed(
        sales_with_latency.select(window_time.alias(clock), "region", "latency_ms"),
        clock,
        lambda df: window_histogram(df, clock, seconds, ["region"]),
        seconds,
        "0 seconds" if on_wall_clock else lateness,
        heartbeat=on_wall_clock,
    )
    folder = RunFolder(spark, path, show)
    output_df = histogram.unionByName(
        rejects.select(*_REJECT_COLUMNS), allowMissingColumns=True
    )
    return Job(
        run.start(output_df, sinks.foreach_batch_sink(folder.emit)), folder.windows.read
    )


def measure_until_idle(
    spark: SparkSession,
    source: Source,
    output_root: str = OUTPUT_ROOT,
    *,
    seconds: int = WINDOW_SECONDS,
    every: str | None = None,
    show: bool = False,
) -> DataFrame:
    """Measure in processing time until the source is idle and the watermark passes its last window.

    Batches run back to back or at the trigger interval ``every``, which throttles a replay.
    ``close_delay_ms`` in the result is the delay between a window's end and its emission.
    """
    trigger = Trigger(every)
    job = measure_regional_latency(
        spark,
        source,
        output_root,
        seconds=seconds,
        on_wall_clock=True,
        show=show,
        trigger=trigger,
    )
    last_window_end = -math.inf

    def is_idle() -> bool:
        nonlocal last_window_end
        watermark = -math.inf
        for report in job.query.recentProgress:
            times = {
                k: datetime.fromisoformat(t).timestamp()
                for k, t in report.eventTime.items()
            }
            if report.sources[0].numInputRows:
                last_window_end = (times["max"] // seconds + 1) * seconds
            watermark = times["watermark"]
        return watermark > last_window_end

    job.stop_when(is_idle)
    delay = to_epoch("emitted_at") - to_epoch("window_end")
    return job.result().withColumn("close_delay_ms", delay)


def measure_and_report(
    spark: SparkSession,
    source: Source,
    output_root: str = OUTPUT_ROOT,
    *,
    group: str | None = None,
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Measure latency until the topic is drained, then build a report from the saved result lines.

    The report has one row per window and is saved in time order as ``_report`` in the run's folder.
    """
    path = sinks.create_run_folder(spark, output_root)
    measure_regional_latency(
        spark,
        source,
        output_root,
        group=group,
        seconds=seconds,
        resume=path.rpartition("/")[2],
        trigger=DRAIN_AND_CLOSE,
    )
    results = parse_results(read_logs(spark, path, numbered=False))
    report = rollup_windows(results, keys=(), seconds=seconds).select(
        "window_start",
        col("result_lines").alias("regions"),
        "records",
        "avg_latency",
        "p50",
        "p95",
        "p99",
        "throughput",
    )
    build_timeline(report, keys=()).write.parquet(f"{path}/_report/windows")
    return spark.read.schema(report.schema).parquet(f"{path}/_report/windows")
