"""Jobs that build and persist reports from captured result logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide, try_sum, when

from streamgauge.analytics.log_lines import classify_lines, count_kinds
from streamgauge.functions.clock import WINDOW_SECONDS, throughput
from streamgauge.operators.result_logs import (
    PREVIEW_WINDOWS,
    build_chart_series,
    number_windows,
    parse_results,
    rollup_windows,
)
from streamgauge.sources.feed import Source
from streamgauge.sources.logs import read_logs
from streamgauge.storage import materialize
from streamgauge.streaming import sinks
from streamgauge.streaming.runner import LIVE, Job, StreamRun, Trigger
from streamgauge.streaming.tables import BatchTable, TimeSpan, UpsertTable

_MEASURES = (
    "records",
    "avg_latency",
    "p50",
    "p95",
    "p99",
    "weighted_avg_latency",
    "throughput",
)
LOADED_LINE_SCHEMA = (
    "log_id bigint, line_no bigint, window_start timestamp, records bigint, "
    "avg_latency_ms double, p99_ms bigint"
)
WINDOW_SUMS_SCHEMA = (
    "window_start timestamp, logs bigint, result_lines bigint, records bigint, latency_sum double, "
    "weighted_sum double, worst_p99_ms bigint"
)


def report_on_logs(
    spark: SparkSession,
    paths: Sequence[str],
    output: str,
    *,
    seconds: int = WINDOW_SECONDS,
    show: bool = False,
) -> DataFrame:
    """Build a report from any number of text logs; see :func:`report_on_lines`."""
    lines = read_logs(spark, paths, numbered=False)
    return report_on_lines(lines, output, log="log_path", seconds=seconds, show=show)


def report_on_lines(
    lines: DataFrame,
    output: str,
    *,
    log: str = "log_id",
    seconds: int = WINDOW_SECONDS,
    show: bool = False,
) -> DataFrame:
    """Aggregate result lines by log and window, skipping noise and malformed lines.

    Writes three new tables: ``report`` (ordered by log and window), ``preview`` (the first five
    windows of each log, printed if ``show`` is set) and ``charts`` (points partitioned by chart).
    """
    rollup = rollup_windows(parse_results(lines), [log], seconds)
    numbered = number_windows(
        materialize(rollup.select(log, "window_start", *_MEASURES)), [log]
    )
    columns = (log, "window_start", "window_no", *_MEASURES)
    ordered = numbered.select(*columns).orderBy(log, "window_no")
    ordered.write.parquet(f"{output}/report")

    report = lines.sparkSession.read.schema(ordered.schema).parquet(f"{output}/report")
    preview = report.filter(col("window_no") <= PREVIEW_WINDOWS)
    preview.write.parquet(f"{output}/preview")
    build_chart_series(report, [log]).write.parquet(
        f"{output}/charts", partitionBy="chart"
    )
    if show:
        print("\t".join(preview.columns))
        sinks.print_rows(preview.orderBy(log, "window_no"))
    return report


def audit_lines(lines: DataFrame, output: str) -> DataFrame:
    """Count each log's lines by kind and write malformed result lines to ``quarantine``."""
    is_malformed = col("kind") == "damaged_result"
    # Each malformed line gets its own group, so one pass yields both the counts and those lines.
    line_counts = materialize(
        classify_lines(lines)
        .groupBy(
            "log_id",
            "kind",
            when(is_malformed, struct("line_no", "line")).alias("damage"),
        )
        .agg(
            count("*").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )
    line_counts.filter(is_malformed).select("log_id", "damage.*").write.parquet(
        f"{output}/quarantine"
    )
    return count_kinds(line_counts)


class MergedReport:
    """A persisted report across all logs, updated incrementally from batches of lines.

    New result lines are first appended to a ledger and then added to the per-window sums.
    Previously loaded lines are never parsed or aggregated again: only their keys are looked up,
    and only within the batch's time range. If an interruption leaves a ledger batch unmerged, the
    next load merges it.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, seconds: int = WINDOW_SECONDS
    ):
        self._ledger = BatchTable(
            spark, f"{base_path}/loaded_lines", LOADED_LINE_SCHEMA
        )
        self._sums = UpsertTable(
            spark, f"{base_path}/report", WINDOW_SUMS_SCHEMA, ["window_start"]
        )
        self._seconds = seconds

    def load(self, lines: DataFrame) -> None:
        """Merge a batch of lines idempotently, skipping lines that are already loaded."""
        columns = (
            "log_id",
            "line_no",
            "window_start",
            "records",
            "avg_latency_ms",
            "p99_ms",
        )
        results = materialize(parse_results(lines).select(*columns).distinct())
        if not results.isEmpty():
            span = TimeSpan.of(results, "window_start")
            loaded_lines = self._ledger.read().filter(span.covers("window_start"))
            new_lines = results.join(loaded_lines, ["log_id", "line_no"], "left_anti")
            self._ledger.write(new_lines, len(self._ledger.batch_ids()))
        for batch_id in range(
            len(self._sums.changes.batch_ids()), len(self._ledger.batch_ids())
        ):
            self._sums.merge(self._revised_sums(batch_id), batch_id)

    def read(self) -> DataFrame:
        """Return the report, with one row per window."""
        return self._sums.read().select(
            "window_start",
            "logs",
            "result_lines",
            "records",
            throughput("records", self._seconds).alias("throughput"),
            (col("latency_sum") / col("result_lines")).alias("avg_latency"),
            try_divide("weighted_sum", "records").alias("weighted_avg_latency"),
            "worst_p99_ms",
        )

    def _revised_sums(self, batch_id: int) -> DataFrame:
        lines = self._ledger.read([batch_id])
        in_time_range = TimeSpan.of(lines, "window_start").covers("window_start")
        previous_lines = self._ledger.read(range(batch_id)).filter(in_time_range)
        counted_logs = previous_lines.select(
            "window_start", "log_id", lit(0).alias("logs")
        ).distinct()
        increments = (
            lines.groupBy("window_start", "log_id")
            .agg(
                count("*").alias("result_lines"),
                try_sum("records").alias("records"),
                F.sum("avg_latency_ms").alias("latency_sum"),
                F.sum(col("avg_latency_ms") * col("records")).alias("weighted_sum"),
                F.max("p99_ms").alias("worst_p99_ms"),
            )
            .join(counted_logs, ["window_start", "log_id"], "left")
            .fillna(1, ["logs"])
        )
        sum_columns = ("logs", "result_lines", "records", "latency_sum", "weighted_sum")
        return (
            increments.unionByName(
                self._sums.read().filter(in_time_range), allowMissingColumns=True
            )
            .groupBy("window_start")
            .agg(
                *(try_sum(name).alias(name) for name in sum_columns),
                F.max("worst_p99_ms").alias("worst_p99_ms"),
                count("log_id").alias("additions"),
            )
            .filter("additions > 0")
            .drop("additions")
        )


def keep_merged_report(
    spark: SparkSession, source: Source, output: str, *, trigger: Trigger = LIVE
) -> Job:
    """Load each micro-batch of a stream of log lines into a :class:`MergedReport`."""
    run = StreamRun(spark, output, trigger)
    report = MergedReport(spark, output)
    sink = sinks.foreach_batch_sink(lambda lines, batch_id: report.load(lines))
    return Job(run.start(run.read(source), sink), report.read)
