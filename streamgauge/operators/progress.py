"""Parsing of streaming query progress from saved reports and polled logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by

from streamgauge.functions.clock import parse_instant
from streamgauge.functions.payloads import get_json_field, strict_cast
from streamgauge.operators.ordered import (
    last_before,
    with_running_aggregates,
    sum_before,
)
from streamgauge.operators.records import JSON, add_pushdown_barrier, with_json_fields
from streamgauge.storage import materialize

REPORT_KEY = ("run_id", "batch_id", "batch_time")

# Column name -> (JSON path, SQL type) of the report field. Continuous runs have only the rates.
RATE_FIELDS = {
    "num_input_rows": ("numInputRows", "bigint"),
    "input_rows_per_second": ("inputRowsPerSecond", "double"),
    "processed_rows_per_second": ("processedRowsPerSecond", "double"),
}
DURATION_FIELDS = {
    "batch_duration_ms": ("batchDuration", "bigint"),
    "scheduler_delay_ms": ("durationMs.schedulerDelay", "bigint"),
    "processing_delay_ms": ("durationMs.processingDelay", "bigint"),
    "total_duration_ms": ("durationMs.totalDuration", "bigint"),
    "trigger_execution_ms": ("durationMs.triggerExecution", "bigint"),
    "add_batch_ms": ("durationMs.addBatch", "bigint"),
}
_SHARED_NAMES = ("timestamp", "batchId", *(path for path, _ in RATE_FIELDS.values()))
_POLL_NAMES = (*_SHARED_NAMES, "batchDurationMs")
_REPORT_NAMES = (
    *_SHARED_NAMES,
    "id",
    "runId",
    "batchDuration",
    "durationMs",
    "stateOperators",
    "sources",
)


def report_value(path: str, sql_type: str | None = None) -> Column:
    """Extract a report field as ``sql_type`` (null on type mismatch), or as JSON by default."""
    name, _, nested_path = path.partition(".")
    value = (
        get_json_field(col(JSON)[name], nested_path) if nested_path else col(JSON)[name]
    )
    return value if sql_type is None else strict_cast(value, sql_type)


def metrics(*names: str) -> dict[str, Column]:
    """Return the named rate and duration columns, for :func:`deduplicate_reports`."""
    field_specs = RATE_FIELDS | DURATION_FIELDS
    return {name: report_value(*field_specs[name]) for name in names}


def parse_reports(
    reports: DataFrame, columns: Mapping[str, Column], batched_only: bool = True
) -> DataFrame:
    """Return ``report_id``, the key and ``columns`` for each well-formed report with a timestamp.

    ``batched_only`` also requires a batch ID, which excludes reports from continuous runs.
    """
    key_exprs = {
        "run_id": report_value("runId", "string"),
        "batch_id": report_value("batchId", "bigint"),
        "batch_time": parse_instant(report_value("timestamp", "string")),
    }
    keyed = add_pushdown_barrier(
        with_json_fields(reports, col("report"), _REPORT_NAMES).withColumns(key_exprs),
        *key_exprs,
    )
    predicate = "batch_time IS NOT NULL" + (
        " AND batch_id IS NOT NULL" if batched_only else ""
    )
    return keyed.filter(predicate).select(
        "report_id",
        *REPORT_KEY,
        *(column.alias(name) for name, column in columns.items()),
    )


def first_saved(parsed: DataFrame) -> DataFrame:
    """Deduplicate parsed reports by key, keeping the one with the lowest ``report_id``."""
    value_cols = [
        name for name in parsed.columns if name not in ("report_id", *REPORT_KEY)
    ]
    return parsed.groupBy(*REPORT_KEY).agg(
        *(min_by(n, "report_id").alias(n) for n in value_cols)
    )


def deduplicate_reports(reports: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Return one row per run, batch ID and time, with ``columns`` built by :func:`report_value`."""
    return first_saved(parse_reports(reports, columns))


def deduplicate_polls(lines: DataFrame) -> DataFrame:
    """Keep the first occurrence of each polled progress sample, with its count in ``polls``."""
    key_exprs = {
        "sample_time": parse_instant(report_value("timestamp", "string")),
        "batch_id": report_value("batchId", "bigint"),
    }
    metric_exprs = metrics(*RATE_FIELDS)
    metric_exprs["batch_duration_ms"] = report_value("batchDurationMs", "bigint")
    return (
        add_pushdown_barrier(
            with_json_fields(lines, col("line"), _POLL_NAMES).withColumns(key_exprs),
            *key_exprs,
        )
        .filter(col("sample_time").isNotNull())
        .withColumns(metric_exprs)
        .groupBy("log_id", "sample_time", "batch_id")
        .agg(
            F.min("line_no").alias("line_no"),
            *(min_by(name, "line_no").alias(name) for name in metric_exprs),
            count("*").alias("polls"),
        )
        .withColumn("mode", expr("if(batch_id IS NULL, 'continuous', 'micro_batch')"))
    )


def assign_run_numbers(lines: DataFrame) -> DataFrame:
    """Deduplicate samples and add a ``run_no`` identifying each run appended to the same log.

    A new run starts when the mode changes or the batch ID decreases.
    """
    is_batched = col("batch_id").isNotNull()
    lagged = with_running_aggregates(
        materialize(deduplicate_polls(lines)),
        ["log_id"],
        ["line_no"],
        was_batched=last_before(is_batched),
        previous_batch=last_before("batch_id"),
    )
    batch_id_decreased = coalesce(col("batch_id") < col("previous_batch"), lit(False))
    run_start_flag = (
        ~col("was_batched").eqNullSafe(is_batched) | batch_id_decreased
    ).cast("bigint")
    flagged = lagged.withColumn("starts", run_start_flag).drop(
        "was_batched", "previous_batch"
    )
    with_run_counts = with_running_aggregates(
        materialize(flagged), ["log_id"], ["line_no"], earlier_runs=sum_before("starts")
    )
    return with_run_counts.select(
        "log_id",
        "line_no",
        (col("earlier_runs") + col("starts")).alias("run_no"),
        "mode",
        "sample_time",
        "batch_id",
        *RATE_FIELDS,
        "batch_duration_ms",
        "polls",
    )
