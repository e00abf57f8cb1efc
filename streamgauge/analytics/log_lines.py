"""Line-level analysis of captured result logs: classification, subtask skew and tracebacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    ltrim,
    split,
    try_divide,
    try_sum,
    when,
)

from streamgauge.functions.lines import SKIPPED_MESSAGE_PREFIX
from streamgauge.operators.ordered import (
    last_before,
    max_before,
    with_running_aggregates,
)
from streamgauge.operators.result_logs import flag_result_lines, parse_results
from streamgauge.storage import materialize

TRACEBACK_HEADER = "Traceback (most recent call last):"
_EMPTY_WINDOW = r"window_start=\d+, window_end=\d+, records=0"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a ``kind`` column indicating why reports include or skip each line."""
    line = col("line")
    kind = (
        when(col("is_result"), "result")
        .when(line.rlike(_EMPTY_WINDOW), "empty_window")
        .when(line.startswith(SKIPPED_MESSAGE_PREFIX), "skipped_event")
        .when(line.contains("window_start="), "damaged_result")
        .when(line.rlike(r"\A[ \t\r]*+\z"), "blank")
        .otherwise("other")
    )
    return flag_result_lines(lines).select(*lines.columns, kind.alias("kind"))


def count_kinds(partial_counts: DataFrame) -> DataFrame:
    """Sum partial line counts by log and kind, and compute each kind's share of its log."""
    kind_counts = partial_counts.groupBy("log_id", "kind").agg(
        F.sum("line_count").alias("line_count"),
        F.min("first_line_no").alias("first_line_no"),
        F.max("last_line_no").alias("last_line_no"),
    )
    share = col("line_count") / F.sum("line_count").over(Window.partitionBy("log_id"))
    return kind_counts.select(
        "log_id",
        "kind",
        "line_count",
        share.alias("share"),
        "first_line_no",
        "last_line_no",
    )


def subtask_skew(lines: DataFrame) -> DataFrame:
    """Compute each reporting subtask's share of its log's records and its weighted mean latency."""
    records = col("records")
    subtasks = (
        parse_results(lines)
        .groupBy("log_id", "subtask", "window_start")
        .agg(
            count("*").alias("result_lines"),
            try_sum(records).alias("records"),
            F.sum(col("avg_latency_ms") * records).alias("latency_sum"),
        )
        .filter("subtask IS NOT NULL")
        .groupBy("log_id", "subtask")
        .agg(
            F.sum("result_lines").alias("result_lines"),
            count("*").alias("windows"),
            try_sum(records).alias("records"),
            F.sum("latency_sum").alias("latency_sum"),
        )
    )
    # Window partitions are small: after aggregation, each log has one row per subtask.
    log_window = Window.partitionBy("log_id")
    share = try_divide(records, F.sum(records.cast("double")).over(log_window))
    return subtasks.withColumns(
        {
            "share": share,
            "load_ratio": share * count("*").over(log_window),
            "weighted_avg_latency": try_divide("latency_sum", records),
        }
    ).drop("latency_sum")


def find_tracebacks(lines: DataFrame) -> DataFrame:
    """Extract each traceback's frame count, its error, and the latest window reported before it.

    Only a few flags per line are shuffled. The error text is joined back afterwards.
    """
    line = col("line")
    flags = flag_result_lines(lines).select(
        "log_id",
        "line_no",
        (line == TRACEBACK_HEADER).alias("is_header"),
        line.startswith(" ").alias("indented"),
        line.startswith("  File ").alias("is_frame"),
        when(col("is_result"), col("window_start")).alias("window_start"),
    )
    is_header = col("is_header")
    line_no = col("line_no")
    with_context = with_running_aggregates(
        materialize(flags),
        ["log_id"],
        ["line_no"],
        under_header=last_before(when(~col("indented"), is_header)),
        header_line_no=max_before(when(is_header, line_no)),
        last_window=max_before("window_start"),
    )
    start_line_no = when(is_header, line_no).otherwise(col("header_line_no"))
    tracebacks = materialize(
        with_context.filter(is_header | col("under_header"))
        .groupBy("log_id", start_line_no.alias("start_line_no"))
        .agg(
            count_if("is_frame").alias("frames"),
            F.max(when(~is_header & ~col("indented"), line_no)).alias("line_no"),
            F.max(when(is_header, col("last_window"))).alias("last_window"),
        )
    )
    with_error = lines.join(tracebacks, ["log_id", "line_no"])
    truncated = tracebacks.filter(line_no.isNull())
    error_parts = split(line, ":", 2)
    return with_error.unionByName(truncated, allowMissingColumns=True).select(
        "log_id",
        "start_line_no",
        "frames",
        get(error_parts, 0).alias("error_type"),
        ltrim(get(error_parts, 1)).alias("error_message"),
        "last_window",
    )
