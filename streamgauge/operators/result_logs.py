"""Parsing and aggregation of result lines from captured logs for reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    nullif,
    regexp_extract,
    split,
    struct,
    substring_index,
    try_divide,
    try_sum,
)

from streamgauge.functions.clock import WINDOW_SECONDS, parse_time, throughput, to_epoch
from streamgauge.functions.lines import RESULT_FIELDS, RESULT_LABEL
from streamgauge.operators.ordered import count_before, with_running_aggregates
from streamgauge.operators.records import add_pushdown_barrier
from streamgauge.storage import materialize

PREVIEW_WINDOWS = 5

_TYPE_PATTERNS = {
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "bigint": r"\d++",
    "double": r"\d++(?:\.\d++)?",
}
_RESULT_PATTERN = ", ".join(
    f"{name}={_TYPE_PATTERNS[sql_type]}" for name, sql_type in RESULT_FIELDS.items()
)
_SUBTASK_PATTERN = rf"\A{RESULT_LABEL}:(\d+)> "

# Report charts as (name, x-axis column, y-axis series).
CHARTS = (
    ("latency_percentiles", "window_start", ("p50", "p95", "p99")),
    ("throughput_vs_time", "window_start", ("throughput",)),
    ("avg_latency_vs_time", "window_start", ("avg_latency",)),
    ("throughput_vs_latency", "throughput", ("avg_latency",)),
)


def flag_result_lines(lines: DataFrame) -> DataFrame:
    """Add the fields of each line's first result, and set ``is_result`` if they are all valid."""
    pairs = lines.withColumn(
        "_pairs", split(regexp_extract("line", _RESULT_PATTERN, 0), ",")
    )
    field_exprs = {}
    for index, (name, sql_type) in enumerate(RESULT_FIELDS.items()):
        text = substring_index(get("_pairs", index), "=", -1)
        field_exprs[name] = (
            parse_time(text) if sql_type == "timestamp" else text.try_cast(sql_type)
        )
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in RESULT_FIELDS))
    parsed = add_pushdown_barrier(
        pairs.withColumns(field_exprs).drop("_pairs"), *field_exprs
    )
    return parsed.withColumn("is_result", is_complete)


def parse_results(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the subtask number, if present, and the seven typed result fields.

    Text surrounding a result is ignored. Unrelated and malformed lines are dropped.
    """
    subtask = regexp_extract("line", _SUBTASK_PATTERN, 1)
    return (
        flag_result_lines(lines)
        .filter("is_result")
        .select(
            *(name for name in lines.columns if name != "line"),
            nullif(subtask, lit("")).try_cast("bigint").alias("subtask"),
            *RESULT_FIELDS,
        )
    )


def weighted_latency() -> Column:
    """Return an aggregate for the mean latency of result lines, weighted by record count."""
    records = col("records").cast("double")
    return try_divide(F.sum(col("avg_latency_ms") * records), F.sum(records))


def rollup_windows(
    results: DataFrame, keys: Sequence[str] = ("log_id",), seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Aggregate the result lines of each window across regions.

    ``avg_latency``, ``p50``, ``p95`` and ``p99`` are unweighted means of the per-line values, not
    the window's true mean and percentiles. ``weighted_avg_latency`` is the true mean.
    """
    rollup = results.groupBy(*keys, "window_start").agg(
        count("*").alias("result_lines"),
        try_sum("records").alias("records"),
        avg("avg_latency_ms").alias("avg_latency"),
        avg("p50_ms").alias("p50"),
        avg("p95_ms").alias("p95"),
        avg("p99_ms").alias("p99"),
        weighted_latency().alias("weighted_avg_latency"),
        F.max("p99_ms").alias("worst_p99_ms"),
        F.sum(col("records").cast("double")).alias("throughput"),
    )
    return rollup.withColumn("throughput", throughput("throughput", seconds))


def materialize_log_windows(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Materialize the selected rollup columns per log and window, so lines are parsed only once."""
    windows = rollup_windows(parse_results(lines))
    return materialize(windows.select("log_id", "window_start", *columns))


def number_windows(windows: DataFrame, keys: Sequence[str] = ("log_id",)) -> DataFrame:
    """Add a 1-based ``window_no``, ordered by time within each key, to a materialized rollup."""
    numbered = with_running_aggregates(
        windows, keys, ["window_start"], window_no=count_before()
    )
    return numbered.withColumn("window_no", col("window_no") + 1)


def build_timeline(
    rollup: DataFrame, keys: Sequence[str] = ("log_id",), limit: int | None = None
) -> DataFrame:
    """Sort the rollup by time, optionally keeping only the first ``limit`` rows."""
    ordered = rollup.orderBy("window_start", *keys)
    return ordered if limit is None else ordered.limit(limit)


def build_chart_series(
    rollup: DataFrame, keys: Sequence[str] = ("log_id",)
) -> DataFrame:
    """Unpivot the rollup into chart points, one row per window, chart and series."""
    x_axes = {
        "window_start": to_epoch("window_start", "s").cast("double"),
        "throughput": col("throughput"),
    }
    points = [
        struct(
            lit(chart).alias("chart"),
            lit(series).alias("series"),
            col("window_start"),
            x_axes[x_col].alias("x"),
            col(series).alias("y"),
        )
        for chart, x_col, y_cols in CHARTS
        for series in y_cols
    ]
    return rollup.select(*keys, inline(array(*points)))
