"""Streaming query health metrics from saved progress reports and polled progress logs.

Values come from external JSON, so 64-bit overflow yields null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    get,
    lit,
    map_values,
    map_zip_with,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    transform_values,
    try_add,
    try_divide,
    try_element_at,
    try_multiply,
    try_subtract,
    try_sum,
    try_variant_get,
    unix_micros,
    unix_millis,
    when,
)

from streamgauge.functions.payloads import (
    json_array_elements,
    get_json_field,
    members,
    strict_cast,
)
from streamgauge.operators.ordered import (
    count_before,
    key_total,
    last_before,
    with_running_aggregates,
    sum_before,
)
from streamgauge.operators.percentiles import Distribution, lower_position
from streamgauge.operators.progress import (
    RATE_FIELDS,
    deduplicate_reports,
    metrics,
    assign_run_numbers,
    report_value,
)
from streamgauge.storage import materialize

WHOLE_BATCH = "triggerExecution"
_REPORT_ORDER = ["batch_time", "batch_id"]


def distinct_run_reports(
    reports: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Return deduplicated reports with a non-null ``run_id``."""
    return deduplicate_reports(reports, columns).filter("run_id IS NOT NULL")


def non_empty_batches(reports: DataFrame, **columns: Column) -> DataFrame:
    """Return deduplicated reports for batches with input rows and a non-null duration."""
    run_reports = distinct_run_reports(
        reports, metrics("num_input_rows", "trigger_execution_ms") | columns
    )
    return run_reports.filter("num_input_rows > 0 AND trigger_execution_ms IS NOT NULL")


def summarize_polled_runs(lines: DataFrame, trigger_ms: int = 100) -> DataFrame:
    """Summarize rates, batch size and duration, trigger overruns and unsampled batches per run."""
    run_keys = ["log_id", "run_no"]
    is_active = expr("num_input_rows > 0 AND processed_rows_per_second > 0")
    input_rows, input_rate, processed_rate = (
        when(is_active, col(name)) for name in RATE_FIELDS
    )
    samples = materialize(assign_run_numbers(lines).withColumn("rate", processed_rate))
    batch_ms = F.round(lit(1000.0) * input_rows / processed_rate)
    batch_id_span = try_subtract(F.max("batch_id"), F.min("batch_id"))
    unseen_batches = batch_id_span - count_distinct("batch_id") + 1
    summary = samples.groupBy(*run_keys, "mode").agg(
        count("*").alias("samples"),
        unseen_batches.alias("unseen_batches"),
        count(processed_rate).alias("active_samples"),
        avg(input_rows).alias("mean_rows"),
        avg(input_rate).alias("mean_input_rps"),
        avg(processed_rate).alias("mean_processed_rps"),
        F.max(processed_rate).alias("peak_processed_rps"),
        avg(batch_ms).alias("mean_batch_ms"),
        count_if(batch_ms > trigger_ms).alias("overruns"),
    )
    rates = Distribution.of(samples, run_keys, "rate")
    medians = rates.summarize(median_processed_rps=rates.percentile(50))
    columns = summary.columns
    columns.insert(columns.index("peak_processed_rps"), "median_processed_rps")
    return summary.join(medians, run_keys, "left").select(*columns)


def phase_breakdown(reports: DataFrame) -> DataFrame:
    """Summarize each batch phase's duration and share of total batch time, per run."""
    durations = non_empty_batches(
        reports, phases=_parse_integer_map(report_value("durationMs"))
    )
    timings = durations.select("run_id", explode("phases").alias("phase", "ms"))
    distribution = Distribution.of(timings, ["run_id", "phase"], "ms")
    phase_stats = materialize(
        distribution.summarize(
            batches=distribution.count(),
            total_ms=distribution.total().try_cast("bigint"),
            mean_ms=distribution.mean(),
            p95_ms=distribution.percentile(95),
        )
    )
    is_batch_total = col("phase") == WHOLE_BATCH
    run_totals = phase_stats.filter(is_batch_total).select(
        "run_id", col("total_ms").alias("whole_ms")
    )
    with_totals = phase_stats.filter(~is_batch_total).join(run_totals, "run_id")
    return with_totals.withColumn("share", try_divide("total_ms", "whole_ms")).drop(
        "whole_ms"
    )


def find_backpressure(reports: DataFrame, min_reports: int = 3) -> DataFrame:
    """Find episodes of consecutive reports in a run where input rate exceeds processing rate."""
    has_backpressure = expr(
        "coalesce(input_rows_per_second > processed_rows_per_second, false)"
    )
    with_episode_key = with_running_aggregates(
        materialize(distinct_run_reports(reports, metrics(*RATE_FIELDS))),
        ["run_id"],
        _REPORT_ORDER,
        calm_reports=sum_before((~has_backpressure).cast("int")),
    )
    sort_key = struct(*_REPORT_ORDER)
    episodes = (
        with_episode_key.filter(has_backpressure)
        .groupBy("run_id", "calm_reports")
        .agg(
            min_by("batch_id", sort_key).alias("first_batch"),
            max_by("batch_id", sort_key).alias("last_batch"),
            F.min("batch_time").alias("first_time"),
            F.max("batch_time").alias("last_time"),
            count("*").alias("reports"),
            try_sum(coalesce("num_input_rows", lit(0))).alias("input_rows"),
            F.max("input_rows_per_second").alias("peak_input_rps"),
        )
        .filter(col("reports") >= min_reports)
    )
    numbered = with_running_aggregates(
        materialize(episodes), ["run_id"], ["calm_reports"], earlier=count_before()
    )
    episode_no = (col("earlier") + 1).alias("episode_no")
    return numbered.select("run_id", episode_no, *episodes.columns[2:])


def partition_lag(reports: DataFrame) -> DataFrame:
    """Compute consumed offsets and consumer lag per run and topic partition."""

    def get_offset(field: str) -> Column:
        return try_element_at(
            try_element_at(f"source.{field}", "topic"), "partition_name"
        )

    partition_offsets = (
        distinct_run_reports(reports, {"sources": report_value("sources")})
        .select("*", posexplode(_parse_sources("sources")).alias("place", "source"))
        .select("*", explode("source.endOffset").alias("topic", "partitions"))
        .select("*", explode("partitions").alias("partition_name", "end"))
        .withColumns(
            {
                "advance": try_subtract("end", get_offset("startOffset")),
                "lag": try_subtract(get_offset("latestOffset"), "end"),
                "turn": struct(*_REPORT_ORDER, "place"),
            }
        )
    )
    return partition_offsets.groupBy("run_id", "topic", "partition_name").agg(
        count("*").alias("entries"),
        try_sum("advance").alias("consumed"),
        avg("lag").alias("mean_lag"),
        F.max("lag").alias("max_lag"),
        max_by("lag", when(col("lag").isNotNull(), col("turn"))).alias("last_lag"),
    )


def state_trends(reports: DataFrame) -> DataFrame:
    """Summarize state size over time for each stateful run and flag monotonic growth."""
    operators = json_array_elements(report_value("stateOperators"))

    def sum_operator_metric(field: str) -> Column:
        values = transform(
            operators,
            lambda operator: strict_cast(get_json_field(operator, field), "bigint"),
        )
        return when(size(operators) > 0, _array_sum(array_compact(values)))

    columns = {
        "rows": sum_operator_metric("numRowsTotal"),
        "bytes": sum_operator_metric("memoryUsedBytes"),
    }
    state_sizes = distinct_run_reports(reports, columns)
    indexed = with_running_aggregates(
        materialize(state_sizes.filter("rows IS NOT NULL")),
        ["run_id"],
        _REPORT_ORDER,
        position=count_before(),
        size=key_total(lit(1)),
        previous=last_before("rows"),
    )
    first = min_by("rows", "position")
    last = max_by("rows", "position")
    middle = F.max(when(col("position") == lower_position("size", 50), col("rows")))
    elapsed_minutes = (
        unix_micros(F.max("batch_time")) - unix_micros(F.min("batch_time"))
    ) / 60e6
    is_non_decreasing = count_if(col("rows") < col("previous")) == 0
    return indexed.groupBy("run_id").agg(
        count("*").alias("reports"),
        first.alias("first_rows"),
        middle.alias("middle_rows"),
        last.alias("last_rows"),
        F.max("bytes").alias("peak_bytes"),
        try_divide(try_subtract(last, first), elapsed_minutes).alias("rows_per_minute"),
        (is_non_decreasing & (last > middle)).alias("growing"),
    )


def audit_restarts(reports: DataFrame) -> DataFrame:
    """Report the downtime and the reprocessed or skipped offsets for each query restart."""
    columns = {
        "query_id": report_value("id", "string"),
        "sources": report_value("sources"),
    }
    sort_key = struct(*_REPORT_ORDER)
    runs = (
        distinct_run_reports(reports, columns)
        .filter("query_id IS NOT NULL")
        .groupBy("query_id", "run_id")
        .agg(
            min_by(struct(*_REPORT_ORDER, "sources"), sort_key).alias("opening"),
            max_by(struct("run_id", *_REPORT_ORDER, "sources"), sort_key).alias(
                "closing"
            ),
        )
        .select("query_id", "run_id", "opening.*", "closing")
    )
    restarts = with_running_aggregates(
        materialize(runs),
        ["query_id"],
        ["batch_time", "run_id"],
        previous=last_before("closing"),
    )
    deltas = _offset_deltas(
        get(_parse_sources("previous.sources"), 0)["endOffset"],
        get(_parse_sources("sources"), 0)["startOffset"],
    )

    def sum_deltas(direction: int) -> Column:
        directed_deltas = transform(
            deltas, lambda delta: try_multiply(delta, lit(direction))
        )
        return when(
            size(deltas) > 0,
            _array_sum(F.filter(directed_deltas, lambda delta: delta > 0)),
        )

    return restarts.filter("previous IS NOT NULL").select(
        "query_id",
        "run_id",
        col("previous.run_id").alias("previous_run_id"),
        (unix_millis("batch_time") - unix_millis("previous.batch_time")).alias(
            "downtime_ms"
        ),
        try_subtract("batch_id", "previous.batch_id").alias("batch_step"),
        sum_deltas(-1).alias("reread_offsets"),
        sum_deltas(1).alias("unreported_offsets"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: try_add(acc, x))


def _parse_integer_map(value: Column) -> Column:
    """Parse a JSON object into a map, replacing non-integer values with null."""
    return transform_values(
        members(value), lambda _, entry: strict_cast(entry, "bigint")
    )


def _parse_sources(column: str) -> Column:
    """Parse a report's sources, with offsets as nested topic -> partition -> offset maps."""
    offsets_schema = "map<string, map<string, bigint>>"
    source_schema = f"struct<startOffset {offsets_schema}, endOffset {offsets_schema}, latestOffset {offsets_schema}>"
    return try_variant_get(column, "$", f"array<{source_schema}>")


def _offset_deltas(old_offsets: Column, new_offsets: Column) -> Column:
    """Return the offset delta (new minus old) for each partition present in both maps."""

    def get_topic_deltas(
        topic: Column, old_partitions: Column, new_partitions: Column
    ) -> Column:
        deltas = map_zip_with(
            old_partitions, new_partitions, lambda _, old, new: try_subtract(new, old)
        )
        return map_values(deltas)

    topic_deltas = array_compact(
        map_values(map_zip_with(old_offsets, new_offsets, get_topic_deltas))
    )
    return array_compact(flatten(topic_deltas))
