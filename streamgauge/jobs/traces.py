"""Jobs on the trace stream, which has one row for each time a run processed a sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, expr, sequence

from streamgauge.functions.clock import WINDOW_SECONDS, from_epoch, throughput
from streamgauge.functions.numbers import integer_divide
from streamgauge.operators.percentiles import Distribution
from streamgauge.operators.sales import compute_trace_latencies, trace_window
from streamgauge.operators.spreading import join_lookup
from streamgauge.sources.feed import Source
from streamgauge.streaming import sinks
from streamgauge.streaming.runner import LIVE, Job, StreamRun, Trigger
from streamgauge.streaming.tables import BatchTable, TimeSpan, UpsertTable

_WINDOW_KEY = ["run_id", "window_start"]
LATENCY_COUNTS_SCHEMA = (
    "run_id bigint, window_start timestamp, latency_ms bigint, count bigint"
)
WINDOW_METRICS_SCHEMA = (
    "run_id bigint, window_start timestamp, records bigint, throughput_rps double, "
    "avg_latency_ms double, p50_ms bigint, p95_ms bigint, p99_ms bigint"
)


def keep_window_metrics(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = WINDOW_SECONDS,
    trigger: Trigger = LIVE,
) -> Job:
    """Maintain the ``metrics`` table of throughput and exact latency per run and window.

    Traces can arrive arbitrarily late, so streaming state could never be evicted. Instead, each
    batch's latency counts are persisted and only the affected windows are recomputed.
    """
    run = StreamRun(spark, output, trigger)
    traces = compute_trace_latencies(run.read(source)).select(
        "run_id", trace_window(seconds), "latency_ms"
    )
    counts_table = BatchTable(spark, f"{output}/latency_counts", LATENCY_COUNTS_SCHEMA)
    metrics_table = UpsertTable(
        spark, f"{output}/metrics", WINDOW_METRICS_SCHEMA, _WINDOW_KEY
    )

    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.write(
            batch_df.groupBy(*_WINDOW_KEY, "latency_ms").count(), batch_id
        )
        counts = counts_table.read([batch_id])
        if previous_ids := [n for n in counts_table.batch_ids() if n < batch_id]:
            in_time_range = TimeSpan.of(batch_df, "window_start").covers("window_start")
            affected_windows = counts.select(*_WINDOW_KEY).distinct()
            counts = counts.unionByName(
                counts_table.read(previous_ids)
                .filter(in_time_range)
                .join(affected_windows, _WINDOW_KEY)
            )
        latencies = Distribution.of(counts, _WINDOW_KEY, "latency_ms", "count")
        updates = latencies.summarize(
            records=latencies.count(),
            throughput_rps=throughput(latencies.count(), seconds),
            avg_latency_ms=latencies.mean(),
            **latencies.percentiles(),
        )
        metrics_table.merge(updates, batch_id)

    return Job(
        run.start(traces, sinks.foreach_batch_sink(upsert_metrics)), metrics_table.read
    )


def match_engines(
    spark: SparkSession,
    source: Source,
    runs: DataFrame,
    output: str,
    *,
    left_engine: str = "micro_batch",
    right_engine: str = "per_record",
    tolerance_ms: int = 5000,
    lateness: str | None = None,
    trigger: Trigger = LIVE,
) -> Job:
    """Full outer join two engines' traces on trial and sale, and append them to ``matches``.

    Traces match if they are at most ``tolerance_ms`` apart. An unmatched trace is emitted and
    evicted from state once the watermark rules out a match. If traces can arrive in any order, they
    are spooled to files instead and joined when the input ends.
    """
    run = StreamRun(spark, output, trigger)
    engines = {"left": left_engine, "right": right_engine}
    selected_runs = runs.filter(col("engine").isin(left_engine, right_engine))
    traces = join_lookup(
        run.read(source).select("run_id", "sale_id", "processing_time"),
        selected_runs.select("run_id", "trial_id", "engine"),
        ["run_id"],
    )

    def select_side(df: DataFrame, side: str) -> DataFrame:
        side_df = df.filter(col("engine") == engines[side])
        side_df = side_df.select("trial_id", "sale_id", "run_id", "processing_time")
        return side_df.toDF(
            *(f"{side}_{column}" for column in ("trial", "sale", "run_id", "time"))
        )

    def join_spooled_traces(df: DataFrame) -> DataFrame:
        left, right = (select_side(df, side).distinct() for side in engines)
        left_joined = _bucketed_range_join(
            left, right, "left", "right", tolerance_ms, "left"
        )
        unmatched_right = _bucketed_range_join(
            right, left, "right", "left", tolerance_ms, "left_anti"
        )
        return _select_match_columns(
            left_joined.unionByName(unmatched_right, allowMissingColumns=True)
        )

    def prepare_stream_side(side: str) -> DataFrame:
        side_df = select_side(traces, side).withColumn(
            f"{side}_at", from_epoch(f"{side}_time")
        )
        return run.watermark(side_df, f"{side}_at", lateness=lateness).dropDuplicates()

    if run.waits_for_the_end("left_at", lateness):
        return run.spool(traces, join_spooled_traces, "matches")
    tolerance = f"INTERVAL {int(tolerance_ms)} MILLISECONDS"
    join_condition = expr(
        "left_trial = right_trial AND left_sale = right_sale "
        f"AND right_at >= left_at - {tolerance} AND right_at <= left_at + {tolerance}"
    )
    joined = prepare_stream_side("left").join(
        prepare_stream_side("right"), join_condition, "full"
    )
    return run.to_table(_select_match_columns(joined), "matches")


def _bucketed_range_join(
    df: DataFrame,
    other_df: DataFrame,
    side: str,
    other_side: str,
    tolerance_ms: int,
    how: str,
) -> DataFrame:
    """Range join with a time bucket in the join key, so only traces close in time are compared."""
    time_col = col(f"{side}_time")
    other_time_col = col(f"{other_side}_time")
    bucket_ms = 8 * max(1, tolerance_ms)
    bucket_bounds = (
        integer_divide(other_time_col + offset, bucket_ms)
        for offset in (-tolerance_ms, tolerance_ms)
    )
    conditions = [
        expr("left_trial = right_trial AND left_sale = right_sale"),
        integer_divide(time_col, bucket_ms) == col("stretch"),
        time_col.between(other_time_col - tolerance_ms, other_time_col + tolerance_ms),
    ]
    exploded = other_df.withColumn("stretch", explode(sequence(*bucket_bounds)))
    return df.join(exploded, conditions, how)


def _select_match_columns(joined: DataFrame) -> DataFrame:
    return joined.select(
        coalesce("left_trial", "right_trial").alias("trial_id"),
        coalesce("left_sale", "right_sale").alias("sale_id"),
        "left_run_id",
        "left_time",
        "right_run_id",
        "right_time",
        (col("right_time") - col("left_time")).alias("lead_ms"),
    )
