"""Load metrics for each benchmark run: sustained throughput, backlog and stalls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    try_subtract,
    when,
)

from streamgauge.functions.clock import (
    WINDOW_SECONDS,
    from_epoch,
    latency,
    throughput,
    to_epoch,
    window_end_ms,
)
from streamgauge.functions.numbers import integer_divide, floor_to
from streamgauge.operators.ordered import (
    max_before,
    min_before,
    with_running_aggregates,
    sum_before,
    with_bounded_window_columns,
)
from streamgauge.operators.percentiles import lower_position
from streamgauge.operators.sales import compute_trace_latencies, trace_window
from streamgauge.operators.spreading import replicate_rows, join_lookup
from streamgauge.storage import materialize

LIMITS_MS = (500, 2000, 10_000)


def sustained_rates(
    traces: DataFrame,
    limits_ms: Sequence[int] = LIMITS_MS,
    num_windows: int = 3,
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Compute the highest sustained throughput per run and latency limit.

    A rate is sustained if it lasts ``num_windows`` consecutive windows with p99 within the limit.
    """

    def check_p99(limit: int) -> Column:
        # A percentile is within a limit if enough latencies are, so counting avoids a sort.
        within_limit = count_if(col("latency_ms") <= limit) > lower_position(
            count("*"), 99
        )
        return struct(
            lit(limit).cast("bigint").alias("limit_ms"), within_limit.alias("good")
        )

    limit_checks = map(check_p99, limits_ms)
    windows = (
        compute_trace_latencies(traces)
        .groupBy("run_id", trace_window(seconds))
        .agg(count("*").alias("records"), array(*limit_checks).alias("verdicts"))
        .select("run_id", "window_start", "records", inline("verdicts"))
    )
    lookahead = (num_windows - 1) * seconds

    def compute_sustained(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(0, lookahead)
        all_within_limit = count_if("good").over(frame) == num_windows
        return {"held": when(all_within_limit, F.min("records").over(frame))}

    keys = ["run_id", "limit_ms"]
    start_epoch = to_epoch("window_start", "s")
    rank_key = when(col("held").isNotNull(), struct("held", -start_epoch))
    return (
        with_bounded_window_columns(
            windows, keys, start_epoch, compute_sustained, ahead=lookahead
        )
        .groupBy(*keys)
        .agg(
            count_if("good").alias("good_windows"),
            throughput(F.max("held"), seconds).alias("sustained_rps"),
            max_by("window_start", rank_key).alias("stretch_start"),
        )
    )


def batch_cadence(traces: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each micro-batch run's actual batch intervals with its trigger interval.

    The micro-batch engine reads its clock once per batch, so each distinct processing time is one
    batch. A batch is ``overdue`` if it starts over 1.5 trigger intervals after the previous one.
    """
    batch_runs = runs.filter("engine = 'micro_batch'").select("run_id", "trigger_ms")
    batches = join_lookup(traces, batch_runs, ["run_id"]).groupBy(
        *batch_runs.columns, "processing_time"
    )
    batch_counts = materialize(
        batches.count().withColumn("started", from_epoch("processing_time"))
    )
    with_previous = with_running_aggregates(
        batch_counts, ["run_id"], ["started"], previous=max_before("processing_time")
    )
    interval = col("processing_time") - col("previous")
    overdue_count = count_if(interval > 1.5 * col("trigger_ms"))
    return with_previous.groupBy(*batch_runs.columns).agg(
        count("*").alias("batches"),
        avg("count").alias("mean_rows"),
        F.max("count").alias("peak_rows"),
        avg(interval).alias("mean_interval_ms"),
        F.max(interval).alias("longest_interval_ms"),
        when(col("trigger_ms").isNotNull(), overdue_count).alias("overdue"),
    )


def backlog_timeline(traces: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Count arrived, processed and pending sales per run and window, including idle windows.

    The backlog is computed in reverse time order, as later completions minus later arrivals. Each
    sale therefore contributes only two events, however many windows it stays pending for.
    """
    window_ms = seconds * 1000
    first_processed = F.min("processing_time")
    sales = (
        traces.filter("event_time IS NOT NULL")
        .groupBy("run_id", "sale_id")
        .agg(
            first_processed.alias("done"),
            least(F.min("event_time"), first_processed).alias("made"),
        )
    )
    events = posexplode(
        array(window_end_ms("made", seconds), window_end_ms("done", seconds))
    )
    is_completion = col("moment") == 1
    active_windows = materialize(
        sales.select("run_id", "made", events.alias("moment", "end_ms"))
        .groupBy("run_id", "end_ms")
        .agg(
            count_if(~is_completion).alias("offered"),
            count_if(is_completion).alias("handled"),
            F.min(when(is_completion, col("made"))).alias("oldest_handled"),
        )
    )
    run_bounds = (
        active_windows.filter("handled > 0")
        .groupBy("run_id")
        .agg(F.min("end_ms").alias("first_ms"), F.max("end_ms").alias("last_ms"))
    )
    windows = replicate_rows(
        run_bounds,
        integer_divide(col("last_ms") - col("first_ms"), window_ms) + 1,
        "number",
    )
    timeline = (
        windows.select(
            "run_id", (col("first_ms") + col("number") * window_ms).alias("end_ms")
        )
        .join(active_windows, ["run_id", "end_ms"], "left")
        .fillna(0, ["offered", "handled"])
        .withColumn("window_start", from_epoch(col("end_ms") - window_ms))
    )
    with_backlog = with_running_aggregates(
        timeline,
        ["run_id"],
        ["window_start"],
        descending=True,
        backlog=sum_before(col("handled") - col("offered")),
        oldest=min_before("oldest_handled"),
    )
    wait_ms = when(col("backlog") > 0, try_subtract("end_ms", "oldest"))
    return with_backlog.select(
        "run_id",
        "window_start",
        "offered",
        "handled",
        "backlog",
        wait_ms.alias("oldest_wait_ms"),
    )


def stall_recoveries(
    traces: DataFrame, stall_ms: int = 5000, healthy_ms: int = 2000
) -> DataFrame:
    """Return each stall longer than ``stall_ms``, with its final backlog and recovery time.

    A run has recovered once it again processes a sale with a latency of at most ``healthy_ms``.
    """
    stalls = materialize(_find_stalls(traces, stall_ms, healthy_ms))
    stall_ends = stalls.select(
        "run_id", col("stall_end_ms").alias("time"), struct("*").alias("stall")
    )
    events = _backlog_deltas(traces, stalls).unionByName(
        stall_ends, allowMissingColumns=True
    )
    # On ties, a stall's end sorts before backlog deltas, because a wait interval excludes its
    # start and includes its end.
    flagged = materialize(events.withColumn("is_change", col("stall").isNull()))
    with_backlog = with_running_aggregates(
        flagged, ["run_id"], ["time", "is_change"], waiting=sum_before("change")
    )
    return with_backlog.filter("NOT is_change").select(
        "run_id",
        "stall.stall_start_ms",
        "stall.stall_end_ms",
        (col("stall.stall_end_ms") - col("stall.stall_start_ms")).alias("stall_ms"),
        "waiting",
        "stall.recovery_ms",
    )


def _find_stalls(traces: DataFrame, stall_ms: int, healthy_ms: int) -> DataFrame:
    """Find gaps in processing time longer than ``stall_ms``, with their recovery times.

    Times are grouped into buckets of ``stall_ms``. A stall cannot fit inside one bucket, so only
    the first and last time of each bucket are needed to detect it.
    """
    time = col("processing_time")
    healthy_time = when(latency(time, "event_time", clamp=True) <= healthy_ms, time)
    buckets = traces.groupBy(
        "run_id", from_epoch(floor_to(time, stall_ms)).alias("slice")
    ).agg(
        F.min(time).alias("first"),
        F.max(time).alias("last"),
        F.min(healthy_time).alias("healthy"),
    )
    with_next_times = with_running_aggregates(
        materialize(buckets),
        ["run_id"],
        ["slice"],
        descending=True,
        resumed=min_before("first"),
        recovered=min_before("healthy"),
    )
    return with_next_times.filter(col("resumed") - col("last") > stall_ms).select(
        "run_id",
        col("last").alias("stall_start_ms"),
        col("resumed").alias("stall_end_ms"),
        (col("recovered") - col("resumed")).alias("recovery_ms"),
    )


def _backlog_deltas(traces: DataFrame, stalls: DataFrame) -> DataFrame:
    """Compute the net change in pending sales at each timestamp around each run's stalls."""
    bounds = stalls.groupBy("run_id").agg(
        F.min("stall_end_ms").alias("first_end"),
        F.max("stall_end_ms").alias("last_end"),
    )
    intervals = (
        join_lookup(traces, bounds, ["run_id"])
        .filter("event_time < last_end AND processing_time >= first_end")
        .groupBy("run_id", "sale_id", "event_time")
        .agg(F.max("processing_time").alias("until"))
    )
    # A redelivered sale has overlapping wait intervals. Trim the overlap to count it only once.
    with_coverage = with_running_aggregates(
        intervals, ["run_id", "sale_id"], ["event_time"], covered=max_before("until")
    )
    start = greatest("event_time", "covered")
    deltas = explode(create_map(lit(1), start, lit(-1), "until")).alias(
        "change", "time"
    )
    return (
        with_coverage.filter(start < col("until"))
        .select("run_id", deltas)
        .groupBy("run_id", "time")
        .agg(F.sum("change").alias("change"))
    )
