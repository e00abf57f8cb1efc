"""Compare benchmark runs across engines, over time, and pairwise within a trial.

Traces are always reduced before being joined to run metadata. Pairwise comparisons pair only the
few runs within a trial and never cross join their trace rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from streamgauge.functions.clock import WINDOW_SECONDS, throughput
from streamgauge.operators.ordered import (
    key_total,
    max_before,
    with_running_aggregates,
    sum_before,
)
from streamgauge.operators.percentiles import Distribution
from streamgauge.operators.sales import compute_trace_latencies, trace_window
from streamgauge.operators.spreading import join_lookup
from streamgauge.storage import materialize

SETUP = ("engine", "parallelism", "trigger_ms")
_RUN_PAIR_KEY = ("trial_id", "run_a", "run_b")


def compare_setups(
    traces: DataFrame, runs: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Summarize pooled latency and window throughput per engine configuration, ranked by p99."""
    # Settings are nullable, so use each setup's minimum run id as a surrogate join key.
    setup_id = F.min("run_id").over(Window.partitionBy(*SETUP))
    run_setups = materialize(runs.select("run_id", *SETUP, setup_id.alias("setup")))
    trace_latencies = join_lookup(
        compute_trace_latencies(traces),
        run_setups.select("run_id", "setup"),
        ["run_id"],
    )
    latencies = Distribution.of(trace_latencies, ["setup"], "latency_ms")
    latency_stats = latencies.summarize(
        records=latencies.count(),
        avg_latency_ms=latencies.mean(),
        **latencies.percentiles(),
        max_ms=latencies.greatest(),
    )
    rate = throughput("count", seconds)
    throughput_stats = (
        trace_latencies.groupBy("setup", "run_id", trace_window(seconds))
        .count()
        .groupBy("setup")
        .agg(avg(rate).alias("mean_throughput"), F.max(rate).alias("peak_throughput"))
    )
    # An unpartitioned window is safe: there is at most one setup per run, regardless of trace volume.
    rank = F.rank().over(Window.orderBy(asc_nulls_last("p99_ms"))).cast("bigint")
    return (
        run_setups.groupBy("setup", *SETUP)
        .agg(count("*").alias("runs"))
        .join(latency_stats, "setup", "left")
        .join(throughput_stats, "setup", "left")
        .withColumn("p99_rank", when(col("p99_ms").isNotNull(), rank))
        .fillna(0, ["records"])
        .drop("setup")
    )


def find_regressions(
    traces: DataFrame, runs: DataFrame, tolerance_percent: int = 20
) -> DataFrame:
    """Flag p50 or p99 latency regressions against the previous run with the same setup."""
    latencies = Distribution.of(
        compute_trace_latencies(traces), ["run_id"], "latency_ms"
    )
    run_percentiles = latencies.summarize(**latencies.percentiles((50, 99))).join(
        runs, "run_id"
    )
    setup_window = Window.partitionBy(*SETUP).orderBy("started_at", "run_id")
    columns = ("run_id", "p50_ms", "p99_ms")

    def has_regressed(metric: str) -> Column:
        current, baseline = (
            col(n).cast("decimal(19,0)") for n in (metric, f"previous_{metric}")
        )
        return current * 100 > baseline * (100 + tolerance_percent)

    previous_cols = (
        lag(name).over(setup_window).alias(f"previous_{name}") for name in columns
    )
    with_previous = run_percentiles.select(*columns, *previous_cols)
    return with_previous.withColumn(
        "regressed", has_regressed("p50_ms") | has_regressed("p99_ms")
    )


def distribution_distances(traces: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute distances between the latency distributions of each pair of runs in a trial.

    ``max_cdf_gap`` is the Kolmogorov-Smirnov distance, ``area_ms`` the Wasserstein distance, and
    ``chance_a_lower`` the normalized Mann-Whitney statistic. All derive from the two histograms.
    """
    sides = [
        struct(col(f"run_{s}").alias("run_id"), lit(s).alias("side")) for s in "ab"
    ]
    pair_members = _join_run_pairs(
        runs.select("trial_id", "run_id"), ["trial_id"]
    ).select(*_RUN_PAIR_KEY, inline(array(*sides)))
    histograms = compute_trace_latencies(traces).groupBy("run_id", "latency_ms").count()
    paired_histograms = (
        join_lookup(histograms, pair_members, ["run_id"])
        .groupBy(*_RUN_PAIR_KEY, "latency_ms")
        .agg(
            *(expr(f"sum(if(side = '{side}', count, 0))").alias(side) for side in "ab")
        )
    )
    cumulative_counts = with_running_aggregates(
        paired_histograms,
        _RUN_PAIR_KEY,
        ["latency_ms"],
        below_a=sum_before("a"),
        below_b=sum_before("b"),
        size_a=key_total("a"),
        size_b=key_total("b"),
        previous_ms=max_before("latency_ms"),
    )
    cdf_gap = expr("abs(below_a / size_a - below_b / size_b)")
    step_width = coalesce(col("latency_ms") - col("previous_ms"), lit(0))
    non_empty_pairs = cumulative_counts.filter("size_a > 0 AND size_b > 0")
    return non_empty_pairs.groupBy(*_RUN_PAIR_KEY).agg(
        F.max("size_a").alias("records_a"),
        F.max("size_b").alias("records_b"),
        F.max(cdf_gap).alias("max_cdf_gap"),
        F.sum(cdf_gap * step_width).alias("area_ms"),
        expr("sum((below_a + a / 2) * b) / max(size_a) / max(size_b)").alias(
            "chance_a_lower"
        ),
    )


def paired_differences(traces: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize processing time differences on shared sales for each pair of runs in a trial."""
    first_times = traces.groupBy("run_id", "sale_id").agg(
        F.min("processing_time").alias("time")
    )
    with_trial = join_lookup(first_times, runs.select("run_id", "trial_id"), ["run_id"])
    shared_sales = _join_run_pairs(with_trial, ["trial_id", "sale_id"])
    differences = Distribution.of(
        shared_sales.withColumn("diff_ms", col("time_a") - col("time_b")),
        _RUN_PAIR_KEY,
        "diff_ms",
    )
    return differences.summarize(
        shared_sales=differences.count(),
        a_first=differences.count(differences.value < 0),
        b_first=differences.count(differences.value > 0),
        ties=differences.count(differences.value == 0),
        avg_diff_ms=differences.mean(),
        **differences.percentiles((5, 50, 95), "p{:02}_diff_ms"),
    )


def audit_deliveries(traces: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each run's lost and redelivered sales against all sales processed in its trial."""
    is_redelivered = F.min("processing_time") < F.max("processing_time")
    sales = traces.groupBy("run_id", "sale_id").agg(is_redelivered.alias("again"))
    sale_window = Window.partitionBy("trial_id", "sale_id").orderBy("run_id")
    counts = (
        join_lookup(sales, runs.select("run_id", "trial_id"), ["run_id"])
        .withColumn("new_to_trial", row_number().over(sale_window) == 1)
        .groupBy("run_id")
        .agg(
            count_if("new_to_trial").alias("new_to_trial"),
            count("*").alias("delivered"),
            count_if("again").alias("redelivered"),
        )
    )
    no_loss = col("lost") == 0
    no_duplicates = col("redelivered") == 0
    delivery_semantics = (
        when(col("delivered") == 0, "no_data")
        .when(no_loss & no_duplicates, "exactly_once")
        .when(no_loss, "at_least_once")
        .when(no_duplicates, "at_most_once")
        .otherwise("neither")
    )
    return (
        runs.select("run_id", "trial_id")
        .join(counts, "run_id", "left")
        .fillna(0)
        .withColumn(
            "expected", F.sum("new_to_trial").over(Window.partitionBy("trial_id"))
        )
        .withColumn("lost", col("expected") - col("delivered"))
        .select("run_id", "trial_id", "expected", "delivered", "lost", "redelivered")
        .withColumn("verdict", delivery_semantics)
    )


def _join_run_pairs(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Self-join on ``join_keys`` to form unique run pairs. Expects one row per run and join key."""

    def add_suffix(suffix: str) -> DataFrame:
        non_key_cols = (name for name in df.columns if name not in join_keys)
        return df.withColumnsRenamed(
            {n: f"{n.removesuffix('_id')}_{suffix}" for n in non_key_cols}
        )

    return add_suffix("a").join(add_suffix("b"), join_keys).filter("run_a < run_b")
