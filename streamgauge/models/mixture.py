"""Per-run Gaussian mixtures of fast and slow latencies, fitted by expectation-maximization.

The fit needs only each run's histogram, which stays distributed. Each iteration is a single
aggregation over the histograms of all runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    first,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from streamgauge.operators.percentiles import Distribution
from streamgauge.operators.sales import compute_trace_latencies
from streamgauge.operators.spreading import fits_broadcast
from streamgauge.storage import materialize

# Maps each component to the percentile used to initialize its mean.
COMPONENTS = {"fast": 25, "slow": 99}
MIN_VARIANCE = 0.01
_ITERATIONS_PER_CHECKPOINT = 4


def fit_mixtures(traces: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit two Gaussians to ``ln(1 + latency)`` per run, reporting each centre as ``exp(mean)``."""
    histogram = materialize(
        compute_trace_latencies(traces).groupBy("run_id", "latency_ms").count()
    )
    params = materialize(_initialize_parameters(histogram))
    # The parameter table always has one row per run, so its size is checked only once.
    join_strategy = "broadcast" if fits_broadcast(params) else "merge"
    updates = [
        *_component_update_exprs("fast", rival="slow"),
        *_component_update_exprs("slow", rival="fast"),
    ]
    for iteration in range(1, iterations + 1):
        joined = histogram.join(params.hint(join_strategy), "run_id")
        params = joined.groupBy("run_id", "records").agg(*updates)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            params = materialize(params)
    return params.select(
        "run_id",
        "records",
        "slow_weight",
        exp("fast_mean").alias("fast_centre"),
        "fast_variance",
        exp("slow_mean").alias("slow_centre"),
        "slow_variance",
    )


def _initialize_parameters(histogram: DataFrame) -> DataFrame:
    latencies = Distribution(histogram, ["run_id"], "latency_ms", "count")
    initial_params = {"records": latencies.count()}
    for name, percent in COMPONENTS.items():
        initial_params[f"{name}_weight"] = lit(0.5)
        initial_params[f"{name}_mean"] = log1p(latencies.percentile(percent))
        initial_params[f"{name}_variance"] = lit(1.0)
    return latencies.summarize(**initial_params)


def _component_update_exprs(name: str, rival: str) -> list[Column]:
    """Build the aggregate expressions that update one component's weight, mean and variance."""
    log_latency = log1p("latency_ms")

    def weighted_log_density(component: str) -> Column:
        weight, mean, variance = (
            col(f"{component}_{p}") for p in ("weight", "mean", "variance")
        )
        log_prior = when(weight > 0, log(weight)).otherwise(float("-inf"))
        return (
            log_prior - log(variance) / 2 - (log_latency - mean) ** 2 / (2 * variance)
        )

    soft_count = col("count") / (
        1 + exp(weighted_log_density(rival) - weighted_log_density(name))
    )
    deviation = log_latency - col(f"{name}_mean")
    effective_count = F.sum(soft_count)
    mean_shift = try_divide(F.sum(soft_count * deviation), effective_count)
    raw_variance = (
        try_divide(F.sum(soft_count * deviation**2), effective_count) - mean_shift**2
    )
    variance = greatest(
        coalesce(raw_variance, first(f"{name}_variance")), lit(MIN_VARIANCE)
    )
    return [
        (effective_count / col("records")).alias(f"{name}_weight"),
        (first(f"{name}_mean") + coalesce(mean_shift, lit(0.0))).alias(f"{name}_mean"),
        variance.alias(f"{name}_variance"),
    ]
