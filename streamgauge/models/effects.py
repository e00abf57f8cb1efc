"""Least-squares decomposition of latency into run and region fixed effects.

Traces are aggregated to one cell per run and region. Given the run effects, the optimal region
effects are simple means, which leaves a linear system in the run effects. It is solved by the
conjugate gradient method, with all vectors stored as DataFrames. Unlike alternating projections,
this still converges quickly when runs share few regions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log1p, struct

from streamgauge.operators.sales import compute_trace_latencies
from streamgauge.storage import materialize


def fit_effects(
    traces: DataFrame, tolerance: float = 1e-5, max_iterations: int = 1000
) -> DataFrame:
    """Fit run and region effects on ``ln(1 + latency)``; region effects have weighted mean 0."""
    # Wrap the region in a struct to make the join key null-safe.
    cells = materialize(
        compute_trace_latencies(traces)
        .groupBy("run_id", "region")
        .agg(count("*").alias("records"), avg(log1p("latency_ms")).alias("level"))
        .select("run_id", struct("region").alias("place"), "records", "level")
    )
    run_effects = _solve_run_effects(cells, tolerance, max_iterations)
    cells_with_effects = cells.join(run_effects.select("run_id", "effect"), "run_id")
    region_effects = materialize(
        cells_with_effects.groupBy("place").agg(
            F.sum("records").alias("records"),
            _weighted_mean(col("level") - col("effect")).alias("effect"),
        )
    )
    offset = region_effects.agg(_weighted_mean(col("effect"))).first()[0] or 0.0

    def format_effects(df: DataFrame, factor: str, key: str, shift: float) -> DataFrame:
        effect = (col("effect") + shift).alias("effect")
        return df.select(lit(factor).alias("factor"), key, "records", effect)

    return (
        format_effects(run_effects, "run", "run_id", offset)
        .unionByName(
            format_effects(region_effects, "region", "place.region", -offset),
            allowMissingColumns=True,
        )
        .select("factor", "run_id", "region", "records", "effect")
    )


def _solve_run_effects(
    cells: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Solve for run effects that bring every run's mean residual within the tolerance."""
    residual = col("residual")
    direction = col("direction")
    records = col("records")
    runs = materialize(_mean_residual_by_run(cells, "level", "residual")).withColumns(
        {"effect": lit(0.0), "direction": lit(0.0)}
    )
    previous_error = 1.0
    for _ in range(max_iterations):
        max_residual, error = runs.agg(
            F.max(F.abs(residual)), F.sum(records * residual**2)
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return runs
        runs = runs.withColumn(
            "direction", residual + direction * (error / previous_error)
        )
        cell_directions = cells.join(runs.select("run_id", "direction"), "run_id")
        responses = _mean_residual_by_run(
            cell_directions, "direction", "response"
        ).drop("records")
        runs = materialize(runs.join(responses, "run_id"))
        step_size = (
            error / runs.agg(F.sum(records * direction * col("response"))).first()[0]
        )
        runs = runs.withColumns(
            {
                "effect": col("effect") + direction * step_size,
                "residual": residual - col("response") * step_size,
            }
        ).drop("response")
        previous_error = error
    raise ArithmeticError(
        f"the effects did not converge in {max_iterations} iterations"
    )


def _mean_residual_by_run(
    cells: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Subtract the region means from ``value_col`` and return the weighted mean per run."""
    region_means = cells.groupBy("place").agg(
        _weighted_mean(col(value_col)).alias("regional")
    )
    mean_residual = _weighted_mean(col(value_col) - col("regional"))
    by_run = cells.join(region_means, "place").groupBy("run_id")
    return by_run.agg(
        F.sum("records").alias("records"), mean_residual.alias(output_col)
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(col("records") * value) / F.sum("records")
