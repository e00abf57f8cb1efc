"""Latency forecasting models trained on historical logs.

Both models are linear in the same features, computed over a five-minute lookback. The train/test
split is by log, since adjacent windows of one log would leak data between the two sets.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
)

from streamgauge.functions.clock import to_epoch
from streamgauge.operators.ordered import with_bounded_window_columns
from streamgauge.operators.result_logs import parse_results, rollup_windows
from streamgauge.storage import materialize

_log = logging.getLogger(__name__)

HORIZON_SECONDS = 30
HOLDOUT_MODULUS = 3
_RECENT_SECONDS = 15
_HISTORY_SECONDS = 300
_RIDGE_PENALTY = 1e-4
_MAX_LOG_LATENCY = 700.0

# Levels (latency) and loads (throughput) are log-transformed. A level of 8 is about 3 s, above
# which a run has a backlog and its latency follows different dynamics.
_FEATURES = (
    "level",
    "tail_level",
    "recent_mean",
    "recent_low",
    "history_low",
    "load - usual_load",
    "greatest(level - recent_mean, 0)",
    "least(level - recent_low, 0.5)",
    "least(level - history_low, 1)",
    "greatest(level - 8, 0)",
    "greatest(level - 10, 0)",
    "greatest(history_low - 8, 0)",
    "greatest(level - 8, 0) * greatest(least(level - recent_mean, 1), -1)",
)


class EvaluationResult(NamedTuple):
    """Predictions for the held-out logs, with error metrics for the model and its baselines."""

    predictions: DataFrame
    errors: DataFrame

    def report(self, output: str) -> DataFrame:
        """Log the error metrics, write them to the ``errors`` table, and return the predictions."""
        errors = materialize(self.errors)
        errors.write.parquet(f"{output}/errors")
        _log.info("held-out errors: %s", errors.first().asDict())
        return self.predictions


def forecast_latency(
    lines: DataFrame, horizon_seconds: int = HORIZON_SECONDS
) -> EvaluationResult:
    """Forecast each window's mean latency one horizon ahead.

    The error metric is RMSE on a log scale. The baselines are a persistence (no change) forecast
    and the training mean. Falls back to persistence if the training set is empty.
    """
    train_df, test_df = _build_train_test_sets(
        lines, horizon_seconds, log1p("actual_ms")
    )
    mean_label, log_latency = _fit(train_df, "gaussian")
    predicted = col("current_ms")
    if mean_label is not None:
        predicted = expm1(least(greatest(log_latency, lit(0.0)), lit(_MAX_LOG_LATENCY)))
    scored = test_df.withColumn("predicted_ms", predicted)
    errors = scored.agg(
        count("*").alias("examples"),
        sqrt(_mean_squared_error(log1p("predicted_ms"))).alias("model"),
        sqrt(_mean_squared_error(log1p("current_ms"))).alias("no_change"),
        sqrt(_mean_squared_error(lit(mean_label))).alias("training_mean"),
    )
    columns = ("log_id", "window_start", "current_ms", "actual_ms", "predicted_ms")
    return EvaluationResult(scored.select(*columns), errors)


def predict_breaches(
    lines: DataFrame, limit_ms: int = 2000, horizon_seconds: int = HORIZON_SECONDS
) -> EvaluationResult:
    """Predict the probability that p99 exceeds the limit within the horizon (logistic regression).

    The error metric is MSE (Brier score), and the baseline always predicts the training breach
    rate. Falls back to the current breach status if the training set is empty.
    """
    breached = col("coming_p99_ms") > limit_ms
    train_df, test_df = _build_train_test_sets(
        lines, horizon_seconds, breached.cast("double")
    )
    breach_rate, probability = _fit(train_df, "binomial")
    if breach_rate is None:
        probability = (col("worst_p99_ms") > limit_ms).cast("double")
    scored = test_df.withColumns({"breached": breached, "probability": probability})
    errors = scored.agg(
        count("*").alias("examples"),
        _mean_squared_error(col("probability")).alias("model"),
        _mean_squared_error(lit(breach_rate)).alias("training_share"),
    )
    return EvaluationResult(
        scored.select("log_id", "window_start", "breached", "probability"), errors
    )


def _build_train_test_sets(
    lines: DataFrame, horizon: int, label: Column
) -> tuple[DataFrame, DataFrame]:
    """Build the train and test sets from windows that have a target window one horizon later."""
    windows = rollup_windows(parse_results(lines)).select(
        "log_id",
        "window_start",
        "worst_p99_ms",
        col("avg_latency").alias("current_ms"),
        log1p("avg_latency").alias("level"),
        log1p("worst_p99_ms").alias("tail_level"),
        log1p("throughput").alias("load"),
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        recent = window.rangeBetween(-_RECENT_SECONDS, 0)
        history = window.rangeBetween(-_HISTORY_SECONDS, 0)
        return {
            "recent_mean": avg("level").over(recent),
            "recent_low": F.min("level").over(recent),
            "history_low": F.min("level").over(history),
            "usual_load": avg("load").over(history),
            "actual_ms": F.max("current_ms").over(
                window.rangeBetween(horizon, horizon)
            ),
            "coming_p99_ms": F.max("worst_p99_ms").over(
                window.rangeBetween(1, horizon)
            ),
        }

    position = to_epoch("window_start", "s")
    examples = materialize(
        with_bounded_window_columns(
            windows,
            ["log_id"],
            position,
            build_window_columns,
            back=_HISTORY_SECONDS,
            ahead=horizon,
        )
        .filter("actual_ms IS NOT NULL")
        .withColumn("label", label)
    )
    is_held_out = col("log_id") % HOLDOUT_MODULUS == 0
    return examples.filter(~is_held_out), examples.filter(is_held_out)


def _fit(train_df: DataFrame, family: str) -> tuple[float | None, Column]:
    """Fit a GLM; return the mean label (``None`` for empty input) and a prediction expression."""
    mean_label, min_label, max_label = train_df.agg(
        avg("label"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return mean_label, lit(mean_label)
    features = [expr(feature) for feature in _FEATURES]
    vectors = train_df.select(
        "label", array_to_vector(array(*features)).alias("features")
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, tol=1e-3
    ).fit(vectors)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    linear_predictor = sum(terms, lit(model.intercept))
    return mean_label, (
        1 / (1 + exp(-linear_predictor)) if family == "binomial" else linear_predictor
    )


def _mean_squared_error(prediction: Column) -> Column:
    return avg((prediction - col("label")) ** 2)
