"""Test statistical models against brute-force references, invariants, or held-out data."""

import itertools
import math
from collections import defaultdict
from random import Random
from statistics import fmean

import numpy as np
import pytest

from streamgauge.models import (
    bootstrap,
    change_points,
    effects,
    forecasts,
    mixture,
    regimes,
)
from streamgauge.plans import logs, runs
from streamgauge.plans.shared_sql import RESULT_LOGS_CTES, TRACES_CTES
from streamgauge.schemas import LOG_LINE_SCHEMA, TRACE_SCHEMA
from streamgauge.sources.tables import read_table
from tests.support import (
    START_MS,
    assert_same_rows,
    at,
    create_df,
    make_result_line,
    select,
    to_row_multiset,
)


def create_log_lines_df(spark, latencies_by_log):
    rows = [
        (log_id, n + 1, make_result_line(5 * n, mean=latency, p99=round(2 * latency)))
        for log_id, latencies in latencies_by_log.items()
        for n, latency in enumerate(latencies)
    ]
    return create_df(spark, [*rows, (0, 1, "noise")], LOG_LINE_SCHEMA)


def create_traces_df(spark, rows):
    """Create traces from (run, region, second, latency) tuples, plus one with a null event time."""
    timestamped_rows = [
        (run_id, region, START_MS + 1000 * second, ms)
        for run_id, region, second, ms in rows
    ]
    trace_rows = [
        (run_id, 1, region, None, end_ms - ms, end_ms)
        for run_id, region, end_ms, ms in timestamped_rows
    ]
    return create_df(
        spark, [*trace_rows, (0, 1, None, None, None, START_MS)], TRACE_SCHEMA
    )


def compute_brute_force_segments(windows):
    """Run binary segmentation on (time, latency) pairs, evaluating every split point."""

    def cost(segment):
        return np.var([math.log1p(latency) for _, latency in segment]) * len(segment)

    splits = [
        (round(cost(windows[:k]) + cost(windows[k:]), 9), k)
        for k in range(3, len(windows) - 2)
    ]
    if splits and cost(windows) - min(splits)[0] > 2:
        return compute_brute_force_segments(
            windows[: min(splits)[1]]
        ) + compute_brute_force_segments(windows[min(splits)[1] :])
    return [
        (
            windows[0][0],
            windows[-1][0],
            len(windows),
            fmean(latency for _, latency in windows),
        )
    ]


def test_change_points_match_brute_force_search(spark, medium_dir):
    sql = f"""WITH {RESULT_LOGS_CTES} SELECT log_id, list(window_start ORDER BY window_start),
        list(avg_latency ORDER BY window_start) FROM log_windows GROUP BY 1"""
    expected = [
        (log_id, segment_no, *segment)
        for log_id, window_starts, latencies in select(medium_dir, sql)
        for segment_no, segment in enumerate(
            compute_brute_force_segments(list(zip(window_starts, latencies))), start=1
        )
    ]
    assert_same_rows(logs.latency_change_points(spark, medium_dir).collect(), expected)


def test_change_point_ties_resolve_to_earliest_split_across_blocks(
    spark, narrow_blocks
):
    latencies_by_log = {
        1: [9000] * 3 + [100] * 14 + [9000] * 3,
        2: [5, 9000],
        3: [0] * 3 + [900] * 3,
    }
    window_starts = [at(5 * n) for n in range(20)]
    expected = [
        (log_id, segment_no, *segment)
        for log_id, latencies in latencies_by_log.items()
        for segment_no, segment in enumerate(
            compute_brute_force_segments(list(zip(window_starts, latencies))), start=1
        )
    ]
    actual_df = change_points.detect_latency_segments(
        create_log_lines_df(spark, latencies_by_log)
    )
    assert_same_rows(actual_df.collect(), expected)


def test_plan_size_estimates_do_not_grow_with_segmentation_depth(spark, monkeypatch):
    original_best_cuts = change_points._best_cuts
    size_estimates = []

    def best_cuts_spy(windows_df, *args):
        size_estimates.append(
            windows_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        assert size_estimates[-1] < 2**80
        return original_best_cuts(windows_df, *args)

    monkeypatch.setattr(change_points, "_best_cuts", best_cuts_spy)
    # Each iteration can split only one segment off this log.
    latencies = ([10] * 3 + [9000] * 3) * 3
    expected_segments = compute_brute_force_segments(
        [(at(5 * n), latency) for n, latency in enumerate(latencies)]
    )
    actual_df = change_points.detect_latency_segments(
        create_log_lines_df(spark, {1: latencies})
    )
    assert_same_rows(
        actual_df.collect(),
        [(1, n, *row) for n, row in enumerate(expected_segments, start=1)],
    )
    assert len(size_estimates) == 6


def assert_regimes(rows):
    points = np.array([(row.y, row.x) for row in rows])
    labels = np.array([row.regime for row in rows])
    centroids = np.array(sorted({(row.centre_y, row.centre_x) for row in rows}))
    assert len(centroids) == min(3, len(np.unique(points, axis=0)))
    assigned_centroids = [tuple(centroids[row.regime - 1]) for row in rows]
    assert assigned_centroids == [(r.centre_y, r.centre_x) for r in rows]
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(rows)), labels - 1]
        <= squared_distances.min(axis=1) + 1e-12
    ).all()
    for label, centroid in enumerate(centroids, start=1):
        assert math.dist(points[labels == label].mean(axis=0), centroid) <= 0.01
    baseline_clusters = np.array_split(
        np.array(sorted(map(tuple, points))), min(3, len(points))
    )
    baseline_inertia = sum(
        cluster.var(axis=0).sum() * len(cluster) for cluster in baseline_clusters
    )
    assert squared_distances.min(axis=1).sum() <= baseline_inertia * 1.01 + 1e-3


def test_regime_clustering_converges(spark, medium_dir):
    rows = logs.window_regime_clusters(spark, medium_dir).collect()
    sql = f"""WITH {RESULT_LOGS_CTES}
        SELECT log_id, window_start, ln(1 + throughput), ln(1 + avg_latency) FROM log_windows"""
    assert_same_rows([row[:4] for row in rows], select(medium_dir, sql))
    assert_regimes(rows)


@pytest.mark.parametrize(
    "latencies", [[7], [0.1] * 11, [3] * 20 + [4], [3] * 20 + [4, 5]]
)
def test_regime_clustering_handles_few_distinct_points(spark, latencies):
    assert_regimes(
        regimes.cluster_windows(create_log_lines_df(spark, {1: latencies})).collect()
    )


def fit_reference_mixture(latencies, iterations):
    """Fit a Gaussian mixture by expectation-maximization, using raw densities of individual rows."""
    y = np.log1p(np.sort(latencies))
    components = [
        [0.5, y[percentile * (len(y) - 1) // 100], 1.0] for percentile in (25, 99)
    ]
    for _ in range(iterations):
        densities = [
            w * np.exp(-((y - m) ** 2) / (2 * v)) / math.sqrt(v)
            for w, m, v in components
        ]
        for component, density in zip(components, densities):
            posterior = density / sum(densities)
            mean = np.average(y, weights=posterior)
            component[:] = (
                posterior.mean(),
                mean,
                max(np.average((y - mean) ** 2, weights=posterior), 0.01),
            )
    (_, fast_mean, fast_variance), (slow_weight, slow_mean, slow_variance) = components
    return len(y), *map(
        float,
        (
            slow_weight,
            np.exp(fast_mean),
            fast_variance,
            np.exp(slow_mean),
            slow_variance,
        ),
    )


def test_mixture_fit_matches_reference_implementation(spark, medium_dir):
    latencies_by_run = select(
        medium_dir,
        f"WITH {TRACES_CTES} SELECT run_id, list(latency_ms) FROM timed GROUP BY 1",
    )
    expected = [
        (run_id, *fit_reference_mixture(latencies, 20))
        for run_id, latencies in latencies_by_run
    ]
    assert_same_rows(runs.latency_mixture_fit(spark, medium_dir).collect(), expected)


def test_mixture_fit_handles_small_and_low_variance_runs(spark):
    latencies_by_run = {
        1: [0, 1, 1, 1, 2, 3, 5, 900, 1000, 1000],
        2: [7],
        3: [4, 4, 5],
        4: [100, 101, 102, 103],
    }
    traces_df = create_traces_df(
        spark,
        [
            (run_id, None, 0, ms)
            for run_id, values in latencies_by_run.items()
            for ms in values
        ],
    )
    actual = mixture.fit_mixtures(traces_df, iterations=4).collect()
    assert_same_rows(
        actual,
        [
            (run_id, *fit_reference_mixture(values, 4))
            for run_id, values in latencies_by_run.items()
        ],
    )


def assert_effects_fit(effect_rows, observations):
    effects_by_level = {
        (r.factor, r.run_id if r.factor == "run" else r.region): r for r in effect_rows
    }
    residuals = defaultdict(list)
    for run_id, region, latency in observations:
        keys = ("run", run_id), ("region", region)
        for key in keys:
            residuals[key].append(
                math.log1p(latency) - sum(effects_by_level[k].effect for k in keys)
            )
    assert len(effect_rows) == len(residuals)
    for key, values in residuals.items():
        assert (
            effects_by_level[key].records == len(values) and abs(fmean(values)) < 1e-4
        )
    assert (
        abs(
            fmean(
                effects_by_level["region", region].effect
                for _, region, _ in observations
            )
        )
        < 1e-4
    )


def test_fitted_effects_have_zero_mean_residuals(spark, medium_dir):
    rows = select(
        medium_dir, f"WITH {TRACES_CTES} SELECT run_id, region, latency_ms FROM timed"
    )
    assert_effects_fit(runs.run_and_region_effects(spark, medium_dir).collect(), rows)


def test_effects_converge_when_runs_share_few_regions(spark):
    rng = Random(0)
    chained_rows = [
        (run_id, f"r{run_id + region_offset}", rng.randrange(9000))
        for run_id in range(1, 6)
        for region_offset in [0] * 9 + [1]
    ]
    rows = [*chained_rows, (9, None, 5), (9, None, 0)]
    traces_df = create_traces_df(
        spark, [(run_id, region, 0, latency) for run_id, region, latency in rows]
    )
    assert_effects_fit(effects.fit_effects(traces_df).collect(), rows)


def test_throughput_latency_curve_matches_isotonic_regression(spark, medium_dir):
    sql = f"""WITH {TRACES_CTES}, points AS (
            SELECT engine, count(*) AS size, avg(latency_ms) AS mean
            FROM timed JOIN bench_runs USING (run_id) GROUP BY engine, run_id, window_start)
        SELECT engine, size, size / 5, count(*), avg(mean) FROM points GROUP BY ALL ORDER BY ALL"""
    expected = []
    for _, group in itertools.groupby(
        select(medium_dir, sql), key=lambda point: point[0]
    ):
        points = list(group)
        cum_weights = np.cumsum([0, *(point[3] for point in points)])
        cum_sums = np.cumsum([0, *(point[3] * point[4] for point in points)])
        for index, point in enumerate(points):
            suffix = slice(index + 1, None)
            min_means = [
                (
                    (cum_sums[suffix] - cum_sums[i])
                    / (cum_weights[suffix] - cum_weights[i])
                ).min()
                for i in range(index + 1)
            ]
            expected.append((*point, float(max(min_means))))
    assert_same_rows(
        runs.throughput_latency_curve(spark, medium_dir).collect(), expected
    )


def test_confidence_intervals_match_larger_reference_bootstrap(spark, medium_dir):
    sql = f"""WITH {TRACES_CTES} SELECT run_id, list([n, total]) FROM (
        SELECT run_id, count(*) AS n, sum(latency_ms) AS total
        FROM timed GROUP BY run_id, window_start)
        GROUP BY 1"""
    intervals_by_run = {
        row.run_id: row
        for row in runs.run_latency_confidence(spark, medium_dir).collect()
    }
    windows_by_run = select(medium_dir, sql)
    assert len(intervals_by_run) == len(windows_by_run)
    for run_id, windows in windows_by_run:
        row, (counts, totals) = intervals_by_run[run_id], np.array(windows).T
        resample_indices = np.random.default_rng(0).integers(
            len(counts), size=(50_000, len(counts))
        )
        means = totals[resample_indices].sum(axis=1) / counts[resample_indices].sum(
            axis=1
        )
        q01, q05, q95, q99 = np.quantile(means, [0.01, 0.05, 0.95, 0.99])
        assert (row.windows, row.avg_latency_ms) == (
            len(counts),
            totals.sum() / counts.sum(),
        )
        assert q01 <= row.low_ms <= q05 and q95 <= row.high_ms <= q99


def test_confidence_intervals_for_small_runs_are_reproducible_with_seed(spark):
    rows = [(1, None, 0, 1), (1, None, 4, 2), (2, None, 0, 10), (2, None, 5, 30)]
    traces_df = create_traces_df(
        spark, rows + [(3, None, 5 * n, n * n) for n in range(30)]
    )
    actual = to_row_multiset(bootstrap.bootstrap_latency_intervals(traces_df, seed=1))
    assert {(1, 1, 1.5, 1.5, 1.5), (2, 2, 20.0, 10.0, 30.0)} < set(actual)
    assert actual == to_row_multiset(
        bootstrap.bootstrap_latency_intervals(traces_df.coalesce(1), seed=1)
    )


TRAINING_EXAMPLES_SQL = f"""WITH {RESULT_LOGS_CTES}, ahead AS (
    SELECT *, max(worst_p99_ms) OVER (PARTITION BY log_id ORDER BY window_start
        RANGE BETWEEN INTERVAL 1 SECOND FOLLOWING AND INTERVAL 30 SECOND FOLLOWING) > 2000
        AS breached
    FROM log_windows)
SELECT a.log_id, a.window_start, a.avg_latency, b.avg_latency, a.breached
FROM ahead a JOIN log_windows b
    ON a.log_id = b.log_id AND b.window_start = a.window_start + INTERVAL 30 SECOND"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_latency_and_breach_forecasts_beat_baselines_on_held_out_logs(
    spark, data_root, scale
):
    data_dir = str(data_root / scale)
    examples = select(data_dir, TRAINING_EXAMPLES_SQL)
    training = [example for example in examples if example[0] % 3]
    held_out = [example for example in examples if not example[0] % 3]

    latency_predictions = logs.latency_forecast(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in latency_predictions], [example[:4] for example in held_out]
    )
    current, actual, predicted = np.log1p([row[2:] for row in latency_predictions]).T
    training_mean = np.log1p([example[3] for example in training]).mean()
    model_error, *baseline_errors = (
        np.sqrt(((x - actual) ** 2).mean()) for x in (predicted, current, training_mean)
    )
    assert model_error <= 0.85 * min(baseline_errors)

    breach_predictions = logs.breach_early_warning(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in breach_predictions], [(*e[:2], e[4]) for e in held_out]
    )
    base_rate = fmean(example[4] for example in training)
    assert all(0 <= row.probability <= 1 for row in breach_predictions)
    model_error = fmean(
        (row.probability - row.breached) ** 2 for row in breach_predictions
    )
    assert model_error <= 0.65 * fmean(
        (base_rate - row.breached) ** 2 for row in breach_predictions
    )


def test_forecast_does_not_leak_future_data(spark):
    rng = Random(0)
    history = {log_id: [rng.randrange(3000) for _ in range(40)] for log_id in (1, 2, 3)}

    def collect_predictions(future_latencies):
        lines_df = create_log_lines_df(
            spark, history | {3: history[3] + future_latencies}
        )
        predictions_df = forecasts.forecast_latency(lines_df).predictions.select(
            "window_start", "predicted_ms"
        )
        return predictions_df.collect()

    assert_same_rows(
        collect_predictions([0] * 6), collect_predictions([10**6] * 6), tolerance=1e-6
    )


def test_forecasts_handle_little_or_no_training_data(spark):
    untrained = forecasts.forecast_latency(
        create_log_lines_df(spark, {3: [10, 20, 30, 40, 50, 60, 70]})
    )
    assert untrained.predictions.collect() == [(3, at(0), 10.0, 70.0, 10.0)]

    lines_df = create_log_lines_df(spark, {1: [5] * 7 + [9000], 3: [10**9] * 7})
    assert (
        0
        <= forecasts.forecast_latency(lines_df).predictions.first().predicted_ms
        < math.inf
    )
    assert (
        0 <= forecasts.predict_breaches(lines_df).predictions.first().probability <= 1
    )


def test_report_writes_held_out_errors_for_model_and_baseline(
    spark, medium_dir, folder
):
    lines_df = read_table(spark, medium_dir, "window_log_lines")
    predictions = forecasts.predict_breaches(lines_df).report(folder).collect()
    errors = spark.read.parquet(f"{folder}/errors").first()
    assert errors.examples == len(predictions) and errors.model < errors.training_share
    squared_errors = [(row.probability - row.breached) ** 2 for row in predictions]
    assert errors.model == pytest.approx(fmean(squared_errors))
