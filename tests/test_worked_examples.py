"""Tests for analytics queries on small inputs with hand-calculated expected results."""

import json

import pytest

from streamgauge.plans.catalog import all_queries
from tests.awkward_tables import write_tables
from tests.support import (
    START_MS,
    assert_same_rows,
    at,
    make_message,
    make_result_line,
    make_sale_message,
)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list
    ) -> None:
        result_df = all_queries()[query_name](spark, write_tables(tmp_path, tables))
        assert_same_rows(result_df.collect(), expected)

    return assert_query_result


def run(run_id: int, engine: str = "micro_batch", started: int = 0) -> tuple:
    return run_id, 1, engine, 4, None, None, at(started)


def make_traces(run_id: int, second: float, *latencies: int) -> list[tuple]:
    """Build a run's trace rows with the same completion time, using each latency as the sale ID."""
    done_ms = START_MS + round(second * 1000)
    return [
        (run_id, latency, None, None, done_ms - latency, done_ms)
        for latency in latencies
    ]


def make_log_rows(*lines: str) -> list[tuple]:
    return [(1, 10 * index, line) for index, line in enumerate(lines, start=1)]


def test_engine_comparison_uses_pooled_latencies(check):
    # The first configuration pools latencies 0, 10, 30 and 80 from windows of 2, 1 and 1 rows.
    check(
        "engine_comparison",
        [
            ("micro_batch", 4, None, 2, 4, 30.0, 10, 30, 30, 80, 4 / 15, 0.4, 2),
            ("per_record", 4, None, 1, 1, 5.0, 5, 5, 5, 5, 0.2, 0.2, 1),
            ("continuous", 4, None, 1, 0, *[None] * 8),
        ],
        bench_runs=[run(1), run(2), run(3, "per_record"), run(4, "continuous")],
        run_traces=make_traces(1, 0, -7, 10)
        + make_traces(1, 5, 30)
        + make_traces(2, 0, 80)
        + make_traces(3, 0, 5),
    )


def test_sale_is_late_once_partition_watermark_reaches_window_end(check):
    # The sale at 7s advances the watermark to 5s, the end of the first window.
    sales = [
        make_sale_message(0, 6.999),
        make_sale_message(1, 4),
        make_sale_message(2, 7),
        make_sale_message(3, 4),
        make_sale_message(4, 5),
    ]
    check(
        "late_sales",
        [(0, 3, "north", 200, START_MS + 4000, START_MS + 5000, START_MS + 5000, 0)],
        sale_messages=[*sales, sales[3], make_sale_message(9, 0, partition_id=1)],
    )


def test_consumer_lag_counts_stored_offsets_from_last_commit(check):
    committed_offsets = enumerate([9, None, 4])
    check(
        "consumer_group_lag",
        [
            ("g", "sales", 0, 4, 10, 2, at(4), 1),
            ("g", "sales", 1, None, 3, 1, at(0), 0),
        ],
        offset_commits=[
            (n, "g", "sales", 0, offset, at(0)) for n, offset in committed_offsets
        ],
        sale_messages=[
            make_message(2, "", partition_id=1),
            *(make_message(n, "", n) for n in (1, 4, 9, 9)),
        ],
    )


def test_stall_recovery_ends_at_first_sale_within_latency_threshold(check):
    # A gap of exactly 5s is not a stall. Two sales were created before the 15s stall ended.
    completions = [(0, 1), (5, 1), (20, 9000), (21, 2001), (23, 2000)]
    check(
        "run_stall_recovery",
        [(1, START_MS + 5000, START_MS + 20_000, 15_000, 2, 3000)],
        run_traces=[
            row
            for second, latency in completions
            for row in make_traces(1, second, latency)
        ],
    )


def test_flags_regression_when_latency_exceeds_previous_run_by_over_20_percent(check):
    check(
        "run_regression_check",
        [
            (3, 100, 100, None, None, None, None),
            (2, 120, 120, 3, 100, 100, False),
            (1, 145, 145, 2, 120, 120, True),
        ],
        bench_runs=[run(3), run(2, started=1), run(4, started=2), run(1, started=3)],
        run_traces=make_traces(3, 0, 100)
        + make_traces(2, 0, 120)
        + make_traces(1, 0, 145),
    )


def test_latency_distribution_distances(check):
    # The CDFs differ by 0.5 at 1, 2, 3, 4 and 5. Of four pairs, run 1 is lower in three and ties one.
    check(
        "latency_distribution_distance",
        [(1, 1, 2, 2, 2, 0.5, 2.5, 0.875)],
        bench_runs=[run(1), run(2)],
        run_traces=make_traces(1, 0, 1, 3) + make_traces(2, 0, 3, 6),
    )


def test_sustained_throughput_is_minimum_of_three_windows_within_latency_threshold(
    check,
):
    windows = [[1], [1, 1], [1, 1, 1], [600] * 4, [2001] * 5]
    check(
        "sustainable_throughput",
        [
            (1, 500, 3, 0.2, at(0)),
            (1, 2000, 4, 0.4, at(5)),
            (1, 10_000, 5, 0.6, at(10)),
        ],
        run_traces=[
            row
            for n, latencies in enumerate(windows)
            for row in make_traces(1, 5 * n, *latencies)
        ],
    )


def test_tracebacks_report_frame_count_error_and_latest_window(check):
    header = "Traceback (most recent call last):"
    body = ['  File "a.py"', "    run()", '  File "b.py"', "OSError:  disk: full"]
    check(
        "log_tracebacks",
        [
            (1, 10, 0, "KeyboardInterrupt", None, None),
            (1, 50, 2, "OSError", "disk: full", at(5)),
            (1, 100, 0, None, None, at(5)),
        ],
        window_log_lines=make_log_rows(
            header,
            "KeyboardInterrupt",
            make_result_line(5),
            make_result_line(0),
            header,
            *body,
            header,
        ),
    )


def test_steady_phase_starts_when_latency_drops_to_twice_median(check):
    # The median of the five mean latencies is 200, so the steady phase starts at the second window.
    windows = [
        (50, 900, 1000),
        (10, 400, 500),
        (20, 100, 200),
        (30, 200, 300),
        (40, 100, 200),
    ]
    check(
        "log_run_phases",
        [
            (1, "catch_up", at(0), 1, 50, 10.0, 10.0, 10.0, 900.0, 1000.0, 1000),
            (1, "steady", at(5), 4, 100, 5.0, 4.0, 8.0, 200.0, 300.0, 500),
        ],
        window_log_lines=make_log_rows(
            *(make_result_line(5 * n, *metrics) for n, metrics in enumerate(windows))
        ),
    )


def test_batch_cost_model_fits_least_squares_line(check):
    # The fit 100 + rows / 10 has residuals 0, 5, -10, 5 and 0, so R-squared is 1000 / 1150.
    def make_report(batch_id: int, duration_ms: int) -> tuple:
        fields = {
            "runId": "r",
            "batchId": batch_id,
            "timestamp": "2025-03-01T00:00:00Z",
        }
        fields |= {
            "numInputRows": 100 * batch_id,
            "durationMs": {"triggerExecution": duration_ms},
        }
        return batch_id, at(0), json.dumps(fields)

    check(
        "batch_cost_model",
        [("r", 5, 100.0, 0.1, 1000 / 1150, 1e8 / 10_100)],
        progress_reports=[
            make_report(*pair) for pair in enumerate([999, 110, 125, 120, 145, 150])
        ],
    )
