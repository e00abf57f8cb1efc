"""Tests that extreme numeric values do not fail an analysis. Reports and traces are synthetic."""

import json

import pytest

from streamgauge.analytics import progress, run_load
from streamgauge.functions.numbers import LONG_MAX, LONG_MIN
from streamgauge.schemas import LOG_LINE_SCHEMA, PROGRESS_REPORT_SCHEMA, TRACE_SCHEMA
from tests.support import START_MS, at, create_df


def report(second: int) -> str:
    extreme_value = LONG_MIN if second % 2 else LONG_MAX
    offsets = {"startOffset": LONG_MIN, "endOffset": LONG_MAX, "latestOffset": LONG_MIN}
    return json.dumps(
        {
            "id": "query",
            "runId": f"run-{second // 4}",
            "timestamp": f"2025-03-01T00:00:{second:02}Z",
            "batchId": extreme_value,
            "numInputRows": LONG_MAX,
            "inputRowsPerSecond": 1e308,
            "processedRowsPerSecond": 1e-300,
            "stateOperators": [{"numRowsTotal": extreme_value}],
            "sources": [
                {field: {"sales": {"0": offset}} for field, offset in offsets.items()}
            ],
        }
    )


@pytest.mark.parametrize(
    ("analysis", "column"),
    [
        (progress.find_backpressure, "input_rows"),
        (progress.partition_lag, "consumed"),
        (progress.state_trends, "rows_per_minute"),
        (progress.audit_restarts, "batch_step"),
    ],
)
def test_overflow_in_progress_reports_returns_null(spark, analysis, column):
    reports_df = create_df(
        spark, [(n, at(n), report(n)) for n in range(8)], PROGRESS_REPORT_SCHEMA
    )
    assert {row[column] for row in analysis(reports_df).collect()} == {None}


def test_overflow_in_polled_batch_ids_returns_null(spark):
    lines_df = create_df(spark, [(1, n, report(n)) for n in (1, 2)], LOG_LINE_SCHEMA)
    assert progress.summarize_polled_runs(lines_df).first().unseen_batches is None


def test_backlog_includes_sale_with_minimum_event_time(spark):
    rows = [
        (1, 1, None, None, LONG_MAX, START_MS),
        (1, 2, None, None, LONG_MIN, START_MS + 5000),
    ]
    assert sorted(
        run_load.backlog_timeline(create_df(spark, rows, TRACE_SCHEMA)).collect()
    ) == [
        (1, at(0), 1, 1, 1, None),
        (1, at(5), 0, 1, 0, None),
    ]
