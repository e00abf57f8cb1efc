"""Tests for reports generated from text logs. The log lines are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from streamgauge.jobs import reports
from streamgauge.plans import window_steps
from streamgauge.schemas import LOG_LINE_SCHEMA
from streamgauge.streaming.tables import UpsertTable
from tests.support import at, create_df, make_result_line


def test_text_logs_produce_report_preview_and_charts(spark, folder, capsys):
    first_log_lines = [
        make_result_line(5, 4, 12.5, 14),
        make_result_line(0, 30, 100, 200, "WINDOW_STATS:1> "),
        make_result_line(0, 10, 300, 600, "WINDOW_STATS:1> "),
        "window_start=1704067210000, window_end=1704067215000, records=0",
        "KeyboardInterrupt",
    ]
    Path(folder, "a.log").write_text("\n".join(first_log_lines))
    Path(folder, "b.log").write_text(
        "\n".join(make_result_line(5 * n) for n in reversed(range(7)))
    )
    report_df = reports.report_on_logs(
        spark, [f"{folder}/*.log"], f"{folder}/out", show=True
    )

    columns = (
        "window_no",
        "records",
        "avg_latency",
        "p99",
        "weighted_avg_latency",
        "throughput",
    )
    assert sorted(
        report_df.filter("log_path LIKE '%a.log'").select(*columns).collect()
    ) == [
        (1, 40, 200.0, 400.0, 150.0, 8.0),
        (2, 4, 12.5, 14.0, 12.5, 0.8),
    ]
    assert pq.read_table(f"{folder}/out/report")["window_no"].to_pylist() == [
        1,
        2,
        *range(1, 8),
    ]
    assert pq.read_table(f"{folder}/out/preview").num_rows == 2 + 5
    assert len(capsys.readouterr().out.splitlines()) == 1 + 2 + 5
    assert len(list(Path(folder, "out", "charts").glob("chart=*"))) == 4
    assert pq.read_table(f"{folder}/out/charts").num_rows == 6 * 9


def test_report_is_sorted_by_window_start_and_log_id(spark, small_dir):
    rows = window_steps.report_sorted(spark, small_dir).collect()
    assert rows == sorted(rows, key=lambda row: (row.window_start, row.log_id))


def test_malformed_result_lines_are_quarantined(spark, folder):
    malformed = make_result_line(0).replace(".", ",")
    lines = [
        (1, n, line)
        for n, line in enumerate(
            [make_result_line(0), malformed, malformed, "noise"], 1
        )
    ]
    reports.audit_lines(create_df(spark, lines, LOG_LINE_SCHEMA), folder)
    assert sorted(spark.read.parquet(f"{folder}/quarantine").collect()) == lines[1:3]


def test_batch_merge_is_idempotent_after_partial_failure(spark, folder, monkeypatch):
    def load_batch(*lines):
        reports.MergedReport(spark, folder).load(
            create_df(spark, list(lines), LOG_LINE_SCHEMA)
        )

    def fail_merge(*args):
        raise OSError("stopped")

    first_line = (1, 1, make_result_line(0, 30, 100))
    second_line = (1, 2, make_result_line(0, 10, 400, 900))
    load_batch(first_line, (1, 3, make_result_line(5, 0)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(UpsertTable, "merge", fail_merge)
        load_batch(first_line, second_line)
    load_batch((2, 1, make_result_line(0, 10, 100)), (2, 2, "noise"))
    load_batch(first_line, second_line)
    load_batch((2, 2, "noise"))
    assert sorted(reports.MergedReport(spark, folder).read().collect()) == [
        (at(0), 2, 3, 50, 10.0, 200.0, 160.0, 900),
        (at(5), 1, 1, 0, 0.0, 100.0, None, 200),
    ]
