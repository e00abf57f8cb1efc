"""Tests for the latency jobs across micro-batches, restarts and failures."""

import json
import math
import re
import time
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from streamgauge.jobs import alerts, latency, regional_latency, sales
from streamgauge.plans import sales as sales_queries
from streamgauge.plans import stream_steps, window_steps
from streamgauge.plans.shared_sql import SALES_CTES, TRACES_CTES
from streamgauge.sources.generators import RateLimitedSource
from streamgauge.sources.tables import read_table
from streamgauge.sources.topics import FileTopic
from streamgauge.streaming.progress_log import CONTINUOUS_SAMPLE, MICRO_BATCH_SAMPLE
from streamgauge.streaming.runner import CONTINUOUS, DRAIN, DRAIN_AND_CLOSE, Trigger
from tests.support import (
    START_MS,
    at,
    append_file,
    remove_last_commit,
    make_message,
    make_sale_message,
    select,
    create_topic,
    to_row_multiset,
)

pytestmark = pytest.mark.usefixtures("two_partitions")


def read_json_lines(directory: str) -> list[dict]:
    files = sorted(Path(directory).glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_global_latency_updates_windows_under_rate_limit_and_logs_progress(
    spark, folder
):
    batch = [
        make_sale_message(0, 1, 10),
        make_sale_message(1, 7, -4),
        make_message(2, "junk", 2),
        make_sale_message(3, 3, 30),
        make_sale_message(3, 3, 30),
    ]
    job = latency.measure_global_latency(
        spark,
        create_topic(folder, batch),
        f"{folder}/job",
        start="earliest",
        max_per_trigger=2,
        trigger=Trigger(every="100 milliseconds", until="drained"),
    )
    assert sorted(job.result().collect()) == [
        (at(0), at(5), 4, 30, 30, 30, 70 / 3, 0.8),
        (at(5), at(10), 1, -4, -4, -4, -4.0, 0.2),
    ]
    samples = read_json_lines(f"{folder}/job/progress")
    assert [(s["batchId"], s["numInputRows"]) for s in samples] == [(0, 2), (1, 2)]
    assert all(
        list(s) == list(MICRO_BATCH_SAMPLE) and s["batchDurationMs"] > 0
        for s in samples
    )


def test_rate_limit_defers_messages_arriving_mid_run_without_data_loss(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("streamgauge.streaming.tables.KEPT_SNAPSHOTS", 3)
    topic = FileTopic(append_file(f"{folder}/topic", [make_sale_message(0, 0)]))
    job = latency.measure_global_latency(
        spark, topic, f"{folder}/job", max_per_trigger=2
    )
    pending_batches = [
        [make_sale_message(n, 1) for n in offsets]
        for offsets in ([6, 7], [1, 2, 3, 4, 5])
    ]

    def get_batch_sizes() -> list[int]:
        return [
            report.numInputRows
            for report in job.query.recentProgress
            if report.numInputRows
        ]

    def publish_and_check_completion() -> bool:
        if (sum(get_batch_sizes()), len(pending_batches)) in ((0, 2), (5, 1)):
            append_file(topic.path, pending_batches.pop())
        return sum(get_batch_sizes()) >= 7

    job.stop_when(publish_and_check_completion, 120)
    assert get_batch_sizes() == [2, 2, 1, 2] and job.query.exception() is None
    assert job.result().select("records").collect() == [(7,)]
    assert len(list(Path(folder, "job", "windows").glob("batch=*"))) == 3


def compute_nearest_rank_percentiles(values: list[int]) -> list:
    ranked = sorted(value for value in values if value is not None)
    return [
        ranked[math.ceil(p * len(ranked)) - 1] if ranked else None
        for p in (0.5, 0.95, 0.99)
    ]


def test_approximate_percentiles_are_exact_in_small_windows(spark, medium_dir):
    percentile_cols = ("p50_latency_ms", "p95_latency_ms", "p99_latency_ms")
    result_df = sales_queries.global_window_latency_job(spark, medium_dir)
    windows = select(
        medium_dir,
        f"""WITH {SALES_CTES} SELECT make_timestamp(epoch_us(read_time) // 5000000 * 5000000),
        list(epoch_us(read_time) // 1000 - event_time) FROM strict_sales GROUP BY 1""",
    )
    expected = Counter(
        (start, len(xs), *compute_nearest_rank_percentiles(xs)) for start, xs in windows
    )
    assert (
        to_row_multiset(result_df, "window_start", "records", *percentile_cols)
        == expected
    )

    result_df = window_steps.window_percentiles_approx(spark, medium_dir)
    sql = f"WITH {TRACES_CTES} SELECT run_id, window_start, list(latency_ms) FROM timed GROUP BY ALL"
    expected = Counter(
        (run_id, start, *compute_nearest_rank_percentiles(xs))
        for run_id, start, xs in select(medium_dir, sql)
    )
    assert (
        to_row_multiset(result_df, "run_id", "window_start", *percentile_cols)
        == expected
    )


def test_record_latency_appends_exactly_once_after_failure(spark, folder):
    topic = create_topic(folder, [make_sale_message(0, 0, 5), make_message(1, None)])
    output_dir = f"{folder}/job"
    latency.measure_record_latency(
        spark, topic, output_dir, start="earliest", trigger=DRAIN
    )
    remove_last_commit(output_dir)
    append_file(
        topic.path,
        [make_sale_message(2, 1, -7), make_message(3, {"event_time": -(2**63)})],
    )
    job = latency.measure_record_latency(
        spark, topic, output_dir, start="earliest", trigger=DRAIN
    )
    latency_rows = job.result().select("msg_offset", "latency_ms").collect()
    assert sorted(latency_rows) == [(0, 5), (1, None), (2, -7), (3, None)]
    assert all(len(record) == 8 for record in read_json_lines(f"{output_dir}/records"))
    progress_fields = {
        tuple(sample) for sample in read_json_lines(f"{output_dir}/progress")
    }
    assert progress_fields == {tuple(CONTINUOUS_SAMPLE)}


def test_record_latency_runs_in_continuous_mode_only_for_supported_sources(
    spark, folder
):
    with pytest.raises(ValueError, match="micro-batches"):
        latency.measure_record_latency(
            spark, create_topic(folder, []), f"{folder}/a", trigger=CONTINUOUS
        )
    job = latency.measure_record_latency(
        spark, RateLimitedSource(2), f"{folder}/b", trigger=CONTINUOUS
    )
    job.stop_when(lambda: len(read_json_lines(f"{folder}/b/records")) >= 3, 60)
    offsets = sorted(row.msg_offset for row in job.result().collect())
    assert job.query.exception() is None and offsets == list(range(len(offsets)))


def test_regional_windows_are_emitted_once_on_close(spark, folder, capsys):
    topic = create_topic(
        folder,
        [make_sale_message(0, 1, 10), make_message(1, "{", 2)],
        [make_sale_message(2, 4, 21), make_sale_message(3, 5, 7)],
    )
    output_root = f"{folder}/runs"
    options = {"lateness": "0 seconds", "show": True}
    job = regional_latency.measure_regional_latency(
        spark, topic, output_root, trigger=DRAIN, **options
    )
    assert job.result().select("window_start", "records", "p99_ms").collect() == [
        (at(0), 2, 10)
    ]
    first_line = job.result().first().line
    assert re.fullmatch(
        rf"Skipping malformed event: \{{, error: not_json\nWINDOW_STATS:\d+> {first_line}\n",
        capsys.readouterr().out,
    )

    (run_dir,) = Path(output_root).iterdir()
    assert re.fullmatch(r"\d{8}_\d{6}", run_dir.name)
    remove_last_commit(str(run_dir))
    append_file(topic.path, [make_sale_message(4, 9, 9)])
    job = regional_latency.measure_regional_latency(
        spark,
        topic,
        output_root,
        resume=run_dir.name,
        trigger=DRAIN_AND_CLOSE,
        **options,
    )
    assert to_row_multiset(job.result(), "window_start", "records") == Counter(
        [(at(0), 2), (at(5), 2)]
    )
    assert to_row_multiset(spark.read.text(str(run_dir)), "value") == to_row_multiset(
        job.result(), "line"
    )
    rejects_df = regional_latency.RunFolder(spark, str(run_dir)).rejects.read()
    assert rejects_df.collect() == [(0, 1, b"{", "not_json", 1)]
    with pytest.raises(ValueError, match="closed for good"):
        regional_latency.measure_regional_latency(
            spark, topic, output_root, resume=run_dir.name, trigger=DRAIN
        )


def test_rejects_are_written_per_batch_and_excluded_from_state(spark, folder):
    batches = [
        [make_sale_message(0, 1), *(make_message(10 * b + n, "{") for n in range(1, 6))]
        for b in range(3)
    ]
    topic = create_topic(folder, *batches)
    job = regional_latency.measure_regional_latency(
        spark, topic, f"{folder}/runs", trigger=DRAIN
    )
    (run_dir,) = Path(folder, "runs").iterdir()
    rejects_df = regional_latency.RunFolder(spark, str(run_dir)).rejects.read_numbered()
    assert (
        to_row_multiset(rejects_df, "batch") == {(0,): 5, (1,): 5, (2,): 5}
        and job.result().isEmpty()
    )
    assert (
        max(p.stateOperators[0].numRowsUpdated for p in job.query.recentProgress) == 1
    )


def test_per_record_clock_measures_latency_with_executor_time(spark, folder):
    before_ms = time.time() * 1000
    job = regional_latency.measure_regional_latency(
        spark,
        create_topic(folder, [make_sale_message(0, 0)]),
        folder,
        per_record_clock=True,
        trigger=DRAIN_AND_CLOSE,
    )
    window = job.result().first()
    assert window.window_start == at(0)
    assert before_ms <= START_MS + window.p50_ms <= time.time() * 1000


def test_windows_close_on_idle_stream(spark, small_dir):
    windows = sales_queries.close_windows_on_idle_stream(spark, small_dir).collect()
    counts_by_region = Counter()
    for window in windows:
        counts_by_region[window.region] += window.records
        assert 0 <= window.close_delay_ms < 30_000
    expected = select(
        small_dir,
        f"WITH {SALES_CTES} SELECT region, count(*) FROM timed_sales GROUP BY 1",
    )
    assert (
        counts_by_region == dict(expected)
        and len({window.window_start for window in windows}) > 1
    )


def test_breach_episode_alerts_once_across_batches_and_restart(spark, folder):
    def run_alert_job(trigger):
        options = {"limit_ms": 100, "lateness": "0 seconds", "trigger": trigger}
        job = alerts.alert_on_breaches(spark, topic, f"{folder}/job", **options)
        return sorted(job.result().collect(), key=lambda episode: episode.episode_start)

    def make_delayed_sale(second, latency_ms=101):
        return make_sale_message(second, second, latency_ms, region=None)

    topic = create_topic(
        folder,
        [make_delayed_sale(0), make_delayed_sale(5, 300)],
        [make_delayed_sale(10)],
    )
    assert run_alert_job(DRAIN) == []
    remove_last_commit(f"{folder}/job")
    append_file(
        topic.path,
        [
            make_delayed_sale(15, 100),
            make_delayed_sale(20),
            make_delayed_sale(30),
            make_delayed_sale(35),
        ],
    )
    assert run_alert_job(DRAIN) == [(None, at(0), at(15), 3, 3, 300)]
    assert (
        run_alert_job(DRAIN_AND_CLOSE)
        == run_alert_job(DRAIN_AND_CLOSE)
        == [
            (None, at(0), at(15), 3, 3, 300),
            (None, at(30), at(40), 2, 2, 101),
        ]
    )


def test_breach_alert_is_emitted_when_stream_goes_idle(spark, folder):
    source = RateLimitedSource(4, messages=4)
    job = alerts.alert_on_breaches(
        spark, source, folder, limit_ms=-1, min_windows=1, seconds=2
    )
    job.stop_when(lambda: sum(row.records for row in job.result().collect()) == 4, 120)


@pytest.mark.parametrize("batch_bytes", [1500, 2**40])
def test_stored_backlog_is_processed_in_read_time_order(
    spark, folder, monkeypatch, batch_bytes
):
    monkeypatch.setattr("streamgauge.sources.tables.BATCH_BYTES_PER_TASK", batch_bytes)
    for second in (90, 60, 30, 0):
        append_file(f"{folder}/topic", [make_sale_message(second, second)])
    topic = FileTopic(f"{folder}/topic")
    job = sales.count_by_event_time(
        spark, topic, folder, min_batches=1, trigger=DRAIN_AND_CLOSE
    )
    assert [row.records for row in job.result().collect()] == [1] * 4


def test_every_sale_is_either_counted_or_reported_as_dropped(spark, small_dir):
    windows = stream_steps.stream_watermark(spark, small_dir).collect()
    counted, dropped = (
        sum(row[name] for row in windows) for name in ("records", "dropped")
    )
    assert [(counted + dropped,)] == select(
        small_dir, "SELECT count(*) FROM sale_messages"
    )
    assert 0 < dropped < counted / 10 and min(row.dropped for row in windows) == 0


def test_event_time_windows_drop_and_report_late_events(spark, folder):
    seconds_by_batch = [[1, 4], [6.5], [3], [12], [13], [2, 2], [30]]
    topic = create_topic(
        folder,
        *(
            [make_sale_message(0, second) for second in batch]
            for batch in seconds_by_batch
        ),
    )

    def run_count_job(trigger):
        job = sales.count_by_event_time(spark, topic, f"{folder}/job", trigger=trigger)
        return sorted(
            ((row[0] - START_MS) // 1000, row.records) for row in job.result().collect()
        )

    assert run_count_job(DRAIN) == [(0, 3), (5, 1), (10, 2)]
    assert run_count_job(DRAIN_AND_CLOSE) == [(0, 3), (5, 1), (10, 2), (30, 1)]
    assert spark.read.parquet(f"{folder}/job/late").collect() == [(9, 7, 2)]


def test_event_time_windows_count_every_row_within_watermark_delay(spark, small_dir):
    counts_by_window = defaultdict(int)
    for row in sales_queries.event_time_windows(spark, small_dir).collect():
        assert (
            row.window_end_ms == row.window_start_ms + 5000
            and row.window_end_ms not in counts_by_window
        )
        counts_by_window[row.window_end_ms] = row.records
    bounds = select(
        small_dir,
        f"""WITH {SALES_CTES}, events AS (
            SELECT if(event_time BETWEEN 0 AND 253402300799999, event_time,
                epoch_us(record_time) // 1000) AS t, max(t) OVER (ORDER BY read_time) AS newest
            FROM strict_sales)
        SELECT t // 5000 * 5000 + 5000 AS ends,
            count(*) FILTER (t // 5000 * 5000 + 5000 > newest - 2000), count(*)
        FROM events GROUP BY 1""",
    )
    assert all(
        on_time <= counts_by_window[end] <= total for end, on_time, total in bounds
    )
    assert len(counts_by_window) == len(bounds)
