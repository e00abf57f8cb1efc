"""Tests for stateful jobs across micro-batches, restarts and duplicate input."""

import json
import time
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from streamgauge.jobs import archive, pairs, progress, sales, traces
from streamgauge.schemas import (
    MESSAGE_SCHEMA,
    PAIR_SCHEMA,
    PROGRESS_REPORT_SCHEMA,
    RUN_SCHEMA,
    TRACE_SCHEMA,
)
from streamgauge.session import session_settings
from streamgauge.sources.tables import TableStream
from streamgauge.streaming import sinks, tables, tuning
from streamgauge.streaming.runner import DRAIN, LIVE, DRAIN_AND_CLOSE, Job, StreamRun
from streamgauge.streaming.tables import TimeSpan, UpsertTable
from streamgauge.streaming.tuning import build_stream_settings
from tests.support import (
    START_MS,
    at,
    append_file,
    remove_last_commit,
    create_df,
    make_message,
    make_sale_message,
    to_row_multiset,
)

pytestmark = pytest.mark.usefixtures("two_partitions")

EPOCH_OFFSET_S = -START_MS // 1000


def create_table_stream(base_dir, schema, *batches):
    for batch in batches:
        append_file(f"{base_dir}/input", batch, schema)
    return TableStream(f"{base_dir}/input", schema, files_per_batch=1)


def run_with_failure_and_restart(
    start_job, spark, base_dir, schema, first_batch, second_batch, **settings
):
    """Run a job on one batch, simulate a failure before its commit, and restart with a second."""
    output_dir = f"{base_dir}/job"
    start_job(
        spark,
        create_table_stream(base_dir, schema, first_batch),
        output_dir,
        trigger=DRAIN,
        **settings,
    )
    remove_last_commit(output_dir)
    return start_job(
        spark,
        create_table_stream(base_dir, schema, second_batch),
        output_dir,
        trigger=DRAIN_AND_CLOSE,
        **settings,
    ).result()


@pytest.fixture(params=[tuning.SORTED_BYTES_PER_TASK, 200], ids=["small", "large"])
def any_batch_size(request, monkeypatch):
    """Vary the size threshold so a few rows exercise both the small- and large-batch code paths."""
    monkeypatch.setattr(tuning, "SORTED_BYTES_PER_TASK", request.param)


@pytest.fixture
def no_cache(spark, monkeypatch):
    """Disable persist() so that every scan of a batch is counted in numInputRows."""
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)


def has_state(base_dir) -> bool:
    return any(Path(base_dir).glob("job/_checkpoint/query/state/*/*"))


def make_sensor_message(
    offset, second, sensor_id="sensor_1", event_time_s=0, **readings
):
    fields = {
        "sensor_id": sensor_id,
        **readings,
        "timestamp": START_MS // 1000 + event_time_s,
    }
    return make_message(offset, fields, second)


def test_regional_totals_resume_and_emit_complete_output(spark, folder, capsys):
    long_name = "x" * 50
    first_batch = [
        make_sale_message(0, 0, amount=151),
        make_sale_message(1, 0, amount=150),
        make_sale_message(2, 0, region=long_name),
    ]
    second_batch = [make_sale_message(3, 1, amount=2**31 - 1)]
    totals_df = run_with_failure_and_restart(
        sales.keep_regional_totals,
        spark,
        folder,
        MESSAGE_SCHEMA,
        first_batch,
        second_batch,
        show=True,
    )
    assert sorted(totals_df.collect()) == [
        ("north", 2**31 + 150, 2),
        (long_name, 200, 1),
    ]
    assert f"{long_name}\t200\t1" in capsys.readouterr().out.split("Batch 1")[1]


def test_routes_each_row_to_either_sales_or_quarantine(spark, folder):
    # The malformed payload is synthetic test data.
    first_batch = [make_sale_message(0, 0), make_message(1, b"\xff")]
    second_batch = [make_sale_message(2, 0), make_message(3, None)]
    run_with_failure_and_restart(
        sales.quarantine_malformed,
        spark,
        folder,
        MESSAGE_SCHEMA,
        first_batch,
        second_batch,
    )
    valid_df, quarantined_df = (
        spark.read.parquet(f"{folder}/job/{name}") for name in ("sales", "quarantine")
    )
    assert sorted(valid_df.select("msg_offset", "amount").collect()) == [
        (0, 200),
        (2, 200),
    ]
    assert sorted(
        quarantined_df.select("msg_offset", "payload", "error").collect()
    ) == [
        (1, b"\xff", "not_json"),
        (3, None, "null_payload"),
    ]


def test_sum_pairs_keeps_arbitrarily_late_records(spark, folder):
    batches = [[(n, 1, 10, at(second))] for n, second in enumerate([3, 600, 1200, 4])]
    source = create_table_stream(folder, PAIR_SCHEMA, *batches)
    sums_df = pairs.sum_pairs(
        spark, source, f"{folder}/job", trigger=DRAIN_AND_CLOSE
    ).result()
    actual = sorted(sums_df.select("window_start", "total").collect())
    assert actual == [(at(0), 20), (at(600), 10), (at(1200), 10)]
    with pytest.raises(ValueError, match="needs a lateness"):
        pairs.sum_pairs(spark, source, f"{folder}/live", trigger=LIVE)


@pytest.mark.parametrize("lateness", [None, "1 second"])
def test_sums_and_prints_pairs_at_or_before_epoch(spark, folder, capsys, lateness):
    seconds = [-(10**9) - 1, -8, -1, 0]
    source = create_table_stream(
        folder, PAIR_SCHEMA, [(s, 1, 10, at(EPOCH_OFFSET_S + s)) for s in seconds]
    )
    settings = {
        "seconds": 7,
        "lateness": lateness,
        "show": True,
        "trigger": DRAIN_AND_CLOSE,
    }
    sums_df = pairs.sum_pairs(spark, source, f"{folder}/job", **settings).result()
    assert to_row_multiset(sums_df, "window_start") == Counter(
        (at(EPOCH_OFFSET_S + s // 7 * 7),) for s in seconds
    )
    assert (
        "1\t1970-01-01 00:00:00\t1970-01-01 00:00:07\t10\n" in capsys.readouterr().out
    )


def test_stop_waits_for_running_batch_to_commit(spark, folder):
    events = []

    def slow_batch_handler(batch_df, batch_id):
        events.append("begun")
        time.sleep(2)
        events.append(batch_df.count())

    run = StreamRun(spark, f"{folder}/job")
    stream_df = run.read(create_table_stream(folder, PAIR_SCHEMA, [(1, 1, 1, at(0))]))
    Job(
        run.start(stream_df, sinks.foreach_batch_sink(slow_batch_handler)), list
    ).stop_when(lambda: bool(events), 60)
    assert (
        events == ["begun", 1]
        and Path(folder, "job/_checkpoint/query/commits/0").exists()
    )


def test_stream_settings_respect_session_shuffle_partitions(spark, folder):
    settings = build_stream_settings(
        spark, folder, useful_tasks=0.1, long_running=False
    )
    assert settings["spark.sql.shuffle.partitions"] == "2"


def test_time_span_excludes_days_without_rows(spark):
    days_df = create_df(
        spark, [(at(day * 86_400),) for day in range(-100, 1)], "time timestamp"
    )
    batch_df = create_df(
        spark, [(at(-100 * 86_400),), (at(0),), (None,)], "time timestamp"
    )
    assert days_df.filter(TimeSpan.of(batch_df, "time").covers("time")).count() == 2
    assert days_df.filter(TimeSpan.of(days_df, "time").covers("time")).count() == 101


def test_windows_close_with_no_data_micro_batches_disabled(spark, folder):
    source = create_table_stream(folder, PAIR_SCHEMA, [(1, 1, 10, at(0))])
    with session_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        job = pairs.sum_pairs(spark, source, f"{folder}/job", trigger=DRAIN_AND_CLOSE)
    assert job.result().collect() == [(1, at(0), at(5), 10)]


def test_large_backlog_is_split_into_multiple_batches(spark, folder, monkeypatch):
    monkeypatch.setattr("streamgauge.sources.tables.BATCH_BYTES_PER_TASK", 1)
    for n, second in enumerate([600, 3, 4]):
        append_file(f"{folder}/input", [(n, 1, 10, at(second))], PAIR_SCHEMA)
    source = TableStream(f"{folder}/input", PAIR_SCHEMA)
    job = pairs.sum_pairs(spark, source, f"{folder}/job", trigger=DRAIN_AND_CLOSE)
    assert job.query.lastProgress.batchId >= 3
    assert to_row_multiset(job.result(), "window_start", "total") == Counter(
        [(at(0), 20), (at(600), 10)]
    )


def test_late_pair_updates_window_and_cumulative_distinct_estimates(spark, folder):
    first_batch = [(1, 1, 0, at(0)), (2, 1, 0, at(61)), (3, None, 0, at(120))]
    second_batch = [(4, 2, 0, at(59)), (5, 1, 0, at(1))]
    estimates_df = run_with_failure_and_restart(
        pairs.estimate_distinct_keys,
        spark,
        folder,
        PAIR_SCHEMA,
        first_batch,
        second_batch,
    )
    assert sorted(estimates_df.collect()) == [
        (at(0), 3, 2, 2),
        (at(60), 1, 1, 2),
        (at(120), 1, 0, 2),
    ]


def test_archive_deduplicates_messages(spark, folder):
    def start_job(spark, source, output_dir, trigger):
        return archive.archive_messages(spark, [source], output_dir, trigger=trigger)

    old_msg = make_message(0, b"\xff", -30 * 86_400)
    null_msg = make_message(1, None, producer_id=None)
    new_msg = make_message(1, "x", topic="other")
    manifest_df = run_with_failure_and_restart(
        start_job,
        spark,
        folder,
        MESSAGE_SCHEMA,
        [old_msg, old_msg, null_msg],
        [null_msg, new_msg, old_msg],
    )
    actual = sorted(
        manifest_df.select(
            "topic", "record_date", "messages", "null_payloads"
        ).collect()
    )
    assert actual == [
        ("other", date(2025, 3, 1), 1, 0),
        ("sales", date(2025, 1, 30), 1, 0),
        ("sales", date(2025, 3, 1), 1, 1),
    ]
    assert Path(
        folder, "job", "archive", "topic=sales", "record_date=2025-01-30"
    ).is_dir()
    archive_df = spark.read.parquet(f"{folder}/job/archive")
    assert to_row_multiset(archive_df, *old_msg) == Counter(
        tuple(row.values()) for row in (old_msg, null_msg, new_msg)
    )


@pytest.mark.usefixtures("any_batch_size", "no_cache")
def test_archive_scans_batch_once_for_stats_and_once_for_write(spark, folder):
    source = create_table_stream(
        folder, MESSAGE_SCHEMA, [make_message(n, "x") for n in range(5)]
    )
    job = archive.archive_messages(spark, [source], f"{folder}/job", trigger=DRAIN)
    assert job.query.lastProgress.numInputRows == 2 * 5


@pytest.mark.usefixtures("any_batch_size")
def test_archive_handles_empty_batches_null_keys_and_reused_offsets(spark, folder):
    def archive_and_get_manifest(*batches):
        source = create_table_stream(folder, MESSAGE_SCHEMA, *batches)
        job = archive.archive_messages(spark, [source], f"{folder}/job", trigger=DRAIN)
        return to_row_multiset(
            job.result(), "topic", "record_date", "partition_id", "messages"
        )

    assert (
        not archive_and_get_manifest([]) and not Path(folder, "job", "archive").exists()
    )
    # A null timestamp matches no time span, so such rows are only deduplicated within a batch.
    null_row = dict.fromkeys(make_message(0, None))
    assert archive_and_get_manifest(
        [null_row] * 3, [null_row, make_message(0, ""), make_message(0, "x")]
    ) == Counter([("", None, None, 2), ("sales", date(2025, 3, 1), 0, 2)])


def test_only_hot_keys_are_deduplicated_before_shuffle(spark, folder, monkeypatch):
    monkeypatch.setattr(tuning, "SORTED_BYTES_PER_TASK", 50_000)
    monkeypatch.setattr(tables, "_MANY_COPIES", 1000)
    monkeypatch.setattr(tables, "_SAMPLED_SHARE", 0.1)
    schema = "id bigint, time timestamp"
    dedup_inputs = []
    hot_keys = [(1, at(-1)), (None, None)]
    other_keys = [(n, at(n)) for n in range(-50, 50)]

    def deduplicate(df):
        dedup_inputs.append(to_row_multiset(df))
        return df.distinct()

    table = tables.DistinctTable(
        spark, f"{folder}/table", schema, ["id", "time"], "time", "day"
    )
    span = table.add(
        create_df(spark, hot_keys * 3000 + other_keys, schema), deduplicate
    )
    assert dedup_inputs == [Counter(other_keys), Counter(hot_keys * 3000)]
    assert to_row_multiset(table.read(), "id", "time") == Counter(hot_keys + other_keys)
    intervals_s = [
        [bound // 10**6 + EPOCH_OFFSET_S for bound in interval]
        for interval in span.stretches
    ]
    assert intervals_s == [[-50, -1], [0, 49]]


def test_temporary_files_from_failed_append_are_not_committed(spark, folder):
    stale_dir = "_temporary/0/task_202503010000000000_0001_m_000000/topic=sales/record_date=2025-03-01"
    append_file(f"{folder}/job/archive/{stale_dir}", [make_message(0, "x")])
    source = create_table_stream(folder, MESSAGE_SCHEMA, [make_message(0, "x")])
    job = archive.archive_messages(spark, [source], f"{folder}/job", trigger=DRAIN)
    assert job.result().select("messages").collect() == [(1,)]


def test_drop_resends_deduplicates_across_restart(spark, folder):
    original = make_message(0, None, producer_id=None)
    resend = original | {"msg_offset": 9, "partition_id": 3, "read_time": at(9000)}
    windows_df = run_with_failure_and_restart(
        archive.drop_resends,
        spark,
        folder,
        MESSAGE_SCHEMA,
        [original],
        [resend, make_message(1, "")],
    )
    assert windows_df.collect() == [(at(0), 3, 2, 1, 0.4)]
    deduplicated_df = spark.read.parquet(f"{folder}/job/clean")
    assert sorted(row.msg_offset for row in deduplicated_df.collect()) == [0, 1]


@pytest.mark.usefixtures("no_cache")
def test_drop_resends_scans_batch_three_times_and_reports_with_one_shuffle(
    spark, folder
):
    source = create_table_stream(
        folder, MESSAGE_SCHEMA, [make_message(n, "x") for n in range(5)]
    )
    job = archive.drop_resends(spark, source, f"{folder}/job", trigger=DRAIN)
    assert job.query.lastProgress.numInputRows == 3 * 5
    plan = job.result()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_resend_report_ignores_empty_batches_null_timestamps_and_uncounted_rows(
    spark, folder
):
    message = make_message(0, None, producer_id=None)
    null_time_msg = make_message(1, "", record_time=None)
    source = create_table_stream(
        folder, MESSAGE_SCHEMA, [], [message, message, null_time_msg, null_time_msg]
    )
    job = archive.drop_resends(spark, source, f"{folder}/job", trigger=DRAIN)
    assert [path.name for path in Path(folder, "job", "received").glob("batch=*")] == [
        "batch=1"
    ]
    assert spark.read.parquet(f"{folder}/job/clean").count() == 2
    # Simulate a partial write: the next batch has written its messages but not yet its counts.
    append_file(
        f"{folder}/job/clean/record_date=2025-03-01", [make_message(2, "x", 60)]
    )
    assert job.result().collect() == [(at(0), 2, 1, 1, 0.2)]


def test_task_count_scales_with_batch_and_history_size(spark, folder, monkeypatch):
    monkeypatch.setattr(tuning, "SORTED_BYTES_PER_TASK", 20_000)
    messages = [make_message(n, f"{n:0100}") for n in range(1100)]

    def run_and_count_files(batch: list[dict], expected_totals: tuple[int, int]) -> int:
        source = TableStream(append_file(f"{folder}/topic", batch), MESSAGE_SCHEMA)
        job = archive.drop_resends(spark, source, f"{folder}/job", trigger=DRAIN)
        assert job.result().select("received", "sends").collect() == [expected_totals]
        return len(list(Path(folder, "job", "clean").glob("*/part-*")))

    # Each task writes one file. The second batch is small, but is compared with all of the first.
    assert run_and_count_files(messages[:1000] + messages[:10], (1010, 1000)) == 9
    assert run_and_count_files(messages[990:], (1120, 1100)) == 9 + 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_large_batch_keeps_earliest_record_for_hot_key(spark, folder, monkeypatch):
    monkeypatch.setattr(tuning, "SORTED_BYTES_PER_TASK", 100_000)
    monkeypatch.setattr(tables, "_MANY_COPIES", 1000)
    monkeypatch.setattr(tables, "_SAMPLED_SHARE", 0.1)
    hot_key_messages = [
        make_message(n, None, producer_id=None, read_time=at(5000 - n))
        for n in range(3000)
    ]
    other_messages = [make_message(3000 + n, str(n // 2)) for n in range(6)]
    first_batch = hot_key_messages + other_messages[:3]
    second_batch = other_messages[3:] + hot_key_messages
    windows_df = run_with_failure_and_restart(
        archive.drop_resends, spark, folder, MESSAGE_SCHEMA, first_batch, second_batch
    )
    assert windows_df.collect() == [(at(0), 6006, 4, 6002, 0.8)]
    deduplicated_df = spark.read.parquet(f"{folder}/job/clean")
    assert sorted(row.msg_offset for row in deduplicated_df.collect()) == [
        2999,
        3000,
        3002,
        3004,
    ]


@pytest.mark.parametrize("rates_only", [False, True])
def test_progress_samples_are_appended_exactly_once(spark, folder, rates_only):
    def make_report(report_id, batch_id, num_input_rows):
        fields = {
            "timestamp": "2025-03-01T00:00:00.000001Z",
            "batchId": batch_id,
            "numInputRows": num_input_rows,
        }
        return report_id, at(0), json.dumps(fields)

    first_batch = [make_report(2, 0, 22), make_report(1, 0, 11)]
    second_batch = [make_report(3, 0, 33), make_report(4, 1, 44)]
    start_job = progress.log_progress_metrics
    samples_df = run_with_failure_and_restart(
        start_job,
        spark,
        folder,
        PROGRESS_REPORT_SCHEMA,
        first_batch,
        second_batch,
        rates_only=rates_only,
    )
    actual = sorted(samples_df.select("batch_time", "num_input_rows").collect())
    assert actual == [(at(1e-6), 11), (at(1e-6), 44)]
    assert len(samples_df.columns) == (4 if rates_only else 12)
    lines = spark.read.text(f"{folder}/job/samples").collect()
    assert len(lines) == 2 and all(
        '"input_rows_per_second":null' in line.value for line in lines
    )
    assert all(list(json.loads(line.value)) == samples_df.columns for line in lines)


@pytest.mark.parametrize("batch_bytes", [600, 2**40])
def test_keeps_earliest_report_regardless_of_file_order(
    spark, folder, monkeypatch, batch_bytes
):
    monkeypatch.setattr("streamgauge.sources.tables.BATCH_BYTES_PER_TASK", batch_bytes)
    for report_id in (3, 2, 1):
        continuous_report = json.dumps(
            {"timestamp": "2025-03-01T00:00:00Z", "numInputRows": report_id}
        )
        append_file(
            f"{folder}/input",
            [(report_id, at(0), continuous_report)],
            PROGRESS_REPORT_SCHEMA,
        )
    source = TableStream(f"{folder}/input", PROGRESS_REPORT_SCHEMA)
    job = progress.log_progress_metrics(
        spark, source, folder, rates_only=True, trigger=DRAIN
    )
    assert job.result().collect() == [(at(0), 1, None, None)]


def make_trace(run_id, sale_id, done_ms, latency_ms=0):
    return (
        run_id,
        sale_id,
        None,
        None,
        START_MS + done_ms - latency_ms,
        START_MS + done_ms,
    )


def test_late_trace_updates_only_affected_window(spark, folder):
    first_batch = [
        make_trace(1, 1, 0, 10),
        make_trace(1, 2, 1, 30),
        make_trace(2, 1, 0, 5),
        make_trace(1, 3, 600_000, 7),
    ]
    metrics_df = run_with_failure_and_restart(
        traces.keep_window_metrics,
        spark,
        folder,
        TRACE_SCHEMA,
        first_batch,
        [make_trace(1, 4, 2, 20)],
    )
    assert sorted(
        metrics_df.select("run_id", "window_start", "records", "p50_ms").collect()
    ) == [
        (1, at(0), 3, 20),
        (1, at(600), 1, 7),
        (2, at(0), 1, 5),
    ]
    assert spark.read.parquet(f"{folder}/job/metrics/changes/batch=1").count() == 1


@pytest.mark.parametrize("lateness", [None, "1 minute"])
def test_match_engines_joins_traces_across_restart(spark, folder, lateness):
    engines = enumerate(["micro_batch", "per_record"], start=1)
    runs_df = create_df(
        spark,
        [(run_id, 7, engine, None, None, None, at(0)) for run_id, engine in engines],
        RUN_SCHEMA,
    )

    def start_job(spark, source, output_dir, trigger):
        return traces.match_engines(
            spark, source, runs_df, output_dir, lateness=lateness, trigger=trigger
        )

    first_batch = [
        make_trace(1, 1, 0),
        make_trace(1, 2, 0),
        make_trace(1, 3, -START_MS),
        make_trace(2, 3, -START_MS - 1),
    ]
    second_batch = [
        make_trace(1, 1, 0),
        make_trace(2, 1, 5000),
        make_trace(2, 2, 5001),
        make_trace(9, 1, 0),
    ]
    matches_df = run_with_failure_and_restart(
        start_job, spark, folder, TRACE_SCHEMA, first_batch, second_batch
    )
    assert to_row_multiset(
        matches_df, "sale_id", "left_run_id", "right_run_id", "lead_ms"
    ) == Counter(
        [(1, 1, 2, 5000), (2, 1, None, None), (2, None, 2, None), (3, 1, 2, -1)]
    )
    assert has_state(folder) == bool(lateness)


def test_upsert_table_reads_only_latest_snapshot_and_later_changes(spark, folder):
    schema = "key int, value string"
    table = UpsertTable(spark, folder, schema, ["key"], snapshot_every=2)
    batches = [
        [(1, "a"), (None, "b")],
        [(1, None)],
        [(2, "c")],
        [(None, "d")],
        [(2, "e")],
    ]
    for batch_id, rows in enumerate(batches):
        table.merge(create_df(spark, rows, schema), batch_id)
    table.merge(create_df(spark, [(2, "repeated")], schema), 4)
    assert to_row_multiset(table.read()) == Counter([(1, None), (None, "d"), (2, "e")])
    input_dirs = {
        "/".join(Path(file).parts[-3:-1]) for file in table.read().inputFiles()
    }
    assert input_dirs == {"snapshots/batch=3", "changes/batch=4"}
