"""Tests for the CLI and shared storage configuration."""

from types import SimpleNamespace

import pytest

from streamgauge import cli, storage
from streamgauge.plans.catalog import all_queries
from streamgauge.schemas import LOAD_PLAN_SCHEMA
from streamgauge.session import ALLOW_DUPLICATE_KEYS_CONF, allow_duplicate_json_keys
from streamgauge.sources.generators import RateLimitedSource
from streamgauge.sources.topics import FileTopic, KafkaTopic
from tests.support import at, append_file


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command_line: str) -> str:
        cli.main(command_line.split())
        return capsys.readouterr().out

    return run_command


def test_publish_measure_and_report_end_to_end(spark, run, folder):
    plans_dir = append_file(
        f"{folder}/plans", [(1, "sales", at(0), 100, 3)], LOAD_PLAN_SCHEMA
    )
    run(f"publish-sales-load {plans_dir} {folder}/topic --seed 3 --max-amount 500")
    assert "north" in run(
        f"keep-regional-totals {folder}/topic {folder}/totals --until drained"
    )
    output = run(
        f"measure-regional-latency {folder}/topic --output-root {folder}/runs --show --until closed"
    )
    assert output.count("WINDOW_STATS:") == 4
    run(f"report-on-logs {folder}/runs {folder}/report")
    assert spark.read.parquet(f"{folder}/report/report").select(
        "records"
    ).collect() == [(300,)]


def test_queries_can_be_listed_and_run(spark, run, small_dir, folder):
    assert len(run("queries").splitlines()) == len(all_queries())
    run(f"query report_head {small_dir} --output {folder}/head")
    assert spark.read.parquet(f"{folder}/head").count() == 5


def test_closed_windows_are_printed_once_with_label_prefix(
    spark, run, small_dir, folder
):
    output_lines = run(
        f"query sink_console_append {small_dir} --output {folder}/minutes"
    ).splitlines()
    stored_rows = spark.read.parquet(f"{folder}/minutes").collect()
    assert output_lines and sorted(output_lines) == sorted(
        "MINUTE> {}\t{}\t{}".format(*r) for r in stored_rows
    )


def test_options_default_to_job_settings():
    parse_args = cli.build_parser().parse_args
    defaults = parse_args("measure-global-latency in out".split())
    actual = (defaults.start, defaults.max_per_trigger, defaults.every)
    assert actual == ("latest", 100_000, "100 milliseconds")
    overrides = parse_args(
        "measure-global-latency in out --max-per-trigger none --start 2025-03-01T00:00Z".split()
    )
    assert overrides.max_per_trigger is None and overrides.start.year == 2025
    assert parse_args("sum-pairs in out --show".split()).show
    assert parse_args(
        "measure-regional-latency in --per-record-clock".split()
    ).per_record_clock
    assert parse_args("compare-modes plans out --speed-up 2.5".split()).speed_up == 2.5


def test_open_source_parses_uris(spark, small_dir):
    source = cli.open_source(spark, "kafka://a.invalid:1,b.invalid:2/t")
    assert source == KafkaTopic("a.invalid:1,b.invalid:2", "t")
    commits_path = f"{small_dir}/offset_commits.parquet"
    source = cli.open_source(
        spark, f"kafka://a.invalid:1/t?commits={commits_path}&linger.ms=50"
    )
    assert (
        source.properties == {"linger.ms": "50"}
        and "next_offset" in source.commits.columns
    )
    assert cli.open_source(spark, "hdfs:///capture?topic=t") == FileTopic(
        "hdfs:///capture", "t"
    )
    assert cli.open_source(spark, "paced:sensor_topic?rate=2") == RateLimitedSource(
        2, "sensor_topic"
    )
    replay = cli.open_source(
        spark, f"replay:{small_dir}/keyed_pairs.parquet?order=arrival_time,pair_id"
    )
    assert (replay.order_by, replay.chunks) == (["arrival_time", "pair_id"], 5)


def test_allow_duplicate_json_keys_does_not_override_explicit_config(spark):
    new_session = spark.newSession()
    new_session.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "false")
    with pytest.raises(ValueError, match=ALLOW_DUPLICATE_KEYS_CONF):
        allow_duplicate_json_keys(new_session)
    new_session.conf.unset(ALLOW_DUPLICATE_KEYS_CONF)
    allow_duplicate_json_keys(new_session)
    assert new_session.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "true"


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.shared_root(configured_session) == "hdfs:///shared"
