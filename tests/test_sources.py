"""Tests for topic sources, table replay, rate-limited backlogs and text logs."""

import itertools
import json
import math
from collections import Counter
from datetime import UTC
from pathlib import Path
from random import Random

import pytest

from streamgauge.jobs import consumers
from streamgauge.plans import pairs, stream_steps, topics
from streamgauge.schemas import COMMIT_SCHEMA, MESSAGE_SCHEMA, MESSAGE_ID
from streamgauge.session import session_settings
from streamgauge.sources.feed import Subscription
from streamgauge.sources.logs import read_logs
from streamgauge.sources.tables import read_table
from streamgauge.sources.topics import FileTopic, KafkaTopic, from_kafka_records
from streamgauge.streaming.runner import DRAIN, StreamRun
from tests.support import (
    START_MS,
    at,
    append_file,
    remove_last_commit,
    create_df,
    make_message,
    select,
    create_topic,
    to_row_multiset,
)

pytestmark = pytest.mark.usefixtures("two_partitions")


def test_kafka_options():
    topic = KafkaTopic("broker.invalid:9092", "sales")
    assert topic.read_options(Subscription("latest", "totals", 100_000)) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "sales",
        "includeHeaders": "true",
        "startingOffsets": "latest",
        "groupIdPrefix": "totals",
        "maxOffsetsPerTrigger": "100000",
    }
    options = topic.read_options(Subscription(at(0).replace(tzinfo=UTC)))
    assert (
        options["startingTimestamp"] == str(START_MS)
        and "startingOffsets" not in options
    )
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "sales",
        "kafka.batch.size": "65536",
        "kafka.linger.ms": "5",
        "kafka.compression.type": "lz4",
        "kafka.buffer.memory": "67108864",
    }


def test_kafka_options_include_client_properties():
    properties = {"security.protocol": "SSL", "linger.ms": "50"}
    topic = KafkaTopic("broker.invalid:9092", properties=properties)
    for options in (topic.read_options(Subscription()), topic.write_options()):
        assert (options["kafka.security.protocol"], options["kafka.linger.ms"]) == (
            "SSL",
            "50",
        )


def test_kafka_subscription_resumes_from_committed_offsets(spark, monkeypatch):
    messages = [
        make_message(n, "x", partition_id=partition)
        for partition in (0, 1, 3)
        for n in (5, 9)
    ]
    monkeypatch.setattr(
        KafkaTopic,
        "read",
        lambda self, spark: create_df(spark, messages, MESSAGE_SCHEMA),
    )
    commits = [(1, "g", "sales", 0, 6, at(0)), (2, "g", "sales", 0, 7, at(0))]
    commits += [(3, "g", "sales", 1, 2, at(0)), (4, "other", "sales", 3, 9, at(0))]
    topic = KafkaTopic(
        "broker.invalid:9092", commits=create_df(spark, commits, COMMIT_SCHEMA)
    )
    starting_offsets = topic.resume_options(spark, Subscription(group="g"))[
        "startingOffsets"
    ]
    assert json.loads(starting_offsets) == {"sales": {"0": 7, "1": 5, "2": -2, "3": 5}}
    assert (
        topic.resume_options(spark, Subscription("latest", "new"))["startingOffsets"]
        == "latest"
    )


@pytest.mark.parametrize("continuous", [False, True])
def test_converts_kafka_records_to_message_schema(spark, continuous):
    records_df = spark.createDataFrame(
        [
            (
                None,
                b"a",
                "sales",
                1,
                2**40,
                at(0),
                0,
                [("trace", b"x"), ("producer_id", b"7")],
            ),
            (b"k", None, "sales", 2, 0, at(1), 1, None),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int, "
        "headers array<struct<key: string, value: binary>>",
    )
    messages_df = from_kafka_records(records_df, continuous)
    assert ", ".join(map(" ".join, messages_df.dtypes)) == MESSAGE_SCHEMA
    assert messages_df.drop("read_time").collect() == [
        (1, 2**40, "sales", None, b"a", at(0), 0, 7),
        (2, 0, "sales", b"k", None, at(1), 1, None),
    ]


@pytest.mark.parametrize(
    "settings", [{"start": "newest"}, {"start": at(0)}, {"max_per_trigger": 0}]
)
def test_subscription_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Subscription(**settings)


def test_publish_assigns_increasing_offsets_without_scanning_topic(
    spark, folder, monkeypatch
):
    topic = FileTopic(f"{folder}/topic")
    topic.publish(create_df(spark, [("first",)] * 10, "payload string"))
    with monkeypatch.context() as patched:
        patched.delattr(FileTopic, "read")
        topic.publish(create_df(spark, [], "payload string"))
        topic.publish(create_df(spark, [("second",)] * 10, "payload string"))
    rows = topic.read(spark).orderBy("msg_offset").collect()
    assert [row.payload for row in rows] == [b"first"] * 10 + [b"second"] * 10
    assert len({(row.partition_id, row.msg_offset) for row in rows}) == 20


def test_restart_resumes_from_saved_offsets_instead_of_latest(spark, folder):
    topic = create_topic(folder, [make_message(0, "old"), make_message(5, "old")])
    columns = ("partition_id", "start_offset", "skipped", "received")
    initial_df = consumers.audit_subscription(
        spark, topic, f"{folder}/job", start="latest"
    )
    assert set(to_row_multiset(initial_df, *columns)) == {(0, 6, 2, 0)}

    append_file(
        topic.path,
        [
            make_message(3, "late"),
            make_message(6, "new"),
            make_message(2, "new", partition_id=1),
        ],
    )
    resumed_df = consumers.audit_subscription(
        spark, topic, f"{folder}/job", start="latest"
    )
    assert set(to_row_multiset(resumed_df, *columns)) == {(0, 6, 3, 1), (1, 2, 0, 1)}


@pytest.mark.parametrize(
    ("group", "offsets"), [("known", [2, 3]), ("new", [0, 1, 2, 3])]
)
def test_job_starts_from_committed_group_offsets(spark, folder, group, offsets):
    commits_df = create_df(
        spark,
        [(1, "known", "sales", 0, 3, at(0)), (2, "known", "sales", 0, 2, at(0))],
        COMMIT_SCHEMA,
    )
    topic = FileTopic(
        append_file(f"{folder}/topic", [make_message(n, "x") for n in range(4)]),
        commits=commits_df,
    )
    job = consumers.subscribe(spark, topic, f"{folder}/job", group=group, trigger=DRAIN)
    assert sorted(row.msg_offset for row in job.result().collect()) == offsets


def test_consumer_group_offsets_persist_across_runs(spark, folder):
    topic = create_topic(
        folder, [make_message(0, "a"), make_message(1, "b")], [make_message(1, "b")]
    )
    commits_df = create_df(
        spark,
        [(1, "g", "sales", 0, 1, at(0)), (2, "h", "sales", 0, 99, at(0))],
        COMMIT_SCHEMA,
    )

    def consume_messages():
        delivered_df = consumers.deliver_to_groups(
            spark, topic, commits_df, f"{folder}/job"
        )
        return sorted(delivered_df.select("group_name", "payload_text").collect())

    assert consume_messages() == [("g", "b"), ("h", "a"), ("h", "b")]
    assert consume_messages() == []
    append_file(topic.path, [make_message(7, "c")])
    assert consume_messages() == [("g", "c"), ("h", "c")]


def assert_batches_capped(rows, max_batch_size):
    sizes = Counter(row.batch_no for row in rows)
    assert sorted(sizes) == list(range(1, len(sizes) + 1))
    assert max(sizes.values()) <= max_batch_size and len(sizes) <= 2 * math.ceil(
        len(rows) / max_batch_size
    )
    for prev, curr in itertools.pairwise(sorted(rows)):
        assert prev.partition_id != curr.partition_id or prev.batch_no <= curr.batch_no


def test_backlog_drains_in_capped_batches_across_restart(spark, folder):
    rng = Random(0)
    backlog = [
        make_message(offset, rng.choice([None, "abc"]), partition_id=partition)
        for partition, size in ((0, 150), (1, 40), (2, 1))
        for offset in rng.sample(range(2**32, 2**32 + 200), size)
    ]
    new_messages = [make_message(2**33 + n, "x") for n in range(3)]
    topic = create_topic(folder, backlog + backlog[:1] * 100)
    output_dir = f"{folder}/job"
    consumers.drain_backlog(spark, topic, output_dir, max_per_trigger=70)
    remove_last_commit(output_dir)
    append_file(topic.path, new_messages + backlog[:5])
    rows = (
        consumers.drain_backlog(spark, topic, output_dir, max_per_trigger=70)
        .result()
        .collect()
    )

    assert_batches_capped(rows, 70)
    assert sorted(row[:3] for row in rows) == sorted(
        (m["partition_id"], m["msg_offset"], m["payload"] and len(m["payload"]))
        for m in backlog + new_messages
    )
    assert {row.partition_id for row in rows if row.batch_no == 1} == {0, 1, 2}


def test_queued_multi_file_batches_are_not_merged(spark, folder, monkeypatch):
    monkeypatch.setattr("streamgauge.sources.backlog.MESSAGES_PER_TASK", 2)
    topic = create_topic(folder, [make_message(n, "x") for n in range(9)])
    output_dir = f"{folder}/job"
    StreamRun(spark, output_dir).read(topic, max_per_trigger=8)
    append_file(topic.path, [make_message(n, "x") for n in range(9, 17)])
    rows = (
        consumers.drain_backlog(spark, topic, output_dir, max_per_trigger=8)
        .result()
        .collect()
    )
    assert [row.batch_no for row in sorted(rows)] == [1] * 8 + [2] + [3] * 8
    with pytest.raises(ValueError, match="another cap"):
        consumers.drain_backlog(spark, topic, output_dir, max_per_trigger=4)


def test_backlog_limits_batches_staged_ahead(spark, folder, monkeypatch):
    monkeypatch.setattr("streamgauge.sources.backlog.BATCHES_AHEAD", 2)
    topic = create_topic(
        folder, *([make_message(n, "x") for n in range(k, k + 5)] for k in (5, 0))
    )
    StreamRun(spark, f"{folder}/job").read(topic, max_per_trigger=2)
    assert len(list(Path(folder, "job").glob("**/staged/**/part-*"))) == 2
    job = consumers.drain_backlog(spark, topic, f"{folder}/job", max_per_trigger=2)
    assert [row.batch_no for row in sorted(job.result().collect())] == sorted(
        [*range(1, 6)] * 2
    )


def test_capped_queries_deliver_messages_exactly_once(spark, small_dir):
    delivered_df = topics.capped_micro_batches(spark, small_dir)
    expected = "SELECT DISTINCT partition_id, msg_offset, octet_length(payload) FROM sale_messages"
    assert to_row_multiset(delivered_df, *MESSAGE_ID, "payload_bytes") == Counter(
        select(small_dir, expected)
    )
    assert_batches_capped(delivered_df.collect(), 100_000)

    ranges_df = stream_steps.source_batch_cap(spark, small_dir, cap=200)
    sizes = [
        size for _, size in ranges_df.groupBy("batch_no").sum("messages").collect()
    ]
    expected = select(
        small_dir, "SELECT DISTINCT partition_id, msg_offset FROM sensor_messages"
    )
    assert max(sizes) <= 200 and sum(sizes) == len(expected)


@pytest.mark.parametrize(
    ("query", "table", "order", "chunks"),
    [
        (pairs.replay_table_in_order, "keyed_pairs", ["arrival_time", "pair_id"], 5),
        (stream_steps.source_table_replay, "offset_commits", ["commit_id"], 3),
    ],
)
def test_replay_delivers_balanced_batches_in_order(
    spark, medium_dir, query, table, order, chunks
):
    replayed_df = query(spark, medium_dir)
    assert to_row_multiset(replayed_df.drop("batch_no")) == to_row_multiset(
        read_table(spark, medium_dir, table)
    )
    batch_numbers = [row.batch_no for row in replayed_df.orderBy(*order).collect()]
    assert batch_numbers == sorted(batch_numbers) and set(batch_numbers) == set(
        range(1, chunks + 1)
    )
    assert all(
        0.5 <= size * chunks / len(batch_numbers) <= 2
        for size in Counter(batch_numbers).values()
    )


def test_line_numbers_are_stable_across_part_files_and_split_sizes(spark, folder):
    long_log = [f"line {n}\r" if n % 7 else "" for n in range(3000)]
    Path(folder, "long.log").write_text("\n".join(long_log))
    for batch_id, content in ((10, b"c\xff\n"), (2, b"a\nb\n")):
        Path(folder, "run", f"batch={batch_id}").mkdir(parents=True)
        Path(folder, "run", f"batch={batch_id}", "part-00000.txt").write_bytes(content)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_logs(spark, [f"{folder}/long.log", f"{folder}/run"])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3100"}):
        rows = lines_df.collect()

    def get_numbered_lines(log_name):
        return sorted(
            (row.line_no, row.line) for row in rows if row.log_path.endswith(log_name)
        )

    assert get_numbered_lines("long.log") == list(enumerate(long_log, start=1))
    assert get_numbered_lines("run") == [(1, "a"), (2, "b"), (3, "c�")]
    assert len({row.log_id for row in rows}) == 2
