"""Tests for load generation, both as batch tables and as rate-limited real-time streams."""

import json
import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit

from streamgauge.analytics.producers import infer_plans
from streamgauge.jobs import live_benchmark, producers
from streamgauge.jobs.live_benchmark import TICK_MS, Schedule
from streamgauge.plans import load, record_steps, stream_steps
from streamgauge.schemas import LOAD_PLAN_SCHEMA, MESSAGE_SCHEMA
from streamgauge.sources.generators import (
    RateLimitedSource,
    planned_readings,
    planned_sales,
)
from streamgauge.sources.tables import read_table
from streamgauge.sources.topics import FileTopic
from tests.awkward_tables import generate_edge_case_tables
from tests.support import START_MS, at, create_df, make_message, select, to_row_multiset

PLANNED_EVENTS_SQL = """
SELECT plan_id, seq, epoch_us(start_time) // 1000 + seq * 1000 // rate_per_s
FROM (SELECT *, unnest(range(rate_per_s * duration_s)) AS seq FROM load_plans
      WHERE topic = '{}' AND start_time IS NOT NULL AND rate_per_s > 0)"""


def assert_uniform_distribution(values, num_categories):
    counts = Counter(values)
    expected = counts.total() / num_categories
    assert len(counts) == num_categories
    assert all(
        abs(count - expected) <= 5 * math.sqrt(expected) for count in counts.values()
    )


def test_sales_load_matches_plans_and_is_uniform(spark, medium_dir):
    sales = load.generate_sales_load(spark, medium_dir).collect()
    assert sorted(row[:3] for row in sales) == sorted(
        select(medium_dir, PLANNED_EVENTS_SQL.format("sales"))
    )
    assert {row.amount for row in sales} == set(range(1, 101))
    assert_uniform_distribution((row.region for row in sales), 4)
    assert_uniform_distribution(((row.region, row.amount) for row in sales), 400)
    for row in sales:
        assert json.loads(row.payload) == {
            name: row[name] for name in ("region", "amount", "event_time")
        }


def test_sensor_load_matches_plans_and_is_uniform(spark, medium_dir):
    readings = load.generate_sensor_load(spark, medium_dir).collect()
    planned_events = select(medium_dir, PLANNED_EVENTS_SQL.format("sensor_topic"))
    assert sorted(row[:3] for row in readings) == sorted(
        (p, n, ms // 1000) for p, n, ms in planned_events
    )
    assert_uniform_distribution((row.sensor_id for row in readings), 3)
    assert_uniform_distribution((min(row.temperature // 1, 29) for row in readings), 10)
    assert_uniform_distribution((min(row.humidity // 3, 19) for row in readings), 10)
    for row in readings:
        assert 20 <= row.temperature == round(row.temperature, 2) <= 30
        assert 30 <= row.humidity == round(row.humidity, 2) <= 60
        fields = {name: row[name] for name in ("sensor_id", "temperature", "humidity")}
        assert json.loads(row.payload) == fields | {"timestamp": row.reading_time}


def test_generated_values_depend_on_seed_not_partitioning(spark):
    plans_df = create_df(
        spark, generate_edge_case_tables(0)["load_plans"], LOAD_PLAN_SCHEMA
    )
    for generate, expected_count in ((planned_sales, 210), (planned_readings, 150)):
        generated_rows = to_row_multiset(generate(plans_df, seed=1))
        assert generated_rows.total() == expected_count
        assert generated_rows == to_row_multiset(generate(plans_df.coalesce(1), seed=1))
        assert generated_rows != to_row_multiset(generate(plans_df, seed=2))


def test_planned_sales_are_published_without_keys(spark, folder):
    plans_df = create_df(
        spark, generate_edge_case_tables(0)["load_plans"], LOAD_PLAN_SCHEMA
    )
    topic = FileTopic(f"{folder}/topic")
    sales = producers.publish_sales_load(plans_df, topic, max_amount=2).collect()
    assert {row.amount for row in sales} == {1, 2}
    assert min(row.event_time for row in sales) == START_MS
    published = to_row_multiset(topic.read(spark), "topic", "msg_key", "payload")
    assert published == Counter(("sales", None, row.payload.encode()) for row in sales)


def test_generated_load_uses_captured_message_timestamps(spark, small_dir):
    timestamps_sql = "SELECT DISTINCT partition_id, msg_offset, epoch_us(record_time) // 1000 FROM {}"
    for query, table in (
        (record_steps.generate_sales, "sale_messages"),
        (record_steps.generate_sensors, "sensor_messages"),
    ):
        generated_rows = to_row_multiset(
            query(spark, small_dir), "partition_id", "msg_offset", "event_time"
        )
        assert generated_rows == Counter(
            select(small_dir, timestamps_sql.format(table))
        )


def test_inferred_plans_reproduce_captured_load(spark):
    seconds = [0, 0, 1, 1, 12, 24]
    plans_df = infer_plans(
        create_df(
            spark,
            [make_message(n, "x", s) for n, s in enumerate(seconds)],
            MESSAGE_SCHEMA,
        )
    )
    sessions_df = plans_df.select("start_time", "rate_per_s", "duration_s", "messages")
    assert sorted(sessions_df.collect()) == [(at(0), 1, 13, 5), (at(24), 1, 1, 1)]
    assert planned_sales(plans_df).select("plan_id", "seq").distinct().count() == 14


def test_readings_are_published_at_configured_rate(spark, folder):
    source = RateLimitedSource(2, "sensor_topic")
    topic = FileTopic(f"{folder}/topic", "sensor_topic")
    job = producers.publish_stream(spark, source, topic, folder)
    job.stop_when(
        lambda: sum(p.numInputRows for p in job.query.recentProgress) >= 6, 60
    )
    counts_by_second = Counter(
        json.loads(row.payload)["timestamp"] for row in job.result().collect()
    )
    complete_seconds = range(min(counts_by_second) + 1, max(counts_by_second))
    assert complete_seconds and all(
        counts_by_second[second] == 2 for second in complete_seconds
    )


def test_schedule_emits_each_planned_sale_at_its_scheduled_tick(spark, small_dir):
    plans_df = read_table(spark, small_dir, "load_plans")
    schedule = Schedule.of(plans_df).within(7)
    ticks_df = spark.range(3 * 710).selectExpr("id div 3 AS tick", "id % 3 AS lane")
    payloads = schedule.sales_at(col("tick"), col("lane"), 3)
    emitted_df = ticks_df.select("tick", explode(payloads).alias("payload"))
    assert to_row_multiset(emitted_df, "payload") == to_row_multiset(
        planned_sales(plans_df), "payload"
    )
    for tick, payload in emitted_df.collect():
        scheduled_ms = (
            json.loads(payload)["event_time"] - schedule.first_ms
        ) / schedule.speed_up
        assert -1 < scheduled_ms - tick * TICK_MS < TICK_MS


def test_schedule_emits_all_sales_for_many_plans_of_mixed_duration(spark):
    plans_df = spark.range(100_001).selectExpr(
        "id AS plan_id",
        "'sales' AS topic",
        f"timestamp_millis({START_MS} + id * 997) AS start_time",
        "1 AS rate_per_s",
        "if(id % 40000 = 7, 5000, 1) AS duration_s",
    )
    schedule = Schedule.of(plans_df).within(20)
    emitted_df = spark.range(2010).select(
        explode(schedule.sales_at(col("id"), lit(0), 1))
    )
    assert to_row_multiset(emitted_df) == to_row_multiset(
        planned_sales(plans_df), "payload"
    )


def test_retried_ticks_are_deduplicated_keeping_earliest_attempt(spark, folder):
    def write_tick(name, value, processed_offsets):
        record = {
            "value": value,
            "sales": 2,
            "tick_ms": 1000,
            "due": [-9, -4],
            "handled": processed_offsets,
        }
        Path(folder, f"part-{name}.json").write_text(json.dumps(record))

    is_complete = live_benchmark._make_completion_check(spark, folder, 4)
    assert not is_complete()
    write_tick("retry", 0, [70, 71])
    write_tick("first", 0, [1, 2])
    assert not is_complete()
    write_tick("last", 1, [3, 3])
    assert is_complete()
    timings_df = live_benchmark._sale_timings(
        spark.read.json(folder, live_benchmark._TICK_LINE_SCHEMA)
    )
    expected = [(991, 1001, 10), (991, 1003, 12), (996, 1002, 6), (996, 1003, 7)]
    assert sorted(timings_df.collect()) == expected


def test_continuous_and_micro_batch_modes_process_all_planned_events(spark, small_dir):
    event_times = [
        row[2] for row in select(small_dir, PLANNED_EVENTS_SQL.format("sales"))
    ]
    mode_metrics = load.live_latency_benchmark(spark, small_dir, seconds=2).collect()
    assert sorted((row.mode, row.records) for row in mode_metrics) == [
        ("continuous", len(event_times)),
        ("micro_batch", len(event_times)),
    ]
    for row in mode_metrics:
        assert 0 <= row.p50_ms <= row.p95_ms <= row.p99_ms <= row.max_ms < 60_000
        assert row.speed_up == pytest.approx(
            (max(event_times) - min(event_times)) / 2000, rel=0.01
        )
        assert row.offered_rps == pytest.approx(len(event_times) / 2)
        assert 1.9 <= len(event_times) / row.throughput_rps <= 2.1 + row.max_ms / 1000


def test_continuous_processing_counts_every_message(spark, small_dir):
    histogram = stream_steps.stream_continuous(spark, small_dir).collect()
    assert sum(row.records for row in histogram) == len(
        select(small_dir, PLANNED_EVENTS_SQL.format("sales"))
    )
