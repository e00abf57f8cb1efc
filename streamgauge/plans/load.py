"""Queries that generate load from the plans in ``load_plans`` or the sales in ``run_traces``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamgauge.jobs import live_benchmark, producers
from streamgauge.schemas import SALES_TOPIC, SENSOR_TOPIC
from streamgauge.sources.tables import read_table
from streamgauge.sources.topics import FileTopic
from streamgauge.storage import create_scratch_folder


def generate_sales_load(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate sales from the load plans, publish them to a new topic and return them."""
    plans = read_table(spark, data_dir, "load_plans")
    return producers.publish_sales_load(
        plans, _create_topic(spark, SALES_TOPIC), seed=seed
    )


def generate_sensor_load(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Generate sensor readings from the load plans, publish them to a new topic and return them."""
    plans = read_table(spark, data_dir, "load_plans")
    return producers.publish_sensor_load(
        plans, _create_topic(spark, SENSOR_TOPIC), seed=seed
    )


def publish_recorded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales recorded in past trials to a new topic and read them back."""
    traces = read_table(spark, data_dir, "run_traces")
    return producers.publish_traced_sales(traces, _create_topic(spark, SALES_TOPIC))


PUBLISH_RECORDED_SALES_SQL = """
SELECT DISTINCT 'sales' AS topic, NULL::BLOB AS msg_key,
    json_object('order_id', sale_id, 'region', region, 'amount', amount, 'event_time', event_time)
        ::VARCHAR AS payload,
    sale_id, region, amount, event_time
FROM run_traces"""


def live_latency_benchmark(
    spark: SparkSession, data_dir: str, seconds: float = 8
) -> DataFrame:
    """Measure live latency and throughput of the sales load in micro-batch and continuous modes.

    The load plans are time-scaled to run within ``seconds``, preserving their load profile. The
    result reports the scaling factor as ``speed_up``.
    """
    plans = read_table(spark, data_dir, "load_plans")
    scratch_dir = create_scratch_folder(spark, "live")
    speed_up = live_benchmark.Schedule.of(plans).within(seconds).speed_up
    return live_benchmark.compare_modes(plans, scratch_dir, speed_up=speed_up)


def _create_topic(spark: SparkSession, name: str) -> FileTopic:
    return FileTopic(f"{create_scratch_folder(spark, 'topics')}/{name}", name)
