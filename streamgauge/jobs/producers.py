"""Jobs that publish generated or replayed load to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamgauge.functions.payloads import decode, encode_json
from streamgauge.operators.records import parse_json
from streamgauge.schemas import SALE_SCHEMA, JsonSchema
from streamgauge.sources.feed import Source
from streamgauge.sources.generators import MAX_AMOUNT, planned_readings, planned_sales
from streamgauge.sources.topics import Topic
from streamgauge.streaming import sinks
from streamgauge.streaming.runner import LIVE, Job, StreamRun, Trigger

# Use bigint because a recorded sale's ID may overflow the 32-bit order ID.
_RECORDED_SALE = JsonSchema({**SALE_SCHEMA.fields, "order_id": "bigint"})


def publish_sales_load(
    plans: DataFrame, topic: Topic, *, seed: int = 0, max_amount: int = MAX_AMOUNT
) -> DataFrame:
    """Publish and return the planned sales. Output is deterministic for a given seed."""
    sales = planned_sales(plans, seed, max_amount)
    topic.publish(sales)
    return sales


def publish_sensor_load(plans: DataFrame, topic: Topic, *, seed: int = 0) -> DataFrame:
    """Publish and return the planned sensor readings. Output is deterministic for a given seed."""
    readings = planned_readings(plans, seed)
    topic.publish(readings)
    return readings


def publish_traced_sales(traces: DataFrame, topic: Topic) -> DataFrame:
    """Publish deduplicated sales from past runs, then read back and return the decoded messages."""
    sales = traces.select(
        col("sale_id").alias("order_id"), "region", "amount", "event_time"
    )
    topic.publish(sales.distinct().select(encode_json(*sales.columns).alias("payload")))
    messages = topic.read(traces.sparkSession).select(
        "topic", "msg_key", decode().alias("payload")
    )
    decoded = parse_json(messages, col("payload"), _RECORDED_SALE)
    return decoded.withColumnRenamed("order_id", "sale_id")


def publish_stream(
    spark: SparkSession,
    source: Source,
    topic: Topic,
    checkpoint: str,
    *,
    trigger: Trigger = LIVE,
) -> Job:
    """Forward a stream's payloads, such as paced load, to a topic with at-least-once delivery."""
    run = StreamRun(spark, checkpoint, trigger)
    sink = sinks.foreach_batch_sink(lambda batch, batch_id: topic.publish(batch))
    return Job(
        run.start(run.read(source).select("payload"), sink), lambda: topic.read(spark)
    )
