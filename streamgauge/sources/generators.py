"""Generate seeded sales and sensor data as tables of any size or as rate-limited streams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, now

from streamgauge.functions.clock import from_epoch, to_epoch, wall_clock_ms
from streamgauge.functions.numbers import integer_divide, deterministic_randint
from streamgauge.functions.payloads import encode_json
from streamgauge.operators.spreading import replicate_rows
from streamgauge.schemas import (
    HUMIDITY_RANGE,
    SALES_TOPIC,
    SENSOR_TOPIC,
    TEMPERATURE_RANGE,
)
from streamgauge.sources.feed import SourceStream, Subscription

# Value domains for generated sales and sensor readings.
REGIONS = ("north", "south", "east", "west")
MAX_AMOUNT = 100
SENSORS = ("sensor_1", "sensor_2", "sensor_3")


def sale_columns(
    identity: Sequence[Column | str],
    event_time: Column,
    seed: int = 0,
    max_amount: int = MAX_AMOUNT,
) -> dict[str, Column]:
    """Build ``region``, ``amount`` and the JSON ``payload`` for a sale keyed by ``identity``."""
    region = _choice_at(
        REGIONS, deterministic_randint(len(REGIONS), seed, "region", *identity)
    )
    amount = (deterministic_randint(max_amount, seed, "amount", *identity) + 1).cast(
        "int"
    )
    fields = (
        region.alias("region"),
        amount.alias("amount"),
        event_time.alias("event_time"),
    )
    return {"region": region, "amount": amount, "payload": encode_json(*fields)}


def draw_sales(
    events: DataFrame, identity: Sequence[str], seed: int, max_amount: int = MAX_AMOUNT
) -> DataFrame:
    """Add the :func:`sale_columns` to rows that have an ``event_time``."""
    return events.withColumns(
        sale_columns(identity, col("event_time"), seed, max_amount)
    )


def draw_readings(events: DataFrame, identity: Sequence[str], seed: int) -> DataFrame:
    """Add ``reading_time``, sensor columns and a JSON ``payload`` to rows with ``event_time``."""

    def sample_measurement(bounds: tuple[int, int], salt: str) -> Column:
        low, high = (100 * bound for bound in bounds)
        # Sample half steps and round to 0.01, so each endpoint gets half weight as on a real gauge.
        return (
            low
            + integer_divide(
                deterministic_randint(2 * (high - low), seed, salt, *identity) + 1, 2
            )
        ) / 100

    sensor_columns = {
        "sensor_id": _choice_at(
            SENSORS, deterministic_randint(len(SENSORS), seed, "sensor", *identity)
        ),
        "temperature": sample_measurement(TEMPERATURE_RANGE, "temperature"),
        "humidity": sample_measurement(HUMIDITY_RANGE, "humidity"),
    }
    return (
        events.withColumn("reading_time", to_epoch(from_epoch("event_time"), "s"))
        .withColumns(sensor_columns)
        .withColumn(
            "payload",
            encode_json(*sensor_columns, col("reading_time").alias("timestamp")),
        )
    )


def filter_valid_plans(plans: DataFrame, topic: str) -> DataFrame:
    """Return the valid load plans for a topic, with each plan's message count in ``messages``."""
    valid_plans = plans.filter(
        "start_time IS NOT NULL AND rate_per_s > 0 AND duration_s > 0"
    )
    message_count = col("rate_per_s").cast("bigint") * col("duration_s")
    return valid_plans.filter(col("topic") == topic).withColumn(
        "messages", message_count
    )


def planned_time(start_ms: Column, rate_per_s: Column, seq: Column) -> Column:
    """Return the scheduled send time of message ``seq``, in epoch milliseconds."""
    return start_ms + integer_divide(seq * 1000, rate_per_s)


def generate_planned_events(plans: DataFrame, topic: str) -> DataFrame:
    """Generate ``plan_id``, ``seq`` and ``event_time`` per message. Large plans span many tasks."""
    event_time = planned_time(to_epoch("start_time"), col("rate_per_s"), col("seq"))
    events = replicate_rows(filter_valid_plans(plans, topic), "messages", "seq")
    return events.select("plan_id", "seq", event_time.alias("event_time"))


def planned_sales(
    plans: DataFrame, seed: int = 0, max_amount: int = MAX_AMOUNT
) -> DataFrame:
    """Generate sales from all valid plans for the sales topic."""
    return draw_sales(
        generate_planned_events(plans, SALES_TOPIC),
        ["plan_id", "seq"],
        seed,
        max_amount,
    )


def planned_readings(plans: DataFrame, seed: int = 0) -> DataFrame:
    """Generate readings from all valid plans for the sensor topic."""
    events = generate_planned_events(plans, SENSOR_TOPIC)
    return draw_readings(events, ["plan_id", "seq"], seed).drop("event_time")


@dataclass(frozen=True)
class RateLimitedSource:
    """Generates ``rate`` messages per wall-clock second, up to an optional ``messages`` limit.

    Offsets are sequential from 0, and each message is timestamped with its scheduled time.
    In micro-batch mode, Spark's rate source emits each second's messages at the end of that second.
    Continuous mode emits them individually, but maintains the rate only if the interval between
    messages in a partition is a whole number of milliseconds.
    """

    rate: int
    topic: str = SALES_TOPIC
    seed: int = 0
    partitions: int = 1
    messages: int | None = None

    def open(
        self, spark: SparkSession, state_dir: str, subscription: Subscription
    ) -> SourceStream:
        """Open the stream."""
        rate_df = spark.readStream.load(
            format="rate", rowsPerSecond=self.rate, numPartitions=self.partitions
        )
        if subscription.continuous and 1000 * self.partitions % self.rate:
            raise ValueError(
                "a continuous rate must divide 1000 times the number of partitions"
            )
        read_time = from_epoch(wall_clock_ms()) if subscription.continuous else now()
        events = rate_df.select("value", to_epoch("timestamp").alias("event_time"))
        if self.messages is not None:
            events = events.filter(col("value") < self.messages)
        generate = draw_readings if self.topic == SENSOR_TOPIC else draw_sales
        messages = generate(events, ["value"], self.seed).select(
            (col("value") % self.partitions).alias("partition_id"),
            col("value").alias("msg_offset"),
            lit(self.topic).alias("topic"),
            lit(None).cast("binary").alias("msg_key"),
            col("payload").cast("binary"),
            from_epoch("event_time").alias("record_time"),
            lit(0).alias("timestamp_type"),
            lit(None).cast("bigint").alias("producer_id"),
            read_time.alias("read_time"),
        )
        return SourceStream(messages, ordered_by="read_time", live=True)


def _choice_at(choices: Sequence[str], index: Column) -> Column:
    return get(lit(list(choices)), index.cast("int"))
