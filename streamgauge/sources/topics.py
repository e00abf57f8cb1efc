"""Message topics backed by Kafka or Parquet files. Both produce ``MESSAGE_SCHEMA`` rows."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from streamgauge import storage
from streamgauge.functions.clock import from_epoch, wall_clock_ms
from streamgauge.operators.spreading import join_lookup
from streamgauge.schemas import MESSAGE_SCHEMA, SALES_TOPIC, SENSOR_TOPIC
from streamgauge.sources.backlog import CappedBacklog
from streamgauge.sources.feed import SourceStream, Source, Subscription
from streamgauge.sources.positions import (
    START_OFFSETS_SCHEMA,
    resolve_group_offsets,
    get_latest_offsets,
)
from streamgauge.sources.tables import TableStream, table_path

# The low 33 bits of monotonically_increasing_id hold the row index within a Spark partition.
_ROW_INDEX_MASK = 2**33 - 1
_NEXT_OFFSET_PREFIX = "_offsets/next-"


class Topic(Source, Protocol):
    """A source that can also be written to."""

    def publish(self, df: DataFrame) -> None:
        """Publish the ``payload`` column (string or binary) as keyless messages."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored messages as a batch DataFrame."""


@dataclass(frozen=True)
class ProducerSettings:
    """Kafka producer batching and compression settings. The defaults favour throughput."""

    batch_bytes: int = 64 * 1024
    linger_ms: int = 5
    compression: str = "lz4"
    buffer_bytes: int = 64 * 1024 * 1024


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    Spark tracks offsets in its checkpoint, so the consumer group is only a group ID prefix, unless
    ``commits`` holds offsets for that group, in which case the first run starts from them.
    ``properties``, such as ``security.protocol``, are passed through to the Kafka clients.
    """

    servers: str
    name: str = SALES_TOPIC
    producer: ProducerSettings = ProducerSettings()
    commits: DataFrame | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, subscription: Subscription) -> dict[str, str]:
        """Build the Kafka source options for a subscription."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
        }
        if isinstance(subscription.start, datetime):
            options["startingTimestamp"] = str(
                round(subscription.start.timestamp() * 1000)
            )
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = subscription.start
        if subscription.group:
            options["groupIdPrefix"] = subscription.group
        if subscription.max_per_trigger:
            options["maxOffsetsPerTrigger"] = str(subscription.max_per_trigger)
        return options | self._client_options()

    def resume_options(
        self, spark: SparkSession, subscription: Subscription
    ) -> dict[str, str]:
        """Return :meth:`read_options`, starting from the group's committed offsets if any exist."""
        options = self.read_options(subscription)
        resume_offsets = _get_resume_offsets(spark, self, subscription)
        if resume_offsets is not None and (
            offsets := dict(sorted(resume_offsets.collect()))
        ):
            # startingOffsets must list every partition. Empty partitions use -2 (earliest).
            all_offsets = {
                partition: offsets.get(partition, -2)
                for partition in range(max(offsets) + 1)
            }
            options.pop("startingTimestamp", None)
            options["startingOffsets"] = json.dumps({self.name: all_offsets})
        return options

    def write_options(self) -> dict[str, str]:
        """Build the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.batch.size": str(self.producer.batch_bytes),
            "kafka.linger.ms": str(self.producer.linger_ms),
            "kafka.compression.type": self.producer.compression,
            "kafka.buffer.memory": str(self.producer.buffer_bytes),
        } | self._client_options()

    def open(
        self, spark: SparkSession, state_dir: str, subscription: Subscription
    ) -> SourceStream:
        """Subscribe to the topic."""
        records = spark.readStream.load(
            format="kafka", **self.resume_options(spark, subscription)
        )
        messages = from_kafka_records(records, subscription.continuous)
        return SourceStream(messages, ordered_by="read_time", live=True)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained by the broker."""
        records = spark.read.load(format="kafka", **self.read_options(Subscription()))
        return from_kafka_records(records)

    def publish(self, df: DataFrame) -> None:
        """Publish the ``payload`` column as keyless messages."""
        records = df.select(col("payload").cast("binary").alias("value"))
        records.write.save(format="kafka", **self.write_options())

    def _client_options(self) -> dict[str, str]:
        return {f"kafka.{name}": value for name, value in self.properties.items()}


def from_kafka_records(records: DataFrame, continuous: bool = False) -> DataFrame:
    """Map the Kafka connector's columns to ``MESSAGE_SCHEMA``.

    ``read_time`` is the micro-batch timestamp, which is stable across retries. Continuous
    processing has no batches, so it uses the executor's wall clock instead.
    """
    producer_headers = F.filter(
        "headers", lambda header: header["key"] == "producer_id"
    )
    read_time = from_epoch(wall_clock_ms()) if continuous else current_timestamp()
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("payload"),
        col("timestamp").alias("record_time"),
        col("timestampType").alias("timestamp_type"),
        get(producer_headers, 0)["value"]
        .cast("string")
        .try_cast("bigint")
        .alias("producer_id"),
        read_time.alias("read_time"),
    )


@dataclass(frozen=True)
class FileTopic:
    """A Parquet-backed topic, either captured from a Kafka topic or used in place of one.

    ``commits`` holds committed consumer group offsets. A subscriber in one of those groups starts
    from its group's offsets.
    """

    path: str
    name: str = SALES_TOPIC
    commits: DataFrame | None = None
    files_per_batch: int | None = None

    @classmethod
    def sales(cls, data_dir: str) -> FileTopic:
        """Return the captured sales topic in ``data_dir``."""
        return cls(table_path(data_dir, "sale_messages"), SALES_TOPIC)

    @classmethod
    def sensors(cls, data_dir: str) -> FileTopic:
        """Return the captured sensor topic in ``data_dir``."""
        return cls(table_path(data_dir, "sensor_messages"), SENSOR_TOPIC)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored messages."""
        return storage.read_folder(spark, self.path, MESSAGE_SCHEMA)

    def open(
        self, spark: SparkSession, state_dir: str, subscription: Subscription
    ) -> SourceStream:
        """Subscribe to the topic."""
        start_offsets = self.start_offsets(spark, state_dir, subscription)
        if subscription.max_per_trigger:
            backlog_dir = f"{state_dir}/backlog"
            cap = subscription.max_per_trigger
            return CappedBacklog(
                spark,
                self.path,
                backlog_dir,
                cap,
                lambda messages: _filter_from_offsets(messages, start_offsets),
            ).feed()
        source = TableStream(self.path, MESSAGE_SCHEMA, self.files_per_batch)
        stream = source.open(spark, state_dir, subscription)
        return stream._replace(rows=_filter_from_offsets(stream.rows, start_offsets))

    def start_offsets(
        self, spark: SparkSession, state_dir: str, subscription: Subscription
    ) -> DataFrame | None:
        """Return the starting offsets, persisted on the first run, or ``None`` for earliest."""
        offsets_dir = f"{state_dir}/start"
        if not storage.exists(spark, offsets_dir):
            offsets = self._resolve_start(spark, subscription)
            if offsets is None:
                return None
            storage.write_whole(offsets, offsets_dir)
        return storage.read_folder(spark, offsets_dir, START_OFFSETS_SCHEMA)

    def publish(self, df: DataFrame) -> None:
        """Append the ``payload`` column as keyless messages. Concurrent writers are not supported.

        Each task writes one partition, starting above the highest stored offset, so no shuffle is
        needed. The next offset is recorded in the name of a hidden marker file. The topic is
        scanned for it only on the first call or after a failed call.
        """
        spark = df.sparkSession
        pending_marker = storage.new_staging_path(f"{self.path}/{_NEXT_OFFSET_PREFIX}")
        if markers := storage.list_names(spark, self.path, f"{_NEXT_OFFSET_PREFIX}*"):
            base_offset = int(markers[0].removeprefix(_NEXT_OFFSET_PREFIX))
            storage.publish(spark, f"{self.path}/{markers[0]}", pending_marker)
        else:
            max_offset = self.read(spark).agg(F.max("msg_offset")).first()[0]
            base_offset = 0 if max_offset is None else max_offset + 1
            storage.write_text(spark, pending_marker, "")
        messages = df.select(
            spark_partition_id().cast("bigint").alias("partition_id"),
            (
                monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + base_offset
            ).alias("msg_offset"),
            lit(self.name).alias("topic"),
            lit(None).cast("binary").alias("msg_key"),
            col("payload").cast("binary"),
            current_timestamp().alias("record_time"),
            lit(0).alias("timestamp_type"),
            lit(None).cast("bigint").alias("producer_id"),
            current_timestamp().alias("read_time"),
        )
        observation = Observation()
        next_offset = coalesce(F.max("msg_offset") + 1, lit(base_offset)).alias("after")
        storage.append_writer(messages.observe(observation, next_offset)).parquet(
            self.path
        )
        storage.publish(
            spark,
            pending_marker,
            f"{self.path}/{_NEXT_OFFSET_PREFIX}{observation.get['after']}",
        )

    def _resolve_start(
        self, spark: SparkSession, subscription: Subscription
    ) -> DataFrame | None:
        start = subscription.start
        if (
            resume_offsets := _get_resume_offsets(spark, self, subscription)
        ) is not None:
            return resume_offsets
        if start == "earliest":
            return None
        return get_latest_offsets(
            self.read(spark), None if start == "latest" else start
        )


def _get_resume_offsets(
    spark: SparkSession, topic: KafkaTopic | FileTopic, subscription: Subscription
) -> DataFrame | None:
    """Return the consumer group's resume offset per partition, or ``None`` if it has no commits."""
    if not subscription.group or topic.commits is None:
        return None
    group_commits = topic.commits.filter(
        (col("group_name") == subscription.group) & (col("topic") == topic.name)
    )
    if group_commits.isEmpty():
        return None
    offset_reset = "latest" if subscription.start == "latest" else "earliest"
    return resolve_group_offsets(
        topic.read(spark), group_commits, topic.name, offset_reset
    ).drop("group_name")


def _filter_from_offsets(
    messages: DataFrame, start_offsets: DataFrame | None
) -> DataFrame:
    """Drop messages before each partition's starting offset. New partitions are read in full."""
    if start_offsets is None:
        return messages
    joined_df = join_lookup(messages, start_offsets, ["partition_id"], "left")
    return joined_df.filter("start_offset IS NULL OR msg_offset >= start_offset").drop(
        "start_offset"
    )
