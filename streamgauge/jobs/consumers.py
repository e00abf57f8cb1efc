"""Jobs that consume messages: by consumer group, from the latest offset, or in bounded batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    current_timestamp,
    length,
    lit,
    monotonically_increasing_id,
)

from streamgauge.functions.payloads import decode
from streamgauge.operators.records import deduplicate_messages
from streamgauge.operators.spreading import join_lookup
from streamgauge.schemas import COMMIT_SCHEMA, MESSAGE_ID
from streamgauge.sources.feed import (
    MAX_PER_TRIGGER,
    Source,
    StartPosition,
    Subscription,
)
from streamgauge.sources.positions import resolve_group_offsets
from streamgauge.sources.topics import FileTopic
from streamgauge.storage import materialize
from streamgauge.streaming.runner import (
    DRAIN,
    LIVE,
    DRAIN_AND_CLOSE,
    Job,
    StreamRun,
    Trigger,
)
from streamgauge.streaming.tables import BatchTable

RECEIVED_SCHEMA = (
    "partition_id bigint, msg_offset bigint, record_time timestamp, payload_text string"
)
MESSAGE_SIZE_SCHEMA = "partition_id bigint, msg_offset bigint, payload_bytes bigint"


def subscribe(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    start: StartPosition = "earliest",
    group: str | None = None,
    show: bool = False,
    trigger: Trigger = LIVE,
) -> Job:
    """Decode messages from ``start`` onward and write them to ``received``; ``show`` prints them."""
    run = StreamRun(spark, output, trigger)
    messages = run.read(source, start, group)
    decoded = messages.select(
        *MESSAGE_ID, "record_time", decode().alias("payload_text")
    )
    received = BatchTable(spark, f"{output}/received", RECEIVED_SCHEMA)
    return Job(run.start(decoded, received.sink(show)), received.read)


def audit_subscription(
    spark: SparkSession,
    topic: FileTopic,
    output: str,
    *,
    start: StartPosition = "latest",
) -> DataFrame:
    """Subscribe to a stored topic and report skipped and received message counts per partition.

    The first call fixes the start offsets. Later calls receive the messages added since.
    """
    received = subscribe(spark, topic, output, start=start, trigger=DRAIN).result()
    received_stats = (
        deduplicate_messages(received, "record_time")
        .groupBy("partition_id")
        .agg(
            count("*").alias("received"),
            F.min("record_time").alias("first_record_time"),
            F.max("record_time").alias("last_record_time"),
        )
    )
    topic_stats = (
        topic.read(spark)
        .groupBy("partition_id")
        .agg(
            count_distinct("msg_offset").alias("messages"),
            F.min("msg_offset").alias("oldest"),
        )
    )
    state = StreamRun(spark, output).source_state()
    start_offsets = topic.start_offsets(spark, state, Subscription(start))
    start_offset = col("oldest")
    if start_offsets is not None:
        topic_stats = topic_stats.join(start_offsets, "partition_id", "left")
        start_offset = coalesce("start_offset", "oldest")
    return (
        topic_stats.join(received_stats, "partition_id", "left")
        .fillna(0, ["received"])
        .select(
            "partition_id",
            start_offset.alias("start_offset"),
            (col("messages") - col("received")).alias("skipped"),
            "received",
            "first_record_time",
            "last_record_time",
        )
    )


def deliver_to_groups(
    spark: SparkSession, topic: FileTopic, commits: DataFrame, output: str
) -> DataFrame:
    """Deliver each message once to every consumer group, starting at its committed offsets.

    The topic is read once for all groups. New offsets are committed to ``commits`` in the output
    folder, so the next call delivers only new messages. Returns the messages this call delivered.
    """
    commit_table = BatchTable(spark, f"{output}/commits", COMMIT_SCHEMA)
    delivery_id = len(commit_table.batch_ids())
    all_commits = commits.unionByName(commit_table.read())
    group_offsets = materialize(
        resolve_group_offsets(topic.read(spark), all_commits, topic.name)
    )

    def fan_out_to_groups(messages: DataFrame) -> DataFrame:
        joined = join_lookup(
            deduplicate_messages(messages, "payload"), group_offsets, ["partition_id"]
        )
        unread = joined.filter("msg_offset >= start_offset")
        return unread.select("group_name", *MESSAGE_ID, decode().alias("payload_text"))

    run = StreamRun(spark, f"{output}/delivery-{delivery_id}", DRAIN_AND_CLOSE)
    min_offsets = group_offsets.groupBy("partition_id").agg(
        F.min("start_offset").alias("lowest")
    )
    pending = join_lookup(run.read(topic), min_offsets, ["partition_id"]).filter(
        "msg_offset >= lowest"
    )
    delivered = run.spool(
        pending.select(*MESSAGE_ID, "payload"), fan_out_to_groups, "messages"
    ).result()

    next_commit_id = (all_commits.agg(F.max("commit_id")).first()[0] or 0) + 1
    next_offsets = delivered.groupBy("group_name", "partition_id").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )
    commit_metadata = {
        "commit_id": monotonically_increasing_id() + next_commit_id,
        "topic": lit(topic.name),
        "commit_time": current_timestamp(),
    }
    commit_table.write(next_offsets.withColumns(commit_metadata), delivery_id)
    return delivered


def drain_backlog(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    max_per_trigger: int = MAX_PER_TRIGGER,
    trigger: Trigger = DRAIN,
) -> Job:
    """Work off a topic in micro-batches of bounded size, noting each message's size and batch."""
    run = StreamRun(spark, output, trigger)
    messages = run.read(source, max_per_trigger=max_per_trigger)
    sizes = messages.select(
        *MESSAGE_ID, length("payload").cast("bigint").alias("payload_bytes")
    )
    batches = BatchTable(spark, f"{output}/batches", MESSAGE_SIZE_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batches.write(batch.distinct(), batch_id)

    query = run.start(sizes, lambda writer: writer.foreachBatch(write_batch))
    return Job(query, lambda: _with_batch_numbers(batches))


def record_batches(
    spark: SparkSession, source: Source, output: str, *, trigger: Trigger = DRAIN
) -> Job:
    """Write the rows of any source to ``batches``, tagged with their micro-batch number."""
    run = StreamRun(spark, output, trigger)
    df = run.read(source)
    batches = BatchTable(spark, f"{output}/batches", df.schema.toDDL())
    return Job(run.start(df, batches.sink()), lambda: _with_batch_numbers(batches))


def _with_batch_numbers(batches: BatchTable) -> DataFrame:
    return (
        batches.read_numbered().withColumn("batch_no", col("batch") + 1).drop("batch")
    )
