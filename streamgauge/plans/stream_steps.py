"""Minimal streaming examples of each source, trigger and sink, as templates for new jobs."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from streamgauge import storage
from streamgauge.analytics.run_latency import TIMED_SALE_SCHEMA, time_sale
from streamgauge.functions.clock import WINDOW_SECONDS, to_epoch
from streamgauge.functions.payloads import decode
from streamgauge.jobs import (
    consumers,
    live_benchmark,
    producers,
    regional_latency,
    sales,
)
from streamgauge.jobs.user_functions import run_record_function
from streamgauge.operators.windows import per_window
from streamgauge.plans.shared_sql import (
    PAYLOAD_TEXT,
    SALES_CTES,
    TRACES_CTES,
    bounds,
    to_utc,
)
from streamgauge.schemas import PAIR_SCHEMA
from streamgauge.sources.feed import MAX_PER_TRIGGER
from streamgauge.sources.logs import read_logs
from streamgauge.sources.replay import Replay
from streamgauge.sources.tables import TableStream, read_table
from streamgauge.sources.topics import FileTopic
from streamgauge.storage import create_scratch_folder
from streamgauge.streaming import sinks
from streamgauge.streaming.runner import DRAIN, EVERY_100_MS, DRAIN_AND_CLOSE, StreamRun
from streamgauge.streaming.tables import BatchTable, UpsertTable


def source_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages a new subscriber receives from the sensor topic."""
    topic = FileTopic.sensors(data_dir)
    folder = create_scratch_folder(spark, "subscription")
    return consumers.subscribe(spark, topic, folder, trigger=DRAIN).result()


SOURCE_TOPIC_SQL = f"""
SELECT partition_id, msg_offset, {to_utc("record_time")} AS record_time, {PAYLOAD_TEXT} AS payload_text
FROM sensor_messages"""


def source_start_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sensor messages skipped and received when starting at earliest and latest offsets."""

    def audit_start_position(start: str) -> DataFrame:
        topic = FileTopic.sensors(data_dir)
        folder = create_scratch_folder(spark, start)
        audit = consumers.audit_subscription(spark, topic, folder, start=start)
        position = lit(start).alias("start_position")
        return audit.select(
            position, "partition_id", "start_offset", "skipped", "received"
        )

    return audit_start_position("earliest").unionByName(audit_start_position("latest"))


SOURCE_START_POSITION_SQL = """
SELECT unnest(['earliest', 'latest']) AS start_position, partition_id,
    unnest([min(msg_offset), max(msg_offset) + 1]) AS start_offset,
    unnest([0, count(DISTINCT msg_offset)]) AS skipped,
    unnest([count(DISTINCT msg_offset), 0]) AS received
FROM sensor_messages GROUP BY partition_id"""


def source_batch_cap(
    spark: SparkSession, data_dir: str, cap: int = MAX_PER_TRIGGER
) -> DataFrame:
    """Return the sensor topic's offset range per partition for each rate-limited micro-batch."""
    topic = FileTopic.sensors(data_dir)
    folder = create_scratch_folder(spark, "backlog")
    messages = consumers.drain_backlog(
        spark, topic, folder, max_per_trigger=cap
    ).result()
    return messages.groupBy("batch_no", "partition_id").agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def source_table_replay(
    spark: SparkSession, data_dir: str, chunks: int = 3
) -> DataFrame:
    """Replay the consumer group offset commits and tag each with its micro-batch number."""
    replay = Replay(
        read_table(spark, data_dir, "offset_commits"), ["commit_id"], chunks
    )
    return consumers.record_batches(
        spark, replay, create_scratch_folder(spark, "replay")
    ).result()


def sink_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the sensor topic to a new topic and return the published messages."""
    folder = create_scratch_folder(spark, "mirror")
    source = FileTopic.sensors(data_dir)
    mirror = FileTopic(f"{folder}/topic", "mirror")
    job = producers.publish_stream(spark, source, mirror, folder, trigger=DRAIN)
    return job.result().select("topic", "msg_key", decode().alias("payload_text"))


SINK_TOPIC_SQL = f"""
SELECT 'mirror' AS topic, NULL::BLOB AS msg_key, {PAYLOAD_TEXT} AS payload_text
FROM sensor_messages"""


def sink_console_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per sales partition, printing the full result table after every batch."""
    run = _run(spark, "console-complete")
    counts = run.read(FileTopic.sales(data_dir)).groupBy("partition_id").count()
    return _run_in_complete_mode(
        run, counts.withColumnRenamed("count", "records"), show=True
    )


SINK_CONSOLE_COMPLETE_SQL = """
SELECT partition_id, count(*) AS records FROM sale_messages GROUP BY partition_id"""


def sink_console_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales messages per minute, printing each window once, with a label, when it closes."""
    run = _run(spark, "console-append")
    messages = run.read(FileTopic.sales(data_dir)).select("read_time")
    count_per_window = partial(
        per_window, time="read_time", seconds=60, records=count("*")
    )
    counts = run.windowed(messages, "read_time", count_per_window, seconds=60)
    table = BatchTable(spark, f"{run.folder}/minutes", counts.schema.toDDL())
    sink = sinks.foreach_batch_sink(
        table.write, lambda batch_df, batch_id: sinks.print_rows(batch_df, "MINUTE")
    )
    run.start(counts, sink)
    return table.read()


SINK_CONSOLE_APPEND_SQL = f"""
SELECT {bounds("read_time", 60)}, count(*) AS records FROM sale_messages GROUP BY ALL"""


def sink_text_run_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regional latency job and return the text lines written under its output root."""
    topic = FileTopic.sales(data_dir)
    root = create_scratch_folder(spark, "latency-output")
    regional_latency.measure_regional_latency(
        spark, topic, root, trigger=DRAIN_AND_CLOSE
    )
    return read_logs(spark, root, numbered=False).select("line")


SINK_TEXT_RUN_FOLDER_SQL = f"WITH {SALES_CTES} SELECT line FROM regional_lines"


def sink_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the key-value pairs to JSON Lines files and read them back."""
    run = _run(spark, "json-lines")
    path = f"{run.folder}/pairs"
    run.start(
        run.read(TableStream.named(data_dir, "keyed_pairs")),
        sinks.json_lines_sink(path),
    )
    return storage.read_folder(spark, path, PAIR_SCHEMA, "json")


SINK_JSON_LINES_SQL = f"""
SELECT pair_id, pair_key, pair_value, {to_utc("arrival_time")} AS arrival_time FROM keyed_pairs"""


def stream_tumbling_updating(
    spark: SparkSession, data_dir: str, chunks: int = 2
) -> DataFrame:
    """Count pairs per 5-second tumbling window, re-emitting all windows after each batch."""
    run = _run(spark, "updating-windows")
    pairs = run.read(
        Replay(read_table(spark, data_dir, "keyed_pairs"), ["pair_id"], chunks)
    )
    return _run_in_complete_mode(
        run, per_window(pairs, "arrival_time", records=count("*"))
    )


STREAM_TUMBLING_UPDATING_SQL = f"""
SELECT {bounds("arrival_time")}, count(*) AS records FROM keyed_pairs GROUP BY ALL"""


def stream_tumbling_on_close(
    spark: SparkSession, data_dir: str, chunks: int = 2
) -> DataFrame:
    """Count pairs per key and 5-second tumbling window, emitting each window when it closes."""
    run = _run(spark, "closing-windows")
    pairs = run.read(
        Replay(read_table(spark, data_dir, "keyed_pairs"), ["arrival_time"], chunks)
    )
    count_per_window = partial(
        per_window, time="arrival_time", keys=["pair_key"], records=count("*")
    )
    counts = run.windowed(pairs, "arrival_time", count_per_window, WINDOW_SECONDS)
    return run.to_table(counts, "windows").result()


STREAM_TUMBLING_ON_CLOSE_SQL = f"""
SELECT pair_key, {bounds("arrival_time")}, count(*) AS records FROM keyed_pairs GROUP BY ALL"""


def stream_watermark(spark: SparkSession, data_dir: str, batches: int = 6) -> DataFrame:
    """Count the sales accepted and dropped as late by the watermark, per event-time window."""
    topic = FileTopic.sales(data_dir)
    folder = create_scratch_folder(spark, "watermark")
    job = sales.count_by_event_time(
        spark, topic, folder, min_batches=batches, trigger=DRAIN_AND_CLOSE
    )
    sent_counts = per_window(
        sales.with_event_time(topic.read(spark)), "happened_at", sent=count("*")
    )
    bounds_ms = {
        f"{bound}_ms": to_epoch(bound) for bound in ("window_start", "window_end")
    }
    windows = (
        sent_counts.withColumns(bounds_ms)
        .join(job.result(), list(bounds_ms), "left")
        .fillna(0)
    )
    return windows.select(
        *bounds_ms, "records", (col("sent") - col("records")).alias("dropped")
    )


def stream_micro_batch(
    spark: SparkSession, data_dir: str, chunks: int = 2
) -> DataFrame:
    """The running count and sum of the pairs per key, in micro-batches on a 100 ms trigger."""
    trigger = replace(EVERY_100_MS, until="drained")
    run = StreamRun(spark, create_scratch_folder(spark, "micro-batches"), trigger)
    pairs = run.read(
        Replay(read_table(spark, data_dir, "keyed_pairs"), ["pair_id"], chunks)
    )
    agg_exprs = count("*").alias("records"), F.sum("pair_value").alias("total")
    totals = pairs.groupBy("pair_key").agg(*agg_exprs)
    table = UpsertTable(
        spark, f"{run.folder}/totals", totals.schema.toDDL(), ["pair_key"]
    )
    run.start(totals, sinks.foreach_batch_sink(table.merge), "update")
    return table.read()


STREAM_MICRO_BATCH_SQL = """
SELECT pair_key, count(*) AS records, sum(pair_value)::BIGINT AS total
FROM keyed_pairs GROUP BY pair_key"""


def stream_continuous(
    spark: SparkSession, data_dir: str, seconds: float = 8
) -> DataFrame:
    """Return a histogram of measured latencies for planned sales in continuous processing mode.

    The load plans are scaled proportionally to run within ``seconds``; ``speed_up`` is the factor.
    """
    schedule = live_benchmark.Schedule.of(
        read_table(spark, data_dir, "load_plans")
    ).within(seconds)
    folder = create_scratch_folder(spark, "continuous")
    timings = live_benchmark.drive_load(spark, folder, schedule, "continuous")
    histogram = timings.groupBy("latency_ms").agg(count("*").alias("records"))
    return histogram.withColumn("speed_up", lit(schedule.speed_up))


def udf_record_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a Python function to each streamed trace and return its latency or the error raised."""
    source = TableStream.named(data_dir, "run_traces")
    folder = create_scratch_folder(spark, "record-map")
    job = run_record_function(
        spark,
        source,
        folder,
        time_sale,
        TIMED_SALE_SCHEMA,
        keep=["run_id", "sale_id"],
        trigger=DRAIN,
    )
    return job.result().select("run_id", "sale_id", "latency_ms", "error")


UDF_RECORD_MAP_SQL = f"""WITH {TRACES_CTES}
SELECT run_id, sale_id, latency_ms, NULL AS error FROM timed WHERE amount IS NOT NULL
UNION ALL SELECT run_id, sale_id, NULL, 'ValueError(''the sale has no event time'')'
FROM run_traces WHERE event_time IS NULL"""


def _run(spark: SparkSession, label: str) -> StreamRun:
    return StreamRun(spark, create_scratch_folder(spark, label), DRAIN_AND_CLOSE)


def _run_in_complete_mode(
    run: StreamRun, result: DataFrame, show: bool = False
) -> DataFrame:
    """Run a streaming aggregation in complete output mode and return the final snapshot."""
    table = BatchTable(run.spark, f"{run.folder}/results", result.schema.toDDL())
    run.start(result, table.sink(show, snapshots=True), "complete")
    return table.latest()
