"""Queries that run each per-record transformation in isolation so its output can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from streamgauge.functions import numbers, payloads
from streamgauge.functions.clock import format_time, from_epoch, parse_time, to_epoch
from streamgauge.operators import progress, records
from streamgauge.operators.sales import (
    LARGE_AMOUNT,
    parse_lenient,
    parse_sales,
    compute_trace_latencies,
    with_latency,
)
from streamgauge.plans.shared_sql import (
    PAYLOAD_TEXT,
    REPORTS_CTES,
    SALES_CTES,
    SENSORS_CTES,
    TRACES_CTES,
    to_epoch_ms,
    to_utc,
)
from streamgauge.schemas import MESSAGE_ID, SENSOR_READING_SCHEMA, SALE_SCHEMA
from streamgauge.sources.generators import draw_readings, draw_sales
from streamgauge.sources.tables import read_for_parsing, read_table


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the payload of each sales message to text."""
    messages = read_table(spark, data_dir, "sale_messages")
    return messages.select(*MESSAGE_ID, payloads.decode().alias("payload_text"))


DECODE_PAYLOAD_SQL = f"""
SELECT partition_id, msg_offset, {PAYLOAD_TEXT} AS payload_text FROM sale_messages"""


def parse_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sales messages with the fixed schema and return only the payload fields."""
    return parse_sales(_read_sale_messages(spark, data_dir)).select(*SALE_SCHEMA.fields)


PARSE_JSON_SCHEMA_SQL = f"""WITH {SALES_CTES}
SELECT order_id, region, amount, event_time FROM strict_sales"""


def parse_json_keep_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sensor messages with the fixed schema, keeping partition, offset and record time."""
    messages = read_for_parsing(spark, data_dir, "sensor_messages")
    parsed = records.parse_json(messages, payloads.decode(), SENSOR_READING_SCHEMA)
    return parsed.select(*MESSAGE_ID, "record_time", *SENSOR_READING_SCHEMA.fields)


PARSE_JSON_KEEP_ENVELOPE_SQL = f"""WITH {SENSORS_CTES}
SELECT partition_id, msg_offset, {to_utc("record_time")} AS record_time,
    json_extract_string(document, '$.sensor_id') AS sensor_id, temperature, humidity,
    reading_time AS timestamp
FROM sensor_fields"""


def parse_json_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sales message leniently and return either its fields or its parse error."""
    is_valid = col("error").isNull()
    fields = (
        when(is_valid, col(name)).alias(name)
        for name in ("region", "amount", "event_time")
    )
    return parse_lenient(_read_sale_messages(spark, data_dir)).select(
        *MESSAGE_ID, *fields, "error"
    )


PARSE_JSON_LENIENT_SQL = f"""WITH {SALES_CTES}
SELECT partition_id, msg_offset, region, amount, event_time, error FROM timed_sales
UNION ALL SELECT partition_id, msg_offset, NULL, NULL, NULL, error
FROM checked_sales WHERE error IS NOT NULL"""


def split_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed sales messages with their producer IDs and raw payloads."""
    _, malformed = records.split_malformed(
        parse_lenient(_read_sale_messages(spark, data_dir))
    )
    return malformed.select(*MESSAGE_ID, "producer_id", "payload", "error")


SPLIT_MALFORMED_SQL = f"""WITH {SALES_CTES}
SELECT partition_id, msg_offset, producer_id, payload, error
FROM checked_sales WHERE error IS NOT NULL"""


def filter_amount(
    spark: SparkSession, data_dir: str, threshold: int = LARGE_AMOUNT
) -> DataFrame:
    """Return sales whose amount is strictly greater than ``threshold``."""
    sales = parse_sales(_read_sale_messages(spark, data_dir), "region", "amount")
    return records.filter_above(sales, "amount", threshold).select(
        *MESSAGE_ID, "region", "amount"
    )


FILTER_AMOUNT_SQL = f"""WITH {SALES_CTES}
SELECT partition_id, msg_offset, region, amount FROM strict_sales WHERE amount > 150"""


def latency_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's latency from event time to read time; it may be negative or null."""
    return _compute_latencies(spark, data_dir, "read_time")


LATENCY_PROCESSING_SQL = f"""WITH {SALES_CTES}
SELECT partition_id, msg_offset, event_time, {to_epoch_ms("read_time")} AS processing_time,
    {to_epoch_ms("read_time")} - event_time AS latency_ms
FROM strict_sales"""


def latency_record_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's latency from event time to record time; it may be negative or null."""
    return _compute_latencies(spark, data_dir, "record_time")


LATENCY_RECORD_TIME_SQL = f"""WITH {SALES_CTES}
SELECT partition_id, msg_offset, event_time, {to_epoch_ms("record_time")} AS processing_time,
    {to_epoch_ms("record_time")} - event_time AS latency_ms
FROM strict_sales"""


def latency_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trace's latency using its run's processing time, clamped to a minimum of 0."""
    traces = compute_trace_latencies(read_table(spark, data_dir, "run_traces"))
    return traces.select(
        "run_id", "sale_id", "event_time", "processing_time", "latency_ms"
    )


LATENCY_CLAMPED_SQL = f"""WITH {TRACES_CTES}
SELECT run_id, sale_id, event_time, processing_time, latency_ms FROM timed"""


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sensor payload as a number, returning null for non-numeric payloads."""
    messages = read_table(spark, data_dir, "sensor_messages")
    return messages.select(
        *MESSAGE_ID, numbers.parse_number(payloads.decode()).alias("value")
    )


PARSE_NUMBER_SQL = (
    f"WITH {SENSORS_CTES} SELECT partition_id, msg_offset, value FROM sensor_fields"
)


def progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract row counts and rates from deduplicated progress reports without writing a log."""
    reports = read_for_parsing(spark, data_dir, "progress_reports")
    return progress.deduplicate_reports(
        reports, progress.metrics(*progress.RATE_FIELDS)
    )


PROGRESS_METRICS_SQL = f"""WITH {REPORTS_CTES}
SELECT run_id, batch_id, batch_time, num_input_rows, input_rows_per_second,
    processed_rows_per_second
FROM reports"""


def epoch_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert pair arrival times to epoch milliseconds and seconds, and back from milliseconds."""
    return read_table(spark, data_dir, "keyed_pairs").select(
        "pair_id",
        to_epoch("arrival_time").alias("epoch_ms"),
        to_epoch("arrival_time", "s").alias("epoch_s"),
        from_epoch(to_epoch("arrival_time")).alias("to_the_ms"),
    )


EPOCH_CONVERSIONS_SQL = f"""
SELECT pair_id, {to_epoch_ms("arrival_time")} AS epoch_ms, {to_epoch_ms("arrival_time")} // 1000 AS epoch_s,
    make_timestamp({to_epoch_ms("arrival_time")} * 1000) AS to_the_ms
FROM keyed_pairs"""


def timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format pair arrival times for result lines and run folders, and parse the former back."""
    return read_table(spark, data_dir, "keyed_pairs").select(
        "pair_id",
        format_time("arrival_time").alias("printed"),
        format_time("arrival_time", "yyyyMMdd_HHmmss").alias("folder_name"),
        parse_time(format_time("arrival_time")).alias("read_back"),
    )


TIMESTAMP_TEXT_SQL = f"""
SELECT pair_id, strftime({to_utc("arrival_time")}, '%Y-%m-%d %H:%M:%S') AS printed,
    strftime({to_utc("arrival_time")}, '%Y%m%d_%H%M%S') AS folder_name,
    date_trunc('second', {to_utc("arrival_time")}) AS read_back
FROM keyed_pairs"""


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each traced sale to the JSON payload a producer would send."""
    payload = payloads.encode_json("region", "amount", "event_time").alias("payload")
    return read_table(spark, data_dir, "run_traces").select(
        "run_id", "sale_id", payload
    )


ENCODE_JSON_SQL = """
SELECT run_id, sale_id,
    json_object('region', region, 'amount', amount, 'event_time', event_time)::VARCHAR AS payload
FROM run_traces"""


def generate_sales(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate a valid random sale per captured sales message, preserving traffic bursts."""
    return draw_sales(
        _read_send_times(spark, data_dir, "sale_messages"), MESSAGE_ID, seed
    )


def generate_sensors(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate a valid random reading per captured sensor message, preserving its send time."""
    return draw_readings(
        _read_send_times(spark, data_dir, "sensor_messages"), MESSAGE_ID, seed
    )


def _read_sale_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "sale_messages")


def _compute_latencies(spark: SparkSession, data_dir: str, clock: str) -> DataFrame:
    latencies = with_latency(
        parse_sales(_read_sale_messages(spark, data_dir), "event_time"), clock
    )
    return latencies.select(*MESSAGE_ID, "event_time", "processing_time", "latency_ms")


def _read_send_times(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    send_time = to_epoch("record_time").alias("event_time")
    return records.deduplicate_messages(read_table(spark, data_dir, table), send_time)
