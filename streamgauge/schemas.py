"""Schemas for messages, JSON payloads and stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class JsonSchema(NamedTuple):
    """Schema of a flat JSON object, with fields in the order the producer writes them.

    Field types are ``string``, ``int``, ``bigint`` or ``double``. ``optional`` lists the numeric
    fields the producer often omits. Field order and ``optional`` affect only parsing performance.
    """

    fields: Mapping[str, str]
    optional: tuple[str, ...] = ()


# Message schema shared by all topic sources. ``record_time`` is the record's own timestamp;
# ``read_time`` comes from the consumer's clock and is used as processing time.
MESSAGE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, topic string, msg_key binary, payload binary, "
    "record_time timestamp, timestamp_type int, producer_id bigint, read_time timestamp"
)
MESSAGE_ID = ("partition_id", "msg_offset")

# JSON payloads. Sale timestamps are epoch milliseconds; sensor timestamps are epoch seconds.
SALE_SCHEMA = JsonSchema(
    {"order_id": "int", "region": "string", "amount": "int", "event_time": "bigint"},
    optional=("order_id",),
)
SENSOR_READING_SCHEMA = JsonSchema(
    {
        "sensor_id": "string",
        "temperature": "double",
        "humidity": "double",
        "timestamp": "bigint",
    }
)
# Expected ranges for a healthy sensor (inclusive).
TEMPERATURE_RANGE = (20, 30)
HUMIDITY_RANGE = (30, 60)

SALES_TOPIC = "sales"
SENSOR_TOPIC = "sensor_topic"

COMMIT_SCHEMA = (
    "commit_id bigint, group_name string, topic string, partition_id bigint, "
    "next_offset bigint, commit_time timestamp"
)
PAIR_SCHEMA = "pair_id bigint, pair_key bigint, pair_value int, arrival_time timestamp"
LOG_LINE_SCHEMA = "log_id bigint, line_no bigint, line string"
PROGRESS_REPORT_SCHEMA = "report_id bigint, saved_at timestamp, report string"
RUN_SCHEMA = (
    "run_id bigint, trial_id bigint, engine string, parallelism int, trigger_ms int, "
    "producers int, started_at timestamp"
)
TRACE_SCHEMA = (
    "run_id bigint, sale_id bigint, region string, amount int, event_time bigint, "
    "processing_time bigint"
)
LOAD_PLAN_SCHEMA = (
    "plan_id bigint, topic string, start_time timestamp, rate_per_s int, duration_s int"
)

TABLE_SCHEMAS = {
    "sale_messages": MESSAGE_SCHEMA,
    "sensor_messages": MESSAGE_SCHEMA,
    "offset_commits": COMMIT_SCHEMA,
    "keyed_pairs": PAIR_SCHEMA,
    "window_log_lines": LOG_LINE_SCHEMA,
    "progress_reports": PROGRESS_REPORT_SCHEMA,
    "progress_log_lines": LOG_LINE_SCHEMA,
    "bench_runs": RUN_SCHEMA,
    "run_traces": TRACE_SCHEMA,
    "load_plans": LOAD_PLAN_SCHEMA,
}
