"""Shared DuckDB expressions and common table expressions (CTEs) used to build the SQL queries."""

from __future__ import annotations


def to_epoch_ms(time: str) -> str:
    """Return SQL that converts a timestamp to epoch milliseconds."""
    return f"(epoch_us({time}) // 1000)"


def to_utc(time: str) -> str:
    """Return SQL that converts an instant to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({time}))"


def window_bound(time: str, seconds: int = 5, end: bool = False) -> str:
    """Return SQL for the start or end of the tumbling window containing a timestamp."""
    window_us = seconds * 1_000_000
    return (
        f"make_timestamp((epoch_us({time}) // {window_us} + {int(end)}) * {window_us})"
    )


def bounds(time: str, seconds: int = 5) -> str:
    """Return SQL for the ``window_start`` and ``window_end`` columns."""
    return f"{window_bound(time, seconds)} AS window_start, {window_bound(time, seconds, True)} AS window_end"


def percentile(value: str, percent: int) -> str:
    """Return a SQL aggregate for the exact lower percentile of the non-null values."""
    return f"list_sort(list({value}))[1 + {percent} * (count({value}) - 1) // 100]"


def percentiles(*percents: int, value: str = "latency_ms", name: str = "p{}_ms") -> str:
    """Return comma-separated SQL percentile aggregates, aliased using the ``name`` template."""
    return ", ".join(f"{percentile(value, p)} AS {name.format(p)}" for p in percents)


def json_field(document: str, name: str) -> str:
    """Return SQL that extracts a top-level JSON field, using the last value of a duplicate key."""
    reverse_index = f"list_position(list_reverse(json_keys({document})), '{name}')"
    return f"list_reverse(json_extract({document}, '$.*'))[{reverse_index}]"


def json_integer(value: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that casts a JSON integer to ``sql_type``; other types and overflow yield null."""
    is_integer = f"json_type({value}) IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(({value})::VARCHAR AS {sql_type}) END"


def json_number(value: str) -> str:
    """Return SQL that casts a JSON number to ``DOUBLE``; other types yield null."""
    is_number = f"json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN TRY_CAST(({value})::VARCHAR AS DOUBLE) END"


def json_string(value: str) -> str:
    """Return SQL that extracts a JSON string; other types yield null."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def report_field(path: str) -> str:
    """Return SQL that extracts the JSON value at ``path`` from a progress report or sample."""
    return f"json_extract(document, '$.{path}')"


def _coerce_json_value(value: str, sql_type: str) -> str:
    text = f"json_extract_string({value}, '$')"
    return rf"""CASE json_type({value})
        WHEN 'BOOLEAN' THEN ({text} = 'true')::{sql_type}
        WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS {sql_type})
        WHEN 'VARCHAR' THEN TRY_CAST(regexp_extract({text}, '^\s*([+-]?\d+)\s*$', 1) AS {sql_type})
        ELSE {json_integer(value, sql_type)} END"""


# DuckDB decodes invalid bytes as '?', so temporarily replace literal question marks with U+E000.
PAYLOAD_TEXT = r"""translate(
    decode(replace(payload::VARCHAR, '?', '\xEE\x80\x80')::BLOB, 'replace'),
    '?' || chr(57344), chr(65533) || '?')"""


def json_documents_sql(table: str) -> str:
    """Return a subquery that adds ``payload_text`` and ``document`` (null for invalid JSON)."""
    return f"""(SELECT *, CASE WHEN json_valid(payload_text) THEN payload_text END AS document
        FROM (SELECT *, {PAYLOAD_TEXT} AS payload_text FROM {table}))"""


SALES_CTES = f"""
sale_fields AS (
    SELECT *, {json_field("document", "order_id")} AS given_order_id,
        {json_field("document", "region")} AS given_region,
        {json_field("document", "amount")} AS given_amount,
        {json_field("document", "event_time")} AS given_event_time
    FROM {json_documents_sql("sale_messages")}),
strict_sales AS (
    SELECT *, {json_integer("given_order_id", "INTEGER")} AS order_id,
        {json_integer("given_amount", "INTEGER")} AS amount,
        json_extract_string(given_region, '$') AS region,
        {json_integer("given_event_time")} AS event_time
    FROM sale_fields),
coerced_sales AS (
    SELECT *, {json_string("given_region")} AS region,
        if(given_amount IS NULL, 0, {_coerce_json_value("given_amount", "INTEGER")}) AS amount,
        if(given_event_time IS NULL, {to_epoch_ms("read_time")}, {_coerce_json_value("given_event_time", "BIGINT")})
            AS event_time
    FROM sale_fields),
checked_sales AS (
    SELECT *, CASE WHEN payload IS NULL THEN 'null_payload'
        WHEN document IS NULL THEN 'not_json'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN event_time IS NULL THEN 'bad_event_time'
        WHEN json_type(given_region) NOT IN ('VARCHAR', 'NULL') THEN 'bad_region' END AS error
    FROM coerced_sales),
timed_sales AS (
    SELECT *, greatest({to_epoch_ms("read_time")} - event_time, 0) AS latency_ms
    FROM checked_sales WHERE error IS NULL),
regional_windows AS (
    SELECT region, {bounds("read_time")}, count(*) AS records,
        sum(latency_ms)::DOUBLE / count(*) AS avg_latency_ms, {percentiles(50, 95, 99)}
    FROM timed_sales GROUP BY ALL),
regional_lines AS (
    SELECT *, printf('window_start=%s, window_end=%s, records=%d, avg_latency_ms=%.2f, '
        || 'p50_ms=%d, p95_ms=%d, p99_ms=%d', window_start::VARCHAR, window_end::VARCHAR,
        records, avg_latency_ms, p50_ms, p95_ms, p99_ms) AS line
    FROM regional_windows)"""

SENSORS_CTES = rf"""
sensor_fields AS (
    SELECT *, {json_string(json_field("document", "sensor_id"))} AS sensor_id,
        {json_number(json_field("document", "temperature"))} AS temperature,
        {json_number(json_field("document", "humidity"))} AS humidity,
        {json_integer(json_field("document", "timestamp"))} AS reading_time,
        TRY_CAST(regexp_extract(payload_text,
            '(?i)^\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity))\s*$', 1) AS DOUBLE)
            AS value
    FROM {json_documents_sql("sensor_messages")}),
readings AS (SELECT * FROM sensor_fields WHERE sensor_id IS NOT NULL)"""

TRACES_CTES = """
timed AS (
    SELECT *, greatest(processing_time - event_time, 0) AS latency_ms,
        make_timestamp(processing_time // 5000 * 5000000) AS window_start
    FROM run_traces WHERE event_time IS NOT NULL)"""

_TIMESTAMP_PATTERN = r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)"
_RESULT_LINE_PATTERN = (
    rf"window_start={_TIMESTAMP_PATTERN}, window_end={_TIMESTAMP_PATTERN}, records=(\d+), avg_latency_ms=(\d+(?:\.\d+)?), "
    r"p50_ms=(\d+), p95_ms=(\d+), p99_ms=(\d+)"
)
RESULT_LOGS_CTES = rf"""
found AS (
    SELECT *,
        regexp_extract(line, '{_RESULT_LINE_PATTERN}', ['s', 'e', 'n', 'mean', 'p50', 'p95', 'p99']) AS f
    FROM window_log_lines),
typed_lines AS (
    SELECT log_id, line_no,
        TRY_CAST(regexp_extract(line, '^WINDOW_STATS:(\d+)> ', 1) AS BIGINT) AS subtask,
        try_strptime(f.s, '%Y-%m-%d %H:%M:%S') AS window_start,
        try_strptime(f.e, '%Y-%m-%d %H:%M:%S') AS window_end,
        TRY_CAST(f.n AS BIGINT) AS records, TRY_CAST(f.mean AS DOUBLE) AS avg_latency_ms,
        TRY_CAST(f.p50 AS BIGINT) AS p50_ms, TRY_CAST(f.p95 AS BIGINT) AS p95_ms,
        TRY_CAST(f.p99 AS BIGINT) AS p99_ms
    FROM found),
results AS (SELECT * FROM typed_lines WHERE COLUMNS(* EXCLUDE (subtask)) IS NOT NULL),
log_windows AS (
    SELECT log_id, window_start, sum(records)::BIGINT AS records,
        avg(avg_latency_ms) AS avg_latency, avg(p50_ms) AS p50, avg(p95_ms) AS p95,
        avg(p99_ms) AS p99,
        sum(avg_latency_ms * records) / nullif(sum(records), 0) AS weighted_avg_latency,
        sum(records) / 5 AS throughput, max(p99_ms) AS worst_p99_ms, count(*) AS result_lines
    FROM results GROUP BY log_id, window_start)"""

_REPORT_TIMESTAMP_SQL = (
    f"TRY_CAST({json_string(report_field('timestamp'))} AS TIMESTAMPTZ)"
)
_RATE_COLUMNS_SQL = f"""{json_integer(report_field("batchId"))} AS batch_id,
        {json_integer(report_field("numInputRows"))} AS num_input_rows,
        {json_number(report_field("inputRowsPerSecond"))} AS input_rows_per_second,
        {json_number(report_field("processedRowsPerSecond"))} AS processed_rows_per_second"""

REPORTS_CTES = f"""
report_fields AS (
    SELECT *, {json_string(report_field("runId"))} AS run_id, {to_utc(_REPORT_TIMESTAMP_SQL)} AS batch_time, {_RATE_COLUMNS_SQL},
        {json_integer(report_field("durationMs.triggerExecution"))} AS trigger_execution_ms
    FROM (SELECT report_id, CASE WHEN json_valid(report) THEN report END AS document
          FROM progress_reports)),
reports AS (
    SELECT * FROM report_fields WHERE batch_id IS NOT NULL AND batch_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, batch_id, batch_time ORDER BY report_id) = 1),
run_reports AS (SELECT * FROM reports WHERE run_id IS NOT NULL),
working AS (
    SELECT * FROM run_reports WHERE num_input_rows > 0 AND trigger_execution_ms IS NOT NULL)"""

POLLS_CTES = f"""
poll_fields AS (
    SELECT log_id, line_no, {to_utc(_REPORT_TIMESTAMP_SQL)} AS sample_time, {_RATE_COLUMNS_SQL},
        {json_integer(report_field("batchDurationMs"))} AS batch_duration_ms
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS document FROM progress_log_lines)),
distinct_polls AS (
    SELECT *, count(*) OVER same AS polls, if(batch_id IS NULL, 'continuous', 'micro_batch') AS mode
    FROM poll_fields WHERE sample_time IS NOT NULL
    WINDOW same AS (PARTITION BY log_id, sample_time, batch_id)
    QUALIFY line_no = min(line_no) OVER same),
run_starts AS (
    SELECT *, mode IS DISTINCT FROM lag(mode) OVER so_far OR batch_id < lag(batch_id) OVER so_far
        AS starts
    FROM distinct_polls WINDOW so_far AS (PARTITION BY log_id ORDER BY line_no)),
samples AS (
    SELECT * EXCLUDE (starts),
        count(*) FILTER (starts) OVER (PARTITION BY log_id ORDER BY line_no) AS run_no
    FROM run_starts)"""
