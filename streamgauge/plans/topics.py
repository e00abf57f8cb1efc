"""Topic-level queries covering offsets, partitions, producers, consumers and archives."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from streamgauge.analytics import payloads, producers, topics
from streamgauge.jobs import archive, consumers
from streamgauge.plans.shared_sql import (
    PAYLOAD_TEXT,
    json_documents_sql,
    to_epoch_ms,
    percentile,
    to_utc,
    window_bound,
)
from streamgauge.sources.tables import read_for_parsing, read_table
from streamgauge.sources.topics import FileTopic
from streamgauge.storage import create_scratch_folder
from streamgauge.streaming.runner import DRAIN_AND_CLOSE

ATTACH_TIME = datetime(2025, 3, 1, tzinfo=UTC)

_BOTH_TOPICS = "(FROM sale_messages UNION ALL FROM sensor_messages)"
_DISTINCT_SALES = "messages AS (SELECT DISTINCT * FROM sale_messages)"


def resume_from_group_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each consumer group from its committed offsets and return its sensor messages."""
    commits = read_table(spark, data_dir, "offset_commits")
    folder = create_scratch_folder(spark, "groups")
    return consumers.deliver_to_groups(
        spark, FileTopic.sensors(data_dir), commits, folder
    )


RESUME_FROM_GROUP_OFFSETS_SQL = f"""WITH
saved AS (
    SELECT * FROM offset_commits WHERE topic = 'sensor_topic'
    QUALIFY commit_id = max(commit_id) OVER (PARTITION BY group_name, partition_id)),
offered AS (
    SELECT unnest((SELECT list(DISTINCT group_name) FROM saved)) AS group_name, *
    FROM (SELECT DISTINCT partition_id, msg_offset, payload,
            min(msg_offset) OVER (PARTITION BY partition_id) AS lowest,
            max(msg_offset) OVER (PARTITION BY partition_id) AS highest
          FROM sensor_messages))
SELECT group_name, partition_id, msg_offset, {PAYLOAD_TEXT} AS payload_text
FROM offered LEFT JOIN saved USING (group_name, partition_id)
WHERE msg_offset >= if(next_offset BETWEEN lowest AND highest + 1, next_offset, lowest)"""


def start_at_latest_offsets(
    spark: SparkSession, data_dir: str, attach_time: datetime = ATTACH_TIME
) -> DataFrame:
    """Count sales messages skipped and received from the latest offsets as of ``attach_time``."""
    topic = FileTopic.sales(data_dir)
    folder = create_scratch_folder(spark, "subscription")
    return consumers.audit_subscription(spark, topic, folder, start=attach_time)


START_AT_LATEST_OFFSETS_SQL = f"""WITH {_DISTINCT_SALES},
starts AS (
    SELECT partition_id, coalesce(
        max(msg_offset) FILTER (read_time < TIMESTAMPTZ '2025-03-01 00:00:00+00') + 1,
        min(msg_offset)) AS start_offset
    FROM messages GROUP BY ALL)
SELECT partition_id, start_offset, count(*) FILTER (msg_offset < start_offset) AS skipped,
    count(*) FILTER (msg_offset >= start_offset) AS received,
    {to_utc("min(record_time) FILTER (msg_offset >= start_offset)")} AS first_record_time,
    {to_utc("max(record_time) FILTER (msg_offset >= start_offset)")} AS last_record_time
FROM messages JOIN starts USING (partition_id) GROUP BY partition_id, start_offset"""


def capped_micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales message's batch number, with at most 100,000 messages per trigger."""
    topic = FileTopic.sales(data_dir)
    folder = create_scratch_folder(spark, "backlog")
    return consumers.drain_backlog(spark, topic, folder).result()


def archive_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the sales and sensor topics and return the manifest."""
    sources = [FileTopic.sales(data_dir), FileTopic.sensors(data_dir)]
    folder = create_scratch_folder(spark, "archive")
    return archive.archive_messages(
        spark, sources, folder, trigger=DRAIN_AND_CLOSE
    ).result()


ARCHIVE_TOPICS_SQL = f"""
SELECT topic, {to_utc("record_time")}::DATE AS record_date, partition_id, count(*) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
    count(*) FILTER (payload IS NULL) AS null_payloads
FROM (SELECT DISTINCT * FROM {_BOTH_TOPICS}) GROUP BY ALL"""


def drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales messages per 5-second window before and after deduplication."""
    topic = FileTopic.sales(data_dir)
    folder = create_scratch_folder(spark, "clean-sales")
    return archive.drop_resends(spark, topic, folder, trigger=DRAIN_AND_CLOSE).result()


DROP_RESENT_MESSAGES_SQL = f"""WITH
sent AS (
    SELECT producer_id, record_time, payload, count(*) AS copies FROM sale_messages GROUP BY ALL)
SELECT {window_bound("record_time")} AS window_start, sum(copies)::BIGINT AS received, count(*) AS sends,
    sum(copies - 1)::BIGINT AS dropped, count(*) / 5 AS throughput_rps
FROM sent GROUP BY 1"""


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per group, topic and partition."""
    commits = read_table(spark, data_dir, "offset_commits")
    return topics.group_lag(commits, _read_both_topics(spark, data_dir))


CONSUMER_GROUP_LAG_SQL = f"""WITH
history AS (
    SELECT *, lag(next_offset IGNORE NULLS)
        OVER (PARTITION BY group_name, topic, partition_id ORDER BY commit_id) AS previous
    FROM offset_commits),
positions AS (
    SELECT group_name, topic, partition_id,
        last(next_offset ORDER BY commit_id) AS committed_offset,
        count(*) FILTER (next_offset < previous) AS rewinds
    FROM history GROUP BY ALL),
offered AS (
    SELECT *, coalesce(msg_offset >= committed_offset, true) AS is_unread
    FROM (SELECT DISTINCT group_name, topic FROM offset_commits)
    JOIN (SELECT DISTINCT * FROM {_BOTH_TOPICS}) USING (topic)
    LEFT JOIN positions USING (group_name, topic, partition_id))
SELECT group_name, topic, partition_id, committed_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (is_unread) AS unread,
    {to_utc("min(record_time) FILTER (is_unread)")} AS oldest_unread,
    coalesce(max(rewinds), 0) AS rewinds
FROM offered GROUP BY group_name, topic, partition_id, committed_offset"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each sales partition for duplicates, offset gaps and out-of-order timestamps."""
    return topics.audit_offsets(read_table(spark, data_dir, "sale_messages"))


TOPIC_OFFSET_AUDIT_SQL = """WITH
neighbours AS (
    SELECT partition_id, msg_offset, count(*) AS copies,
        coalesce(msg_offset - lag(msg_offset) OVER rising - 1, 0) AS gap,
        record_time < lag(record_time) OVER rising AS reversed
    FROM sale_messages GROUP BY partition_id, msg_offset, record_time
    WINDOW rising AS (PARTITION BY partition_id ORDER BY msg_offset))
SELECT partition_id, sum(copies)::BIGINT AS stored_rows, count(*) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap,
    count(*) FILTER (reversed) AS time_reversals
FROM neighbours GROUP BY partition_id"""


def partition_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message volume and wait time per sales partition and minute, flagging stragglers."""
    return topics.find_stragglers(read_table(spark, data_dir, "sale_messages"))


PARTITION_STRAGGLERS_SQL = f"""WITH {_DISTINCT_SALES},
waits AS (
    SELECT {window_bound("read_time", 60)} AS minute_start, partition_id,
        {to_epoch_ms("read_time")} - {to_epoch_ms("record_time")} AS wait_ms
    FROM messages),
own AS (
    SELECT minute_start, partition_id, count(*) AS messages,
        {percentile("wait_ms", 50)} AS p50_wait_ms
    FROM waits GROUP BY ALL),
whole AS (
    SELECT minute_start, count(*) AS total, {percentile("wait_ms", 50)} AS topic_p50_wait_ms
    FROM waits GROUP BY ALL)
SELECT minute_start, partition_id, messages, messages / total AS share, p50_wait_ms,
    topic_p50_wait_ms, p50_wait_ms > greatest(0, 2 * topic_p50_wait_ms) AS straggler
FROM own JOIN whole USING (minute_start)"""


def producer_send_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed send rate of each sales producer."""
    return producers.send_rates(read_table(spark, data_dir, "sale_messages"))


PRODUCER_SEND_RATES_SQL = f"""WITH {_DISTINCT_SALES},
ticks AS (
    SELECT producer_id, epoch_us(record_time) // 1000000 AS tick, count(*) AS sent
    FROM messages GROUP BY ALL),
paced AS (SELECT *, tick - lag(tick) OVER (PARTITION BY producer_id ORDER BY tick) - 1 AS pause
    FROM ticks)
SELECT producer_id, sum(sent)::BIGINT AS messages, min(tick) AS first_second,
    max(tick) AS last_second, count(*) AS active_seconds,
    sum(sent) / (max(tick) - min(tick) + 1) AS mean_rate, max(sent) AS peak_rate,
    first(tick ORDER BY sent DESC, tick) AS peak_second, coalesce(max(pause), 0) AS longest_pause_s
FROM paced GROUP BY producer_id"""


def producer_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sales producer's clock skew relative to the other producers."""
    return producers.clock_offsets(read_table(spark, data_dir, "sale_messages"))


PRODUCER_CLOCK_OFFSETS_SQL = f"""WITH {_DISTINCT_SALES},
waits AS (
    SELECT producer_id, {to_epoch_ms("read_time")} - {to_epoch_ms("record_time")} AS wait_ms
    FROM messages WHERE timestamp_type = 0),
quickest AS (
    SELECT producer_id, count(*) AS messages, {percentile("wait_ms", 1)} AS quickest_ms
    FROM waits GROUP BY producer_id),
offsets AS (
    SELECT *, (SELECT {percentile("quickest_ms", 50)} FROM quickest) - quickest_ms AS offset_ms
    FROM quickest)
SELECT *, abs(offset_ms) > 500 AS skewed FROM offsets"""


def load_plans_from_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a load plan (rate and duration) for each producer session in both topics."""
    return producers.infer_plans(_read_both_topics(spark, data_dir)).drop("plan_id")


LOAD_PLANS_FROM_CAPTURE_SQL = f"""WITH
ticks AS (
    SELECT topic, producer_id, epoch_us(record_time) // 1000000 AS tick, count(*) AS sent
    FROM (SELECT DISTINCT * FROM {_BOTH_TOPICS}) GROUP BY ALL),
paced AS (
    SELECT *, tick - lag(tick) OVER (PARTITION BY topic, producer_id ORDER BY tick) - 1 AS pause
    FROM ticks),
numbered AS (
    SELECT *, count(*) FILTER (pause > 10) OVER (PARTITION BY topic, producer_id ORDER BY tick)
        AS session_no
    FROM paced)
SELECT topic, producer_id, make_timestamp(min(tick) * 1000000) AS start_time,
    ceil(sum(sent) / (max(tick) - min(tick) + 1))::INTEGER AS rate_per_s,
    (max(tick) - min(tick) + 1)::INTEGER AS duration_s, sum(sent)::BIGINT AS messages
FROM numbered GROUP BY topic, producer_id, session_no"""


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types observed in each topic's payloads."""
    sales = read_for_parsing(spark, data_dir, "sale_messages")
    sensors = read_for_parsing(spark, data_dir, "sensor_messages")
    return payloads.profile_fields(sales.unionByName(sensors))


PAYLOAD_FIELD_PROFILE_SQL = f"""WITH
parsed AS (SELECT *, row_number() OVER () AS row_id FROM {json_documents_sql(_BOTH_TOPICS)}),
named AS (
    SELECT row_id, topic, record_time, unnest(json_keys(document)) AS field,
        unnest(json_extract(document, '$.*')) AS value,
        generate_subscripts(json_keys(document), 1) AS place
    FROM parsed),
counted AS (
    SELECT topic, record_time, field, json_type(value) AS kind FROM named
    QUALIFY place = max(place) OVER (PARTITION BY row_id, field)
    UNION ALL SELECT topic, record_time, NULL, json_type(document) FROM parsed)
SELECT topic, field,
    CASE WHEN kind IS NULL THEN 'invalid' WHEN kind LIKE '%BIGINT' THEN 'integer'
        WHEN kind = 'DOUBLE' THEN 'decimal' WHEN kind = 'VARCHAR' THEN 'string'
        ELSE lower(kind) END AS json_type,
    count(*) AS messages, count(*) / max(total) AS share,
    {to_utc("min(record_time)")} AS first_seen, {to_utc("max(record_time)")} AS last_seen
FROM counted JOIN (SELECT topic, count(*) AS total FROM parsed GROUP BY topic) USING (topic)
GROUP BY 1, 2, 3"""


def _read_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_table(spark, data_dir, "sale_messages")
    return sales.unionByName(read_table(spark, data_dir, "sensor_messages"))
