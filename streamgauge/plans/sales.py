"""Queries on ``sale_messages``: totals, latency, parsing and out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamgauge.analytics import disorder, payloads, sales_latency, sketches
from streamgauge.jobs import alerts, latency, regional_latency, sales
from streamgauge.operators.sales import parse_sales_with_latency
from streamgauge.plans.shared_sql import (
    SALES_CTES,
    json_integer,
    to_epoch_ms,
    percentile,
    percentiles,
    to_utc,
    window_bound,
)
from streamgauge.schemas import MESSAGE_ID
from streamgauge.sources.replay import Replay
from streamgauge.sources.tables import read_for_parsing, read_table
from streamgauge.sources.topics import FileTopic
from streamgauge.storage import create_scratch_folder
from streamgauge.streaming.runner import DRAIN_AND_CLOSE


def regional_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count sales with an amount above 150 per region."""
    scratch_dir = create_scratch_folder(spark, "regional-totals")
    topic = FileTopic.sales(data_dir)
    return sales.keep_regional_totals(
        spark, topic, scratch_dir, trigger=DRAIN_AND_CLOSE
    ).result()


REGIONAL_TOTALS_JOB_SQL = f"""WITH {SALES_CTES}
SELECT region, sum(amount)::BIGINT AS total_amount, count(*) AS region_occurrence_count
FROM strict_sales WHERE amount > 150 GROUP BY region"""


def global_window_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global throughput, mean latency and approximate percentiles per five-second window.

    The per-trigger limit keeps a live job responsive. It is disabled here so that the stored
    topic is read at full parallelism.
    """
    return latency.measure_global_latency(
        spark,
        FileTopic.sales(data_dir),
        create_scratch_folder(spark, "global-latency"),
        start="earliest",
        max_per_trigger=None,
        trigger=DRAIN_AND_CLOSE,
    ).result()


def record_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's sale fields and its latency based on the record timestamp."""
    topic = FileTopic.sales(data_dir)
    scratch_dir = create_scratch_folder(spark, "record-latency")
    job = latency.measure_record_latency(
        spark, topic, scratch_dir, start="earliest", trigger=DRAIN_AND_CLOSE
    )
    return job.result()


RECORD_LATENCY_JOB_SQL = f"""WITH {SALES_CTES}
SELECT partition_id, msg_offset, order_id, amount, region, event_time,
    {to_epoch_ms("record_time")} AS processing_time, {to_epoch_ms("record_time")} - event_time AS latency_ms
FROM strict_sales"""


def regional_window_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency statistics per region and five-second window.

    Each row has the count, mean, exact percentiles and formatted result line.
    """
    topic = FileTopic.sales(data_dir)
    scratch_dir = create_scratch_folder(spark, "regional-latency")
    job = regional_latency.measure_regional_latency(
        spark, topic, scratch_dir, trigger=DRAIN_AND_CLOSE
    )
    return job.result().drop("emitted_at")


REGIONAL_WINDOW_LATENCY_JOB_SQL = f"WITH {SALES_CTES} SELECT * FROM regional_lines"


def close_windows_on_idle_stream(
    spark: SparkSession, data_dir: str, chunks: int = 8
) -> DataFrame:
    """Measure regional latency in wall-clock windows, closing the last while the topic is idle.

    Stored messages are replayed at one chunk per second and keep their original read latency.
    """
    replay = Replay(read_table(spark, data_dir, "sale_messages"), chunks=chunks)
    scratch_dir = create_scratch_folder(spark, "idle-stream")
    return regional_latency.measure_until_idle(
        spark, replay, scratch_dir, every="1 second"
    )


def topic_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure latency on the sales topic and build a cross-region report from the result lines."""
    scratch_dir = create_scratch_folder(spark, "topic-to-report")
    return regional_latency.measure_and_report(
        spark, FileTopic.sales(data_dir), scratch_dir
    )


TOPIC_TO_REPORT_JOB_SQL = f"""WITH {SALES_CTES}
SELECT window_start, count(*) AS regions, sum(records)::BIGINT AS records,
    avg(printf('%.2f', avg_latency_ms)::DOUBLE) AS avg_latency, avg(p50_ms) AS p50,
    avg(p95_ms) AS p95, avg(p99_ms) AS p99, sum(records) / 5 AS throughput
FROM regional_windows GROUP BY window_start"""


def sliding_latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and tail latency over a one-minute window sliding every five seconds."""
    topic = FileTopic.sales(data_dir)
    scratch_dir = create_scratch_folder(spark, "latency-trend")
    return latency.track_latency_trend(
        spark, topic, scratch_dir, trigger=DRAIN_AND_CLOSE
    ).result()


SLIDING_LATENCY_TREND_SQL = f"""WITH {SALES_CTES},
slid AS (
    SELECT {window_bound("read_time")} - to_seconds(5 * unnest(range(12))) AS window_start, latency_ms
    FROM timed_sales)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS records,
    count(*) / 60 AS throughput_rps, avg(latency_ms) AS avg_latency_ms, {percentiles(95, 99)},
    max(latency_ms) AS max_ms
FROM slid GROUP BY window_start"""


def latency_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a region's p99 latency exceeds two seconds in two or more consecutive windows."""
    topic = FileTopic.sales(data_dir)
    scratch_dir = create_scratch_folder(spark, "alerts")
    return alerts.alert_on_breaches(
        spark, topic, scratch_dir, trigger=DRAIN_AND_CLOSE
    ).result()


LATENCY_BREACH_ALERTS_SQL = f"""WITH {SALES_CTES},
breaches AS (
    SELECT *, epoch(window_start)
        - 5 * row_number() OVER (PARTITION BY region ORDER BY window_start) AS series
    FROM regional_windows WHERE p99_ms > 2000)
SELECT region, min(window_start) AS episode_start, max(window_end) AS episode_end,
    count(*) AS windows, sum(records)::BIGINT AS records, max(p99_ms) AS worst_p99_ms
FROM breaches GROUP BY region, series HAVING count(*) >= 2"""


def event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per five-second event-time window in read order, dropping late events."""
    topic = FileTopic.sales(data_dir)
    scratch_dir = create_scratch_folder(spark, "event-time")
    return sales.count_by_event_time(
        spark, topic, scratch_dir, trigger=DRAIN_AND_CLOSE
    ).result()


def parse_sales_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales after applying defaults and type coercion, with non-negative latency."""
    is_defaulted = (col("amount_missing") | col("event_time_missing")).alias(
        "defaulted"
    )
    return parse_sales_with_latency(_read_sale_messages(spark, data_dir)).select(
        *MESSAGE_ID, "region", "amount", "event_time", "latency_ms", is_defaulted
    )


PARSE_SALES_LENIENT_SQL = f"""WITH {SALES_CTES}
SELECT partition_id, msg_offset, region, amount, event_time, latency_ms,
    given_amount IS NULL OR given_event_time IS NULL AS defaulted
FROM timed_sales"""


def quarantine_malformed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages rejected by the lenient parser, with their errors."""
    topic = FileTopic.sales(data_dir)
    scratch_dir = create_scratch_folder(spark, "quarantine")
    return sales.quarantine_malformed(
        spark, topic, scratch_dir, trigger=DRAIN_AND_CLOSE
    ).result()


QUARANTINE_MALFORMED_SALES_SQL = f"""WITH {SALES_CTES}
SELECT partition_id, msg_offset, {to_utc("read_time")} AS read_time, payload_text, error
FROM checked_sales WHERE error IS NOT NULL"""


def parser_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strict and lenient parsing outcomes per producer and field."""
    return payloads.count_disagreements(_read_sale_messages(spark, data_dir))


PARSER_DISAGREEMENTS_SQL = f"""WITH {SALES_CTES},
fields AS (
    SELECT producer_id, error, unnest(['amount', 'event_time']) AS field,
        unnest([given_amount IS NULL, given_event_time IS NULL]) AS missing,
        unnest([{json_integer("given_amount", "INTEGER")}, {json_integer("given_event_time")}]) AS typed
    FROM checked_sales)
SELECT producer_id, field,
    CASE WHEN error IS NOT NULL THEN if(typed IS NULL, 'neither', 'strict_only')
        WHEN typed IS NOT NULL THEN 'same' WHEN missing THEN 'defaulted' ELSE 'coerced' END
        AS outcome,
    count(*) AS messages
FROM fields GROUP BY ALL"""


_ARRIVALS = f"""{SALES_CTES},
distinct_sales AS (
    SELECT DISTINCT partition_id, msg_offset, region, amount,
        coalesce(event_time, {to_epoch_ms("record_time")}) AS time_ms
    FROM strict_sales),
arrivals AS (
    SELECT *, time_ms - (time_ms % 5000 + 5000) % 5000 + 5000 AS window_end_ms,
        max(time_ms) OVER (PARTITION BY partition_id ORDER BY msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ms
    FROM distinct_sales)"""


def late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that miss their window under a two-second per-partition watermark delay."""
    return disorder.late_messages(_read_sale_messages(spark, data_dir))


LATE_SALES_SQL = f"""WITH {_ARRIVALS}
SELECT * EXCLUDE (newest_ms), newest_ms - 2000 AS watermark_ms,
    newest_ms - 2000 - window_end_ms AS late_by_ms
FROM arrivals WHERE window_end_ms <= newest_ms - 2000"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped messages and affected windows for each candidate watermark delay."""
    return disorder.sweep_watermark_delays(_read_sale_messages(spark, data_dir))


WATERMARK_DELAY_SWEEP_SQL = f"""WITH {_ARRIVALS},
delays AS (
    SELECT unnest([0, 500, 1000, 2000, 5000, 10000, 60000, 600000])::BIGINT AS delay_ms,
        (SELECT count(*) FROM arrivals) AS messages)
SELECT delay_ms, messages, count(time_ms) AS late_messages,
    count(time_ms) / nullif(messages, 0) AS late_share,
    count(DISTINCT window_end_ms) AS windows_affected
FROM delays LEFT JOIN arrivals ON newest_ms - window_end_ms >= delay_ms
GROUP BY delay_ms, messages"""


def latency_by_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare record-time, processing-time and clamped latency for each producer."""
    return sales_latency.compare_clocks(_read_sale_messages(spark, data_dir))


LATENCY_BY_CLOCK_SQL = f"""WITH {SALES_CTES},
clocked AS (
    SELECT producer_id, unnest(['record', 'processing', 'clamped']) AS clock,
        unnest([{to_epoch_ms("record_time")} - event_time, {to_epoch_ms("read_time")} - event_time,
            greatest({to_epoch_ms("read_time")} - event_time, 0)]) AS latency_ms
    FROM strict_sales WHERE event_time IS NOT NULL)
SELECT producer_id, clock, count(*) AS records,
    count(*) FILTER (latency_ms < 0) AS negative_records,
    min(latency_ms) AS min_ms, avg(latency_ms) AS avg_ms, {percentiles(50, 99)}
FROM clocked GROUP BY ALL"""


def percentile_rollup_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare averaged regional percentiles with each window's exact pooled percentiles."""
    return sales_latency.rollup_error(_read_sale_messages(spark, data_dir))


PERCENTILE_ROLLUP_ERROR_SQL = f"""WITH {SALES_CTES},
pooled AS (
    SELECT {window_bound("read_time")} AS window_start,
        [{", ".join(percentile("latency_ms", percent) for percent in (50, 95, 99))}] AS true_values
    FROM timed_sales GROUP BY 1),
paired AS (
    SELECT window_start, unnest([50, 95, 99]) AS pct, unnest(true_values) AS pooled_ms,
        unnest([p50_ms, p95_ms, p99_ms]) AS own
    FROM regional_windows JOIN pooled USING (window_start))
SELECT window_start, pct, count(*) AS regions, pooled_ms, avg(own) AS averaged_ms,
    min(own) AS lowest_ms, max(own) AS highest_ms, avg(own) / nullif(pooled_ms, 0) AS ratio
FROM paired GROUP BY window_start, pct, pooled_ms"""


def mergeable_latency_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles by region and minute using only compact persisted sketches."""
    path = f"{create_scratch_folder(spark, 'latency-summaries')}/summaries"
    summaries = sketches.latency_summaries(
        parse_sales_with_latency(_read_sale_messages(spark, data_dir))
    )
    summaries.write.parquet(path)
    return sketches.merge_summaries(spark.read.schema(summaries.schema).parquet(path))


def _read_sale_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "sale_messages")
