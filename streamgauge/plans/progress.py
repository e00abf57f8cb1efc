"""Queries on the streaming progress metrics in ``progress_reports`` and ``progress_log_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamgauge.analytics import progress
from streamgauge.jobs.progress import log_progress_metrics
from streamgauge.models import capacity
from streamgauge.operators.progress import assign_run_numbers
from streamgauge.plans.shared_sql import (
    POLLS_CTES,
    REPORTS_CTES,
    json_integer,
    percentile,
    report_field,
    json_string,
)
from streamgauge.sources.tables import TableStream, read_for_parsing
from streamgauge.storage import create_scratch_folder
from streamgauge.streaming.runner import DRAIN_AND_CLOSE


def progress_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one flattened metrics record per run and batch to a JSON Lines log and read it back."""
    source = TableStream.named(data_dir, "progress_reports")
    scratch_dir = create_scratch_folder(spark, "progress-metrics")
    return log_progress_metrics(
        spark, source, scratch_dir, trigger=DRAIN_AND_CLOSE
    ).result()


PROGRESS_METRICS_JOB_SQL = f"""WITH {REPORTS_CTES}
SELECT run_id, batch_id, batch_time, num_input_rows, input_rows_per_second,
    processed_rows_per_second, {json_integer(report_field("batchDuration"))} AS batch_duration_ms,
    {json_integer(report_field("durationMs.schedulerDelay"))} AS scheduler_delay_ms,
    {json_integer(report_field("durationMs.processingDelay"))} AS processing_delay_ms,
    {json_integer(report_field("durationMs.totalDuration"))} AS total_duration_ms,
    trigger_execution_ms, {json_integer(report_field("durationMs.addBatch"))} AS add_batch_ms
FROM reports"""


def parse_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate polled progress samples, and assign run numbers within each log."""
    return assign_run_numbers(read_for_parsing(spark, data_dir, "progress_log_lines"))


PARSE_PROGRESS_LOG_SQL = f"""WITH {POLLS_CTES}
SELECT log_id, line_no, run_no, mode, sample_time, batch_id, num_input_rows, input_rows_per_second,
    processed_rows_per_second, batch_duration_ms, polls
FROM samples"""


def progress_log_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rates, batch sizes, durations, overruns and unsampled batches per polled run."""
    return progress.summarize_polled_runs(
        read_for_parsing(spark, data_dir, "progress_log_lines")
    )


PROGRESS_LOG_RUN_SUMMARY_SQL = f"""WITH {POLLS_CTES},
flagged AS (
    SELECT *, num_input_rows > 0 AND processed_rows_per_second > 0 AS active,
        if(active, processed_rows_per_second, NULL) AS rate,
        round(1000 * num_input_rows / rate) AS batch_ms
    FROM samples)
SELECT log_id, run_no, mode, count(*) AS samples,
    max(batch_id) - min(batch_id) + 1 - count(DISTINCT batch_id) AS unseen_batches,
    count(rate) AS active_samples, avg(num_input_rows) FILTER (active) AS mean_rows,
    avg(input_rows_per_second) FILTER (active) AS mean_input_rps, avg(rate) AS mean_processed_rps,
    {percentile("rate", 50)} AS median_processed_rps, max(rate) AS peak_processed_rps,
    avg(batch_ms) AS mean_batch_ms, count(*) FILTER (batch_ms > 100) AS overruns
FROM flagged GROUP BY log_id, run_no, mode"""


def batch_phase_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the time of each run's micro-batches goes."""
    return progress.phase_breakdown(_read_reports(spark, data_dir))


BATCH_PHASE_BREAKDOWN_SQL = f"""WITH {REPORTS_CTES},
timings AS (
    SELECT run_id, entry.key AS phase, {json_integer("entry.value")} AS spent
    FROM working, json_each(document, '$.durationMs') entry),
wholes AS (SELECT run_id, sum(trigger_execution_ms) AS whole FROM working GROUP BY ALL)
SELECT run_id, phase, count(*) AS batches, sum(spent)::BIGINT AS total_ms, avg(spent) AS mean_ms,
    {percentile("spent", 95)} AS p95_ms, sum(spent) / nullif(max(whole), 0) AS share
FROM timings JOIN wholes USING (run_id) WHERE phase <> 'triggerExecution' AND spent IS NOT NULL
GROUP BY run_id, phase"""


def backpressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a run's input rate exceeded its processing rate."""
    return progress.find_backpressure(_read_reports(spark, data_dir))


BACKPRESSURE_EPISODES_SQL = f"""WITH {REPORTS_CTES},
flagged AS (
    SELECT *, coalesce(input_rows_per_second > processed_rows_per_second, false) AS pressed
    FROM run_reports),
placed AS (
    SELECT *, count(*) FILTER (NOT pressed) OVER (PARTITION BY run_id ORDER BY batch_time, batch_id)
        AS series
    FROM flagged)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY series) AS episode_no,
    first(batch_id ORDER BY batch_time, batch_id) AS first_batch,
    last(batch_id ORDER BY batch_time, batch_id) AS last_batch,
    min(batch_time) AS first_time, max(batch_time) AS last_time, count(*) AS reports,
    sum(coalesce(num_input_rows, 0))::BIGINT AS input_rows,
    max(input_rows_per_second) AS peak_input_rps
FROM placed WHERE pressed GROUP BY run_id, series HAVING count(*) >= 3"""


_OFFSETS = f"""{REPORTS_CTES},
offsets AS (
    SELECT report_id, source.key::INTEGER AS source_no, topic.key AS topic,
        part.key AS partition_name,
        max({json_integer("part.value")}) FILTER (kind.key = 'startOffset') AS start_offset,
        max({json_integer("part.value")}) FILTER (kind.key = 'endOffset') AS end_offset,
        max({json_integer("part.value")}) FILTER (kind.key = 'latestOffset') AS latest_offset,
        bool_or(kind.key = 'endOffset') AS is_entry
    FROM run_reports, json_each(document, '$.sources') source, json_each(source.value) kind,
        json_each(kind.value) topic, json_each(topic.value) part
    WHERE topic.type = 'OBJECT' GROUP BY ALL)"""


def source_partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumed offsets and consumer lag per run and topic partition."""
    return progress.partition_lag(_read_reports(spark, data_dir))


SOURCE_PARTITION_LAG_SQL = f"""WITH {_OFFSETS}
SELECT run_id, topic, partition_name, count(*) AS entries,
    sum(end_offset - start_offset)::BIGINT AS consumed,
    avg(latest_offset - end_offset) AS mean_lag, max(latest_offset - end_offset) AS max_lag,
    last(latest_offset - end_offset ORDER BY batch_time, batch_id, source_no)
        FILTER (latest_offset IS NOT NULL) AS last_lag
FROM offsets JOIN run_reports USING (report_id) WHERE is_entry GROUP BY ALL"""


def query_restart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the downtime and the reprocessed or skipped offsets for each query restart."""
    return progress.audit_restarts(_read_reports(spark, data_dir))


QUERY_RESTART_AUDIT_SQL = f"""WITH {_OFFSETS},
runs AS (
    SELECT {json_string(report_field("id"))} AS query_id, run_id,
        min({{'at': batch_time, 'batch': batch_id, 'report': report_id}}) AS opening,
        max({{'at': batch_time, 'batch': batch_id, 'report': report_id}}) AS closing
    FROM run_reports WHERE query_id IS NOT NULL GROUP BY ALL),
restarts AS (
    SELECT *, lag(run_id) OVER history AS previous_run_id, lag(closing) OVER history AS previous
    FROM runs WINDOW history AS (PARTITION BY query_id ORDER BY opening['at'], run_id)),
jumps AS (
    SELECT query_id, run_id,
        sum(greatest(earlier.end_offset - later.start_offset, 0))::BIGINT AS reread_offsets,
        sum(greatest(later.start_offset - earlier.end_offset, 0))::BIGINT AS unreported_offsets
    FROM restarts JOIN offsets later ON later.report_id = opening.report
    JOIN offsets earlier ON earlier.report_id = previous.report
        AND earlier.topic = later.topic AND earlier.partition_name = later.partition_name
    WHERE earlier.source_no = 0 AND later.source_no = 0
        AND earlier.end_offset IS NOT NULL AND later.start_offset IS NOT NULL
    GROUP BY ALL)
SELECT query_id, run_id, previous_run_id,
    epoch_us(opening['at']) // 1000 - epoch_us(previous['at']) // 1000 AS downtime_ms,
    opening.batch - previous.batch AS batch_step, reread_offsets, unreported_offsets
FROM restarts LEFT JOIN jumps USING (query_id, run_id) WHERE previous_run_id IS NOT NULL"""


def state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize state size over time for each stateful run and flag monotonic growth."""
    return progress.state_trends(_read_reports(spark, data_dir))


STATE_GROWTH_SQL = f"""WITH {REPORTS_CTES},
sizes AS (
    SELECT run_id, batch_time, batch_id,
        coalesce(sum({json_integer("json_extract(entry.value, '$.numRowsTotal')")}), 0)::BIGINT AS kept,
        coalesce(sum({json_integer("json_extract(entry.value, '$.memoryUsedBytes')")}), 0)::BIGINT
            AS used
    FROM run_reports, json_each(document, '$.stateOperators') entry
    WHERE json_type(document, '$.stateOperators') = 'ARRAY' GROUP BY ALL),
runs AS (
    SELECT run_id, count(*) AS reports, list(kept ORDER BY batch_time, batch_id) AS series,
        max(used) AS peak_bytes,
        (epoch_us(max(batch_time)) - epoch_us(min(batch_time))) / 60e6 AS minutes
    FROM sizes GROUP BY run_id)
SELECT run_id, reports, series[1] AS first_rows, series[1 + (reports - 1) // 2] AS middle_rows,
    series[-1] AS last_rows, peak_bytes,
    (last_rows - first_rows) / nullif(minutes, 0) AS rows_per_minute,
    series = list_sort(series) AND last_rows > middle_rows AS growing
FROM runs"""


def batch_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each run's per-batch overhead and per-row cost, and estimate its throughput capacity."""
    return capacity.fit_batch_costs(_read_reports(spark, data_dir))


BATCH_COST_MODEL_SQL = f"""WITH {REPORTS_CTES},
fits AS (
    SELECT run_id, count(*) AS batches,
        regr_intercept(trigger_execution_ms, num_input_rows) AS overhead_ms,
        regr_slope(trigger_execution_ms, num_input_rows) AS ms_per_row,
        if(count(DISTINCT trigger_execution_ms) > 1,
            regr_r2(trigger_execution_ms, num_input_rows), NULL) AS r_squared
    FROM working GROUP BY run_id HAVING count(*) >= 5 AND count(DISTINCT num_input_rows) > 1)
SELECT *, if(ms_per_row > 0 AND overhead_ms + 100000 * ms_per_row > 0,
    1e8 / (overhead_ms + 100000 * ms_per_row), NULL) AS capacity_rps
FROM fits"""


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "progress_reports")
