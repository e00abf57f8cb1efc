"""Queries on the captured result logs in ``window_log_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamgauge.analytics import log_lines, log_series
from streamgauge.jobs import reports
from streamgauge.models import change_points, forecasts, regimes
from streamgauge.operators.result_logs import (
    build_chart_series,
    parse_results,
    rollup_windows,
)
from streamgauge.plans.shared_sql import (
    POLLS_CTES,
    RESULT_LOGS_CTES,
    percentile,
    percentiles,
)
from streamgauge.sources.replay import Replay
from streamgauge.sources.tables import read_for_parsing, read_table
from streamgauge.storage import create_scratch_folder
from streamgauge.streaming.runner import DRAIN_AND_CLOSE


def parse_window_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each result line into its subtask and seven typed fields."""
    return parse_results(_lines(spark, data_dir))


PARSE_WINDOW_LOG_SQL = f"WITH {RESULT_LOGS_CTES} SELECT * FROM results"


def window_log_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return record count, latency and throughput per log and window, across regions."""
    return reports.report_on_lines(
        _lines(spark, data_dir), create_scratch_folder(spark, "log-report")
    )


WINDOW_LOG_REPORT_JOB_SQL = f"""WITH {RESULT_LOGS_CTES}
SELECT log_id, window_start,
    row_number() OVER (PARTITION BY log_id ORDER BY window_start) AS window_no,
    records, avg_latency, p50, p95, p99, weighted_avg_latency, throughput
FROM log_windows"""


def report_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data series for each log's four charts."""
    return build_chart_series(rollup_windows(parse_results(_lines(spark, data_dir))))


REPORT_CHART_SERIES_SQL = f"""WITH {RESULT_LOGS_CTES},
points AS (
    SELECT *, unnest(['p50', 'p95', 'p99', 'throughput', 'avg_latency', 'avg_latency']) AS series,
        unnest([p50, p95, p99, throughput, avg_latency, avg_latency]) AS y,
        unnest(['latency_percentiles', 'latency_percentiles', 'latency_percentiles',
            'throughput_vs_time', 'avg_latency_vs_time', 'throughput_vs_latency']) AS chart
    FROM log_windows)
SELECT log_id, chart, series, window_start,
    if(chart = 'throughput_vs_latency', throughput, epoch(window_start)) AS x, y
FROM points"""


def log_rollup_merge(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Replay all logs in ``deliveries`` batches and incrementally merge them into one stored report."""
    lines = read_table(spark, data_dir, "window_log_lines")
    replay = Replay(lines, chunks=deliveries)
    scratch_dir = create_scratch_folder(spark, "merged-report")
    return reports.keep_merged_report(
        spark, replay, scratch_dir, trigger=DRAIN_AND_CLOSE
    ).result()


LOG_ROLLUP_MERGE_SQL = f"""WITH {RESULT_LOGS_CTES}
SELECT window_start, count(DISTINCT log_id) AS logs, count(*) AS result_lines,
    sum(records)::BIGINT AS records, sum(records) / 5 AS throughput,
    avg(avg_latency_ms) AS avg_latency,
    sum(avg_latency_ms * records) / nullif(sum(records), 0) AS weighted_avg_latency,
    max(p99_ms) AS worst_p99_ms
FROM results GROUP BY window_start"""


def log_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's lines by kind to show which lines the reports skip."""
    return reports.audit_lines(
        _lines(spark, data_dir), create_scratch_folder(spark, "line-audit")
    )


LOG_LINE_AUDIT_SQL = rf"""WITH {RESULT_LOGS_CTES},
kinds AS (
    SELECT log_id, line_no, CASE WHEN records IS NOT NULL THEN 'result'
        WHEN regexp_matches(line, 'window_start=\d+, window_end=\d+, records=0') THEN 'empty_window'
        WHEN starts_with(line, 'Skipping malformed event:') THEN 'skipped_event'
        WHEN contains(line, 'window_start=') THEN 'damaged_result'
        WHEN regexp_full_match(line, '[ \t\r]*') THEN 'blank' ELSE 'other' END AS kind
    FROM window_log_lines LEFT JOIN results USING (log_id, line_no))
SELECT log_id, kind, count(*) AS line_count,
    count(*) / sum(count(*)) OVER (PARTITION BY log_id) AS share,
    min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM kinds GROUP BY log_id, kind"""


def log_subtask_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure record count skew across each log's subtasks."""
    return log_lines.subtask_skew(_lines(spark, data_dir))


LOG_SUBTASK_SKEW_SQL = f"""WITH {RESULT_LOGS_CTES},
subtasks AS (
    SELECT log_id, subtask, count(*) AS result_lines, count(DISTINCT window_start) AS windows,
        sum(records)::BIGINT AS records, sum(avg_latency_ms * records) AS latency_sum
    FROM results WHERE subtask IS NOT NULL GROUP BY log_id, subtask)
SELECT * EXCLUDE (latency_sum), records / nullif(sum(records) OVER whole, 0) AS share,
    records / nullif(avg(records) OVER whole, 0) AS load_ratio,
    latency_sum / nullif(records, 0) AS weighted_avg_latency
FROM subtasks WINDOW whole AS (PARTITION BY log_id)"""


def log_tracebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each log's tracebacks, with the error and the last window reported before each."""
    return log_lines.find_tracebacks(_lines(spark, data_dir))


LOG_TRACEBACKS_SQL = f"""WITH {RESULT_LOGS_CTES},
counted AS (
    SELECT log_id, line_no, line, max(window_start) OVER so_far AS last_window,
        count(*) FILTER (starts_with(line, '  File ')) OVER so_far AS frames_so_far
    FROM window_log_lines LEFT JOIN results USING (log_id, line_no)
    WINDOW so_far AS (PARTITION BY log_id ORDER BY line_no)),
unindented AS (
    SELECT *, max(frames_so_far) OVER (PARTITION BY log_id) AS all_frames FROM counted
    QUALIFY NOT starts_with(line, ' ')),
tracebacks AS (
    SELECT *, coalesce(lead(frames_so_far) OVER so_far, all_frames) - frames_so_far AS frames,
        nullif(lead(line) OVER so_far, line) AS error_line
    FROM unindented WINDOW so_far AS (PARTITION BY log_id ORDER BY line_no)
    QUALIFY line = 'Traceback (most recent call last):')
SELECT log_id, line_no AS start_line_no, frames,
    regexp_extract(error_line, '^[^:]*') AS error_type,
    ltrim(substr(error_line, nullif(strpos(error_line, ':'), 0) + 1), ' ') AS error_message,
    last_window
FROM tracebacks"""


def log_run_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, throughput and latency for each log's catch-up and steady-state phases."""
    return log_series.summarize_run_phases(_lines(spark, data_dir))


LOG_RUN_PHASES_SQL = f"""WITH {RESULT_LOGS_CTES},
medians AS (SELECT log_id, {percentile("avg_latency", 50)} AS usual FROM log_windows GROUP BY ALL),
phased AS (
    SELECT *, if(bool_or(avg_latency <= 2 * usual) OVER (PARTITION BY log_id ORDER BY window_start),
        'steady', 'catch_up') AS phase
    FROM log_windows JOIN medians USING (log_id))
SELECT log_id, phase, min(window_start) AS first_window, count(*) AS windows,
    sum(records)::BIGINT AS records, avg(throughput) AS mean_throughput,
    {percentile("throughput", 50)} AS median_throughput, max(throughput) AS peak_throughput,
    avg(avg_latency) AS avg_latency, avg(p99) AS avg_p99, max(worst_p99_ms) AS worst_p99_ms
FROM phased GROUP BY log_id, phase"""


def log_missing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between the reported windows in each log."""
    return log_series.find_window_gaps(_lines(spark, data_dir))


LOG_MISSING_WINDOWS_SQL = f"""WITH {RESULT_LOGS_CTES}
SELECT log_id, lag(window_start) OVER so_far + INTERVAL 5 SECOND AS gap_start,
    window_start AS gap_end,
    date_diff('second', lag(window_start) OVER so_far, window_start) - 5 AS gap_seconds,
    lag(worst_p99_ms) OVER so_far AS p99_before_ms, worst_p99_ms AS p99_after_ms,
    records AS records_after
FROM log_windows WINDOW so_far AS (PARTITION BY log_id ORDER BY window_start)
QUALIFY gap_seconds > 0"""


def log_latency_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose p99 latency exceeds three times the preceding minute's median p99."""
    return log_series.latency_spikes(_lines(spark, data_dir))


LOG_LATENCY_SPIKES_SQL = f"""WITH {RESULT_LOGS_CTES},
recent AS (
    SELECT *, list_sort(list(worst_p99_ms) OVER (PARTITION BY log_id ORDER BY window_start
        RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND INTERVAL 1 SECOND PRECEDING)) AS history
    FROM log_windows)
SELECT log_id, window_start, records, worst_p99_ms AS p99_ms,
    history[1 + (len(history) - 1) // 2] AS baseline_ms
FROM recent WHERE len(history) >= 6 AND worst_p99_ms > 3 * baseline_ms"""


def downsample_report_series(
    spark: SparkSession, data_dir: str, buckets: int = 20
) -> DataFrame:
    """Downsample each log's p99 series for plotting, keeping first, last, min and max per bucket."""
    return log_series.downsample(_lines(spark, data_dir), buckets)


DOWNSAMPLE_REPORT_SERIES_SQL = f"""WITH {RESULT_LOGS_CTES},
bucketed AS (
    SELECT log_id, window_start,
        (20 * (row_number() OVER (PARTITION BY log_id ORDER BY window_start) - 1)
            // count(*) OVER (PARTITION BY log_id))::INTEGER AS bucket,
        worst_p99_ms AS p99_ms
    FROM log_windows)
SELECT * FROM bucketed
QUALIFY 1 IN (row_number() OVER (PARTITION BY log_id, bucket ORDER BY window_start),
    row_number() OVER (PARTITION BY log_id, bucket ORDER BY window_start DESC),
    row_number() OVER (PARTITION BY log_id, bucket ORDER BY p99_ms, window_start),
    row_number() OVER (PARTITION BY log_id, bucket ORDER BY p99_ms DESC, window_start))"""


def compare_logged_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare throughput by job type across the result logs and ``progress_log_lines``."""
    progress_lines = read_for_parsing(spark, data_dir, "progress_log_lines")
    return log_series.compare_throughput(_lines(spark, data_dir), progress_lines)


COMPARE_LOGGED_THROUGHPUT_SQL = f"""WITH {RESULT_LOGS_CTES}, {POLLS_CTES},
rates AS (
    SELECT 'window_log' AS kind, log_id, throughput AS rate FROM log_windows
    UNION ALL SELECT mode, log_id, processed_rows_per_second FROM distinct_polls)
SELECT kind, count(DISTINCT log_id) AS logs, count(*) AS samples, min(rate) AS min_rps,
    avg(rate) AS mean_rps, {percentiles(50, 95, value="rate", name="p{}_rps")}, max(rate) AS max_rps
FROM rates WHERE rate > 0 GROUP BY kind"""


def latency_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each log into segments of stable latency using change point detection."""
    return change_points.detect_latency_segments(_lines(spark, data_dir))


def window_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the windows of all logs into three regimes by throughput and latency."""
    return regimes.cluster_windows(_lines(spark, data_dir))


def latency_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast mean latency 30 seconds ahead for the held-out logs."""
    evaluation = forecasts.forecast_latency(_lines(spark, data_dir))
    return evaluation.report(create_scratch_folder(spark, "forecast"))


def breach_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that p99 exceeds 2 seconds in the next 30 seconds for held-out logs."""
    evaluation = forecasts.predict_breaches(_lines(spark, data_dir))
    return evaluation.report(create_scratch_folder(spark, "early-warning"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "window_log_lines")
