"""The jobs' aggregation and reporting steps, run as batch queries on stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from streamgauge.analytics.run_latency import OUTLIER_SCHEMA, window_outliers
from streamgauge.functions.clock import from_epoch, throughput
from streamgauge.functions.lines import summary_line, window_line
from streamgauge.functions.payloads import decode
from streamgauge.operators import result_logs, windows
from streamgauge.operators.records import parse_standard_json
from streamgauge.operators.sales import (
    parse_sales,
    compute_regional_totals,
    parse_sales_with_latency,
    compute_trace_latencies,
    with_latency,
)
from streamgauge.operators.user_functions import apply_window
from streamgauge.plans.shared_sql import (
    RESULT_LOGS_CTES,
    SALES_CTES,
    SENSORS_CTES,
    TRACES_CTES,
    bounds,
    percentile,
    percentiles,
)
from streamgauge.schemas import SENSOR_READING_SCHEMA
from streamgauge.sources.tables import read_for_parsing, read_table


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts and count messages per region. Messages are counted regardless of amount."""
    messages = read_for_parsing(spark, data_dir, "sale_messages")
    return compute_regional_totals(parse_sales(messages, "region", "amount"))


REGION_TOTALS_SQL = f"""WITH {SALES_CTES}
SELECT region, sum(amount)::BIGINT AS total_amount, count(*) AS region_occurrence_count
FROM strict_sales GROUP BY region"""


def window_count_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all sales messages and average their non-null latencies per 5-second window."""
    sales = parse_sales(
        read_for_parsing(spark, data_dir, "sale_messages"), "event_time"
    )
    return windows.mean_latency(with_latency(sales, "read_time"), "read_time")


WINDOW_COUNT_MEAN_SQL = f"""WITH {SALES_CTES}
SELECT {bounds("read_time")}, count(*) AS records,
    avg(epoch_us(read_time) // 1000 - event_time) AS avg_latency_ms
FROM strict_sales GROUP BY 1, 2"""


def keyed_window_count_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean latency of well-formed sales per region and 5-second window."""
    sales = parse_sales_with_latency(read_for_parsing(spark, data_dir, "sale_messages"))
    return windows.mean_latency(sales, "read_time", keys=["region"])


KEYED_WINDOW_COUNT_MEAN_SQL = f"""WITH {SALES_CTES}
SELECT region, window_start, window_end, records, avg_latency_ms FROM regional_windows"""


def window_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate trace latency percentiles per run and 5-second window."""
    traces = _read_traces(spark, data_dir)
    return windows.approximate_latency_metrics(traces, "handled_at", keys=["run_id"])


def keyed_window_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean latency and exact percentiles per run, region and 5-second window."""
    keys = ["run_id", "region"]
    histogram = windows.window_histogram(
        _read_traces(spark, data_dir), "handled_at", keys=keys
    )
    return windows.exact_latency_metrics(histogram, keys)


_TRACE_WINDOWS = f"""{TRACES_CTES},
trace_windows AS (
    SELECT run_id, region, window_start, window_start + INTERVAL 5 SECOND AS window_end,
        count(*) AS records, sum(latency_ms)::DOUBLE / count(*) AS avg_latency_ms,
        {percentiles(50, 95, 99)}
    FROM timed GROUP BY run_id, region, window_start)"""
KEYED_WINDOW_PERCENTILES_EXACT_SQL = (
    f"WITH {_TRACE_WINDOWS} SELECT * FROM trace_windows"
)


def format_window_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each traced run's window metrics as result log lines."""
    metrics = keyed_window_percentiles_exact(spark, data_dir)
    return metrics.select("run_id", "region", window_line().alias("line"))


FORMAT_WINDOW_LINE_SQL = f"""WITH {_TRACE_WINDOWS}
SELECT run_id, region, printf('window_start=%s, window_end=%s, records=%d, avg_latency_ms=%.2f, '
    || 'p50_ms=%d, p95_ms=%d, p99_ms=%d', window_start::VARCHAR, window_end::VARCHAR, records,
    avg_latency_ms, p50_ms, p95_ms, p99_ms) AS line
FROM trace_windows"""


def keyed_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sale amounts per region and 5-second window."""
    sales = parse_sales(
        read_for_parsing(spark, data_dir, "sale_messages"), "region", "amount"
    )
    return windows.window_sum(sales, ["region"], "amount", "read_time")


KEYED_WINDOW_SUM_SQL = f"""WITH {SALES_CTES}
SELECT region, {bounds("read_time")}, sum(amount)::BIGINT AS total FROM strict_sales GROUP BY ALL"""


def window_numeric_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of sensor temperatures per 10-second window."""
    messages = read_for_parsing(spark, data_dir, "sensor_messages")
    readings = parse_standard_json(messages, decode(), SENSOR_READING_SCHEMA)
    return windows.window_mean(readings, "temperature", "read_time")


WINDOW_NUMERIC_MEAN_SQL = f"""WITH {SENSORS_CTES}
SELECT {bounds("read_time", 10)}, count(temperature) AS value_count,
    coalesce(avg(temperature), 0) AS avg_value
FROM sensor_fields GROUP BY ALL"""


def format_summary_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a summary line of pair values for each key and 10-second window."""
    means = windows.per_window(
        read_table(spark, data_dir, "keyed_pairs"),
        "arrival_time",
        windows.NUMERIC_WINDOW_SECONDS,
        ["pair_key"],
        value_count=count("pair_value"),
        avg_value=windows.mean_or_zero("pair_value"),
    )
    return means.withColumn(
        "line", summary_line("value_count", "avg_value", col("pair_key"))
    )


def window_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute read throughput (messages per second) per sales partition and 5-second window."""
    messages = read_table(spark, data_dir, "sale_messages")
    counts = windows.per_window(
        messages, "read_time", keys=["partition_id"], records=count("*")
    )
    return counts.withColumn("throughput_rps", throughput())


WINDOW_THROUGHPUT_SQL = f"""
SELECT partition_id, {bounds("read_time")}, count(*) AS records, count(*) / 5 AS throughput_rps
FROM sale_messages GROUP BY ALL"""


def udf_window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a Python function to find latency outliers per stored run and 10-second window."""
    traces = _read_traces(spark, data_dir).select(
        "run_id", "sale_id", "latency_ms", "handled_at"
    )
    return apply_window(
        traces,
        ["run_id"],
        "handled_at",
        10,
        window_outliers,
        OUTLIER_SCHEMA,
        order_by=["latency_ms"],
    )


UDF_WINDOW_APPLY_SQL = f"""WITH {TRACES_CTES},
placed AS (
    SELECT * REPLACE (make_timestamp(processing_time // 10000 * 10000000) AS window_start)
    FROM timed),
medians AS (
    SELECT run_id, window_start, {percentile("latency_ms", 50)} AS median_ms,
        count(*) AS window_records
    FROM placed GROUP BY ALL)
SELECT run_id, window_start, sale_id, latency_ms, median_ms, window_records
FROM placed JOIN medians USING (run_id, window_start) WHERE latency_ms > 3 * median_ms"""


def window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate result lines per log and window."""
    lines = read_for_parsing(spark, data_dir, "window_log_lines")
    return result_logs.rollup_windows(result_logs.parse_results(lines))


WINDOW_ROLLUP_SQL = f"""WITH {RESULT_LOGS_CTES}
SELECT log_id, window_start, result_lines, records, avg_latency, p50, p95, p99,
    weighted_avg_latency, worst_p99_ms, throughput
FROM log_windows"""


def report_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows of all logs in chronological order."""
    return result_logs.build_timeline(window_rollup(spark, data_dir))


REPORT_SORTED_SQL = f"{WINDOW_ROLLUP_SQL} ORDER BY window_start, log_id"


def report_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five windows of the timeline as a preview."""
    return result_logs.build_timeline(
        window_rollup(spark, data_dir), limit=result_logs.PREVIEW_WINDOWS
    )


REPORT_HEAD_SQL = f"{REPORT_SORTED_SQL} LIMIT 5"


def report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data series for the four charts, treating all logs as a single run."""
    results = result_logs.parse_results(
        read_for_parsing(spark, data_dir, "window_log_lines")
    )
    return result_logs.build_chart_series(
        result_logs.rollup_windows(results, keys=()), keys=()
    )


REPORT_SERIES_SQL = f"""WITH {RESULT_LOGS_CTES},
pooled AS (
    SELECT window_start, epoch(window_start) AS x, sum(records) / 5 AS rate,
        avg(avg_latency_ms) AS mean, [avg(p50_ms), avg(p95_ms), avg(p99_ms)] AS tails
    FROM results GROUP BY window_start)
SELECT 'latency_percentiles' AS chart, unnest(['p50', 'p95', 'p99']) AS series, window_start, x,
    unnest(tails) AS y
FROM pooled
UNION ALL SELECT 'throughput_vs_time', 'throughput', window_start, x, rate FROM pooled
UNION ALL SELECT 'avg_latency_vs_time', 'avg_latency', window_start, x, mean FROM pooled
UNION ALL SELECT 'throughput_vs_latency', 'avg_latency', window_start, rate, mean FROM pooled"""


def _read_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    traces = compute_trace_latencies(read_table(spark, data_dir, "run_traces"))
    return traces.withColumn("handled_at", from_epoch("processing_time"))
