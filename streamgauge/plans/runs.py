"""Queries on benchmark runs, from ``run_traces`` and ``bench_runs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamgauge.analytics import run_comparison, run_latency, run_load
from streamgauge.functions.clock import from_epoch
from streamgauge.jobs import traces, user_functions
from streamgauge.models import bootstrap, capacity, effects, mixture
from streamgauge.operators.sales import compute_trace_latencies
from streamgauge.operators.user_functions import map_records
from streamgauge.plans.shared_sql import TRACES_CTES, percentile, percentiles
from streamgauge.sources.replay import Replay
from streamgauge.sources.tables import TableStream, read_table
from streamgauge.storage import create_scratch_folder
from streamgauge.streaming.runner import DRAIN_AND_CLOSE


def window_metrics_upsert(
    spark: SparkSession, data_dir: str, chunks: int = 3
) -> DataFrame:
    """Replay traces in micro-batches and upsert latency and throughput per run and window.

    Traces arrive out of order, so later batches update windows written by earlier ones.
    """
    timings = _read_traces(spark, data_dir).select(
        "run_id", "event_time", "processing_time"
    )
    replay = Replay(timings, chunks=chunks)
    scratch_dir = create_scratch_folder(spark, "window-metrics")
    return traces.keep_window_metrics(
        spark, replay, scratch_dir, trigger=DRAIN_AND_CLOSE
    ).result()


WINDOW_METRICS_UPSERT_SQL = f"""WITH {TRACES_CTES}
SELECT run_id, window_start, count(*) AS records, count(*) / 5 AS throughput_rps,
    avg(latency_ms) AS avg_latency_ms, {percentiles(50, 95, 99)}
FROM timed GROUP BY ALL"""


def match_engines_on_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join each sale's micro-batch and per-record traces within a time tolerance."""
    source = TableStream.named(data_dir, "run_traces")
    scratch_dir = create_scratch_folder(spark, "matches")
    runs = _read_runs(spark, data_dir)
    return traces.match_engines(
        spark, source, runs, scratch_dir, trigger=DRAIN_AND_CLOSE
    ).result()


MATCH_ENGINES_ON_STREAM_SQL = """WITH
listed AS (
    SELECT DISTINCT engine, trial_id, run_id, sale_id, processing_time
    FROM run_traces JOIN bench_runs USING (run_id))
SELECT coalesce(l.trial_id, r.trial_id) AS trial_id, coalesce(l.sale_id, r.sale_id) AS sale_id,
    l.run_id AS left_run_id, l.processing_time AS left_time, r.run_id AS right_run_id,
    r.processing_time AS right_time, r.processing_time - l.processing_time AS lead_ms
FROM (FROM listed WHERE engine = 'micro_batch') l
FULL JOIN (FROM listed WHERE engine = 'per_record') r
    ON l.trial_id = r.trial_id AND l.sale_id = r.sale_id
    AND r.processing_time BETWEEN l.processing_time - 5000 AND l.processing_time + 5000"""


def user_record_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trace's latency with a Python function, flagging traces on which it fails."""
    record_fn = run_latency.time_sale
    schema = run_latency.TIMED_SALE_SCHEMA
    mapped = map_records(
        _read_traces(spark, data_dir), record_fn, schema, keep=["run_id", "sale_id"]
    )
    return mapped.drop("error")


USER_RECORD_FUNCTION_SQL = f"""WITH {TRACES_CTES}
SELECT run_id, sale_id, region, amount, event_time, latency_ms, false AS failed
FROM timed WHERE amount IS NOT NULL
UNION ALL SELECT run_id, sale_id, NULL, NULL, NULL, NULL, true
FROM run_traces WHERE event_time IS NULL"""


def user_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find latency outliers per run and closed window using a Python function."""

    def prepare_latencies(df: DataFrame) -> DataFrame:
        handled_at = from_epoch("processing_time").alias("handled_at")
        return compute_trace_latencies(df).select(
            "run_id", "sale_id", "latency_ms", handled_at
        )

    return user_functions.run_window_function(
        spark,
        TableStream.named(data_dir, "run_traces"),
        create_scratch_folder(spark, "outliers"),
        run_latency.window_outliers,
        run_latency.OUTLIER_SCHEMA,
        keys=["run_id"],
        time="handled_at",
        order_by=["latency_ms"],
        prepare=prepare_latencies,
        trigger=DRAIN_AND_CLOSE,
    ).result()


USER_WINDOW_FUNCTION_SQL = f"""WITH {TRACES_CTES},
medians AS (
    SELECT run_id, window_start, {percentile("latency_ms", 50)} AS median_ms,
        count(*) AS window_records
    FROM timed GROUP BY ALL)
SELECT run_id, window_start, sale_id, latency_ms, median_ms, window_records
FROM timed JOIN medians USING (run_id, window_start) WHERE latency_ms > 3 * median_ms"""


def engine_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare engine configurations by pooled latency and throughput."""
    return run_comparison.compare_setups(
        _read_traces(spark, data_dir), _read_runs(spark, data_dir)
    )


ENGINE_COMPARISON_SQL = f"""WITH {TRACES_CTES},
listed AS (SELECT *, dense_rank() OVER (ORDER BY engine, parallelism, trigger_ms) AS setup
    FROM bench_runs),
pooled AS (
    SELECT setup, count(*) AS records, avg(latency_ms) AS avg_latency_ms, {percentiles(50, 95, 99)},
        max(latency_ms) AS max_ms
    FROM timed JOIN listed USING (run_id) GROUP BY setup),
rates AS (
    SELECT setup, avg(rate) AS mean_throughput, max(rate) AS peak_throughput
    FROM (SELECT run_id, window_start, count(*) / 5 AS rate FROM timed GROUP BY ALL)
    JOIN listed USING (run_id) GROUP BY setup)
SELECT * EXCLUDE (setup) REPLACE (coalesce(records, 0) AS records),
    if(p99_ms IS NULL, NULL, rank() OVER (ORDER BY p99_ms NULLS LAST)) AS p99_rank
FROM (SELECT setup, engine, parallelism, trigger_ms, count(*) AS runs FROM listed GROUP BY ALL)
LEFT JOIN pooled USING (setup) LEFT JOIN rates USING (setup)"""


def run_regression_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs whose latency is over 20% above the previous run with the same configuration."""
    return run_comparison.find_regressions(
        _read_traces(spark, data_dir), _read_runs(spark, data_dir)
    )


RUN_REGRESSION_CHECK_SQL = f"""WITH {TRACES_CTES},
compared AS (
    SELECT run_id, p50_ms, p99_ms, lag(run_id) OVER history AS previous_run_id,
        lag(p50_ms) OVER history AS previous_p50_ms, lag(p99_ms) OVER history AS previous_p99_ms
    FROM (SELECT run_id, {percentiles(50, 99)} FROM timed GROUP BY run_id)
    JOIN bench_runs USING (run_id)
    WINDOW history AS (PARTITION BY engine, parallelism, trigger_ms ORDER BY started_at, run_id))
SELECT *, 5 * p50_ms > 6 * previous_p50_ms OR 5 * p99_ms > 6 * previous_p99_ms AS regressed
FROM compared"""


def latency_distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between the latency distributions of runs in a trial."""
    return run_comparison.distribution_distances(
        _read_traces(spark, data_dir), _read_runs(spark, data_dir)
    )


LATENCY_DISTRIBUTION_DISTANCE_SQL = f"""WITH {TRACES_CTES},
measured AS (SELECT run_id, trial_id, count(*) AS n FROM timed JOIN bench_runs USING (run_id)
    GROUP BY ALL),
pairs AS (
    SELECT trial_id, a.run_id AS run_a, b.run_id AS run_b, a.n AS records_a, b.n AS records_b,
        unnest([a.run_id, b.run_id]) AS run_id
    FROM measured a JOIN measured b USING (trial_id) WHERE a.run_id < b.run_id),
counts AS (
    SELECT trial_id, run_a, run_b, records_a, records_b, latency_ms,
        count(*) FILTER (run_id = run_a) AS a, count(*) FILTER (run_id = run_b) AS b
    FROM pairs JOIN timed USING (run_id) GROUP BY ALL),
steps AS (
    SELECT *, sum(a) OVER rising / records_a AS share_a, sum(b) OVER rising / records_b AS share_b,
        coalesce(lead(latency_ms) OVER rising - latency_ms, 0) AS width
    FROM counts WINDOW rising AS (PARTITION BY run_a, run_b ORDER BY latency_ms))
SELECT trial_id, run_a, run_b, records_a, records_b, max(abs(share_a - share_b)) AS max_cdf_gap,
    sum(abs(share_a - share_b) * width) AS area_ms,
    sum(b / records_b * (share_a - a / records_a / 2)) AS chance_a_lower
FROM steps GROUP BY ALL"""


def paired_engine_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which of two runs in a trial processed each sale first, and by how much."""
    return run_comparison.paired_differences(
        _read_traces(spark, data_dir), _read_runs(spark, data_dir)
    )


PAIRED_ENGINE_LATENCY_SQL = f"""WITH
firsts AS (
    SELECT trial_id, run_id, sale_id, min(processing_time) AS done
    FROM run_traces JOIN bench_runs USING (run_id) GROUP BY ALL),
differences AS (
    SELECT trial_id, a.run_id AS run_a, b.run_id AS run_b, a.done - b.done AS diff
    FROM firsts a JOIN firsts b USING (trial_id, sale_id) WHERE a.run_id < b.run_id)
SELECT trial_id, run_a, run_b, count(*) AS shared_sales, count(*) FILTER (diff < 0) AS a_first,
    count(*) FILTER (diff > 0) AS b_first, count(*) FILTER (diff = 0) AS ties,
    avg(diff) AS avg_diff_ms, {percentiles(5, 50, 95, value="diff", name="p{:02}_diff_ms")}
FROM differences GROUP BY ALL"""


def run_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run for lost and redelivered sales."""
    return run_comparison.audit_deliveries(
        _read_traces(spark, data_dir), _read_runs(spark, data_dir)
    )


RUN_DELIVERY_AUDIT_SQL = """WITH
sales AS (SELECT run_id, sale_id, count(DISTINCT processing_time) AS times FROM run_traces
    GROUP BY ALL),
listed AS (FROM bench_runs LEFT JOIN sales USING (run_id)),
own AS (
    SELECT run_id, trial_id, count(sale_id) AS delivered, count(*) FILTER (times > 1) AS redelivered
    FROM listed GROUP BY ALL),
trials AS (SELECT trial_id, count(DISTINCT sale_id) AS expected FROM listed GROUP BY ALL)
SELECT run_id, trial_id, expected, delivered, expected - delivered AS lost, redelivered,
    CASE WHEN delivered = 0 THEN 'no_data'
        WHEN expected = delivered THEN if(redelivered = 0, 'exactly_once', 'at_least_once')
        ELSE if(redelivered = 0, 'at_most_once', 'neither') END AS verdict
FROM own JOIN trials USING (trial_id)"""


def run_percentile_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact lower, nearest-rank and interpolated percentiles up to p99.9."""
    return run_latency.percentile_spectrum(_read_traces(spark, data_dir))


RUN_PERCENTILE_SPECTRUM_SQL = f"""WITH {TRACES_CTES},
sorted AS (
    SELECT run_id, unnest([500, 900, 950, 990, 999]) AS per_mille, count(*) AS records,
        list_sort(list(latency_ms)) AS xs
    FROM timed GROUP BY run_id),
placed AS (SELECT *, per_mille * (records - 1) AS h FROM sorted)
SELECT run_id, per_mille, records, xs[1 + h // 1000] AS lower_ms,
    xs[(per_mille * records + 999) // 1000] AS nearest_rank_ms,
    lower_ms + (xs[1 + (h + 999) // 1000] - lower_ms) * (h % 1000 / 1000) AS interpolated_ms
FROM placed"""


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's latency histogram and cumulative distribution with log2 buckets."""
    return run_latency.log2_histogram(_read_traces(spark, data_dir))


LATENCY_HISTOGRAM_SQL = f"""WITH {TRACES_CTES},
buckets AS (
    SELECT run_id, if(latency_ms = 0, 0, 1::BIGINT << (length(bin(latency_ms)) - 1)) AS low_ms,
        count(*) AS records
    FROM timed GROUP BY ALL)
SELECT *, records / sum(records) OVER (PARTITION BY run_id) AS share,
    sum(records) OVER (PARTITION BY run_id ORDER BY low_ms)
        / sum(records) OVER (PARTITION BY run_id) AS cumulative_share
FROM buckets"""


def slowest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-latency sales per run and region."""
    return run_latency.slowest(_read_traces(spark, data_dir))


SLOWEST_SALES_SQL = f"""WITH {TRACES_CTES}
SELECT run_id, region,
    (row_number() OVER (PARTITION BY run_id, region ORDER BY worst DESC, sale_id))::INTEGER
        AS place,
    sale_id, worst AS latency_ms
FROM (SELECT run_id, region, sale_id, max(latency_ms) AS worst FROM timed GROUP BY ALL)
QUALIFY place <= 5"""


def sample_traces_per_run(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw an unbiased sample of 200 traces per run, with sampling weights."""
    return run_latency.sample_traces(_read_traces(spark, data_dir), seed=seed)


def sustainable_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest throughput each run sustained while p99 latency stayed within a limit."""
    return run_load.sustained_rates(_read_traces(spark, data_dir))


SUSTAINABLE_THROUGHPUT_SQL = f"""WITH {TRACES_CTES},
flagged AS (
    SELECT run_id, window_start, count(*) / 5 AS rate, {percentiles(99)},
        unnest([500, 2000, 10000])::BIGINT AS limit_ms
    FROM timed GROUP BY run_id, window_start),
stretches AS (
    SELECT *, if(count(*) FILTER (p99_ms <= limit_ms) OVER ahead = 3, min(rate) OVER ahead, NULL)
        AS held
    FROM flagged WINDOW ahead AS (PARTITION BY run_id, limit_ms ORDER BY window_start
        RANGE BETWEEN CURRENT ROW AND INTERVAL 10 SECOND FOLLOWING))
SELECT run_id, limit_ms, count(*) FILTER (p99_ms <= limit_ms) AS good_windows,
    max(held) AS sustained_rps,
    first(window_start ORDER BY held DESC, window_start) FILTER (held IS NOT NULL) AS stretch_start
FROM stretches GROUP BY ALL"""


def micro_batch_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize batch sizes, batch intervals and missed triggers for each micro-batch run."""
    return run_load.batch_cadence(
        _read_traces(spark, data_dir), _read_runs(spark, data_dir)
    )


MICRO_BATCH_CADENCE_SQL = """WITH
batches AS (
    SELECT run_id, count(*) AS size, processing_time
        - lag(processing_time) OVER (PARTITION BY run_id ORDER BY processing_time) AS spacing
    FROM run_traces GROUP BY run_id, processing_time)
SELECT run_id, trigger_ms, count(*) AS batches, avg(size) AS mean_rows, max(size) AS peak_rows,
    avg(spacing) AS mean_interval_ms, max(spacing) AS longest_interval_ms,
    if(trigger_ms IS NULL, NULL, count(*) FILTER (2 * spacing > 3 * trigger_ms)) AS overdue
FROM batches JOIN bench_runs USING (run_id) WHERE engine = 'micro_batch'
GROUP BY run_id, trigger_ms"""


def run_backlog_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offered load, processed load and backlog per run and five-second window."""
    return run_load.backlog_timeline(_read_traces(spark, data_dir))


RUN_BACKLOG_TIMELINE_SQL = f"""WITH {TRACES_CTES},
sales AS (
    SELECT run_id, sale_id, min(processing_time) AS done,
        least(min(event_time), min(processing_time)) AS made
    FROM timed GROUP BY run_id, sale_id),
slots AS (
    SELECT run_id,
        unnest(generate_series(min(done) // 5000, max(done) // 5000)) * 5000 + 5000 AS ends
    FROM sales GROUP BY run_id)
SELECT run_id, make_timestamp((ends - 5000) * 1000) AS window_start,
    count(*) FILTER (made >= ends - 5000 AND made < ends) AS offered,
    count(*) FILTER (done >= ends - 5000 AND done < ends) AS handled,
    count(*) FILTER (made < ends AND done >= ends) AS backlog,
    ends - min(made) FILTER (made < ends AND done >= ends) AS oldest_wait_ms
FROM slots JOIN sales USING (run_id) GROUP BY run_id, ends"""


def run_stall_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stalls in each run and report their backlog and recovery time."""
    return run_load.stall_recoveries(_read_traces(spark, data_dir))


RUN_STALL_RECOVERY_SQL = """WITH
stalls AS (
    SELECT run_id, lag(processing_time) OVER (PARTITION BY run_id ORDER BY processing_time)
        AS stall_start_ms, processing_time AS stall_end_ms
    FROM run_traces QUALIFY stall_end_ms - stall_start_ms > 5000)
SELECT run_id, stall_start_ms, stall_end_ms, stall_end_ms - stall_start_ms AS stall_ms,
    count(DISTINCT sale_id) FILTER (event_time < stall_end_ms) AS waiting,
    min(processing_time) FILTER (processing_time - event_time <= 2000) - stall_end_ms AS recovery_ms
FROM stalls JOIN run_traces USING (run_id) WHERE processing_time >= stall_end_ms
GROUP BY run_id, stall_start_ms, stall_end_ms"""


def run_latency_confidence(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each run's mean latency by resampling windows."""
    return bootstrap.bootstrap_latency_intervals(_read_traces(spark, data_dir), seed)


def latency_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model with fast and slow components to each run's latencies."""
    return mixture.fit_mixtures(_read_traces(spark, data_dir))


def run_and_region_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose latency into run and region effects."""
    return effects.fit_effects(_read_traces(spark, data_dir))


def throughput_latency_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing curve of latency against throughput for each engine."""
    return capacity.fit_latency_curves(
        _read_traces(spark, data_dir), _read_runs(spark, data_dir)
    )


def _read_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_traces")


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bench_runs")
