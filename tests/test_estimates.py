"""Tests that compare sketch and sample estimates with exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, size, timestamp_seconds, when

from streamgauge.analytics import run_latency, sketches
from streamgauge.jobs.pairs import estimate_distinct_keys
from streamgauge.plans import pairs, runs, sales
from streamgauge.plans.shared_sql import SALES_CTES, TRACES_CTES
from streamgauge.sources.tables import TableStream, read_table
from streamgauge.streaming.runner import DRAIN
from tests.support import at, create_df, select, to_row_multiset


def assert_summaries_accurate(summary_rows, latency_rows):
    groups = defaultdict(list)
    for region, minute, latency in latency_rows:
        groups["region_minute", region, minute].append(latency)
        groups["region", region, None].append(latency)
        groups["minute", None, minute].append(latency)
        groups["all", None, None].append(latency)
    assert len(summary_rows) == len(groups)
    for row in summary_rows:
        values = sorted(groups[row[:3]])
        assert (row.records, row.max_ms) == (len(values), values[-1])
        for percentile in (50, 95, 99):
            exact = values[percentile * (len(values) - 1) // 100]
            assert abs(row[f"p{percentile}_ms"] - exact) <= 0.0100001 * exact


def test_merged_summaries_are_within_one_percent(spark, medium_dir):
    minute_expr = "make_timestamp(epoch_us(read_time) // 60000000 * 60000000)"
    latency_rows = select(
        medium_dir,
        f"WITH {SALES_CTES} SELECT region, {minute_expr}, latency_ms FROM timed_sales",
    )
    assert_summaries_accurate(
        sales.mergeable_latency_summaries(spark, medium_dir).collect(), latency_rows
    )


def test_summary_size_is_bounded_over_full_latency_range(spark):
    latency_rows = [(None, at(0), int(1.003**n)) for n in range(14_500)]
    latency_rows += [("zero", at(60), 0), ("huge", at(60), 2**63 - 1)]
    latency_df = create_df(
        spark, latency_rows, "region string, read_time timestamp, latency_ms bigint"
    )
    summaries_df = sketches.latency_summaries(latency_df)
    assert summaries_df.agg(F.max(size("buckets"))).first()[0] <= 2186
    assert_summaries_accurate(
        sketches.merge_summaries(summaries_df).collect(), latency_rows
    )


def test_distinct_key_counts_are_exact_at_low_cardinality(spark, medium_dir):
    sql = """SELECT make_timestamp(epoch_us(arrival_time) // 60000000 * 60000000), list(pair_key)
        FROM keyed_pairs GROUP BY 1 ORDER BY 1"""
    seen, expected = set(), []
    for minute, keys in select(medium_dir, sql):
        seen.update(keys)
        expected.append(
            (minute, len(keys), len(set(keys) - {None}), len(seen - {None}))
        )
    assert sorted(pairs.distinct_keys_estimate(spark, medium_dir).collect()) == expected


def test_high_cardinality_is_estimated_with_bounded_sketch_size(spark, folder):
    minute = col("id") % 3
    spark.range(1_200_000).select(
        (floor(col("id") / 3) + minute * 100_000).alias("pair_key"),
        timestamp_seconds(minute * 86_400).alias("arrival_time"),
    ).write.parquet(f"{folder}/pairs")
    job = estimate_distinct_keys(
        spark, TableStream(f"{folder}/pairs"), folder, trigger=DRAIN
    )
    for row, expected_cumulative in zip(
        sorted(job.result().collect()), (400_000, 500_000, 600_000), strict=True
    ):
        assert math.isclose(row.keys_in_minute, 400_000, rel_tol=0.04)
        assert math.isclose(row.keys_so_far, expected_cumulative, rel_tol=0.04)
    stored_df = spark.read.parquet(f"{folder}/minutes/changes")
    assert stored_df.agg(F.max(length("keys"))).first()[0] < 300_000


def assert_hot_keys(hot_key_rows, exact_counts):
    total = exact_counts.total()
    assert {row.pair_key for row in hot_key_rows} >= {
        k for k, n in exact_counts.items() if 100 * n >= total
    }
    for key, estimate, reported_total in hot_key_rows:
        assert exact_counts[key] >= 0.008 * total and reported_total == total
        assert abs(estimate - exact_counts[key]) <= total / 1000


def test_hot_key_estimates_are_accurate_on_stored_pairs(spark, medium_dir):
    sql = "SELECT pair_key, count(*) FROM keyed_pairs WHERE pair_key IS NOT NULL GROUP BY 1"
    exact_counts = Counter(dict(select(medium_dir, sql)))
    assert_hot_keys(pairs.hot_keys_estimate(spark, medium_dir).collect(), exact_counts)


def test_detects_hot_keys_in_long_tail_distribution(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 333, -1)
        .when(bucket < 343, -2)
        .when(bucket < 350, -3)
        .otherwise(col("id"))
    )
    keys_df = spark.range(1_000_000, numPartitions=12).select(key.alias("pair_key"))
    hot_key_rows = sketches.hot_keys(
        keys_df.union(keys_df.limit(9).select(lit(None)))
    ).collect()
    assert sorted(row.pair_key for row in hot_key_rows) == [-2, -1]
    assert_hot_keys(
        hot_key_rows,
        Counter({-1: 333_000, -2: 10_000, -3: 7000}) + Counter(range(650_000)),
    )


def test_sample_is_representative_and_weighted(spark, medium_dir):
    sql = f"""WITH {TRACES_CTES}
        SELECT run_id, list(DISTINCT [processing_time, sale_id, event_time, latency_ms])
        FROM timed GROUP BY 1"""
    sample = sorted(runs.sample_traces_per_run(spark, medium_dir).collect())
    for run_id, population in select(medium_dir, sql):
        rows = [row for row in sample if row.run_id == run_id]
        sampled_traces = [
            [row.processing_time, row.sale_id, row.event_time, row.latency_ms]
            for row in rows
        ]
        sample_size = min(200, len(population))
        assert [(row.sample_no, row.weight) for row in rows] == [
            (sample_no, len(population) / sample_size)
            for sample_no in range(1, sample_size + 1)
        ]
        assert sampled_traces == [
            trace for trace in sorted(population) if trace in sampled_traces
        ]
        for column_index in (0, 3):
            sample_values, all_values = (
                np.sort(np.array(traces)[:, column_index])
                for traces in (sampled_traces, population)
            )
            ecdfs = [
                np.searchsorted(xs, all_values, side="right") / len(xs)
                for xs in (sample_values, all_values)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.2


def test_sample_depends_on_seed_not_row_order(spark, small_dir):
    traces_df = read_table(spark, small_dir, "run_traces")
    sample = to_row_multiset(run_latency.sample_traces(traces_df, 5, seed=1))
    shuffled_df = traces_df.union(traces_df).repartition(5)
    assert sample == to_row_multiset(run_latency.sample_traces(shuffled_df, 5, seed=1))
    assert sample != to_row_multiset(run_latency.sample_traces(traces_df, 5, seed=2))
