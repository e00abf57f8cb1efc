"""Test the operators that split skewed keys against their naive equivalents."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    last,
    lit,
    rand,
    spark_partition_id,
)

from streamgauge.operators import ordered, spreading, windows
from streamgauge.operators.percentiles import Distribution
from tests.support import at, create_df, to_row_multiset


@pytest.fixture
def series(spark):
    rng = Random(0)
    rows = [
        (key, position, rng.choice([None, None, -3, 0, 5, 9]))
        for key, num_rows in (("hot", 300), ("small", 1), (None, 20))
        for position in rng.sample(range(-300, 300), num_rows)
    ]
    return create_df(spark, rows, "key string, position bigint, value bigint")


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_native_window_functions(
    series, narrow_blocks, descending
):
    actual_df = ordered.with_running_aggregates(
        series,
        ["key"],
        ["position"],
        descending=descending,
        earlier=ordered.count_before(),
        summed=ordered.sum_before("value"),
        low=ordered.min_before("value"),
        high=ordered.max_before("value"),
        previous=ordered.last_before("value"),
        total=ordered.key_total("value"),
    )
    key_window = Window.partitionBy("key")
    sort_order = desc("position") if descending else "position"
    preceding_window = key_window.orderBy(sort_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = series.select(
        "*",
        count("*").over(preceding_window),
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        F.min("value").over(preceding_window),
        F.max("value").over(preceding_window),
        last("value", ignorenulls=True).over(preceding_window),
        F.sum("value").over(key_window),
    )
    assert to_row_multiset(actual_df) == to_row_multiset(expected_df)


def test_running_aggregates_distribute_skewed_key_across_partitions(spark):
    df = spark.range(2_000_000).select(
        lit(1).alias("key"), "id", rand(0).alias("ballast")
    )
    actual_df = ordered.with_running_aggregates(
        df, ["key"], ["id"], earlier=ordered.count_before()
    )
    partition_stats_df = actual_df.groupBy(spark_partition_id()).agg(
        count_if(col("earlier") == col("id")).alias("right"), F.max("ballast")
    )
    correct_counts = [row.right for row in partition_stats_df.collect()]
    assert sum(correct_counts) == 2_000_000 and max(correct_counts) < 700_000


def test_bounded_window_spans_block_boundaries(series, narrow_blocks):
    def build_columns(window):
        return {"nearby": collect_list("position").over(window.rangeBetween(-17, 3))}

    actual_df = ordered.with_bounded_window_columns(
        series, ["key"], "position", build_columns, back=17, ahead=3
    )
    expected_df = series.withColumns(
        build_columns(Window.partitionBy("key").orderBy("position"))
    )
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


@pytest.mark.parametrize("limit", [2, 1001])
def test_top_rows_per_key(spark, limit):
    df = spark.range(30_000).withColumn("key", col("id") % 2)
    top_df = ordered.top_per_key(df, ["key"], [asc("id")], limit)
    assert set(to_row_multiset(top_df, "id", "place")) == {
        (n, n // 2 + 1) for n in range(2 * limit)
    }


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.dictionaries(
        st.sampled_from(["a", "b", None]),
        st.lists(
            st.integers(-5, 5) | st.integers(-(2**63), 2**63 - 1),
            min_size=1,
            max_size=200,
        ),
        min_size=1,
    )
)
def test_percentiles_match_rank_lookup_in_sorted_values(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    distribution = Distribution.of(
        create_df(spark, rows, "key string, x bigint"), ["key"], "x"
    )
    percentiles = (0, 29, 50, 95, 99, 100)
    actual_df = distribution.summarize(
        n=distribution.count(),
        mean=distribution.mean(),
        **distribution.percentiles(percentiles),
    )
    assert set(to_row_multiset(actual_df)) == {
        (
            key,
            len(xs),
            float(sum(xs)) / len(xs),
            *(sorted(xs)[p * (len(xs) - 1) // 100] for p in percentiles),
        )
        for key, xs in groups.items()
    }


def test_exact_and_approximate_percentiles_use_different_definitions(spark):
    rows = [
        (n, at(0), latency) for n in (1, 2, 4, 10, 100) for latency in range(1, n + 1)
    ]
    sales_df = create_df(spark, rows, "n int, time timestamp, latency_ms bigint")
    exact_df = windows.exact_latency_metrics(
        windows.window_histogram(sales_df, "time", keys=["n"]), ["n"]
    )
    approx_df = windows.approximate_latency_metrics(sales_df, "time", keys=["n"])
    assert dict(exact_df.select("n", "p95_ms").collect()) == {
        1: 1,
        2: 1,
        4: 3,
        10: 9,
        100: 95,
    }
    approx_p95 = dict(approx_df.select("n", "p95_latency_ms").collect())
    assert approx_p95 == {1: 1, 2: 2, 4: 4, 10: 10, 100: 95}


def test_approximate_percentiles_of_large_window_are_within_rank_error_bound(spark):
    num_rows = 1_000_003
    permuted_latency = (col("id") * 7919 % num_rows + 1).alias("latency_ms")
    sales_df = spark.range(num_rows, numPartitions=16).select(
        lit(at(0)).alias("time"), permuted_latency
    )
    metrics = windows.approximate_latency_metrics(sales_df, "time").first()
    for percentile in (50, 95, 99):
        assert (
            abs(metrics[f"p{percentile}_latency_ms"] - num_rows * percentile / 100)
            <= num_rows / 10_000
        )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, series, monkeypatch, how, limit, strategy
):
    monkeypatch.setattr(spreading, "BROADCAST_BYTES", limit)
    lookup_df = create_df(
        spark, [("hot", 1), ("hot", 2), (None, 3), ("absent", 4)], "key string, tag int"
    )
    joined_df = spreading.join_lookup(series, lookup_df, ["key"], how)
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert strategy in plan and "explode" not in plan
    assert to_row_multiset(joined_df) == to_row_multiset(
        series.join(lookup_df, "key", how)
    )


def test_replicate_rows_indexes_copies_and_repartitions_large_counts(spark):
    counts = {1: 200_001, 2: 8192, 3: 1, 4: 0, 5: -1, 6: None}
    replicated_df = spreading.replicate_rows(
        create_df(spark, list(counts.items()), "id int, n int"), "n", "copy"
    )
    summary_df = (
        replicated_df.withColumn("task", spark_partition_id())
        .groupBy("id")
        .agg(
            count("*"),
            count_distinct("copy"),
            F.min("copy"),
            F.max("copy"),
            count_distinct("task"),
        )
    )
    assert sorted(summary_df.collect()) == [
        (1, 200_001, 200_001, 0, 200_000, 8),
        (2, 8192, 8192, 0, 8191, 1),
        (3, 1, 1, 0, 0, 1),
    ]
