"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from streamgauge.plans.catalog import all_queries

QUERIES = all_queries()


def get_final_plan(df) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("late_sales", "payload"),
        ("watermark_delay_sweep", "payload"),
        ("latency_by_clock", "payload"),
        ("percentile_rollup_error", "payload"),
        ("partition_stragglers", "read_time"),
        ("topic_offset_audit", "record_time"),
        ("run_percentile_spectrum", "processing_time"),
        ("run_regression_check", "processing_time"),
        ("latency_distribution_distance", "processing_time"),
        ("paired_engine_latency", "processing_time"),
        ("run_delivery_audit", "processing_time"),
        ("sample_traces_per_run", "processing_time"),
        ("keyed_window_percentiles_exact", "processing_time"),
    ],
)
def test_large_table_is_scanned_once_without_python_udfs_or_cross_joins(
    spark, small_dir, name, column
):
    plan = get_final_plan(QUERIES[name](spark, small_dir))
    assert len(re.findall(rf"FileScan parquet \[[^\]]*{column}#", plan)) == 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("parse_sales_lenient", "parseJson"),
        ("filter_amount", "from_json"),
        ("progress_metrics", "from_json"),
        ("window_rollup", "regexp_extract"),
    ],
)
def test_filter_does_not_duplicate_parse_expression(spark, small_dir, name, parser):
    assert get_final_plan(QUERIES[name](spark, small_dir)).count(f"{parser}(") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_final_plan(QUERIES["latency_histogram"](spark, small_dir))
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
    assert "struct<run_id:bigint,event_time:bigint,processing_time:bigint>" in plan
    assert "payload" not in get_final_plan(
        QUERIES["topic_offset_audit"](spark, small_dir)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_final_plan(QUERIES["slowest_sales"](spark, small_dir)),
    )
