"""Tests for user-defined record and window functions on tables and streams."""

from collections import Counter

import pandas as pd
import pytest

from streamgauge.analytics.run_latency import OUTLIER_SCHEMA, window_outliers
from streamgauge.jobs.user_functions import run_window_function
from streamgauge.operators.user_functions import apply_window, merge_window
from streamgauge.session import session_settings
from tests.support import at, create_df, to_row_multiset

MAX_INT64 = 2**63 - 1


@pytest.fixture
def small_arrow_batches(spark):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield


def test_merge_window_combines_partial_aggregates_for_hot_key(spark):
    def sum_values(window, batches):
        assert window.key == ("busy",)
        yield pd.DataFrame(
            {"n": [sum(pdf["n"].sum() for pdf in batches)], "size": [window.size]}
        )

    rows = [("busy", at(1), n) for n in range(1000)]
    df = create_df(spark, rows, "key string, time timestamp, n bigint")
    schema = "n bigint, size int"
    merged_df = merge_window(
        df, ["key"], "time", 5, sum_values, schema, sum_values, schema
    )
    assert merged_df.collect() == [("busy", at(0), 499_500, 8)]


def test_apply_window_allows_partially_consumed_input(spark, small_arrow_batches):
    def take_first_row(window, batches):
        yield next(batches).head(1)

    rows = [(key, at(0), n) for key in range(20) for n in range(key, key + 8)]
    df = create_df(spark, rows, "key int, time timestamp, n int")
    first_rows_df = apply_window(df, ["key"], "time", 5, take_first_row, "n int", ["n"])
    assert to_row_multiset(first_rows_df, "key", "n") == Counter(
        (key, key) for key in range(20)
    )


def test_detects_outliers_in_window_spanning_arrow_batches(spark, small_arrow_batches):
    latencies = [0, 1, 9, 10, 10, 11, 30, 31, 31, 500]
    rows = [(1, at(0), n, latency) for n, latency in enumerate(latencies)]
    df = create_df(
        spark, rows, "run int, time timestamp, sale_id bigint, latency_ms bigint"
    )
    outliers_df = apply_window(
        df, ["run"], "time", 5, window_outliers, OUTLIER_SCHEMA, ["latency_ms"]
    )
    assert sorted(outliers_df.drop("run", "window_start").collect()) == [
        (7, 31, 10, 10),
        (8, 31, 10, 10),
        (9, 500, 10, 10),
    ]
