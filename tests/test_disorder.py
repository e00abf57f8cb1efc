"""Tests for late message detection: offset blocks, duplicates, edge cases and shuffle volume."""

from collections import Counter

import pytest

from streamgauge.analytics import disorder
from streamgauge.functions.numbers import LONG_MAX, LONG_MIN
from streamgauge.schemas import MESSAGE_SCHEMA
from tests.support import (
    START_MS,
    append_file,
    create_df,
    make_message,
    make_sale_message,
    to_row_multiset,
)


def count_shuffled_rows(plan) -> int:
    """Count the shuffle records written by an executed physical plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_name == "Exchange"
        else 0
    )
    children = plan.children()
    return records_written + sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )


def collect_late_message_watermarks(spark, messages: list[dict], **options) -> Counter:
    """Collect each late message's partition, offset and watermark (in ms since ``START_MS``)."""
    late_df = disorder.late_messages(
        create_df(spark, messages, MESSAGE_SCHEMA), **options
    )
    return to_row_multiset(
        late_df.select("partition_id", "msg_offset", late_df.watermark_ms - START_MS)
    )


def test_late_and_on_time_messages_are_shuffled_once(spark, folder):
    sales = [make_sale_message(n, 60 if n == 499 else 0) for n in range(1000)]
    late_df = disorder.late_messages(spark.read.parquet(append_file(folder, sales)))
    assert sorted(row.msg_offset for row in late_df.collect()) == list(range(500, 1000))
    assert (
        1000 <= count_shuffled_rows(late_df._jdf.queryExecution().executedPlan()) < 1010
    )


def test_heavily_duplicated_messages_do_not_cause_shuffle_skew(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(disorder, "_CROWDED_ROWS", 100)
    sales = [make_sale_message(0, 60), make_sale_message(10**6, 0)] + [
        make_sale_message(1, 0),
        make_sale_message(None, 0, partition_id=None),
    ] * 1000
    late_df = disorder.late_messages(spark.read.parquet(append_file(folder, sales)))
    assert sorted(row.msg_offset for row in late_df.collect()) == [1, 10**6]
    assert count_shuffled_rows(late_df._jdf.queryExecution().executedPlan()) < 100


@pytest.mark.usefixtures("narrow_blocks")
def test_duplicates_count_once_when_watermark_propagates_across_blocks(spark):
    sales = [
        make_sale_message(0, 0),
        make_sale_message(1, 50),
        make_sale_message(2, 0),
        make_sale_message(7, 60),
        make_sale_message(8, 0),
        make_sale_message(900, 0),
    ] * 3
    assert collect_late_message_watermarks(spark, sales) == Counter(
        [(0, 2, 48_000), (0, 8, 58_000), (0, 900, 58_000)]
    )
    sweep_df = disorder.sweep_watermark_delays(
        create_df(spark, sales, MESSAGE_SCHEMA), [2000]
    )
    assert sweep_df.collect() == [(2000, 6, 3, 0.5, 1)]


def test_duplicate_does_not_advance_its_own_watermark(spark):
    sales = [make_sale_message(0, 0), make_sale_message(1, 1)] * 2
    assert collect_late_message_watermarks(spark, sales, delay_ms=-9000) == Counter(
        [(0, 1, 9000)]
    )


def test_distinct_sales_with_same_offset_are_each_reported_once(spark):
    sales = [
        make_sale_message(0, 50),
        make_sale_message(1, 0),
        make_sale_message(1, 0, region=None),
        make_sale_message(1, 0, amount=None),
    ] * 2
    assert collect_late_message_watermarks(spark, sales) == Counter(
        [(0, 1, 48_000)] * 3
    )


@pytest.mark.usefixtures("narrow_blocks")
def test_handles_null_keys_missing_timestamps_and_extreme_offsets(spark):
    null_partition = [
        make_sale_message(0, 50, partition_id=None),
        make_message(70, None, partition_id=None),
    ]
    null_offset = [
        make_sale_message(None, 30, partition_id=1),
        make_message(0, "", partition_id=1),
    ]
    null_timestamp = [make_message(n, None, record_time=None) for n in (-20, 20)]
    extreme_offsets = [
        make_sale_message(LONG_MIN, 20),
        make_sale_message(-8, 0),
        make_sale_message(-7, 40),
        make_sale_message(-1, 0),
        make_sale_message(LONG_MAX, 0),
    ]
    assert collect_late_message_watermarks(
        spark, (null_partition + null_offset + null_timestamp + extreme_offsets) * 2
    ) == Counter(
        [(None, 70, 48_000), (1, 0, 28_000)]
        + [(0, -8, 18_000), (0, -1, 38_000), (0, LONG_MAX, 38_000)]
    )
    assert not collect_late_message_watermarks(spark, [])
