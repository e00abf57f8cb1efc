"""Tests that compare column expressions with their Python equivalents."""

import math
from datetime import date, datetime
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from streamgauge.functions import clock, lines, numbers
from streamgauge.functions.numbers import LONG_MAX, LONG_MIN
from streamgauge.operators.result_logs import parse_results
from tests.support import START_MS, at, create_df, to_row_multiset


def evaluate_column(spark, values, sql_type, column):
    df = create_df(spark, list(enumerate(values)), f"n int, x {sql_type}")
    return [value for _, value in sorted(df.select("n", column).collect())]


def test_two_decimals_rounds_exact_binary_value(spark):
    rng = Random(0)
    values = [n / 200 for n in range(4000)] + [
        0.125,
        0.375,
        2.675,
        0.995,
        99.999,
        2.0**62,
        -1.005,
    ]
    values += [rng.randrange(10**15) / rng.choice([8, 40, 200, 7]) for _ in range(4000)]
    actual = evaluate_column(spark, values, "double", numbers.two_decimals("x"))
    assert actual == [f"{v:.2f}" for v in values]


def test_parse_number_requires_entire_string_to_be_numeric(spark):
    valid = ["5.", ".5", " +1e3\n", "-0", "024", "-INF", "+Infinity", " 7 ", "1e999"]
    invalid = [
        "71.6F",
        "1d",
        "0x1p3",
        "1,5",
        '"1"',
        "",
        ".",
        "1e",
        "1 2",
        "1_000",
        "١",
        None,
    ]
    parsed = evaluate_column(
        spark, [*valid, *invalid, "-NaN"], "string", numbers.parse_number("x")
    )
    assert parsed[:-1] == [*map(float, valid), *[None] * len(invalid)]
    assert math.isnan(parsed[-1])


def test_floor_to_power_of_two_is_exact_over_full_range(spark):
    values = [
        2**exponent + delta for exponent in range(1, 63) for delta in (-1, 0, 1)
    ] + [LONG_MAX]
    actual = evaluate_column(
        spark, [0, *values], "bigint", numbers.floor_to_power_of_two("x")
    )
    assert actual == [0, *(1 << value.bit_length() - 1 for value in values)]


def test_latency_handles_boundary_values(spark):
    event_times = [400, 1000, 1001, None, LONG_MIN, LONG_MAX]
    unclamped = evaluate_column(
        spark, event_times, "bigint", clock.latency(lit(1000), "x")
    )
    clamped = evaluate_column(
        spark, event_times, "bigint", clock.latency(lit(1000), "x", clamp=True)
    )
    assert unclamped == [600, 0, -1, None, None, 1000 - LONG_MAX]
    assert clamped == [600, 0, 0, None, LONG_MAX, 0]


def test_timestamps_round_down_before_and_after_epoch(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999_500), at(4.999999), at(5)]
    time_fields = struct(
        clock.to_epoch("x"), clock.window_start("x"), clock.utc_date("x")
    )
    assert evaluate_column(spark, timestamps, "timestamp", time_fields) == [
        (-1, datetime(1969, 12, 31, 23, 59, 55), date(1969, 12, 31)),
        (START_MS + 4999, at(0), date(2025, 3, 1)),
        (START_MS + 5000, at(5), date(2025, 3, 1)),
    ]
    window_ends = evaluate_column(
        spark, [-1, 0, 4999, LONG_MAX], "bigint", clock.window_end_ms("x")
    )
    assert window_ends == [0, 5000, 5000, None]


def test_timestamps_round_trip_in_utc_during_dst_gap(spark):
    texts = [
        "2025-03-09 02:30:00",
        "2024-02-29 23:59:59",
        "2025-02-29 00:00:00",
        "2025-03-01 24:00:00",
    ]
    round_trip = clock.format_time(clock.parse_time("x"))
    assert evaluate_column(spark, texts, "string", round_trip) == [
        *texts[:2],
        None,
        None,
    ]


def test_parse_instant_requires_time_zone(spark):
    valid = [
        "2025-03-01T00:00:00Z",
        "2025-03-01T01:00+01:00",
        "2025-02-28T22:30:00.000-0130",
    ]
    invalid = [
        "2025-03-01T00:00:00",
        "2025-03-01",
        "2025-03-01T00:00:00Z ",
        "now",
        None,
    ]
    parsed = evaluate_column(spark, valid + invalid, "string", clock.parse_instant("x"))
    assert parsed == [at(0)] * 3 + [None] * 5


RESULT_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in lines.RESULT_FIELDS.items()
)


def test_formats_result_and_summary_lines(spark):
    rows = [
        (at(0), at(5), 8, 0.125, 1, 2, 3),
        (at(5), at(10), 0, None, None, None, None),
    ]
    formatted_rows = (
        create_df(spark, rows, RESULT_SCHEMA).select(lines.window_line()).collect()
    )
    assert sorted(row[0] for row in formatted_rows) == [
        f"window_start={START_MS + 5000}, window_end={START_MS + 10_000}, records=0",
        "window_start=2025-03-01 00:00:00, window_end=2025-03-01 00:00:05, records=8, "
        "avg_latency_ms=0.12, p50_ms=1, p95_ms=2, p99_ms=3",
    ]
    assert evaluate_column(spark, [1e7], "double", lines.summary_line(lit(2), "x")) == [
        "key=dummy_key, count=2, avg=10000000.000000000"
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 10**9), st.integers(1, LONG_MAX), st.integers(0, 10**13)
        )
    )
)
def test_result_line_format_and_parse_round_trip(spark, windows):
    rows = [
        (at(t), at(t + 5), n, hundredths / 100, 0, n // 2, n)
        for t, n, hundredths in windows
    ]
    metrics_df = create_df(spark, rows, RESULT_SCHEMA)
    formatted_df = metrics_df.select(lines.window_line().alias("line"))
    assert to_row_multiset(
        parse_results(formatted_df).drop("subtask")
    ) == to_row_multiset(metrics_df)
