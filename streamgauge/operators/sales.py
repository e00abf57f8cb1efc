"""Strict and lenient parsing of sales messages, and sales latency calculations.

Strict parsing keeps every message and sets fields that do not match the schema to null. Lenient
parsing applies defaults, coerces numbers and rejects anything still invalid. The two modes
intentionally give different results for malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, is_variant_null, when

from streamgauge.functions.clock import WINDOW_SECONDS, from_epoch, latency, to_epoch
from streamgauge.functions.numbers import floor_to
from streamgauge.functions.payloads import (
    coerce_integer,
    decode,
    is_object,
    get_json_field,
    strict_cast,
)
from streamgauge.operators.records import (
    JSON,
    UNUSUAL,
    USUAL,
    add_pushdown_barrier,
    parse_json,
    split_malformed,
    match_fast_path,
    fast_path_or_fallback,
    with_json,
)
from streamgauge.schemas import SALE_SCHEMA

LARGE_AMOUNT = 150


def parse_sales(messages: DataFrame, *fields: str, map_only: bool = False) -> DataFrame:
    """Strictly parse messages and add the requested sale schema fields (all by default)."""
    return parse_json(messages, decode(), SALE_SCHEMA, fields, map_only)


def parse_lenient(
    messages: DataFrame, processing_time: Column | str = "read_time"
) -> DataFrame:
    """Leniently parse messages and add ``region``, ``amount``, ``event_time`` and ``error``.

    A missing amount defaults to 0 and a missing event time to ``processing_time``, flagged by
    ``amount_missing`` and ``event_time_missing``. ``error`` is null for a valid sale. Otherwise it
    names the first failed check: null_payload, not_json, not_object, bad_amount, bad_event_time
    or bad_region.
    """
    raw_fields = {
        f"given_{name}": get_json_field(JSON, name)
        for name in ("region", "amount", "event_time")
    }
    region, amount, event_time = map(col, raw_fields)
    coerced_fields = {
        "region": strict_cast(region, "string"),
        "amount": when(amount.isNull(), 0).otherwise(coerce_integer(amount, "int")),
        "event_time": when(event_time.isNull(), to_epoch(processing_time)).otherwise(
            coerce_integer(event_time, "bigint")
        ),
    }
    is_fast_path = col(USUAL).isNotNull()
    output_columns = fast_path_or_fallback(SALE_SCHEMA, coerced_fields) | {
        "amount_missing": ~is_fast_path & amount.isNull(),
        "event_time_missing": ~is_fast_path & event_time.isNull(),
    }
    has_region = region.isNotNull() & ~is_variant_null(region)
    error = (
        when(is_fast_path, None)
        .when(col("payload").isNull(), "null_payload")
        .when(col(JSON).isNull(), "not_json")
        .when(~is_object(JSON), "not_object")
        .when(col("amount").isNull(), "bad_amount")
        .when(col("event_time").isNull(), "bad_event_time")
        .when(col("region").isNull() & has_region, "bad_region")
    )
    parsed_df = (
        with_json(match_fast_path(messages, decode(), SALE_SCHEMA), col(UNUSUAL))
        .withColumns(raw_fields)
        .withColumns(output_columns)
        .withColumn("error", error)
        .drop(USUAL, UNUSUAL, JSON, *raw_fields)
    )
    return add_pushdown_barrier(parsed_df, *output_columns, "error")


def with_latency(
    sales: DataFrame, processing_time: Column | str, clamp: bool = False
) -> DataFrame:
    """Add ``processing_time`` in epoch milliseconds and ``latency_ms`` since the event time."""
    processing_time_ms = to_epoch(processing_time)
    return sales.withColumns(
        {
            "processing_time": processing_time_ms,
            "latency_ms": latency(processing_time_ms, "event_time", clamp),
        }
    )


def parse_sales_with_latency(
    messages: DataFrame, processing_time: Column | str = "read_time"
) -> DataFrame:
    """Leniently parse messages and return the valid sales, with negative latencies clamped to 0."""
    valid_df, _ = split_malformed(parse_lenient(messages, processing_time))
    return with_latency(valid_df, processing_time, clamp=True)


def compute_trace_latencies(traces: DataFrame) -> DataFrame:
    """Drop traces without an event time and add ``latency_ms``, clamping negative values to 0."""
    valid_df = traces.filter(col("event_time").isNotNull())
    return valid_df.withColumn(
        "latency_ms", latency("processing_time", "event_time", clamp=True)
    )


def trace_window(seconds: int = WINDOW_SECONDS) -> Column:
    """Return the start of a trace's processing-time window as ``window_start``."""
    return from_epoch(floor_to("processing_time", seconds * 1000)).alias("window_start")


def compute_regional_totals(sales: DataFrame) -> DataFrame:
    """Compute the all-time total amount and sale count per region."""
    return sales.groupBy("region").agg(
        F.sum("amount").alias("total_amount"),
        count("*").alias("region_occurrence_count"),
    )
