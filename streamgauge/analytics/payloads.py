"""Profile a topic's payload schema and compare strict and lenient parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    inline,
    lit,
    map_entries,
    regexp_replace,
    struct,
    when,
)

from streamgauge.functions.payloads import decode, json_type, members
from streamgauge.operators.records import JSON, with_json
from streamgauge.operators.sales import parse_lenient, parse_sales
from streamgauge.operators.spreading import join_lookup
from streamgauge.storage import materialize

# Captures either a JSON string or the first 18 digits of a longer digit sequence.
_STRING_OR_LONG_DIGITS = r'("(?:[^"\\]++|\\.)*+")|(\d{18})\d++'


def count_disagreements(messages: DataFrame) -> DataFrame:
    """Count messages by strict vs. lenient parsing outcome for each producer and numeric field."""
    fields = ("amount", "event_time")
    strict = parse_sales(messages, *fields).withColumnsRenamed(
        {n: f"strict_{n}" for n in fields}
    )

    def classify_outcome(field: str) -> Column:
        is_strict_valid = col(f"strict_{field}").isNotNull()
        outcome = (
            when(
                col("error").isNotNull(),
                when(is_strict_valid, "strict_only").otherwise("neither"),
            )
            .when(is_strict_valid, "same")
            .when(col(f"{field}_missing"), "defaulted")
            .otherwise("coerced")
        )
        return struct(lit(field).alias("field"), outcome.alias("outcome"))

    return (
        parse_lenient(strict)
        .select("producer_id", inline(array(*map(classify_outcome, fields))))
        .groupBy("producer_id", "field", "outcome")
        .agg(count("*").alias("messages"))
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count messages by topic, top-level field and JSON type, with first and last seen times.

    The root payload is counted under a null field, with type ``invalid`` if it is not valid JSON.
    """
    text = col("text")
    # Spark parses integers beyond 64 bits as decimals, so truncate digits to preserve the type.
    normalized_text = when(
        text.rlike(r"\d{19}"), regexp_replace(text, _STRING_OR_LONG_DIGITS, "$1$2")
    ).otherwise(text)
    decoded = messages.select("topic", "record_time", decode().alias("text"))
    parsed = with_json(decoded.withColumn("text", normalized_text), text)

    root_entry = struct(lit(None).cast("string").alias("key"), col(JSON).alias("value"))
    entries = array_append(coalesce(map_entries(members(JSON)), array()), root_entry)
    profile = materialize(
        parsed.select("topic", "record_time", inline(entries))
        .groupBy(
            "topic",
            col("key").alias("field"),
            coalesce(json_type("value"), lit("invalid")).alias("json_type"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("record_time").alias("first_seen"),
            F.max("record_time").alias("last_seen"),
        )
    )
    topic_totals = (
        profile.filter("field IS NULL")
        .groupBy("topic")
        .agg(F.sum("messages").alias("size"))
    )
    return join_lookup(profile, topic_totals, ["topic"]).select(
        "topic",
        "field",
        "json_type",
        "messages",
        (col("messages") / col("size")).alias("share"),
        "first_seen",
        "last_seen",
    )
