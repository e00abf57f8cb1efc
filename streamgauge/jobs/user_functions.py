"""Jobs that apply user-defined functions to a stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, window

from streamgauge.functions.clock import WINDOW_SECONDS
from streamgauge.operators.spreading import replicate_rows
from streamgauge.operators.user_functions import (
    RecordFunction,
    WindowFunction,
    apply_window,
    map_records,
)
from streamgauge.sources.feed import Source
from streamgauge.streaming import sinks
from streamgauge.streaming.runner import LIVE, Job, StreamRun, Trigger
from streamgauge.streaming.tables import BatchTable


def run_record_function(
    spark: SparkSession,
    source: Source,
    output: str,
    function: RecordFunction,
    schema: str,
    *,
    keep: Sequence[str] = (),
    trigger: Trigger = LIVE,
) -> Job:
    """Apply :func:`map_records` to a stream and append the output to the ``results`` table."""
    run = StreamRun(spark, output, trigger)
    return run.to_table(
        map_records(run.read(source), function, schema, keep), "results"
    )


def run_window_function(
    spark: SparkSession,
    source: Source,
    output: str,
    function: WindowFunction,
    schema: str,
    *,
    keys: Sequence[str],
    time: str,
    seconds: int = WINDOW_SECONDS,
    order_by: Sequence[str] = (),
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    lateness: str | None = None,
    trigger: Trigger = LIVE,
) -> Job:
    """Apply a function to each key's window when it closes, as a streaming :func:`apply_window`.

    ``prepare`` transforms the source rows first. Until their window closes, rows are buffered as
    separate entries distributed across all state stores, rather than as one list per key. If rows
    can arrive in any order, they are spooled to files instead and processed when the input ends.
    """
    run = StreamRun(spark, output, trigger)
    stream_df = run.read(source)
    stream_df = prepare(stream_df) if prepare else stream_df

    def apply_function(input_df: DataFrame) -> DataFrame:
        return apply_window(input_df, keys, time, seconds, function, schema, order_by)

    if run.waits_for_the_end(time, lateness):
        return run.spool(stream_df, apply_function, "results")
    key_schema = (
        stream_df.select(*keys, col(time).alias("window_start"))
        .schema.toNullable()
        .toDDL()
    )
    results = BatchTable(spark, f"{output}/results", f"{key_schema}, {schema}")

    def buffer_rows(packed_df: DataFrame) -> DataFrame:
        return (
            packed_df.groupBy(window(time, f"{seconds} seconds"), "row")
            .count()
            .drop("window")
        )

    def process_closed_windows(batch_df: DataFrame, batch_id: int) -> None:
        input_df = replicate_rows(batch_df, "count", "copy", rebalance=False).select(
            "row.*"
        )
        results.write(apply_function(input_df), batch_id)

    packed_df = stream_df.select(time, struct("*").alias("row"))
    buffered_df = run.windowed(packed_df, time, buffer_rows, seconds, lateness)
    return Job(
        run.start(buffered_df, sinks.foreach_batch_sink(process_closed_windows)),
        results.read,
    )
