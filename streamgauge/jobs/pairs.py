"""Jobs that aggregate a stream of integer key-value pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from streamgauge.functions.clock import WINDOW_SECONDS, window_start
from streamgauge.operators.ordered import RunningAggregate, with_running_aggregates
from streamgauge.operators.windows import window_sum
from streamgauge.sources.feed import Source
from streamgauge.streaming import sinks
from streamgauge.streaming.runner import LIVE, Job, StreamRun, Trigger
from streamgauge.streaming.tables import BatchTable, UpsertTable

# The theta sketch is exact up to 2**14 keys and has a standard error of 0.8% beyond that.
SKETCH_BITS = 14
MINUTE_SKETCH_SCHEMA = "minute_start timestamp, pairs bigint, keys binary"


def sum_pairs(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = WINDOW_SECONDS,
    lateness: str | None = None,
    show: bool = False,
    trigger: Trigger = LIVE,
) -> Job:
    """Sum values per key and arrival-time window, appending to ``sums`` as each window closes.

    If ``show`` is set, the sums are also printed.
    """
    run = StreamRun(spark, output, trigger)
    sums = run.windowed(
        run.read(source),
        "arrival_time",
        lambda pairs: window_sum(
            pairs, ["pair_key"], "pair_value", "arrival_time", seconds
        ),
        seconds,
        lateness,
    )
    table = BatchTable(spark, f"{output}/sums", sums.schema.toDDL())
    return Job(run.start(sums, table.sink(show)), table.read)


def estimate_distinct_keys(
    spark: SparkSession, source: Source, output: str, *, trigger: Trigger = LIVE
) -> Job:
    """Estimate per-minute and cumulative key cardinality, to size the state of keyed windows.

    The state and the ``minutes`` table hold one bounded-size sketch per minute. A late pair
    updates its minute's sketch, and the cumulative estimate is the union of the stored sketches.
    """
    run = StreamRun(spark, output, trigger)
    sketches = (
        run.read(source)
        .groupBy(window_start("arrival_time", 60).alias("minute_start"))
        .agg(
            count("*").alias("pairs"),
            theta_sketch_agg("pair_key", SKETCH_BITS).alias("keys"),
        )
    )
    sketch_table = UpsertTable(
        spark, f"{output}/minutes", MINUTE_SKETCH_SCHEMA, ["minute_start"]
    )
    query = run.start(sketches, sinks.foreach_batch_sink(sketch_table.merge), "update")
    return Job(query, lambda: _estimate_distinct_keys(sketch_table.read()))


def _estimate_distinct_keys(minute_sketches: DataFrame) -> DataFrame:
    def union_sketches(sketches: Column) -> Column:
        return theta_union_agg(sketches, SKETCH_BITS)

    history = with_running_aggregates(
        minute_sketches,
        [],
        ["minute_start"],
        earlier=RunningAggregate(col("keys"), union_sketches),
    )
    cumulative_sketch = theta_union("keys", coalesce("earlier", "keys"), SKETCH_BITS)
    return history.select(
        "minute_start",
        "pairs",
        theta_sketch_estimate("keys").alias("keys_in_minute"),
        theta_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )
