"""Skew-resistant window operations that avoid processing an entire key in one task.

A plain ``Window.partitionBy(key)`` sorts all rows of a key on one core, and one log, run or topic
partition may hold a third of a table. These operators first split each key into blocks by ranges
of the sort column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    floor,
    last,
    lit,
    log1p,
    max_by,
    min_by,
    pmod,
    sequence,
    signum,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from streamgauge.functions.numbers import as_column, integer_divide
from streamgauge.session import task_count

BLOCK_WIDTH = 16_384


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a key's preceding rows, for :func:`with_running_aggregates`.

    ``merge`` is an aggregate function that gives the same result when applied to its own partial
    results, as ``sum`` and ``max`` do. If omitted, the last non-null value is used. With
    ``whole_key``, the aggregate covers all rows of the key.
    """

    value: Column
    merge: Callable[[Column], Column] | None = None
    initial: int | None = None
    whole_key: bool = False

    def of_block(self, sort_key: Column, descending: bool, column: Column) -> Column:
        """Return the partial aggregate for a block, whose rows need not be sorted."""
        if self.merge:
            return self.merge(column)
        return (min_by if descending else max_by)(
            column, when(column.isNotNull(), sort_key)
        )

    def over(self, window: WindowSpec, column: Column) -> Column:
        """Aggregate the preceding rows of an ordered window, or all rows with ``whole_key``."""
        frame_end = Window.unboundedFollowing if self.whole_key else -1
        agg_expr = self.merge(column) if self.merge else last(column, ignorenulls=True)
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, frame_end))


def count_before() -> RunningAggregate:
    """Count the preceding rows, giving the row's 0-based position."""
    return sum_before(lit(1))


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, defaulting to 0."""
    return RunningAggregate(as_column(value), F.sum, initial=0)


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum of ``value`` over the preceding rows."""
    return RunningAggregate(as_column(value), F.max)


def min_before(value: Column | str) -> RunningAggregate:
    """Take the minimum of ``value`` over the preceding rows."""
    return RunningAggregate(as_column(value), F.min)


def last_before(value: Column | str) -> RunningAggregate:
    """Take the last non-null ``value`` from the preceding rows."""
    return RunningAggregate(as_column(value))


def key_total(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over all rows of the key."""
    return RunningAggregate(as_column(value), F.sum, whole_key=True)


def block_of(position: Column | str) -> Column:
    """Return an integer's block ID. Blocks span ``BLOCK_WIDTH`` values, twice that around 0."""
    return integer_divide(position, BLOCK_WIDTH)


def block_of_time(time: Column | str) -> Column:
    """Return a timestamp's block ID. Blocks span about 30 minutes, sized for 8 rows per second."""
    return block_of(unix_seconds(time) * 8)


def block_of_real(value: Column | str) -> Column:
    """Return a double's block ID. Blocks hold values within about 0.4% of each other."""
    value = as_column(value)
    return floor(signum(value) * log1p(F.abs(value)) * 256)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates ordered by ``order_by``, which must be non-null and unique per key.

    Each block is aggregated to one row, and those partial aggregates are accumulated per key. Every
    block is then processed independently, seeded with a carry-in row for all preceding blocks.

    ``rows`` is read twice. Pass a materialized table, or an aggregate whose shuffle is reused.
    """
    direction = desc if descending else asc
    rows = rows.withColumns(
        {"_block": _block(rows, order_by[0])}
        | {name: agg.value for name, agg in aggregates.items()}
    )

    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    blocks = rows.groupBy(*keys, "_block").agg(
        count("*").alias("_block_rows"),
        *(
            agg.of_block(sort_key, descending, col(n)).alias(n)
            for n, agg in aggregates.items()
        ),
    )
    key_window = Window.partitionBy(*keys).orderBy(direction("_block"))
    carry_in_rows = blocks.withColumns(
        {n: agg.over(key_window, col(n)) for n, agg in aggregates.items()}
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy(
        asc_nulls_last("_block_rows"), *map(direction, order_by)
    )
    return (
        rows.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns(
            {
                n: _aggregate_preceding_rows(agg, block_window, col(n))
                for n, agg in aggregates.items()
            }
        )
        .filter(col("_block_rows").isNull())
        .drop("_block", "_block_rows")
    )


def with_bounded_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column | str,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns with bounded range frames over an integer position.

    ``columns`` receives the ordered window and must keep its frames within ``-back`` and ``ahead``.
    Rows near a block boundary are replicated into adjacent blocks, so every frame is complete.
    """
    position = as_column(position)
    target_blocks = sequence(block_of(position - ahead), block_of(position + back))
    replicated = rows.select(
        "*", position.alias("_position"), explode(target_blocks).alias("_block")
    )
    window = Window.partitionBy(*keys, "_block").orderBy("_position")
    return (
        replicated.withColumns(dict(columns(window)))
        .filter(col("_block") == block_of("_position"))
        .drop("_block", "_position")
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark limits each input partition to ``limit`` rows per key before the shuffle. It only does so
    for small limits, so larger ones are first applied within salted partitions of the key.
    """

    def take_top_rows(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *salt_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    spark = rows.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = take_top_rows(
            rows, pmod(xxhash64(*rows.columns), lit(task_count(spark)))
        )
    return take_top_rows(rows)


def _block(rows: DataFrame, column: str) -> Column:
    block_fn_by_type = {"timestamp": block_of_time, "double": block_of_real}
    return block_fn_by_type.get(rows.schema[column].dataType.typeName(), block_of)(
        column
    )


def _aggregate_preceding_rows(
    agg: RunningAggregate, within: WindowSpec, column: Column
) -> Column:
    if agg.whole_key:
        return first(column).over(within.rowsBetween(Window.unboundedPreceding, -1))
    agg_expr = agg.over(within, column)
    return agg_expr if agg.initial is None else coalesce(agg_expr, lit(agg.initial))
