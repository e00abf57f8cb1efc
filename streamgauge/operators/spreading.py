"""Skew-resistant joins and row replication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from streamgauge.functions.numbers import as_column
from streamgauge.session import task_count

BROADCAST_BYTES = 64 * 1024 * 1024
SALTS = 64
_EXPANSION_STEPS = (2**26, 2**13)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    row_bytes = octet_length(
        to_json(struct(*df.columns), {"ignoreNullFields": "false"})
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join a batch or streaming DataFrame to a lookup table with few rows per key.

    The lookup is scanned to estimate its size, so it should be stored or materialized. It is
    broadcast if small enough. Otherwise, batch joins rely on adaptive query execution (AQE) to
    split skewed partitions, replicating only their lookup rows. Spark does not apply AQE to
    streams, so streaming joins are salted instead.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup join is inner or left, not {how}")
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(join_keys), how)
    if not rows.isStreaming:
        return rows.join(lookup.hint("merge"), list(join_keys), how)
    salted_rows = rows.withColumn("_salt", pmod(F.hash(*rows.columns), lit(SALTS)))
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALTS - 1)))
    )
    return salted_rows.join(
        salted_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def replicate_rows(
    rows: DataFrame, count: Column | str, index_col: str, rebalance: bool = True
) -> DataFrame:
    """Replicate each row ``count`` times, with a zero-based copy index in ``index_col``.

    Each row is first split into index ranges to avoid building huge arrays for large counts. With
    ``rebalance``, the ranges are repartitioned across the cluster before the final explode.
    """
    ranges = rows.withColumns(
        {index_col: lit(0).cast("bigint"), "_last": as_column(count).cast("bigint") - 1}
    ).filter(col("_last") >= 0)
    for step in _EXPANSION_STEPS:
        ranges = ranges.withColumn(
            index_col, explode(sequence(index_col, "_last", lit(step)))
        )
        ranges = ranges.withColumn("_last", least("_last", col(index_col) + (step - 1)))
    if rebalance:
        ranges = ranges.repartition(task_count(rows.sparkSession))
    return ranges.withColumn(index_col, explode(sequence(index_col, "_last"))).drop(
        "_last"
    )
