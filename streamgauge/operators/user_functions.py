"""Apply user-defined Python functions per record or per window.

Prefer native column expressions where possible. Data is passed to Python as Arrow batches, which
preserves 64-bit integers, nulls and strings exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, count, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamgauge.functions.clock import window_start
from streamgauge.session import register_package_by_value, task_count
from streamgauge.storage import materialize


class KeyedWindow(NamedTuple):
    """Metadata passed to a window function: key values, window bounds and row count."""

    key: tuple
    start: datetime
    end: datetime
    size: int


RecordFunction = Callable[[dict[str, Any]], Mapping[str, Any] | None]
WindowFunction = Callable[[KeyedWindow, Iterator[pd.DataFrame]], Iterable[pd.DataFrame]]


def map_records(
    df: DataFrame, func: RecordFunction, schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``func`` to each record of a batch or streaming DataFrame.

    ``func`` takes a dict and returns a mapping matching ``schema``, or ``None`` to drop the record.
    The output contains the ``keep`` input columns, the ``schema`` columns, ``failed`` and
    ``error``. If ``func`` raises or returns an incompatible type, the record is marked as failed
    and its ``schema`` columns are null.
    """
    register_package_by_value()
    result_schema = StructType.fromDDL(schema)
    result_type = pa.struct(to_arrow_schema(result_schema))
    output_schema = StructType([*(df.schema[name] for name in keep), *result_schema])
    output_schema = output_schema.add("failed", "boolean").add("error", "string")
    output_columns = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, errors = _apply_to_records(
                func, _batch_to_records(batch), result_type
            )
            failed = errors.is_valid()
            arrays = [
                *(batch[name] for name in keep),
                *results.flatten(),
                failed,
                errors,
            ]
            output_mask = np.logical_or(results.is_valid(), failed)
            yield pa.RecordBatch.from_arrays(arrays, output_columns).filter(output_mask)

    return df.mapInArrow(process_batches, output_schema)


def apply_window(
    df: DataFrame,
    keys: Sequence[str],
    time: Column | str,
    seconds: int,
    func: WindowFunction,
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` once per key and tumbling window of a batch DataFrame.

    ``func`` takes a :class:`KeyedWindow` and an iterator of pandas DataFrames holding all of the
    window's rows, sorted by ``order_by``. It yields any number of DataFrames matching ``schema``.
    The output contains the keys and ``window_start``, followed by the ``schema`` columns.

    Each call processes a whole window, so the window is the unit of parallelism. It need not fit
    in memory: Spark's sort spills to disk, and rows reach Python one batch at a time. If ``func``
    supports partial aggregation, use :func:`merge_window` to split skewed windows across tasks.
    """
    register_package_by_value()
    group_keys = [*keys, "window_start"]
    input_columns = df.columns
    windowed_df = df.withColumn("window_start", window_start(time, seconds))
    # Prepend a header row with each window's size, so its rows need not be buffered to count them.
    headers_df = windowed_df.groupBy(*group_keys).agg(count("*").alias("_size"))
    sorted_df = (
        windowed_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition(*group_keys)
        .sortWithinPartitions(*group_keys, asc_nulls_last("_size"), *order_by)
    )
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for header, window_batches in _group_batches_by_window(batches):
            *key, start = (header[name][0].as_py() for name in group_keys)
            end = start + timedelta(seconds=seconds)
            window = KeyedWindow(tuple(key), start, end, header["_size"][0].as_py())
            frames = (
                batch.select(input_columns).to_pandas(types_mapper=pd.ArrowDtype)
                for batch in window_batches
            )
            for frame in func(window, frames):
                if len(frame):
                    key_arrays = [
                        pa.repeat(header[name][0], len(frame)) for name in group_keys
                    ]
                    value_arrays = [
                        pa.array(frame[field.name], field.type)
                        for field in arrow_schema
                    ]
                    yield from pa.table(
                        key_arrays + value_arrays, group_keys + arrow_schema.names
                    ).to_batches()

    output_schema = StructType(
        [*(sorted_df.schema[name] for name in group_keys), *result_schema]
    )
    return sorted_df.mapInArrow(process_batches, output_schema)


def merge_window(
    df: DataFrame,
    keys: Sequence[str],
    time: Column | str,
    seconds: int,
    partial_func: WindowFunction,
    partial_schema: str,
    combine_func: WindowFunction,
    schema: str,
) -> DataFrame:
    """Run :func:`apply_window` as a two-stage aggregation to split skewed windows across tasks.

    ``partial_func`` runs on each salted bucket of a window, then ``combine_func`` runs once on all
    of that window's partial results. In both stages, ``KeyedWindow.size`` is the row count of
    that call's own input.
    """

    def apply_partial(
        window: KeyedWindow, frames: Iterator[pd.DataFrame]
    ) -> Iterable[pd.DataFrame]:
        return partial_func(window._replace(key=window.key[:-1]), frames)

    salt = pmod(xxhash64(*df.columns), lit(task_count(df.sparkSession)))
    salted_df = df.withColumn("_part", salt)
    partial_df = apply_window(
        salted_df, [*keys, "_part"], time, seconds, apply_partial, partial_schema
    )
    partial_df = materialize(partial_df.drop("_part"))
    return apply_window(partial_df, keys, "window_start", seconds, combine_func, schema)


def _batch_to_records(batch: pa.RecordBatch) -> list[dict]:
    """Convert a batch to a list of dicts.

    Equivalent to ``to_pylist``, which creates an Arrow scalar per cell and is several times slower.
    """

    def column_to_list(column: pa.Array) -> list:
        if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
            return np.ma.array(
                column.fill_null(0), mask=np.asarray(column.is_null())
            ).tolist()
        if pa.types.is_string(column.type):
            return column.to_numpy(zero_copy_only=False).tolist()
        return column.to_pylist()

    column_names = batch.schema.names
    return [
        dict(zip(column_names, row)) for row in zip(*map(column_to_list, batch.columns))
    ]


def _apply_to_records(
    func: RecordFunction, records: list[dict], result_type: pa.StructType
) -> tuple[pa.StructArray, pa.Array]:
    results = [None] * len(records)
    errors = [None] * len(records)
    for i, record in enumerate(records):
        try:
            result = func(record)
            results[i] = None if result is None else dict(result)
        except Exception as error:
            errors[i] = repr(error)
    conversion_errors = (pa.ArrowException, OverflowError, TypeError, ValueError)
    try:
        return pa.array(results, result_type), pa.array(errors, pa.string())
    except conversion_errors:
        for i, result in enumerate(results):
            try:
                pa.scalar(result, result_type)
            except conversion_errors as error:
                results[i], errors[i] = None, repr(error)
        return pa.array(results, result_type), pa.array(errors, pa.string())


def _group_batches_by_window(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]]:
    """Group a partition's batches by window.

    For each window, yield a batch starting with its header row and an iterator of its data batches.
    """

    def split_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        window_id = 0
        for batch in batches:
            is_header = batch["_size"].is_valid().to_numpy(zero_copy_only=False)
            boundaries = np.unique([0, *np.flatnonzero(is_header), len(batch)])
            for start, end in itertools.pairwise(boundaries):
                window_id += int(is_header[start])
                yield window_id, batch.slice(start, end - start)

    for _, group in itertools.groupby(split_batches(), key=lambda pair: pair[0]):
        window_batches = (batch for _, batch in group)
        first_batch = next(window_batches)
        yield first_batch, filter(
            len, itertools.chain([first_batch[1:]], window_batches)
        )
