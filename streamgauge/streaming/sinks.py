"""Streaming sinks. A sink is a function that configures the output of a ``DataStreamWriter``."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter

from streamgauge import storage
from streamgauge.session import register_package_by_value

Sink = Callable[[DataStreamWriter], DataStreamWriter]
BatchStep = Callable[[DataFrame, int], None]

RUN_FOLDER_PATTERN = "%Y%m%d_%H%M%S"
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def discard(writer: DataStreamWriter) -> DataStreamWriter:
    """Use the ``noop`` sink, which computes every row but writes nothing."""
    return writer.format("noop")


def write_lines_from_tasks(rows: DataFrame, line: Column, folder: str) -> DataFrame:
    """Return a stream whose tasks write each non-null ``line`` to files in ``folder``.

    Run it with the :func:`discard` sink. Continuous processing has no file sink, and its built-in
    sinks collect all rows in one place. Here each task writes one complete file per batch or epoch.
    Delivery is at-least-once: a replayed epoch is written twice.
    """
    register_package_by_value()
    storage.make_folder(rows.sparkSession, folder)
    uri = storage.arrow_uri(rows.sparkSession, folder)

    def save(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, path = FileSystem.from_uri(uri)
        filename = f"part-{uuid.uuid4().hex}.json"
        file = None
        for lines in batches:
            if lines.null_count < len(lines):
                file = file or fs.open_output_stream(f"{path}/_{filename}")
                file.write(
                    "".join(
                        f"{text}\n" for text in lines.drop_null().to_pylist()
                    ).encode()
                )
            yield lines.is_valid()
        if file:
            file.close()
            fs.move(f"{path}/_{filename}", f"{path}/{filename}")

    return rows.select(arrow_udf(save, "boolean").asNondeterministic()(line))


def files(path: str, file_format: str = "parquet", **options: str) -> Sink:
    """Return a file sink that appends each row exactly once to ``path``."""
    return lambda writer: writer.format(file_format).options(path=path, **options)


def json_lines_sink(path: str) -> Sink:
    """Return an exactly-once JSON Lines sink that preserves null fields."""
    return files(path, "json", **JSON_OPTIONS)


def foreach_batch_sink(
    *steps: BatchStep, if_empty: BatchStep | None = None, count_first: bool = True
) -> Sink:
    """Return a sink that caches each micro-batch and runs ``steps`` on it in order.

    Empty batches go to ``if_empty`` instead. The last batch is replayed after a failure, so steps
    must be idempotent. If the steps read every row anyway, ``count_first=False`` saves a pass, but
    they then receive empty batches too.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Counting also reads every partition, without which Spark would not commit its state.
            if not count_first or batch_df.count():
                for step in steps:
                    step(batch_df, batch_id)
            elif if_empty:
                if_empty(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return lambda writer: writer.foreachBatch(process_batch)


def print_rows(rows: DataFrame, label: str | None = None) -> None:
    """Print all rows, tab-separated and untruncated, fetching one partition at a time."""
    prefix = f"{label}> " if label else ""
    for row in rows.toLocalIterator():
        print(prefix + "\t".join(map(str, row)), flush=True)


def print_table(rows: DataFrame, batch_id: int) -> None:
    """Print a micro-batch's ID, column names and rows. Usable as a ``BatchStep``."""
    print(f"Batch {batch_id}", "\t".join(rows.columns), sep="\n")
    print_rows(rows)


def create_run_folder(spark: SparkSession, root: str) -> str:
    """Create a directory under ``root`` named after the current UTC time, to the second."""
    while storage.exists(
        spark, folder := f"{root}/{datetime.now(UTC):{RUN_FOLDER_PATTERN}}"
    ):
        time.sleep(0.1)
    storage.make_folder(spark, folder)
    return folder
