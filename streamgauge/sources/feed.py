"""Streaming source interface, subscription options and stream metadata."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Literal, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from streamgauge import storage

StartPosition = Literal["earliest", "latest"] | datetime

MAX_PER_TRIGGER = 100_000

# Minimum input size that justifies the overhead of a separate task and its state store.
MESSAGES_PER_TASK = 25_000
BYTES_PER_TASK = 128 * 1024


@dataclass(frozen=True)
class Subscription:
    """Options for subscribing to a topic. Non-topic sources deliver all of their data.

    ``start`` is the earliest offset, the latest offset, or the latest as of a timestamp. It applies
    only to the first run; restarts resume from the checkpoint.

    With ``order_by``, stored data is sorted and delivered in at least ``min_batches`` batches,
    unless the source is configured to stream its files individually, as is.
    """

    start: StartPosition = "earliest"
    group: str | None = None
    max_per_trigger: int | None = None
    continuous: bool = False
    order_by: Sequence[str] = ()
    min_batches: int = 1

    def __post_init__(self) -> None:
        if isinstance(self.start, datetime):
            if self.start.tzinfo is None:
                raise ValueError("a start time needs a time zone")
        elif self.start not in ("earliest", "latest"):
            raise ValueError(f"start is earliest, latest or a time, not {self.start!r}")
        if self.max_per_trigger is not None and self.max_per_trigger < 1:
            raise ValueError("max_per_trigger must be positive")


class SourceStream(NamedTuple):
    """A streaming DataFrame and metadata about how its rows are delivered.

    ``in_one_batch``: all data present at query start arrives in a single micro-batch.
    ``ordered_by``: a column whose values are non-decreasing across micro-batches.
    ``live``: messages arrive in real time, possibly singly, and ``read_time`` is wall-clock time.
    ``stored_bytes``: total size of the data present at query start.
    ``refill``: stages more rows if the given query is running low on input or is ``None``, and
    returns whether any were staged.
    """

    rows: DataFrame
    in_one_batch: bool = False
    ordered_by: str | None = None
    live: bool = False
    stored_bytes: int | None = None
    refill: Callable[[StreamingQuery | None], bool] | None = None


class Source(Protocol):
    """An input source for a streaming job."""

    def open(
        self, spark: SparkSession, state_dir: str, subscription: Subscription
    ) -> SourceStream:
        """Open the stream. ``state_dir`` is private to this source and persists across restarts."""


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options
) -> DataFrame:
    """Stream a Parquet file or a directory of Parquet files, oldest first."""
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so wrap the file name in a glob pattern.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    # The default maxFileAge would skip files more than a week older than the newest file.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **options)
        .parquet(path)
    )
