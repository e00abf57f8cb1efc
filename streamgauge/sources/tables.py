"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from streamgauge import storage
from streamgauge.schemas import TABLE_SCHEMAS
from streamgauge.session import task_count
from streamgauge.sources.backlog import OrderedBacklog
from streamgauge.sources.feed import SourceStream, Subscription, read_file_stream

BATCH_BYTES_PER_TASK = 256 * 1024 * 1024

_TEXT_COLUMNS = frozenset({"payload", "line", "report"})
_REPARTITION_BYTES_RANGE = range(256 * 1024, 32 * 1024 * 1024)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with :func:`read_table`, repartitioning if needed to parse text in parallel."""
    return repartition_for_parsing(
        read_table(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def repartition_for_parsing(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small table with text columns if it has fewer files than there are cores.

    Parsing costs far more than shuffling, and a scan cannot split a row group. Large tables already
    have enough input splits and are returned unchanged.
    """
    spark = df.sparkSession
    non_text_columns = [name for name in df.columns if name not in _TEXT_COLUMNS]
    num_cores = spark.sparkContext.defaultParallelism
    if len(non_text_columns) in (0, len(df.columns)):
        return df
    usage = storage.get_storage_usage(spark, path)
    if usage.files >= num_cores or usage.size not in _REPARTITION_BYTES_RANGE:
        return df
    return df.repartition(num_cores, *non_text_columns[:2])


@dataclass(frozen=True)
class TableStream:
    """Streams the files of a Parquet table, including files added later.

    Files are read ``files_per_batch`` at a time, oldest first. By default, a batch is limited to
    what the cluster's tasks can hold at once. A backlog of any size is then processed
    incrementally, with each batch cached with little spill and checkpointed on completion.
    """

    path: str
    schema: str | None = None
    files_per_batch: int | None = None

    @classmethod
    def named(
        cls, data_dir: str, table_name: str, files_per_batch: int | None = None
    ) -> TableStream:
        """Create a source for a table in ``data_dir``, using its schema from ``TABLE_SCHEMAS``."""
        return cls(
            table_path(data_dir, table_name), TABLE_SCHEMAS[table_name], files_per_batch
        )

    def open(
        self, spark: SparkSession, state_dir: str, subscription: Subscription
    ) -> SourceStream:
        """Open the stream."""
        schema = self.schema or spark.read.parquet(self.path).schema
        stored_bytes = storage.get_storage_usage(spark, self.path).size
        max_batch_bytes = task_count(spark) * BATCH_BYTES_PER_TASK
        if self.files_per_batch:
            df = read_file_stream(
                spark, self.path, schema, maxFilesPerTrigger=self.files_per_batch
            )
            return SourceStream(
                repartition_for_parsing(df, self.path), stored_bytes=stored_bytes
            )
        if subscription.order_by:
            backlog_args = (
                subscription.order_by,
                subscription.min_batches,
                max_batch_bytes,
            )
            return OrderedBacklog(
                spark, self.path, schema, f"{state_dir}/backlog", *backlog_args
            ).feed()
        df = read_file_stream(
            spark, self.path, schema, maxBytesPerTrigger=max_batch_bytes
        )
        return SourceStream(
            repartition_for_parsing(df, self.path),
            in_one_batch=stored_bytes < max_batch_bytes,
            stored_bytes=stored_bytes,
        )
