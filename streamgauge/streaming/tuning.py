"""Spark configuration tuning for streaming queries and micro-batch shuffles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull

from streamgauge import storage
from streamgauge.session import private_settings, task_count

SORTED_BYTES_PER_TASK = 64 * 1024 * 1024

_STATE = "spark.sql.streaming.stateStore"
_ENGINE = "org.apache.spark.sql.execution.streaming"
_EVERYWHERE = {
    # RocksDB keeps state on disk, whereas Spark's default state store holds it all on the heap.
    f"{_STATE}.providerClass": f"{_ENGINE}.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Local renames are atomic and Hadoop already checksums local files. Spark's extra safeguards
# would spawn several shell processes per checkpoint file.
_ON_LOCAL_DISK = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_ENGINE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def build_stream_settings(
    spark: SparkSession, checkpoint: str, useful_tasks: float, long_running: bool
) -> dict[str, str]:
    """Build the Spark settings for one query. Values set on the session take precedence.

    Unless set on the session, the shuffle partition count is capped at ``useful_tasks``: Spark
    never coalesces state store partitions, and each of them writes files in every batch.
    """
    # Tracking state row counts costs a read per write. Only long-running jobs need the metric.
    defaults = _EVERYWHERE | {
        f"{_STATE}.rocksdb.trackTotalNumberOfRows": str(long_running)
    }
    if storage.is_on_local_disk(spark, checkpoint):
        defaults |= _ON_LOCAL_DISK
    num_partitions = max(1, math.ceil(min(task_count(spark), useful_tasks)))
    defaults["spark.sql.shuffle.partitions"] = str(num_partitions)
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}


def estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that estimates the uncompressed bytes of a flat-schema DataFrame."""
    byte_lengths = [
        octet_length(name)
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_size = sum(
        map(zeroifnull, byte_lengths), lit(8 * len(rows.columns)).cast("bigint")
    )
    return zeroifnull(F.sum(row_size))


@contextmanager
def shuffles_for(batch: DataFrame, size: int) -> Iterator[None]:
    """Temporarily raise a micro-batch's shuffle partition count if too low for ``size`` bytes.

    A stream's partition count is based on its cores, so data per task would grow with batch size.
    """
    spark = batch.sparkSession
    num_partitions = math.ceil(size / SORTED_BYTES_PER_TASK)
    overrides = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        # AQE would otherwise coalesce the partitions again based on their compressed size.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with private_settings(
        spark, overrides if num_partitions > task_count(spark) else {}
    ):
        yield
