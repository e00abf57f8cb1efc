"""Read text logs into DataFrames with one row per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    xxhash64,
)

from streamgauge.storage import materialize

_PART_FILE_PATTERN = r"(?:/batch=(\d+))?/part-[^/]*$"
_SPLIT_KEY = ["file", "split_start"]


def read_logs(
    spark: SparkSession, paths: str | Sequence[str], numbered: bool = True
) -> DataFrame:
    """Read files, directories or globs as ``log_id``, ``log_path``, ``line_no`` and ``line``.

    Each file is one log, except that part files in a job's output directory form a single log.
    ``log_id`` is a hash of the path. Large files are read in parallel. Line numbering materializes
    the lines in shared storage, so pass ``numbered=False`` when order does not matter.
    """
    raw_df = spark.read.text(
        paths if isinstance(paths, str) else list(paths),
        lineSep="\n",
        recursiveFileLookup=True,
    )
    file_path = col("_metadata.file_path")
    log_path = regexp_replace(file_path, _PART_FILE_PATTERN, "")
    lines = raw_df.select(
        xxhash64(log_path).alias("log_id"),
        log_path.alias("log_path"),
        file_path.alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        make_valid_utf8("value").alias("line"),
    )
    if not numbered:
        return lines.drop(*_SPLIT_KEY)

    # Row IDs are consecutive within an input split. Split boundaries may differ between scans, so
    # count and number the lines from a single materialized copy.
    lines = materialize(lines.withColumn("row_id", monotonically_increasing_id()))
    split_stats = lines.groupBy("log_id", *_SPLIT_KEY).agg(
        count("*").alias("lines"), F.max("row_id").alias("last_row_id")
    )
    batch_id = regexp_extract("file", _PART_FILE_PATTERN, 1).try_cast("bigint")
    last_line_no = F.sum("lines").over(
        Window.partitionBy("log_id").orderBy(batch_id, *_SPLIT_KEY)
    )
    line_offsets = split_stats.select(
        *_SPLIT_KEY, (last_line_no - col("last_row_id")).alias("shift")
    )
    return lines.join(line_offsets, _SPLIT_KEY).select(
        "log_id", "log_path", (col("row_id") + col("shift")).alias("line_no"), "line"
    )
