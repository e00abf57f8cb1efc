"""Detect latency change points in run logs using binary segmentation.

Each iteration splits segments across all logs in parallel, one recursion level at a time, without
collecting any segment into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, log1p, max_by, struct

from streamgauge import storage
from streamgauge.functions.clock import from_epoch, to_epoch
from streamgauge.functions.numbers import LONG_MIN
from streamgauge.operators.ordered import (
    count_before,
    key_total,
    with_running_aggregates,
    sum_before,
)
from streamgauge.operators.result_logs import materialize_log_windows
from streamgauge.operators.spreading import join_lookup

# Fixed-point scale factor. Log latencies are summed as integers, which is exact at any length.
_UNITS = 1e13
# Round gains to this many decimals so that floating-point noise does not break ties.
_GAIN_DECIMALS = 9
_SEGMENT = ["log_id", "segment"]


def detect_latency_segments(
    lines: DataFrame, penalty: float = 2.0, min_windows: int = 3
) -> DataFrame:
    """Split each log where the squared error of ``ln(1+latency)`` drops by over ``penalty``."""
    pending = materialize_log_windows(lines, "avg_latency").select(
        "log_id",
        lit(LONG_MIN).alias("segment"),
        to_epoch("window_start", "s").alias("second"),
        "avg_latency",
    )
    segments = _run_binary_segmentation(
        storage.materialize(pending), penalty, min_windows
    )
    return with_running_aggregates(
        segments, ["log_id"], ["first"], earlier=count_before()
    ).select(
        "log_id",
        (col("earlier") + 1).alias("segment_no"),
        from_epoch("first", "s").alias("first_window"),
        from_epoch("last", "s").alias("last_window"),
        "windows",
        "avg_latency",
    )


def _run_binary_segmentation(
    pending: DataFrame, penalty: float, min_windows: int
) -> DataFrame:
    """Split segments until no gain exceeds ``penalty``, and return the final segments.

    Each iteration reads the previous one's files and appends its final segments to one table, which
    keeps the query plan from growing. Checkpointing is not enough: it preserves Spark's size
    estimate, which every join squares, until that number alone exhausts the heap.
    """
    spark = pending.sparkSession
    folder = storage.create_scratch_folder(spark, "stretches")
    writer = storage.RotatingFolderWriter(keep=1)

    def write_final_segments(windows: DataFrame) -> None:
        storage.append_writer(_summarize_segments(windows)).parquet(
            f"{folder}/finished"
        )

    iteration = 0
    while not (cuts := _best_cuts(pending, penalty, min_windows)).isEmpty():
        iteration += 1
        with_cuts = join_lookup(pending, cuts, _SEGMENT, "left")
        writer.write(with_cuts, f"{folder}/pass-{iteration}")
        with_cuts = storage.read_folder(
            spark, f"{folder}/pass-{iteration}", with_cuts.schema
        )
        write_final_segments(with_cuts.filter("cut IS NULL"))
        segment_id = expr("if(second >= cut, cut, segment)")
        pending = (
            with_cuts.filter("cut IS NOT NULL")
            .withColumn("segment", segment_id)
            .drop("cut")
        )
    write_final_segments(pending)
    return storage.read_folder(
        spark, f"{folder}/finished", _summarize_segments(pending).schema
    )


def _best_cuts(windows: DataFrame, penalty: float, min_windows: int) -> DataFrame:
    """Find each segment's best split point, if its gain exceeds ``penalty``.

    ``cut`` is the epoch second at which the right-hand segment starts.
    """
    scaled_log_latency = (log1p("avg_latency") * _UNITS).try_cast("decimal(17, 0)")
    prefix_sums = with_running_aggregates(
        windows,
        _SEGMENT,
        ["second"],
        left_size=count_before(),
        left_sum=sum_before(scaled_log_latency),
        size=key_total(lit(1)),
        total=key_total(scaled_log_latency),
    )
    left_size = col("left_size")
    size = col("size")
    contrast = (col("left_sum") * size - col("total") * left_size).cast(
        "double"
    ) / _UNITS
    # Reduction in squared error from splitting at this window.
    gain = F.round(contrast**2 / size / left_size / (size - left_size), _GAIN_DECIMALS)
    return storage.materialize(
        prefix_sums.filter(
            col("left_size").between(min_windows, col("size") - min_windows)
        )
        .groupBy(*_SEGMENT)
        .agg(
            F.max(gain).alias("gain"),
            max_by("second", struct(gain, -col("second"))).alias("cut"),
        )
        .filter(col("gain") > penalty)
        .drop("gain")
    )


def _summarize_segments(windows: DataFrame) -> DataFrame:
    summarized = windows.groupBy(*_SEGMENT).agg(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        count("*").alias("windows"),
        avg("avg_latency").alias("avg_latency"),
    )
    return summarized.drop("segment")
