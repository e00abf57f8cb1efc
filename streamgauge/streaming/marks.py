"""Marker rows that advance the watermark to close windows when no more data arrives.

Only rows advance Spark's watermark, so the last windows of a finished or idle stream would stay
open. A marker is a synthetic row containing only a timestamp. Markers are unioned into the stream
before the watermark operator and filtered out after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from streamgauge import storage

# The end marker is about 30,000 years in the future and the unbounded watermark delay is 10,000
# years. With that delay, the marker closes every real window and data rows never close any.
END_MARKER_SECONDS = 10**12
UNBOUNDED_WATERMARK_DELAY = "3650000 days"


class WatermarkMarkers:
    """Watermark markers for one query. End markers are files in ``folder``, read as a stream."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        storage.make_folder(spark, folder)
        self._ends = spark.readStream.text(folder).select(
            timestamp_seconds(lit(END_MARKER_SECONDS))
        )

    def watermark(
        self, df: DataFrame, time: str, delay: str, heartbeat: bool
    ) -> DataFrame:
        """Add a watermark that also advances on end markers and optional wall-clock heartbeats."""
        # Markers add nulls to only some batches. Force nullability to keep the state schema stable.
        is_before_end = unix_seconds(time) < END_MARKER_SECONDS
        non_nullable_cols = (field.name for field in df.schema if not field.nullable)
        df = df.withColumns(
            {name: when(is_before_end, col(name)) for name in non_nullable_cols}
        )

        for markers_df in (
            [self._ends, self._heartbeats()] if heartbeat else [self._ends]
        ):
            flagged_df = markers_df.toDF(time).withColumn("_mark", lit(True))
            df = df.unionByName(flagged_df, allowMissingColumns=True)
        # Reference the time column so Spark does not push the filter below the watermark.
        is_data = col("_mark").isNull() | (unix_seconds(time) < 0)
        return df.withWatermark(time, delay).filter(is_data).drop("_mark")

    def send_end(self) -> None:
        """Write an end marker to signal that the input is complete."""
        storage.write_text(self._spark, f"{self._folder}/{uuid.uuid4().hex}", "end\n")

    def end_was_sent(self) -> bool:
        """Return whether this or an earlier run wrote an end marker."""
        return bool(storage.list_names(self._spark, self._folder))

    def _heartbeats(self) -> DataFrame:
        rate_df = self._spark.readStream.load(
            format="rate", rowsPerSecond=1, numPartitions=1
        )
        return rate_df.select(current_timestamp())


def has_reached_end_marker(query: StreamingQuery) -> bool:
    """Return whether the end marker had advanced the watermark used by the query's last batch."""
    # Only years beyond 9999 are formatted with a sign.
    return query.lastProgress.eventTime["watermark"].startswith("+")
