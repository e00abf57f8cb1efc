"""Logging of streaming query progress as JSON Lines."""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from streamgauge import storage

# Maps each logged field to its path in Spark's progress report.
MICRO_BATCH_SAMPLE = {
    "timestamp": "timestamp",
    "batchId": "batchId",
    "numInputRows": "numInputRows",
    "inputRowsPerSecond": "inputRowsPerSecond",
    "processedRowsPerSecond": "processedRowsPerSecond",
    "batchDurationMs": "batchDuration",
    "schedulerDelayMs": "durationMs.schedulerDelay",
    "processingDelayMs": "durationMs.processingDelay",
    "totalDurationMs": "durationMs.totalDuration",
}
CONTINUOUS_SAMPLE = {
    name: name
    for name in (
        "timestamp",
        "numInputRows",
        "inputRowsPerSecond",
        "processedRowsPerSecond",
    )
}
FLUSH_SECONDS = 5
_LAST_EVENT_TIMEOUT_SECONDS = 60


class ProgressLog(StreamingQueryListener):
    """Logs each progress report of a query as one JSON line, in full or limited to ``fields``.

    Unlike polling, a listener neither duplicates nor misses batches. Lines are buffered for a few
    seconds and flushed to a new file in ``folder``, since object stores do not support appends.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fields: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._folder = folder
        self._sample = fields
        self._name = None
        self._run_id = None
        self._lines: list[str] = []
        self._flushed_at = time.monotonic()
        self._ended = threading.Event()

    def follow(self, query_name: str) -> None:
        """Listen to the named query until it terminates. Call this before starting the query."""
        self._name = query_name
        self._ended.clear()
        self._spark.streams.addListener(self)

    def detach(self) -> None:
        """Flush buffered lines and remove the listener."""
        self._flush()
        self._spark.streams.removeListener(self)
        self._ended.set()

    def wait(self) -> None:
        """Block until the final progress reports of a terminated query are written."""
        if not self._ended.wait(_LAST_EVENT_TIMEOUT_SECONDS):
            raise TimeoutError(f"the progress log in {self._folder} is incomplete")

    def onQueryStarted(self, event) -> None:
        """Record the run ID used to match the query's later events."""
        if event.name == self._name:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        """Buffer a progress report and flush if the flush interval has elapsed."""
        if event.progress.runId == self._run_id:
            self._lines.append(
                json.dumps(self._project(json.loads(event.progress.json))) + "\n"
            )
            if time.monotonic() - self._flushed_at >= FLUSH_SECONDS:
                self._flush()

    def onQueryIdle(self, event) -> None:
        """Flush buffered lines while the query is idle."""
        if event.runId == self._run_id:
            self._flush()

    def onQueryTerminated(self, event) -> None:
        """Flush and detach when the query terminates."""
        if event.runId == self._run_id:
            self.detach()

    def _project(self, report: dict) -> dict:
        if self._sample is None:
            return report
        durations = report.get("durationMs", {})
        flat_report = report | {
            f"durationMs.{phase}": ms for phase, ms in durations.items()
        }
        return {name: flat_report.get(path) for name, path in self._sample.items()}

    def _flush(self) -> None:
        if self._lines:
            location = f"{self._folder}/part-{time.time_ns()}.json"
            storage.write_text(self._spark, location, "".join(self._lines))
        self._lines = []
        self._flushed_at = time.monotonic()
