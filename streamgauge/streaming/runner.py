"""Streaming query lifecycle: starting a query, draining its input and closing its windows."""

from __future__ import annotations

import json
import logging
import math
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from time import monotonic, sleep
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamgauge import storage
from streamgauge.functions.clock import from_epoch, to_epoch
from streamgauge.session import session_settings
from streamgauge.sources.feed import (
    BYTES_PER_TASK,
    MESSAGES_PER_TASK,
    SourceStream,
    Source,
    StartPosition,
    Subscription,
)
from streamgauge.streaming import sinks
from streamgauge.streaming.marks import (
    UNBOUNDED_WATERMARK_DELAY,
    WatermarkMarkers,
    has_reached_end_marker,
)
from streamgauge.streaming.progress_log import ProgressLog
from streamgauge.streaming.tuning import build_stream_settings

_log = logging.getLogger(__name__)

StopCondition = Literal["stopped", "drained", "closed"]

_POLL_SECONDS = 0.25
_LAST_BATCH_TIMEOUT_SECONDS = 60
# Spark's watermark starts at the epoch and drops earlier rows. Event times are therefore shifted
# forward by about this much while in the state store, which moves year 1 past 1970.
_TIME_SHIFT_SECONDS = 62_200_000_000


@dataclass(frozen=True)
class Trigger:
    """A job's trigger interval and stop condition.

    ``every`` is the interval between micro-batches, which otherwise run back to back.
    ``continuous`` is the checkpoint interval for continuous processing. ``until`` is one of:

    - ``stopped``: return immediately and run until the caller stops the query.
    - ``drained``: process the backlog and stop. Open windows stay open for the next run.
    - ``closed``: process the backlog, then emit all open windows. This ends the job permanently.
    """

    every: str | None = None
    continuous: str | None = None
    until: StopCondition = "stopped"

    def __post_init__(self) -> None:
        if self.until not in get_args(StopCondition):
            raise ValueError(f"until is stopped, drained or closed, not {self.until!r}")
        if self.continuous and (self.every or self.until != "stopped"):
            raise ValueError(
                "continuous processing has no batches and runs until it is stopped"
            )

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Set this trigger on a writer."""
        if self.continuous:
            return writer.trigger(continuous=self.continuous)
        if self.every or self.until == "stopped":
            return writer.trigger(processingTime=self.every or "0 seconds")
        return writer.trigger(availableNow=True)


LIVE = Trigger()
EVERY_100_MS = Trigger(every="100 milliseconds")
CONTINUOUS = Trigger(continuous="1 second")
DRAIN = Trigger(until="drained")
DRAIN_AND_CLOSE = Trigger(until="closed")


@dataclass(frozen=True)
class Job:
    """A started streaming query and a function that reads its output so far."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def stop_when(
        self, is_done: Callable[[], bool], timeout_seconds: float = math.inf
    ) -> None:
        """Wait until ``is_done`` returns true, then stop the job. Also stop on error or timeout."""
        deadline = monotonic() + timeout_seconds
        try:
            while not self.query.awaitTermination(_POLL_SECONDS) and not is_done():
                if monotonic() > deadline:
                    raise TimeoutError(
                        f"the job was not done after {timeout_seconds} seconds"
                    )
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop the job between two micro-batches, if the one that is running ends soon."""
        query = self.query
        deadline = monotonic() + _LAST_BATCH_TIMEOUT_SECONDS

        def is_busy() -> bool:
            status = query.status
            return (
                query.isActive
                and status["isTriggerActive"]
                and status["isDataAvailable"]
            )

        def get_last_progress_ts() -> str | None:
            return report.timestamp if (report := query.lastProgress) else None

        initial_ts = get_last_progress_ts()
        while (
            is_busy()
            and get_last_progress_ts() == initial_ts
            and monotonic() < deadline
        ):
            sleep(0.002)
        query.stop()
        for thread in threading.enumerate():
            if thread.name == query.name:
                thread.join()


class StreamRun:
    """Builds and runs one streaming query, with its checkpoint inside the job's directory.

    Keeping checkpoint and output together means that neither can be reused without the other.
    """

    def __init__(self, spark: SparkSession, folder: str, trigger: Trigger = LIVE):
        self.spark = spark
        self.folder = folder
        self.trigger = trigger
        self._checkpoint = f"{folder}/_checkpoint"
        self._feeds: list[SourceStream] = []
        self._useful_tasks = 0.0
        self._marks: WatermarkMarkers | None = None
        self._ahead_us = 0

    def read(
        self,
        source: Source,
        start: StartPosition = "earliest",
        group: str | None = None,
        max_per_trigger: int | None = None,
        order_by: Sequence[str] = (),
        min_batches: int = 1,
    ) -> DataFrame:
        """Open a source for this query; see :class:`Subscription` for the options."""
        is_continuous = self.trigger.continuous is not None
        subscription = Subscription(
            start, group, max_per_trigger, is_continuous, order_by, min_batches
        )
        stream = source.open(
            self.spark, self.source_state(len(self._feeds)), subscription
        )
        if is_continuous and not stream.live:
            raise ValueError(
                f"a {type(source).__name__} can only be read in micro-batches"
            )
        self._feeds.append(stream)
        if max_per_trigger:
            self._useful_tasks += max_per_trigger / MESSAGES_PER_TASK
        elif self.trigger.until == "closed" and stream.stored_bytes is not None:
            self._useful_tasks += stream.stored_bytes / BYTES_PER_TASK
        else:
            self._useful_tasks = math.inf
        return stream.rows

    def source_state(self, index: int = 0) -> str:
        """Return the directory where a source persists its state across restarts."""
        return f"{self._checkpoint}/source-{index}"

    def windowed(
        self,
        df: DataFrame,
        time: str,
        transform: Callable[[DataFrame], DataFrame],
        seconds: int = 1,
        lateness: str | None = None,
        heartbeat: bool = False,
    ) -> DataFrame:
        """Apply a stateful ``transform`` whose windows over ``time`` are aligned to ``seconds``.

        A window closes once a row is ``lateness`` past its end, after which late rows are dropped.
        Without ``lateness`` nothing is dropped: windows close immediately if the source is ordered
        by ``time``, and otherwise at the end of input.

        With ``heartbeat``, wall-clock time also closes windows, even while the stream is idle. It
        is always enabled when ``time`` is the ingestion time of a live source. All timestamp
        columns returned by ``transform`` must be derived from ``time``.
        """
        result_df = transform(self.watermark(df, time, seconds, lateness, heartbeat))
        timestamp_cols = [
            name for name, dtype in result_df.dtypes if dtype == "timestamp"
        ]
        return _shift_timestamps(result_df, timestamp_cols, -self._ahead_us)

    def watermark(
        self,
        df: DataFrame,
        time: str,
        seconds: int = 1,
        lateness: str | None = None,
        heartbeat: bool = False,
    ) -> DataFrame:
        """Apply the time shift and watermark of :meth:`windowed`, without shifting back.

        Use this for transforms that do not return timestamps derived from ``time``.
        """
        self._marks = self._marks or WatermarkMarkers(
            self.spark, f"{self._checkpoint}/end-of-input"
        )
        heartbeat |= all(
            stream.live and stream.ordered_by == time for stream in self._feeds
        )
        self._ahead_us = (
            0
            if heartbeat
            else math.ceil(_TIME_SHIFT_SECONDS / seconds) * seconds * 10**6
        )
        wait_for_end = self.waits_for_the_end(time, lateness)
        delay = (
            UNBOUNDED_WATERMARK_DELAY if wait_for_end else lateness or "1 millisecond"
        )
        return self._marks.watermark(
            _shift_timestamps(df, [time], self._ahead_us), time, delay, heartbeat
        )

    def waits_for_the_end(self, time: str, lateness: str | None) -> bool:
        """Return whether windows must stay open until the end of input to avoid dropping rows."""
        if lateness or len(self._feeds) == 1 and self._feeds[0].ordered_by == time:
            return False
        if self.trigger.until == "stopped":
            raise ValueError(
                f"the source is not ordered by {time}: a live job needs a lateness"
            )
        return True

    def closed_until_ms(self, batch_id: int) -> int:
        """Read a batch's watermark in epoch ms from the offset log, undoing the time shift."""
        entry = storage.read_text(
            self.spark, f"{self._checkpoint}/query/offsets/{batch_id}"
        )
        return (
            json.loads(entry.splitlines()[1])["batchWatermarkMs"]
            - self._ahead_us // 1000
        )

    def start(
        self,
        df: DataFrame,
        sink: sinks.Sink,
        output_mode: str = "append",
        progress: ProgressLog | None = None,
    ) -> StreamingQuery:
        """Start the query and block until it finishes, unless the trigger runs until stopped."""
        should_close = self._marks is not None and self.trigger.until == "closed"
        if self._marks and not should_close and self._marks.end_was_sent():
            raise ValueError(f"the windows in {self.folder} were closed for good")
        writer = sink(self.trigger.apply(df.writeStream.outputMode(output_mode)))
        writer = writer.option("checkpointLocation", f"{self._checkpoint}/query")
        return (
            self._run_to_close(writer, progress)
            if should_close
            else self._run(writer, progress)
        )

    def to_table(self, df: DataFrame, table_name: str) -> Job:
        """Start the query, appending each row exactly once to a table in the job's directory."""
        path = f"{self.folder}/{table_name}"
        query = self.start(df, sinks.files(path))
        return Job(
            query, lambda: storage.read_folder(self.spark, path, df.schema.toDDL())
        )

    def spool(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        table_name: str,
    ) -> Job:
        """Stage rows as files, then apply ``transform`` and write the result at the end of input.

        Use this for transforms that would otherwise hold every row in the state store until then.
        """
        path = f"{self.folder}/{table_name}"
        output_exists = storage.exists(self.spark, path)
        should_close = self.trigger.until == "closed"
        if output_exists and not should_close:
            raise ValueError(f"the windows in {self.folder} were closed for good")
        staging_job = self.to_table(df, "waiting")
        result_df = transform(staging_job.result())
        if should_close and not output_exists:
            storage.write_whole(result_df, path)
        return Job(
            staging_job.query,
            lambda: storage.read_folder(self.spark, path, result_df.schema),
        )

    def _run_to_close(
        self, writer: DataStreamWriter, progress: ProgressLog | None
    ) -> StreamingQuery:
        def run_with_end_marker() -> StreamingQuery:
            self._marks.send_end()
            return self._run_once(writer, progress)

        if not all(stream.in_one_batch for stream in self._feeds):
            self._run(writer, progress)
        query = run_with_end_marker()
        # Windows are emitted one batch after the marker. Some sources need a second run for that.
        return query if has_reached_end_marker(query) else run_with_end_marker()

    def _run(
        self, writer: DataStreamWriter, progress: ProgressLog | None
    ) -> StreamingQuery:
        query = self._run_once(writer, progress)
        if self.trigger.until != "stopped":
            while self._refill(None):
                query = self._run_once(writer, progress)
        elif any(stream.refill for stream in self._feeds):
            # Name the thread after the query so Job.stop can find and join it.
            threading.Thread(
                None, self._keep_filled, query.name, [query], daemon=True
            ).start()
        return query

    def _refill(self, query: StreamingQuery | None) -> bool:
        return sum(stream.refill(query) for stream in self._feeds if stream.refill) > 0

    def _keep_filled(self, query: StreamingQuery) -> None:
        while query.isActive:
            try:
                self._refill(query)
            except Exception:
                _log.exception(
                    "input for %s could not be staged; trying again", self.folder
                )
            sleep(_POLL_SECONDS)

    def _run_once(
        self, writer: DataStreamWriter, progress: ProgressLog | None
    ) -> StreamingQuery:
        query_name = f"streamgauge_{uuid.uuid4().hex}"
        long_running = self.trigger.until == "stopped"
        settings = build_stream_settings(
            self.spark, self._checkpoint, self._useful_tasks, long_running
        )
        if progress:
            progress.follow(query_name)
        try:
            with session_settings(self.spark, settings):
                query = writer.queryName(query_name).start()
        except Exception:
            if progress:
                progress.detach()
            raise
        if not long_running:
            self._drain(query)
            if progress:
                progress.wait()
        return query

    def _drain(self, query: StreamingQuery) -> None:
        try:
            if self.trigger.every:
                query.processAllAvailable()
            else:
                query.awaitTermination()
        finally:
            query.stop()
        if self._marks is not None and any(
            operator.numRowsDroppedByWatermark
            for report in query.recentProgress
            for operator in report.stateOperators
        ):
            _log.warning(
                "rows came too late for their windows and were dropped in %s",
                self.folder,
            )


def _shift_timestamps(
    df: DataFrame, columns: Sequence[str], offset_us: int
) -> DataFrame:
    if not offset_us:
        return df
    return df.withColumns(
        {c: from_epoch(to_epoch(c, "us") + offset_us, "us") for c in columns}
    )
