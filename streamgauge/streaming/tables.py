"""Tables of plain files that micro-batches keep up to date. A repeated batch changes nothing.

Nothing is rewritten in place, so a write costs what the batch changed and not what the table holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    max_by,
    rand,
    struct,
    when,
    xxhash64,
)

from streamgauge import storage
from streamgauge.functions.clock import from_epoch, to_epoch, utc_date
from streamgauge.streaming import sinks, tuning

KEPT_SNAPSHOTS = 16
_MANY_DAYS = 7
_MAX_STRETCHES = 32
_MANY_COPIES = 50_000
_SAMPLED_SHARE = 0.001


@dataclass(frozen=True)
class BatchTable:
    """An append-only table of ``batch=N`` partitions, each written atomically."""

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch unless it already exists."""
        if not storage.exists(self.spark, self._folder(batch_id)):
            storage.write_whole(rows, self._folder(batch_id), self.file_format)

    def sink(self, show: bool = False, snapshots: bool = False) -> sinks.Sink:
        """Return a sink that writes each batch directly from its tasks, and prints it if ``show``.

        Set ``snapshots`` if each batch is a complete result; a run then retains only its last few.
        """
        write = (
            storage.RotatingFolderWriter(KEPT_SNAPSHOTS).write
            if snapshots
            else storage.write_whole
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if storage.exists(self.spark, self._folder(batch_id)):
                # Spark commits a batch's state only once all of its rows have been read.
                batch_df.count()
            else:
                write(batch_df, self._folder(batch_id), self.file_format)

        if show:
            return sinks.foreach_batch_sink(write_batch, sinks.print_table)
        return lambda writer: writer.foreachBatch(write_batch)

    def batch_ids(self) -> list[int]:
        """Return the stored batch IDs in ascending order."""
        names = storage.list_names(self.spark, self.path, "batch=*")
        return sorted(int(name.removeprefix("batch=")) for name in names)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.read_numbered(batch_ids).drop("batch")

    def read_numbered(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the ``batch`` partition column."""
        schema = f"{self.schema}, batch bigint"
        folders = [
            self._folder(n)
            for n in (self.batch_ids() if batch_ids is None else batch_ids)
        ]
        if not folders:
            return storage.empty_dataframe(self.spark, schema)
        return self.spark.read.load(
            folders, self.file_format, schema, basePath=self.path
        )

    def latest(self) -> DataFrame:
        """Read the latest batch, which is the full result of a query in complete output mode."""
        return self.read(self.batch_ids()[-1:])

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class UpsertTable:
    """A merge-on-read table with one row per key, updated by upserting batches.

    Changes are appended and reads return the latest row per key. A full snapshot is written every
    ``snapshot_every`` batches, so reads only need the latest snapshot and the changes after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self.snapshots = BatchTable(spark, f"{path}/snapshots", schema)
        self._keys = keys
        self._snapshot_every = snapshot_every

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, which must contain at most one row per key."""
        self.changes.write(rows, batch_id)
        _, change_ids = self._current_batches()
        if len(change_ids) >= self._snapshot_every:
            self.snapshots.write(self.read(), change_ids[-1])

    def read(self) -> DataFrame:
        """Return the latest row per key. Filters on key columns are pushed down to the scan."""
        snapshot_ids, change_ids = self._current_batches()
        versions_df = self.changes.read_numbered(change_ids)
        if snapshot_ids:
            versions_df = versions_df.unionByName(
                self.snapshots.read_numbered(snapshot_ids)
            )
        columns = versions_df.columns[:-1]
        if len(snapshot_ids) + len(change_ids) > 1:
            latest_values = (
                max_by(c, "batch").alias(c) for c in columns if c not in self._keys
            )
            versions_df = versions_df.groupBy(*self._keys).agg(*latest_values)
        return versions_df.select(*columns)

    def _current_batches(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self.snapshots.batch_ids()[-1:]
        return snapshot_ids, [
            n for n in self.changes.batch_ids() if n > max(snapshot_ids, default=-1)
        ]


@dataclass(frozen=True)
class DistinctTable:
    """An append-only table deduplicated by key and partitioned by the UTC date of ``time``.

    ``time`` must be part of the key. Arbitrarily late duplicates can then be detected by scanning
    stored rows in the batch's time span, which avoids unbounded streaming state.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    time: str
    date: str
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"

    def add(
        self, rows: DataFrame, pick: Callable[[DataFrame], DataFrame] | None = None
    ) -> TimeSpan:
        """Append rows whose keys are not yet stored, and return the time span of all input rows.

        Input keys must be unique unless ``pick`` is given to deduplicate them. Shuffle parallelism
        depends on the size of the input and of the keys already stored in its time span.
        """
        span = self._measure(rows)
        if not span.days:
            return span
        size_bytes = sum(day.size for day in span.days)
        if pick:
            is_small = size_bytes <= tuning.SORTED_BYTES_PER_TASK
            hot_key_hashes = [key_hash for day in span.days for key_hash in day.crowded]
            rows = (
                pick(rows)
                if is_small
                else self._pick_after_shuffle(rows, pick, hot_key_hashes)
            )
        if storage.exists(self.spark, self.path):
            existing_df = self.read().filter(
                span.covers(self.time) & span.covers_date(self.date)
            )
            size_bytes += existing_df.agg(
                tuning.estimate_size_bytes(existing_df.select(*self.keys))
            ).first()[0]
            # A struct key makes the join null-safe, unlike plain columns. The leading hash
            # short-circuits nearly every comparison.
            join_key = struct(xxhash64(*self.keys), *self.keys).alias("_key")
            rows = (
                rows.select("*", join_key)
                .join(existing_df.select(join_key), "_key", "left_anti")
                .drop("_key")
            )
        partition_cols = [*self.partition_by, self.date]
        rows = rows.withColumn(self.date, utc_date(self.time))
        if len(span.stretches) > _MANY_DAYS:
            # Rebalance to avoid writing a small file from every task to every date partition.
            rows = rows.hint("rebalance", *partition_cols)
        options = sinks.JSON_OPTIONS if self.file_format == "json" else {}
        writer = storage.append_writer(rows).partitionBy(*partition_cols)
        with tuning.shuffles_for(rows, size_bytes):
            writer.save(self.path, self.file_format, **options)
        return span

    def read(self) -> DataFrame:
        """Read all rows, including the date partition column."""
        schema = f"{self.schema}, {self.date} date"
        df = storage.read_folder(self.spark, self.path, schema, self.file_format)
        # Empty-string partition values are read back as null, so restore them.
        return df.fillna("", list(self.partition_by))

    def _measure(self, rows: DataFrame) -> TimeSpan:
        """Compute a batch's time span, daily ``size`` and daily hot keys in a single pass.

        Hot keys are detected by sampling, and their hashes are returned in each day's ``crowded``.
        """
        sampled_key = when(rand(seed=0) < _SAMPLED_SHARE, xxhash64(*self.keys))
        # Each sampled key gets its own group; unsampled rows share one group per day.
        key_stats_df = (
            rows.withColumn("_key", sampled_key)
            .groupBy(utc_date(self.time), "_key")
            .agg(
                F.min(self.time).alias("first"),
                F.max(self.time).alias("last"),
                count("*").alias("copies"),
                tuning.estimate_size_bytes(rows).alias("size"),
            )
        )
        is_hot_key = col("copies") >= _MANY_COPIES * _SAMPLED_SHARE
        hot_key_hashes = collect_list(when(is_hot_key, col("_key")))
        return TimeSpan.of(
            key_stats_df,
            "first",
            until="last",
            size=F.sum("size"),
            crowded=hot_key_hashes,
        )

    def _pick_after_shuffle(
        self,
        rows: DataFrame,
        pick: Callable[[DataFrame], DataFrame],
        crowded: list[int],
    ) -> DataFrame:
        """Apply ``pick`` without first sorting each input split, which may decompress to gigabytes.

        Only hot keys, whose hashes are in ``crowded``, are deduplicated before the shuffle to avoid
        skew. Either way every row is read, and the result is the same.
        """
        is_hot_key = xxhash64(*self.keys).isin(crowded) if crowded else lit(False)
        non_skewed_df = rows.filter(~is_hot_key).repartition(*self.keys)
        return pick(non_skewed_df).unionByName(pick(rows.filter(is_hot_key)))


@dataclass(frozen=True)
class TimeSpan:
    """The time ranges covered by a batch, used to build literal predicates for file pruning.

    Each day with data has its own min-to-max range in microseconds, so one old row does not force
    a scan of every day in between. If there are too many ranges, the closest ones are merged.
    """

    stretches: tuple[tuple[int, int], ...]
    days: Sequence[Row] = ()

    @classmethod
    def of(
        cls, rows: DataFrame, time: str, until: str | None = None, **aggregates: Column
    ) -> TimeSpan:
        """Compute the span of the ``time`` column, or from ``time`` to the ``until`` column.

        Empty input gives an empty span. Extra ``aggregates`` are computed in the same pass and
        stored in ``days``, which has one row per day plus one for any null timestamps.
        """
        bounds = {
            "first": to_epoch(F.min(time), "us"),
            "last": to_epoch(F.max(until or time), "us"),
        }
        agg_exprs = (
            column.alias(name) for name, column in (bounds | aggregates).items()
        )
        daily_stats = (
            rows.groupBy(utc_date(time).alias("day"))
            .agg(*agg_exprs)
            .drop("day")
            .collect()
        )
        ranges = sorted(
            (day.first, day.last) for day in daily_stats if day.first is not None
        )
        indices_by_gap = sorted(
            range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
        )
        splits = (
            [0, *sorted(indices_by_gap[: _MAX_STRETCHES - 1]), len(ranges)]
            if ranges
            else []
        )
        return cls(
            tuple((ranges[a][0], ranges[b - 1][1]) for a, b in zip(splits, splits[1:])),
            daily_stats,
        )

    def covers(self, time: str) -> Column:
        """Return a predicate for whether the ``time`` column falls within the span."""
        return self._any(col(time), lambda ts: ts)

    def covers_date(self, date: str) -> Column:
        """Return a predicate for whether the UTC ``date`` column overlaps the span."""
        return self._any(col(date), utc_date)

    def _any(self, column: Column, convert: Callable[[Column], Column]) -> Column:
        predicates = (
            column.between(
                *(convert(from_epoch(lit(bound), "us")) for bound in time_range)
            )
            for time_range in self.stretches
        )
        return reduce(lambda acc, predicate: acc | predicate, predicates, lit(False))
