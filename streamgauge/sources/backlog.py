"""Stream a growing directory in micro-batches of a given size or sort order.

Spark's file source reads whole files, oldest first. Each set of newly discovered files (a
*delivery*) is therefore rewritten into a fixed number of files per batch, with increasing
modification times.
"""

from __future__ import annotations

import json
import math
import re
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from streamgauge import storage
from streamgauge.functions.numbers import integer_divide, floor_to
from streamgauge.operators.ordered import (
    count_before,
    with_running_aggregates,
    sum_before,
)
from streamgauge.operators.spreading import replicate_rows
from streamgauge.schemas import MESSAGE_SCHEMA, MESSAGE_ID
from streamgauge.session import task_count
from streamgauge.sources.feed import MESSAGES_PER_TASK, SourceStream, read_file_stream

BATCHES_AHEAD = 64
_RANGES_PER_BATCH = 32
_RANGE = ["partition_id", "offset_range"]


class Backlog(ABC):
    """Stages the files at ``path`` as batches in ``folder``, persisting progress for restarts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        folder: str,
        files: int,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.folder = folder
        storage.make_folder(spark, f"{folder}/staged")
        manifests = sorted(
            storage.list_names(spark, folder, "delivery-*/about.json"), key=number_in
        )
        self.deliveries = [
            json.loads(storage.read_text(spark, f"{folder}/{m}")) for m in manifests
        ]
        self.files_per_batch = (
            self.deliveries[0]["files_per_batch"] if manifests else files
        )
        staged_dirs = storage.list_names(spark, f"{folder}/staged", "until-*")
        self._staged = max(map(number_in, staged_dirs), default=0)

    def refill(self, query: StreamingQuery | None = None) -> bool:
        """Stage more batches unless ``query`` has enough queued. Return whether any were staged."""
        if query and self._staged - self._admitted_by(query) > BATCHES_AHEAD // 4:
            return False
        if self._staged == self._planned():
            self._take_delivery()
        if self._staged == self._planned():
            return False
        delivery = self.deliveries[-1]
        temp_dir = storage.new_staging_path(f"{self.folder}/staged")
        num_batches, staged_files = self.stage(
            delivery, self._staged - delivery["first_batch"], temp_dir
        )
        for index in range(num_batches * self.files_per_batch):
            if index not in staged_files:
                staged_files[index] = f"empty-{index}"
                storage.write_text(self.spark, f"{temp_dir}/{staged_files[index]}", "")
        enqueue_files(
            self.spark,
            (f"{temp_dir}/{staged_files[index]}" for index in sorted(staged_files)),
        )
        storage.publish(
            self.spark,
            temp_dir,
            f"{self.folder}/staged/until-{self._staged + num_batches}",
        )
        self._staged += num_batches
        return True

    @abstractmethod
    def plan(self, files: list[str], output_dir: str) -> dict:
        """Return the metadata to persist for a delivery, including its number of ``batches``."""

    @abstractmethod
    def stage(
        self, delivery: dict, start_batch: int, output_dir: str
    ) -> tuple[int, dict[int, str]]:
        """Write batches from ``start_batch`` on. Return the batch count and file names by index."""

    def read(self, files: Iterable[str]) -> DataFrame:
        """Read the given source files."""
        return storage.read_files(self.spark, self.path, files, self.schema)

    def stream(self, schema: StructType | str) -> DataFrame:
        """Stage the initial batches and return a stream over the staged files."""
        self.refill()
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
        }
        return read_file_stream(self.spark, f"{self.folder}/staged", schema, **options)

    def _planned(self) -> int:
        return sum(
            last["first_batch"] + last["batches"] for last in self.deliveries[-1:]
        )

    def _admitted_by(self, query: StreamingQuery) -> int:
        path_suffix = "/".join(self.folder.split("/")[-2:]) + "/staged"
        progress = query.lastProgress
        for source in json.loads(progress.json)["sources"] if progress else ():
            if path_suffix in source["description"] and source["endOffset"]:
                return source["endOffset"]["logOffset"] + 1
        return 0

    def _take_delivery(self) -> None:
        seen_files = {
            file for delivery in self.deliveries for file in delivery["files"]
        }
        if new_files := sorted(
            set(storage.list_data_files(self.spark, self.path, self.schema))
            - seen_files
        ):
            name = f"delivery-{len(self.deliveries)}"
            temp_dir = storage.new_staging_path(f"{self.folder}/{name}")
            delivery = self.plan(new_files, temp_dir) | {
                "name": name,
                "files": new_files,
                "first_batch": self._planned(),
                "files_per_batch": self.files_per_batch,
            }
            storage.write_text(
                self.spark, f"{temp_dir}/about.json", json.dumps(delivery)
            )
            storage.publish(self.spark, temp_dir, f"{self.folder}/{name}")
            self.deliveries.append(delivery)


class OrderedBacklog(Backlog):
    """Streams each delivery ordered by ``order_by``, in batches of at most ``batch_bytes``.

    Data present on the first run is split into at least ``min_batches`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        folder: str,
        order_by: Sequence[str],
        min_batches: int,
        batch_bytes: int,
    ):
        super().__init__(spark, path, schema, folder, task_count(spark))
        self._order_by = order_by
        self._min_batches = min_batches
        self._batch_bytes = batch_bytes

    def feed(self) -> SourceStream:
        """Open the stream."""
        stored_bytes = storage.get_storage_usage(self.spark, self.path).size
        return SourceStream(
            self.stream(self.schema), stored_bytes=stored_bytes, refill=self.refill
        )

    def plan(self, files: list[str], output_dir: str) -> dict:
        """Compute the batch count from the bytes added since the previous delivery."""
        stored_bytes = storage.get_storage_usage(self.spark, self.path).size
        new_bytes = stored_bytes - sum(
            last["stored_bytes"] for last in self.deliveries[-1:]
        )
        min_batches = 1 if self.deliveries else self._min_batches
        return {
            "batches": max(min_batches, math.ceil(new_bytes / self._batch_bytes)),
            "stored_bytes": stored_bytes,
        }

    def stage(
        self, delivery: dict, start_batch: int, output_dir: str
    ) -> tuple[int, dict[int, str]]:
        """Write the entire delivery, range-partitioned by the sort columns."""
        num_files = delivery["batches"] * self.files_per_batch
        partitioned_df = self.read(delivery["files"]).repartitionByRange(
            num_files, *self._order_by
        )
        partitioned_df.write.parquet(output_dir)
        part_files = sorted(
            storage.list_names(self.spark, output_dir, "part-*"), key=number_in
        )
        # Low-cardinality sort keys produce fewer files, so distribute them evenly across batches.
        return delivery["batches"], {
            i * num_files // len(part_files): name for i, name in enumerate(part_files)
        }


class CappedBacklog(Backlog):
    """Streams filtered messages in per-partition offset order, at most ``cap`` offsets per batch.

    Batches are planned as offset ranges using only the partition and offset columns. Payloads are
    copied ``BATCHES_AHEAD`` batches at a time, from the files that contain those ranges. Duplicates
    of a message count once against the cap and arrive in the same batch. The cap cannot change
    across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        folder: str,
        cap: int,
        message_filter: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(
            spark, path, MESSAGE_SCHEMA, folder, math.ceil(cap / MESSAGES_PER_TASK)
        )
        self._cap, self._wanted = cap, message_filter
        if self.deliveries and self.deliveries[0]["cap"] != cap:
            raise ValueError(
                f"the backlog in {folder} was staged under another cap than {cap}"
            )

    def feed(self) -> SourceStream:
        """Open the stream."""
        df = replicate_rows(
            self.stream(f"{MESSAGE_SCHEMA}, copies bigint"),
            "copies",
            "copy",
            rebalance=False,
        )
        return SourceStream(df.drop("copies", "copy"), refill=self.refill)

    def plan(self, files: list[str], output_dir: str) -> dict:
        """Record a delivery's offset bounds and split it into batches if it exceeds the cap."""
        by_partition = self._wanted(self.read(files)).groupBy("partition_id")
        partition_stats = by_partition.agg(
            F.min("msg_offset"), F.max("msg_offset"), count("*")
        ).collect()
        delivery = {
            "cap": self._cap,
            "files": files,
            "spans": {str(row[0]): row[1:3] for row in partition_stats},
        }
        if (row_count := sum(row[3] for row in partition_stats)) <= self._cap:
            return delivery | {"batches": min(row_count, 1)}

        ranges = (
            self._new_messages(delivery)
            .groupBy(*_RANGE)
            .agg(
                count_distinct("msg_offset").alias("messages"),
                collect_set("file").alias("files"),
            )
        )
        # Interleave the offset ranges round-robin across partitions.
        ranked_ranges = with_running_aggregates(
            storage.materialize(ranges), _RANGE[:1], _RANGE[1:], turn=count_before()
        )
        interleaved_ranges = with_running_aggregates(
            ranked_ranges, [], ["turn", "partition_id"], ahead=sum_before("messages")
        )
        # Leave headroom for one range so that the last range in a batch still fits within the cap.
        batch_id = integer_divide("ahead", self._cap - self._range_width() + 1).alias(
            "batch"
        )
        interleaved_ranges.select(*_RANGE, "files", batch_id).write.parquet(
            f"{output_dir}/ranges"
        )
        last_batch = (
            self.spark.read.parquet(f"{output_dir}/ranges")
            .agg(F.max("batch"))
            .first()[0]
        )
        return delivery | {"batches": 0 if last_batch is None else last_batch + 1}

    def stage(
        self, delivery: dict, start_batch: int, output_dir: str
    ) -> tuple[int, dict[int, str]]:
        """Write the next batches as deduplicated messages with their occurrence counts."""
        num_batches = min(BATCHES_AHEAD, delivery["batches"] - start_batch)
        if delivery["batches"] == 1:
            messages = self._new_messages(delivery).withColumn("batch", lit(0))
        else:
            ranges = self.spark.read.parquet(f"{self.folder}/{delivery['name']}/ranges")
            ranges = ranges.filter(
                col("batch").between(start_batch, start_batch + num_batches - 1)
            )
            files = [
                row[0] for row in ranges.select(explode("files")).distinct().collect()
            ]
            messages = self._new_messages(delivery | {"files": files})
            messages = messages.join(ranges.drop("files"), _RANGE)
        bucket = pmod(F.hash(*MESSAGE_ID), lit(self.files_per_batch))
        bucketed_df = messages.withColumn(
            "file", (col("batch") - start_batch) * self.files_per_batch + bucket
        )
        bucketed_df = bucketed_df.drop("batch", "offset_range").repartition("file")
        deduplicated_df = bucketed_df.groupBy(*bucketed_df.columns).agg(
            count("*").alias("copies")
        )
        deduplicated_df.write.parquet(output_dir, partitionBy="file")
        part_files = storage.list_names(self.spark, output_dir, "file=*/part-*")
        return num_batches, {number_in(name): name for name in part_files}

    def _range_width(self) -> int:
        return max(1, self._cap // _RANGES_PER_BATCH)

    def _new_messages(self, delivery: dict) -> DataFrame:
        """Read a delivery, deduplicating against earlier deliveries whose offsets overlap it."""
        messages = self.read(delivery["files"]).withColumn(
            "file", col("_metadata.file_path")
        )
        offset_bounds = delivery["spans"]
        overlapping_files = [
            file
            for previous in self.deliveries
            if previous["name"] != delivery.get("name")
            and _offset_ranges_overlap(previous["spans"], offset_bounds)
            for file in previous["files"]
        ]
        if overlapping_files:
            min_offsets, max_offsets = zip(*offset_bounds.values())
            seen_messages = self.read(overlapping_files).filter(
                col("msg_offset").between(min(min_offsets), max(max_offsets))
            )
            messages = messages.join(seen_messages, list(MESSAGE_ID), "left_anti")
        offset_range = floor_to("msg_offset", self._range_width())
        return self._wanted(messages).withColumn("offset_range", offset_range)


def enqueue_files(spark: SparkSession, files: Iterable[str]) -> None:
    """Set modification times so a file stream reads these files in order, after existing ones."""
    for mtime_ms, file_path in enumerate(files, start=time.time_ns() // 1_000_000):
        storage.set_modification_time(spark, file_path, mtime_ms)


def number_in(name: str) -> int:
    """Extract the first integer from a name such as ``batch=12`` or ``part-00012-...``."""
    return int(re.search(r"\d+", name).group())


def _offset_ranges_overlap(
    left: dict[str, Sequence[int]], right: dict[str, Sequence[int]]
) -> bool:
    return any(
        left[partition][0] <= right[partition][1]
        and right[partition][0] <= left[partition][1]
        for partition in left.keys() & right.keys()
    )
