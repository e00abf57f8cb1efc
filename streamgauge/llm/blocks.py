"""Partition a corpus into blocks of a few megabytes, with lookups of corpus-wide key counts."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from streamgauge.llm.arrays import sizes_to_offsets, to_list_array, run_start_mask
from streamgauge.llm.frames import texts_with_id, total_text_bytes
from streamgauge.session import register_package_by_value, task_count

BLOCK_BYTES = 4 * 1024 * 1024

CountLookup = Callable[[np.ndarray], np.ndarray]

_BLOCKS_PER_BUCKET = 3
_COUNTS_SCHEMA = "bucket bigint, block bigint, tags array<int>, counts array<smallint>"
_MAX_COUNT = np.iinfo(np.int16).max


@dataclass(frozen=True)
class Block:
    """The documents in one block, deduplicated by id and sorted in ascending id order."""

    ids: np.ndarray
    texts: pa.Array

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        """Build a block from ``rows``, keeping the first text in byte order for each id."""
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        rows = rows.filter(run_start_mask(rows["doc_id"].to_numpy()))
        return cls(rows["doc_id"].to_numpy(), rows["text"].combine_chunks())


class TextBlocks:
    """Documents hash-partitioned by id to avoid skew from any one source or duplicate group.

    All block operations within a query reuse a single shuffle of the texts.
    """

    def __init__(self, docs: DataFrame):
        register_package_by_value()
        texts = texts_with_id(docs)
        self._tasks = task_count(docs.sparkSession)
        self.count = max(self._tasks, math.ceil(total_text_bytes(texts) / BLOCK_BYTES))
        self._texts = texts.withColumn("block", self._block())

    def combine(
        self, df: DataFrame, func: Callable[[Block, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and the rows of ``df`` whose ``doc_id`` hashes to it."""
        return self._cogroup(df.withColumn("block", self._block()), func, schema)

    def with_counts(
        self,
        extract_keys: Callable[[Block], np.ndarray],
        func: Callable[[Block, CountLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and a lookup of its keys' corpus-wide counts.

        ``extract_keys`` returns a block's keys as 64-bit hashes. Each block shuffles each distinct
        key once, as a 32-bit tag within a bucket of bounded size, and receives totals only for
        repeated keys. Equal keys therefore get equal counts, and a count of 1 is exact. Hash
        collisions inflate about one count in a thousand, and counts are capped at 32,767.
        """
        num_buckets = max(self._tasks, math.ceil(self.count / _BLOCKS_PER_BUCKET))

        def encode_keys(keys: np.ndarray) -> np.ndarray:
            bucket_ids = (keys >> 32) * np.uint64(num_buckets) >> 32
            return (bucket_ids << 32 | keys & 0xFFFFFFFF).view(np.int64)

        def count_block_keys(rows: pa.Table) -> pa.Table:
            codes, counts = np.unique(
                encode_keys(extract_keys(Block.of(rows))), return_counts=True
            )
            bucket_starts = np.flatnonzero(run_start_mask(codes >> 32))
            block_ids = np.full(len(bucket_starts), rows["block"][0].as_py())
            offsets = np.append(bucket_starts, len(codes))
            return _pack_counts(
                codes[bucket_starts] >> 32, block_ids, offsets, codes, counts
            )

        def apply_with_counts(block: Block, totals: pa.Table) -> pa.Table:
            totals = totals.sort_by("bucket")
            offsets, tags, counts = _unpack_counts(totals)
            repeated_codes = np.repeat(
                totals["bucket"].to_numpy() << 32, np.diff(offsets)
            ) | tags.view("u4")

            def lookup_counts(keys: np.ndarray) -> np.ndarray:
                indices = pc.index_in(encode_keys(keys), pa.array(repeated_codes))
                return pc.take(counts, indices).fill_null(1).to_numpy()

            return func(block, lookup_counts)

        partial_counts = self._texts.groupBy("block").applyInArrow(
            count_block_keys, _COUNTS_SCHEMA
        )
        totals = partial_counts.groupBy("bucket").applyInArrow(
            _count_repeated_keys, _COUNTS_SCHEMA
        )
        return self._cogroup(totals, apply_with_counts, schema)

    def _block(self) -> Column:
        return pmod(xxhash64("doc_id"), lit(self.count))

    def _cogroup(
        self, df: DataFrame, func: Callable[[Block, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = self._texts.groupBy("block").cogroup(df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda texts, rows: func(Block.of(texts), rows), schema
        )


def _count_repeated_keys(questions: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return, per block, the key totals greater than 1."""
    offsets, tags, counts = _unpack_counts(questions)
    # Packing each tag and its index into one integer and sorting is much faster than argsort.
    packed = np.sort(tags.astype(np.int64) << 32 | np.arange(len(tags)))
    indices = packed.astype(np.uint32)
    group_ids = np.cumsum(run_start_mask(packed >> 32), dtype="i4")
    totals = np.empty(len(tags), np.float32)
    totals[indices] = np.bincount(group_ids, counts[indices])[group_ids]
    is_repeated = totals > 1
    offsets = sizes_to_offsets(is_repeated)[offsets]
    result = _pack_counts(
        questions["bucket"],
        questions["block"],
        offsets,
        tags[is_repeated],
        totals[is_repeated],
    )
    return result.filter(np.diff(offsets) > 0)


def _pack_counts(
    bucket_ids, block_ids, offsets: np.ndarray, tags: np.ndarray, counts: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "bucket": bucket_ids,
            "block": block_ids,
            "tags": to_list_array(offsets, tags.astype(np.int32)),
            "counts": to_list_array(
                offsets, np.minimum(counts, _MAX_COUNT).astype(np.int16)
            ),
        }
    )


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tags = table["tags"].combine_chunks()
    counts = table["counts"].combine_chunks()
    offsets = sizes_to_offsets(tags.value_lengths().to_numpy())
    return offsets, tags.flatten().to_numpy(), counts.flatten().to_numpy()
