"""Store token ids as length-delimited binary records, with an index for random access.

A dataset is a folder with record files under ``shards`` and a Parquet table ``index``. The record
layout is little-endian:

    uint64 length of the payload | uint32 masked CRC-32 of that length |
    payload                      | uint32 masked CRC-32 of the payload

The payload is the document's int64 id, a uint8 with the bytes per token id, and the ids. Checksums
are masked because a CRC is weak on data that contains embedded CRCs.

Each task attempt writes its own file, and Spark commits index entries only for the successful
attempt. The index is therefore the source of truth; orphaned files from lost executors are ignored.
"""

from __future__ import annotations

import json
import math
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from tokenizers import Tokenizer

from streamgauge import storage
from streamgauge.llm.arrays import (
    WordCache,
    as_uint32_bytes,
    sizes_to_offsets,
    split_texts_at,
    encode_id_lists,
    to_list_array,
    text_slices,
    slices_by_size,
    utf8_buffers,
)
from streamgauge.llm.frames import texts_with_id, store, total_text_bytes
from streamgauge.llm.vocabularies import read_vocabulary
from streamgauge.session import register_package_by_value

INDEX_SCHEMA = """doc_id bigint, file string, offset bigint, size bigint, n_tokens bigint,
    start bigint"""

_LENGTH, _CHECKSUM, _HEADER = "<Q", "<I", "<qB"
_MASK_DELTA = 0xA282EAD8
_BYTES_PER_READ_TASK = 32 * 1024 * 1024
_OPEN_FILES = 64
_WORDS_PER_RUN = 32


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> int:
    """Return the CRC-32 of ``data``, rotated right by 15 bits and offset by a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF


def frame_record(doc_id: int, ids: np.ndarray) -> bytes:
    """Serialize a document as a record. ``ids`` must be little-endian unsigned integers."""
    payload = struct.pack(_HEADER, doc_id, ids.itemsize) + ids.tobytes()
    parts = (struct.pack(_LENGTH, len(payload)), payload)
    return b"".join(
        part + struct.pack(_CHECKSUM, masked_checksum(part)) for part in parts
    )


def read_record(file: BinaryIO) -> tuple[int, np.ndarray]:
    """Read the record at the current file position and return its document id and token ids."""

    def read_verified(size: int) -> bytes:
        data = file.read(size + struct.calcsize(_CHECKSUM))
        if data[size:] != struct.pack(_CHECKSUM, masked_checksum(data[:size])):
            raise CorruptRecordError(
                f"bad or missing checksum before byte {file.tell()}"
            )
        return data[:size]

    payload = read_verified(
        *struct.unpack(_LENGTH, read_verified(struct.calcsize(_LENGTH)))
    )
    doc_id, width = struct.unpack_from(_HEADER, payload)
    return doc_id, np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_HEADER))


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 128 * 1024 * 1024,
) -> None:
    """Tokenize each text, append ``end_id``, and write the records in ascending ``doc_id`` order.

    Each file holds the tokens for about ``shard_bytes`` of text, and file names sort in record
    order. The index stores each record's ``file``, ``offset`` and ``size`` in bytes, ``n_tokens``,
    and ``start`` (its global token offset). The index is written last and must not already exist.
    A null or empty text produces only ``end_id``, and duplicate rows are written once.
    """
    register_package_by_value()
    spark = docs.sparkSession
    if storage.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token records")
    storage.make_folder(spark, f"{folder}/shards")
    shards_uri = storage.arrow_uri(spark, f"{folder}/shards")
    definition = spark.sparkContext.broadcast(read_vocabulary(tokenizer_file).decode())

    texts = texts_with_id(docs)
    partitioned = texts.repartitionByRange(
        _tasks(spark, total_text_bytes(texts) / shard_bytes), "doc_id"
    )
    entries = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda batches: _write_shard(
            batches, TokenEncoder(definition.value), end_id, shards_uri
        ),
        INDEX_SCHEMA,
    )
    entries = store(entries, "record-entries")
    totals = entries.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    # This unpartitioned window only processes one row per file.
    preceding_tokens = F.sum("total").over(Window.orderBy("file")) - col("total")
    index = entries.join(
        totals.select("file", preceding_tokens.alias("earlier")), "file"
    )
    index = index.withColumn("start", col("start") + col("earlier"))
    storage.write_whole(index.select(*entries.columns), f"{folder}/index")


def read_token_records(
    spark: SparkSession, folder: str, seed: int | None = None, packed: bool = False
) -> DataFrame:
    """Read each record's ``doc_id``, ``start`` and ``ids``, verifying its checksums.

    If ``seed`` is set, records are returned in a seeded random order. Only the index is shuffled;
    each record is then fetched by offset. A corrupt record fails the job. If ``packed`` is set,
    ``ids`` holds little-endian uint32 bytes instead of a list.
    """
    register_package_by_value()
    shards_uri = storage.arrow_uri(spark, f"{folder}/shards")
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    sort_key = col("start") if seed is None else xxhash64(lit(seed), "doc_id")
    n_tasks = _tasks(
        spark, (index.agg(F.sum("size")).first()[0] or 0) / _BYTES_PER_READ_TASK
    )
    sorted_df = index.repartitionByRange(n_tasks, sort_key).sortWithinPartitions(
        sort_key
    )
    schema = f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
    return sorted_df.mapInArrow(
        lambda batches: _fetch_records(batches, shards_uri, packed), schema
    )


class TokenEncoder:
    """Encode texts as token ids using a ``tokenizers`` definition, without adding special tokens.

    A byte-level tokenizer never merges the end of a word with the following space or punctuation,
    so texts are split there and each distinct word is tokenized only once per task. Uncached words
    are concatenated into runs, since the library's per-input overhead exceeds the cost of a word.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_words = _preserves_word_boundaries(config)
        self._token_bytes = _token_bytes(config) if self._by_words else None
        tokenize = (
            self._tokenize if self._token_bytes is None else self._tokenize_in_runs
        )
        self._ids_of = WordCache(tokenize) if self._by_words else tokenize
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, bounds = utf8_buffers(texts)
        words = split_texts_at(data, bounds, _word_ends(data) & self._by_words)
        ids = self._ids_of(words.values)
        return (
            ids.flatten().to_numpy(),
            sizes_to_offsets(ids.value_lengths().to_numpy())[words.bounds],
        )

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        def encode(texts: list[str]) -> list[list[int]]:
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            return [encoding.ids for encoding in encodings]

        return encode_id_lists(words, encode)

    def _tokenize_in_runs(self, words: pa.Array) -> pa.ListArray:
        """Join words where the tokenizer will re-split them, then map ids back by byte offset."""
        data, bounds = utf8_buffers(words)
        starts = bounds[bounds < len(data)]
        split_mask = np.zeros(len(data), bool)
        split_mask[starts] = ~_word_ends(data)[starts] | (data[starts] != ord(" "))
        split_mask[starts[::_WORDS_PER_RUN]] = True
        ids = self._tokenize(
            split_texts_at(data, bounds[[0, -1]], split_mask).values
        ).flatten()
        byte_offsets = sizes_to_offsets(self._token_bytes[ids.to_numpy()])
        if byte_offsets[-1] != len(data):
            # Out-of-vocabulary bytes were dropped, so fall back to per-word tokenization.
            return self._tokenize(words)
        return to_list_array(np.searchsorted(byte_offsets, bounds), ids)


def _tasks(spark: SparkSession, min_tasks: float) -> int:
    """Round up to a multiple of the core count, so no core is idle in the last wave of tasks."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(min_tasks / cores))


def _preserves_word_boundaries(config: dict) -> bool:
    def is_boundary_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not is_context_sensitive and set(" \n.,").isdisjoint(token["content"])

    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(is_boundary_safe, config["added_tokens"]))
    )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each byte-level token by id, or None if lengths are not fixed."""
    model = config["model"]
    unsupported = (
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "byte_fallback",
    )
    if model.get("type") != "BPE" or any(map(model.get, unsupported)):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    for token in config["added_tokens"]:
        size = len(token["content"].encode())
        if sizes.setdefault(token["id"], size) != size:
            return None
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Flag spaces after non-whitespace, and periods, commas and newlines after an ASCII letter."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # All non-ASCII whitespace starts with the byte C2, E1, E2 or E3 in UTF-8.
    maybe_whitespace = (prev1 <= 0x20) | (prev2 == 0xC2) | (prev3 - np.uint8(0xE1) < 3)
    after_letter = (prev1 | 0x20 >= ord("a")) & (prev1 | 0x20 <= ord("z"))
    is_delimiter = (data == ord(".")) | (data == ord(",")) | (data == ord("\n"))
    return ((data == ord(" ")) & ~maybe_whitespace) | (is_delimiter & after_letter)


def _write_shard(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, end_id: int, folder: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to a file and yield index entries with file-local offsets."""
    fs, path = FileSystem.from_uri(folder)
    name = f"{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}.records"
    id_dtype = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 2**16 else "<u4"
    file, last_id, n_bytes, n_tokens = None, None, 0, 0
    with ExitStack() as stack:
        for rows in (
            batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
        ):
            file = file or stack.enter_context(fs.open_output_stream(f"{path}/{name}"))
            doc_ids = rows["doc_id"].to_pylist()
            rows = rows.filter(
                [prev != curr for prev, curr in pairwise([last_id, *doc_ids])]
            )
            ids, bounds = encoder(rows["text"])
            ids = np.insert(ids, bounds[1:], end_id).astype(id_dtype)
            bounds += np.arange(len(bounds))
            records = [
                frame_record(doc_id, ids[start:end])
                for doc_id, (start, end) in zip(
                    rows["doc_id"].to_pylist(), pairwise(bounds)
                )
            ]
            file.write(b"".join(records))
            offsets = sizes_to_offsets([len(record) for record in records])
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "file": pa.repeat(name, len(rows)),
                    "offset": n_bytes + offsets[:-1],
                    "size": np.diff(offsets),
                    "n_tokens": np.diff(bounds),
                    "start": n_tokens + bounds[:-1],
                }
            )
            last_id, n_bytes, n_tokens = (
                doc_ids[-1],
                n_bytes + offsets[-1],
                n_tokens + bounds[-1],
            )


def _fetch_records(
    batches: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    open_cached = lru_cache(_OPEN_FILES)(
        lambda name: fs.open_input_file(f"{path}/{name}")
    )

    def read_at(name: str, offset: int) -> tuple[int, np.ndarray]:
        file = open_cached(name)
        file.seek(offset)
        return read_record(file)

    for batch in batches:
        for chunk in slices_by_size(batch["size"].to_numpy()):
            entries = batch[chunk]
            records = map(
                read_at, entries["file"].to_pylist(), entries["offset"].to_pylist()
            )
            doc_ids, sequences = zip(*records)
            ids = to_list_array(
                sizes_to_offsets(list(map(len, sequences))),
                np.concatenate(sequences, dtype="i4"),
            )
            ids = as_uint32_bytes(ids) if packed else ids
            yield pa.record_batch(
                [doc_ids, entries["start"], ids], ["doc_id", "start", "ids"]
            )
