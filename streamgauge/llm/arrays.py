"""Vectorized helpers for processing text batches within a task, without per-word Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 1024 * 1024
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

_LONG_WORD_BYTES = 32
_CACHE_SLOT_BITS = 22


class Words(NamedTuple):
    """Flattened words of a text batch: text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_uint32_bytes(ids: pa.ListArray) -> pa.Array:
    """Serialize each list of ids as little-endian uint32 bytes."""
    offsets = (4 * sizes_to_offsets(ids.value_lengths().to_numpy())).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(ids.flatten().to_numpy().astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def slices_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed ``limit`` by at most their last row's size."""
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split non-null texts into contiguous slices of about ``limit`` bytes."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), limit)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_texts_at(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> Words:
    """Split texts into parts that start at each text boundary and each ``split_mask`` byte."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    part_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(part_offsets), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.large_string(), len(part_offsets) - 1, buffers)
    return Words(parts, np.searchsorted(part_offsets, offsets))


def to_python_strings(texts: pa.Array) -> list:
    """Convert to a list, 10x faster than ``to_pylist``, which builds an Arrow scalar per value."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    values = parts.flatten()
    is_nonempty = pc.binary_length(values).to_numpy() > 0
    return Words(
        values.filter(is_nonempty).cast(pa.string()),
        sizes_to_offsets(is_nonempty)[parts.offsets],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word. Short words are hashed in vectorized 8-byte steps."""
    data, offsets = utf8_buffers(words)
    sizes = np.diff(offsets)
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    masks = np.array([256**size - 1 for size in range(9)], np.uint64)
    hashes = sizes.view(np.uint64) * np.uint64(MULTIPLIERS[0])
    active = slice(None)
    for byte_pos in range(0, _LONG_WORD_BYTES, 8):
        chunk = uint64_view[offsets[:-1][active] + byte_pos] & masks.take(
            sizes[active] - byte_pos, mode="clip"
        )
        chunk ^= hashes[active]
        for multiplier in MULTIPLIERS:
            chunk *= np.uint64(multiplier)
            chunk ^= chunk >> 32
        hashes[active] = chunk
        active = np.flatnonzero(sizes > byte_pos + 8)
    hashes[active] = list(
        map(
            xxhash.xxh3_64_intdigest,
            to_python_strings(words.take(active).cast("binary")),
        )
    )
    return hashes


def hash_ngrams(
    hashes: np.ndarray, ngram_size: int, multiplier: int = MULTIPLIERS[0]
) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``ngram_size`` consecutive hashes."""
    count = max(0, len(hashes) - ngram_size + 1)
    combined = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        combined += hashes[offset : offset + count]
        combined *= np.uint64(multiplier)
    return combined ^ (combined >> np.uint64(29))


def encode_id_lists(
    texts: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    """Encode texts as token ids, in small batches to limit the Python objects held in memory."""
    list_type = pa.list_(pa.int32())
    chunks = [
        pa.array(encode(to_python_strings(texts[rows])), list_type)
        for rows in text_slices(texts, 64 * 1024)
    ]
    return pa.concat_arrays([pa.array([], list_type), *chunks])


class WordCache:
    """Memoizes a per-word function for the first distinct words seen.

    The cache is direct-mapped: a word's hash determines its only slot. If another word occupies
    that slot, the result is recomputed.
    """

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], capacity: int = 750_000
    ):
        self._function = function
        self._capacity = capacity
        # Unused slots point to the empty string at index 0.
        self._slots = np.zeros(2**_CACHE_SLOT_BITS, np.int32)
        self._words = pa.array([""])
        self._values = function(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        slots = (hash_words(words) >> (64 - _CACHE_SLOT_BITS)).view(np.int64)
        indices = self._slots.take(slots)
        misses = np.flatnonzero(pc.not_equal(self._words.take(indices), words))
        uncached = words.take(misses).dictionary_encode()
        cacheable = misses[indices[misses] == 0]
        indices[misses] = len(self._words) + uncached.indices.to_numpy()
        values = pa.concat_arrays([self._values, self._function(uncached.dictionary)])
        if len(self._words) < self._capacity:
            self._words, self._values = (
                pa.concat_arrays([self._words, uncached.dictionary]),
                values,
            )
            self._slots[slots[cacheable]] = indices[cacheable]
        return values.take(indices)
