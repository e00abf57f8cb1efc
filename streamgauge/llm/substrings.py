"""Exact substring deduplication: remove repeated word sequences using an FM-index per shard.

Querying every shard with every document would take quadratic time, so data is sharded by content.
The *anchor* (minimizer) of a word window is the minimum hash of its shorter n-grams. Consecutive
windows sharing an anchor form a *passage*, which is routed to that anchor's shard. Identical
windows have the same anchor, so they are always co-located. Each shard indexes its passages, runs
a backward search for them, and reports the windows whose match length reaches the threshold.

Three optimizations reduce shard size and skew without losing matches. Passages with a unique anchor
are filtered out. Duplicate passages are indexed and searched once. Windows with a very frequent
anchor (a hot key) are routed individually by their own hash.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from streamgauge.llm.arrays import (
    MULTIPLIERS,
    sizes_to_offsets,
    hash_ngrams,
    hash_words,
    to_list_array,
    segment_ids,
    concat_ranges,
    run_start_mask,
    slices_by_size,
    split_words,
)
from streamgauge.llm.blocks import Block, CountLookup, TextBlocks
from streamgauge.llm.fm_index import FMIndex

FREQUENT_ANCHOR = 512
_SHARDS_PER_BLOCK = 3
# A passage's matching windows are encoded as a single integer bitmask.
_MAX_WINDOWS = 32
_CONTENT = ["shard", "head", "tail", "n_words"]
_COPY_SCHEMA = "shard bigint, head bigint, tail bigint, n_words bigint, doc_id bigint, start bigint"
_PASSAGE_SCHEMA = f"{_COPY_SCHEMA}, copies bigint, text string"
_MATCH_SCHEMA = f"{_COPY_SCHEMA}, repeated bigint, preceded bigint"
_RESULT_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>, text string"""


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove repeated word sequences from each document, keeping the first occurrence.

    Text is split on ASCII whitespace. A word is removed if it is in a sequence of ``window`` words
    that also starts earlier, in the same document or one with a smaller id. Matches are evaluated
    against the original input. Texts shorter than a window keep all their words, and duplicate
    input rows do not count as repeats of each other.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (zero-based, half-open word
    intervals) and ``text`` (the remaining words joined by single spaces).
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = TextBlocks(docs)
    n_shards = blocks.count * _SHARDS_PER_BLOCK
    candidates = blocks.with_counts(
        lambda block: _anchored_windows(block.texts, window).passage_anchors(),
        lambda block, count_lookup: _find_candidate_passages(
            block, count_lookup, window, n_shards
        ),
        _COPY_SCHEMA,
    )
    passages = candidates.groupBy(_CONTENT).agg(
        F.min(struct("doc_id", "start")).alias("first"), count("*").alias("copies")
    )
    passages = blocks.combine(
        passages.select(*_CONTENT, "first.*", "copies"), _with_text, _PASSAGE_SCHEMA
    )
    matches = passages.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, window), _MATCH_SCHEMA
    )
    matches = matches.withColumnsRenamed({"doc_id": "first_id", "start": "first_start"})
    is_first = (col("doc_id") == col("first_id")) & (col("start") == col("first_start"))
    window_bitmask = when(is_first, col("preceded")).otherwise(col("repeated"))
    repeats = candidates.join(matches.hint("merge"), _CONTENT)
    return blocks.combine(
        repeats.select("doc_id", "start", window_bitmask.alias("windows")),
        lambda block, rows: _remove_repeated_spans(block, rows, window),
        _RESULT_SCHEMA,
    )


class _Windows(NamedTuple):
    """All word windows in a block. ``places`` holds their word offsets from the block start."""

    word_hashes: np.ndarray
    text_bounds: np.ndarray
    places: np.ndarray
    anchors: np.ndarray
    opens_passage: np.ndarray

    def passage_anchors(self) -> np.ndarray:
        """Return each passage's anchor, rehashed because minimum hashes are not uniform."""
        return hash_ngrams(self.anchors[self.opens_passage], 1)


def _anchored_windows(texts: pa.Array, window: int) -> _Windows:
    words, bounds = split_words(texts)
    hashes = hash_words(words)
    ngrams_per_window = min(_MAX_WINDOWS, math.ceil(0.65 * window))
    ngram_hashes = hash_ngrams(hashes, window - ngrams_per_window + 1)
    n_windows = max(0, len(hashes) - window + 1)
    anchors = ngram_hashes[:n_windows].copy()
    offsets = np.zeros(n_windows, np.int8)
    for step in range(1, ngrams_per_window):
        shifted_hashes = ngram_hashes[step : step + n_windows]
        np.putmask(offsets, shifted_hashes < anchors, step)
        np.minimum(anchors, shifted_hashes, out=anchors)
    starts = concat_ranges(bounds[:-1], np.maximum(0, np.diff(bounds) - window + 1))
    return _Windows(
        hashes,
        bounds,
        starts,
        anchors[starts],
        run_start_mask(starts + offsets[starts]),
    )


def _find_candidate_passages(
    block: Block, count_lookup: CountLookup, window: int, n_shards: int
) -> pa.Table:
    """Locate passages that may contain a repeat, each keyed by a 128-bit content hash."""
    windows = _anchored_windows(block.texts, window)
    anchors = windows.passage_anchors()
    passage_ids = np.cumsum(windows.opens_passage) - 1
    counts = count_lookup(anchors)[passage_ids]
    starts = np.flatnonzero(windows.opens_passage | (counts > FREQUENT_ANCHOR))
    n_windows = np.diff(starts, append=len(counts))[counts[starts] > 1]
    starts = starts[counts[starts] > 1]
    word_offsets = windows.places[starts]
    # A passage is shorter than two windows, so its first and last windows cover it.
    head = hash_ngrams(windows.word_hashes, window, MULTIPLIERS[0])[word_offsets]
    tail = hash_ngrams(windows.word_hashes, window, MULTIPLIERS[1])[
        word_offsets + n_windows - 1
    ]
    shard_keys = np.where(
        counts[starts] > FREQUENT_ANCHOR, head, anchors[passage_ids[starts]]
    )
    text_indices = np.searchsorted(windows.text_bounds, word_offsets, "right") - 1
    return pa.table(
        {
            "shard": (shard_keys % np.uint64(n_shards)).view(np.int64),
            "head": head.view(np.int64),
            "tail": tail.view(np.int64),
            "n_words": n_windows + window - 1,
            "doc_id": block.ids[text_indices],
            "start": word_offsets - windows.text_bounds[text_indices],
        }
    )


def _block_word_offsets(
    block: Block, text_bounds: np.ndarray, rows: pa.Table
) -> np.ndarray:
    """Convert each row's document-relative ``start`` to a block-relative word offset."""
    text_indices = np.searchsorted(block.ids, rows["doc_id"].to_numpy())
    return text_bounds[text_indices] + rows["start"].to_numpy()


def _with_text(block: Block, passages: pa.Table) -> pa.Table:
    words, bounds = split_words(block.texts)
    starts = _block_word_offsets(block, bounds, passages)
    sizes = passages["n_words"].to_numpy()
    texts = [
        _join_words(
            words.take(concat_ranges(starts[chunk], sizes[chunk])),
            sizes_to_offsets(sizes[chunk]),
        )
        for chunk in slices_by_size(8 * sizes)
    ]
    return passages.drop_columns("block").append_column(
        "text", pa.chunked_array(texts, "string")
    )


def _join_words(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(bounds, words), " ")


def _search_shard(passages: pa.Table, window: int) -> pa.Table:
    """Return the passages that contain repeats, with two window bitmasks.

    ``repeated`` flags windows that occur more than once. ``preceded`` flags windows that have an
    earlier occurrence than the one in the passage's first copy.
    """
    words, bounds = split_words(passages["text"].combine_chunks())
    sizes = np.diff(bounds)
    # Each passage is terminated by the sentinel symbol 0.
    passage_starts = bounds[:-1] + np.arange(len(passages))
    symbols = np.zeros(len(words) + len(passages), np.int64)
    symbols[concat_ranges(passage_starts, sizes)] = (
        words.dictionary_encode().indices.to_numpy() + 1
    )
    index = FMIndex(symbols, window)

    window_bounds = sizes_to_offsets(sizes - window + 1)
    passage_ids = segment_ids(window_bounds)
    offsets = np.arange(len(passage_ids)) - window_bounds[passage_ids]
    # Every passage matches itself, which only counts as a repeat if the passage has duplicates.
    min_occurrences = np.where(passages["copies"].to_numpy() > 1, 1, 2)[passage_ids]
    ends = passage_starts[passage_ids] + offsets + window - 1
    match_lengths, match_ids = index.matching_statistics(symbols, ends, min_occurrences)

    repeated = match_lengths == window
    hits = np.flatnonzero(repeated)
    doc_ids = passages["doc_id"].to_numpy()[passage_ids[hits]]
    starts = passages["start"].to_numpy()[passage_ids[hits]] + offsets[hits]
    hits = hits[np.lexsort((starts, doc_ids, match_ids[hits]))]
    preceded = repeated.copy()
    preceded[hits[run_start_mask(match_ids[hits])]] = False

    result = passages.drop_columns(["copies", "text"])
    for name, flags in (("repeated", repeated), ("preceded", preceded)):
        bitmasks = np.add.reduceat(
            flags.astype(np.int64) << offsets, window_bounds[:-1]
        )
        result = result.append_column(name, pa.array(bitmasks))
    return result.filter(pc.not_equal(result["repeated"], 0))


def _remove_repeated_spans(block: Block, repeats: pa.Table, window: int) -> pa.Table:
    words, bounds = split_words(block.texts)
    starts = _block_word_offsets(block, bounds, repeats)
    bitmasks = repeats["windows"].to_numpy()
    start_flags = np.zeros(len(words) + window, np.int32)
    for offset in range(_MAX_WINDOWS):
        start_flags[window + starts[(bitmasks >> offset) & 1 == 1] + offset] = 1
    cumulative_starts = np.cumsum(start_flags)
    is_removed = cumulative_starts[window:] > cumulative_starts[: len(words)]

    text_indices = segment_ids(bounds)
    span_starts = np.flatnonzero(run_start_mask(2 * text_indices + is_removed))
    span_ends = np.append(span_starts, len(words))[1:][is_removed[span_starts]]
    span_starts = span_starts[is_removed[span_starts]]
    text_starts = bounds[text_indices[span_starts]]
    intervals = pa.StructArray.from_arrays(
        [span_starts - text_starts, span_ends - text_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.ids,
            "n_words": np.diff(bounds),
            "n_removed": np.diff(sizes_to_offsets(is_removed)[bounds]),
            "removed": to_list_array(np.searchsorted(span_starts, bounds), intervals),
            "text": _join_words(
                words.filter(~is_removed), sizes_to_offsets(~is_removed)[bounds]
            ),
        }
    )
