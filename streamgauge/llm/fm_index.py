"""A compressed full-text index (FM-index) over one shard, with batched pattern search."""

from __future__ import annotations

import numpy as np

from streamgauge.llm.arrays import sizes_to_offsets, run_start_mask


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words)).astype(np.uint32)

    @property
    def nbytes(self) -> int:
        """Memory usage in bytes."""
        return self._words.nbytes + self._before.nbytes

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self._before.take(word_index) + np.bitwise_count(
            self._words.take(word_index) & mask
        )


class WaveletTree:
    """A sequence that supports symbol rank queries, stored in space close to its entropy.

    A symbol's path from the root is its Shannon code, so frequent symbols have short paths. The
    bits of all nodes are stored in a single bit vector in level order.
    """

    def __init__(self, sequence: np.ndarray, frequencies: np.ndarray):
        self._depths, self._paths = _shannon_code(frequencies)
        levels, node_starts, parent_branches = [], [], []
        branch_ids = np.zeros(len(sequence), np.int64)
        n_bits = n_nodes = 0
        while len(sequence):
            # Symbols that took the same branch of the same parent are contiguous and form a node.
            is_node_start = run_start_mask(branch_ids)
            node_starts.append(n_bits + np.flatnonzero(is_node_start))
            parent_branches.append(branch_ids[is_node_start])
            bits = (self._paths << len(levels) < 0).take(sequence)
            branch_ids = 2 * (n_nodes + np.cumsum(is_node_start) - 1) + bits
            levels.append(bits)
            n_bits = n_bits + len(bits)
            n_nodes = n_nodes + len(node_starts[-1])
            active = (self._depths > len(levels)).take(sequence)
            order = np.concatenate(
                [np.flatnonzero(active & ~bits), np.flatnonzero(active & bits)]
            )
            sequence = sequence.take(order)
            branch_ids = branch_ids.take(order)
        self._bits = RankBitVector(np.concatenate(levels))
        self._starts = np.concatenate(node_starts).astype(np.uint32)
        self._ones_before = self._bits.ones_before(np.concatenate(node_starts))
        self._children = np.zeros(2 * n_nodes, np.int32)
        self._children[np.concatenate(parent_branches)[1:]] = np.arange(1, n_nodes)

    @property
    def nbytes(self) -> int:
        """Memory usage in bytes."""
        tables = (
            self._depths,
            self._paths,
            self._starts,
            self._ones_before,
            self._children,
        )
        return self._bits.nbytes + sum(table.nbytes for table in tables)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[j]`` before each position in ``positions[:, j]``."""
        order = np.argsort(self._depths.take(symbols), kind="stable")
        symbols = symbols.take(order)
        positions = positions.take(order, axis=1)
        depths = self._depths.take(symbols)
        paths = self._paths.take(symbols)
        nodes = np.zeros(len(symbols), np.int64)
        for level in range(depths.max(initial=0)):
            active = slice(np.searchsorted(depths, np.uint8(level), "right"), None)
            node = nodes[active]
            position = positions[:, active]
            bit = paths[active] << level < 0
            ones = self._bits.ones_before(self._starts.take(node) + position)
            ones -= self._ones_before.take(node)
            positions[:, active] = np.where(bit, ones, position - ones)
            nodes[active] = self._children.take(2 * node + bit)
        ranks = np.empty_like(positions)
        ranks[:, order] = positions
        return ranks


class FMIndex:
    """The Burrows-Wheeler transform of a text of symbols 0, 1, 2, ..., stored in a wavelet tree.

    A pattern maps to the suffix array range of the suffixes that start with it, one per occurrence.
    Suffixes are sorted only to a depth of ``max_pattern_length``. Neither the suffix array nor the
    text is retained. The text must end with a sentinel symbol that appears in no pattern.
    """

    def __init__(self, text: np.ndarray, max_pattern_length: int):
        frequencies = np.bincount(text)
        self._longest = max_pattern_length
        self._smaller = sizes_to_offsets(frequencies)
        self._transform = WaveletTree(
            text[_build_suffix_array(text, max_pattern_length) - 1], frequencies
        )

    @property
    def nbytes(self) -> int:
        """Memory usage in bytes."""
        return self._smaller.nbytes + self._transform.nbytes

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, min_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and id of the longest match ending at each of ``ends`` in ``query``.

        A match is a substring of up to ``max_pattern_length`` symbols that occurs in the text at
        least ``min_counts`` times. Backward search extends it by one symbol per step. Its id is the
        start of its suffix array range, which identifies the substring among those of that length.
        """
        lengths = np.zeros(len(ends), np.int64)
        match_ids = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        symbols = query[ends]
        ranges = np.stack([self._smaller[symbols], self._smaller[symbols + 1]])
        for length in range(1, self._longest + 1):
            if length > 1:
                symbols = query[ends[active] - length + 1]
                ranges = self._smaller[symbols] + self._transform.rank(symbols, ranges)
            is_match = (ranges[1] - ranges[0] >= min_counts[active]) & (
                ends[active] >= length - 1
            )
            active = active[is_match]
            ranges = ranges[:, is_match]
            lengths[active], match_ids[active] = length, ranges[0]
        return lengths, match_ids


def _shannon_code(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's code length and its code, left-aligned in a 64-bit integer."""
    total = np.maximum(1, frequencies).sum()
    lengths = np.maximum(
        1, np.ceil(np.log2(total / np.maximum(1, frequencies)))
    ).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    widths = np.uint64(1) << (64 - lengths[order]).astype(np.uint64)
    codes = np.empty(len(lengths), np.uint64)
    codes[order] = np.cumsum(widths) - widths
    return lengths, codes.view(np.int64)


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of the text's rotations, sorted by their first ``depth`` symbols."""
    ranks, sorted_depth = text.astype(np.int64), 1
    while True:
        bits_per_rank = max(1, int(ranks.max()).bit_length())
        ranks_per_key = min(63 // bits_per_rank, -(-depth // sorted_depth))
        keys = np.zeros(len(text), np.int64)
        for i in range(ranks_per_key):
            keys = keys << bits_per_rank | np.roll(ranks, -i * sorted_depth)
        order = np.argsort(keys)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1
