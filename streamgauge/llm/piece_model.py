"""SentencePiece text normalization that tracks the source offset of every output byte."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from streamgauge.llm.arrays import sizes_to_offsets, concat_ranges, run_start_mask

SPACE = 0x20
SPACE_MARK = "▁"

# Field numbers and enum values in the model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _BPE, _SPACE_AS_SUFFIX = 3, 2, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _COLLAPSE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
# Appending these fields to a model disables its character map, dummy prefix and space collapsing.
_DISABLED_NORMALIZER_SPEC = bytes(
    [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_PREFIX << 3, 0, _COLLAPSE_SPACES << 3, 0]
)
_NO_NORMALIZATION = (
    bytes([_NORMALIZER << 3 | 2, len(_DISABLED_NORMALIZER_SPEC)])
    + _DISABLED_NORMALIZER_SPEC
)


class AlignedTexts(NamedTuple):
    """Concatenated normalized texts, with byte offsets into the concatenated source texts.

    ``sources`` holds the source offset of each byte, and ``ends`` the source end offset of each text.
    """

    data: np.ndarray
    bounds: np.ndarray
    sources: np.ndarray
    ends: np.ndarray

    def keep(self, mask: np.ndarray) -> AlignedTexts:
        """Return the texts filtered to the bytes selected by ``mask``."""
        return AlignedTexts(
            self.data[mask],
            sizes_to_offsets(mask)[self.bounds],
            self.sources[mask],
            self.ends,
        )


class CharacterMap:
    """Compiled normalization rules: a double-array trie of byte strings and their replacements."""

    def __init__(self, compiled_map: bytes):
        trie_size = int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map, "<u4", trie_size // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._ends_rule = (units >> 8) & 1 == 1
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._values = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(compiled_map, np.uint8, offset=4 + trie_size)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def rewrite(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[AlignedTexts, np.ndarray]:
        """Apply the rules from left to right using longest-prefix matching.

        Also returns a mask of the source bytes whose sequence was normalized to a single space.
        """
        positions, sizes, values = self._longest_matches(data, bounds)
        # Only a match that overlaps the start of the next one can suppress other matches.
        suppressed = np.zeros(len(positions), bool)
        next_match = np.searchsorted(positions, positions + sizes)
        for match in np.flatnonzero(next_match > np.arange(len(positions)) + 1):
            if not suppressed[match]:
                suppressed[match + 1 : next_match[match]] = True
        positions = positions[~suppressed]
        sizes = sizes[~suppressed]
        values = values[~suppressed]

        starts = np.arange(len(data))
        lengths = np.ones(len(data), np.int64)
        lengths[concat_ranges(positions, sizes)] = 0
        lengths[positions] = (
            self._terminators[np.searchsorted(self._terminators, values)] - values
        )
        starts[positions] = len(data) + values
        buffer = np.concatenate([data, self._replacements])
        is_space = (lengths == 1) & (buffer[starts] == SPACE)
        is_space[concat_ranges(positions, sizes)] = np.repeat(
            is_space[positions], sizes
        )
        rewritten = buffer[concat_ranges(starts, lengths)]
        source_offsets = np.repeat(_character_starts(data), lengths)
        return (
            AlignedTexts(
                rewritten, sizes_to_offsets(lengths)[bounds], source_offsets, bounds[1:]
            ),
            is_space,
        )

    def _longest_matches(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the position, size and replacement offset of each character's longest match, if any."""
        sizes = np.zeros(len(data), np.int32)
        values = np.zeros(len(data), np.int32)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[bounds] = True
        positions = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(positions), self._children[0])
        depth = 0
        while len(positions):
            byte = data[positions + depth]
            matched = self._labels[nodes ^ byte] == byte
            positions = positions[matched]
            child_nodes = (nodes ^ byte)[matched]
            nodes = self._children[child_nodes]
            depth = depth + 1
            is_terminal = self._ends_rule[child_nodes]
            sizes[positions[is_terminal]], values[positions[is_terminal]] = (
                depth,
                self._values[nodes[is_terminal]],
            )
            in_bounds = ~is_text_start[positions + depth]
            positions = positions[in_bounds]
            nodes = nodes[in_bounds]
        positions = np.flatnonzero(sizes)
        return positions, sizes[positions], values[positions]


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model split into normalization settings and a segmenter for normalized text.

    ``by_words`` indicates that no piece crosses a word boundary, so words can be segmented
    independently.
    """

    character_map: CharacterMap | None
    dummy_prefix: bool
    collapse_spaces: bool
    by_words: bool
    segmenter: bytes

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialized model. Raises ``ValueError`` if its normalization is unsupported."""
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _fields(serialized):
            if field_number == _PIECES:
                pieces.append(dict(_fields(value)))
            elif field_number in specs:
                specs[field_number].update(_fields(value))
        trainer = specs[_TRAINER]
        normalizer = specs[_NORMALIZER]
        compiled_map = normalizer.get(_CHARACTER_MAP)
        if trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError("the model must mark spaces at the start of pieces")
        if compiled_map and any(
            piece.get(_PIECE_TYPE) == _USER_DEFINED for piece in pieces
        ):
            raise ValueError(
                "a model with a character map cannot have user-defined pieces"
            )
        vocabulary = {piece[_PIECE_TEXT].decode() for piece in pieces}
        spans_words = any(SPACE_MARK in text.lstrip(SPACE_MARK) for text in vocabulary)
        return cls(
            CharacterMap(compiled_map) if compiled_map else None,
            bool(normalizer.get(_DUMMY_PREFIX, True)),
            bool(normalizer.get(_COLLAPSE_SPACES, True)),
            trainer.get(_MODEL_TYPE) == _BPE
            and SPACE_MARK in vocabulary
            and not spans_words,
            serialized + _NO_NORMALIZATION,
        )

    def normalize(self, data: np.ndarray, bounds: np.ndarray) -> AlignedTexts:
        """Normalize concatenated texts, which must be valid UTF-8. Spaces are left unescaped."""
        if self.character_map:
            texts, is_space = self.character_map.rewrite(data, bounds)
        else:
            texts = AlignedTexts(data, bounds, _character_starts(data), bounds[1:])
            is_space = data == SPACE
        source_starts = bounds[:-1]
        non_empty = np.diff(bounds) > 0
        if self.collapse_spaces:
            texts = _strip_trailing_spaces(_collapse_spaces(texts))
            non_empty = np.diff(texts.bounds) > 0
            non_space_positions = np.append(np.flatnonzero(~is_space), len(data))
            source_starts = non_space_positions[
                np.searchsorted(non_space_positions, source_starts)
            ]
        if not self.dummy_prefix:
            return texts
        text_starts = texts.bounds[:-1][non_empty]
        return AlignedTexts(
            np.insert(texts.data, text_starts, SPACE),
            texts.bounds + sizes_to_offsets(non_empty),
            np.insert(texts.sources, text_starts, source_starts[non_empty]),
            texts.ends,
        )


def find_space_marks(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the SentencePiece space marker (U+2581) in ``data``."""
    first, second, third = SPACE_MARK.encode()
    positions = np.flatnonzero(data[:-2] == first)
    return positions[(data[positions + 1] == second) & (data[positions + 2] == third)]


def _character_starts(data: np.ndarray) -> np.ndarray:
    """Return the start offset of the UTF-8 character that contains each byte."""
    positions = np.arange(len(data), dtype=np.int32)
    positions[data & 0xC0 == 0x80] = 0
    return np.maximum.accumulate(positions)


def _collapse_spaces(texts: AlignedTexts) -> AlignedTexts:
    """Drop leading spaces and reduce each run of spaces to those from its first source character."""
    is_space = texts.data == SPACE
    is_text_start = np.zeros(len(is_space) + 1, bool)
    is_text_start[texts.bounds] = True
    is_run_start = run_start_mask(is_space) | is_text_start[:-1]
    run_starts = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
    is_redundant = is_space & (
        is_text_start[run_starts] | (texts.sources != texts.sources[run_starts])
    )
    return texts.keep(~is_redundant)


def _strip_trailing_spaces(texts: AlignedTexts) -> AlignedTexts:
    """Strip trailing spaces and space markers, moving each text's end offset back accordingly."""
    is_blank = texts.data == SPACE
    marker_positions = find_space_marks(texts.data)
    is_blank[
        concat_ranges(
            marker_positions, np.full(len(marker_positions), len(SPACE_MARK.encode()))
        )
    ] = True
    non_blank_ends = np.append(0, np.flatnonzero(~is_blank) + 1)
    trimmed_ends = non_blank_ends[
        np.searchsorted(non_blank_ends, texts.bounds[1:], "right") - 1
    ]
    trimmed_ends = np.maximum(trimmed_ends, texts.bounds[:-1])
    source_ends = np.where(
        trimmed_ends < texts.bounds[1:],
        np.append(texts.sources, 0)[trimmed_ends],
        texts.ends,
    )
    keep_mask = np.arange(len(is_blank)) < np.repeat(
        trimmed_ends, np.diff(texts.bounds)
    )
    return texts._replace(ends=source_ends).keep(keep_mask)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
