"""SentencePiece encoding that tracks each piece's byte offsets in the source text.

Texts are normalized with the model's compiled character map, recording the source offset of each
byte. The sentencepiece library then segments the normalized words, and the piece boundaries are
mapped back to the source through that alignment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor

from streamgauge.llm.arrays import (
    WordCache,
    as_uint32_bytes,
    sizes_to_offsets,
    split_texts_at,
    encode_id_lists,
    to_list_array,
    utf8_buffers,
)
from streamgauge.llm.frames import text_udf, sanitize_text
from streamgauge.llm.piece_model import (
    SPACE,
    SPACE_MARK,
    AlignedTexts,
    PieceModel,
    find_space_marks,
)
from streamgauge.llm.vocabularies import read_vocabulary
from streamgauge.session import register_package_by_value

_ENCODING_SCHEMA = "ids array<int>, offsets array<int>"


def encode_pieces(
    docs: DataFrame, model_file: str, begin_and_end: bool = True
) -> DataFrame:
    """Add each text's token ``ids``, matching the sentencepiece library, and their ``offsets``.

    Piece ``i`` covers the UTF-8 bytes of the text from ``offsets[i]`` up to ``offsets[i + 1]``.
    The BOS and EOS tokens have empty spans, and a null or empty text has no other tokens. If one
    character produces several pieces, its bytes are assigned to the last one.
    """
    model = PieceModel.parse(read_vocabulary(model_file))
    encode_udf = text_udf(lambda: PieceEncoder(model, begin_and_end), _ENCODING_SCHEMA)
    encoded_df = docs.withColumn("ids", encode_udf(sanitize_text()))
    return encoded_df.withColumns(
        {"ids": col("ids.ids"), "offsets": col("ids.offsets")}
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    A null list decodes to an empty string, and null ids are skipped. Out-of-vocabulary ids decode
    to the unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    register_package_by_value()
    serialized = read_vocabulary(model_file)

    def decode(batch: pa.Array) -> pa.Array:
        return _decode_sequences(SentencePieceProcessor(model_proto=serialized), batch)

    ids = coalesce(col("ids").cast("array<int>"), array())
    return df.withColumn("decoded", arrow_udf(decode, "string")(ids))


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``, ``offsets`` and ``decoded`` in one pass, to inspect how a model handles a corpus.

    The columns match :func:`encode_pieces` and :func:`decode_pieces`, except that ``ids`` is a
    binary column of packed little-endian uint32 values.
    """
    serialized = read_vocabulary(model_file)
    model = PieceModel.parse(serialized)
    field_names = ["ids", "offsets", "decoded"]

    def make_batch_fn():
        encoder = PieceEncoder(model, begin_and_end=True)
        processor = SentencePieceProcessor(model_proto=serialized)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids, offsets = encoder(texts).flatten()
            columns = [as_uint32_bytes(ids), offsets, _decode_sequences(processor, ids)]
            return pa.StructArray.from_arrays(columns, field_names)

        return encode_and_decode

    result_col = text_udf(
        make_batch_fn, "ids binary, offsets array<int>, decoded string"
    )(sanitize_text())
    return docs.withColumn("ids", result_col).withColumns(
        {name: col("ids")[name] for name in field_names}
    )


class PieceEncoder:
    """Per-task batch encoder that caches the segmentation of each distinct word."""

    def __init__(self, model: PieceModel, begin_and_end: bool):
        self._model = model
        self._processor = processor = SentencePieceProcessor(
            model_proto=model.segmenter
        )
        self._frame = [processor.bos_id(), processor.eos_id()] if begin_and_end else []
        if min(self._frame, default=0) < 0:
            raise ValueError("the model has no begin or no end id")
        vocab_ids = list(range(processor.vocab_size()))
        sizes = np.fromiter(
            map(_piece_byte_length, processor.id_to_piece(vocab_ids)), np.int32
        )
        self._sizes = np.where(processor.is_byte(vocab_ids), 1, sizes)
        self._pieces_of = WordCache(self._segment) if model.by_words else self._segment

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        data, source_bounds = utf8_buffers(texts)
        normalized = _replace_space_marks(self._model.normalize(data, source_bounds))
        split_mask = (normalized.data == SPACE) & self._model.by_words
        split_mask[1:] &= normalized.data[:-1] != SPACE
        words = split_texts_at(normalized.data, normalized.bounds, split_mask)
        pieces = self._pieces_of(words.values)
        bounds = sizes_to_offsets(pieces.value_lengths().to_numpy())[words.bounds]
        ids, sizes = (field.to_numpy() for field in pieces.flatten().flatten())

        source_starts = source_bounds[:-1].astype(np.int32)
        piece_starts = normalized.sources[sizes_to_offsets(sizes)[:-1]] - np.repeat(
            source_starts, np.diff(bounds)
        )
        offsets = np.insert(piece_starts, bounds[1:], normalized.ends - source_starts)
        offset_bounds = bounds + np.arange(len(bounds))
        if self._frame:
            boundary_offsets = np.column_stack(
                [offsets[offset_bounds[:-1]], offsets[offset_bounds[1:] - 1]]
            )
            ids, bounds = _add_boundary_values(
                ids, bounds, np.tile(self._frame, len(texts))
            )
            offsets, offset_bounds = _add_boundary_values(
                offsets, offset_bounds, boundary_offsets.ravel()
            )
        columns = [to_list_array(bounds, ids), to_list_array(offset_bounds, offsets)]
        return pa.StructArray.from_arrays(columns, ["ids", "offsets"])

    def _segment(self, words: pa.Array) -> pa.ListArray:
        """Segment each normalized word, returning the id and byte length of each piece."""
        id_lists = encode_id_lists(
            words, lambda texts: self._processor.encode(texts, num_threads=1)
        )
        ids = id_lists.flatten().to_numpy()
        bounds = sizes_to_offsets(id_lists.value_lengths().to_numpy())
        sizes = self._sizes[ids]
        # The unknown piece has no fixed length, so re-encode those words as strings to measure it.
        unk_positions = np.flatnonzero(ids == self._processor.unk_id())
        for word_index in np.unique(
            np.searchsorted(bounds, unk_positions, "right") - 1
        ):
            pieces = self._processor.encode(words[word_index].as_py(), out_type=str)
            sizes[bounds[word_index] : bounds[word_index + 1]] = list(
                map(_piece_byte_length, pieces)
            )
        return to_list_array(
            bounds, pa.StructArray.from_arrays([ids, sizes], ["id", "size"])
        )


def _decode_sequences(
    processor: SentencePieceProcessor, sequences: pa.ListArray
) -> pa.Array:
    vocab_size = processor.vocab_size()
    unk_id = processor.unk_id()

    def decode_ids(ids: pa.Array) -> str:
        ids = (ids.drop_null() if ids.null_count else ids).to_numpy()
        valid_ids = np.where((ids >= 0) & (ids < vocab_size), ids, unk_id)
        return processor.decode(valid_ids.tolist()) if len(valid_ids) else ""

    return pa.array(
        (decode_ids(ids.values) for ids in sequences), pa.string(), size=len(sequences)
    )


def _piece_byte_length(piece: str) -> int:
    return len(piece.replace(SPACE_MARK, " ").encode())


def _replace_space_marks(texts: AlignedTexts) -> AlignedTexts:
    """Replace literal space markers with one-byte spaces, since pieces do not distinguish the two."""
    marker_positions = find_space_marks(texts.data)
    if not len(marker_positions):
        return texts
    data = texts.data.copy()
    keep_mask = np.ones(len(texts.data), bool)
    data[marker_positions] = SPACE
    keep_mask[marker_positions + 1] = keep_mask[marker_positions + 2] = False
    return texts._replace(data=data).keep(keep_mask)


def _add_boundary_values(
    values: np.ndarray, bounds: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Wrap each segment of ``values`` in its (prefix, suffix) pair; return the new values and bounds."""
    positions = np.column_stack([bounds[:-1], bounds[1:]]).ravel()
    return np.insert(values, positions, pairs), bounds + 2 * np.arange(len(bounds))
