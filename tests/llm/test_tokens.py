"""Test SentencePiece IDs, offsets and binary token records against the reference tokenizers."""

import hashlib
import io
import os
import struct
import zlib
from functools import cache
from importlib.resources import files
from itertools import accumulate, pairwise
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from streamgauge.llm import queries
from streamgauge.llm.piece_model import PieceModel
from streamgauge.llm.pieces import (
    PieceEncoder,
    decode_pieces,
    encode_pieces,
    round_trip,
)
from streamgauge.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from streamgauge.llm.token_records import (
    CorruptRecordError,
    TokenEncoder,
    frame_record,
    read_record,
    read_token_records,
    write_token_records,
)
from streamgauge.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    read_column_by_key,
)
from tests.support import create_df

FRAGMENTS = [
    *"   \n\t\r.,'-1aeA\x00\x01\x1c\x85\xa0\xa8\u0301\u0323\u1680\u2003\u200b\u3000\ufeff",
    *"éﬁ㍿я😀▁\uff76\uff9e\u1100\u1161\u11a8\ufdfa",
    *["the", "'s", "'ll", "<|endoftext|>"],
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
)
DOCUMENTS = dict(enumerate([*EDGE_CASE_TEXTS, "word " * 500_000, "x" * 20_000], -2))


def with_normalizer(
    model: bytes, character_map: bytes, prefix: bool, collapse: bool
) -> bytes:
    """Append new normalizer settings to the model. Later protobuf fields override earlier ones."""

    def encode_field(field_number: int, value: bytes) -> bytes:
        length_varint = [
            len(value) & 0x7F | 0x80,
            len(value) >> 7 & 0x7F | 0x80,
            len(value) >> 14,
        ]
        return bytes([field_number << 3 | 2, *length_varint]) + value

    return model + encode_field(
        3, encode_field(2, character_map) + bytes([3 << 3, prefix, 4 << 3, collapse])
    )


@cache
def piece_encoders(rules: str | None, prefix: bool, collapse: bool):
    character_map = (
        (files("sentencepiece") / f"package_data/{rules}.bin").read_bytes()
        if rules
        else b""
    )
    model = with_normalizer(
        read_vocabulary(PIECE_MODEL), character_map, prefix, collapse
    )
    return PieceEncoder(PieceModel.parse(model), False), SentencePieceProcessor(
        model_proto=model
    )


@cache
def token_encoders(name: str):
    tokenizer_json = read_vocabulary(name).decode()
    return TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_text(text: str | None) -> list[int]:
    return (
        token_encoders(BYTE_TOKENIZER)[1]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.mark.parametrize(
    "normalizer",
    [
        (None, True, False),
        (None, True, True),
        ("nmt_nfkc", True, True),
        ("nfkc_cf", False, False),
    ],
)
@given(texts=TEXTS_STRATEGY)
@settings(deadline=None)
def test_piece_ids_and_spans_match_sentencepiece(normalizer, texts):
    encoder, reference = piece_encoders(*normalizer)
    for text, actual in zip(texts, encoder(pa.array(texts)).to_pylist(), strict=True):
        expected = reference.encode_as_offset_mapping(text)
        assert actual["ids"] == reference.encode(text)
        spans = [
            text.encode()[start:end].decode()
            for start, end in pairwise(actual["offsets"])
        ]
        assert spans == [text[start:end] for start, end in expected["offsets"]]


def test_every_row_is_encoded_and_decoded(spark):
    reference = piece_encoders(None, True, False)[1]
    docs_df = create_corpus_df(spark, DOCUMENTS)
    rows = (
        decode_pieces(encode_pieces(docs_df, PIECE_MODEL), PIECE_MODEL)
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(DOCUMENTS) + 3
    for row in rows:
        text = row["text"] or ""
        ids = row["ids"]
        offsets = row["offsets"]
        assert ids == reference.encode(text, add_bos=True, add_eos=True)
        assert row["decoded"] == reference.decode(ids) and row["score"] == "score"
        assert len(offsets) == len(ids) + 1 and offsets == sorted(offsets)
        assert offsets[:2] == [0, 0] and offsets[-2:] == [len(text.encode())] * 2


def test_round_trip_matches_encode_then_decode(spark):
    docs_df = create_corpus_df(spark, dict(enumerate(EDGE_CASE_TEXTS)))
    decoded_rows = decode_pieces(
        encode_pieces(docs_df, PIECE_MODEL), PIECE_MODEL
    ).collect()
    actual = (
        round_trip(docs_df, PIECE_MODEL).select("ids", "offsets", "decoded").collect()
    )
    expected = [
        (np.array(row.ids, "<u4").tobytes(), row.offsets, row.decoded)
        for row in decoded_rows
    ]
    assert sorted(actual) == sorted(expected)


def test_decode_handles_null_empty_and_invalid_ids(spark):
    rows = [(0, None), (1, []), (2, [272, None]), (3, [272, 99_999]), (4, [3 + 0xFF])]
    decoded_df = decode_pieces(
        create_df(spark, rows, "doc_id bigint, ids array<int>"), PIECE_MODEL
    )
    assert collect_by_id(decoded_df, "decoded") == {
        0: "",
        1: "",
        2: "the",
        3: "the ⁇ ",
        4: "\ufffd",
    }


def test_piece_query_digests_match_sentencepiece(spark, small_dir):
    reference = piece_encoders(None, True, False)[1]

    def compute_digests(text: str) -> tuple:
        ids = reference.encode(text, add_bos=True, add_eos=True)
        payloads = (np.array(ids, "<u4").tobytes(), reference.decode(ids).encode())
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    result_df = queries.piece_round_trip(spark, small_dir)
    texts = read_column_by_key(small_dir, "documents", "doc_id", "text")
    expected = {doc_id: compute_digests(text) for doc_id, text in texts.items()}
    assert (
        collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
@given(texts=TEXTS_STRATEGY)
@settings(deadline=None)
def test_per_word_tokenization_matches_reference(name, texts):
    encoder, reference = token_encoders(name)
    ids, bounds = encoder(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def test_uncached_words_are_tokenized_in_chunks():
    text = " ".join(f"wörd{i}" for i in range(3200))
    encoder = TokenEncoder(read_vocabulary(BYTE_TOKENIZER).decode())
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    ids, _ = encoder(pa.array([text]))
    assert ids.tolist() == encode_text(text)
    assert (
        sum(
            len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
        )
        <= 100
    )
    assert encoder(pa.array([" wörd77 wörd5"]))[0].tolist() == encode_text(
        " wörd77 wörd5"
    )


def test_out_of_vocabulary_bytes_do_not_shift_ids_between_texts():
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "Ġ": 2}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    ids, bounds = TokenEncoder(tokenizer.to_str())(pa.array(["axx", " b", " xa b"]))
    assert (ids.tolist(), bounds.tolist()) == ([0, 2, 1, 2, 0, 2, 1], [0, 1, 3, 7])


def test_record_matches_documented_layout_and_detects_corruption():
    def compute_masked_crc(data: bytes) -> bytes:
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 17)
    payload = struct.pack("<qBII", -7, 4, 70_000, 0)
    record = frame_record(-7, np.array([70_000, 0], "<u4"))
    assert record == length + compute_masked_crc(length) + payload + compute_masked_crc(
        payload
    )
    for pos in range(len(record)):
        # Simulate corruption by flipping one bit or truncating the record.
        for corrupted in (
            record[:pos] + bytes([record[pos] ^ 1]) + record[pos + 1 :],
            record[:pos],
        ):
            with pytest.raises(CorruptRecordError):
                read_record(io.BytesIO(corrupted))


def test_records_are_read_in_order_or_shuffled(spark, folder):
    texts = DOCUMENTS | {doc_id: f"text {doc_id}" for doc_id in range(100, 160)}
    write_token_records(
        create_corpus_df(spark, texts), folder, BYTE_TOKENIZER, end_id=70_000
    )
    sequences = [[*encode_text(text), 70_000] for text in texts.values()]
    expected = list(zip(texts, accumulate(map(len, sequences), initial=0), sequences))

    shards = io.BytesIO(
        b"".join(p.read_bytes() for p in sorted(Path(folder, "shards").iterdir()))
    )
    assert [read_record(shards)[0] for _ in texts] == list(texts) and not shards.read()
    # The reader must ignore orphaned shards left by a failed write attempt.
    Path(folder, "shards", "000000000-lost.records").write_bytes(b"cut off")
    assert list(map(tuple, read_token_records(spark, folder).collect())) == expected
    shuffled = list(map(tuple, read_token_records(spark, folder, seed=1).collect()))
    assert shuffled != expected == sorted(shuffled)
    with pytest.raises(FileExistsError):
        write_token_records(
            create_corpus_df(spark, texts), folder, BYTE_TOKENIZER, end_id=0
        )

    os.truncate(max(Path(folder, "shards").iterdir()), 20)
    with pytest.raises(PythonException, match="checksum"):
        read_token_records(spark, folder).collect()


def test_empty_corpus_produces_no_records(spark, folder):
    write_token_records(create_corpus_df(spark, {}), folder, BYTE_TOKENIZER, end_id=0)
    assert read_token_records(spark, folder).collect() == []


def test_record_query_checksums_match_reference(spark, small_dir):
    expected, start = {}, 0
    for doc_id, text in sorted(
        read_column_by_key(small_dir, "documents", "doc_id", "text").items()
    ):
        ids = np.array([*encode_text(text), 0], "<u4")
        expected[doc_id] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    result_df = queries.token_records(spark, small_dir)
    assert collect_by_id(result_df, "start", "n_tokens", "ids_crc32") == expected
