"""Test PieceCodec for parity with the SentencePiece library."""

import os
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from loadcast.llm.piece_codec import MODEL_FILE, PieceCodec, decode_ids, encode_texts
from loadcast.llm.piece_model import PieceType, PieceModel
from tests.comparison import values
from tests.llm.texts import (
    NORMALIZATION_CHARS,
    documents,
    prose,
    table,
    with_edge_case_rows,
)

FRAGMENTS = [*" ▁\n\tabc.=é😀漢", "  ", " " * 14, "the", "<s>", "<unk>", "<0x41>"]
PARTS = (
    st.sampled_from(FRAGMENTS)
    | st.sampled_from(NORMALIZATION_CHARS)
    | st.text(max_size=3)
)
TEXTS = st.lists(st.lists(PARTS).map("".join), min_size=1)
MODELS = ["bpe", "unigram", "unigram with bytes"]


def encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single short field in protobuf wire format."""
    if isinstance(value, bytes):
        tag = 8 * field_number + 2
        payload = bytes([len(value)]) + value
    elif isinstance(value, float):
        tag = 8 * field_number + 5
        payload = struct.pack("<f", value)
    else:
        tag, payload = 8 * field_number, bytes([value])
    return bytes([tag] if tag < 128 else [tag % 128 + 128, tag // 128]) + payload


def build_unigram_model(byte_fallback: bool, collapse_spaces: bool) -> bytes:
    """Build a serialized unigram model with synthetic pieces and scores."""
    scores = {
        "▁": -2.1,
        "a": -3.03,
        "b": -3.2,
        "c": -3.7,
        "ab": -4.11,
        "bc": -3.9,
        "▁a": -4.57,
        "▁abc": -12.3,
    }
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("the", 0.0, PieceType.USER_DEFINED),
    ]
    pieces += [(text, score, PieceType.NORMAL) for text, score in scores.items()]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    entries = (
        encode_proto_field(
            1,
            encode_proto_field(1, text.encode())
            + encode_proto_field(2, score)
            + encode_proto_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    )
    return (
        b"".join(entries)
        + encode_proto_field(2, encode_proto_field(35, byte_fallback))
        + encode_proto_field(3, encode_proto_field(4, collapse_spaces))
    )


def read_pretrained_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes()


@pytest.fixture(
    scope="module", params=[*MODELS, *(f"normalizing {model}" for model in MODELS)]
)
def libraries(request) -> tuple[PieceCodec, SentencePieceProcessor]:
    byte_fallback = request.param.endswith("bytes")
    model_proto = (
        read_pretrained_model()
        if request.param.endswith("bpe")
        else build_unigram_model(byte_fallback, not byte_fallback)
    )
    if request.param.startswith("normalizing"):
        model_proto += SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_model_proto()
    return PieceCodec(model_proto), SentencePieceProcessor(model_proto=model_proto)


@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_encode_and_decode_match_sentencepiece(libraries, texts):
    codec, reference = libraries
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids) == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_incorrect_token_ids_fail_parity_check(libraries):
    codec, reference = libraries
    ids = reference.encode("abc ab")
    assert codec.verify(
        pa.array(["abc ab"] * 3), pa.array([ids, ids[1:], [1, *ids[1:]]])
    ) == [True, False, False]


def test_documents_round_trip_exactly(spark):
    rows = with_edge_case_rows(
        [prose(1), prose(2, 50, "east"), prose(3, 30_000, "south")]
    )
    reference = SentencePieceProcessor(model_proto=read_pretrained_model())
    encoded_df = encode_texts(documents(spark, rows), verify=True)
    expected = Counter(
        (doc_id, tuple(reference.encode(text or "")), True, True)
        for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(row.ids), *row[2:]) for row in encoded_df.collect())
        == expected
    )
    assert Counter(map(tuple, decode_ids(encoded_df).collect())) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_handles_edge_case_token_ids(spark):
    df = table(
        spark,
        enumerate([None, [], [1, 272, None, -5, 10**6, 272, 2], [198, 272]]),
        "doc_id long, ids array<int>",
    )
    assert values(decode_ids(df), "doc_id", "text") == [
        (0, ""),
        (1, ""),
        (2, "the the"),
        (3, "� the"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert decode_ids(encode_texts(documents(spark, []))).isEmpty()


@pytest.mark.parametrize(
    "content", [b"\xff", encode_proto_field(2, encode_proto_field(3, 3))]
)
def test_rejects_malformed_or_unsupported_models(content):
    with pytest.raises(ValueError, match="model"):
        PieceModel.parse(content)
