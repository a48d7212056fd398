"""Tests for encoding and decoding against the SentencePiece library."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from oddsmith.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from oddsmith.llm.sentence_pieces import (
    WORD_BOUNDARY_MARKER,
    PieceModel,
    _get_codec,
    encode_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs_df,
    generate_text,
)


def build_unigram_proto(scores: dict[str, float]) -> bytes:
    """Serialise a minimal model protobuf with ``<unk>`` followed by the given pieces and scores."""
    pieces = [
        ("<unk>", 0.0, 2),
        *((piece, score, 1) for piece, score in scores.items()),
    ]
    proto = b""
    for piece, score, piece_type in pieces:
        piece_bytes = piece.encode()
        entry = (
            bytes([10, len(piece_bytes)])
            + piece_bytes
            + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        proto += bytes([10, len(entry)]) + entry
    return proto


@pytest.fixture(scope="module")
def model():
    return PieceModel.from_file(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.proto)


def test_encoded_documents_match_library_and_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        " " * 41 + "indented" + "=" * 77,
        "<s> <0x41> </s>",
    ]
    docs_df = create_docs_df(spark, [*texts, f"a{WORD_BOUNDARY_MARKER}mark"])
    *rows, marker_row = collect_sorted(encode_documents(docs_df, model))
    assert [row.ids for row in rows] == [
        None if x is None else library.encode(x) for x in texts
    ]
    assert all(row.round_trip for row in rows) and not marker_row.round_trip
    decoded_df = docs_df.select(
        "doc_id", model.decode(model.encode("text")).alias("text")
    )
    assert [row.text for row in collect_sorted(decoded_df)] == [*texts, "a mark"]


@given(st.lists(st.text() | st.text("aeinrst .\n-é", max_size=60), max_size=20))
@settings(deadline=None, max_examples=300)
def test_bpe_encoding_matches_library_on_arbitrary_text(model, library, texts):
    ids = _get_codec(model.proto).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]


@given(st.lists(st.text("abc  z", max_size=25), max_size=20), st.integers(0, 3))
@settings(deadline=None)
def test_unigram_codec_matches_library(texts, seed):
    rng = random.Random(seed)
    pieces = [
        WORD_BOUNDARY_MARKER,
        "a",
        "b",
        "c",
        f"{WORD_BOUNDARY_MARKER}a",
        f"{WORD_BOUNDARY_MARKER}ab",
        "ab",
        "bc",
        "ca",
        "abc",
        "cab",
        "cb",
    ]
    proto = build_unigram_proto({piece: -rng.uniform(1, 9) for piece in pieces})
    library = SentencePieceProcessor(model_proto=proto)
    codec = _get_codec(proto)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [library.decode(x) for x in ids.to_pylist()]


def test_each_trie_node_is_scored_once(model, monkeypatch):
    codec = _get_codec.__wrapped__(model.proto)
    scored_prefixes = []
    original_last_piece = codec._last_piece

    def spy_last_piece(word, first, end, path):
        scored_prefixes.append(word[:end])
        return original_last_piece(word, first, end, path)

    monkeypatch.setattr(codec, "_last_piece", spy_last_piece)
    codec.encode(pa.array(["walking talk walked", "walk walking"]))
    codec.encode(pa.array(["talk walk"]))
    words = [WORD_BOUNDARY_MARKER + word for word in ("talk", "walked", "walking")]
    assert scored_prefixes == sorted(
        {word[:n] for word in words for n in range(1, len(word) + 1)}
    )


def test_rejects_pieces_spanning_word_boundaries():
    with pytest.raises(ValueError, match="spans words"):
        _get_codec(build_unigram_proto({f"a{WORD_BOUNDARY_MARKER}b": -1.0}))
