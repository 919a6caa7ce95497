"""Token counts for a SentencePiece model match the sentencepiece library."""

import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm.piece_models import PieceModelFile
from lotwise.llm.token_counts import PieceCounter, count_tokens
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r▁'sae1.é日😀\x00",
    "  ",
    " " * 17,
    " the",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30)


@pytest.fixture(scope="module")
def model():
    return PieceModelFile.read("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return model.load()


@pytest.fixture(scope="module")
def counter(model):
    return PieceCounter(model, model.piece_ranks())


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def with_piece(model: PieceModelFile, piece: str, piece_type: int) -> PieceModelFile:
    """Return a copy of the model with an extra synthetic piece that has the highest score."""
    score_and_type = struct.pack("<BfBB", 2 << 3 | 5, 1.0, 3 << 3, piece_type)
    return PieceModelFile(
        model.content
        + encode_protobuf_field(
            1, encode_protobuf_field(1, piece.encode()) + score_and_type
        )
    )


@settings(deadline=None, max_examples=500)
@given(TEXTS.map("".join))
def test_token_count_matches_sentencepiece_for_any_text(counter, library, text):
    assert counter.count(text) == len(library.encode(text))


def test_counts_tokens_in_edge_case_long_and_duplicate_rows(spark, model, library):
    long_texts = [random_text(1, 60_000, 40), "a" * 100_001, " " * 5000 + "x"]
    rows = [*enumerate(EDGE_CASE_TEXTS + long_texts), (4, "one"), (None, "no id")]
    counts = count_tokens(with_clashing_columns(make_documents(spark, rows)), model)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in texts
    ]
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(expected, key=str)
    assert count_tokens(make_documents(spark, []), model).isEmpty()


def test_piece_can_span_word_boundary(model, library):
    cross_word_model = with_piece(model, "e▁", piece_type=1)
    text = "the same little house we saw"
    count = PieceCounter(cross_word_model, cross_word_model.piece_ranks()).count
    assert (
        count(text)
        == len(cross_word_model.load().encode(text))
        != len(library.encode(text))
    )
    assert count("") == 0


def test_rejects_unsupported_models(spark, model):
    unigram_model = PieceModelFile(
        model.content + encode_protobuf_field(2, bytes([3 << 3, 1]))
    )
    with pytest.raises(ValueError, match="only BPE"):
        count_tokens(make_documents(spark, []), unigram_model)
    with pytest.raises(ValueError, match="pieces"):
        count_tokens(
            make_documents(spark, []), with_piece(model, "<mask>", piece_type=4)
        )
