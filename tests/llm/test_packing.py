"""Harmonic bin packing places every token ID exactly once, with little padding."""

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm import queries
from lotwise.llm.packing import (
    MIXED_CLASS,
    pack_harmonic,
    pack_documents,
    build_padded_sequences,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    random_text,
    read_table_rows,
    with_clashing_columns,
)


def sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Return each sequence's length, asserting that none has gaps or exceeds the capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@settings(deadline=None)
@given(
    lengths=st.lists(st.integers(1, 300), max_size=80),
    capacity=st.integers(1, 128),
    classes=st.integers(1, 12),
    slack=st.floats(0, 0.5),
)
def test_class_k_sequence_contains_k_pieces_of_that_class(
    lengths, capacity, classes, slack
):
    docs = [
        (doc_id, np.arange(length, dtype="<u4"))
        for doc_id, length in enumerate(lengths)
    ]
    packed_ids = defaultdict(list)
    for size_class, pieces in pack_harmonic(docs, capacity, classes, slack):
        assert 0 < sum(piece.length for piece in pieces) <= capacity
        if size_class != MIXED_CLASS:
            assert [capacity // piece.length for piece in pieces] == [
                size_class
            ] * size_class
        for piece in pieces:
            packed_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert {doc_id: sorted(ids) for doc_id, ids in packed_ids.items()} == {
        k: v.tolist() for k, v in docs
    }


def test_max_slack_does_not_split_documents_within_capacity():
    docs = [(length, np.zeros(length, "<u4")) for length in range(1, 101)]
    pieces = [
        piece for _, pieces in pack_harmonic(docs, 100, 8, 0.5) for piece in pieces
    ]
    assert sorted(piece.length for piece in pieces) == list(range(1, 101))


def test_packing_round_trips_edge_case_long_and_duplicate_rows(
    spark, tokenizer, ids_of
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 30_000)]),
        (4, "one"),
        (None, "no id"),
    ]
    packed = pack_documents(
        with_clashing_columns(make_documents(spark, rows)), tokenizer, 1, 64
    )
    sequences = {
        row.sequence_id: row for row in build_padded_sequences(packed, 9, 64).collect()
    }
    pieces = packed.collect()
    unpacked_ids = defaultdict(list)
    sequence_lengths(pieces, 64)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [9] * (64 - sequence.n_tokens)
        unpacked_ids[piece.doc_id] += ids[piece.offset : piece.offset + piece.length]
    assert unpacked_ids == {
        doc_id: [*ids_of(text), 1] * (1 + (doc_id == 4)) for doc_id, text in rows
    }
    assert pack_documents(make_documents(spark, []), tokenizer, 1).isEmpty()


def test_packed_pieces_query_packs_all_tokens_without_shuffle(
    spark, sample_dir, ids_of
):
    result = queries.packed_pieces(spark, sample_dir)
    pieces = result.collect()
    doc_offsets = defaultdict(int)
    ids_by_doc = {
        row["doc_id"]: [*ids_of(row["text"]), 1]
        for row in read_table_rows(sample_dir, "documents")
    }
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert np.mean(sequence_lengths(pieces, 2048)) > 0.97 * 2048
    assert "Exchange" not in get_executed_plan(result)
