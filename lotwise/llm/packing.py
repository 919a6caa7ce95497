"""Harmonic bin packing of tokenized documents into training sequences.

A piece longer than 1/(k+1) and at most 1/k of the capacity belongs to size class k, and a class k
sequence holds exactly k pieces. The algorithm needs only one open sequence per class and no global
state, so each task packs its own partition in a single pass without a shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lotwise.llm.batches import Batches, iter_text_batches
from lotwise.llm.documents import doc_id, valid_text
from lotwise.llm.tokenizing import Encoder, TokenizerFile, cache_per_worker
from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIXED_CLASS = 0

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "size_class": pa.int32(),
        "ids": pa.binary(),
    }
)
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


Sequence = tuple[int, list[Piece]]


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    eos_id: int,
    capacity: int = 2048,
    n_classes: int = 16,
    slack: float = 1 / 16,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    The columns are ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, ``size_class``, and ``ids`` as little-endian
    unsigned 32-bit integers. ``eos_id`` is appended to each document's token ids.

    A piece that would leave more than the fraction ``slack`` of its slot empty is split to fill a
    slot of the next class; 0.5 splits only documents that exceed the capacity. Pieces too short for
    the last of the ``n_classes`` size classes, and those left over at the end of a task, are packed
    into ``MIXED_CLASS`` sequences. Sequence ids are unique but not consecutive, and the output is
    deterministic for the same input partitions.

    A null or empty text produces only the EOS token, and a long text spans as many sequences as
    needed. Every row is packed, including duplicates and rows without an id; each partition is
    sorted by id and then by text. Empty input returns no rows, and extra columns are ignored.
    """
    if capacity < 1 or n_classes < 1:
        raise ValueError("capacity and classes must be at least 1")
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: Encoder(tokenizer, eos_id)
    )

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        batches = filter(len, batches)
        if (first_batch := next(batches, None)) is None:
            return
        documents = _encode_documents(chain([first_batch], batches), get_encoder())
        sequences = pack_harmonic(documents, capacity, n_classes, slack)
        sequences_with_ids = enumerate(
            sequences, first_batch.column("task")[0].as_py() << 32
        )
        while sequence_batch := list(
            islice(sequences_with_ids, 1 + _TOKENS_PER_BATCH // capacity)
        ):
            yield _to_record_batch(sequence_batch)

    sorted_docs = docs.select(doc_id(), valid_text()).sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_docs = sorted_docs.withColumn("task", spark_partition_id())
    return sorted_docs.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and the document offsets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            rpad(
                concatenated_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
        )
    )


def pack_harmonic(
    documents: Iterable[tuple[int | None, np.ndarray]],
    capacity: int,
    n_classes: int,
    slack: float,
) -> Iterator[Sequence]:
    """Yield the size class and pieces of each sequence as soon as it is full."""
    open_sequences: dict[int, list[Piece]] = {}
    short_pieces: list[Piece] = []
    remaining_capacity = capacity
    for document_id, ids in documents:
        start = 0
        while start < len(ids):
            length = _next_piece_length(len(ids) - start, capacity, n_classes, slack)
            piece = Piece(
                document_id,
                start,
                length,
                len(ids),
                ids[start : start + length].tobytes(),
            )
            start += length
            size_class = capacity // length
            if size_class <= n_classes:
                open_sequences.setdefault(size_class, []).append(piece)
                if len(open_sequences[size_class]) == size_class:
                    yield size_class, open_sequences.pop(size_class)
                continue
            if length > remaining_capacity:
                yield MIXED_CLASS, short_pieces
                short_pieces, remaining_capacity = [], capacity
            short_pieces.append(piece)
            remaining_capacity -= length
    yield from _pack_first_fit(chain(short_pieces, *open_sequences.values()), capacity)


def _next_piece_length(
    n_remaining: int, capacity: int, n_classes: int, slack: float
) -> int:
    if n_remaining >= capacity:
        return capacity
    size_class = capacity // n_remaining
    if size_class >= n_classes or n_remaining >= (1 - slack) * (capacity // size_class):
        return n_remaining
    return capacity // (size_class + 1)


def _pack_first_fit(pieces: Iterable[Piece], capacity: int) -> list[Sequence]:
    sequences: list[Sequence] = []
    free_space: list[int] = []
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        bin_index = next(
            (i for i, free in enumerate(free_space) if free >= piece.length),
            len(free_space),
        )
        if bin_index == len(free_space):
            sequences.append((MIXED_CLASS, []))
            free_space.append(capacity)
        sequences[bin_index][1].append(piece)
        free_space[bin_index] -= piece.length
    return sequences


def _encode_documents(
    batches: Batches, encoder: Encoder
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch, texts in iter_text_batches(batches):
        yield from zip(
            batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True
        )


def _to_record_batch(sequences: list[tuple[int, Sequence]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, (size_class, pieces) in sequences:
        offset = 0
        for document_id, start, length, doc_tokens, ids in pieces:
            rows.append(
                (
                    document_id,
                    start,
                    length,
                    doc_tokens,
                    sequence_id,
                    offset,
                    size_class,
                    ids,
                )
            )
            offset += length
    return pa.record_batch(list(zip(*rows, strict=True)), schema=_PIECE_SCHEMA)
