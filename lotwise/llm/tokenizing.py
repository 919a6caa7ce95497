"""Produce the same token ids as the ``tokenizers`` library, encoding each distinct word once.

A byte-level BPE never merges across a boundary where whitespace follows non-whitespace. Texts are
split there into chunks, which are usually a space and a word. A worker runs only uncached chunks
through the tokenizer, and assembles each text's ids by array lookups.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lotwise.llm.batches import (
    lengths_to_bounds,
    span_positions,
    strings_from_utf8_bytes,
    utf8_bytes,
)
from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

Tool = TypeVar("Tool")

_REMEMBERED_BYTES = 16 << 20
_CHUNKS_PER_CALL = 256


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Resolve a tokenizer path, if relative, against ``folder`` (default ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` JSON file, serialized to executors with the tasks."""

    definition: str
    splits_at_spaces: bool

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read the file. Relative names resolve against ``folder`` (default ``$TOKENIZER_DIR``)."""
        definition = tokenizer_path(name, folder).read_text("utf-8")
        return cls(definition, _splits_at_spaces(json.loads(definition)))

    def load(self) -> Tokenizer:
        """Load the tokenizer without truncation or padding, single-threaded by default."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@dataclass(frozen=True)
class Chunks:
    """Texts encoded as chunk ids. The ids of ``unseen`` chunks start at ``n_known``."""

    numbers: np.ndarray
    bounds: np.ndarray
    n_known: int
    unseen: pa.StringArray


class Chunker:
    """Splits texts into chunks and assigns them ids. The chunk cache resets when it is full."""

    def __init__(self, file: TokenizerFile):
        self._splits_at_spaces = file.splits_at_spaces
        self._known = pa.array([], pa.string())

    def cut(self, texts: pa.StringArray) -> Chunks:
        """Split texts into chunks, or one chunk per text if tokens may span words."""
        data, text_bounds = utf8_bytes(texts)
        split_mask = (
            _safe_split_mask(data)
            if self._splits_at_spaces
            else np.zeros(len(data) + 1, bool)
        )
        split_mask[text_bounds] = True
        split_offsets = np.flatnonzero(split_mask)
        cached = (
            self._known if self._known.nbytes < _REMEMBERED_BYTES else self._known[:0]
        )
        encoded = strings_from_utf8_bytes(data, split_offsets).dictionary_encode()
        # Look up the cached chunks in this batch, not the reverse, to keep the hash table small.
        batch_indices = (
            pc.index_in(cached, value_set=encoded.dictionary).fill_null(-1).to_numpy()
        )
        chunk_ids = np.full(len(encoded.dictionary), -1, np.int32)
        chunk_ids[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        unseen = encoded.dictionary.filter(chunk_ids < 0)
        chunk_ids[chunk_ids < 0] = len(cached) + np.arange(len(unseen))
        self._known = pa.concat_arrays([cached, unseen])
        pa.default_memory_pool().release_unused()
        bounds = np.searchsorted(split_offsets, text_bounds)
        return Chunks(
            chunk_ids[encoded.indices.to_numpy()], bounds, len(cached), unseen
        )


class Encoder:
    """Encodes texts as token ids, adding no special tokens except ``end_id`` after each text."""

    def __init__(self, file: TokenizerFile, end_id: int):
        self._tokenizer = file.load()
        self._chunker = Chunker(file)
        self._end_id = end_id
        self._token_bytes = (
            _bytes_per_token(self._tokenizer) if file.splits_at_spaces else None
        )
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the token ids of each text, as little-endian unsigned 32-bit integers."""
        chunks = self._chunker.cut(texts)
        self._learn(chunks)
        lengths = np.diff(self._bounds)[chunks.numbers]
        ids = self._ids[span_positions(self._bounds[chunks.numbers], lengths)]
        ends = lengths_to_bounds(lengths)[chunks.bounds[1:]]
        terminated_ids = np.insert(ids, ends, self._end_id).astype("<u4", copy=False)
        return np.split(terminated_ids, (ends + np.arange(1, len(ends) + 1))[:-1])

    def _learn(self, chunks: Chunks) -> None:
        ids, bounds = self._encode_chunks(chunks.unseen)
        n_cached_ids = self._bounds[chunks.n_known]
        self._ids = np.concatenate([self._ids[:n_cached_ids], ids])
        self._bounds = np.concatenate(
            [self._bounds[: chunks.n_known], n_cached_ids + bounds]
        )

    def _encode_chunks(self, chunks: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if self._token_bytes is None:
            return self._encode_each(chunks)
        # Calls are expensive, so concatenate chunks wherever the tokenizer will split them again.
        data, bounds = utf8_bytes(chunks)
        must_split = ~_safe_split_mask(data)[bounds]
        must_split[::_CHUNKS_PER_CALL] = True
        ids, _ = self._encode_each(strings_from_utf8_bytes(data, bounds[must_split]))
        return ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)

    def _encode_each(self, strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        arrays = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
            for text in strings.to_pylist()
        ]
        return np.concatenate([self._ids[:0], *arrays]), lengths_to_bounds(
            list(map(len, arrays))
        )


def cache_per_worker(
    spark: SparkSession, make: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Memoize ``make`` per Python worker, so that later tasks reuse the word cache.

    A worker runs one task at a time, and keeps a broadcast value for as long as its tasks use it.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Tool:
        if not cache.value:
            cache.value.append(make())
        return cache.value[0]

    return get_or_create


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Mark the positions where a space or line feed definitely follows non-whitespace.

    Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    """
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    mask[2:-1] &= data[:-2] != 0xC2
    mask[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return mask


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(map(model.get, options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(_is_single_word_token, definition.get("added_tokens", [])))
    )


def _is_single_word_token(added: dict) -> bool:
    is_context_sensitive = added["lstrip"] or added["rstrip"] or added["single_word"]
    return not is_context_sensitive and added["content"].split() == [added["content"]]


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray:
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, added in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(added.content.encode())
    return sizes
