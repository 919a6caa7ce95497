"""Count byte-pair encoding (BPE) tokens without producing token ids."""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotwise.llm.batches import Batches, span_sums, iter_text_batches
from lotwise.llm.documents import doc_id, valid_text
from lotwise.llm.piece_models import PieceModelFile
from lotwise.llm.tokenizing import Chunker, TokenizerFile, cache_per_worker
from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

# SentencePiece encodes a space as U+2581. A word includes its leading run of these markers.
_MARKED_WORD_PATTERN = re.compile("▁*[^▁]+|▁+")
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_CHARS = 32


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile | PieceModelFile
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, using a BPE tokenizer.

    The counts match the tokenizer's own library with no special tokens added. A special token
    within a text is one token to ``tokenizers`` and ordinary text to ``sentencepiece``. There is no
    shuffle, and a worker merges each distinct word only once while it remains cached.

    A null or empty text has 0 bytes and tokens. Texts and words of any length are counted without
    truncation, in O(n log n) time. Pairs of equal rank merge left to right. Duplicate rows and rows
    with a null id are counted like any other, empty input returns no rows, and extra columns
    are ignored.
    """
    if isinstance(tokenizer, PieceModelFile):
        ranks = tokenizer.piece_ranks()
        get_counter = cache_per_worker(
            docs.sparkSession, lambda: PieceCounter(tokenizer, ranks)
        )
    else:
        _require_byte_level_bpe(json.loads(tokenizer.definition))
        get_counter = cache_per_worker(
            docs.sparkSession, lambda: MergeCounter(tokenizer)
        )

    def count_batch_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                    "n_tokens": get_counter().count_all(texts),
                }
            )

    texts = docs.select(doc_id(), valid_text())
    return texts.mapInArrow(
        count_batch_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


class MergeCounter:
    """Counts tokens by applying a BPE merge list. The library only normalizes and pre-tokenizes."""

    def __init__(self, file: TokenizerFile):
        definition = json.loads(file.definition)
        tokenizer = file.load()
        model = definition["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._words = tokenizer.pre_tokenizer.pre_tokenize_str
        added = sorted(
            (token["content"] for token in definition["added_tokens"]), key=len
        )
        self._between_specials = re.compile(
            "|".join(map(re.escape, added[::-1])) or "(?!)"
        ).split
        self._chunker = Chunker(file)
        self._per_chunk = np.zeros(0, np.int32)

    def count_all(self, texts: pa.StringArray) -> np.ndarray:
        """Count the tokens in each text, applying merges only to uncached chunks."""
        chunks = self._chunker.cut(texts)
        new_counts = np.fromiter(map(self.count, chunks.unseen.to_pylist()), np.int32)
        self._per_chunk = np.concatenate(
            [self._per_chunk[: chunks.n_known], new_counts]
        )
        return span_sums(self._per_chunk[chunks.numbers], chunks.bounds)

    def count(self, text: str) -> int:
        """Count the tokens in the text."""
        segments = self._between_specials(text)
        total = len(segments) - 1
        for segment in filter(None, segments):
            for word, _ in self._words(self._normalize(segment)):
                symbols = list(word)
                symbols[-1] += self._word_end
                total += len(symbols) - count_merges(symbols, self._ranks)
        return total


class PieceCounter:
    """Counts SentencePiece tokens by merging characters into pieces. The library only normalizes.

    An out-of-vocabulary character never merges, and falls back to one token per UTF-8 byte.
    """

    def __init__(self, file: PieceModelFile, piece_ranks: dict[str, float]):
        self._normalize = file.load().normalize
        self._pieces = piece_ranks.keys()
        self._ranks = {
            (piece[:split_index], piece[split_index:]): rank
            for piece, rank in piece_ranks.items()
            for split_index in range(1, len(piece))
        }
        self._words_stay_apart = all(map(_MARKED_WORD_PATTERN.fullmatch, piece_ranks))
        self._remembered = lru_cache(_WORD_CACHE_SIZE)(self._count_word)

    def count_all(self, texts: pa.StringArray) -> np.ndarray:
        """Count the tokens in each text."""
        return np.fromiter(map(self.count, texts.to_pylist()), np.int64)

    def count(self, text: str) -> int:
        """Count the tokens in the text, without splitting it if a piece may span two words."""
        normalized = self._normalize(text)
        words = (
            _MARKED_WORD_PATTERN.findall(normalized)
            if self._words_stay_apart
            else [normalized]
        )
        return sum(
            (
                self._remembered(word)
                if len(word) <= _MAX_CACHED_WORD_CHARS
                else self._count_word(word)
            )
            for word in words
        )

    def _count_word(self, word: str) -> int:
        n_symbols = sum(
            1 if char in self._pieces else len(char.encode()) for char in word
        )
        return n_symbols - count_merges(list(word), self._ranks)


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], float]) -> int:
    """Apply all possible BPE merges in place, lowest rank first, and return the merge count.

    The symbols form a doubly linked list and candidate pairs are kept in a heap. A merge
    invalidates its neighbours' entries, which stay in the heap and are skipped when popped.
    """
    size, get_rank = len(symbols), ranks.get
    pair_ranks = [*map(get_rank, zip(symbols, symbols[1:])), None]
    heap = [(rank, pos) for pos, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    n_merges = 0
    while heap:
        rank, pos = heappop(heap)
        if pair_ranks[pos] != rank:
            continue
        n_merges += 1
        removed_pos = next_pos[pos]
        left, right = prev_pos[pos], next_pos[removed_pos]
        merged = symbols[pos] = symbols[pos] + symbols[removed_pos]
        next_pos[pos], prev_pos[right] = right, pos
        pair_ranks[removed_pos] = None
        rank = pair_ranks[pos] = (
            get_rank((merged, symbols[right])) if right < size else None
        )
        if rank is not None:
            heappush(heap, (rank, pos))
        if left >= 0:
            rank = pair_ranks[left] = get_rank((symbols[left], merged))
            if rank is not None:
                heappush(heap, (rank, left))
    return n_merges


def _require_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    if model.get("type") != "BPE" or "ByteLevel" not in json.dumps(
        definition["pre_tokenizer"]
    ):
        raise ValueError(
            "only byte-level BPE tokenizers can be counted by their merges"
        )
    options = list(
        map(model.get, ("dropout", "ignore_merges", "continuing_subword_prefix"))
    )
    for added_token in definition["added_tokens"]:
        options += [
            added_token["lstrip"],
            added_token["rstrip"],
            added_token["single_word"],
        ]
        options.append(added_token["normalized"] and definition["normalizer"])
    if any(options):
        raise ValueError(
            "the tokenizer has options under which its merges don't give its tokens"
        )
