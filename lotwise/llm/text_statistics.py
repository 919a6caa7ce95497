"""Per-text statistics: word, symbol and repetition counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from lotwise.llm.batches import (
    Batches,
    run_starts,
    span_sums,
    iter_text_batches,
    utf8_bytes,
)
from lotwise.llm.words import splitmix64, split_words, window_hashes
from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 5

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that are among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any window of REPEAT_WIDTH words that occurs twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_capital_words": "words of two or more characters that have only upper-case letters",
    "n_letterless_words": "words without a letter",
}


def with_statistics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the ``STATISTICS`` columns, all 0 for a null text."""

    def compute_statistics(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            counts = _word_counts(texts) | _line_counts(texts)
            batch = batch.drop_columns("text")
            for name in STATISTICS:
                batch = batch.append_column(name, pa.array(counts[name], pa.int64()))
            yield batch

    stat_fields = [StructField(name, LongType()) for name in STATISTICS]
    return df.mapInArrow(
        compute_statistics, StructType([*df.drop("text").schema, *stat_fields])
    )


def _word_counts(texts: pa.StringArray) -> dict[str, np.ndarray]:
    words, bounds = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return span_sums(word_values.to_numpy(zero_copy_only=False)[word_ids], bounds)

    lengths = pc.utf8_length(vocabulary)
    data, byte_bounds = utf8_bytes(texts)
    symbol_offsets = np.flatnonzero(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )
    return {
        "n_words": np.diff(bounds),
        "word_chars": sum_per_text(lengths),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, byte_bounds)),
        "n_repeat_words": span_sums(_in_repeated_window(word_ids, bounds), bounds),
        "n_distinct_words": _distinct_counts(
            _text_indices(bounds), word_ids, len(texts)
        ),
        "n_capital_words": sum_per_text(
            pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(lengths, 1))
        ),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
    }


def _line_counts(texts: pa.StringArray) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = _text_indices(lines_per_text.offsets.to_numpy())[non_blank]
    line_ids = lines.dictionary_encode().indices.to_numpy()[non_blank]
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = _distinct_counts(text_indices, line_ids, len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _in_repeated_window(word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within the same text.

    Windows are compared by a 64-bit hash of their word ids and text index.
    """
    text_indices = _text_indices(bounds)
    hashes = window_hashes(splitmix64(text_indices << 32 | word_ids), REPEAT_WIDTH)
    starts = np.flatnonzero(
        text_indices[: len(hashes)] == text_indices[REPEAT_WIDTH - 1 :]
    )
    starts = starts[np.argsort(hashes[starts])]
    is_duplicate = np.diff(hashes[starts]) == 0
    repeated = np.concatenate([starts[:-1][is_duplicate], starts[1:][is_duplicate]])
    covered = np.zeros(len(word_ids), bool)
    for shift in range(REPEAT_WIDTH):
        covered[repeated + shift] = True
    return covered


def _text_indices(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _distinct_counts(
    text_indices: np.ndarray, value_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    pairs = np.sort(text_indices << 32 | value_ids)
    return np.bincount(pairs[run_starts(pairs)] >> 32, minlength=n_texts)
