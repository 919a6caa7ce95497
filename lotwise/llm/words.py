"""Tokenize text on ASCII whitespace and hash word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from lotwise.llm.batches import lengths_to_bounds, span_sums
from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def word_count(text: Column) -> Column:
    """Count the words in the text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat array of all words and the offsets that delimit each text within it."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = word_lists.flatten()
    bounds = word_lists.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(words).to_numpy() > 0
    if non_empty.all():
        return words, bounds
    return words.filter(non_empty), lengths_to_bounds(span_sums(non_empty, bounds))


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Hash integers with SplitMix64, which maps distinct inputs to distinct 64-bit values."""
    values = numbers.astype(np.uint64) + _SPLITMIX_INCREMENT
    values = (values ^ (values >> np.uint64(30))) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` words, indexed by start position."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes *= _SPLITMIX_INCREMENT
        hashes += word_hashes[offset : offset + num_windows]
    return hashes
