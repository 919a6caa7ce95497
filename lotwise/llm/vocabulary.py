"""Build a vocabulary from corpus-wide word counts and group it into language model classes."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, octet_length

from lotwise.llm.batches import Batches, span_sums, iter_text_batches, utf8_bytes
from lotwise.llm.words import split_words
from lotwise.scratch import materialize
from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A word's form encodes how it starts (uppercase, digit, other) and whether it ends in punctuation.
NUM_WORD_FORMS = 6
MAX_WORD_BYTES = 64

# Words never contain spaces, so the space byte marks the start and end of a word.
_BOUNDARY_BYTE = 0x20


@dataclass(frozen=True)
class Vocabulary:
    """One token per entry in ``words``, followed by one out-of-vocabulary (OOV) token per form.

    ``counts`` holds token frequencies. ``spelling`` holds byte bigram log-probabilities estimated
    from rare words, so that plausible unseen words score higher than gibberish. ``spelt_shares``
    holds the log of the probability mass that each form's OOV token reserves for unseen words.

    ``tail`` is a materialized table of rare words that occur more than once. It grows with the
    corpus and is not serialized to tasks. Adding ``gain`` to the spelling score of a ``word``
    gives log(word count / token count).
    """

    words: pa.StringArray
    counts: np.ndarray
    spelling: np.ndarray
    spelt_shares: np.ndarray
    tail: DataFrame

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "tail"}

    def tokens(self, words: pa.StringArray) -> np.ndarray:
        """Return the token ID of each word."""
        indices = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        return np.where(indices >= 0, indices, len(self.words) + word_forms(words))

    def spelling_scores(self, words: pa.StringArray, tokens: np.ndarray) -> np.ndarray:
        """Return log P(word | token): 0 for in-vocabulary words, the unseen-word score otherwise."""
        is_rare = tokens >= len(self.words)
        scores = np.zeros(len(words))
        bigrams, bounds = _byte_pairs(words.filter(is_rare))
        scores[is_rare] = span_sums(self.spelling.ravel()[bigrams], bounds)
        scores[is_rare] += self.spelt_shares[tokens[is_rare] - len(self.words)]
        return scores

    def classes(self, num_classes: int) -> np.ndarray:
        """Return each token's class. Tokens are sorted by form and frequency, then split into bins
        of equal probability mass, so a very frequent word gets its own class."""
        forms = np.concatenate([word_forms(self.words), np.arange(NUM_WORD_FORMS)])
        order = np.argsort(forms, kind="stable")
        midpoints = (
            np.cumsum(self.counts[order]) - self.counts[order] / 2
        ) / self.counts.sum()
        classes = np.empty(len(order), np.int64)
        classes[order] = np.unique(
            (midpoints * num_classes).astype(np.int64), return_inverse=True
        )[1]
        return classes


def count_vocabulary(texts_df: DataFrame, size: int) -> Vocabulary:
    """Count all words in the corpus and assign tokens to at most ``size`` of the most frequent.

    Words that tie at the cutoff, occur once or exceed ``MAX_WORD_BYTES`` are treated as rare. Form
    and byte bigram counts use add-one smoothing, so that no word has zero probability.
    A word that occurs once is scored as unseen, since masking it hides its only occurrence.
    """
    partial_counts_df = texts_df.mapInArrow(
        _count_words, "word string, form int, n bigint"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word", "form").agg(F.sum("n").alias("n"))
    )
    is_eligible = (col("n") > 1) & (octet_length("word") <= MAX_WORD_BYTES)
    # The top ``size`` words have at most ``size`` distinct counts, so the limit is safe.
    histogram = (
        counts_df.filter(is_eligible)
        .groupBy("n")
        .count()
        .orderBy(desc("n"))
        .limit(size)
        .toArrow()
    )
    top_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= size
    ]
    is_frequent = (
        is_eligible & (col("n") >= int(top_counts[-1]))
        if len(top_counts)
        else lit(False)
    )

    top_words = (
        counts_df.filter(is_frequent)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    rare_df = counts_df.filter(~is_frequent)
    form_counts = np.ones(NUM_WORD_FORMS, np.int64)
    bigram_counts = np.ones((256, 256))
    singleton_counts = np.ones(NUM_WORD_FORMS, np.int64)
    totals_df = rare_df.groupBy("form").agg(F.sum("n"), count_if(col("n") == 1))
    for form, count, num_singletons in totals_df.collect():
        form_counts[form] += count
        singleton_counts[form] += num_singletons
    bigrams_df = rare_df.select("word").mapInArrow(
        _count_byte_pairs, "pair bigint, n bigint"
    )
    for bigram, count in bigrams_df.groupBy("pair").sum("n").collect():
        bigram_counts.flat[bigram] += count
    bigram_log_probs = np.log(
        bigram_counts / bigram_counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    compute_gains = partial(
        _log_likelihood_gains, spelling=bigram_log_probs, spelt=singleton_counts
    )
    return Vocabulary(
        words=top_words["word"].combine_chunks().cast(pa.string()),
        counts=np.concatenate([top_words["n"].to_numpy(), form_counts]),
        spelling=bigram_log_probs,
        spelt_shares=np.log(singleton_counts / form_counts),
        tail=materialize(
            rare_df.filter("n > 1").mapInArrow(
                compute_gains, "word string, gain double"
            )
        ),
    )


def word_forms(words: pa.StringArray) -> np.ndarray:
    """Return each word's form ID, below ``NUM_WORD_FORMS``, based on its first and last bytes."""
    data, bounds = utf8_bytes(words)
    characters = [bytes([byte]) for byte in range(256)]
    first_byte_codes = np.array(
        [2 * char.isupper() + 4 * char.isdigit() for char in characters], np.int32
    )
    last_byte_codes = np.array(
        [char.isascii() and not char.isalnum() for char in characters], np.int32
    )
    return first_byte_codes[data[bounds[:-1]]] + last_byte_codes[data[bounds[1:] - 1]]


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_batches(batches):
        words, counts = split_words(texts)[0].value_counts().flatten()
        yield pa.record_batch({"word": words, "form": word_forms(words), "n": counts})


def _count_byte_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        bigrams, _ = _byte_pairs(batch.column("word").cast(pa.string()))
        counts += np.bincount(bigrams, minlength=len(counts))
    yield pa.record_batch({"pair": np.flatnonzero(counts), "n": counts[counts > 0]})


def _log_likelihood_gains(
    batches: Batches, spelling: np.ndarray, spelt: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").cast(pa.string())
        bigrams, bounds = _byte_pairs(words)
        count_scores = np.log(
            batch.column("n").to_numpy() / spelt[batch.column("form").to_numpy()]
        )
        bigram_scores = span_sums(spelling.ravel()[bigrams], bounds)
        yield pa.record_batch({"word": words, "gain": count_scores - bigram_scores})


def _byte_pairs(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams as uint16, including boundary markers, and each word's offsets."""
    data, bounds = utf8_bytes(words)
    padded = np.insert(data, bounds, _BOUNDARY_BYTE).astype(np.uint16)
    return padded[:-1] << 8 | padded[1:], bounds + np.arange(len(bounds))
