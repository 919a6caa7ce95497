"""Score documents by masked pseudo-likelihood using a window network trained on the corpus.

Each word is masked in turn and predicted from its left and right context. The network predicts the
probability of the word's class. Corpus counts provide the probability of the word within its class
and the spelling probability of unseen words. The log-probabilities sum to the document's
pseudo-log-likelihood, which is low for gibberish or shuffled words and high for fluent text, though
repetitive text also scores highly.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from lotwise.llm.batches import (
    Batches,
    lengths_to_bounds,
    span_positions,
    span_sums,
    iter_text_batches,
)
from lotwise.llm.documents import doc_id, valid_text
from lotwise.llm.vocabulary import Vocabulary, count_vocabulary
from lotwise.llm.window_network import NetworkShape, WindowNetwork
from lotwise.llm.words import split_words
from lotwise.operators.joins import lookup_join
from lotwise.scratch import materialize
from lotwise.session import (
    LOW_DISK_SETTINGS,
    session_defaults,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

_PAD_TOKEN = 0
_TOKENS_PER_BATCH = 2048


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters. The model size bounds the data sent to tasks.

    The ``embedded_words`` most frequent words have their own input embedding; the rest use their
    class embedding. An epoch is one pass over all words, in ``merges`` parameter-averaging rounds.
    Words beyond ``vocabulary_size`` are classed by word shape, and their counts are joined in Spark.
    """

    vocabulary_size: int = 1 << 17
    embedded_words: int = 2048
    classes: int = 64
    window: int = 2
    embedding: int = 16
    hidden: int = 32
    epochs: int = 1
    merges: int = 3
    batch_size: int = 2048
    rate: float = 0.005
    seed: int = 42


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, with the input id and class id of each vocabulary token."""

    vocabulary: Vocabulary
    inputs: np.ndarray
    classes: np.ndarray
    shape: NetworkShape
    weights: np.ndarray

    def within_class(self) -> np.ndarray:
        """Return the log-probability of each token given its class."""
        counts = self.vocabulary.counts
        class_totals = np.bincount(self.classes, counts)[self.classes]
        return np.log(counts / class_totals)


def train_masked_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Build the vocabulary and train the network on the full corpus.

    In each round, every task trains a replica on its partition, and Spark averages the replicas'
    parameters, weighted by word count. The result therefore depends somewhat on partitioning.
    Null and empty texts contribute nothing, and duplicate texts count each time. If the corpus has
    no words, the model is uniform over word shapes and bytes. Rare-word counts are stored in a
    scratch table, so a model trained inside ``temporary_scratch`` must be used within that context.
    """
    texts = docs.select(valid_text())
    with session_defaults(docs.sparkSession, LOW_DISK_SETTINGS):
        vocabulary = count_vocabulary(texts, training.vocabulary_size)
    classes = vocabulary.classes(training.classes)
    class_priors = np.bincount(classes, vocabulary.counts) / vocabulary.counts.sum()
    tokens = np.arange(len(classes))
    input_ids = 1 + np.where(
        tokens < training.embedded_words, len(class_priors) + tokens, classes
    )
    sizes = training.window, training.embedding, training.hidden
    shape = NetworkShape(int(input_ids.max()) + 1, *sizes, len(class_priors))
    weights = shape.initial_weights(class_priors, training.seed)
    model = MaskedModel(vocabulary, input_ids, classes, shape, weights)

    for epoch in range(training.epochs):
        shard_id = pmod(
            xxhash64(lit(training.seed + epoch), "text"), lit(training.merges)
        )
        for round_index in range(training.merges):
            shard_df = docs.filter(shard_id == round_index).select(valid_text())
            model = replace(
                model, weights=_train_with_averaging(shard_df, model, training)
            )
    return model


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` for each row.

    Perplexity is exp(-log_likelihood / n_tokens), so it is comparable across text lengths. A text
    that is null or has no words gets 0 tokens, a log-likelihood of 0 and a null perplexity. Long
    texts are not truncated, and unknown words are scored by spelling. Identical texts get the same
    score up to rounding, regardless of id (including null). Empty input returns no rows, and extra
    columns are ignored.
    """
    df = docs.select(doc_id(), valid_text())
    schema = "doc_id bigint, n_tokens bigint, as_spelt double, rare_words array<string>"
    base_scores = df.mapInArrow(partial(_score_batches, model=model), schema)
    base_scores = materialize(
        base_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_words = base_scores.select("row", explode("rare_words").alias("word"))
    # Frequent words have their own tokens, so an extra shuffle to detect skewed keys is unnecessary.
    matched_df = rare_words.join(model.vocabulary.tail.hint("merge"), "word")
    gains = matched_df.groupBy("row").agg(F.sum("gain").alias("gain"))
    scored_df = lookup_join(
        base_scores.drop("rare_words"), gains, ["row"], skewed=False
    )
    scored_df = scored_df.selectExpr(
        "doc_id", "n_tokens", "as_spelt + coalesce(gain, 0) log_likelihood"
    )
    mean_log_likelihood = try_divide("log_likelihood", "n_tokens")
    return scored_df.withColumn("pseudo_perplexity", exp(-mean_log_likelihood))


class _MaskedTexts:
    """Tokenised texts, padded so that context windows never cross document boundaries."""

    def __init__(self, texts: pa.StringArray, model: MaskedModel):
        self.words, self.bounds = split_words(texts)
        self.tokens = model.vocabulary.tokens(self.words)
        window = model.shape.window
        starts = self.bounds[:-1] + window * np.arange(1, len(texts) + 1)
        self._places = span_positions(starts, np.diff(self.bounds))
        self._inputs = np.full(len(self.words) + window * (len(texts) + 1), _PAD_TOKEN)
        self._inputs[self._places] = model.inputs[self.tokens]
        self._sides = np.array([*range(-window, 0), *range(1, window + 1)])
        self._classes = model.classes[self.tokens]

    def masking(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the context windows and target classes for the tokens at ``indices``."""
        return (
            self._inputs[self._places[indices, None] + self._sides],
            self._classes[indices],
        )


def _train_with_averaging(
    texts: DataFrame, model: MaskedModel, training: TrainingConfig
) -> np.ndarray:
    train = partial(_train_replica, model=model, training=training)
    replica_weights = texts.mapInArrow(
        train, "position bigint, weight float, words bigint"
    )
    weighted_mean = expr("sum(double(weight) * words) / sum(words)").alias("weight")
    averages = replica_weights.groupBy("position").agg(weighted_mean).toArrow()
    weights = model.weights.copy()
    weights[averages["position"].to_numpy()] = averages["weight"].to_numpy()
    return weights


def _train_replica(
    batches: Batches, model: MaskedModel, training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    network = WindowNetwork(model.shape, model.weights)
    rng = np.random.default_rng(training.seed)
    tokens_seen = 0
    for _, texts in iter_text_batches(batches):
        masked = _MaskedTexts(texts, model)
        shuffled_indices = rng.permutation(len(masked.tokens))
        for start in range(0, len(shuffled_indices), training.batch_size):
            batch_indices = shuffled_indices[start : start + training.batch_size]
            lr_scale = len(batch_indices) / training.batch_size
            network.learn(*masked.masking(batch_indices), training.rate * lr_scale)
        tokens_seen += len(shuffled_indices)
    if tokens_seen:
        num_weights = len(network.weights)
        yield pa.record_batch(
            {
                "position": np.arange(num_weights),
                "weight": network.weights,
                "words": np.full(num_weights, tokens_seen),
            }
        )


def _score_batches(batches: Batches, model: MaskedModel) -> Iterator[pa.RecordBatch]:
    network = WindowNetwork(model.shape, model.weights)
    within_class_log_probs = model.within_class()
    for batch, texts in iter_text_batches(batches):
        masked = _MaskedTexts(texts, model)
        scores = model.vocabulary.spelling_scores(masked.words, masked.tokens)
        scores += within_class_log_probs[masked.tokens]
        for start in range(0, len(scores), _TOKENS_PER_BATCH):
            token_slice = slice(start, start + _TOKENS_PER_BATCH)
            scores[token_slice] += network.log_probabilities(
                *masked.masking(token_slice)
            )
        is_rare = masked.tokens >= len(model.vocabulary.words)
        rare_bounds = lengths_to_bounds(span_sums(is_rare, masked.bounds)).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_tokens": np.diff(masked.bounds),
                "as_spelt": span_sums(scores, masked.bounds),
                "rare_words": pa.ListArray.from_arrays(
                    rare_bounds, masked.words.filter(is_rare)
                ),
            }
        )
