"""The masked model has correct gradients, normalised probabilities and predicts held-out text."""

import math
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from lotwise import scratch
from lotwise.llm import queries
from lotwise.llm.masked_lm import TrainingConfig, score_documents, train_masked_model
from lotwise.llm.vocabulary import NUM_WORD_FORMS, count_vocabulary
from lotwise.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    with_clashing_columns,
    word_counts,
    split_words,
)


def make_paired_words(seed: int, n_pairs: int = 30) -> str:
    """Generate pairs where only the next word predicts ``open`` and only the previous ``shut``."""
    return " ".join(
        f"open{n} shut{n}" for n in random.Random(seed).choices(range(12), k=n_pairs)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, make_paired_words(doc_id)) for doc_id in range(300)] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    return train_masked_model(docs, TrainingConfig(epochs=2, batch_size=32, rate=0.01))


def test_backpropagation_matches_finite_differences():
    shape = NetworkShape(inputs=5, window=2, embedding=3, hidden=4, classes=3)
    rng = np.random.default_rng(1)
    weights = rng.normal(size=len(shape.initial_weights(np.ones(3), seed=1)))
    batch = rng.integers(5, size=(7, 4)), rng.integers(3, size=7)

    def loss(params: np.ndarray) -> float:
        return -WindowNetwork(shape, params).log_probabilities(*batch).mean()

    steps = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps
    ]
    assert np.allclose(
        WindowNetwork(shape, weights).gradient(*batch), numerical_gradient, atol=1e-6
    )


def test_vocabulary_counts_all_words_and_respects_size_limit(spark):
    overlong_words = f"{'x' * 65} " * 9
    docs = make_documents(
        spark, [(1, "a a a a b b b c c d d"), (2, f"a Once 2nd, {overlong_words}")]
    )
    vocabulary = count_vocabulary(docs.select("text"), size=3)
    assert vocabulary.words.to_pylist() == ["a", "b"] and vocabulary.counts[
        :2
    ].tolist() == [5, 3]
    assert vocabulary.counts.sum() == 23 + NUM_WORD_FORMS
    words = pa.array(["a", "xxxx", "q#7z"])
    known_score, likely_score, gibberish_score = vocabulary.spelling_scores(
        words, vocabulary.tokens(words)
    )
    assert 0 == known_score > likely_score > gibberish_score


def test_token_and_byte_probabilities_sum_to_one(model):
    contexts = np.tile([0, 3, 5, 2], (len(model.classes), 1))
    class_log_probs = WindowNetwork(model.shape, model.weights).log_probabilities(
        contexts, model.classes
    )
    assert np.exp(class_log_probs + model.within_class()).sum() == pytest.approx(
        1, abs=1e-4
    )
    assert np.allclose(np.exp(model.vocabulary.spelling).sum(axis=1), 1)


def test_predicts_held_out_words_from_bidirectional_context(spark, model):
    fluent = [make_paired_words(seed) for seed in range(1000, 1020)]
    shuffled = [" ".join(random.Random(1).sample(text.split(), 60)) for text in fluent]
    scored = sorted(
        score_documents(
            make_documents(spark, enumerate(fluent + shuffled)), model
        ).collect()
    )
    # A unidirectional model would have to guess every other word from twelve candidates.
    assert max(row.pseudo_perplexity for row in scored[:20]) < 1.3 < math.sqrt(12)
    assert min(row.pseudo_perplexity for row in scored[20:]) > 24


def test_scores_sum_over_words_for_edge_case_long_and_duplicate_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, make_paired_words(1, 3000)]
    docs = with_clashing_columns(
        make_documents(spark, [*enumerate(texts), (4, "one"), (None, "one")])
    )
    scored = score_documents(docs, model).collect()
    network = WindowNetwork(model.shape, model.weights)
    assert len(scored) == len(texts) + 2
    for row in scored:
        words = split_words(texts[4 if row.doc_id is None else row.doc_id])
        tokens = model.vocabulary.tokens(pa.array(words, pa.string()))
        inputs = [0, 0, *model.inputs[tokens], 0, 0]
        total = model.within_class()[tokens].sum()
        for i, token in enumerate(tokens):
            oov_bytes = (
                f" {words[i]} ".encode()
                if token >= len(model.vocabulary.words)
                else b""
            )
            total += sum(
                model.vocabulary.spelling[pair] for pair in pairwise(oov_bytes)
            )
            context = np.array([inputs[i : i + 2] + inputs[i + 3 : i + 5]])
            total += network.log_probabilities(context, model.classes[[token]])[0]
        assert (row.n_tokens, row.log_likelihood) == (
            len(words),
            pytest.approx(total, rel=1e-3),
        )
        assert (row.pseudo_perplexity is None) == (not words)


def test_out_of_vocabulary_words_are_scored_by_corpus_frequency(spark, either_size):
    counts = {"the": 40, "cat": 8, "dog": 4, "émeu": 2, "x" * 65: 3, "once": 1}
    corpus = make_documents(
        spark, [(None, f"{word} " * n) for word, n in counts.items()]
    )
    unigram_model = train_masked_model(
        corpus, TrainingConfig(vocabulary_size=1, epochs=0)
    )
    texts = ["cat", "dog émeu", "dog émeu", f"the {'x' * 65} cat", "dog dog the dog"]
    scored = score_documents(
        make_documents(spark, [(None, text) for text in texts]), unigram_model
    )
    total = sum(counts.values()) + NUM_WORD_FORMS
    expected = [
        sum(math.log(counts[word] / total) for word in text.split()) for text in texts
    ]
    actual = [row.log_likelihood for row in scored.orderBy("n_tokens").collect()]
    assert actual == pytest.approx(expected, rel=1e-5)

    spelling_score = sum(
        unigram_model.vocabulary.spelling[pair] for pair in pairwise(b" new ")
    )
    unseen_row = score_documents(
        make_documents(spark, [(1, "new")]), unigram_model
    ).first()
    assert unseen_row.log_likelihood == pytest.approx(
        math.log(2 / total) + spelling_score, rel=1e-5
    )


def test_rare_words_are_exploded_once_and_joined_without_broadcast(
    spark, model, either_size, monkeypatch
):
    written_dfs, write_table = [], scratch.write_table
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda *args: written_dfs.append(args[0]) or write_table(*args),
    )
    scored = score_documents(
        make_documents(spark, [(1, "open1 unheard of shut1")]), model
    )
    (join_plan,) = [
        plan
        for plan in map(get_executed_plan, [*written_dfs, scored])
        if "explode(rare_words" in plan
    ]
    assert join_plan.count("explode(rare_words") == 1 and "Broadcast" not in join_plan


def test_model_trained_on_empty_corpus_can_score(spark):
    empty_df = make_documents(spark, [])
    untrained = train_masked_model(empty_df)
    assert score_documents(empty_df, untrained).isEmpty()
    scored = score_documents(make_documents(spark, [(1, "A 3 w")]), untrained).first()
    assert scored.pseudo_perplexity == pytest.approx(NUM_WORD_FORMS * 256**2, rel=1e-5)


def test_pseudo_likelihood_query_scores_every_document(spark, sample_dir):
    scored = queries.pseudo_likelihood(spark, sample_dir).collect()
    assert {row.doc_id: row.n_tokens for row in scored} == word_counts(sample_dir)
    assert all(-math.inf < row.log_likelihood < 0 for row in scored)
