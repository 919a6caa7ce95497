"""Test that the edit similarity optimizations never change the result."""

import random
from collections import Counter
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, raise_error, when

from lotwise.llm.edit_similarity import (
    CHAR_COUNT_COLUMNS,
    is_similar,
    passes_char_count_filter,
    with_char_counts,
)
from lotwise.sources.tables import create_small_df
from tests.llm.made_up import random_text

PAIR_SCHEMA = "line string, other string"


def add_typos(line: str, seed: int, num_edits: int) -> str:
    rng, chars = random.Random(seed), list(line)
    for _ in range(num_edits):
        pos = rng.randint(0, len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", " ", "a", "é", "😀"])
    return "".join(chars)


def edit_distance_lower_bound(line: str, other: str) -> float:
    line_counts, other_counts = (
        Counter(ord(char) % 32 for char in text) for text in (line, other)
    )
    count_diffs = [
        (line_counts[bucket] - other_counts[bucket]) % 16 for bucket in range(32)
    ]
    return (abs(len(line) - len(other)) + sum(min(x, 16 - x) for x in count_diffs)) / 2


def test_is_similar_matches_full_levenshtein(spark):
    lines = [random_text(seed, seed % 120) for seed in range(600)] + ["ha " * 150] * 60
    pairs = [
        (x, add_typos(x, seed, len(x) * (seed % 11) // 28))
        for seed, x in enumerate(lines)
    ]
    reference = expr(
        "5 * levenshtein(line, other) <= greatest(length(line), length(other))"
    )
    optimized = is_similar(col("line"), col("other"), 0.8)
    results = (
        create_small_df(spark, pairs, PAIR_SCHEMA)
        .select(optimized.alias("quick"), reference)
        .collect()
    )
    assert set(results) == {(True, True), (False, False)}


def test_char_count_filter_keeps_all_similar_pairs_and_rejects_most_others(spark):
    lines = [random_text(seed, 1 + seed % 70) for seed in range(600)]
    pairs = [(x, add_typos(x, seed, len(x) // 5)) for seed, x in enumerate(lines)]
    # Synthetic single-character runs at exactly the maximum allowed edit distance.
    for size in (1, 8, 16, 33, 63, 64, 80):
        pairs += [
            ("a" * 5 * size, "a" * 4 * size + suffix * size)
            for suffix in ("", "b", "😀")
        ]
    unrelated = [
        (random_text(seed, 12), random_text(1000 + seed, 12)) for seed in range(300)
    ]
    df = with_char_counts(create_small_df(spark, pairs + unrelated, PAIR_SCHEMA))
    other_count_exprs = [f"{name} other_{name}" for name in CHAR_COUNT_COLUMNS]
    df = with_char_counts(df.selectExpr("line other", "other line", *other_count_exprs))
    df = df.withColumns({"length": length("line"), "other_length": length("other")})
    passes = {
        row[:2]: row[2]
        for row in df.select("other", "line", passes_char_count_filter(0.8)).collect()
    }
    assert all(passes[pair] for pair in pairs)
    expected = [
        5 * edit_distance_lower_bound(*pair) <= max(map(len, pair))
        for pair in unrelated
    ]
    assert [passes[pair] for pair in unrelated] == expected
    assert sum(expected) < len(unrelated) / 2


def test_million_character_lines_avoid_quadratic_comparison(spark):
    line = random_text(1, 150_000)
    pair_df = create_small_df(
        spark, [(line, "x " + add_typos(line, 1, 200))], PAIR_SCHEMA
    )
    assert pair_df.select(is_similar(col("line"), col("other"), 0.8)).first()[0]


@pytest.mark.parametrize("common, own", [(0, 4000), (200, 300), (1600, 2400)])
def test_dissimilar_prefix_or_suffix_skips_full_comparison(
    spark, monkeypatch, common, own
):
    monkeypatch.setattr(
        F, "call_function", lambda *_: raise_error("compared whole").cast("int")
    )
    # Synthetic strings of random letters.
    prefix, *suffixes = (
        "".join(random.Random(n).choices(ascii_lowercase, k=own)) for n in range(3)
    )
    pair_df = create_small_df(
        spark, [[prefix[:common] + suffix for suffix in suffixes]], PAIR_SCHEMA
    )
    assert (
        pair_df.select(is_similar(col("line"), col("other"), 0.8)).first()[0] is False
    )


@pytest.mark.parametrize("words", [80, 250])
def test_near_duplicates_are_compared_in_short_chunks_only(spark, monkeypatch, words):
    levenshtein = F.levenshtein
    too_long_error = raise_error("compared at length").cast("int")

    def guarded_levenshtein(left, right):
        return when(length(left) >= 100, too_long_error).otherwise(
            levenshtein(left, right)
        )

    monkeypatch.setattr(F, "levenshtein", guarded_levenshtein)
    monkeypatch.setattr(F, "call_function", lambda *_: too_long_error)
    # Near-duplicates with synthetic typos.
    lines = [random_text(seed, words) for seed in range(20)]
    pairs_df = create_small_df(
        spark, [(x, add_typos(x, seed, 2)) for seed, x in enumerate(lines)], PAIR_SCHEMA
    )
    assert pairs_df.filter(is_similar(col("line"), col("other"), 0.8)).count() == len(
        lines
    )
