"""Near-duplicate groups match a brute-force comparison of all document pairs."""

from collections import Counter
from itertools import combinations

import pytest

from lotwise.llm import minhash_dedup
from lotwise.llm.minhash_dedup import (
    collisions_needed,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    least_reachable,
    random_text,
    with_clashing_columns,
    split_words,
)


def reference_groups(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").encode().lower().decode())
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= threshold_pct * len(x | y)
    ]
    components = least_reachable(range(len(shingle_sets)), edges)
    return [
        (i, len(shingles), components[i], i == components[i])
        for i, shingles in enumerate(shingle_sets)
    ]


def actual_groups(docs, threshold: float) -> list[tuple]:
    return sorted(
        map(tuple, find_near_duplicates(docs, threshold).drop("row_hash").collect())
    )


def test_edge_case_long_and_borderline_texts_match_brute_force(spark):
    words = [f"w{number}" for number in range(104)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two words", "words two"]
    texts += ["É", "é", "a b c d", "a b c d e"]
    texts += [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    texts += [
        random_text(1, 50_000),
        replace_random_words(random_text(1, 50_000), 1, 500),
    ]
    texts.append(random_text(1, 25_000) + random_text(2, 25_000))
    expected = reference_groups(texts, 85)
    assert [row[2] for row in expected[-6:]] == [29, 29, 31, 32, 32, 34]
    assert (
        actual_groups(
            with_clashing_columns(make_documents(spark, enumerate(texts))), 0.85
        )
        == expected
    )


def test_skewed_posting_lists_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "_SETS_PER_BLOCK", 6)
    # Near-threshold variants without their original, a chain of edits, and a shared passage.
    texts = [
        replace_random_words(random_text(1, 200), seed, 1 + seed % 4)
        for seed in range(150)
    ]
    texts += [
        replace_random_words(texts[3 + 4 * seed], 1000 + seed, 1) for seed in range(20)
    ]
    texts.append(random_text(2, 100))
    for seed in range(25):
        texts.append(replace_random_words(texts[-1], seed, 1))
    texts += [
        f"{random_text(3, 90)} {random_text(100 + seed, 4 + seed % 20)}"
        for seed in range(100)
    ]
    expected = reference_groups(texts, 85)
    assert 20 < sum(row[3] for row in expected) < len(texts) - 100
    assert actual_groups(make_documents(spark, enumerate(texts)), 0.85) == expected


def test_unmatched_candidates_are_tiled_once_across_posting_lists(spark, monkeypatch):
    tile_inputs, by_tile = [], minhash_dedup._by_tile
    monkeypatch.setattr(
        minhash_dedup, "_by_tile", lambda df: tile_inputs.append(df) or by_tile(df)
    )
    monkeypatch.setattr(minhash_dedup, "_SETS_PER_BLOCK", 50)
    texts = [
        f"{random_text(1, 100)} {random_text(100 + seed, 10)}" for seed in range(280)
    ]
    texts += [f"{text} more" for text in texts[:10]]
    assert actual_groups(
        make_documents(spark, enumerate(texts)), 0.85
    ) == reference_groups(texts, 85)
    n_signatures = sum(df.count() for df in tile_inputs if "signature" in df.columns)
    n_blocks = 6
    assert len(texts) < n_signatures <= 2 * n_blocks * len(texts)


def test_keeps_one_row_per_duplicate_group(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    expected = [(1, text), (5, other_text), (6, None), (7, None), (None, text)]
    duplicates = [
        (1, text),
        (1, text),
        (2, text.upper().replace("É", "é")),
        (5, replace_random_words(text, 1, 1)),
    ]
    docs = with_clashing_columns(make_documents(spark, duplicates + expected))
    deduped = drop_near_duplicates(docs).collect()
    assert Counter(row[:2] for row in deduped) == Counter(expected)
    assert list(deduped[0][4:]) == CLASHING_COLUMNS


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_collisions_needed_increases_with_threshold():
    assert collisions_needed(0.8, 1e-6) < collisions_needed(0.85, 1e-6)
    assert collisions_needed(0.85, 1e-6) < collisions_needed(0.85, 0.01)
    assert collisions_needed(1, 1e-6) == 64
    with pytest.raises(ValueError):
        collisions_needed(0.1, 1e-6)
