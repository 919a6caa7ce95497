"""The knapsack solver is optimal, and mixes meet their targets regardless of partitioning."""

from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm import queries
from lotwise.llm.mixing import (
    bounded_knapsack,
    fit_budget,
    mix_documents,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
    word_counts,
    split_words,
)


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets, budget = {}, sum(sizes.values())
    while True:
        shares = {
            name: Fraction(budget * w, sum(weights.values()))
            for name, w in weights.items()
        }
        capped_sources = [
            name for name, share in shares.items() if share > 3 * sizes[name]
        ]
        if not capped_sources:
            return {name: float(target) for name, target in (targets | shares).items()}
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            budget -= targets[name]
            del weights[name]


def totals(rows: list, column: str) -> Counter:
    sums = Counter()
    for row in rows:
        sums[row.source] += row[column]
    return sums


@settings(deadline=None, max_examples=200)
@given(
    stock=st.dictionaries(
        st.integers(0, 40), st.integers(0, 5), min_size=1, max_size=4
    ),
    budget=st.integers(0, 300),
)
def test_knapsack_matches_brute_force_optimum(stock, budget):
    lengths, counts = np.array(sorted(stock.items())).T
    selected_counts = bounded_knapsack(lengths, counts, budget, seed=1)
    choices = product(*[range(count + 1) for count in counts])
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(lengths @ selected_counts - budget) == min(
        abs(lengths @ x - budget) for x in choices
    )


def test_large_budget_is_met_exactly_with_uniform_sampling_rate():
    lengths = np.arange(0, 20_000)
    counts = 10**10 // (lengths + 50)
    budget = int(lengths @ counts) * 3 // 10
    selected_counts = fit_budget(lengths, counts, budget, seed=1)
    assert lengths @ selected_counts == budget
    assert np.allclose(selected_counts[1:] / counts[1:], 0.3, atol=0.001)


def test_mix_handles_edge_case_skewed_and_duplicate_rows(spark, as_if_large):
    rows = [(i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(100 + i, random_text(i, 7), "en", "hot") for i in range(400)]
    rows += [(600 + i, random_text(i, 1 + i), "en", "Zé😀￿"[i % 4]) for i in range(160)]
    rows += [(900, random_text(0, 9), "en", "twice")] * 301 + [
        (None, "no id", "en", "hot")
    ]
    rows += [(901, "", "en", ""), (902, random_text(1, 3000), "en", "long")]
    docs = with_clashing_columns(make_documents(spark, rows))
    plan = plan_mix(docs, round_robin_weights([1, 2, 3]))
    plan_rows = plan.collect()

    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    selected_sizes = totals(plan_rows, "taken")
    assert {row.source: row.source_size for row in plan_rows} == sizes
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    for source, target in targets.items():
        max_doc_size = max(row.size for row in plan_rows if row.source == source)
        assert abs(selected_sizes[source] - target) <= max_doc_size / 2 + 0.5
    assert len(plan_rows) == len(rows) and all(
        0 <= row.copies <= 3 for row in plan_rows
    )

    repartitioned_rows = plan_mix(
        make_documents(spark, rows[::-1], 5), round_robin_weights([1, 2, 3])
    ).collect()
    assert Counter(repartitioned_rows) == Counter(plan_rows)
    mixed = mix_documents(docs, plan).collect()
    assert Counter(row.doc_id for row in mixed) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert list(mixed[0][4:]) == CLASHING_COLUMNS


def test_named_weights_with_reduced_budget(spark):
    rows = [(i, random_text(i, 1 + i % 30), "en", "abc"[i % 3]) for i in range(300)]
    plan_rows = plan_mix(
        make_documents(spark, rows), weights_by_name({"a": 3, "b": 1}), 0.4
    ).collect()
    budget = 0.4 * sum(row.size for row in plan_rows)
    assert totals(plan_rows, "taken") == {
        "a": round(0.75 * budget),
        "b": round(budget / 4),
        "c": 0,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_or_blank_input(spark, rows):
    plan_rows = plan_mix(
        make_documents(spark, rows), round_robin_weights([1, 2, 3])
    ).collect()
    assert [(row.size, row.target, row.taken) for row in plan_rows] == [
        (0, 0.0, 0)
    ] * len(rows)


def test_source_mix_query_matches_reference_targets(spark, sample_dir):
    plan_rows = queries.source_mix(spark, sample_dir).collect()
    sizes = word_counts(sample_dir)
    targets = reference_targets(totals(plan_rows, "size"))
    assert {row.doc_id: row.size for row in plan_rows} == sizes
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert sum(row.taken for row in plan_rows) == pytest.approx(
        sum(sizes.values()), rel=0.02
    )
