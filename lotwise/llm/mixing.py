"""Weighted source mixing that fills each source's token budget by solving a subset-sum problem.

Each source is repeated in full as many times as its target allows. To fill the remainder, documents
are counted by exact length, a bounded knapsack decides how many of each length to select, and
seeded sampling decides which ones. The knapsack only receives one row per distinct length, not the
documents; a source of n tokens has at most sqrt(2n) + 1 distinct lengths.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from lotwise.functions.columns import double_array_literal
from lotwise.llm.documents import DOC_KEY, replicate_rows, select_with_key
from lotwise.llm.words import word_count
from lotwise.operators.joins import lookup_join
from lotwise.operators.ordered import ordered_scan, position
from lotwise.scratch import materialize
from lotwise.session import register_pickle_by_value
from lotwise.sources.tables import create_small_df

register_pickle_by_value(__name__)

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_MIN_KNAPSACK_BUDGET = 1 << 16
_MEDIANS_IN_KNAPSACK = 8
_QUOTA_SCHEMA = "source string, size bigint, source_size bigint, target double, repeats bigint, extra bigint"


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source by name, falling back to ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_small_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return lookup_join(sources, weights_df, ["source"]).fillna(default, "weight")

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that cycles ``weights`` over sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        sources = sources.withColumn("unnamed", isnull("source"))
        ranked_sources = ordered_scan(
            sources, [], ["unnamed", "source"], place=position()
        )
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        return ranked_sources.withColumn(
            "weight", get(double_array_literal(weights), weight_index)
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    fraction: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    A budget of ``fraction`` times the total size is allocated to the sources by weight. Each target
    is capped at ``max_repeats`` times the source's size, and the excess is redistributed until no
    source exceeds its cap. ``size`` is the document length in tokens and defaults to word count.

    Returns ``doc_id``, ``row_hash``, ``source``, ``size``, ``source_size``, the source's
    ``target``, ``copies`` and ``taken`` (copies times size). For each source, ``taken`` sums to the
    rounded target if the knapsack finds an exact solution, and otherwise differs from it by at most
    half the length of the longest document. The plan depends only on the rows and the seed.

    A null source is treated as a separate source. Null or empty texts have size 0 and are included
    once per full repeat of their source. Long texts are never split. Documents of equal length are
    sampled by a hash of seed, id and content; rows without an id and each copy of a duplicate row
    are sampled like any other. Empty input returns no rows, and extra columns are ignored.
    """
    size = (
        word_count(col("text"))
        if size is None
        else greatest(size.cast("bigint"), lit(0))
    )
    doc_sizes = materialize(
        select_with_key(docs, col("source").cast("string"), size.alias("size"))
    )
    length_counts = materialize(
        doc_sizes.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    sources = length_counts.groupBy("source").agg(
        expr("sum(size * documents)").alias("source_size")
    )
    targets = _with_targets(materialize(weighting(sources)), fraction, max_repeats)

    def compute_source_quotas(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("size")
        source_size = rows["source_size"][0].as_py()
        target = rows["target"][0].as_py()
        repeats, remainder = (
            divmod(round(target), source_size) if source_size else (0, 0)
        )
        extra_counts = fit_budget(
            rows["size"].to_numpy(), rows["documents"].to_numpy(), remainder, seed
        )
        quotas = rows.select(["source", "size", "source_size", "target"])
        quotas = quotas.append_column("repeats", pa.repeat(repeats, len(rows)))
        return quotas.append_column("extra", pa.array(extra_counts))

    by_source = lookup_join(length_counts, targets, ["source"]).groupBy("source")
    quotas = by_source.applyInArrow(compute_source_quotas, _QUOTA_SCHEMA)
    hashed_docs = doc_sizes.withColumn("draw", xxhash64(lit(seed), *DOC_KEY))
    ranked_docs = ordered_scan(
        hashed_docs, ["source", "size"], ["draw", *DOC_KEY], place=position()
    )
    copies = expr("repeats + int(place <= extra)")
    return lookup_join(ranked_docs, quotas, ["source", "size"]).select(
        *DOC_KEY,
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` as many times as ``plan`` specifies, keeping all columns."""
    return replicate_rows(docs, plan, F.sum("copies"))


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each length to select to fill the budget.

    ``lengths`` must be sorted ascending. Most of a large budget is allocated across the lengths in
    proportion to their counts, to avoid bias towards long or short documents. The knapsack fills
    the remainder.
    """
    selected_counts = np.zeros(len(lengths), np.int64)
    median_length = int(lengths[np.searchsorted(np.cumsum(counts), counts.sum() / 2)])
    knapsack_budget = max(_MIN_KNAPSACK_BUDGET, _MEDIANS_IN_KNAPSACK * median_length)
    total_size = int(lengths @ counts)
    proportional_budget = max(budget - knapsack_budget, 0)
    cumulative_size = allocated = 0
    for i in np.flatnonzero(lengths)[::-1]:
        length, count = int(lengths[i]), int(counts[i])
        cumulative_size += length * count
        selected_counts[i] = min(
            count,
            (proportional_budget * cumulative_size // total_size - allocated) // length,
        )
        allocated += length * int(selected_counts[i])
    return selected_counts + bounded_knapsack(
        lengths, counts - selected_counts, budget - allocated, seed
    )


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts, bounded by ``counts``, whose total length is closest to the budget.

    Ties resolve to the lower total. Each count is split into bundles of 1, 2, 4, ... documents,
    which are processed in a seeded order. For backtracking, ``backpointers`` records the bundle
    that first made each total reachable.
    """
    max_total = budget + min(budget, int(lengths.max()))
    bundles = [
        (i, bundle_size)
        for i in np.random.default_rng(seed).permutation(np.flatnonzero(lengths))
        for bundle_size in _binary_split(
            min(int(counts[i]), max_total // int(lengths[i]))
        )
    ]
    bundles.sort(key=lambda bundle: bundle[1])
    reachable = np.zeros(max_total + 1, bool)
    backpointers = np.zeros(max_total + 1, np.int32)
    reachable[0] = True
    for bundle_index, (i, bundle_size) in enumerate(bundles):
        if reachable[budget]:
            break
        length = int(lengths[i]) * bundle_size
        new_totals = length + np.flatnonzero(reachable[:-length] & ~reachable[length:])
        reachable[new_totals], backpointers[new_totals] = True, bundle_index

    totals = np.flatnonzero(reachable)
    remaining = totals[np.abs(totals - budget).argmin()]
    selected_counts = np.zeros(len(lengths), np.int64)
    while remaining:
        i, bundle_size = bundles[backpointers[remaining]]
        selected_counts[i] += bundle_size
        remaining -= lengths[i] * bundle_size
    return selected_counts


def _binary_split(count: int) -> list[int]:
    parts = [1 << power for power in range((count + 1).bit_length() - 1)]
    return parts + [count - sum(parts)] * (count > sum(parts))


def _with_targets(sources: DataFrame, fraction: float, max_repeats: int) -> DataFrame:
    """Compute targets, raising the tokens per unit weight until uncapped sources fill the budget."""
    cap = col("source_size") * max_repeats
    weight = greatest("weight", lit(0.0))
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= tokens_per_weight * weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight).cast("decimal(38, 18)")),
        ).first()
        next_tokens_per_weight = (
            (fraction * total_size - capped_size) / float(uncapped_weight)
            if uncapped_weight
            else 0.0
        )
        if next_tokens_per_weight <= tokens_per_weight:
            target = least(cap.cast("double"), tokens_per_weight * weight)
            return sources.select("source", "source_size", target.alias("target"))
        tokens_per_weight = next_tokens_per_weight
