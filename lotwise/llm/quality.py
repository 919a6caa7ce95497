"""Filter out documents that are statistical outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    posexplode,
    sqrt,
    xxhash64,
)

from lotwise.llm.documents import replicate_rows, select_with_key, valid_text
from lotwise.llm.robust_covariance import chi2_quantile, fit_mcd, squared_distance
from lotwise.llm.text_statistics import with_statistics
from lotwise.operators.joins import lookup_join
from lotwise.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Log and square root transforms make the skewed ratios closer to normal and similar in scale.
FEATURES = (
    "ln(word_chars / n_words) / 2",
    "sqrt(n_symbols / n_words)",
    "sqrt(n_capital_words / n_words)",
    "sqrt(n_letterless_words / n_words)",
    "n_dup_lines / (n_lines + 10)",
    "ln(n_distinct_words) / ln(n_words)",
)


def evaluate_quality(
    docs: DataFrame,
    tail: float = 1e-4,
    support: float = 0.5,
    least_spread: float = 0.1,
    min_group_size: int = 50,
) -> DataFrame:
    """Return each row's key, group and statistics, plus ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words, or if more than
    ``MAX_REPEAT_PERCENT`` percent of them are in repeated passages. For each language and source, a
    minimum covariance determinant (MCD) estimate is fitted to the ``FEATURES`` of the remaining
    texts, with support fraction ``support``. A text is rejected if its Mahalanobis ``distance`` has
    an upper-tail probability below ``tail`` for normally distributed data. Each feature's spread is
    floored at ``least_spread``, so one symbol doesn't make a text an outlier when most have none.

    Groups with fewer than ``min_group_size`` texts fall back to the whole language, then to the
    whole corpus. If that is also too small, the distance is null and only the base rules apply.

    A null language or source is treated as a regular group value. Null or empty texts fail the base
    rules, and long texts are not truncated. Duplicate rows and rows without an id are all counted,
    and rows in the same group with equal statistics get the same result. Empty input returns no
    rows, and extra columns are ignored.
    """
    group_cols = [col(name).cast("string") for name in ("lang", "source")]
    doc_stats = materialize(
        with_statistics(select_with_key(docs, *group_cols, valid_text()))
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    doc_features = doc_stats.withColumn("base_failed", expr(base_failed_sql))
    doc_features = doc_features.withColumn(
        "x", expr(f"if(base_failed, NULL, array({', '.join(FEATURES)}))")
    )

    valid_docs = doc_features.filter("NOT base_failed")
    peer_groups = materialize(_select_peer_groups(valid_docs, min_group_size))
    points = valid_docs.select("x", explode(_group_hierarchy()).alias("group"))
    points = lookup_join(
        points, peer_groups.select("group").distinct(), ["group"], "left_semi"
    )
    estimates = fit_mcd(materialize(points), len(FEATURES), support, least_spread)

    scored_docs = lookup_join(
        doc_features, peer_groups.join(estimates, "group"), ["lang", "source"]
    )
    scored_docs = scored_docs.withColumn(
        "distance", sqrt(squared_distance(len(FEATURES)))
    )
    is_outlier = col("distance") > chi2_quantile(1 - tail, len(FEATURES)) ** 0.5
    is_kept = ~col("base_failed") & ~coalesce(is_outlier, lit(False))
    return scored_docs.select(
        *doc_stats.columns, "base_failed", "distance", is_kept.alias("kept")
    )


def drop_low_quality(docs: DataFrame, **settings: float) -> DataFrame:
    """Return the rows kept by ``evaluate_quality`` under ``settings``, with all their columns."""
    return replicate_rows(docs, evaluate_quality(docs, **settings), count_if("kept"))


def _group_hierarchy() -> Column:
    """Return a row's group ids at the (language, source), language and corpus levels."""
    language_key = [isnull("lang"), "lang"]
    source_key = [isnull("source"), "source"]
    return array(
        xxhash64(*language_key, *source_key),
        xxhash64(*language_key),
        lit(0).cast("bigint"),
    )


def _select_peer_groups(valid_docs: DataFrame, min_group_size: int) -> DataFrame:
    """Select the most specific ``group`` that is large enough for each language and source."""
    counts = valid_docs.groupBy("lang", "source").count()
    group_levels = posexplode(_group_hierarchy()).alias("width", "group")
    candidate_groups = materialize(counts.select("*", group_levels))
    group_sizes = candidate_groups.groupBy("group").agg(F.sum("count").alias("size"))
    eligible_groups = lookup_join(
        candidate_groups,
        group_sizes.filter(col("size") >= min_group_size),
        ["group"],
        "inner",
    )
    return eligible_groups.groupBy("lang", "source").agg(
        min_by("group", "width").alias("group")
    )
