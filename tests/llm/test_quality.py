"""Text statistics match a reference implementation, and the MCD estimate is robust to outliers."""

from collections import Counter

import numpy as np
import pytest

from lotwise.llm import queries
from lotwise.llm.quality import drop_low_quality, evaluate_quality
from lotwise.llm.robust_covariance import chi2_quantile, fit_mcd
from lotwise.sources.tables import create_small_df
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_table_rows,
    with_clashing_columns,
    split_words,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(text: str | None) -> list:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    ]


def test_statistics_match_reference_for_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x\n \nx\n \nx \nx",
        f"{random_text(1, 5)} {random_text(2, 40)} {random_text(1, 5)}",
        f"{random_text(1, 5)} {random_text(2, 39)} {random_text(1, 5)}",
        random_text(3, 700_000, 12),
    ]
    rows = [*enumerate(texts), (14, texts[14]), (None, random_text(4, 20), None, None)]
    results = evaluate_quality(
        with_clashing_columns(make_documents(spark, rows, 1))
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        text = rows[-1][1] if row.doc_id is None else texts[row.doc_id]
        assert [row[name] for name in BASE_COLUMNS] == reference_statistics(text)
        assert row.distance is None and row.kept != row.base_failed


def test_handles_empty_input(spark):
    assert drop_low_quality(make_documents(spark, [])).isEmpty()


def test_chi_squared_quantiles_match_reference_values():
    assert chi2_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi2_quantile(0.5, 5) == pytest.approx(4.3515, abs=1e-4)


def test_mcd_fits_the_inliers_of_each_group(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    clean = rng.multivariate_normal([5, -5], covariance, 6000)
    contaminated = np.concatenate([clean[:3500], rng.normal([11, -12], 1, (1500, 2))])
    groups = [clean, contaminated, np.ones((9, 2))]
    rows = [
        (group, x.tolist()) for group, members in enumerate(groups) for x in members
    ]
    points = create_small_df(spark, rows, "group bigint, x array<double>")
    fitted = {}
    for row in fit_mcd(points, 2, support=0.6, least_spread=0.01).collect():
        whitening = np.reshape(row.whitening, (2, 2))
        fitted[row.group] = row.center, np.linalg.inv(whitening.T @ whitening)

    assert np.allclose(fitted[0][1], covariance, atol=0.12)
    for center, cov in (fitted[0], fitted[1]):
        assert np.allclose(center, [5, -5], atol=0.1)
        assert cov[0, 1] / np.sqrt(cov[0, 0] * cov[1, 1]) == pytest.approx(
            0.9, abs=0.03
        )
    assert np.allclose(fitted[2][1], 0.01**2 * np.eye(2))


def test_detects_outliers_per_group(spark, as_if_large):
    def make_price_text(seed: int) -> str:
        return random_text(seed, 120).replace(" ", " $")

    rows = [(i, random_text(i, 40 + i), "en", "web") for i in range(200)]
    rows += [(200 + i, make_price_text(i), "en", "shop") for i in range(60)]
    rows += [
        (300, random_text(1, 90), "en", None),
        (301, random_text(2, 90), None, None),
    ] * 2
    # Synthetic outliers: a quarter of one group, plus two documents in groups too small to fit.
    outliers = [(400 + i, make_price_text(i), "en", "web") for i in range(40)]
    outliers += [(500 + i, random_text(i, 90).upper(), "en", "web") for i in range(30)]
    outliers += [
        (600, make_price_text(1), "en", "rare"),
        (None, make_price_text(2), None, "web"),
    ]
    rows.append((None, random_text(3, 90), None, "web"))
    filtered = drop_low_quality(
        with_clashing_columns(make_documents(spark, rows + outliers))
    ).collect()
    assert Counter(row[:4] for row in filtered) == Counter(rows)
    assert list(filtered[0][4:]) == CLASHING_COLUMNS


def test_quality_outliers_query_agrees_with_labels(spark, sample_dir):
    results = {
        row.doc_id: row for row in queries.quality_outliers(spark, sample_dir).collect()
    }
    labels = read_table_rows(sample_dir, "labels")
    labelled = [(label["quality"], results[label["doc_id"]]) for label in labels]
    assert (
        np.mean(
            [row.kept for is_good, row in labelled if is_good and not row.base_failed]
        )
        > 0.97
    )
    assert np.mean([row.kept for is_good, row in labelled if not is_good]) < 0.1
