"""Test text statistics, robust covariance estimation and per-group outlier detection."""

import re
from collections import Counter

import numpy as np
import pytest

from stayscout.llm.quality_rules import STATISTIC_COLUMNS, apply_quality_rules
from stayscout.llm.robust_covariance import (
    RobustCovarianceEstimator,
    chi_square_quantile,
)
from stayscout.llm.workspace import workspace
from stayscout.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_checked_results,
)
from tests.support import to_records

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_statistics(text: str) -> list[int]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    trigrams_per_word = (trigrams[max(i - 2, 0) : i + 1] for i in range(len(words)))
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(re.findall("[A-Z]", text)),
        len(lines),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        sum(
            any(counts[trigram] > 1 for trigram in word_trigrams)
            for word_trigrams in trigrams_per_word
        ),
    ]


def test_statistics_and_base_rules_handle_edge_cases(spark):
    texts = [
        generate_text(1, 49),
        generate_text(2, 50),
        "<a>\n <a>\n<a>\r\n<a>\n\n \n \n#*$%&|",
    ]
    texts += [
        f"{generate_text(3, 25)} {generate_text(4, gap)} {generate_text(3, 25)}"
        for gap in (49, 50)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    results = collect_checked_results(
        apply_quality_rules(create_documents_df(spark, rows)), rows
    )
    for row in results:
        assert [
            row[name] for name in STATISTIC_COLUMNS
        ] == compute_reference_statistics(row["text"] or "")
        assert row["distance"] is None and row["kept"] == (not row["base_failed"])
    failed_by_id = {row["doc_id"]: row["base_failed"] for row in results}
    assert [failed_by_id[n] for n in (0, 1, 2, 3, 4, 9000)] == [
        True,
        False,
        True,
        True,
        False,
        True,
    ]


def test_detects_outliers_per_source_with_language_fallback_for_small_sources(spark):
    def format_as_table(text: str) -> str:
        return text.replace(" ", " | ")

    cases = [
        (150, "blog", str, True),
        (60, "blog", format_as_table, False),
        (15, "blog", str.upper, False),
        (30, None, format_as_table, True),
        (3, None, str, False),
        (60, "news", str, True),
        (2, "tiny", str, True),
        (5, "tiny", str.upper, False),
    ]
    expanded_cases = [case for count, *case in cases for _ in range(count)]
    rows = [
        (n, transform(generate_text(n, 90)), "xx", source)
        for n, (source, transform, _) in enumerate(expanded_cases)
    ]
    results = collect_checked_results(
        apply_quality_rules(create_documents_df(spark, rows), min_group=30), rows
    )
    assert [row["kept"] for row in results] == [
        should_keep for _, _, should_keep in expanded_cases
    ]


def test_robust_covariance_ignores_outlier_cluster_and_converges_on_full_dataset(spark):
    rng = np.random.default_rng(5)
    inliers = rng.multivariate_normal([1, -2], [[1, 0.8], [0.8, 1]], 16_000)
    points = np.vstack([inliers, rng.normal([5, -8], 1, (4000, 2))])
    rows = [("g", n * 7919 % 20_011, point) for n, point in enumerate(points.tolist())]
    features_df = create_small_df(
        spark, rows, "group string, lot long, features array<double>"
    )
    with workspace(spark) as ws:
        [estimate] = to_records(
            RobustCovarianceEstimator((1e-6, 1e-6), 0.75).fit(features_df, 10, ws)
        )
    whitened = (points - estimate["center"]) @ np.reshape(
        estimate["whitening"], (2, 2)
    ).T
    support_indices = np.argsort((whitened**2).sum(axis=1))[:15_000]
    assert support_indices.max() < len(inliers)
    assert estimate["center"] == pytest.approx([1, -2], abs=0.03)
    assert whitened[support_indices].mean(axis=0) == pytest.approx([0, 0], abs=0.005)
    covariance = np.cov(whitened[support_indices].T)
    assert covariance / covariance[0, 0] == pytest.approx(np.eye(2), abs=0.01)


def test_chi_square_quantiles_match_published_tables():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)
    assert chi_square_quantile(0.5, 2) == pytest.approx(2 * np.log(2))
