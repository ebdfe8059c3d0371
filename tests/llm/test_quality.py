"""Test the quality filtering rules. All low-quality examples are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from laneledger.llm.covariance import chi_squared_quantile, fit_mcd
from laneledger.llm.quality import drop_low_quality, score_quality
from laneledger.llm.queries import quality_verdicts
from tests.llm.support import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference_including_edge_cases(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "a ", "a ", "b ", "é#\n", "\n", "<|>\t", "\x0b"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ] + make_edge_case_rows()
    rows.append((200, generate_text(1, 70) + 2 * (" " + generate_text(2, 15))))
    scored_df = score_quality(create_documents_df(spark, rows))
    assert to_multiset(scored_df.select("doc_id", *METRIC_COLUMNS)) == to_multiset(
        (row[0], *expected_metrics(row[1])) for row in rows
    )
    assert scored_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_drops_outliers_per_source_even_when_a_third_are_low_quality(spark):
    def make_table_text(n):
        return generate_text(n).replace(" ", " | ")

    good_rows = [
        (n, generate_text(n), "aa", "web" if n < 60 else "books") for n in range(100)
    ]
    good_rows += [(n, make_table_text(n), "aa", "tables") for n in range(100, 140)]
    good_rows += [
        (150, generate_text(150), "aa", "rare"),
        (151, generate_text(151), None, None),
        (3, generate_text(3)),
    ]
    bad_rows = [(n, make_table_text(n)) for n in range(200, 230)]
    bad_rows += [
        (230, generate_text(230).upper()),
        (231, generate_text(231), "aa", "tables"),
        (232, None),
    ]
    bad_rows += [
        (233, " ".join(4 * (word + " ") for word in generate_text(233).split())),
        (3, make_table_text(3)),
    ]
    result_df = drop_low_quality(create_documents_df(spark, good_rows + bad_rows))
    assert to_multiset(result_df) == to_multiset(create_documents_df(spark, good_rows))


def test_mcd_estimate_is_robust_to_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.6, 0.0], [0.6, 1.0, -0.3], [0.0, -0.3, 0.5]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 4000)
    points = np.round(np.vstack([inliers, rng.normal(8, 0.5, (2000, 3))]) * 1024) / 1024
    points_df = spark.createDataFrame(
        [(0, point) for point in points.tolist()], ["group", "point"]
    )
    fit = fit_mcd(points_df, [0.05] * 3).first()
    assert fit.members == 6000
    assert fit.centre == pytest.approx([1, 2, 3], abs=0.06)
    estimated_cov = np.linalg.inv(np.reshape(fit.precision, (3, 3)))
    assert estimated_cov / estimated_cov[0, 0] == pytest.approx(covariance, abs=0.06)
    assert 0.7 < estimated_cov[0, 0] < 1.1


def test_chi_squared_quantile_approximates_tabulated_value():
    assert chi_squared_quantile(7, 0.025) == pytest.approx(16.013, rel=0.01)


def test_quality_verdicts_agree_with_sample_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_df = (
        quality_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion = to_multiset(scored_df.select("quality", "kept"))
    assert confusion[1, False] <= 0.01 * confusion[1, True]
    assert confusion[0, True] <= 0.05 * confusion[0, False]
