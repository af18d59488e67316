"""Test quality statistics against pure Python, and robust estimates on a known distribution."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
    extract_words,
)
from tillhouse.llm.mcd import chi_square_quantile, fit_groups
from tillhouse.llm.quality import judge_quality
from tillhouse.llm.queries import quality_verdicts


def compute_base_statistics(text):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_statistics_cover_full_texts_and_edge_cases(spark):
    rng = random.Random(1)
    repeated_text = " ".join(f"w{n}" for n in range(25))
    unique_text = " ".join(f"u{n}" for n in range(50))
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\n \na b c\n \na b c\r\n#$|",
        generate_prose(rng, 49),
        unique_text,
    ]
    texts += [
        f"{repeated_text} {unique_text} {repeated_text}",
        f"{repeated_text} {unique_text[3:]} {repeated_text}",
        generate_prose(rng, 200_000),
    ]
    rows = [
        *enumerate(texts),
        (None, unique_text, None, None),
        (5, "ONE"),
        (5, "other"),
    ]
    actual = judge_quality(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    assert Counter((*row[:6], row.base_failed) for row in actual) == Counter(
        (row[0], *compute_base_statistics(row[1])) for row in rows
    )
    assert all(row.kept != row.base_failed and row.distance is None for row in actual)


def test_outlier_detection_is_per_source_and_robust_to_duplicates(spark):
    rng = random.Random(2)

    def generate_table_text() -> str:
        return generate_prose(rng, 150).replace(" ", " | ")

    inliers = [
        (generate_prose(rng, rng.randint(60, 600)), "en", "web") for _ in range(120)
    ]
    inliers += [(generate_table_text(), "en", "tables") for _ in range(55)] + [
        (generate_prose(rng, 90), None, None)
    ]
    outliers = [(generate_table_text(), "en", "web") for _ in range(20)] + [
        (generate_table_text(), "en", "rare")
    ]
    outliers += [(generate_prose(rng, 200).upper(), "en", "web")] * 400
    rows = [(doc_id, *row) for doc_id, row in enumerate(inliers + outliers)]
    accepted_rows = judge_quality(make_documents(spark, rows)).filter("kept").collect()
    assert sorted(row.doc_id for row in accepted_rows) == list(range(len(inliers)))


def test_mcd_estimates_are_robust_to_outlier_cluster(spark):
    rng = np.random.default_rng(3)
    inliers = rng.multivariate_normal([1, -2], [[1, 0.8], [0.8, 1]], 3000)
    points = np.concatenate([inliers, rng.normal([4, -5], 0.1, (1000, 2))])
    points_df = spark.createDataFrame(
        pa.table({"group": ["g"] * 4000, "vector": points.tolist()})
    )
    (fit,) = fit_groups(points_df, [0.001, 0.001], support=0.6).collect()

    support_points = inliers
    for _ in range(50):
        deviations = points - support_points.mean(axis=0)
        distances = (
            deviations @ np.linalg.inv(np.cov(support_points.T)) * deviations
        ).sum(axis=1)
        support_points = points[np.argsort(distances)[:2400]]
    whitening = np.reshape(fit.whitening, (2, 2))
    actual_cov = np.linalg.inv(whitening.T @ whitening)
    expected_cov = np.cov(support_points.T)
    assert fit.centre == pytest.approx(support_points.mean(axis=0), abs=0.08)
    assert actual_cov / actual_cov.trace() == pytest.approx(
        expected_cov / expected_cov.trace(), abs=0.03
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_quality_predictions_match_held_out_labels(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    predictions_df = (
        quality_verdicts(spark, large_dir)
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in predictions_df.collect()
    )
    assert (
        confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
    ), confusion_matrix
    assert (
        confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    ), confusion_matrix
