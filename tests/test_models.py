"""Test the models against NumPy reference implementations and on holdout sales."""

import math
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tests.comparing import run_sql
from tests.rows import count_rows_by, make_line, make_staged_df
from tillhouse.models.lifetime import (
    fit_model,
    estimate_lifetime_values,
    build_purchase_histories,
)
from tillhouse.models.propensity import churn_probabilities, spend_scores
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.segments import segment_customers
from tillhouse.plans.facts import to_sales
from tillhouse.plans.features import RFM_COLUMNS
from tillhouse.queries import predictions
from tillhouse.queries.customers import AS_OF
from tillhouse.queries.index import all_queries
from tillhouse.queries.predictions import TRAINED_AT
from tillhouse.queries.sql_parts import ATTRIBUTABLE_SALES, rfm_sql
from tillhouse.sources.dataset import read_extract


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def compute_expected_features(data_dir: str, start: date, end: date) -> pd.DataFrame:
    date_filter = f"invoice_date >= '{start}' AND invoice_date < '{end}'"
    sales_sql = f"(FROM {ATTRIBUTABLE_SALES} WHERE amount >= 0 AND {date_filter})"
    return index_by_customer(run_sql(data_dir, rfm_sql(sales_sql, str(end))))


def index_by_customer(table) -> pd.DataFrame:
    return (
        table.to_pandas().set_index("customer_id", verify_integrity=True).sort_index()
    )


def build_design_matrix(features: pd.DataFrame) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(features)), np.log1p(features[list(RFM_COLUMNS)])]
    )


def build_training_set(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return features as of the training date and each customer's future spend (NaN if none)."""
    train_features = compute_expected_features(data_dir, date.min, TRAINED_AT)
    return train_features, compute_expected_features(
        data_dir, TRAINED_AT, AS_OF
    ).monetary.reindex(train_features.index)


def test_churn_scores_match_newtons_method(spark, data_dir):
    train_features, future_spend = build_training_set(data_dir)
    x = build_design_matrix(train_features)
    churned = future_spend.isna().to_numpy()
    ridge = np.diag([0, 0.01, 0.01, 0.01])
    weights = np.zeros(4)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * probs * (1 - probs)) @ x / len(x) + ridge
        weights -= np.linalg.solve(
            hessian, x.T @ (probs - churned) / len(x) + ridge @ weights
        )

    current_features = compute_expected_features(data_dir, date.min, AS_OF)
    result = index_by_customer(predictions.churn_scores(spark, data_dir).toArrow())
    assert result.index.equals(current_features.index)
    expected = 1 / (1 + np.exp(-build_design_matrix(current_features) @ weights))
    np.testing.assert_allclose(result.churn_probability, expected, rtol=1e-8)


def test_spend_scores_match_ridge_regression(spark, data_dir):
    train_features, future_spend = build_training_set(data_dir)
    penalty_rows = np.sqrt(0.01 * len(train_features)) * np.eye(4)[1:]
    target = np.concatenate([np.log1p(future_spend.fillna(0)), np.zeros(3)])
    weights, *_ = np.linalg.lstsq(
        np.vstack([build_design_matrix(train_features), penalty_rows]), target
    )

    current_features = compute_expected_features(data_dir, date.min, AS_OF)
    result = index_by_customer(
        predictions.future_spend_scores(spark, data_dir).toArrow()
    )
    assert result.index.equals(current_features.index)
    np.testing.assert_allclose(
        result.spend_score,
        np.exp(build_design_matrix(current_features) @ weights),
        rtol=1e-9,
    )


def test_scores_with_empty_or_single_label_training_set(spark):
    def make_sales_df(*days: str):
        return to_sales(make_staged_df(spark, *(make_line(day, day) for day in days)))

    def count_churn_scores(*days: str) -> Counter:
        return count_rows_by(
            churn_probabilities(make_sales_df(*days), TRAINED_AT, AS_OF),
            "churn_probability",
        )

    assert count_churn_scores("2010-10-31") == {1.0: 1}
    assert count_churn_scores("2010-10-31", "2010-11-01") == {0.0: 1}
    assert count_churn_scores("2010-11-01") == {None: 1}
    assert count_rows_by(
        spend_scores(make_sales_df("2010-11-01"), TRAINED_AT, AS_OF)
    ) == {(1, None): 1}
    assert count_rows_by(
        spend_scores(make_sales_df("2010-10-31"), TRAINED_AT, AS_OF)
    ) == {(1, 1.0): 1}


def compute_centroid_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segments_converge_close_to_best_kmeans_restart(spark, data_dir):
    result = index_by_customer(predictions.rfm_segments(spark, data_dir).toArrow())
    features = compute_expected_features(data_dir, date.min, AS_OF)
    pd.testing.assert_frame_equal(result[list(RFM_COLUMNS)], features)
    assert set(result.segment) == set(range(5))

    log_features = build_design_matrix(features)[:, 1:]
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    distances = compute_centroid_distances(points, result.segment.to_numpy())
    cost = distances[np.arange(len(points)), result.segment].sum()
    assert distances.min(axis=1).sum() >= 0.99 * cost
    if len(points) >= 300:
        for seed in range(50):
            labels = np.random.default_rng(seed).integers(5, size=len(points))
            for _ in range(50):
                labels = compute_centroid_distances(points, labels).argmin(axis=1)
            assert (
                compute_centroid_distances(points, labels).min(axis=1).sum()
                >= 0.8 * cost
            )


@pytest.mark.parametrize(
    ("kinds", "alike"), [(1, 1), (2, 1), (5, 1), (1, 60), (3, 60), (5, 60)]
)
def test_few_distinct_rfm_profiles_get_separate_segments(spark, kinds, alike):
    prices = [1.0] * alike + [1.0 + 100.0**-i for i in range(1, kinds)]
    lines = [
        make_line("1", "2011-01-01", customer_id=n, unit_price=p)
        for n, p in enumerate(prices)
    ]
    counts = count_rows_by(
        segment_customers(to_sales(make_staged_df(spark, *lines)), AS_OF),
        "monetary",
        "segment",
    )
    assert len(counts) == len({segment for _, segment in counts}) == kinds


def test_lifetime_value_beats_run_rate_baseline_on_holdout(spark, large_dir):
    sales_df = read_extract(spark, large_dir, "stored_facts")
    horizon_days = (AS_OF - TRAINED_AT).days
    result = index_by_customer(
        estimate_lifetime_values(sales_df, TRAINED_AT, horizon_days).toArrow()
    )
    train_features, future_spend = build_training_set(large_dir)
    assert result.index.equals(train_features.index)

    first_purchase_sql = f"SELECT customer_id, min(invoice_date) AS at FROM {ATTRIBUTABLE_SALES} GROUP BY 1"
    age = (
        datetime(2010, 11, 1)
        - index_by_customer(run_sql(large_dir, first_purchase_sql))["at"]
    ).dt.days + 1
    baseline = (
        train_features.monetary / age.reindex(train_features.index) * horizon_days
    )
    actual_spend = future_spend.fillna(0)
    assert (result.horizon_value - actual_spend).abs().mean() < (
        baseline - actual_spend
    ).abs().mean()
    repurchase_rate = (
        future_spend.notna().groupby(result.active_probability > 0.5).mean()
    )
    assert repurchase_rate[True] > 2 * repurchase_rate[False]


@pytest.mark.parametrize(
    ("start", "end"),
    [
        (date(2010, 5, 1), date(2010, 8, 1)),
        (date(2010, 8, 1), TRAINED_AT),
        (TRAINED_AT, AS_OF),
    ],
)
def test_most_frequent_customer_forecast_is_within_factor_of_two(
    spark, large_dir, start, end
):
    sales_df = read_extract(spark, large_dir, "stored_facts")
    result = index_by_customer(
        estimate_lifetime_values(sales_df, start, (end - start).days).toArrow()
    )
    top_customer_id = result.purchase_days.idxmax()
    actual_spend = compute_expected_features(large_dir, start, end).monetary[
        top_customer_id
    ]
    assert 0.5 < result.horizon_value[top_customer_id] / actual_spend < 2


def test_lifetime_fit_matches_pattern_search_on_exact_days(spark, medium_dir):
    histories_df = build_purchase_histories(
        read_extract(spark, medium_dir, "stored_facts"), AS_OF
    )
    repeats, age_at_last, age = np.array(
        histories_df.select("repeats", "age_at_last", "age").collect()
    ).T
    prior_mean = np.log([1.0, 0.02, 1.0, 0.05])
    log_gamma = np.vectorize(math.lgamma)

    def log_beta(a, b):
        return log_gamma(a) + log_gamma(b) - log_gamma(a + b)

    def log_posterior(log_params):
        shape, mean_rate, a, odds = np.exp(log_params)
        scale, b = shape / mean_rate, a / odds
        log_churned = log_beta(a + 1, b + repeats) - (shape + repeats) * np.log(
            scale + age_at_last
        )
        log_active = log_beta(a, b + repeats + 1) - (shape + repeats) * np.log(
            scale + age
        )
        common_term = (
            log_gamma(shape + repeats) - log_gamma(shape) + shape * np.log(scale)
        )
        log_likelihoods = (
            common_term - log_beta(a, b) + np.logaddexp(log_churned, log_active)
        )
        return log_likelihoods.sum() - ((log_params - prior_mean) ** 2).sum() / 200

    best, step_size = prior_mean, 1.0
    while step_size > 1e-5:
        candidate = max(
            [best, *(best + step_size * np.vstack([np.eye(4), -np.eye(4)]))],
            key=log_posterior,
        )
        best, step_size = candidate, step_size / 2 if candidate is best else step_size
    assert list(fit_model(histories_df).values()) == pytest.approx(
        np.exp(best), rel=2e-3
    )


def test_lifetime_values_are_finite_and_within_bounds(spark, data_dir):
    result = index_by_customer(
        predictions.customer_lifetime_value(spark, data_dir).toArrow()
    )
    assert result.index.equals(
        compute_expected_features(data_dir, date.min, AS_OF).index
    )
    assert np.isfinite(result).all(axis=None) and (result >= 0).all(axis=None)
    assert (result.active_probability <= 1).all()


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_dir):
    purchases = run_sql(
        large_dir,
        f"""
        SELECT DISTINCT customer_id, stock_code, sale_date >= '{TRAINED_AT}' AS unseen
        FROM stored_facts WHERE quantity > 0
        """,
    ).drop_null()
    train_pairs, holdout_pairs = set(), set()
    for customer, code, is_holdout in (row.values() for row in purchases.to_pylist()):
        (holdout_pairs if is_holdout else train_pairs).add((customer, code))
    train_customers = {customer for customer, _ in train_pairs}
    best_sellers = [
        code for code, _ in Counter(code for _, code in train_pairs).most_common(10)
    ]

    result = predictions.product_recommendations(spark, large_dir).collect()
    recommended_pairs = {(row.customer_id, row.stock_code) for row in result}
    assert len(recommended_pairs) == len(result)
    expected_ranks = [
        (customer, rank)
        for customer in sorted(train_customers)
        for rank in range(1, 11)
    ]
    assert sorted(row[:2] for row in result) == expected_ranks
    baseline = {
        (customer, code) for customer in train_customers for code in best_sellers
    }
    assert len(recommended_pairs & holdout_pairs) > 1.2 * len(baseline & holdout_pairs)


def test_recommendations_use_only_earlier_purchases_of_known_products(spark):
    lines_df = make_staged_df(
        spark,
        make_line("1", "2010-10-01", stock_code="A"),
        make_line("2", "2010-10-01", stock_code="B", customer_id=2),
        make_line("3", "2010-11-01", stock_code="later", customer_id=3),
        make_line("4", "2010-10-01", stock_code="none taken", quantity=0),
        make_line("5", "2010-10-01", stock_code=None),
        make_line("6", None, stock_code="undated"),
    )
    assert set(count_rows_by(recommend_products(to_sales(lines_df), TRAINED_AT))) == {
        (1, 1, "A"),
        (1, 2, "B"),
        (2, 1, "B"),
        (2, 2, "A"),
    }


@pytest.mark.parametrize(
    "name",
    [
        "rfm_segments",
        "churn_scores",
        "future_spend_scores",
        "customer_lifetime_value",
        "product_recommendations",
    ],
)
def test_empty_sales_produce_no_predictions(spark, empty_dir, name):
    assert all_queries()[name](spark, empty_dir).collect() == []
