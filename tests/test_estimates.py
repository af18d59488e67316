"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

import numpy as np
import pytest

from tests.comparing import run_sql
from tillhouse.queries import customers, quality
from tillhouse.queries.sql_parts import ATTRIBUTABLE_SALES, rfm_sql
from tillhouse.schemas import STAGED_LINE


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_approx_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_approx_rank(estimate: float, values: np.ndarray, quantile: float) -> None:
    target_rank = quantile * len(values)
    rank_tolerance = 0.001 * len(values) + 1
    epsilon = 1e-9 * abs(estimate)
    assert (values < estimate - epsilon).sum() <= target_rank + rank_tolerance
    assert (values <= estimate + epsilon).sum() >= target_rank - rank_tolerance


def test_active_customers(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        WITH visits AS (
            SELECT DISTINCT sale_date AS day, customer_id FROM stored_facts
            WHERE customer_id IS NOT NULL
        )
        SELECT sale_date, count(*) FILTER (day = sale_date) AS in_day,
            count(DISTINCT customer_id) AS in_month
        FROM (SELECT DISTINCT day AS sale_date FROM visits)
        JOIN visits ON day BETWEEN sale_date - 29 AND sale_date
        GROUP BY sale_date ORDER BY sale_date
        """,
    )
    result = sorted(customers.approx_active_customers(spark, data_dir).collect())
    for row, expected in zip(result, exact.to_pylist(), strict=True):
        assert row.sale_date == expected["sale_date"]
        assert_approx_count(row.customers_1d, expected["in_day"])
        assert_approx_count(row.customers_30d, expected["in_month"])


def test_rfm_cut_points(spark, data_dir):
    features = run_sql(data_dir, rfm_sql(ATTRIBUTABLE_SALES, "2011-02-01"))
    result = customers.approx_rfm_cut_points(spark, data_dir).collect()
    assert (
        len({row[:2] for row in result})
        == len(result)
        == (15 if features.num_rows else 0)
    )
    for feature_name, percentile, cut_point in result:
        assert_approx_rank(
            cut_point, features[feature_name].to_numpy(), percentile / 100
        )


def test_staging_profile(spark, data_dir):
    profile = quality.approx_staging_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == STAGED_LINE.names
    lines = run_sql(data_dir, "FROM staged_lines")
    count_distinct_sql = "SELECT count(DISTINCT COLUMNS(*)) FROM staged_lines"
    (distinct_counts,) = run_sql(data_dir, count_distinct_sql).to_pylist()
    for row in profile:
        column = lines[row.column_name]
        assert (row.row_count, row.null_count) == (len(column), column.null_count)
        assert_approx_count(row.distinct_estimate, distinct_counts[row.column_name])
        estimates = {0.01: row.p01, 0.5: row.p50, 0.99: row.p99}
        if row.column_name in ("quantity", "unit_price") and len(column):
            values = column.drop_null().to_numpy()
            for quantile, estimate in estimates.items():
                assert_approx_rank(estimate, values[np.isfinite(values)], quantile)
        else:
            assert set(estimates.values()) == {None}


def test_heavy_hitters(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT name, key, count(*) AS lines, (SELECT count(*) FROM staged_lines) AS total
        FROM (
            UNPIVOT (SELECT COLUMNS('customer_id|stock_code|country')::VARCHAR FROM staged_lines)
            ON * INTO NAME name VALUE key
        )
        GROUP BY ALL
        """,
    )
    heavy_hitters = quality.approx_heavy_keys(spark, data_dir).collect()
    estimates = {row[:2]: row.line_estimate for row in heavy_hitters}
    for column_name, key, line_count, total in (
        row.values() for row in exact.to_pylist()
    ):
        estimate = estimates.pop((column_name, key), None)
        if estimate is None:
            assert line_count < 0.01 * total
        else:
            assert (
                line_count >= 0.009 * total
                and abs(estimate - line_count) <= 0.001 * total
            )
    assert not estimates
