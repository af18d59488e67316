"""Boundary tests for each audit and forecast, with hand-computed expected values."""

from datetime import date, datetime, timedelta

import pytest

from tests.rows import (
    count_rows_by,
    make_df,
    make_line,
    collect_unique_rows,
    make_sales_df,
    make_staged_df,
)
from tillhouse.models import forecasts
from tillhouse.quality import audits
from tillhouse.schemas import LANDING_LINE

START_DATE = date(2011, 1, 1)


def test_skipped_corrections_include_only_changed_lines_of_staged_invoices(spark):
    corrections = [
        make_line("1", None, day, quantity=2) for day in ("2012-02-02", "2012-02-01")
    ]
    delivered = make_staged_df(
        spark, make_line("1", None), make_line("2", None), *corrections
    )
    result = audits.find_skipped_corrections(
        delivered.withColumnRenamed("ingested_at", "arrived_at"),
        make_staged_df(spark, make_line("1", None)),
    )
    columns = ("quantity", "deliveries", "first_arrived_at")
    assert count_rows_by(result, *columns) == {(2, 2, datetime(2012, 2, 1)): 1}


def test_file_is_flagged_as_resent_when_over_half_of_records_are_duplicates(spark):
    files = {"z first": "hABCD", "most": "iCAx", "half": "hAy"}
    lines = [
        (name, line_no, datetime(2012, 1, day), text)
        for day, (name, texts) in enumerate(files.items(), start=1)
        for line_no, text in enumerate(texts, start=1)
    ]
    result = audits.find_resent_files(make_df(spark, LANDING_LINE, lines))
    assert collect_unique_rows(result) == {("most", "z first", 2, 3)}


def test_line_is_late_when_arrival_lag_reaches_two_days(spark):
    invoice_dates = ["2011-12-31"] * 18 + ["2012-01-02", "2011-12-30 23:59", None]
    result = audits.compute_arrival_lags(
        make_staged_df(
            spark, *(make_line("1", invoice_date) for invoice_date in invoice_dates)
        )
    )
    assert collect_unique_rows(result) == {(date(2012, 1, 1), 21, 1, 1, 1, 2, 1, 2)}


def test_reconciliation_counts_duplicates(spark):
    line_1 = make_line("1", None)
    line_2 = make_line("2", None)
    lines = make_staged_df(
        spark, line_1, line_1, line_2, make_line("C3", None, quantity=-1)
    )
    assert collect_unique_rows(
        audits.reconcile(lines, make_sales_df(spark, line_1, *[line_2] * 3))
    ) == {(None, 2, 1, 2)}


def test_orphan_check_ignores_null_keys_and_flags_padded_keys(spark):
    fact = make_sales_df(
        spark,
        make_line("1", str(START_DATE), stock_code="A "),
        make_line("2", None, customer_id=None),
    )
    dimension = make_staged_df(spark, make_line("1", None))
    result = audits.find_orphan_keys(
        fact, dimension, dimension, make_df(spark, "cal_date date", [])
    )
    assert collect_unique_rows(result) == {
        ("product", "A ", 1, 1.0),
        ("calendar", str(START_DATE), 1, 1.0),
    }


def test_invoice_consistency_counts_null_as_distinct_customer(spark):
    lines = [
        make_line("1", None),
        make_line("1", None),
        make_line("2", None),
        make_line("2", None, customer_id=None),
    ]
    result = audits.find_inconsistent_invoices(
        make_staged_df(spark, *lines, make_line("3", None))
    )
    assert collect_unique_rows(result) == {
        ("1", 2, 1, 1, 1, 1, 1),
        ("2", 2, 0, 1, 2, 1, 1),
    }


def test_price_exactly_ten_times_median_is_not_outlier(spark):
    prices = [0.0, 0.5, 1.0, 10.0, 20.0, 100.0, 101.0]
    result = audits.find_price_outliers(
        make_staged_df(spark, *(make_line("1", None, unit_price=p) for p in prices))
    )
    assert count_rows_by(result, "unit_price", "direction") == {
        (0.5, "low"): 1,
        (101.0, "high"): 1,
    }


def test_forecast_extrapolates_linear_trend_with_weekly_seasonality(spark):
    def make_daily_sales(num_days: int):
        lines = [
            make_line("1", str(START_DATE + timedelta(n)), quantity=compute_quantity(n))
            for n in range(num_days)
        ]
        return make_sales_df(spark, *lines)

    def compute_quantity(day: int) -> int:
        return 10 + 2 * day + 50 * (day % 7 == 0)

    expected = {START_DATE + timedelta(day): compute_quantity(day) for day in (14, 15)}
    assert dict(
        forecasts.forecast_revenue(make_daily_sales(14), 2).collect()
    ) == pytest.approx(expected)
    assert forecasts.forecast_revenue(make_daily_sales(13), 2).isEmpty()
    backtest = forecasts.backtest_revenue(make_daily_sales(16), 2).collect()
    assert {row.forecast_date: row.revenue for row in backtest} == expected
    assert all(row.forecast_revenue == pytest.approx(row.revenue) for row in backtest)


def test_demand_forecast_counts_empty_weeks_and_breaks_ties_by_smallest_alpha(spark):
    sales = make_sales_df(
        spark,
        make_line("1", "2011-01-01", quantity=16),
        make_line("2", "2011-01-21", stock_code="B", quantity=3),
        make_line("3", "2011-01-22", stock_code="B", quantity=99),
    )
    result = forecasts.forecast_demand(sales, date(2011, 1, 22), alphas=[0.75, 0.5])
    assert collect_unique_rows(result) == {("A", 3, 0.75, 1.0), ("B", 1, 0.5, 3.0)}
