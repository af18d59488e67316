"""Boundary tests for each analytics report, with hand-computed expected values."""

from datetime import date, datetime

import pytest

from tests.rows import (
    make_df,
    make_line,
    collect_unique_rows,
    make_sales_df,
    make_staged_df,
)
from tillhouse.analytics import customers, products, revenue

JANUARY, FEBRUARY, MARCH = (date(2011, month, 1) for month in (1, 2, 3))
NAN = float("nan")


@pytest.fixture
def countries(spark):
    return make_df(spark, "customer_id long, customer_country string", [(1, "UK")])


def test_tied_values_get_same_rfm_score(spark):
    spend = {1: 1.0, 2: 1.0, 3: 3.0, 4: 4.0, 5: 5.0, 6: NAN, None: 9.0}
    lines = [
        make_line("1", "2011-01-31", customer_id=c, unit_price=p)
        for c, p in spend.items()
    ]
    sales = make_sales_df(spark, *lines)
    scores = customers.compute_rfm_scores(sales, FEBRUARY).select(
        "customer_id", "r_score", "m_score"
    )
    assert collect_unique_rows(scores) == {
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 3),
        (4, 1, 4),
        (5, 1, 5),
    }
    percentiles = customers.estimate_rfm_percentiles(sales, FEBRUARY, [50])
    assert collect_unique_rows(percentiles) == {
        ("recency_days", 50, 1),
        ("frequency", 50, 1),
        ("monetary", 50, 3),
    }


def test_trailing_30_day_window_includes_current_day(spark):
    sales = make_sales_df(
        spark,
        *(make_line("1", f"2011-01-{day:02}", customer_id=day) for day in (1, 30, 31)),
    )
    expected = {(JANUARY, 1, 1), (date(2011, 1, 30), 1, 2), (date(2011, 1, 31), 1, 2)}
    assert collect_unique_rows(customers.estimate_active_customers(sales)) == expected


def test_cohort_retention_omits_months_without_buyers(spark):
    lines = [
        make_line("1", "2011-01-31 23:59"),
        make_line("2", "2011-01-01", customer_id=2),
    ]
    result = customers.compute_cohort_retention(
        make_sales_df(spark, *lines, make_line("3", "2011-03-01"), make_line("4", None))
    )
    assert collect_unique_rows(result) == {
        (JANUARY, 0, 2, 2, 1.0, 2.0),
        (JANUARY, 2, 1, 2, 0.5, 1.0),
    }


def test_invoice_sequence_breaks_timestamp_ties_lexicographically(spark):
    lines = [
        make_line("9", "2011-01-01 23:59"),
        make_line("10", "2011-01-01 23:59"),
        make_line("9", "2011-02-01"),
    ]
    result = customers.build_invoice_sequence(
        make_sales_df(spark, *lines, make_line("2", "2011-01-02"))
    )
    columns = ("invoice_no", "purchase_no", "days_since_previous", "spend_to_date")
    assert collect_unique_rows(result.select(*columns)) == {
        ("10", 1, None, 1),
        ("9", 2, 0, 3),
        ("2", 3, 1, 4),
    }


def test_country_history_tracks_null_country_as_separate_period(spark):
    daily_countries = enumerate([None, "UK", "UK", None], start=1)
    lines = make_staged_df(
        spark,
        *(make_line("1", None, f"2012-01-0{d}", country=c) for d, c in daily_countries),
    )
    jan_1, jan_2, jan_4 = (datetime(2012, 1, day) for day in (1, 2, 4))
    expected = {
        (1, jan_1, jan_2, None),
        (1, jan_2, jan_4, "UK"),
        (1, jan_4, None, None),
    }
    assert collect_unique_rows(customers.build_country_history(lines)) == expected


def test_best_sellers_break_ties_by_code_and_totals_include_null_code(spark):
    sales = make_sales_df(
        spark,
        *(make_line("1", "2011-01-05", stock_code=c) for c in ("B", "A", None, None)),
    )
    product_dim = make_df(
        spark, "stock_code string, product_desc string", [("A", "MUG")]
    )
    assert collect_unique_rows(products.rank_best_sellers(sales, product_dim, 1)) == {
        (JANUARY, 1, "A", "MUG", 1, 1.0)
    }
    totals = products.compute_product_totals(sales)
    assert collect_unique_rows(totals) == {
        ("A", 1, 1, 1),
        ("B", 1, 1, 1),
        (None, 2, 2, 2),
    }


def test_abc_class_upper_bounds_are_inclusive(spark):
    prices = {"X": 80.0, "Y": 15.0, "Z": 5.0, "free": 0.0}
    sales = make_sales_df(
        spark,
        *(make_line("1", None, stock_code=c, unit_price=p) for c, p in prices.items()),
    )
    expected = {("X", 80, 1, 0.8, "A"), ("Y", 15, 2, 0.95, "B"), ("Z", 5, 3, 1.0, "C")}
    assert collect_unique_rows(products.assign_abc_classes(sales)) == expected


def test_returns_are_netted_and_matched_to_sales_as_of_return_time(spark):
    lines = make_staged_df(
        spark,
        make_line("C0", "2011-01-01", quantity=-1),
        make_line("1", "2011-01-02", quantity=5, unit_price=2.0),
        make_line("C1", "2011-01-02", quantity=-2, unit_price=2.0),
        make_line("2", "2011-01-03", unit_price=NAN),
    )
    assert collect_unique_rows(products.compute_net_revenue(lines)) == {
        ("A", JANUARY, 5, 3, 10.0, 5.0, 5.0)
    }
    columns = ["invoice_no", "sale_invoice_no", "days_to_return"]
    matched = products.match_returns_to_sales(lines).select(columns)
    assert collect_unique_rows(matched) == {("C0", None, None), ("C1", "1", 0)}


def test_basket_analysis_deduplicates_products_and_counts_single_item_baskets(spark):
    baskets = enumerate(["AAB", "AB", "A", "C"])
    sales = make_sales_df(
        spark,
        *(make_line(str(n), None, stock_code=c) for n, codes in baskets for c in codes),
    )
    assert collect_unique_rows(products.compute_pair_affinity(sales, 2)) == {
        ("A", "B", 2, 3, 2, 4 / 3)
    }
    itemsets = products.find_frequent_product_sets(sales, 0.5, 1).collect()
    assert sorted(itemsets) == [(["A"], 1, 3), (["A", "B"], 2, 2), (["B"], 1, 2)]


def test_stock_codes_are_grouped_transitively_by_non_blank_description(spark):
    code_descriptions = [
        ("C", "jug "),
        ("B", "JUG"),
        ("B", "POT"),
        ("A", "pot"),
        ("D", " "),
        ("E", " "),
    ]
    lines = make_staged_df(
        spark,
        *(
            make_line("1", None, stock_code=c, description=d)
            for c, d in code_descriptions
        ),
    )
    expected = {
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
        ("E", "E", 1),
    }
    assert collect_unique_rows(products.group_related_stock_codes(lines)) == expected


def test_revenue_trend_fills_date_gaps_and_lags_364_days(spark):
    sales = make_sales_df(
        spark,
        make_line("1", "2010-01-31", unit_price=5.0),
        make_line("2", "2011-01-30"),
    )
    trend_by_date = {
        row[0]: row[1:] for row in revenue.compute_revenue_trend(sales).collect()
    }
    assert len(trend_by_date) == 365
    assert trend_by_date[date(2010, 2, 6)] == (0, 5, 0, None) and trend_by_date[
        date(2010, 2, 7)
    ] == (0, 0, 0, None)
    assert trend_by_date[date(2011, 1, 30)] == (1, 1, 1, 5)


@pytest.mark.parametrize(
    ("last", "verdict"), [(6.0, "normal"), (6.5, "high"), (1.5, "low")]
)
def test_daily_revenue_is_anomalous_only_outside_bounds(spark, last, verdict):
    revenue_by_date = {"2011-01-01": 2.0, "2011-01-08": 6.0, "2011-01-15": last}
    sales = make_sales_df(
        spark,
        *(
            make_line("1", day, unit_price=price)
            for day, price in revenue_by_date.items()
        ),
    )
    assert collect_unique_rows(revenue.detect_revenue_anomalies(sales, 2)) == {
        (date(2011, 1, 15), last, 4, verdict)
    }


def test_cube_distinguishes_subtotals_from_null_countries_and_months(spark, countries):
    sales = make_sales_df(
        spark, make_line("1", "2011-01-05"), make_line("1", None, customer_id=None)
    )
    assert collect_unique_rows(revenue.build_country_month_cube(sales, countries)) == {
        ("country_month", "UK", JANUARY, 1, 1, 1),
        ("country_month", None, None, 1, 1, 0),
        ("country", "UK", None, 1, 1, 1),
        ("country", None, None, 1, 1, 0),
        ("month", None, JANUARY, 1, 1, 1),
        ("month", None, None, 1, 1, 0),
        ("total", None, None, 2, 1, 1),
    }


def test_hourly_window_end_is_exclusive(spark, countries):
    sales = make_sales_df(
        spark,
        *(
            make_line("1", f"2011-03-13 {time}")
            for time in ("02:00", "02:59:59.9", "03:00")
        ),
    )
    expected = {
        (datetime(2011, 3, 13, 2), "UK", 2, 2),
        (datetime(2011, 3, 13, 3), "UK", 1, 1),
    }
    assert (
        collect_unique_rows(revenue.compute_hourly_country_revenue(sales, countries))
        == expected
    )


def test_basket_is_attributed_to_earliest_month(spark):
    lines = [
        make_line("1", "2011-01-31"),
        make_line("1", "2011-02-01"),
        make_line("2", "2011-01-05", quantity=5),
    ]
    assert collect_unique_rows(
        revenue.compute_basket_metrics(make_sales_df(spark, *lines))
    ) == {(JANUARY, 2, 1.5, 1, 3.5, 3.5)}


def test_late_arriving_data_revises_daily_revenue(spark):
    loads = [
        ("2011-02-01", 1),
        ("2011-02-01 23:00", 2),
        ("2011-02-09", -1),
        ("2011-03-01", 4),
    ]
    lines = make_staged_df(
        spark,
        *(
            make_line("1", "2011-01-01", loaded_at, quantity=units)
            for loaded_at, units in loads
        ),
    )
    expected = {(JANUARY, FEBRUARY, 1, 3, 3), (JANUARY, MARCH, 2, 4, 7)}
    assert collect_unique_rows(revenue.compute_revenue_revisions(lines)) == expected
