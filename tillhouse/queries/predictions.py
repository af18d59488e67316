"""Predictions from models trained on the stored fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.forecasts import (
    backtest_revenue,
    forecast_demand,
    forecast_revenue,
)
from tillhouse.models.lifetime import estimate_lifetime_values
from tillhouse.models.propensity import churn_probabilities, spend_scores
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.segments import segment_customers
from tillhouse.queries.customers import AS_OF
from tillhouse.queries.sql_parts import DAILY_SERIES
from tillhouse.sources.dataset import read_extract

# Training cutoff, leaving the last three months of the fact table for labels or evaluation.
TRAINED_AT = date(2010, 11, 1)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers into five segments by recency, frequency and monetary value."""
    return segment_customers(read_extract(spark, data_dir, "stored_facts"), AS_OF)


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's churn probability (no purchase in the next three months)."""
    return churn_probabilities(
        read_extract(spark, data_dir, "stored_facts"), TRAINED_AT, AS_OF
    )


def future_spend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's spend in the next three months, as predicted on a log scale."""
    return spend_scores(
        read_extract(spark, data_dir, "stored_facts"), TRAINED_AT, AS_OF
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's lifetime value and whether they are still active."""
    return estimate_lifetime_values(
        read_extract(spark, data_dir, "stored_facts"), AS_OF
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten products for each customer, holding out the last three months."""
    return recommend_products(read_extract(spark, data_dir, "stored_facts"), TRAINED_AT)


def _forecast_sql(series: str) -> str:
    return f"""
    WITH series AS (
        SELECT *, sale_date - DATE '1970-01-01' AS day, weekday(sale_date) AS weekday FROM {series}
    ), means AS (
        SELECT weekday, avg(day) AS mean_day, avg(revenue) AS mean_revenue FROM series GROUP BY ALL
    ), ahead AS (
        SELECT regr_slope(revenue - mean_revenue, day - mean_day) AS slope,
            max(sale_date) + unnest(range(1, 29))::INTEGER AS forecast_date
        FROM series JOIN means USING (weekday) HAVING count(*) >= 14
    )
    SELECT forecast_date,
        mean_revenue + slope * (forecast_date - DATE '1970-01-01' - mean_day) AS forecast_revenue
    FROM ahead JOIN means ON weekday = weekday(forecast_date)
    """


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily revenue using a linear trend and day-of-week seasonality."""
    return forecast_revenue(read_extract(spark, data_dir, "stored_facts"))


DAILY_REVENUE_FORECAST_SQL = _forecast_sql(DAILY_SERIES)


def daily_revenue_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the revenue forecast against actuals, holding out the last four weeks."""
    return backtest_revenue(read_extract(spark, data_dir, "stored_facts"))


DAILY_REVENUE_BACKTEST_SQL = f"""
WITH actuals AS {DAILY_SERIES},
earlier AS (FROM actuals QUALIFY sale_date <= max(sale_date) OVER () - 28)
SELECT forecast_date, forecast_revenue, revenue
FROM ({_forecast_sql("earlier")}) JOIN actuals ON sale_date = forecast_date
"""


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast unit demand per product for the week after the last complete week of sales."""
    return forecast_demand(
        read_extract(spark, data_dir, "stored_facts"), date(2011, 1, 31)
    )


PRODUCT_DEMAND_FORECAST_SQL = """
WITH RECURSIVE weekly AS (
    SELECT stock_code, (DATE '2011-01-30' - sale_date) // 7 AS weeks_left,
        sum(quantity)::DOUBLE AS units
    FROM stored_facts WHERE stock_code IS NOT NULL AND sale_date < '2011-01-31' GROUP BY ALL
), smoothed(stock_code, week_count, alpha, weeks_left, level, squared_error) AS (
    SELECT stock_code, max(weeks_left) + 1, unnest(range(1, 10)) / 10, max(weeks_left),
        arg_max(units, weeks_left), 0::DOUBLE
    FROM weekly GROUP BY stock_code
    UNION ALL
    SELECT s.stock_code, week_count, alpha, s.weeks_left - 1,
        level + alpha * (coalesce(units, 0) - level),
        squared_error + (coalesce(units, 0) - level) ^ 2
    FROM smoothed s
    LEFT JOIN weekly w ON w.stock_code = s.stock_code AND w.weeks_left = s.weeks_left - 1
    WHERE s.weeks_left > 0
)
SELECT stock_code, week_count::INTEGER AS week_count, min(alpha) AS alpha,
    arg_min(level, alpha) AS forecast_units
FROM (
    FROM smoothed WHERE weeks_left = 0
    QUALIFY squared_error <= (1 + 1e-9) * min(squared_error) OVER (PARTITION BY stock_code)
)
GROUP BY stock_code, week_count
"""
