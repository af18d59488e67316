"""Revenue reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import revenue
from tillhouse.plans.dimensions import CUSTOMER_DIMENSION
from tillhouse.queries.sql_parts import DAILY_SERIES, STORED_CUSTOMERS
from tillhouse.sources.dataset import read_extract


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, invoices and customers by country and month, with subtotals and a total."""
    customers_df = CUSTOMER_DIMENSION.from_inserts(
        read_extract(spark, data_dir, "stored_customers")
    )
    return revenue.build_country_month_cube(
        read_extract(spark, data_dir, "stored_facts"), customers_df
    )


REVENUE_BY_COUNTRY_MONTH_SQL = f"""
SELECT ['country_month', 'country', 'month', 'total'][grouping(customer_country, sale_month) + 1]
        AS grain,
    customer_country, sale_month, sum(amount) AS revenue, count(DISTINCT invoice_no) AS invoices,
    count(DISTINCT customer_id) AS customers
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM stored_facts)
LEFT JOIN {STORED_CUSTOMERS} USING (customer_id)
GROUP BY CUBE (customer_country, sale_month) HAVING count(*) > 0
"""


def calendar_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue with rolling 7-day, month-to-date and prior-year values."""
    return revenue.compute_revenue_trend(read_extract(spark, data_dir, "stored_facts"))


CALENDAR_REVENUE_TREND_SQL = f"""
SELECT sale_date AS cal_date, revenue,
    sum(revenue) OVER (ORDER BY sale_date ROWS 6 PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY date_trunc('month', sale_date) ORDER BY sale_date)
        AS month_to_date,
    lag(revenue, 364) OVER (ORDER BY sale_date) AS revenue_year_ago
FROM {DAILY_SERIES}
"""


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose revenue, relative to prior weeks, suggests a duplicate or missing load."""
    return revenue.detect_revenue_anomalies(
        read_extract(spark, data_dir, "stored_facts")
    )


DAILY_REVENUE_ANOMALIES_SQL = f"""
WITH series AS {DAILY_SERIES}
SELECT day.sale_date, day.revenue, median(earlier.revenue) AS usual_revenue,
    CASE WHEN day.revenue > 1.5 * usual_revenue THEN 'high'
        WHEN day.revenue < 0.5 * usual_revenue THEN 'low' ELSE 'normal'
    END AS verdict
FROM series day JOIN series earlier
    ON weekday(day.sale_date) = weekday(earlier.sale_date)
    AND day.sale_date - earlier.sale_date BETWEEN 7 AND 56
GROUP BY day.sale_date, day.revenue HAVING count(*) = 8
"""


def monthly_basket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoice count, basket size and basket value per month."""
    return revenue.compute_basket_metrics(read_extract(spark, data_dir, "stored_facts"))


MONTHLY_BASKET_METRICS_SQL = """
SELECT sale_month, count(*) AS invoices, avg(lines) AS mean_lines, avg(products) AS mean_products,
    avg(total) AS mean_value, median(total) AS median_value
FROM (
    SELECT date_trunc('month', min(sale_date))::DATE AS sale_month, count(*) AS lines,
        count(DISTINCT stock_code) AS products, sum(amount) AS total
    FROM stored_facts WHERE invoice_no IS NOT NULL AND isfinite(amount) GROUP BY invoice_no
)
GROUP BY sale_month
"""


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incremental and cumulative revenue for each sale date by load day."""
    return revenue.compute_revenue_revisions(
        read_extract(spark, data_dir, "staged_lines")
    )


REVENUE_RESTATEMENTS_SQL = """
SELECT sale_date, load_day, (row_number() OVER so_far)::INTEGER AS revision, added_revenue,
    sum(added_revenue) OVER so_far AS known_revenue
FROM (
    SELECT invoice_date::DATE AS sale_date, ingested_at::DATE AS load_day,
        sum(quantity * unit_price) AS added_revenue
    FROM staged_lines WHERE invoice_date IS NOT NULL AND quantity >= 0 AND unit_price >= 0
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY sale_date ORDER BY load_day)
"""
