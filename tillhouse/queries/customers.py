"""Customer features and customer reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers
from tillhouse.plans.facts import FACT_LAYOUT, bootstrap_fact, append_new_sales
from tillhouse.plans.features import (
    SNAPSHOT_LAYOUT,
    export_rfm,
    monthly_snapshots,
    refresh_rfm,
)
from tillhouse.plans.ingest import run_intake
from tillhouse.plans.warehouse import load_star
from tillhouse.quality.suites import standard_suite
from tillhouse.queries import sql_parts as sql
from tillhouse.queries.intake import LOAD_TIME
from tillhouse.queries.workspace import (
    write_csv_folder,
    read_daily_feed,
    create_empty_table,
    create_empty_warehouse,
    create_seeded_staging,
    write_and_read_back,
)
from tillhouse.schemas import RFM
from tillhouse.session import create_scratch_folder
from tillhouse.sources.dataset import read_extract

# The day after the last load in the stored fact table.
AS_OF = date(2011, 2, 1)


def rfm_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export recency, frequency and monetary value per customer and return the exported rows."""
    sales = read_extract(spark, data_dir, "stored_facts")
    return export_rfm(sales, create_scratch_folder(spark, "rfm"), AS_OF).read()


RFM_EXPORT_SQL = f"SELECT * FROM {sql.rfm_sql('stored_facts', '2011-02-01')}"


def csv_to_rfm_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw CSV files, validate staging, load a new warehouse, and export RFM features."""
    staging = create_seeded_staging(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    folder = write_csv_folder(read_daily_feed(spark, data_dir))
    run_intake(folder, staging, standard_suite(), LOAD_TIME)
    load_star(staging, warehouse)
    return export_rfm(
        warehouse.fact.read(), create_scratch_folder(spark, "rfm"), date(2012, 6, 1)
    ).read()


CSV_TO_RFM_END_TO_END_SQL = f"""
SELECT * FROM {sql.rfm_sql(sql.sales_sql(sql.STAGING_AFTER_INGEST), "2012-06-01")}
"""


def rfm_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export features for the stored fact table, then refresh them with new sales from staging."""
    fact = create_empty_table(spark, "fact_sales", FACT_LAYOUT)
    folder = create_scratch_folder(spark, "rfm")
    bootstrap_fact(fact, read_extract(spark, data_dir, "stored_facts"))
    refresh_rfm(fact, folder, AS_OF)
    append_new_sales(fact, read_extract(spark, data_dir, "staged_lines"))
    return refresh_rfm(fact, folder, date(2012, 4, 1)).read().select(RFM.names)


RFM_INCREMENTAL_REFRESH_SQL = (
    f"SELECT * FROM {sql.rfm_sql(sql.CAUGHT_UP_FACT, '2012-04-01')}"
)


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return point-in-time feature snapshots for the start of each of fifteen months."""
    sales = read_extract(spark, data_dir, "stored_facts")
    return write_and_read_back(
        monthly_snapshots(sales, date(2009, 12, 1), AS_OF),
        "rfm_snapshots",
        SNAPSHOT_LAYOUT,
    )


RFM_MONTHLY_SNAPSHOTS_SQL = """
SELECT taken::DATE AS snapshot_date, customer_id,
    (taken::DATE - max(invoice_date)::DATE)::INTEGER AS recency_days,
    count(DISTINCT invoice_no) AS frequency, sum(amount) AS monetary
FROM generate_series(DATE '2009-12-01', DATE '2011-02-01', INTERVAL 1 MONTH) snapshots(taken)
JOIN stored_facts ON invoice_date < taken
GROUP BY taken, customer_id
"""


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every known customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(
        read_extract(spark, data_dir, "stored_facts"), AS_OF
    )


RFM_QUINTILE_SCORES_SQL = f"""
WITH features AS (
    SELECT * REPLACE (round(monetary, 4) AS monetary), count(*) OVER () AS n
    FROM {sql.rfm_sql(sql.ATTRIBUTABLE_SALES, "2011-02-01")}
)
SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n)::INTEGER AS m_score
FROM features
"""


def approx_rfm_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of each feature that divide customers into score bands."""
    return customers.estimate_rfm_percentiles(
        read_extract(spark, data_dir, "stored_facts"), AS_OF
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per day and over a trailing 30-day window."""
    return customers.estimate_active_customers(
        read_extract(spark, data_dir, "stored_facts")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase month cohort."""
    return customers.compute_cohort_retention(
        read_extract(spark, data_dir, "stored_facts")
    )


COHORT_RETENTION_SQL = """
WITH sales AS (
    SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE
        AS cohort_month
    FROM stored_facts WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention, sum(amount) AS revenue
FROM sales JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""


def customer_invoice_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's invoices, adding days since the previous one and cumulative spend."""
    return customers.build_invoice_sequence(
        read_extract(spark, data_dir, "stored_facts")
    )


CUSTOMER_INVOICE_SEQUENCE_SQL = f"""
SELECT *, row_number() OVER so_far AS purchase_no,
    (invoice_time::DATE - lag(invoice_time::DATE) OVER so_far)::INTEGER AS days_since_previous,
    sum(invoice_value) OVER so_far AS spend_to_date
FROM (
    SELECT customer_id, invoice_no, min(invoice_date) AS invoice_time, sum(amount) AS invoice_value
    FROM {sql.ATTRIBUTABLE_SALES} WHERE invoice_no IS NOT NULL GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY customer_id ORDER BY invoice_time, invoice_no)
"""


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each customer's country history (SCD Type 2), with validity ranges by load time."""
    return customers.build_country_history(
        read_extract(spark, data_dir, "staged_lines")
    )


CUSTOMER_COUNTRY_HISTORY_SQL = f"""
WITH changes AS (
    FROM {sql.top_row_per_key_sql("staged_lines", "customer_id, ingested_at", "invoice_date", "country")}
    WHERE customer_id IS NOT NULL
    WINDOW loads AS (PARTITION BY customer_id ORDER BY ingested_at)
    QUALIFY row_number() OVER loads = 1 OR lag(country) OVER loads IS DISTINCT FROM country
)
SELECT customer_id, ingested_at AS valid_from,
    lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY ingested_at) AS valid_to,
    country AS customer_country
FROM changes
"""
