"""Streaming queries that replay the extracts in micro-batches and restart from a checkpoint."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.dates import time_literal
from tillhouse.operators.joins import keep_keys, lookup
from tillhouse.plans.dimensions import CUSTOMER_DIMENSION
from tillhouse.plans.ingest import STAGING_LAYOUT
from tillhouse.plans.rollup import ROLLUP_LAYOUT
from tillhouse.plans.warehouse import load_star
from tillhouse.queries import sql_parts as sql
from tillhouse.queries.customers import AS_OF, RFM_EXPORT_SQL
from tillhouse.queries.warehouse import DAILY_REVENUE_ROLLUP_SQL
from tillhouse.queries.workspace import (
    create_empty_table,
    create_empty_warehouse,
    create_seeded_staging,
    read_staged_lines,
)
from tillhouse.schemas import RAW_LINE, RFM
from tillhouse.session import materialize, create_scratch_folder
from tillhouse.sources.dataset import read_extract
from tillhouse.sources.landing import archived_files, restore_files, with_archived_names
from tillhouse.streaming import summaries
from tillhouse.streaming.arrivals import (
    REJECTED_FILES_LAYOUT,
    LandingFolder,
    ingest_arrivals,
)
from tillhouse.streaming.replay import StreamReplay
from tillhouse.streaming.runner import run_available_now
from tillhouse.streaming.warehouse import stream_to_dimensions, stream_to_warehouse

# Enough for one state row per day or load, since each task pre-aggregates before the shuffle.
_CALENDAR_STATE_PARTITIONS = 4


def stream_ingest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and ingest raw files in arrival order; return the new lines and their file paths."""
    lines = read_extract(spark, data_dir, "landing_lines")
    files = materialize(archived_files(lines))
    staging = create_seeded_staging(spark, data_dir)
    rejected_files = create_empty_table(spark, "refusals", REJECTED_FILES_LAYOUT)
    folder = create_scratch_folder(spark, "landing")
    checkpoint = create_scratch_folder(spark, "checkpoint")
    landing = LandingFolder(
        spark, folder, relabel=partial(with_archived_names, files=files)
    )

    before_restart = col("arrived_at") < time_literal("2012-05-01")
    for arrival_filter in (before_restart, ~before_restart):
        restore_files(
            keep_keys(lines, files.filter(arrival_filter), ["file_path"]), folder
        )
        run_available_now(ingest_arrivals(landing, staging, rejected_files, checkpoint))
    return staging.additions.read().select("file_path", *RAW_LINE.names)


STREAM_INGEST_ARRIVALS_SQL = f"""
WITH accepted AS (
    FROM {sql.RECORDS} WHERE invoice_no IS NOT NULL
    QUALIFY count(*) FILTER (quantity < 0 OR unit_price < 0) OVER (PARTITION BY file_path) = 0
), files AS (SELECT file_path, min(arrived_at) AS landed_at FROM landing_lines GROUP BY file_path)
SELECT file_path, {sql.RAW_COLUMNS}
FROM accepted JOIN files USING (file_path) ANTI JOIN staged_lines USING (invoice_no)
QUALIFY rank() OVER (PARTITION BY invoice_no ORDER BY landed_at, file_path) = 1
"""


def stream_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a warehouse, then stream from staging; return daily fact row counts and revenue."""
    lines = read_staged_lines(spark, data_dir)
    is_historical = col("ingested_at") < time_literal("2012-01-01")
    staging = create_empty_table(spark, "staging", STAGING_LAYOUT)
    warehouse = create_empty_warehouse(spark)
    staging.append(lines.filter(is_historical))
    load_star(staging, warehouse, "backfill", "2010-01-01", "2011-12-31")
    backfilled = warehouse.fact.snapshot()

    checkpoint = create_scratch_folder(spark, "checkpoint")
    before_restart = col("ingested_at") < time_literal("2012-02-15")
    for batch_filter in (~is_historical & before_restart, ~before_restart):
        staging.append(lines.filter(batch_filter))
        run_available_now(stream_to_warehouse(staging.stream(), warehouse, checkpoint))

    date_keys = ["sale_date"]
    # The stream is append-only, so the fact table is the backfill's files plus those written since.
    streamed = warehouse.fact.snapshot() - backfilled
    sales = backfilled.read().withColumn("is_backfilled", lit(True))
    sales = sales.unionByName(streamed.read(), allowMissingColumns=True)
    daily_counts = sales.groupBy(*date_keys).agg(
        count("is_backfilled").alias("backfilled_lines"), count("*").alias("line_count")
    )
    return lookup(daily_counts, warehouse.rollup.read(), date_keys)


STREAM_AFTER_BACKFILL_SQL = """
SELECT invoice_date::DATE AS sale_date,
    count(*) FILTER (
        ingested_at < '2012-01-01' AND invoice_date BETWEEN '2010-01-01' AND '2011-12-31'
    ) AS backfilled_lines,
    count(*) AS line_count, sum(quantity * unit_price) AS revenue
FROM staged_lines WHERE quantity >= 0 AND unit_price >= 0 GROUP BY sale_date
"""


def stream_dimension_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order lines into both dimensions; return the union of their latest values."""
    warehouse = create_empty_warehouse(spark)
    StreamReplay(read_extract(spark, data_dir, "staged_lines")).run_with_restart(
        lambda lines, checkpoint: stream_to_dimensions(lines, warehouse, checkpoint)
    )
    customers = warehouse.customers.read().selectExpr(
        "'customer'", "string(customer_id)", "customer_country"
    )
    products = warehouse.products.read().selectExpr(
        "'product'", "stock_code", "product_desc"
    )
    return customers.union(products).toDF("dimension_name", "key_value", "latest_value")


STREAM_DIMENSION_UPSERTS_SQL = f"""
SELECT 'customer' AS dimension_name, customer_id::VARCHAR AS key_value,
    customer_country AS latest_value
FROM {sql.customers_sql("staged_lines")}
UNION ALL SELECT 'product', * FROM {sql.products_sql("staged_lines")}
"""


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily revenue from streamed fact rows, however late; return the final table."""
    rollup = create_empty_table(spark, "daily_revenue", ROLLUP_LAYOUT)
    stored_facts = read_extract(spark, data_dir, "stored_facts")
    StreamReplay(
        stored_facts, state_partitions=_CALENDAR_STATE_PARTITIONS
    ).run_with_restart(
        lambda sales, checkpoint: summaries.maintain_daily_revenue(
            sales, rollup, checkpoint
        )
    )
    return rollup.read()


STREAM_DAILY_REVENUE_SQL = DAILY_REVENUE_ROLLUP_SQL


def stream_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update customer RFM features from streamed fact rows; return the final table."""
    invoice_totals = create_empty_table(
        spark, "invoice_ledger", summaries.INVOICE_TOTALS_LAYOUT
    )
    folder = create_scratch_folder(spark, "rfm")
    StreamReplay(read_extract(spark, data_dir, "stored_facts")).run_with_restart(
        lambda sales, checkpoint: summaries.maintain_rfm(
            sales, invoice_totals, folder, checkpoint, AS_OF
        )
    )
    return spark.read.schema(RFM).parquet(folder)


STREAM_RFM_FEATURES_SQL = RFM_EXPORT_SQL


def stream_load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged lines into violation counts and a pass flag per load; return the report."""
    report = create_empty_table(spark, "load_violations", summaries.LOAD_REPORT_LAYOUT)
    staged_lines = read_extract(spark, data_dir, "staged_lines")
    StreamReplay(
        staged_lines, state_partitions=_CALENDAR_STATE_PARTITIONS
    ).run_with_restart(
        lambda lines, checkpoint: summaries.maintain_load_violations(
            lines, report, checkpoint
        )
    )
    return report.read()


STREAM_LOAD_VIOLATIONS_SQL = """
SELECT ingested_at, count(*) AS line_count, count(*) - count(invoice_no) AS null_invoice,
    count(*) - count(customer_id) AS null_customer, count(*) FILTER (quantity < 0) AS neg_qty,
    count(*) FILTER (unit_price < 0) AS neg_price, neg_qty + neg_price = 0 AS no_negatives
FROM staged_lines GROUP BY ingested_at
"""


def stream_country_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed revenue by hour and customer country; return the final table."""
    customers = create_empty_table(spark, "dim_customer", CUSTOMER_DIMENSION.layout)
    customers.replace(
        CUSTOMER_DIMENSION.from_inserts(
            read_extract(spark, data_dir, "stored_customers")
        )
    )
    report = create_empty_table(spark, "hourly_revenue", summaries.HOURLY_REPORT_LAYOUT)
    StreamReplay(read_extract(spark, data_dir, "stored_facts")).run_with_restart(
        lambda sales, checkpoint: summaries.maintain_hourly_revenue(
            sales, customers, report, checkpoint
        )
    )
    return report.read()


STREAM_COUNTRY_HOURLY_REVENUE_SQL = f"""
SELECT date_trunc('hour', invoice_date) AS hour_start, customer_country, count(*) AS line_count,
    sum(amount) AS revenue
FROM stored_facts LEFT JOIN {sql.STORED_CUSTOMERS} USING (customer_id)
WHERE invoice_date IS NOT NULL GROUP BY ALL
"""
