"""Data removal queries: bad load rollback, retention purge, and customer erasure."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date

from tillhouse.operators.joins import lookup
from tillhouse.plans.coverage import staged_on
from tillhouse.plans.facts import FACT_LAYOUT
from tillhouse.plans.features import export_rfm
from tillhouse.plans.housekeeping import (
    erase_inactive_customers,
    purge_staging,
    roll_back_load_days,
)
from tillhouse.plans.ingest import STAGING_LAYOUT
from tillhouse.plans.warehouse import load_star
from tillhouse.queries import sql_parts as sql
from tillhouse.queries.workspace import (
    create_empty_table,
    create_empty_warehouse,
    create_seeded_staging,
    create_populated_table,
    read_staged_lines,
)
from tillhouse.schemas import CUSTOMER_INSERT
from tillhouse.session import run_concurrently, create_scratch_folder
from tillhouse.sources.dataset import read_extract
from tillhouse.sources.table import TableLayout


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def bad_load_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, roll back two load days, and return the state of each affected key."""
    staging = create_seeded_staging(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    rollback_days = [date(2011, 11, 23), date(2012, 3, 31)]
    load_star(staging, warehouse)
    roll_back_load_days(staging, warehouse, rollback_days)

    key_exprs = {
        "customer": "string(customer_id)",
        "product": "stock_code",
        "day": "string(sale_date)",
    }

    def select_with_key(df: DataFrame, kind: str, *value_exprs: str) -> DataFrame:
        return df.selectExpr(
            f"'{kind}' AS key_kind", f"{key_exprs[kind]} AS key_value", *value_exprs
        )

    rolled_back_df = staging.read().filter(staged_on(rollback_days))
    rolled_back_df = rolled_back_df.withColumn("sale_date", to_date("invoice_date"))
    affected_keys_df = _union_all(
        *(select_with_key(rolled_back_df, kind) for kind in key_exprs)
    ).distinct()
    daily_totals_df = lookup(
        warehouse.rollup.read(),
        warehouse.fact.read().groupBy("sale_date").count(),
        ["sale_date"],
    )
    current_state_df = _union_all(
        select_with_key(
            warehouse.customers.read(), "customer", "customer_country AS latest_value"
        ),
        select_with_key(
            warehouse.products.read(), "product", "product_desc AS latest_value"
        ),
        select_with_key(daily_totals_df, "day", "count AS line_count", "revenue"),
    )
    return (
        lookup(
            affected_keys_df,
            current_state_df.selectExpr("true AS present", "*"),
            ["key_kind", "key_value"],
        )
        .filter("key_kind <> 'customer' OR key_value IS NOT NULL")
        .fillna({"present": False})
    )


BAD_LOAD_WITHDRAWAL_SQL = f"""
WITH bad AS (FROM staged_lines WHERE ingested_at::DATE IN ('2011-11-23', '2012-03-31')),
good AS (FROM staged_lines WHERE ingested_at::DATE NOT IN ('2011-11-23', '2012-03-31')),
touched(key_kind, key_value) AS (
    SELECT 'customer', customer_id::VARCHAR FROM bad WHERE customer_id IS NOT NULL
    UNION SELECT 'product', stock_code FROM bad
    UNION SELECT 'day', invoice_date::DATE::VARCHAR FROM bad
), held(kind, value, latest_value, line_count, revenue) AS (
    SELECT 'day', sale_date::VARCHAR, NULL, count(*), sum(amount)
    FROM {sql.sales_sql("good")} GROUP BY sale_date
    UNION ALL SELECT 'customer', customer_id::VARCHAR, customer_country, NULL, NULL
    FROM {sql.customers_sql("good")}
    UNION ALL SELECT 'product', *, NULL, NULL FROM {sql.products_sql("good")}
)
SELECT key_kind, key_value, kind IS NOT NULL AS present, latest_value, line_count, revenue
FROM touched LEFT JOIN held ON key_kind = kind AND key_value IS NOT DISTINCT FROM value
"""


def staging_retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive loads before April 2011 whose sales are in the fact table, and report on each load."""
    staging = create_populated_table(
        read_staged_lines(spark, data_dir), "staging", STAGING_LAYOUT
    )
    archive = create_empty_table(spark, "archive", STAGING_LAYOUT)
    sales_df = read_extract(spark, data_dir, "stored_facts")
    report_df = purge_staging(staging, sales_df, archive, before="2011-04-01")
    for count_col, table in {"staged_after": staging, "archived": archive}.items():
        row_counts_df = (
            table.read().groupBy("ingested_at").agg(count("*").alias(count_col))
        )
        report_df = lookup(report_df, row_counts_df, ["ingested_at"])
    return report_df.fillna(0)


STAGING_RETENTION_PURGE_SQL = """
WITH lines AS (
    SELECT ingested_at, quantity >= 0 AND unit_price >= 0
        AND 2 * count(ingested_at) OVER equal_rows > count(*) OVER equal_rows AS is_unconfirmed
    FROM (FROM staged_lines UNION ALL BY NAME FROM stored_facts)
    WINDOW equal_rows AS (
        PARTITION BY invoice_no, customer_id, stock_code, invoice_date, quantity, unit_price
    )
), loads AS (
    SELECT ingested_at, count(*) FILTER (is_unconfirmed) AS unconfirmed, count(*) AS size
    FROM lines WHERE ingested_at IS NOT NULL GROUP BY ingested_at
)
SELECT ingested_at,
    CASE WHEN ingested_at >= '2011-04-01' THEN 'kept' WHEN unconfirmed > 0 THEN 'held'
        ELSE 'purged' END AS outcome,
    unconfirmed, if(outcome = 'purged', 0, size) AS staged_after, size - staged_after AS archived
FROM loads
"""


def inactive_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers inactive since April 2011 and count remaining rows per customer and table."""
    customer_inserts_df = read_extract(spark, data_dir, "stored_customers")
    staging, fact, customers = run_concurrently(
        spark,
        lambda: create_populated_table(
            read_staged_lines(spark, data_dir), "staging", STAGING_LAYOUT
        ),
        lambda: create_populated_table(
            read_extract(spark, data_dir, "stored_facts"), "fact_sales", FACT_LAYOUT
        ),
        lambda: create_populated_table(
            customer_inserts_df, "dim_customer", TableLayout(CUSTOMER_INSERT)
        ),
    )
    rfm_folder = create_scratch_folder(spark, "rfm")
    as_of = date(2012, 4, 1)
    rfm_export = export_rfm(fact.read(), rfm_folder, as_of)
    erase_inactive_customers(staging, fact, customers, rfm_folder, "2011-04-01", as_of)

    return (
        _union_all(
            staging.read().selectExpr("customer_id", "true AS staged", "country"),
            fact.read().selectExpr("customer_id", "true AS sold"),
            customers.read().selectExpr("customer_id", "true AS listed"),
            rfm_export.read().select("customer_id", "monetary"),
        )
        .groupBy("customer_id")
        .agg(
            count("staged").alias("staged_rows"),
            count("country").alias("country_rows"),
            count("sold").alias("fact_rows"),
            count("listed").alias("dimension_rows"),
            F.sum("monetary").alias("monetary"),
        )
    )


INACTIVE_CUSTOMER_ERASURE_SQL = """
WITH mentions AS (
    SELECT *, bool_or(invoice_date >= '2011-04-01') OVER (PARTITION BY customer_id)
        OR customer_id IS NULL AS stays
    FROM (
        FROM staged_lines UNION ALL BY NAME FROM stored_facts
        UNION ALL BY NAME FROM stored_customers
    )
)
SELECT if(stays, customer_id, NULL) AS customer_id, count(ingested_at) AS staged_rows,
    count(country) FILTER (stays) AS country_rows, count(amount) AS fact_rows,
    count(loaded_at) AS dimension_rows, sum(amount) AS monetary
FROM mentions WHERE stays OR loaded_at IS NULL GROUP BY 1
"""
