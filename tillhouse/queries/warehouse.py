"""Queries that load and maintain the star schema."""

import uuid
from datetime import date, datetime
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, zeroifnull

from tillhouse.analytics.products import compute_product_totals
from tillhouse.functions.dates import month_key, time_literal
from tillhouse.operators.joins import lookup
from tillhouse.plans.calendar import CALENDAR, populate_calendar
from tillhouse.plans.dimensions import CUSTOMER_DIMENSION, PRODUCT_DIMENSION, Dimension
from tillhouse.plans.facts import (
    FACT_LAYOUT,
    append_new_sales,
    read_sales,
    to_sales,
    to_sales_without_nulls,
)
from tillhouse.plans.rollup import (
    ROLLUP_LAYOUT,
    add_load,
    daily_revenue,
    refresh_rollup,
)
from tillhouse.plans.selection import select_lines
from tillhouse.plans.warehouse import (
    Warehouse,
    load_passing_days,
    load_star,
    restate_invoices,
)
from tillhouse.quality.suites import standard_suite
from tillhouse.queries import sql_parts as sql
from tillhouse.queries.workspace import (
    create_empty_table,
    create_empty_warehouse,
    create_seeded_staging,
    create_seeded_warehouse,
    unique_table_name,
    write_and_read_back,
)
from tillhouse.schemas import STAGED_LINE
from tillhouse.session import create_scratch_folder
from tillhouse.sources.catalog import CatalogTable
from tillhouse.sources.dataset import read_extract
from tillhouse.sources.jdbc import JdbcTable, working_database
from tillhouse.sources.table import MONTH_COLUMN, ContinuedTable, in_months

_BACKFILL = ("backfill", "2010-01-01", "2011-12-31")
_BACKFILL_LINES = (
    "(FROM staged_lines WHERE invoice_date BETWEEN '2010-01-01' AND '2011-12-31')"
)
# Column names used by staging databases that were loaded directly from the raw files.
_FILE_HEADINGS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}


def _enriched_sales_sql(sales: str, lines: str) -> str:
    return f"""
    SELECT s.*, customer_country, product_desc FROM {sales} s
    LEFT JOIN {sql.customers_sql(lines)} USING (customer_id)
    LEFT JOIN {sql.products_sql(lines)} p ON s.stock_code IS NOT DISTINCT FROM p.stock_code
    """


def star_load_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load into a new warehouse; return the fact rows with country and description."""
    warehouse = create_empty_warehouse(spark)
    load_star(create_seeded_staging(spark, data_dir), warehouse)
    return warehouse.describe(warehouse.fact.read())


STAR_LOAD_FULL_SQL = _enriched_sales_sql(sql.STAGED_SALES, "staged_lines")


def star_load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two daily loads on the seeded warehouse; return the new enriched fact rows."""
    staging = create_seeded_staging(spark, data_dir)
    warehouse = create_seeded_warehouse(spark, data_dir)
    snapshot_before = warehouse.fact.snapshot()
    load_star(staging, warehouse, "incremental", "2011-01-31", "2011-02-01")
    load_star(
        staging,
        warehouse,
        "incremental",
        "2011-02-01T00:00+00:00",
        "2011-02-02T00:00+00:00",
    )
    return warehouse.describe((warehouse.fact.snapshot() - snapshot_before).read())


STAR_LOAD_INCREMENTAL_SQL = f"""
WITH day_1 AS (FROM staged_lines WHERE ingested_at::DATE = '2011-01-31'),
day_2 AS (FROM staged_lines WHERE ingested_at::DATE = '2011-02-01'),
both_days AS (FROM day_1 UNION ALL FROM day_2),
added_1 AS {sql.new_sales_sql(sql.sales_sql("day_1"), "stored_facts")},
fact_1 AS (FROM stored_facts UNION ALL BY NAME FROM added_1),
added AS (FROM added_1 UNION ALL FROM {sql.new_sales_sql(sql.sales_sql("day_2"), "fact_1")})
{_enriched_sales_sql("added", "both_days")}
"""


def star_load_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two years into the seeded warehouse; return daily fact row counts and revenue."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    load_star(create_seeded_staging(spark, data_dir), warehouse, *_BACKFILL)
    return warehouse.balance(col("sale_date")).selectExpr(
        "sale_date", "fact_rows AS line_count", "rollup_revenue AS revenue"
    )


STAR_LOAD_BACKFILL_SQL = f"""
SELECT sale_date, count(*) AS line_count, sum(amount) AS revenue FROM (
    FROM stored_facts
    UNION ALL BY NAME FROM {sql.new_sales_sql(sql.sales_sql(_BACKFILL_LINES), "stored_facts")}
)
GROUP BY sale_date
"""


def star_load_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two loads into catalog tables, filling nulls; return enriched facts from the catalog."""
    staging = create_seeded_staging(spark, data_dir)
    database = unique_table_name("retail")
    warehouse = Warehouse.at(spark, create_scratch_folder(spark, "warehouse"), database)
    for start, end in pairwise([datetime.min, datetime(2011, 7, 1), datetime.max]):
        load_star(staging, warehouse, "incremental", start, end, defaults=True)

    sales = spark.table(f"{database}.fact_sales").select(FACT_LAYOUT.schema.names)
    sales = CUSTOMER_DIMENSION.attach(sales, spark.table(f"{database}.dim_customer"))
    sales = PRODUCT_DIMENSION.attach(sales, spark.table(f"{database}.dim_product"))
    days = spark.sql(
        f"SELECT cal_date AS sale_date, true AS in_calendar FROM {database}.dim_date"
    )
    return lookup(sales, days, ["sale_date"]).fillna({"in_calendar": False})


STAR_LOAD_NAMED_TABLES_SQL = f"""
WITH filled AS (
    SELECT * REPLACE (
        coalesce(invoice_no, '') AS invoice_no, coalesce(stock_code, '') AS stock_code,
        coalesce(description, '') AS description, coalesce(country, '') AS country,
        coalesce(date_trunc('second', invoice_date), TIMESTAMP '1970-01-01') AS invoice_date
    ) FROM staged_lines
),
added_1 AS {sql.sales_sql("(FROM filled WHERE ingested_at < '2011-07-01')")},
offered_2 AS {sql.sales_sql("(FROM filled WHERE ingested_at >= '2011-07-01')")},
added AS (FROM added_1 UNION ALL FROM {sql.new_sales_sql("offered_2", "added_1")})
SELECT s.* REPLACE (coalesce(s.customer_id, 0) AS customer_id), customer_country, product_desc,
    year(sale_date) BETWEEN 2010 AND 2029 AS in_calendar
FROM added s
LEFT JOIN {sql.customers_sql("filled")} c ON coalesce(s.customer_id, 0) = c.customer_id
LEFT JOIN {sql.products_sql("filled")} USING (stock_code)
"""


def star_load_from_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, then load a day, via JDBC with credentials and mapped columns; return the facts."""
    credentials = {"user": "loader", "password": uuid.uuid4().hex}
    url = working_database(spark)
    table_name = unique_table_name("staging")
    staging = JdbcTable(
        spark,
        url,
        table_name,
        STAGED_LINE,
        scan_by="invoice_date",
        columns=_FILE_HEADINGS,
        **credentials,
    )
    staging.append(read_extract(spark, data_dir, "staged_lines"))

    warehouse = create_empty_warehouse(spark)
    load_star(staging, warehouse, *_BACKFILL)
    load_star(staging, warehouse, "incremental", "2012-01-01", "2012-01-02")
    return warehouse.describe(warehouse.fact.read())


STAR_LOAD_FROM_DATABASE_SQL = f"""
WITH stored AS (
    SELECT * REPLACE (if(isfinite(unit_price), unit_price, NULL) AS unit_price) FROM staged_lines
),
run_1 AS (FROM stored WHERE invoice_date BETWEEN '2010-01-01' AND '2011-12-31'),
run_2 AS (FROM stored WHERE ingested_at::DATE = '2012-01-01'),
in_order AS (
    FROM run_1 UNION ALL SELECT * REPLACE (TIMESTAMP 'infinity' AS ingested_at) FROM run_2
),
added_1 AS {sql.sales_sql("run_1")},
added AS (FROM added_1 UNION ALL FROM {sql.new_sales_sql(sql.sales_sql("run_2"), "added_1")})
{_enriched_sales_sql("added", "in_order")}
"""


def star_load_overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill, an incremental and two full loads on one warehouse; return run metrics."""
    staging = create_seeded_staging(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    selections = [_BACKFILL, ("incremental", "2011-12-01", "2012-02-01"), (), ()]
    reports = []
    for run_no, selection in enumerate(selections, start=1):
        lines = select_lines(staging, *selection)
        snapshot_before = warehouse.fact.snapshot()
        headers = warehouse.headers_of(lines)
        added_count = warehouse.load(lines, headers=headers)
        metric_dfs = [
            headers.select("line_count"),
            (warehouse.fact.snapshot() - snapshot_before)
            .read()
            .select(lit(True).alias("is_appended")),
            warehouse.rollup.read().select("revenue"),
        ]
        report = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
        ).select(
            lit(run_no).alias("run_no"),
            zeroifnull(F.sum("line_count")).alias("selected_lines"),
            lit(added_count).cast("bigint").alias("added_lines"),
            count("is_appended").alias("fact_rows"),
            zeroifnull(F.sum("revenue")).alias("total_revenue"),
        )
        reports.append(report)
    # Loads are append-only, so each fact table file is counted once, under the run that wrote it.
    running_total = F.sum("fact_rows").over(Window.orderBy("run_no"))
    return reduce(DataFrame.unionByName, reports).withColumn("fact_rows", running_total)


STAR_LOAD_OVERLAPPING_RUNS_SQL = f"""
WITH selected AS (
    SELECT 1 AS run, * FROM {_BACKFILL_LINES}
    UNION ALL SELECT 2, * FROM staged_lines
        WHERE ingested_at >= '2011-12-01' AND ingested_at < '2012-02-01'
    UNION ALL SELECT unnest([3, 4]), * FROM staged_lines
), added AS (
    FROM selected WHERE quantity >= 0 AND unit_price >= 0
    QUALIFY run = min(run) OVER (PARTITION BY invoice_no, invoice_date)
)
SELECT run_no, (SELECT count(*) FROM selected WHERE run = run_no) AS selected_lines,
    (SELECT count(*) FROM added WHERE run = run_no) AS added_lines,
    (SELECT count(*) FROM added WHERE run <= run_no) AS fact_rows,
    (SELECT coalesce(sum(quantity * unit_price), 0) FROM added WHERE run <= run_no) AS total_revenue
FROM unnest([1, 2, 3, 4]) runs(run_no)
"""


def star_load_quality_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the ingestion days that pass the price and quantity rules; report on every day."""
    rules = [rule for rule in standard_suite() if rule.rule_type == "between"]
    lines = read_extract(spark, data_dir, "staged_lines")
    return load_passing_days(lines, create_empty_warehouse(spark), rules)


STAR_LOAD_QUALITY_GATED_SQL = """
SELECT ingested_at::DATE AS load_day,
    100 * count(*) FILTER (unit_price >= 0) >= 99 * count(unit_price)
        AND 100 * count(*) FILTER (quantity >= 0) >= 95 * count(quantity) AS accepted,
    count(*) AS line_count, if(accepted, count(amount), 0) AS fact_rows,
    if(accepted, coalesce(sum(amount), 0), 0) AS revenue
FROM (
    SELECT *, CASE WHEN quantity >= 0 AND unit_price >= 0 THEN quantity * unit_price END AS amount
    FROM staged_lines
)
GROUP BY load_day
"""


def fact_restate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate stored invoices that are still in staging; return their totals before and after."""
    warehouse = create_empty_warehouse(spark)
    warehouse.fact.append(read_extract(spark, data_dir, "stored_facts"))
    refresh_rollup(warehouse.rollup, warehouse.fact)
    return restate_invoices(read_extract(spark, data_dir, "staged_lines"), warehouse)


FACT_RESTATE_INVOICES_SQL = f"""
SELECT invoice_no, lines_before, amount_before, coalesce(lines_after, 0) AS lines_after,
    coalesce(amount_after, 0) AS amount_after
FROM (
    SELECT invoice_no, count(*) AS lines_before, sum(amount) AS amount_before
    FROM stored_facts SEMI JOIN staged_lines USING (invoice_no) GROUP BY invoice_no
) LEFT JOIN (
    SELECT invoice_no, count(*) AS lines_after, sum(amount) AS amount_after
    FROM {sql.STAGED_SALES} GROUP BY invoice_no
) USING (invoice_no)
"""


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new staged sales to the fact table, then compact months fragmented by late invoices.

    Returns each month's totals and whether its partition was rewritten.
    """
    fact = create_empty_table(spark, "fact_sales", FACT_LAYOUT)
    fact.append(read_extract(spark, data_dir, "stored_facts"))
    append_new_sales(fact, read_extract(spark, data_dir, "staged_lines"))
    compacted_months = fact.compact()
    by_month = fact.read().groupBy(month_key("sale_date").alias(MONTH_COLUMN))
    totals = by_month.agg(
        count("*").alias("line_count"), F.sum("amount").alias("revenue")
    )
    return totals.withColumn("rewritten", in_months(compacted_months).eqNullSafe(True))


FACT_COMPACTION_SQL = f"""
SELECT (year(sale_date) * 100 + month(sale_date))::INTEGER AS yyyymm, count(*) AS line_count,
    sum(amount) AS revenue, count(stored) NOT IN (0, count(*)) AS rewritten
FROM (
    SELECT *, true AS stored FROM stored_facts
    UNION ALL BY NAME FROM {sql.new_sales_sql(sql.STAGED_SALES, "stored_facts")}
)
GROUP BY yyyymm
"""


def fact_conform_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert staged lines to fact rows for a sink that supports no nulls or fractional seconds."""
    return to_sales_without_nulls(read_extract(spark, data_dir, "staged_lines"))


FACT_CONFORM_DEFAULTS_SQL = f"""
WITH filled AS (
    SELECT * REPLACE (
        coalesce(invoice_no, '') AS invoice_no, coalesce(stock_code, '') AS stock_code,
        coalesce(customer_id, 0) AS customer_id,
        coalesce(date_trunc('second', invoice_date), '1970-01-01') AS invoice_date
    ) FROM staged_lines
)
SELECT * FROM {sql.sales_sql("filled")}
"""


def _create_catalog_fact(spark: SparkSession, data_dir: str) -> CatalogTable:
    path = f"{create_scratch_folder(spark, 'warehouse')}/fact_sales"
    fact = CatalogTable(spark, unique_table_name("fact_sales"), FACT_LAYOUT, path=path)
    fact.append(read_extract(spark, data_dir, "stored_facts"))
    return fact


def fact_monthly_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stored facts to a sorted catalog table partitioned by month; return monthly totals."""
    by_month = _create_catalog_fact(spark, data_dir).read().groupBy(MONTH_COLUMN)
    return by_month.agg(
        count("*").alias("line_count"),
        count_distinct("customer_id").alias("customers"),
        F.sum("quantity").alias("units"),
        F.sum("amount").alias("revenue"),
    )


FACT_MONTHLY_LAYOUT_SQL = """
SELECT (year(sale_date) * 100 + month(sale_date))::INTEGER AS yyyymm, count(*) AS line_count,
    count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS units, sum(amount) AS revenue
FROM stored_facts GROUP BY yyyymm
"""


def fact_date_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product sales for a winter season, scanning only its three monthly partitions."""
    fact = _create_catalog_fact(spark, data_dir)
    return compute_product_totals(
        read_sales(fact, date(2010, 11, 15), date(2011, 1, 14))
    )


FACT_DATE_RANGE_READ_SQL = """
SELECT stock_code, count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(amount) AS revenue
FROM stored_facts WHERE sale_date BETWEEN '2010-11-15' AND '2011-01-14' GROUP BY stock_code
"""


def _upsert(
    spark: SparkSession, data_dir: str, dimension: Dimension, extract: str
) -> DataFrame:
    table = create_empty_table(spark, "dimension", dimension.layout)
    table.replace(dimension.from_inserts(read_extract(spark, data_dir, extract)))
    before_df = table.read()
    dimension.upsert(table, read_extract(spark, data_dir, "staged_lines"))
    return dimension.changes(before_df, table.read())


def _upsert_sql(dimension: Dimension, stored: str, staged: str) -> str:
    key, value = dimension.key, dimension.attribute
    return f"""
    SELECT coalesce(n.{key}, o.{key}) AS {key}, if(n.found, n.{value}, o.{value}) AS {value},
        CASE WHEN o.found IS NULL THEN 'inserted'
            WHEN n.found AND n.{value} IS DISTINCT FROM o.{value} THEN 'updated'
            ELSE 'unchanged'
        END AS outcome
    FROM (SELECT *, true AS found FROM {stored}) o
    FULL JOIN (SELECT *, true AS found FROM {staged}) n ON o.{key} IS NOT DISTINCT FROM n.{key}
    """


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging into the customer dimension; return each customer's country and outcome."""
    return _upsert(spark, data_dir, CUSTOMER_DIMENSION, "stored_customers")


DIM_CUSTOMER_UPSERT_SQL = _upsert_sql(
    CUSTOMER_DIMENSION, sql.STORED_CUSTOMERS, sql.customers_sql("staged_lines")
)


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging into the product dimension; return each product's description and outcome."""
    return _upsert(spark, data_dir, PRODUCT_DIMENSION, "stored_products")


DIM_PRODUCT_UPSERT_SQL = _upsert_sql(
    PRODUCT_DIMENSION, sql.STORED_PRODUCTS, sql.products_sql("staged_lines")
)


def calendar_populate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing 2010-2029 calendar dates; return each date's row count and whether it is new."""
    stored_dates = read_extract(spark, data_dir, "stored_dates").withColumn(
        "was_stored", lit(True)
    )
    calendar = ContinuedTable(
        stored_dates, create_empty_table(spark, "dim_date", CALENDAR)
    )
    populate_calendar(calendar)
    by_date = calendar.read().groupBy("cal_date")
    return by_date.agg(
        count("*").alias("copies"), expr("bool_or(was_stored IS NULL) AS inserted")
    )


CALENDAR_POPULATE_SQL = """
SELECT cal_date, count(*) AS copies, false AS inserted FROM stored_dates GROUP BY cal_date
UNION ALL
SELECT day::DATE, 1, true FROM range(DATE '2010-01-01', DATE '2030-01-01', INTERVAL 1 DAY) days(day)
WHERE day::DATE NOT IN (SELECT cal_date FROM stored_dates)
"""


def daily_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily revenue table from the stored facts and read it back."""
    revenue = daily_revenue(read_extract(spark, data_dir, "stored_facts"))
    return write_and_read_back(revenue, "daily_revenue", ROLLUP_LAYOUT)


DAILY_REVENUE_ROLLUP_SQL = """
SELECT sale_date, sum(amount) AS revenue FROM stored_facts GROUP BY sale_date
"""


def daily_revenue_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three incremental loads into the daily revenue rollup, retrying one; return it."""
    lines = read_extract(spark, data_dir, "staged_lines")
    rollup = create_empty_table(spark, "daily_revenue", ROLLUP_LAYOUT)
    add_load(rollup, read_extract(spark, data_dir, "stored_facts"), "stored")

    since_feb, since_jul, since_jan = (
        col("ingested_at") >= time_literal(start)
        for start in ("2011-02-01", "2011-07-01", "2012-01-01")
    )
    load_filters = {
        "first": since_feb & ~since_jul,
        "second": since_jul & ~since_jan,
        "third": since_jan,
    }
    for load_id in ("first", "second", "second", "third"):
        add_load(rollup, to_sales(lines.filter(load_filters[load_id])), load_id)
    return rollup.read()


DAILY_REVENUE_MERGE_SQL = f"""
WITH later AS (FROM staged_lines WHERE ingested_at >= '2011-02-01')
SELECT sale_date, sum(amount) AS revenue
FROM (FROM stored_facts UNION ALL BY NAME FROM {sql.sales_sql("later")}) GROUP BY sale_date
"""
