"""Shared subqueries for the DuckDB reference SQL."""

RAW_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

# Every archived landing record, parsed into string fields and typed columns.
RECORDS = r"""(
    SELECT *, cells[1] AS invoice_no, cells[2] AS stock_code, cells[3] AS description,
        TRY_CAST(regexp_extract(cells[4], '^[+-]?\d+$') AS INTEGER) AS quantity,
        TRY_CAST(regexp_extract(cells[5], '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){1,2})?$')
            AS TIMESTAMP) AS invoice_date,
        TRY_CAST(regexp_extract(cells[6], '^[+-]?[\d.]+$') AS DOUBLE) AS unit_price,
        TRY_CAST(regexp_extract(cells[7], '^[+-]?\d+$') AS BIGINT) AS customer_id,
        cells[8] AS country
    FROM (
        SELECT *, [
            nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS cells
        FROM landing_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
    )
)"""

UPLOADED_RECORDS = RECORDS.replace("landing_lines", "uploaded_lines")

# Rows one ingest of the daily feed appends to staging; empty if the feed fails the quality gate.
NEW_DAILY_LINES = f"""(
    WITH feed AS (FROM {RECORDS} WHERE file_path LIKE 'daily/%' AND invoice_no IS NOT NULL)
    SELECT {RAW_COLUMNS}, TIMESTAMP '2012-06-01' AS ingested_at
    FROM feed ANTI JOIN staged_lines USING (invoice_no)
    WHERE NOT EXISTS (FROM feed WHERE quantity < 0 OR unit_price < 0)
)"""
STAGING_AFTER_INGEST = f"(FROM staged_lines UNION ALL BY NAME FROM {NEW_DAILY_LINES})"


def sales_sql(source: str) -> str:
    """Return a subquery that derives fact rows from staged lines."""
    return f"""(
        SELECT invoice_no, customer_id, stock_code, invoice_date, invoice_date::DATE AS sale_date,
            quantity, unit_price, quantity * unit_price AS amount
        FROM {source} WHERE quantity >= 0 AND unit_price >= 0
    )"""


def new_sales_sql(sales: str, fact: str) -> str:
    """Return a null-safe anti-join of sales against the fact table on invoice number and time."""
    return f"""(
        SELECT s.* FROM {sales} s ANTI JOIN {fact} f
        ON s.invoice_no IS NOT DISTINCT FROM f.invoice_no
            AND s.invoice_date IS NOT DISTINCT FROM f.invoice_date
    )"""


def top_row_per_key_sql(source: str, keys: str, *order_by: str) -> str:
    """Return a subquery that keeps the first row per key in descending order, nulls last."""
    order_clause = ", ".join(f"{column} DESC NULLS LAST" for column in order_by)
    return f"(FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_clause}) = 1)"


def customers_sql(source: str) -> str:
    """Return a subquery that derives the customer dimension from staged lines."""
    return f"""(
        SELECT customer_id, country AS customer_country
        FROM {top_row_per_key_sql(source, "customer_id", "ingested_at", "invoice_date", "country")}
        WHERE customer_id IS NOT NULL
    )"""


def products_sql(source: str) -> str:
    """Return a subquery that derives the product dimension from staged lines."""
    return f"""(
        SELECT stock_code, description AS product_desc
        FROM {top_row_per_key_sql(source, "stock_code", "ingested_at", "invoice_date", "description")}
    )"""


def rfm_sql(sales: str, as_of: str) -> str:
    """Return a subquery that computes RFM features per customer from sales."""
    return f"""(
        SELECT customer_id, (DATE '{as_of}' - max(invoice_date)::DATE)::INTEGER AS recency_days,
            count(DISTINCT invoice_no) AS frequency, sum(amount) AS monetary
        FROM {sales} GROUP BY customer_id
    )"""


STAGED_SALES = sales_sql("staged_lines")
CAUGHT_UP_FACT = f"(FROM stored_facts UNION ALL BY NAME FROM {new_sales_sql(STAGED_SALES, 'stored_facts')})"
STORED_CUSTOMERS = top_row_per_key_sql(
    "stored_customers", "customer_id", "loaded_at", "customer_country"
)
STORED_PRODUCTS = top_row_per_key_sql(
    "stored_products", "stock_code", "loaded_at", "product_desc"
)

ATTRIBUTABLE_SALES = """(
    FROM stored_facts
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND isfinite(amount)
)"""

DAILY_SERIES = """(
    WITH days AS (
        SELECT sale_date, sum(amount) AS revenue FROM stored_facts
        WHERE sale_date IS NOT NULL AND isfinite(amount) GROUP BY sale_date
    ), span AS (
        SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
            AS sale_date
        FROM days
    )
    SELECT sale_date, coalesce(revenue, 0) AS revenue FROM span LEFT JOIN days USING (sale_date)
)"""
