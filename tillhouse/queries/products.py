"""Product reports and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import products
from tillhouse.plans.dimensions import PRODUCT_DIMENSION
from tillhouse.queries.sql_parts import STORED_PRODUCTS
from tillhouse.sources.dataset import read_extract

_BASKET_MEMBERS = """(
    SELECT DISTINCT invoice_no, stock_code FROM stored_facts
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND quantity > 0
)"""


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's ten best-selling products by revenue, with their current descriptions."""
    current_products_df = PRODUCT_DIMENSION.from_inserts(
        read_extract(spark, data_dir, "stored_products")
    )
    return products.rank_best_sellers(
        read_extract(spark, data_dir, "stored_facts"), current_products_df
    )


TOP_PRODUCTS_BY_MONTH_SQL = f"""
SELECT sale_month, (row_number() OVER best_first)::INTEGER AS revenue_rank, stock_code,
    product_desc, units, revenue
FROM (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, stock_code,
        sum(quantity)::BIGINT AS units, sum(amount) AS revenue
    FROM stored_facts WHERE sale_date IS NOT NULL AND stock_code IS NOT NULL AND isfinite(amount)
    GROUP BY ALL
) LEFT JOIN {STORED_PRODUCTS} USING (stock_code)
WINDOW best_first AS (PARTITION BY sale_month ORDER BY round(revenue, 4) DESC, stock_code)
QUALIFY revenue_rank <= 10
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative revenue share."""
    return products.assign_abc_classes(read_extract(spark, data_dir, "stored_facts"))


PRODUCT_ABC_CLASSES_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
        sum(revenue) OVER best_first / sum(revenue) OVER () AS cumulative_share
    FROM (
        SELECT stock_code, sum(amount) AS revenue FROM stored_facts
        WHERE stock_code IS NOT NULL AND isfinite(amount) AND amount > 0 GROUP BY stock_code
    )
    WINDOW best_first AS (ORDER BY round(revenue, 4) DESC, stock_code)
)
SELECT * EXCLUDE (ahead), if(ahead < 0.8, 'A', if(ahead < 0.95, 'B', 'C')) AS abc_class
FROM (SELECT *, lag(cumulative_share, 1, 0) OVER (ORDER BY revenue_rank) AS ahead FROM ranked)
"""


def net_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, returns and net revenue per product and month."""
    return products.compute_net_revenue(read_extract(spark, data_dir, "staged_lines"))


NET_REVENUE_BY_PRODUCT_SQL = """
SELECT stock_code, date_trunc('month', invoice_date)::DATE AS sale_month,
    sum(if(quantity > 0, quantity, 0))::BIGINT AS sold_units,
    -sum(if(quantity < 0, quantity, 0))::BIGINT AS returned_units,
    sum(if(quantity > 0, quantity * unit_price, 0)) AS gross_revenue,
    sum(if(quantity < 0, abs(quantity * unit_price), 0)) AS refunds,
    round(gross_revenue - refunds, 4) AS net_revenue
FROM staged_lines WHERE quantity IS NOT NULL AND isfinite(unit_price) AND unit_price >= 0
GROUP BY stock_code, sale_month
"""


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned line to the customer's most recent prior purchase of that product."""
    return products.match_returns_to_sales(
        read_extract(spark, data_dir, "staged_lines")
    )


RETURNS_MATCHED_TO_SALES_SQL = """
SELECT r.invoice_no, r.customer_id, r.stock_code, r.invoice_date, r.quantity,
    s.invoice_no AS sale_invoice_no, s.invoice_date AS sale_time, s.unit_price AS sale_price,
    (r.invoice_date::DATE - s.invoice_date::DATE)::INTEGER AS days_to_return
FROM (SELECT *, row_number() OVER () AS return_no FROM staged_lines WHERE quantity < 0) r
LEFT JOIN (FROM staged_lines WHERE quantity > 0) s ON s.customer_id = r.customer_id
    AND s.stock_code = r.stock_code AND s.invoice_date <= r.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY return_no
    ORDER BY s.invoice_date DESC, s.invoice_no DESC NULLS LAST, s.unit_price DESC NULLS LAST
) = 1
"""


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for product pairs that co-occur on at least five invoices."""
    return products.compute_pair_affinity(read_extract(spark, data_dir, "stored_facts"))


PRODUCT_PAIR_AFFINITY_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM {_BASKET_MEMBERS}
)
SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS baskets_both,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT invoice_no) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY code_a, code_b, baskets_a, baskets_b HAVING count(*) >= 5
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets with a minimum support of 0.5% and at least ten invoices."""
    return products.find_frequent_product_sets(
        read_extract(spark, data_dir, "stored_facts")
    )


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE members AS {_BASKET_MEMBERS},
found(invoice_no, stock_codes) AS (
    SELECT DISTINCT invoice_no, []::VARCHAR[] FROM members
    UNION ALL
    SELECT invoice_no, list_append(stock_codes, stock_code) AS grown
    FROM found JOIN members USING (invoice_no)
    WHERE len(stock_codes) = 0 OR stock_code > stock_codes[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY grown)
        >= (SELECT greatest(count(DISTINCT invoice_no), 2000) FROM members)
)
SELECT stock_codes, len(stock_codes)::INTEGER AS set_size, count(*) AS baskets
FROM found WHERE len(stock_codes) > 0 GROUP BY stock_codes
"""


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes into product families: connected components over shared descriptions."""
    return products.group_related_stock_codes(
        read_extract(spark, data_dir, "staged_lines")
    )


PRODUCT_CODE_FAMILIES_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT stock_code, nullif(translate(
        trim(description, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ), '') AS wording
    FROM staged_lines WHERE stock_code IS NOT NULL AND quantity > 0 AND unit_price > 0
), reached(stock_code, kin) AS (
    SELECT stock_code, stock_code FROM uses
    UNION
    SELECT reached.stock_code, other.stock_code
    FROM reached JOIN uses ON uses.stock_code = kin JOIN uses other USING (wording)
)
SELECT stock_code, min(kin) AS family_code, count(*) AS family_size FROM reached GROUP BY stock_code
"""
