"""Product analytics: sales rankings, returns and market basket analysis."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    row_number,
    translate,
    trim,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import all_not_null, is_finite, round_money
from tillhouse.operators.as_of import with_latest_event
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import frequent_pairs, frequent_itemsets
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import with_running_aggregates
from tillhouse.plans.dimensions import PRODUCT_DIMENSION
from tillhouse.session import materialize


def compute_product_totals(sales: DataFrame) -> DataFrame:
    """Aggregate line count, units and revenue by stock code, keeping null codes as one group."""
    return sales.groupBy("stock_code").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("amount").alias("revenue"),
    )


def rank_best_sellers(
    sales: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` products by revenue, breaking ties by ascending stock code.

    Spark applies the rank limit in each task before the shuffle, which avoids moving all of a
    month's rows to one partition.
    """
    totals = (
        sales.filter(all_not_null("sale_date", "stock_code") & is_finite("amount"))
        .groupBy(month_start("sale_date").alias("sale_month"), "stock_code")
        .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
    )
    month_window = Window.partitionBy("sale_month").orderBy(
        round_money("revenue").desc(), "stock_code"
    )
    ranked = totals.withColumn("revenue_rank", row_number().over(month_window))
    return PRODUCT_DIMENSION.attach(
        ranked.filter(col("revenue_rank") <= top_n), products
    ).select(
        "sale_month", "revenue_rank", "stock_code", "product_desc", "units", "revenue"
    )


def assign_abc_classes(
    sales: DataFrame, a_threshold: float = 0.8, b_threshold: float = 0.95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    revenue = col("revenue")
    totals = (
        sales.filter(
            isnotnull("stock_code") & is_finite("amount") & (col("amount") > 0)
        )
        .groupBy("stock_code")
        .agg(F.sum("amount").alias("revenue"))
    )
    ranked = with_running_aggregates(
        totals.withColumn("best_first", -round_money(revenue)),
        keys=[],
        order_by=["best_first", "stock_code"],
        sums={"products_ahead": lit(1), "revenue_ahead": revenue},
        totals={"all_revenue": revenue},
    )
    preceding_share = expr("revenue_ahead / all_revenue")
    abc_class = (
        when(preceding_share < a_threshold, "A")
        .when(preceding_share < b_threshold, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stock_code",
        revenue,
        expr("products_ahead + 1 AS revenue_rank"),
        expr("(revenue_ahead + revenue) / all_revenue AS cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_net_revenue(staged: DataFrame) -> DataFrame:
    """Compute gross revenue, refunds and net revenue per product and month.

    Reads from staging because returns (negative quantities) are never loaded into the fact table.
    """
    is_valid_line = (
        isnotnull("quantity") & is_finite("unit_price") & (col("unit_price") >= 0)
    )
    lines = staged.filter(is_valid_line).selectExpr(
        "*",
        "greatest(bigint(quantity), 0) AS sold",
        "greatest(-bigint(quantity), 0) AS returned",
    )
    totals = lines.groupBy(
        "stock_code", month_start("invoice_date").alias("sale_month")
    ).agg(
        expr("sum(sold) AS sold_units"),
        expr("sum(returned) AS returned_units"),
        expr("sum(sold * unit_price) AS gross_revenue"),
        expr("sum(returned * unit_price) AS refunds"),
    )
    return totals.withColumn(
        "net_revenue", round_money(expr("gross_revenue - refunds"))
    )


def match_returns_to_sales(staged: DataFrame) -> DataFrame:
    """As-of join each return to the customer's latest purchase of the same product.

    Only purchases at or before the return qualify. The sale columns are null for unmatched returns.
    """
    columns = ["invoice_no", "customer_id", "stock_code", "invoice_date", "quantity"]
    matched = with_latest_event(
        staged.filter("quantity < 0").select(columns),
        staged.filter("quantity > 0"),
        keys=["customer_id", "stock_code"],
        time="invoice_date",
        carry=["invoice_no", "unit_price"],
    )
    return matched.selectExpr(
        *columns,
        "event.invoice_no AS sale_invoice_no",
        "event.invoice_date AS sale_time",
        "event.unit_price AS sale_price",
        "datediff(invoice_date, event.invoice_date) AS days_to_return",
    )


def _get_basket_items(sales: DataFrame) -> DataFrame:
    purchases = sales.filter(
        all_not_null("invoice_no", "stock_code") & (col("quantity") > 0)
    )
    return purchases.selectExpr("invoice_no AS basket", "stock_code AS item")


def compute_pair_affinity(sales: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` invoices.

    ``lift`` is the ratio of observed co-occurrences to the number expected under independence.
    """
    return frequent_pairs(_get_basket_items(sales), min_baskets).selectExpr(
        "item_a AS code_a",
        "item_b AS code_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        "double(baskets_both) * baskets_total / (double(baskets_a) * baskets_b) AS lift",
    )


def find_frequent_product_sets(
    sales: DataFrame, min_support: float = 0.005, min_baskets: int = 10
) -> DataFrame:
    """Find frequent product itemsets of any size, treating each invoice as a basket."""
    return frequent_itemsets(
        _get_basket_items(sales), min_support, min_baskets
    ).selectExpr("items AS stock_codes", "size(items) AS set_size", "baskets")


def group_related_stock_codes(staged: DataFrame) -> DataFrame:
    """Group stock codes into connected components by shared description, e.g. relistings or typos.

    Descriptions come from paid sales and are normalized by trimming spaces and uppercasing ASCII
    letters. Each code is linked to the minimum code for its description instead of pairwise, which
    keeps the edge count linear.
    """
    normalized_desc = translate(trim("description"), ascii_lowercase, ascii_uppercase)
    code_descriptions = materialize(
        staged.filter("stock_code IS NOT NULL AND quantity > 0")
        .filter("unit_price > 0 OR isnan(unit_price)")
        .select("stock_code", "description")
        .distinct()
        .select("stock_code", normalized_desc.alias("wording"))
    )
    non_empty = code_descriptions.filter("wording <> ''")
    min_codes = non_empty.groupBy("wording").agg(F.min("stock_code").alias("anchor"))
    components = connected_components(
        lookup(non_empty, min_codes, ["wording"]), "stock_code", "anchor"
    )

    members = (
        code_descriptions.selectExpr("stock_code AS node", "stock_code AS root")
        .unionByName(components)
        .groupBy(col("node").alias("stock_code"))
        .agg(F.min("root").alias("family_code"))
    )
    non_root_counts = components.groupBy(col("root").alias("family_code")).agg(
        count("*").alias("others")
    )
    return lookup(members, non_root_counts, ["family_code"]).selectExpr(
        "stock_code", "family_code", "coalesce(others, 0) + 1 AS family_size"
    )
