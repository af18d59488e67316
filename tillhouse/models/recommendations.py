"""Recommend the products each customer is most likely to buy next."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, inline, row_number

from tillhouse.functions.numbers import all_not_null
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize


def recommend_products(
    sales: DataFrame, as_of: date, top_k: int = 10, prior_purchases: float = 100.0
) -> DataFrame:
    """Return the ``top_k`` ranked products per customer, based on purchases before ``as_of``.

    Each customer's preferences are modelled as a distribution over products, with a Dirichlet prior
    based on global popularity and a total pseudo-count of ``prior_purchases``. A product's score is
    the number of days the customer bought it plus its pseudo-count. New customers therefore get
    best-sellers, while frequent customers get their own repeat purchases.

    Only previously purchased and top-selling products can rank in the top k, so only those
    candidates are scored. The result is the same as scoring the full catalogue.
    """
    purchases = materialize(
        sales.filter(all_not_null("customer_id", "stock_code"))
        .filter((col("quantity") > 0) & (col("sale_date") < as_of))
        .groupBy("customer_id", "stock_code")
        .agg(count_distinct("sale_date").alias("days"))
    )
    popularity = col("count") / purchases.select(count("*")).scalar()
    priors = materialize(
        purchases.groupBy("stock_code")
        .count()
        .withColumn("prior", prior_purchases * popularity)
    )
    repeat_candidates = lookup(purchases, priors, ["stock_code"]).selectExpr(
        "customer_id", "stock_code", "days + prior AS score"
    )
    top_products = priors.orderBy(desc("prior"), "stock_code").limit(top_k)
    shortlist = top_products.selectExpr(
        "collect_list(struct(stock_code, prior AS score))"
    ).scalar()
    popular_candidates = (
        purchases.select("customer_id").distinct().withColumn("shortlist", shortlist)
    )

    scores = (
        repeat_candidates.unionByName(
            popular_candidates.select("customer_id", inline("shortlist"))
        )
        .groupBy("customer_id", "stock_code")
        .agg(F.max("score").alias("score"))
    )
    # Spark applies the rank limit within each task before shuffling by customer.
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "stock_code")
    rank = row_number().over(rank_window).alias("pick_no")
    ranked = scores.select("customer_id", rank, "stock_code")
    return ranked.filter(col("pick_no") <= top_k)
