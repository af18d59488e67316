"""Point-in-time customer features for training models without data leakage."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, lit, log1p, when

from tillhouse.analytics.customers import filter_attributable_sales
from tillhouse.functions.dates import time_literal
from tillhouse.plans.features import RFM_COLUMNS

LOG_MEASURES = [f"log_{name}" for name in RFM_COLUMNS]


def filter_purchases_before(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return sales before ``cutoff`` with a known customer and a finite, non-negative amount."""
    is_before_cutoff = col("invoice_date") < time_literal(cutoff)
    return filter_attributable_sales(sales).filter(
        is_before_cutoff & (col("amount") >= 0)
    )


def build_customer_history(
    sales: DataFrame, as_of: date, until: date | None = None
) -> DataFrame:
    """Compute RFM features at ``as_of`` for customers with a purchase before that date.

    Each feature is returned both raw and as ``log_<name>``, which is ln(1 + x). ``later_spend`` is
    the spend from ``as_of`` (inclusive) to ``until`` (exclusive), or null if there was no purchase.
    """
    is_historical = col("invoice_date") < time_literal(as_of)
    last_purchase = F.max(when(is_historical, col("invoice_date")))
    return (
        filter_purchases_before(sales, until or as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), last_purchase).alias("recency_days"),
            count_distinct(when(is_historical, col("invoice_no"))).alias("frequency"),
            F.sum(when(is_historical, col("amount"))).alias("monetary"),
            F.sum(when(~is_historical, col("amount"))).alias("later_spend"),
        )
        .filter("recency_days IS NOT NULL")
        .withColumns({f"log_{name}": log1p(name) for name in RFM_COLUMNS})
    )
