"""Customer analytics: RFM scoring, retention, purchase sequences and country history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from tillhouse.functions.dates import month_start, calendar_months_between
from tillhouse.functions.numbers import all_not_null, is_finite, round_money
from tillhouse.functions.sketches import distinct_sketch, approx_percentiles
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import latest
from tillhouse.operators.ranks import value_ranks
from tillhouse.operators.running import with_running_aggregates
from tillhouse.plans.features import RFM_COLUMNS, compute_rfm
from tillhouse.session import materialize


def filter_attributable_sales(sales: DataFrame) -> DataFrame:
    """Filter to sales with a customer ID, an invoice date and a finite amount."""
    return sales.filter(
        all_not_null("customer_id", "invoice_date") & is_finite("amount")
    )


def compute_rfm_scores(
    sales: DataFrame, as_of: date, num_buckets: int = 5
) -> DataFrame:
    """Score each identified customer from 1 to ``num_buckets`` (best) on each RFM feature.

    Scores are based on the fraction of customers ranked strictly lower, so ties get the same score.
    """
    features = materialize(
        compute_rfm(filter_attributable_sales(sales), as_of).withColumn(
            "monetary", round_money("monetary")
        )
    )
    unpivoted = features.selectExpr(
        "*",
        "stack(3, 'r_score', double(-recency_days), 'f_score', double(frequency), "
        "'m_score', monetary) AS (score_name, merit)",
    )
    scores = value_ranks(unpivoted, ["score_name"], "merit").selectExpr(
        "score_name",
        "merit",
        f"int(1 + {num_buckets} * rows_below DIV rows_total) AS score",
    )
    score_cols = (
        F.max(when(col("score_name") == name, col("score"))).alias(name)
        for name in ("r_score", "f_score", "m_score")
    )
    return (
        lookup(unpivoted, scores, ["score_name", "merit"])
        .groupBy(features.columns)
        .agg(*score_cols)
    )


def estimate_rfm_percentiles(
    sales: DataFrame, as_of: date, percentiles: Sequence[int] = (20, 40, 60, 80, 99)
) -> DataFrame:
    """Compute approximate percentiles of each RFM feature across identified customers."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = compute_rfm(filter_attributable_sales(sales), as_of).agg(
        *(approx_percentiles(name, probabilities).alias(name) for name in RFM_COLUMNS)
    )
    return (
        quantiles.unpivot([], list(RFM_COLUMNS), "feature_name", "cuts")
        .select("feature_name", posexplode("cuts").alias("place", "cut_point"))
        .select(
            "feature_name",
            lit(list(percentiles))[col("place")].alias("pct"),
            "cut_point",
        )
    )


def estimate_active_customers(sales: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate daily and trailing ``window_days`` distinct customers for each date with sales.

    The fact table is aggregated into one HyperLogLog sketch per day, and the trailing counts are
    computed by merging those sketches.
    """
    daily_sketches = (
        sales.filter(all_not_null("sale_date", "customer_id"))
        .groupBy("sale_date")
        .agg(distinct_sketch("customer_id").alias("sketch"))
    )
    exploded = daily_sketches.withColumn(
        "ahead", explode(sequence(lit(0), lit(window_days - 1)))
    )
    daily_count = F.max(when(col("ahead") == 0, hll_sketch_estimate("sketch")))
    trailing_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        exploded.groupBy(date_add("sale_date", "ahead").alias("sale_date"))
        .agg(
            daily_count.alias("customers_1d"),
            trailing_count.alias(f"customers_{window_days}d"),
        )
        .filter("customers_1d IS NOT NULL")
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month.

    Months in which a cohort has no purchases are omitted. The window functions run on aggregated
    data: first one row per customer and month, then one row per cohort and month.
    """
    customer_months = (
        sales.filter(all_not_null("customer_id", "sale_date"))
        .groupBy("customer_id", month_start("sale_date").alias("month"))
        .agg(F.sum("amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_activity = customer_months.groupBy(
        "cohort_month",
        calendar_months_between("month", "cohort_month").alias("months_since"),
    ).agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        "active_customers / cohort_size AS retention",
        "revenue",
    )


def build_invoice_sequence(sales: DataFrame) -> DataFrame:
    """Number each customer's invoices chronologically.

    Each row includes the days since the previous invoice and the customer's cumulative spend.
    """
    invoices = (
        filter_attributable_sales(sales)
        .filter("invoice_no IS NOT NULL")
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min("invoice_date").alias("invoice_time"),
            F.sum("amount").alias("invoice_value"),
        )
    )
    running_totals = with_running_aggregates(
        invoices,
        keys=["customer_id"],
        order_by=["invoice_time", "invoice_no"],
        sums={"invoices_before": lit(1), "spend_before": col("invoice_value")},
        lasts={"previous_time": col("invoice_time")},
    )
    return running_totals.selectExpr(
        *invoices.columns,
        "invoices_before + 1 AS purchase_no",
        "datediff(invoice_time, previous_time) AS days_since_previous",
        "spend_before + invoice_value AS spend_to_date",
    )


def build_country_history(staged: DataFrame) -> DataFrame:
    """Rebuild an SCD Type 2 history of the customer dimension's country from staged loads.

    Each version is valid from ``valid_from`` until the next one starts. The current version has a
    null ``valid_to``.
    """
    customer_lines = staged.filter("customer_id IS NOT NULL")
    latest_per_load = latest(
        customer_lines, ["customer_id", "ingested_at"], ["invoice_date", "country"]
    )
    # With one row per customer and load, window partitions are bounded by the number of loads.
    customer_window = Window.partitionBy("customer_id").orderBy("ingested_at")
    # The struct distinguishes a null previous country from a missing previous load.
    versions = (
        latest_per_load.withColumn(
            "previous", lag(struct("country")).over(customer_window)
        )
        .filter("previous IS NULL OR previous.country IS DISTINCT FROM country")
        .withColumn("valid_to", lead("ingested_at").over(customer_window))
    )
    return versions.selectExpr(
        "customer_id",
        "ingested_at AS valid_from",
        "valid_to",
        "country AS customer_country",
    )
