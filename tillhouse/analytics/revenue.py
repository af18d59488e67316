"""Revenue over time and by country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    expr,
    grouping_id,
    isnotnull,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    to_date,
    weekday,
    when,
)

from tillhouse.functions.dates import truncate_time, month_start
from tillhouse.functions.numbers import is_finite
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranks import middle_values
from tillhouse.plans.dimensions import CUSTOMER_DIMENSION
from tillhouse.plans.facts import is_valid_sale
from tillhouse.plans.rollup import daily_revenue
from tillhouse.session import materialize

_WEEKS_PER_YEAR = 52


def build_daily_revenue_series(sales: DataFrame) -> DataFrame:
    """Return daily ``revenue`` from the first to the last ``sale_date``, filling gaps with 0.

    Sales with a null date or a non-finite amount are excluded. The fact table is scanned once, and
    the result has only one row per calendar day.
    """
    daily_totals = materialize(
        daily_revenue(sales.filter(isnotnull("sale_date") & is_finite("amount")))
    )
    date_range = daily_totals.selectExpr(
        "sequence(min(sale_date), max(sale_date)) AS span"
    )
    date_spine = date_range.selectExpr("explode(span) AS sale_date", "0D AS revenue")
    return (
        daily_totals.unionByName(date_spine)
        .groupBy("sale_date")
        .agg(F.sum("revenue").alias("revenue"))
    )


def compute_revenue_trend(sales: DataFrame) -> DataFrame:
    """Compute rolling 7-day, month-to-date and prior-year (same weekday) revenue for each day."""
    series = build_daily_revenue_series(sales)
    # Explode each day into the seven rolling totals it belongs to, avoiding an unpartitioned window.
    exploded = series.selectExpr(
        "sale_date", "revenue", "explode(sequence(0, 6)) AS ahead"
    )
    rolling_totals = (
        exploded.groupBy(date_add("sale_date", "ahead").alias("cal_date"))
        .agg(
            expr("sum(revenue) FILTER (WHERE ahead = 0) AS revenue"),
            F.sum("revenue").alias("revenue_7d"),
        )
        .filter("revenue IS NOT NULL")
    )
    month_window = Window.partitionBy(month_start("cal_date")).orderBy("cal_date")
    weekday_window = Window.partitionBy(weekday("cal_date")).orderBy("cal_date")
    return rolling_totals.withColumns(
        {
            "month_to_date": F.sum("revenue").over(month_window),
            "revenue_year_ago": lag("revenue", _WEEKS_PER_YEAR).over(weekday_window),
        }
    )


def detect_revenue_anomalies(
    sales: DataFrame,
    lookback_weeks: int = 8,
    high_ratio: float = 1.5,
    low_ratio: float = 0.5,
) -> DataFrame:
    """Compare daily revenue with the same weekday's median over the previous ``lookback_weeks``.

    A ``high`` verdict may indicate a duplicate load, and ``low`` a missing load. Days without a
    full lookback window are excluded.
    """
    window = (
        Window.partitionBy(weekday("sale_date"))
        .orderBy("sale_date")
        .rowsBetween(-lookback_weeks, -1)
    )
    history = col("earlier")
    revenue = col("revenue")
    baseline = col("usual_revenue")
    anomaly_label = (
        when(revenue > high_ratio * baseline, "high")
        .when(revenue < low_ratio * baseline, "low")
        .otherwise("normal")
    )
    return (
        build_daily_revenue_series(sales)
        .withColumn("earlier", sort_array(collect_list("revenue").over(window)))
        .filter(size(history) == lookback_weeks)
        .withColumn(
            "usual_revenue",
            (history[(lookback_weeks - 1) // 2] + history[lookback_weeks // 2]) / 2,
        )
        .select("sale_date", revenue, baseline, anomaly_label.alias("verdict"))
    )


def build_country_month_cube(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Cube revenue and exact distinct counts by current customer country and month.

    ``grain`` distinguishes subtotals from groups with a null country or date. Lines are
    pre-aggregated by invoice to reduce the input to the dimension join and the cube expansion.
    """
    invoices = sales.groupBy(
        "customer_id", month_start("sale_date").alias("sale_month"), "invoice_no"
    ).agg(F.sum("amount").alias("amount"))
    grain = lit(["country_month", "country", "month", "total"])[
        grouping_id().cast("int")
    ]
    return (
        CUSTOMER_DIMENSION.attach(invoices, customers)
        .cube("customer_country", "sale_month")
        .agg(
            grain.alias("grain"),
            F.sum("amount").alias("revenue"),
            count_distinct("invoice_no").alias("invoices"),
            count_distinct("customer_id").alias("customers"),
        )
        .select(
            "grain",
            "customer_country",
            "sale_month",
            "revenue",
            "invoices",
            "customers",
        )
    )


def compute_hourly_country_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate line count and revenue by ``hour_start`` and current customer country.

    Sales with a null ``invoice_date`` are excluded.
    """
    hourly_customer_totals = (
        sales.filter("invoice_date IS NOT NULL")
        .groupBy(
            truncate_time("invoice_date", "HOUR").alias("hour_start"), "customer_id"
        )
        .agg(count("*").alias("line_count"), F.sum("amount").alias("revenue"))
    )
    return sum_by_hour_and_country(
        CUSTOMER_DIMENSION.attach(hourly_customer_totals, customers)
    )


def sum_by_hour_and_country(partial_totals: DataFrame) -> DataFrame:
    """Sum partial aggregates of ``line_count`` and ``revenue`` by hour and country."""
    return partial_totals.groupBy("hour_start", "customer_country").agg(
        F.sum("line_count").alias("line_count"), F.sum("revenue").alias("revenue")
    )


def compute_basket_metrics(sales: DataFrame) -> DataFrame:
    """Compute the mean size, mean value and exact median value of invoices per month.

    Each invoice is assigned to the month of its earliest sale. Non-finite amounts are excluded.
    """
    invoices = materialize(
        sales.filter(isnotnull("invoice_no") & is_finite("amount"))
        .groupBy("invoice_no")
        .agg(
            month_start(F.min("sale_date")).alias("sale_month"),
            count("*").alias("lines"),
            count_distinct("stock_code").alias("products"),
            F.sum("amount").alias("value"),
        )
        .drop("invoice_no")
    )
    means = invoices.groupBy("sale_month").agg(
        count("*").alias("invoices"),
        avg("lines").alias("mean_lines"),
        avg("products").alias("mean_products"),
        avg("value").alias("mean_value"),
    )
    medians = middle_values(invoices, ["sale_month"], "value").selectExpr(
        "sale_month", "(lower_middle + upper_middle) / 2 AS median_value"
    )
    return lookup(means, medians, ["sale_month"])


def compute_revenue_revisions(staged: DataFrame) -> DataFrame:
    """Compute the incremental and cumulative revenue of each sale date by load date."""
    increments = (
        staged.filter(is_valid_sale() & isnotnull("invoice_date"))
        .groupBy(
            to_date("invoice_date").alias("sale_date"),
            to_date("ingested_at").alias("load_day"),
        )
        .agg(expr("sum(quantity * unit_price) AS added_revenue"))
    )
    revision_window = Window.partitionBy("sale_date").orderBy("load_day")
    return increments.select(
        "sale_date",
        "load_day",
        row_number().over(revision_window).alias("revision"),
        "added_revenue",
        F.sum("added_revenue").over(revision_window).alias("known_revenue"),
    )
