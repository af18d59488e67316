"""Per-customer recency, frequency and monetary value (RFM) features for model training.

Sales with a null customer form one group. The exact distinct invoice count is partitioned by
customer and invoice before it is summed per customer, so large accounts do not cause skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    datediff,
    expr,
    greatest,
    lead,
    lit,
)

from tillhouse import schemas
from tillhouse.functions.dates import month_start, utc_now
from tillhouse.operators.novelty import only_new
from tillhouse.sources.export import ParquetExport
from tillhouse.sources.parquet import ParquetTable
from tillhouse.sources.table import TableLayout

SNAPSHOT_LAYOUT = TableLayout(
    schemas.RFM_SNAPSHOT, month_of="snapshot_date", sort_by=("customer_id",)
)

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def customer_totals(sales: DataFrame) -> DataFrame:
    """Return each customer's ``last_purchase``, distinct invoice count and total amount."""
    return sales.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        count_distinct("invoice_no").alias("frequency"),
        F.sum("amount").alias("monetary"),
    )


def _recency(as_of: date | None) -> Column:
    return datediff(lit(as_of or utc_now().date()), "last_purchase")


def compute_rfm(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute RFM features. ``as_of`` (default: today) affects recency but does not filter rows."""
    totals = customer_totals(sales)
    return totals.withColumn("recency_days", _recency(as_of)).select(schemas.RFM.names)


def export_rfm(
    sales: DataFrame, output_path: str, as_of: date | None = None
) -> ParquetExport:
    """Write RFM features to ``output_path`` as plain Parquet, overwriting any previous export."""
    export = ParquetExport(sales.sparkSession, output_path, schemas.RFM)
    export.replace(compute_rfm(sales, as_of))
    return export


def refresh_rfm(
    sales: ParquetTable, output_path: str, as_of: date | None = None
) -> ParquetExport:
    """Incrementally refresh the export at ``output_path``, matching a full recompute.

    The export also stores ``last_purchase`` and the source version of ``sales``, so only rows
    appended since that version are aggregated. Falls back to a full recompute if rows were replaced.
    """
    export = ParquetExport(sales.spark, output_path, schemas.REFRESHABLE_RFM)
    current = sales.snapshot()
    previous = sales.snapshot(export.source_version())
    if previous.version == 0 or (previous - current).folders:
        totals = customer_totals(current.read())
    else:
        totals = _add_sales_to_totals(
            export.read(), (current - previous).read(), counted=previous.read()
        )
    export.replace(totals.withColumn("recency_days", _recency(as_of)), current.version)
    return export


def _add_sales_to_totals(
    totals: DataFrame, new_sales: DataFrame, counted: DataFrame
) -> DataFrame:
    """Add ``new_sales`` to the ``totals`` of the ``counted`` sales, counting each invoice once."""
    keys = ["invoice_no", "customer_id"]
    invoices = new_sales.filter("invoice_no IS NOT NULL").select(keys).distinct()
    new_invoices = only_new(invoices, counted, keys).selectExpr(
        "customer_id", "1 AS frequency"
    )
    new_spend = new_sales.selectExpr(
        "customer_id",
        "invoice_date AS last_purchase",
        "0 AS frequency",
        "amount AS monetary",
    )
    return (
        totals.unionByName(new_spend, allowMissingColumns=True)
        .unionByName(new_invoices, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.sum("frequency").alias("frequency"),
            F.sum("monetary").alias("monetary"),
        )
    )


def monthly_snapshots(sales: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute point-in-time RFM features for the first of each month in an inclusive date range.

    A snapshot includes only sales before 00:00 on its date. Sales are aggregated once, by the first
    snapshot that includes them, so each window partition has at most one row per snapshot.
    """
    if start_date.day != 1 or end_date.day != 1:
        raise ValueError("snapshots are taken on the first day of a month")
    valid_from = greatest(add_months(month_start("invoice_date"), 1), lit(start_date))
    invoice_totals = (
        sales.filter("invoice_date IS NOT NULL")
        .withColumn("seen_from", valid_from)
        .filter(col("seen_from") <= end_date)
        .groupBy("customer_id", "invoice_no", "seen_from")
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            F.sum("amount").alias("amount"),
        )
    )
    first_snapshot = F.min("seen_from").over(
        Window.partitionBy("customer_id", "invoice_no")
    )
    monthly_totals = (
        invoice_totals.withColumn("is_first_part", col("seen_from") == first_snapshot)
        .groupBy("customer_id", "seen_from")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            expr("count(invoice_no) FILTER (WHERE is_first_part) AS invoices"),
            F.sum("amount").alias("amount"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("seen_from")
    valid_to = coalesce(
        add_months(lead("seen_from").over(customer_window), -1), lit(end_date)
    )
    running_totals = monthly_totals.withColumns(
        {
            "frequency": F.sum("invoices").over(customer_window),
            "monetary": F.sum("amount").over(customer_window),
            "seen_until": valid_to,
        }
    )
    snapshot_date = expr("explode(sequence(seen_from, seen_until, INTERVAL 1 MONTH))")
    return (
        running_totals.withColumn("snapshot_date", snapshot_date)
        .withColumn("recency_days", datediff("snapshot_date", "last_purchase"))
        .select(schemas.RFM_SNAPSHOT.names)
    )
