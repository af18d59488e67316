"""Summary tables maintained incrementally from streams.

Invoices can arrive more than a year late, so there are no watermarks and no late data is dropped.
Spark's state store is therefore limited to state that grows only with time: one row per day or
per load. Summaries that grow with business volume keep their state in the table itself.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tillhouse import schemas
from tillhouse.analytics.revenue import (
    compute_hourly_country_revenue,
    sum_by_hour_and_country,
)
from tillhouse.operators.joins import drop_keys
from tillhouse.plans.features import refresh_rfm
from tillhouse.plans.rollup import daily_revenue
from tillhouse.quality.gate import no_negatives
from tillhouse.sources.parquet import ParquetTable, ProgressMarker
from tillhouse.sources.table import TableLayout
from tillhouse.streaming.runner import for_each_batch

LOAD_REPORT_LAYOUT = TableLayout(
    schemas.LOAD_VIOLATIONS, "ingested_at", ("ingested_at",), write_tasks=8
)
HOURLY_REPORT_LAYOUT = TableLayout(
    schemas.HOURLY_REVENUE, "hour_start", ("hour_start",)
)
INVOICE_TOTALS_LAYOUT = TableLayout(schemas.INVOICE_TOTAL, sort_by=("invoice_no",))


def _upsert_aggregate(
    aggregate_df: DataFrame, key: str, table: ParquetTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert the updated rows of a streaming aggregate into ``table`` on each batch."""

    def upsert_batch(updates_df: DataFrame, _: ProgressMarker) -> None:
        months = table.layout.months_in(updates_df)
        table.replace(
            drop_keys(table.read(months), updates_df, [key]).unionByName(updates_df),
            months,
        )

    return for_each_batch(aggregate_df, checkpoint, upsert_batch).outputMode("update")


def maintain_daily_revenue(
    sales_df: DataFrame, rollup: ParquetTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain ``rollup`` as the daily revenue of all sales streamed so far."""
    return _upsert_aggregate(daily_revenue(sales_df), "sale_date", rollup, checkpoint)


def maintain_load_violations(
    lines_df: DataFrame, report: ParquetTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain counts of null keys and negative values per load. A load may span batches."""
    counts_df = lines_df.groupBy("ingested_at").agg(
        expr("count(*) AS line_count"),
        expr("count_if(invoice_no IS NULL) AS null_invoice"),
        expr("count_if(customer_id IS NULL) AS null_customer"),
        expr("count_if(quantity < 0) AS neg_qty"),
        expr("count_if(unit_price < 0) AS neg_price"),
    )
    results_df = counts_df.withColumn("no_negatives", no_negatives())
    return _upsert_aggregate(results_df, "ingested_at", report, checkpoint)


def maintain_hourly_revenue(
    sales_df: DataFrame, customers: ParquetTable, report: ParquetTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain revenue per hour and country, using the customer dimension as of each batch.

    Each batch is aggregated and joined as a batch query, so Spark can split skewed customer keys.
    """

    def merge_batch(batch_df: DataFrame, progress: ProgressMarker) -> None:
        revenue_df = compute_hourly_country_revenue(batch_df, customers.read())
        months = report.layout.months_in(
            batch_df.withColumnRenamed("invoice_date", "hour_start")
        )
        merged_df = sum_by_hour_and_country(report.read(months).unionByName(revenue_df))
        report.replace(merged_df, months, progress)

    return for_each_batch(
        sales_df.select("customer_id", "invoice_date", "amount"),
        checkpoint,
        merge_batch,
    )


def maintain_rfm(
    sales_df: DataFrame,
    invoice_totals: ParquetTable,
    folder: str,
    checkpoint: str,
    as_of: date | None = None,
) -> DataStreamWriter:
    """Maintain the customer RFM features exported to ``folder``.

    An exact invoice count requires tracking every invoice. Per-batch totals are appended to
    ``invoice_totals``, and the features are refreshed incrementally from its new rows.
    """

    def process_batch(batch_df: DataFrame, progress: ProgressMarker) -> None:
        invoices_df = batch_df.groupBy("customer_id", "invoice_no").agg(
            F.max("invoice_date").alias("invoice_date"), F.sum("amount").alias("amount")
        )
        invoice_totals.append(invoices_df, progress)
        refresh_rfm(invoice_totals, folder, as_of)

    return for_each_batch(
        sales_df.select(schemas.INVOICE_TOTAL.names),
        checkpoint,
        process_batch,
        cache=False,
    )
