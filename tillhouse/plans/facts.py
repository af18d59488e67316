"""Validate staged lines and load them idempotently into the sales fact table."""

import json
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, to_date

from tillhouse.functions.dates import (
    truncate_time,
    month_key,
    list_month_keys,
    time_literal,
)
from tillhouse.operators.joins import drop_keys, keep_keys
from tillhouse.operators.novelty import only_new
from tillhouse.plans.coverage import AD_HOC_LOAD_MARKER
from tillhouse.schemas import SALE
from tillhouse.session import materialize
from tillhouse.sources.parquet import ParquetTable, ProgressMarker
from tillhouse.sources.table import TableLayout, Table

# One partition per month, with files sorted by customer, product, day and invoice.
FACT_LAYOUT = TableLayout(
    SALE,
    month_of="sale_date",
    sort_by=("customer_id", "stock_code", "sale_date", "invoice_no"),
)

# Lines have no unique key. Ingestion stages all lines sharing these columns in one load, so a
# selection contains all of them or none. Lines staged separately by other means need a restatement.
LOAD_KEY_COLUMNS = ("invoice_no", "invoice_date")
SALE_MATCH_COLUMNS = [
    "invoice_no",
    "customer_id",
    "stock_code",
    "invoice_date",
    "quantity",
    "unit_price",
]

_MISDATED_MONTHS_FILE = "_misdated_months.json"


def is_valid_sale() -> Column:
    """Return a predicate matching lines whose quantity and price are non-null and non-negative.

    NaN prices are valid. They are checked explicitly because Parquet min/max statistics omit NaN.
    """
    return expr("quantity >= 0 AND (unit_price >= 0 OR isnan(unit_price))")


def to_sales(lines: DataFrame) -> DataFrame:
    """Convert valid staged lines to fact rows, preserving duplicates."""
    derived_cols = {
        "sale_date": to_date("invoice_date"),
        "amount": expr("quantity * unit_price"),
    }
    return lines.filter(is_valid_sale()).withColumns(derived_cols).select(SALE.names)


def with_defaults(lines: DataFrame) -> DataFrame:
    """Fill null strings with ``""`` and truncate ``invoice_date`` to seconds (epoch if null)."""
    invoice_date = coalesce(
        truncate_time("invoice_date", "SECOND"), time_literal("1970-01-01")
    )
    return lines.fillna("").withColumn("invoice_date", invoice_date)


def with_all_defaults(lines: DataFrame) -> DataFrame:
    """Apply ``with_defaults`` plus the fact-only default of 0 for a null ``customer_id``."""
    return with_defaults(lines).fillna({"customer_id": 0})


def to_sales_without_nulls(lines: DataFrame) -> DataFrame:
    """Convert lines to fact rows for a sink with non-nullable columns and second precision.

    Applies ``with_all_defaults`` first. Lines with a null quantity or price are still dropped.
    """
    return to_sales(with_all_defaults(lines))


def bootstrap_fact(
    fact: ParquetTable, sales: DataFrame, progress: ProgressMarker | None = None
) -> None:
    """Initialize an empty fact table with ``sales`` from an external source.

    Rows are partitioned by ``sale_date``, which may not match their ``invoice_date``. Mismatched
    month pairs are recorded so that later loads check both partitions.
    """
    if not fact.folder.exists(_MISDATED_MONTHS_FILE):
        month_pairs = sales.select(
            month_key("invoice_date"), month_key("sale_date")
        ).distinct()
        mismatches = [pair for pair in month_pairs.collect() if pair[0] != pair[1]]
        fact.folder.publish_text(_MISDATED_MONTHS_FILE, json.dumps(mismatches))
    fact.append(sales, progress)


def sales_near(fact: ParquetTable, lines: DataFrame) -> DataFrame:
    """Read only the fact partitions that can contain an ``invoice_date`` from ``lines``."""
    months = {
        month
        for (month,) in lines.select(month_key("invoice_date")).distinct().collect()
    }
    mismatches = (
        json.loads(fact.folder.read_text(_MISDATED_MONTHS_FILE))
        if fact.folder.exists(_MISDATED_MONTHS_FILE)
        else []
    )
    return fact.read(
        months
        | {
            sale_month
            for invoice_month, sale_month in mismatches
            if invoice_month in months
        }
    )


def append_new_sales(
    fact: ParquetTable,
    lines: DataFrame,
    progress: ProgressMarker = AD_HOC_LOAD_MARKER,
    batch_keys: DataFrame | None = None,
) -> int:
    """Append the valid ``lines`` whose load key is not yet in the fact table and return their count.

    ``batch_keys`` optionally provides the precomputed ``LOAD_KEY_COLUMNS`` of the valid lines.
    """
    with fact.undisturbed():
        sales = to_sales(lines)
        if fact.snapshot().folders:
            sales = only_new(
                sales,
                partial(sales_near, fact),
                LOAD_KEY_COLUMNS,
                LOAD_KEY_COLUMNS,
                batch_keys,
            )
        return fact.append(sales, progress)


def replace_invoices(fact: ParquetTable, lines: DataFrame) -> DataFrame:
    """Replace all fact rows of each existing invoice in ``lines`` with its valid lines, if any.

    Only the affected monthly partitions are rewritten, in a single atomic commit. Returns the
    ``invoice_no`` of the replaced invoices.
    """
    keys, sales = ["invoice_no"], to_sales(lines)
    staged_invoices = lines.filter("invoice_no IS NOT NULL").select(keys).distinct()
    with fact.undisturbed():
        existing = fact.read()
        invoices = materialize(
            staged_invoices.join(existing.select(keys).distinct(), keys, "semi")
        )
        sale_dates = existing.unionByName(sales).select(*keys, "sale_date").distinct()
        affected_months = fact.layout.months_in(keep_keys(sale_dates, invoices, keys))
        unchanged = drop_keys(fact.read(affected_months), invoices, keys)
        fact.replace(
            unchanged.unionByName(keep_keys(sales, invoices, keys)),
            affected_months,
            AD_HOC_LOAD_MARKER,
        )
    return invoices


def read_sales(fact: Table, start_date: date, end_date: date) -> DataFrame:
    """Read the sales in an inclusive date range, scanning only the matching monthly partitions."""
    return fact.read(list_month_keys(start_date, end_date)).filter(
        col("sale_date").between(start_date, end_date)
    )
