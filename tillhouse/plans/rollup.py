"""The daily revenue rollup, and two idempotent ways to update it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import DAILY_REVENUE
from tillhouse.sources.parquet import ParquetTable, ProgressMarker
from tillhouse.sources.table import TableLayout

ROLLUP_LAYOUT = TableLayout(
    DAILY_REVENUE, month_of="sale_date", sort_by=("sale_date",), write_tasks=8
)

_FACT_VERSION = "fact"


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Sum ``amount`` per ``sale_date``. Null dates form one row, and zero totals are retained."""
    return sales.groupBy("sale_date").agg(F.sum("amount").alias("revenue"))


def _add_sales_to_totals(totals: DataFrame, sales: DataFrame) -> DataFrame:
    existing_amounts = totals.withColumnRenamed("revenue", "amount")
    return daily_revenue(
        existing_amounts.unionByName(sales.select("sale_date", "amount"))
    )


def add_load(rollup: ParquetTable, sales: DataFrame, load_name: str) -> None:
    """Add one load's totals to the rollup. This is a no-op if ``load_name`` was already applied."""
    rollup.replace(
        _add_sales_to_totals(rollup.read(), sales),
        progress=ProgressMarker(f"load {load_name}", 1),
    )


def refresh_rollup(rollup: ParquetTable, fact: ParquetTable) -> None:
    """Incrementally refresh ``rollup`` from the changes in ``fact``.

    The rollup tracks the last fact table version it processed. Rows appended since are added to the
    daily totals; if rows were replaced, the affected months are recomputed. If a load fails between
    writing the two tables, the next load therefore repairs the rollup.
    """
    current_snapshot = fact.snapshot()
    previous_snapshot = fact.snapshot(rollup.snapshot().progress.get(_FACT_VERSION, 0))
    added = current_snapshot - previous_snapshot
    removed = previous_snapshot - current_snapshot
    months = added.months | removed.months
    progress = ProgressMarker(_FACT_VERSION, current_snapshot.version)
    if previous_snapshot.version == 0:
        rollup.replace(daily_revenue(current_snapshot.read()), progress=progress)
    elif removed.folders:
        rollup.replace(daily_revenue(current_snapshot.read(months)), months, progress)
    elif added.folders:
        rollup.replace(
            _add_sales_to_totals(rollup.read(months), added.read()), months, progress
        )
