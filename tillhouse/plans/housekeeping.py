"""Maintenance jobs that roll back bad loads, purge old loads, and erase inactive customers.

Each job rewrites only the affected month partitions, is safe to retry, and deletes no files.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, when

from tillhouse.functions.dates import TimestampLike, list_month_keys, time_literal
from tillhouse.operators.joins import drop_keys, null_safe_join, keep_keys, lookup
from tillhouse.operators.novelty import build_range_filter
from tillhouse.plans.coverage import (
    staged_on,
    build_rollback_marker,
    get_rolled_back_days,
)
from tillhouse.plans.dimensions import CUSTOMER_DIMENSION, PRODUCT_DIMENSION, Dimension
from tillhouse.plans.facts import (
    LOAD_KEY_COLUMNS,
    SALE_MATCH_COLUMNS,
    is_valid_sale,
    to_sales,
    to_sales_without_nulls,
    with_all_defaults,
    with_defaults,
)
from tillhouse.plans.features import export_rfm
from tillhouse.plans.rollup import refresh_rollup
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schemas import SALE
from tillhouse.session import materialize, run_concurrently, short_lived_tables
from tillhouse.sources.parquet import ParquetTable
from tillhouse.sources.table import ContinuedTable, Table

# Duplicate rows are regenerated in chunks of this size to avoid building one huge array.
_DUPLICATE_CHUNK_SIZE = 10_000


def roll_back_load_days(
    staging: Table, warehouse: Warehouse, days: Iterable[date], defaults: bool = False
) -> None:
    """Remove the lines staged on ``days`` from the warehouse, as if they had never been staged.

    Identical lines from other days are retained. A dimension row set by a rolled-back line reverts
    to the latest earlier line, or is deleted if neither staging nor its archive has one. Staging
    itself is unchanged, but later loads and streams skip these days. ``defaults`` must match the
    value used for the original loads.
    """
    if archive := staging.archive():
        staging = ContinuedTable(archive.read(), staging)
    fact = warehouse.fact
    rolled_back_days = get_rolled_back_days(warehouse.fact.snapshot())
    days = set(days) | rolled_back_days
    conform = to_sales_without_nulls if defaults else to_sales
    remaining_lines = staging.read().filter(~staged_on(days))

    def roll_back_fact() -> None:
        if new_days := days - rolled_back_days:
            months = {month for day in new_days for month in list_month_keys(day, day)}
            with fact.undisturbed():
                rollback_sales = materialize(
                    conform(staging.read(months).filter(staged_on(new_days)))
                )
                affected_months = fact.layout.months_in(rollback_sales)
                retained_sales = _subtract_sales(
                    fact.read(affected_months), rollback_sales, conform(remaining_lines)
                )
                fact.replace(
                    retained_sales, affected_months, build_rollback_marker(new_days)
                )
        refresh_rollup(warehouse.rollup, fact)

    def roll_back_dimension(dimension: Dimension, table: ParquetTable) -> None:
        current_rows = table.read()
        join_keys = [dimension.key]
        affected_keys = current_rows.filter(staged_on(days)).selectExpr(
            *join_keys, "ingested_at AS spoilt_at"
        )
        if not affected_keys.isEmpty():
            lines = with_defaults(remaining_lines) if defaults else remaining_lines
            lines = null_safe_join(lines, affected_keys, join_keys, "inner").filter(
                "ingested_at < spoilt_at"
            )
            table.replace(dimension.merge(current_rows.filter(~staged_on(days)), lines))

    with short_lived_tables():
        run_concurrently(
            staging.spark,
            roll_back_fact,
            partial(roll_back_dimension, CUSTOMER_DIMENSION, warehouse.customers),
            partial(roll_back_dimension, PRODUCT_DIMENSION, warehouse.products),
        )


def purge_staging(
    staging: ParquetTable,
    sales: DataFrame,
    archive: ParquetTable,
    before: TimestampLike,
    defaults: bool = False,
) -> DataFrame:
    """Move each load older than ``before`` to ``archive`` if all its sales are in the fact table.

    A sale is unconfirmed if it has fewer matching rows in ``sales`` than in staging. The archive is
    written first, so an interrupted run loses no data. Later ingests still skip archived invoices.
    ``defaults`` must match the value used for the original loads.

    Returns:
        One row per load with ``ingested_at``, the ``unconfirmed`` sale count and the ``outcome``:
        ``purged``, ``held`` (has unconfirmed sales) or ``kept`` (not older than the cutoff).
    """
    join_keys = ["ingested_at"]
    with staging.undisturbed():
        lines = staging.read()
        staged_sales = (with_all_defaults(lines) if defaults else lines).filter(
            is_valid_sale()
        )
        unconfirmed_keys = _count_occurrences(
            SALE_MATCH_COLUMNS, staged=staged_sales, stored=sales
        ).filter("stored < staged")
        unconfirmed_flags = keep_keys(
            staged_sales, unconfirmed_keys, SALE_MATCH_COLUMNS
        ).selectExpr(*join_keys, "1 AS unconfirmed")
        outcome = (
            when(col("ingested_at") >= time_literal(before), "kept")
            .when(col("unconfirmed") > 0, "held")
            .otherwise("purged")
        )
        load_outcomes = materialize(
            unconfirmed_flags.union(lines.selectExpr(*join_keys, "0"))
            .groupBy(*join_keys)
            .agg(F.sum("unconfirmed").alias("unconfirmed"))
            .select(*join_keys, outcome.alias("outcome"), "unconfirmed")
        )
        loads_to_purge = load_outcomes.filter("outcome = 'purged'")
        if months := staging.layout.months_in(loads_to_purge):
            staging.archive_to(archive)
            lines_to_archive = keep_keys(
                staging.read(months), loads_to_purge, join_keys
            )
            archived_lines = keep_keys(archive.read(months), loads_to_purge, join_keys)
            archive.append(
                lines_to_archive
                if archived_lines.isEmpty()
                else lines_to_archive.exceptAll(archived_lines)
            )
            staging.replace(
                drop_keys(staging.read(months), loads_to_purge, join_keys), months
            )
    return load_outcomes


def erase_inactive_customers(
    staging: ParquetTable,
    fact: ParquetTable,
    customers: ParquetTable,
    export_folder: str,
    active_since: TimestampLike,
    as_of: date | None = None,
) -> int:
    """Erase customers with no line dated on or after ``active_since`` and return their count.

    Nulls the customer ID and country on their staged and archived lines, anonymises their sales,
    deletes their dimension rows, and re-exports the features. Afterwards no file in these tables or
    the export identifies them. Superseded files are moved to ``_<name>.superseded`` next to each
    folder, and the erasure is complete only once the owner has deleted those files. Streams that
    read from the tables must have caught up beforehand.
    """
    join_keys = ["customer_id"]
    pii_columns_by_table = {
        table: [*join_keys, "country"]
        for table in (staging, staging.archive())
        if table
    }
    pii_columns_by_table[fact] = join_keys
    is_recent = col("invoice_date") >= time_literal(active_since)
    customer_rows = reduce(
        DataFrame.union,
        (table.read().select(*join_keys, is_recent) for table in pii_columns_by_table),
        customers.read().select(*join_keys, lit(False).alias("is_recent")),
    )
    activity = customer_rows.groupBy(*join_keys).agg(
        count_if("is_recent").alias("recent")
    )

    def anonymise(table: ParquetTable) -> None:
        with table.undisturbed():
            customer_dates = (
                table.read().select(*join_keys, table.layout.month_of).distinct()
            )
            if months := table.layout.months_in(
                keep_keys(customer_dates, inactive_customers, join_keys)
            ):
                flagged_rows = lookup(table.read(months), inactive_customers, join_keys)
                is_retained = isnull("recent")
                masked_columns = {
                    name: when(is_retained, col(name))
                    for name in pii_columns_by_table[table]
                }
                table.replace(flagged_rows.withColumns(masked_columns), months)

    with short_lived_tables():
        inactive_customers = materialize(
            activity.filter("customer_id IS NOT NULL AND recent = 0")
        )
        if inactive_count := inactive_customers.count():
            run_concurrently(
                fact.spark,
                *(partial(anonymise, table) for table in pii_columns_by_table),
                lambda: customers.replace(
                    drop_keys(customers.read(), inactive_customers, join_keys)
                ),
            )
    export_rfm(fact.read(), export_folder, as_of)
    for table in (*pii_columns_by_table, customers):
        table.set_aside_superseded()
    return inactive_count


def _count_occurrences(columns: list[str], **named_dfs: DataFrame) -> DataFrame:
    """Count rows per combination of ``columns``, with one count column named after each input."""
    tagged_dfs = (
        df.select(*columns, lit(name).alias("side")) for name, df in named_dfs.items()
    )
    count_exprs = (count_if(col("side") == name).alias(name) for name in named_dfs)
    return reduce(DataFrame.union, tagged_dfs).groupBy(*columns).agg(*count_exprs)


def _subtract_sales(
    stored_sales: DataFrame, rollback_sales: DataFrame, remaining_sales: DataFrame
) -> DataFrame:
    """Remove one stored row per rolled-back sale, except rows backed by ``remaining_sales``."""
    counts = _count_occurrences(
        SALE.names,
        stored=keep_keys(stored_sales, rollback_sales, LOAD_KEY_COLUMNS),
        bad=rollback_sales,
        good=keep_keys(
            remaining_sales.filter(
                build_range_filter(rollback_sales, LOAD_KEY_COLUMNS)
            ),
            rollback_sales,
            LOAD_KEY_COLUMNS,
        ),
    )
    chunk_end_sql = f"least(kept, first + {_DUPLICATE_CHUNK_SIZE - 1})"
    retained_sales = (
        counts.withColumn("kept", expr("greatest(stored - bad, least(stored, good))"))
        .filter("kept > 0")
        .withColumn(
            "first", expr(f"explode(sequence(1, kept, {_DUPLICATE_CHUNK_SIZE}))")
        )
        .withColumn("copy", expr(f"explode(sequence(first, {chunk_end_sql}))"))
    )
    return drop_keys(stored_sales, rollback_sales, LOAD_KEY_COLUMNS).unionByName(
        retained_sales.select(SALE.names)
    )
