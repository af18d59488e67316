"""Cross-row and cross-table audits for issues that single-column rules cannot detect."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tillhouse.functions.cells import to_integer
from tillhouse.functions.numbers import is_finite
from tillhouse.operators.joins import drop_keys, keep_keys, lookup
from tillhouse.operators.novelty import build_range_filter
from tillhouse.operators.ranks import middle_values
from tillhouse.operators.running import with_running_aggregates
from tillhouse.plans.facts import SALE_MATCH_COLUMNS, is_valid_sale
from tillhouse.schemas import RAW_LINE
from tillhouse.session import materialize
from tillhouse.sources.csv import first_files, is_record
from tillhouse.sources.landing import archived_files

# The minimum gap in invoice numbers that can indicate a new numbering series.
_SERIES_GAP_THRESHOLD = 10_000
# Columns that should be constant within an invoice, mapped to their distinct-count aliases.
_HEADER_COUNTS = {
    "ingested_at": "loads",
    "customer_id": "customers",
    "country": "countries",
    "invoice_date": "invoice_times",
}


def find_skipped_corrections(records: DataFrame, staged: DataFrame) -> DataFrame:
    """Find delivered records that the ingest skips even though staging has no matching line.

    The ingest drops every line of a staged invoice, so corrections and late lines are lost.
    Returns each such record once, with its ``deliveries`` and ``first_arrived_at``.
    """
    delivered = materialize(
        records.filter("invoice_no IS NOT NULL")
        .groupBy(RAW_LINE.names)
        .agg(
            count("*").alias("deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
    )
    join_keys = ["invoice_no"]
    staged_in_range = staged.filter(build_range_filter(delivered, join_keys)).select(
        RAW_LINE.names
    )
    staged_matches = materialize(keep_keys(staged_in_range, delivered, join_keys))
    return drop_keys(
        keep_keys(delivered, staged_matches, join_keys), staged_matches, RAW_LINE.names
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Find files in which most records duplicate one earlier file, reported as ``original_path``.

    If both files are ingested in the same batch, their invoices are staged twice. Each record is
    traced to the first file that contained it, which avoids pairwise file comparisons.
    """
    line_counts = materialize(
        lines.filter(is_record()).groupBy("file_path", "line_text").count()
    )
    original_files = first_files(
        lookup(line_counts, archived_files(lines), ["file_path"]), "line_text"
    )
    duplicate_counts = (
        lookup(
            line_counts,
            original_files.withColumnRenamed("file_path", "original_path"),
            ["line_text"],
        )
        .filter("file_path <> original_path")
        .groupBy("file_path", "original_path")
        .agg(F.sum("count").alias("repeated_records"))
    )
    record_counts = line_counts.groupBy("file_path").agg(
        F.sum("count").alias("record_count")
    )
    return lookup(duplicate_counts, record_counts, ["file_path"]).filter(
        "2 * repeated_records > record_count"
    )


def find_invoice_number_gaps(df: DataFrame) -> DataFrame:
    """Find gaps in the invoice number sequence, which indicate missing loads.

    Only numeric invoice numbers are used, since credit notes and write-offs are numbered
    separately. Numbers are ordered by date but not by time of day, so ``backfill_start`` and
    ``backfill_end`` span the full days of the nearest dated invoices on either side. They are null
    only if no invoice is dated. A gap that exceeds both the series threshold and the invoice count
    is flagged as ``new_series`` rather than data loss.
    """
    day = to_date("invoice_date")
    invoices = (
        df.groupBy(to_integer(col("invoice_no"), "bigint").alias("number"))
        .agg(when(count(day) > 0, array(F.min(day), F.max(day))).alias("days"))
        .filter("number >= 0")
    )
    previous_columns = {"previous": col("number"), "days_below": col("days")}
    invoices_with_previous = with_running_aggregates(
        invoices, [], ["number"], lasts=previous_columns, totals={"invoices": lit(1)}
    )
    next_columns = {"days_above": col("days")}
    boundary_days_sql = (
        "flatten(array_compact(array(days_below, coalesce(days, days_above))))"
    )
    return (
        with_running_aggregates(
            invoices_with_previous, [], ["number"], lasts=next_columns, descending=True
        )
        .filter("number - previous > 1")
        .selectExpr(
            "previous + 1 AS first_missing",
            "number - 1 AS last_missing",
            f"CAST(array_min({boundary_days_sql}) AS timestamp_ntz) AS backfill_start",
            f"CAST(array_max({boundary_days_sql}) AS timestamp_ntz)"
            " + INTERVAL '23:59:59.999999' HOUR TO SECOND AS backfill_end",
            f"number - previous > greatest(invoices, {_SERIES_GAP_THRESHOLD}) AS new_series",
        )
    )


def compute_arrival_lags(staged: DataFrame) -> DataFrame:
    """Compute arrival lag statistics and the number of affected sale months per ``load_day``.

    Lag is the number of calendar days from invoice to load; a line is late if its lag exceeds 1.
    The exact 95th percentile is computed from counts per date pair, so its input size is bounded
    by the date range.
    """
    date_pair_counts = staged.groupBy(
        to_date("ingested_at").alias("load_day"),
        to_date("invoice_date").alias("sale_date"),
    ).agg(count("*").alias("lines"), count("invoice_date").alias("dated"))
    load_day_window = Window.partitionBy("load_day")
    cumulative_counts = date_pair_counts.withColumns(
        {
            "lag": datediff("load_day", "sale_date"),
            "dated_so_far": F.sum("dated").over(
                load_day_window.orderBy(desc("sale_date"))
            ),
            "dated_in_all": F.sum("dated").over(load_day_window),
        }
    )
    return cumulative_counts.groupBy("load_day").agg(
        expr("sum(lines) AS line_count"),
        expr("sum(lines - dated) AS undated"),
        expr("sum(IF(lag < 0, lines, 0)) AS future_dated"),
        expr("sum(IF(lag > 1, lines, 0)) AS late"),
        expr("max(lag) AS max_lag_days"),
        expr(
            "min(lag) FILTER (WHERE 100 * dated_so_far >= 95 * dated_in_all) AS p95_lag_days"
        ),
        expr("count(DISTINCT trunc(sale_date, 'month')) AS months_touched"),
    )


def reconcile(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Count matched and unmatched valid staged lines and fact rows per ``invoice_day``.

    Lines have no unique key and may be duplicated, so the two sides are compared as multisets.
    """
    combined_sales = (
        staged.filter(is_valid_sale())
        .selectExpr(*SALE_MATCH_COLUMNS, "true AS is_staged")
        .unionByName(fact.selectExpr(*SALE_MATCH_COLUMNS, "false AS is_staged"))
    )
    occurrence_counts = combined_sales.groupBy(SALE_MATCH_COLUMNS).agg(
        expr("count_if(is_staged) AS staged"), expr("count_if(NOT is_staged) AS stored")
    )
    return occurrence_counts.groupBy(to_date("invoice_date").alias("invoice_day")).agg(
        expr("sum(least(staged, stored)) AS matched"),
        expr("sum(greatest(staged - stored, 0)) AS only_staged"),
        expr("sum(greatest(stored - staged, 0)) AS only_stored"),
    )


def find_orphan_keys(
    fact: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find non-null foreign keys with no dimension row, with their fact row count and revenue."""

    def find_missing_keys(
        dimension_name: str, dimension: DataFrame, join_key: str
    ) -> DataFrame:
        key_totals = (
            fact.filter(isnotnull(join_key))
            .groupBy(join_key)
            .agg(count("*").alias("line_count"), F.sum("amount").alias("revenue"))
        )
        return drop_keys(key_totals, dimension, [join_key]).select(
            lit(dimension_name).alias("dimension_name"),
            col(join_key).cast("string").alias("key_value"),
            "line_count",
            "revenue",
        )

    orphans = [
        find_missing_keys("customer", customers, "customer_id"),
        find_missing_keys("product", products, "stock_code"),
        find_missing_keys(
            "calendar", calendar.withColumnRenamed("cal_date", "sale_date"), "sale_date"
        ),
    ]
    return reduce(DataFrame.unionByName, orphans)


def find_inconsistent_invoices(staged: DataFrame) -> DataFrame:
    """Find invoices that have duplicate lines, span several loads, or have conflicting headers.

    Null counts as a distinct value. Lines are pre-aggregated by invoice and header values, so the
    distinct counts process about one row per invoice.
    """
    lines = staged.filter("invoice_no IS NOT NULL")
    header_variants = lines.groupBy("invoice_no", *_HEADER_COUNTS).agg(
        count("*").alias("lines")
    )
    duplicate_counts = (
        lines.groupBy(RAW_LINE.names)
        .agg(expr("count(*) - 1 AS repeats"), F.min("ingested_at").alias("ingested_at"))
        .filter("repeats > 0")
    )
    return (
        header_variants.unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy("invoice_no")
        .agg(
            F.sum("lines").alias("line_count"),
            zeroifnull(F.sum("repeats")).alias("repeated_lines"),
            *(
                count_distinct(struct(column)).alias(alias)
                for column, alias in _HEADER_COUNTS.items()
            ),
        )
        .filter((col("repeated_lines") > 0) | (greatest(*_HEADER_COUNTS.values()) > 1))
    )


def find_price_outliers(staged: DataFrame, factor: float = 10.0) -> DataFrame:
    """Return the lines priced more than ``factor`` times above or below their product's median.

    The median is the exact lower median of the positive, finite prices.
    """
    price = col("unit_price")
    median = col("median_price")
    priced_lines = staged.filter(
        isnotnull("stock_code") & is_finite("unit_price") & (price > 0)
    )
    medians = middle_values(priced_lines, ["stock_code"], "unit_price").selectExpr(
        "stock_code", "lower_middle AS median_price"
    )
    direction = when(price > factor * median, "high").when(
        median > factor * price, "low"
    )
    lines = priced_lines.select(
        "invoice_no", "stock_code", "invoice_date", "quantity", "unit_price"
    )
    return (
        lookup(lines, materialize(medians), ["stock_code"])
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )
