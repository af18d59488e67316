"""Skew-tolerant running aggregates over groups of any size.

A plain window sends all rows for a key to one task. Here the rows are range-partitioned first, so a
hot key spans many partitions. The window runs per key and partition, and one summary row for each
carries forward the aggregates of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillhouse.session import materialize


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add group totals and running aggregates over the preceding rows of each group.

    Args:
        df: Input rows, unique on the combination of ``keys`` and ``order_by``.
        keys: Grouping columns. If empty, all rows form one group.
        order_by: Sort columns within a group. Nulls sort lowest.
        sums: New columns, each the sum of an expression over the preceding rows; 0 in the first row.
        lasts: New columns, each the last non-null value of an expression in the preceding rows.
        totals: New columns, each the sum of an expression over the whole group.
        descending: Whether to sort each group in descending order.
    """
    sums, lasts, totals = sums or {}, lasts or {}, totals or {}
    sort_order = [desc(name) if descending else asc(name) for name in order_by]
    last_by = min_by if descending else max_by

    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys, *sort_order).withColumns(
            {"_group": struct(lit(0), *keys), "_slice": spark_partition_id()}
        )
    )
    partition_keys = ["_group", "_slice"]
    partition_summaries = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(value).alias(name) for name, value in {**sums, **totals}.items()),
        *(
            last_by(value, when(value.isNotNull(), struct(*order_by))).alias(name)
            for name, value in lasts.items()
        ),
    )

    group_window = Window.partitionBy("_group").orderBy("_slice")
    prior_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carryover = partition_summaries.select(
        *partition_keys,
        *(F.sum(name).over(prior_partitions).alias(name) for name in sums),
        *(
            last(name, ignorenulls=True).over(prior_partitions).alias(name)
            for name in lasts
        ),
        *(F.sum(name).over(all_partitions).alias(name) for name in totals),
    )

    prior_rows = (
        Window.partitionBy(*partition_keys)
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sums = {
        name: zeroifnull(name) + zeroifnull(F.sum(value).over(prior_rows))
        for name, value in sums.items()
    }
    running_lasts = {
        name: coalesce(last(value, ignorenulls=True).over(prior_rows), name)
        for name, value in lasts.items()
    }
    return (
        partitioned.join(carryover, partition_keys)
        .withColumns(running_sums | running_lasts)
        .drop(*partition_keys)
    )
