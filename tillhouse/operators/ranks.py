"""Exact ranks and medians, computed without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tillhouse.operators.running import with_running_aggregates


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's distinct values with ``rows_equal``, ``rows_below`` and ``rows_total``."""
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("rows_equal"))
    weight = col("rows_equal")
    return with_running_aggregates(
        counts,
        keys,
        [value_col],
        sums={"rows_below": weight},
        totals={"rows_total": weight},
    )


def middle_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's ``lower_middle`` and ``upper_middle`` medians, equal for an odd count."""

    def get_value_at(position: str) -> Column:
        contains_position = expr(
            f"{position} BETWEEN rows_below AND rows_below + rows_equal - 1"
        )
        return F.max(when(contains_position, col(value_col)))

    return (
        value_ranks(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            get_value_at("(rows_total - 1) DIV 2").alias("lower_middle"),
            get_value_at("rows_total DIV 2").alias("upper_middle"),
        )
    )
