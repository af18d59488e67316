"""Data profiles for defining and reviewing rules. Each scans once and shuffles only sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    get,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.numbers import is_finite
from tillhouse.functions.sketches import distinct_sketch, approx_percentiles

_PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def profile_columns(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per column with exact row and null counts and an approximate distinct count.

    For ``measures``, also estimate the 1st, 50th and 99th percentiles of their finite values.
    """

    def build_column_profile(name: str) -> Column:
        percentiles = lit(None)
        if name in measures:
            percentiles = approx_percentiles(
                when(is_finite(name), col(name)), list(_PERCENTILES.values())
            )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            hll_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
            percentiles.cast("array<double>").alias("spread"),
        )

    return (
        df.agg(array(*map(build_column_profile, df.columns)).alias("profiles"))
        .select(inline("profiles"))
        .withColumns(
            {name: get("spread", index) for index, name in enumerate(_PERCENTILES)}
        )
        .drop("spread")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find non-null values in each of ``columns`` whose row fraction is at least ``min_support``.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the row count. It is
    sized to keep that error below 5% of ``min_support``, and the threshold is lowered by the same
    margin. As a result, no value at ``min_support`` is missed and none below 90% of it is reported.
    """
    error_margin = min_support / 20
    num_counters = math.ceil(3.5 / error_margin)
    num_candidates = math.ceil(1 / (min_support - 2 * error_margin))

    def estimate_frequent_items(name: str) -> Column:
        top_k = call_function(
            "approx_top_k", col(name), lit(num_candidates), lit(num_counters)
        )
        estimates = top_k.cast("array<struct<key_value string, line_estimate bigint>>")
        return struct(lit(name).alias("column_name"), estimates.alias("estimates"))

    return (
        df.agg(
            count("*").alias("row_count"),
            array(*map(estimate_frequent_items, columns)).alias("columns"),
        )
        .select("row_count", inline("columns"))
        .select("row_count", "column_name", inline("estimates"))
        .filter(isnotnull("key_value"))
        .filter(col("line_estimate") >= col("row_count") * (min_support - error_margin))
        .drop("row_count")
    )
