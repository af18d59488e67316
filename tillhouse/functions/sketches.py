"""Fixed-size sketch aggregates for approximate distinct counts and percentiles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

_HLL_LG_CONFIG_K = 14
_PERCENTILE_ACCURACY = 10_000


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch (about 0.8% relative error).

    Values are hashed first because the sketch does not support doubles or timestamps and ignores
    empty strings.
    """
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_LG_CONFIG_K)


def approx_percentiles(column: Column | str, probabilities: list[float]) -> Column:
    """Aggregate into an array of approximate percentiles with at most 0.01% rank error."""
    return percentile_approx(column, probabilities, _PERCENTILE_ACCURACY).cast(
        "array<double>"
    )
