"""Null-safe many-to-one joins.

Key skew is handled on both sides. The lookup side is reduced to one row per key before the shuffle.
The other side is split by Spark's adaptive skew join, which only applies if both sides come
directly from a shuffle. The null-safe comparison guarantees this: it hashes different expressions
than the upstream aggregation, so the join cannot share a stage with that aggregation.

No broadcast hints are used. Spark broadcasts a side only if it is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def null_safe_join(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(per_key.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup(rows: DataFrame, per_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``rows`` to ``per_key``, which must have at most one row per key."""
    return null_safe_join(rows, per_key, keys, "left")


def keep_keys(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key exists in ``other`` (left semi join)."""
    return null_safe_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def drop_keys(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows whose key exists in ``other`` (left anti join)."""
    return null_safe_join(rows, other.select(*keys).distinct(), keys, "left_anti")
