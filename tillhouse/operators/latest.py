"""Deduplicate to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return each key with its maximum tuple of ``order_by`` values. Nulls sort lowest.

    Partial aggregation means each task shuffles only one row per key, regardless of skew.
    """
    latest_record = F.max(struct(*order_by)).alias("winner")
    return df.groupBy(*keys).agg(latest_record).select(*keys, "winner.*")
