"""Deduplicate a batch against a large history table without shuffling or scanning most of it."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql.functions import expr, lit, struct

from tillhouse.operators.joins import null_safe_join, lookup
from tillhouse.session import materialize

_MAX_SERIES = 32


def only_new(
    batch: DataFrame,
    history: DataFrame | Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    rising: Sequence[str] | None = None,
    batch_keys: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows of ``batch`` whose key exists in ``history``, using null-safe equality.

    An anti join cannot broadcast its left side, so on its own it would shuffle every key in the
    history. To avoid that, the batch keys first prune the history in two ways. Their ranges in the
    ``rising`` columns (all ``keys`` by default) enable file skipping. If the keys are small enough
    to broadcast, they also filter the remaining rows during the scan. Otherwise, the join reuses
    the shuffle that deduplicates the history keys.

    ``history`` may be a function that takes the batch's distinct keys and reads only the part of
    the history that can contain them.

    ``batch_keys``, if given, must contain every key in the batch at least once, and no others. The
    keys are then compared first, and the batch is joined only if it has both new and existing keys.
    """
    incoming_keys = (
        materialize(batch.select(*keys).distinct())
        if batch_keys is None
        else batch_keys
    )
    history_df = history if isinstance(history, DataFrame) else history(incoming_keys)
    pruned_history = history_df.filter(
        build_range_filter(incoming_keys, rising or keys)
    )
    key = struct(*keys).alias("key")
    existing_keys = (
        pruned_history.select(key)
        .distinct()
        .join(incoming_keys.select(key), "key", "left_semi")
    )
    if batch_keys is None:
        return null_safe_join(batch, existing_keys.select("key.*"), keys, "left_anti")
    return _exclude_existing_keys(
        batch, batch_keys.select(*keys), existing_keys.select("key.*")
    )


def _exclude_existing_keys(
    batch: DataFrame, incoming_keys: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    """Keep the rows of ``batch`` whose key is in ``incoming_keys`` but not ``existing_keys``."""
    keys = incoming_keys.columns
    observation = Observation()
    flagged_keys = lookup(
        incoming_keys, existing_keys.withColumn("_known", lit(True)), keys
    ).observe(
        observation,
        expr("count(_known) AS known"),
        expr("count_if(_known IS NULL) AS new"),
    )
    new_keys = materialize(flagged_keys.filter("_known IS NULL").select(*keys))
    if not observation.get["new"]:
        return batch.limit(0)
    return (
        null_safe_join(batch, new_keys, keys, "left_semi")
        if observation.get["known"]
        else batch
    )


def build_range_filter(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate from a few min/max ranges on ``columns`` that cover every row of ``df``.

    Invoice numbers increase within several series, such as sales and credit notes, so a single
    range across them would prune nothing. Ranges are therefore computed per leading character and
    length of the first column, hashed into at most ``_MAX_SERIES`` buckets.
    """
    dtypes = dict(df.dtypes)

    def aggregate_bounds(name: str) -> Column:
        return expr(
            f"struct(hex(string(min({name}))) AS low, hex(string(max({name}))) AS high, "
            f"bool_or({name} IS NULL) AS has_null) AS {name}"
        )

    def build_predicate(name: str, bounds: Row) -> str:
        if bounds.low is None:
            return f"{name} IS NULL"
        low, high = (
            f"CAST(string(X'{bound}') AS {dtypes[name]})" for bound in bounds[:2]
        )
        null_clause = f" OR {name} IS NULL" if bounds.has_null else ""
        return f"({name} >= {low} AND {name} <= {high}{null_clause})"

    string_expr = f"string({columns[0]})"
    series_bucket = expr(
        f"pmod(hash(left({string_expr}, 1), length({string_expr})), {_MAX_SERIES})"
    )
    predicates = [
        " AND ".join(build_predicate(name, series_bounds[name]) for name in columns)
        for series_bounds in df.groupBy(series_bucket)
        .agg(*map(aggregate_bounds, columns))
        .collect()
    ]
    return expr(" OR ".join(predicates) or "false")
