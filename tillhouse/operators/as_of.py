"""As-of join: match each row to the latest event at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, struct

from tillhouse.functions.numbers import all_not_null
from tillhouse.operators.joins import keep_keys, lookup
from tillhouse.operators.running import with_running_aggregates


def with_latest_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    carry: Sequence[str],
) -> DataFrame:
    """Add an ``event`` struct with the ``time`` and ``carry`` columns of each row's latest event.

    Matches the event with the same ``keys`` and the latest ``time`` at or before the row's. Ties go
    to the greatest ``carry`` values, with nulls lowest. Null keys and times never match.

    Rows and events are unioned into one timeline per key, avoiding a range join, so cost is linear.
    """
    join_keys = [*keys, time]
    query_points = df.filter(all_not_null(*join_keys)).select(*join_keys)
    candidate_events = keep_keys(
        events.filter(all_not_null(*join_keys)), query_points, keys
    )
    timeline = (
        candidate_events.select(*join_keys, struct(time, *carry).alias("event"))
        .unionByName(query_points, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max("event").alias("event"), bool_or(isnull("event")).alias("asked"))
    )
    matches = (
        with_running_aggregates(
            timeline, keys, [time], lasts={"earlier_event": col("event")}
        )
        .filter("asked")
        .select(*join_keys, coalesce("event", "earlier_event").alias("event"))
    )
    return lookup(df, matches, join_keys)
