"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    customers,
    housekeeping,
    intake,
    predictions,
    products,
    quality,
    recovery,
    revenue,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    intake,
    quality,
    warehouse,
    housekeeping,
    recovery,
    streams,
    customers,
    revenue,
    products,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Map the name of every query to its function."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it is not defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
