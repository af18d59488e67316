"""Predicates and rounding for columns that may contain nulls, NaN or infinite values."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

_MONEY_DECIMALS = 4


def is_finite(column: str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return expr(f"abs(double(`{column}`)) < double('inf')")


def all_not_null(*columns: str) -> Column:
    """Check that all of the given columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def round_money(amount: Column | str) -> Column:
    """Round an amount to remove floating-point error, so that equal totals compare as equal."""
    return F.round(amount, _MONEY_DECIMALS)
