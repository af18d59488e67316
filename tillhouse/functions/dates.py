"""Date and time helpers for timezone-naive UTC timestamps.

``date_trunc`` is deliberately avoided: it converts through the session time zone, which shifts
timestamps that fall in a daylight-saving gap.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hour,
    lit,
    make_dt_interval,
    minute,
    second,
    to_date,
    trunc,
    year,
)

TimestampLike = datetime | date | str


def to_utc(timestamp: TimestampLike) -> datetime:
    """Convert to a naive UTC datetime, applying any UTC offset. Dates are treated as midnight."""
    parsed = datetime.fromisoformat(
        timestamp if isinstance(timestamp, str) else timestamp.isoformat()
    )
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return to_utc(datetime.now(UTC))


def list_month_keys(start: date, end: date) -> list[int]:
    """List the ``yyyymm`` month keys from ``start`` to ``end``, inclusive."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [month // 12 * 100 + month % 12 + 1 for month in months]


def time_literal(timestamp: TimestampLike) -> Column:
    """Return a ``timestamp_ntz`` literal suitable for predicate pushdown."""
    return lit(to_utc(timestamp).isoformat(" ")).cast("timestamp_ntz")


def month_key(date_col: Column | str) -> Column:
    """Return the month as a ``yyyymm`` integer."""
    return year(date_col) * 100 + F.month(date_col)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(date_col, "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count the calendar months from ``start`` to ``end``."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def truncate_time(timestamp_col: Column | str, unit: str) -> Column:
    """Truncate a timestamp to ``HOUR``, ``MINUTE`` or ``SECOND`` precision."""
    num_fields = {"HOUR": 1, "MINUTE": 2, "SECOND": 3}[unit]
    time_fields = [
        extract(timestamp_col) for extract in (hour, minute, second)[:num_fields]
    ]
    return to_date(timestamp_col).cast("timestamp_ntz") + make_dt_interval(
        lit(0), *time_fields
    )
