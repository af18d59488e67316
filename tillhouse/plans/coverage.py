"""Progress markers that track which staged lines were batch-loaded or rolled back.

Markers are committed atomically with the fact rows they describe. They let a stream take over from
batch loads without double-counting sales, and prevent rolled-back days from being reloaded.
"""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, from_json, lit, to_date, when

from tillhouse.functions.dates import TimestampLike, to_utc
from tillhouse.plans.selection import MODES, Mode, in_range
from tillhouse.sources.parquet import ProgressMarker, Snapshot

# Marker for writes whose lines do not correspond to a time range of the staging table.
AD_HOC_LOAD_MARKER = ProgressMarker("chosen lines", 1, repeatable=True)

_FULL_LOAD = f"incremental {datetime.min.isoformat()} {datetime.max.isoformat()}"
_TIMESTAMP_RESOLUTION = timedelta(microseconds=1)
_LOADS_DDL_TEMPLATE = "array<struct<mode string, start {0}, end {0}, latest {0}>>"


def build_load_marker(
    lines: DataFrame, mode: Mode, start: TimestampLike | None, end: TimestampLike | None
) -> ProgressMarker:
    """Build a marker covering the selected range up to its ``ingested_at`` high watermark."""
    (watermark,) = lines.agg(F.max("ingested_at")).first()
    source = _FULL_LOAD
    if start is not None:
        source = f"{mode} {to_utc(start).isoformat()} {to_utc(end).isoformat()}"
    return ProgressMarker(
        source,
        (watermark - datetime.min) // _TIMESTAMP_RESOLUTION if watermark else 0,
        repeatable=True,
    )


def has_complete_load_history(fact: Snapshot) -> bool:
    """Return whether ``was_loaded`` matches every staged line whose sale is in the fact table.

    Any write other than a range load or a rollback makes this false until the next full load.
    """
    recent_sources = takewhile(
        lambda source: source != _FULL_LOAD, reversed(fact.progress)
    )
    return all(
        source.partition(" ")[0] in (*MODES, "withdrawn") for source in recent_sources
    )


def was_loaded(fact: Snapshot) -> Column:
    """Return a predicate matching the staged lines covered by a load marker."""
    loads = [
        {
            "mode": mode,
            "start": start,
            "end": end,
            "latest": str(datetime.min + position * _TIMESTAMP_RESOLUTION),
        }
        for mode in MODES
        for (start, end), position in _get_markers(fact, mode)
    ]
    # Use a single literal so that years of daily loads do not bloat the query plan.
    loads_array = from_json(
        lit(json.dumps(loads)), _LOADS_DDL_TEMPLATE.format("string")
    )
    is_covered = exists(
        loads_array.cast(_LOADS_DDL_TEMPLATE.format("timestamp_ntz")),
        lambda load: (col("ingested_at") <= load.latest)
        & when(
            load.mode == "backfill", in_range("backfill", load.start, load.end)
        ).otherwise(in_range("incremental", load.start, load.end)),
    )
    return coalesce(is_covered, lit(False))


def build_rollback_marker(days: Iterable[date]) -> ProgressMarker:
    """Build a marker that records the given ingestion dates as rolled back."""
    return ProgressMarker(" ".join(["withdrawn", *map(str, sorted(days))]), 1)


def get_rolled_back_days(fact: Snapshot) -> set[date]:
    """Return the ingestion dates that have been rolled back."""
    return {
        date.fromisoformat(day)
        for days, _ in _get_markers(fact, "withdrawn")
        for day in days
    }


def staged_on(days: Iterable[date]) -> Column:
    """Return a predicate matching the rows whose ``ingested_at`` falls on one of ``days``."""
    return to_date("ingested_at").isin(sorted(days))


def _get_markers(fact: Snapshot, marker_type: str) -> list[tuple[list[str], int]]:
    markers = (
        (source.split(" "), position) for source, position in fact.progress.items()
    )
    return [
        (tokens[1:], position)
        for tokens, position in markers
        if tokens[0] == marker_type
    ]
