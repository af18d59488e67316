"""Load raw CSV files into staging, applying the quality gate and skipping staged invoices."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillhouse.functions.dates import TimestampLike, time_literal, utc_now
from tillhouse.operators.joins import keep_keys, lookup
from tillhouse.operators.novelty import only_new
from tillhouse.quality.gate import (
    FeedsRefused,
    LoadRefused,
    Violations,
    count_violations,
    no_negatives,
    violation_counts,
)
from tillhouse.quality.rules import Rule, SuiteValidationError, validate
from tillhouse.schemas import QUALITY_GATE_RESULT, STAGED_LINE_WITH_PATH
from tillhouse.session import cached, materialize
from tillhouse.sources.csv import STANDARD, CsvFormat, read_records
from tillhouse.sources.files import Folder
from tillhouse.sources.table import TableLayout, Table

# All rows in a load share one timestamp, so even a very large load lands in one month partition.
STAGING_LAYOUT = TableLayout(
    STAGED_LINE_WITH_PATH,
    month_of="ingested_at",
    sort_by=("invoice_no",),
    month_shares=32,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The quality gate's violation counts for a folder, and the number of lines staged."""

    violations: Violations = Violations()
    appended: int = 0


@dataclass(frozen=True)
class IntakeResult:
    """The result of an ingest and the subsequent validation of the whole staging table."""

    load: IngestResult
    report: DataFrame
    suite_passed: bool

    @property
    def passed(self) -> bool:
        """Whether the quality gate accepted the load and every rule passed."""
        return self.load.violations.acceptable and self.suite_passed


def ingest(
    folder: str,
    staging: Table,
    ingested_at: TimestampLike | None = None,
    enforce_gate: bool = True,
    csv_format: CsvFormat = STANDARD,
) -> IngestResult:
    """Append to ``staging`` every record in ``folder`` whose invoice is not staged yet.

    Records without an invoice number are dropped. Lines have no unique key, so duplicates are
    retained and late-arriving lines of a staged invoice are dropped. The append is atomic and the
    ingest is idempotent, so both interrupted and completed runs are safe to rerun.

    Args:
        folder: The folder to search recursively for raw CSV files.
        staging: The staging table. If missing, it is treated as empty and created.
        ingested_at: The load timestamp for all lines. Defaults to the current time.
        enforce_gate: Whether to reject the load for a negative quantity or price, even on an
            invoice that is already staged.
        csv_format: The formats accepted when parsing the files.

    Raises:
        LoadRefused: If the gate rejects the load. Holds the violation counts; nothing is written.
    """
    with cached(read_records(staging.spark, folder, csv_format)) as records:
        violations = count_violations(records)
        if enforce_gate and not violations.acceptable:
            raise LoadRefused(violations)
        with staging.undisturbed():
            appended_count = staging.append(
                with_load_time(filter_unstaged_records(records, staging), ingested_at)
            )
    return IngestResult(violations, appended_count)


def try_ingest(
    folder: str,
    staging: Table,
    ingested_at: TimestampLike | None = None,
    csv_format: CsvFormat = STANDARD,
) -> IngestResult:
    """Ingest without raising on an empty folder or a rejected load, for use in scheduled runs."""
    if not Folder(staging.spark, folder).has_files():
        return IngestResult()
    try:
        return ingest(folder, staging, ingested_at, csv_format=csv_format)
    except LoadRefused as error:
        _log.warning("%s: %s", folder, error)
        return IngestResult(error.violations)


def ingest_feeds(
    records: DataFrame,
    feeds: DataFrame,
    staging: Table,
    ingested_at: TimestampLike | None = None,
) -> DataFrame:
    """Ingest the ``records`` of any number of ``feeds``, keyed by ``folder``, in one query plan.

    Each feed is gated independently and deduplicated against staging as it was before the run.
    Returns one ``QUALITY_GATE_RESULT`` row per feed, including feeds without records.

    Raises:
        FeedsRefused: If any feed is rejected. Holds the results; accepted feeds are staged first.
    """
    join_keys = ["folder"]
    with cached(records), staging.undisturbed():
        feed_violations = materialize(
            records.groupBy(*join_keys).agg(*violation_counts())
        )
        accepted_records = keep_keys(
            records, feed_violations.filter(no_negatives()), join_keys
        )
        with cached(filter_unstaged_records(accepted_records, staging)) as new_lines:
            appended_counts = new_lines.groupBy(*join_keys).agg(
                count("*").alias("appended")
            )
            feed_metrics = lookup(
                lookup(feeds, feed_violations, join_keys), appended_counts, join_keys
            ).fillna(0)
            gate_results = materialize(
                feed_metrics.withColumn("accepted", no_negatives()).select(
                    QUALITY_GATE_RESULT.names
                )
            )
            staging.append(with_load_time(new_lines, ingested_at))
    if rejected_count := gate_results.filter("NOT accepted").count():
        raise FeedsRefused(gate_results, rejected_count)
    return gate_results


def run_intake(
    folder: str,
    staging: Table,
    rules: Sequence[Rule],
    ingested_at: TimestampLike | None = None,
    csv_format: CsvFormat = STANDARD,
) -> IntakeResult:
    """Ingest any available files, then validate all of staging, with no rollback on failure."""
    ingest_result = try_ingest(folder, staging, ingested_at, csv_format)
    try:
        return IntakeResult(
            ingest_result, validate(staging.read(), rules), suite_passed=True
        )
    except SuiteValidationError as error:
        _log.warning("staging: %s", error)
        return IntakeResult(ingest_result, error.report, suite_passed=False)


def filter_unstaged_records(records: DataFrame, staging: Table) -> DataFrame:
    """Return the records whose invoice number is non-null and not yet in ``staging``."""
    keyed_records = records.filter("invoice_no IS NOT NULL")
    if not staging.exists():
        return keyed_records
    return only_new(
        keyed_records,
        lambda keys: staging.values_of("invoice_no", keys),
        ["invoice_no"],
    )


def with_load_time(
    records: DataFrame, ingested_at: TimestampLike | None = None
) -> DataFrame:
    """Add a constant ``ingested_at`` column, defaulting to the current time."""
    return records.withColumn("ingested_at", time_literal(ingested_at or utc_now()))
