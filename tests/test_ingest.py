"""Tests for ingesting CSV files into staging. All invoice lines are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError

from tests.rows import count_rows_by, write_csv
from tillhouse.plans.ingest import (
    STAGING_LAYOUT,
    IngestResult,
    ingest,
    run_intake,
    try_ingest,
)
from tillhouse.quality.suites import standard_suite
from tillhouse.queries.recovery import DrillStop, FailingWriteTable
from tillhouse.schemas import STAGED_LINE
from tillhouse.sources.parquet import ParquetTable


def make_csv_record(
    invoice_no: str, quantity: object = 1, price: object = 1, customer: object = 1
) -> str:
    return f"{invoice_no},A,MUG,{quantity},2012-01-01,{price},{customer},UK"


@pytest.fixture
def raw(tmp_path):
    return tmp_path / "raw"


@pytest.fixture
def staging(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "staging"), STAGING_LAYOUT)


def test_nulls_and_missing_invoice_numbers_do_not_fail_quality_gate(raw, staging):
    write_csv(
        raw / "1.csv",
        make_csv_record("1", "", ""),
        make_csv_record("2", 0, "-0.0"),
        make_csv_record("", -1, -1),
    )
    assert ingest(str(raw), staging).appended == 2


def test_retry_after_interrupted_ingest_loads_complete_invoice(
    spark, raw, staging, tmp_path
):
    write_csv(raw / "1.csv", *[make_csv_record("1")] * 40)
    with pytest.raises(DrillStop):
        ingest(str(raw), FailingWriteTable(staging))
    uncommitted_files = map(str, tmp_path.glob("staging/_draft-*/*/*/*.parquet"))
    assert 0 < spark.read.parquet(*uncommitted_files).count() < 40

    ingest(str(raw), staging)
    assert count_rows_by(staging.read(), "invoice_no") == {"1": 40}


def test_corrupt_staging_is_not_treated_as_empty(raw, staging, tmp_path):
    write_csv(raw / "1.csv", make_csv_record("1"))
    ingest(str(raw), staging)
    for file in tmp_path.glob("staging/*/*/*/*.parquet"):
        file.write_text("damaged on purpose for the test")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        ingest(str(raw), staging)
    assert staging.snapshot().version == 1


def test_try_ingest_is_noop_until_input_file_arrives(raw, staging):
    assert try_ingest(str(raw), staging) == IngestResult()
    write_csv(raw / "today/.uploading.csv", make_csv_record("1"))
    assert try_ingest(str(raw), staging) == IngestResult()
    assert not staging.exists()


def test_failed_suite_is_reported_without_rollback(raw, staging):
    write_csv(raw / "1.csv", make_csv_record("1"))
    assert run_intake(str(raw), staging, standard_suite()).passed
    write_csv(raw / "2.csv", make_csv_record("2", customer=""))
    result = run_intake(str(raw), staging, standard_suite())
    assert not result.passed
    assert count_rows_by(result.report.filter("NOT success"), "rule_id") == {2: 1}
    assert staging.read().count() == 2


@pytest.fixture
def large_load(raw, configure) -> dict[str, int]:
    """Write a CSV that needs one read task but several write tasks; return line counts by invoice."""
    configure(
        {
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    write_csv(raw / "1.csv", *(make_csv_record(str(n // 2)) for n in range(4000)))
    return {str(n): 2 for n in range(2000)}


def count_lines_per_file(staging) -> list[int]:
    return list(count_rows_by(staging.read(), "_metadata.file_path").values())


def test_large_load_is_split_across_write_tasks(raw, staging, large_load):
    assert ingest(str(raw), staging).appended == 4000
    assert count_rows_by(staging.read(), "invoice_no") == large_load
    assert max(count_lines_per_file(staging)) < 1000


def test_small_load_writes_single_file(raw, staging):
    write_csv(raw / "1.csv", *(make_csv_record(str(n)) for n in range(100)))
    ingest(str(raw), staging)
    assert count_lines_per_file(staging) == [100]


def test_large_load_is_split_on_interrupted_run_and_retry(
    raw, staging, large_load, tmp_path
):
    with pytest.raises(DrillStop):
        ingest(str(raw), FailingWriteTable(staging))
    assert len(list(tmp_path.glob("staging/_draft-*/*/*/*.parquet"))) > 4
    assert not staging.exists()

    ingest(str(raw), staging)
    assert count_rows_by(staging.read(), "invoice_no") == large_load
    assert max(count_lines_per_file(staging)) < 1000


def test_intake_validates_all_partitions_of_large_load(raw, staging, large_load):
    result = run_intake(str(raw), staging, standard_suite())
    assert result.passed
    assert count_rows_by(result.report, "evaluated") == {sum(large_load.values()): 6}
    assert max(count_lines_per_file(staging)) < 1000
