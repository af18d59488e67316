"""Tests for rolling back loads, purging staging and erasing customer data."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.rows import count_rows_by, make_line, make_staged_df, write_csv
from tillhouse.plans.facts import to_sales
from tillhouse.plans.housekeeping import purge_staging
from tillhouse.plans.ingest import STAGING_LAYOUT, ingest
from tillhouse.queries.recovery import DrillStop, FailingWriteTable
from tillhouse.sources.parquet import ParquetTable


@pytest.fixture
def staging(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "staging"), STAGING_LAYOUT)


def test_interrupted_purge_does_not_lose_or_duplicate_rows(spark, staging, tmp_path):
    reconciled = [make_line("1", None, "2011-01-01")] * 2 + [
        make_line("C2", None, "2011-01-01", quantity=-1)
    ]
    partially_loaded = make_line("3", None, "2011-01-02")
    recent = make_line("4", None, "2011-02-01")
    staging.append(
        make_staged_df(spark, *reconciled, partially_loaded, partially_loaded, recent)
    )
    sales = to_sales(make_staged_df(spark, *reconciled, partially_loaded, recent))
    archive = ParquetTable(spark, str(tmp_path / "archive"), STAGING_LAYOUT)

    with pytest.raises(DrillStop):
        purge_staging(FailingWriteTable(staging), sales, archive, "2011-02-01")
    assert staging.read().count() == 6
    assert count_rows_by(purge_staging(staging, sales, archive, "2011-02-01")) == {
        (datetime(2011, 1, 1), "purged", 0): 1,
        (datetime(2011, 1, 2), "held", 2): 1,
        (datetime(2011, 2, 1), "kept", 0): 1,
    }
    assert "purged" not in count_rows_by(
        purge_staging(staging, sales, archive, "2011-02-01"), "outcome"
    )
    assert count_rows_by(archive.read()) == count_rows_by(
        make_staged_df(spark, *reconciled)
    )
    assert count_rows_by(staging.read(), "invoice_no") == {"3": 2, "4": 1}

    write_csv(tmp_path / "raw/resent.csv", "1,A,MUG,1", "5,A,MUG,1")
    assert ingest(str(tmp_path / "raw"), staging).appended == 1
