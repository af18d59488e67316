"""Test star schema loading, repair and aggregation."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.rows import count_rows_by, make_line, make_staged_df
from tillhouse.plans.facts import to_sales_without_nulls
from tillhouse.plans.ingest import STAGING_LAYOUT
from tillhouse.schemas import CUSTOMER_INSERT, PRODUCT_INSERT
from tillhouse.sources.parquet import ParquetTable

LINES = [
    make_line("1", "2011-11-30 10:00", quantity=2, unit_price=2.5),
    make_line("1", "2011-11-30 10:00", quantity=2, unit_price=2.5),
    make_line(
        "2",
        "2011-12-31",
        "2012-01-02",
        description="MUG XL",
        unit_price=4.0,
        country="FR",
    ),
    make_line(
        "3",
        "2011-12-31 09:30",
        "2012-01-02",
        stock_code="B",
        description=None,
        customer_id=None,
    ),
    make_line(
        "C4", "2011-12-01", stock_code="C", quantity=-1, customer_id=2, country="DE"
    ),
    make_line("5", "2011-12-01", stock_code="B", quantity=0, customer_id=3),
    make_line("6", "2011-12-02", stock_code="B", unit_price=None, customer_id=3),
    make_line(None, None, stock_code=None, description="LOOSE", unit_price=8.0),
]
REVENUE = {
    date(2011, 11, 30): 10.0,
    date(2011, 12, 1): 0.0,
    date(2011, 12, 31): 5.0,
    None: 8.0,
}


@pytest.fixture(scope="module")
def staging(spark, tmp_path_factory):
    table = ParquetTable(spark, str(tmp_path_factory.mktemp("staging")), STAGING_LAYOUT)
    table.append(make_staged_df(spark, *LINES))
    return table


@pytest.fixture
def last_written(monkeypatch) -> dict:
    """Capture the latest DataFrame passed to each table's ``write_files``."""
    df_by_table = {}
    original_write_files = ParquetTable.write_files

    def record_and_write(table, df, path):
        df_by_table[table] = df
        return original_write_files(table, df, path)

    monkeypatch.setattr(ParquetTable, "write_files", record_and_write)
    return df_by_table


def test_fills_nulls_with_defaults_but_drops_rows_without_price(spark):
    lines_df = make_staged_df(
        spark,
        make_line(None, None, customer_id=None, stock_code=None),
        make_line("1", "1969-12-31 23:59:59.9"),
        make_line("2", None, unit_price=None),
    )
    assert count_rows_by(to_sales_without_nulls(lines_df)) == {
        ("", 0, "", datetime(1970, 1, 1), date(1970, 1, 1), 1, 1.0, 1.0): 1,
        (
            "1",
            1,
            "A",
            datetime(1969, 12, 31, 23, 59, 59),
            date(1969, 12, 31),
            1,
            1.0,
            1.0,
        ): 1,
    }
