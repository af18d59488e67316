"""Tests for JDBC staging tables, run against an embedded database."""

import pytest
from py4j.protocol import Py4JJavaError

from tests.rows import count_rows_by, make_line, make_staged_df
from tillhouse.queries.workspace import unique_table_name
from tillhouse.schemas import STAGED_LINE
from tillhouse.sources.jdbc import JdbcTable, working_database


@pytest.fixture(scope="module")
def url(spark):
    return working_database(spark)


@pytest.fixture
def table(spark, url):
    return JdbcTable(
        spark,
        url,
        unique_table_name("staging"),
        STAGED_LINE,
        "invoice_date",
        connections=3,
    )


def test_exists_returns_false_only_for_missing_table(spark, table, url):
    assert not table.exists()
    table.append(make_staged_df(spark))
    assert table.exists()
    with pytest.raises(Py4JJavaError, match="not found"):
        JdbcTable(spark, f"{url}-elsewhere", table.name, STAGED_LINE).exists()


def test_range_partitions_are_balanced_and_read_each_row_once(spark, table):
    timestamps = [f"2011-01-{day}T02:30:00.000123" for day in range(10, 28)]
    typical_lines = [
        make_line("1", timestamp, description="é" * 5000) for timestamp in timestamps
    ]
    edge_case_lines = [
        make_line(None, None),
        make_line("", "1900-01-01"),
        make_line("1 ", "2999-01-01", country=None),
    ]
    lines = make_staged_df(
        spark, *typical_lines, *edge_case_lines, *edge_case_lines
    ).select(STAGED_LINE.names)
    assert table.append(lines) == 24

    assert count_rows_by(table.read()) == count_rows_by(lines)
    partition_sizes = count_rows_by(
        table.read().selectExpr("spark_partition_id() AS part")
    )
    assert len(partition_sizes) == 3 and max(partition_sizes.values()) <= 10


def test_distinct_values_respect_case_and_trailing_spaces(spark, table):
    invoice_numbers = ["a", "a", "A", "a ", "a  ", " ", "", None]
    table.append(
        make_staged_df(
            spark, *(make_line(invoice_no, None) for invoice_no in invoice_numbers)
        )
    )
    assert count_rows_by(table.values_of("invoice_no")) == dict.fromkeys(
        invoice_numbers[:-1], 1
    )


def test_repeated_task_commit_does_not_duplicate_rows(spark, table, monkeypatch):
    original_write_rows = table.write_rows
    replay_row_counts = [2]

    def write_with_duplicate_commit(df, table_name):
        if table_name != table.name and replay_row_counts:
            original_write_rows(df.limit(replay_row_counts.pop()), table_name)
        return original_write_rows(df, table_name)

    monkeypatch.setattr(table, "write_rows", write_with_duplicate_commit)
    assert table.append(make_staged_df(spark, *[make_line("1", None)] * 3)) == 3
    assert table.read().count() == 3


def test_interrupted_append_leaves_no_rows_or_temp_tables(spark, table, monkeypatch):
    original_write_rows = table.write_rows

    def fail_after_partial_write(df, table_name):
        if original_write_rows(df.limit(1), table_name):
            raise InterruptedError

    monkeypatch.setattr(table, "write_rows", fail_after_partial_write)
    with pytest.raises(InterruptedError):
        table.append(make_staged_df(spark, make_line("1", None), make_line("1", None)))
    assert table.read().isEmpty()
    table_names = count_rows_by(table.query("SELECT tablename FROM sys.systables"))
    assert [name for name in table_names if table.name.upper() in name] == [
        table.name.upper()
    ]


def test_keys_are_fetched_in_parallel_and_pruned_to_batch_key_ranges(spark, table):
    invoice_numbers = [*map(str, range(1000, 1300)), "1100 ", "C1", "it's", "50%_"]
    table.append(
        make_staged_df(
            spark, *(make_line(invoice_no, None) for invoice_no in invoice_numbers * 2)
        )
    )
    all_keys = table.values_of("invoice_no")
    assert count_rows_by(all_keys) == dict.fromkeys(invoice_numbers, 1)
    assert (
        max(count_rows_by(all_keys.selectExpr("spark_partition_id() AS part")).values())
        < 110
    )

    batch_keys = [*map(str, range(1100, 1200)), "it's", "50%_"]
    keys_in_range = table.values_of(
        "invoice_no",
        make_staged_df(
            spark, *(make_line(invoice_no, None) for invoice_no in batch_keys)
        ),
    )
    assert set(count_rows_by(keys_in_range)) == {*batch_keys, "1100 "}
    assert (
        len(count_rows_by(keys_in_range.selectExpr("spark_partition_id() AS part")))
        == 3
    )
