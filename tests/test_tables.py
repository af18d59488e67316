"""Test Parquet and catalog tables."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tests.rows import (
    count_rows_by,
    make_df,
    make_line,
    get_physical_plan,
    make_staged_df,
)
from tillhouse.plans.facts import FACT_LAYOUT, to_sales
from tillhouse.plans.rollup import ROLLUP_LAYOUT
from tillhouse.queries.recovery import DrillStop, FailingWriteTable
from tillhouse.schemas import DAILY_REVENUE
from tillhouse.sources.catalog import CatalogTable
from tillhouse.sources.jdbc import JdbcTable, working_database
from tillhouse.sources.parquet import ParquetTable, ProgressMarker
from tillhouse.sources.table import TableLayout

JAN, FEB = date(2011, 1, 5), date(2011, 2, 5)


@pytest.fixture
def days(spark):
    return lambda *dates: make_df(spark, DAILY_REVENUE, [(day, 1.0) for day in dates])


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"), ROLLUP_LAYOUT)


def test_writes_are_atomic_without_atomic_renames(table, days, tmp_path):
    failing_table = FailingWriteTable(table)
    table.folder.renames_atomically = failing_table.folder.renames_atomically = False
    table.append(days(JAN))
    with pytest.raises(DrillStop):
        failing_table.append(days(*[FEB] * 20))
    assert list(tmp_path.glob("table/00000002/*/*/*.parquet"))
    assert count_rows_by(table.read(), "sale_date") == {JAN: 1}

    table.append(days(FEB))
    assert count_rows_by(table.read(), "sale_date") == {JAN: 1, FEB: 1}
    with pytest.raises(ValueError, match="unfinished writes"):
        table.stream()


def test_new_table_does_not_exist_and_reads_as_empty(table, days):
    assert not table.exists()
    assert table.read().dtypes == days().dtypes
    assert table.append(days()) == 0
    assert table.exists() and table.read().isEmpty()


def test_read_scans_only_requested_partitions(table, days):
    assert table.append(days(JAN, JAN, FEB, None)) == 4
    assert count_rows_by(table.read([201101, None]), "sale_date") == {JAN: 2, None: 1}
    assert len(table.read([201102]).inputFiles()) == 1


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    table, days
):
    table.append(days(JAN, FEB, None))
    snapshot_df = table.read()
    table.replace(days(JAN, JAN), months=[201101, None])
    assert count_rows_by(table.read(), "sale_date") == {JAN: 2, FEB: 1}
    assert count_rows_by(snapshot_df, "sale_date") == {JAN: 1, FEB: 1, None: 1}


def test_table_can_be_overwritten_with_its_own_rows(table, days):
    table.append(days(JAN, FEB))
    table.replace(table.read([201102]))
    assert count_rows_by(table.read(), "sale_date") == {FEB: 1}


def test_failed_and_interrupted_writes_leave_table_unchanged(
    spark, table, days, tmp_path
):
    table.append(days(JAN))
    failing_df = spark.range(9).selectExpr(
        "current_date() AS sale_date", "IF(id = 8, raise_error('lost'), 1) AS revenue"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    with pytest.raises(DrillStop):
        FailingWriteTable(table).append(days(*[FEB] * 20))
    assert list(tmp_path.glob("table/_draft-*/*/yyyymm=201102/*.parquet"))
    assert count_rows_by(table.read(), "sale_date") == {JAN: 1}


@pytest.mark.parametrize("store", ["parquet", "jdbc"])
def test_task_retry_does_not_duplicate_rows(spark, table, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    if store == "jdbc":
        table = JdbcTable(spark, working_database(spark), "revenue", DAILY_REVENUE)
    else:
        table = ParquetTable(spark, table.folder.path, TableLayout(DAILY_REVENUE))
    df = spark.range(50).selectExpr(
        "DATE '2011-01-05' AS sale_date", "double(id) AS revenue"
    )
    assert table.append(df.mapInArrow(fail_on_first_attempt, df.schema)) == 50
    assert count_rows_by(table.read()) == count_rows_by(df)


def test_replayed_write_is_skipped(table, days):
    markers = map(ProgressMarker, "aabaa", [0, 0, 0, 1, 0])
    assert [table.append(days(JAN), marker) for marker in markers] == [1, 0, 1, 1, 0]


def test_concurrent_write_conflict_fails_later_commit(spark, table, days):
    class ConflictingWriteTable(ParquetTable):
        def write_files(self, df, path):
            table.append(days(JAN))
            return super().write_files(df, path)

    with pytest.raises(FileExistsError):
        ConflictingWriteTable(spark, table.folder.path, ROLLUP_LAYOUT).append(days(FEB))
    assert count_rows_by(table.read(), "sale_date") == {JAN: 1}


def test_folder_with_unmanaged_files_is_rejected(table, days):
    days(JAN).write.parquet(table.folder.path)
    with pytest.raises(ValueError, match="something other"):
        table.exists()


def test_compaction_rewrites_only_fragmented_partitions(table, days):
    table.append(days(JAN, FEB))
    table.append(days(JAN))
    assert table.compact() == [201101]
    assert table.snapshot().pieces == {201101: 1, 201102: 1}
    assert count_rows_by(table.read(), "sale_date") == {JAN: 2, FEB: 1}
    assert table.compact() == []
    expected_paths = [
        table.folder / f"{version:08d}/appended/yyyymm=201101" for version in (1, 2)
    ]
    assert table.superseded_paths() == expected_paths


@pytest.mark.parametrize("store", ["parquet", "catalog"])
def test_large_partition_is_split_into_sorted_files(spark, tmp_path, configure, store):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    rng = random.Random(2)
    lines = [
        make_line(
            str(rng.random()),
            f"2011-01-{rng.randrange(10, 30)}",
            customer_id=rng.randrange(5),
            stock_code=rng.choice("ABC"),
        )
        for _ in range(3000)
    ]
    if store == "catalog":
        fact_table = CatalogTable(spark, "sorted_fact", FACT_LAYOUT, path=str(tmp_path))
    else:
        fact_table = ParquetTable(spark, str(tmp_path), FACT_LAYOUT)
    for _ in range(2):
        fact_table.append(to_sales(make_staged_df(spark, *lines)))

    files = list(tmp_path.glob("**/yyyymm=201101/*.parquet"))
    assert len(files) > 2
    for file in files:
        sort_keys = [
            tuple(row.values())
            for row in pq.read_table(file).select(FACT_LAYOUT.sort_by).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_catalog_table_supports_create_append_and_partition_pruning(spark, days):
    table = CatalogTable(spark, "revenue_by_day", ROLLUP_LAYOUT)
    assert not table.exists()
    assert [table.append(days(JAN, FEB)), table.append(days(JAN, None))] == [2, 2]
    assert spark.table("revenue_by_day").count() == 4
    assert count_rows_by(table.read([201101, None]), "sale_date") == {JAN: 2, None: 1}
    assert "PartitionFilters: [isnotnull(yyyymm" in get_physical_plan(
        table.read([201102])
    )
