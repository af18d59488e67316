"""The table interface used by jobs, and the physical layout of table files."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, pmod, xxhash64
from pyspark.sql.types import StructType

from tillhouse.functions.dates import month_key, list_month_keys

MONTH_COLUMN = "yyyymm"

_SALT_COLUMN = "_share"

Months = Collection[int | None]


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.selectExpr(
        *(f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer knows to be empty."""
    nulls_df = spark.range(1).selectExpr(*(f"NULL AS {name}" for name in schema.names))
    return cast_to_schema(nulls_df, schema).limit(0)


def in_months(months: Months) -> Column:
    """Build a partition filter for ``months``."""
    predicate = col(MONTH_COLUMN).isin([month for month in months if month is not None])
    return predicate | isnull(MONTH_COLUMN) if None in months else predicate


@dataclass(frozen=True)
class TableLayout:
    """The schema, partitioning and sort order of a table.

    Attributes:
        schema: The table schema.
        month_of: The date or timestamp column used to partition the table by month, if any. Rows
            where it is null go to a separate partition, represented as month ``None``.
        sort_by: The sort columns within each file.
        write_tasks: A fixed number of write tasks, for summaries whose partitions are always small.
            If unset, Spark sizes the tasks and splits a large month across several.
        month_shares: The number of salt buckets per month, hashed on ``sort_by`` before the
            rebalance. Spark coalesces small buckets, but cannot split a single shuffle block.
    """

    schema: StructType
    month_of: str | None = None
    sort_by: tuple[str, ...] = ()
    write_tasks: int | None = None
    month_shares: int = 1

    def months_in(self, df: DataFrame) -> Months:
        """Collect the distinct months in ``df``. The result is small: one value per month."""
        return [
            month
            for (month,) in df.select(month_key(self.month_of)).distinct().collect()
        ]

    def writer(self, df: DataFrame, observation: Observation) -> DataFrameWriter:
        """Partition and sort ``df`` for writing, observing its row count as the ``rows`` metric."""
        df = cast_to_schema(df, self.schema)
        partition_cols = [MONTH_COLUMN] if self.month_of else []
        if self.month_of:
            df = df.withColumn(MONTH_COLUMN, month_key(self.month_of))
            if self.write_tasks:
                df = df.repartition(self.write_tasks, MONTH_COLUMN)
            elif self.month_shares > 1:
                salt = pmod(xxhash64(*self.sort_by), self.month_shares)
                df = (
                    df.withColumn(_SALT_COLUMN, salt)
                    .hint("rebalance", MONTH_COLUMN, _SALT_COLUMN)
                    .drop(_SALT_COLUMN)
                )
            else:
                df = df.hint("rebalance", MONTH_COLUMN)
        df = df.observe(observation, expr("count(*) AS rows"))
        if partition_cols or self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        return df.write.partitionBy(partition_cols)


class Table(ABC):
    """A storage-independent table that jobs can read and append to.

    Attributes:
        layout: The file layout, if the table is file-based.
        reads_are_stable: Whether ``read`` returns a snapshot that is unaffected by later writes.
    """

    spark: SparkSession
    layout: TableLayout | None = None
    reads_are_stable = True

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists. Errors other than a missing table are raised."""

    @abstractmethod
    def read(self, months: Months | None = None) -> DataFrame:
        """Read the table, pruning to ``months`` if it is partitioned by month."""

    def read_around(self, column: str, start: datetime, end: datetime) -> DataFrame:
        """Read at least the rows with ``column`` from ``start`` to ``end``, pruning if possible."""
        is_partitioned = self.layout and self.layout.month_of == column
        return self.read(list_month_keys(start, end) if is_partitioned else None)

    @abstractmethod
    def append(self, df: DataFrame) -> int:
        """Append ``df``, creating the table if it does not exist, and return the row count."""

    def archive(self) -> "Table | None":
        """Return the archive table for old rows, if there is one."""
        return None

    def undisturbed(self) -> AbstractContextManager:
        """Apply optimistic concurrency control to a block that reads the table, then writes once.

        If the backend can detect it, the write fails when another job has written during the block.
        """
        return nullcontext()

    def values_of(self, column: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the non-null values of a string column, possibly with duplicates.

        Values that are not in the same column of ``keys_df`` may be omitted.
        """
        return self.read().select(column).filter(isnotnull(column))


class ContinuedTable(Table):
    """A table that unions read-only ``history`` with new rows stored in ``additions``.

    This adopts an existing table of any size without copying or modifying it.
    """

    def __init__(self, history: DataFrame, additions: Table):
        self.spark = additions.spark
        self.layout = additions.layout
        self.history = history
        self.additions = additions

    def exists(self) -> bool:
        return True

    def read(self, months: Months | None = None) -> DataFrame:
        if not self.additions.exists():
            return self.history
        return self.history.unionByName(
            self.additions.read(months), allowMissingColumns=True
        )

    def append(self, df: DataFrame) -> int:
        return self.additions.append(df)

    def undisturbed(self) -> AbstractContextManager:
        return self.additions.undisturbed()
