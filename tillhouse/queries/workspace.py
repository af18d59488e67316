"""Scratch tables for a single query, either empty or seeded from the extracts."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.plans.ingest import STAGING_LAYOUT
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import create_scratch_folder
from tillhouse.sources.dataset import read_extract
from tillhouse.sources.landing import restore_files
from tillhouse.sources.parquet import ParquetTable
from tillhouse.sources.table import ContinuedTable, TableLayout


def unique_table_name(prefix: str) -> str:
    """Return a table name with a random suffix to avoid collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def create_empty_table(
    spark: SparkSession, name: str, layout: TableLayout
) -> ParquetTable:
    """Create an empty Parquet table in a scratch folder."""
    return ParquetTable(spark, create_scratch_folder(spark, name), layout)


def create_populated_table(
    df: DataFrame, name: str, layout: TableLayout
) -> ParquetTable:
    """Create a scratch table populated with ``df``."""
    table = create_empty_table(df.sparkSession, name, layout)
    table.replace(df)
    return table


def write_and_read_back(df: DataFrame, name: str, layout: TableLayout) -> DataFrame:
    """Write ``df`` to a new table and read it back."""
    return create_populated_table(df, name, layout).read()


def read_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged lines, adding a null ``file_path`` since their source files are unknown."""
    return read_extract(spark, data_dir, "staged_lines").withColumn(
        "file_path", lit(None)
    )


def create_seeded_staging(spark: SparkSession, data_dir: str) -> ContinuedTable:
    """Create a staging table seeded with the staged lines."""
    staged_lines = read_extract(spark, data_dir, "staged_lines")
    return ContinuedTable(
        staged_lines, create_empty_table(spark, "staging", STAGING_LAYOUT)
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch folder."""
    return Warehouse.at(spark, create_scratch_folder(spark, "warehouse"))


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded with the stored facts and dimensions."""
    warehouse = create_empty_warehouse(spark)
    extract_names = ("stored_facts", "stored_customers", "stored_products")
    warehouse.take_over(
        *(read_extract(spark, data_dir, name) for name in extract_names)
    )
    return warehouse


def read_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived lines under ``daily/``, the source folder of the scheduled ingest."""
    return read_extract(spark, data_dir, "landing_lines").filter(
        "file_path LIKE 'daily/%'"
    )


def write_csv_folder(lines: DataFrame) -> str:
    """Restore archived lines as CSV files in a new folder."""
    return restore_files(lines, create_scratch_folder(lines.sparkSession, "landing"))
