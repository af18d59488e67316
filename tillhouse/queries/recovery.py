"""Recovery drills: inject a mid-write failure, restart the job, and return the result."""

from contextlib import suppress
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from tillhouse.functions.dates import month_start
from tillhouse.plans.ingest import try_ingest
from tillhouse.plans.warehouse import load_star
from tillhouse.queries import sql_parts as sql
from tillhouse.queries.intake import LOAD_TIME
from tillhouse.queries.workspace import (
    write_csv_folder,
    read_daily_feed,
    create_empty_warehouse,
    create_seeded_staging,
    create_seeded_warehouse,
)
from tillhouse.sources.dataset import read_extract
from tillhouse.sources.parquet import ParquetTable
from tillhouse.sources.table import ContinuedTable
from tillhouse.streaming.replay import StreamReplay
from tillhouse.streaming.warehouse import stream_to_warehouse


class DrillStop(Exception):
    """Raised to simulate a job failure in a recovery drill."""


class FailingWriteTable(ParquetTable):
    """A table whose writes fail halfway and leave partial output, simulating a killed job."""

    def __init__(self, table: ParquetTable):
        super().__init__(table.spark, table.folder.path, table.layout)

    def write_files(self, df: DataFrame, path: str) -> int:
        super().write_files(df.sample(0.5, seed=0), path)
        raise DrillStop(path)


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail an ingest after a partial write, rerun it, and summarise each new invoice."""
    landing_folder = write_csv_folder(read_daily_feed(spark, data_dir))
    staging = create_seeded_staging(spark, data_dir)
    failing_staging = ContinuedTable(
        staging.history, FailingWriteTable(staging.additions)
    )
    with suppress(DrillStop):
        try_ingest(landing_folder, failing_staging, LOAD_TIME)
    try_ingest(landing_folder, staging, LOAD_TIME)
    grouped_by_invoice = staging.additions.read().groupBy("invoice_no")
    return grouped_by_invoice.agg(
        count("*").alias("line_count"), zeroifnull(F.sum("quantity")).alias("units")
    )


INGEST_RESTART_AFTER_STOP_SQL = f"""
SELECT invoice_no, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM {sql.NEW_DAILY_LINES} GROUP BY invoice_no
"""


def star_load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a load between the fact and rollup writes, rerun it, and reconcile the two by month."""
    staging = create_seeded_staging(spark, data_dir)
    warehouse = create_seeded_warehouse(spark, data_dir)
    with suppress(DrillStop):
        load_star(
            staging, replace(warehouse, rollup=FailingWriteTable(warehouse.rollup))
        )
    load_star(staging, warehouse)
    return warehouse.balance(month_start("sale_date").alias("sale_month"))


STAR_LOAD_RESTART_AFTER_STOP_SQL = f"""
SELECT date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS fact_rows,
    sum(amount) AS fact_amount, count(DISTINCT [sale_date]) AS rollup_days,
    sum(amount) AS rollup_revenue
FROM {sql.CAUGHT_UP_FACT} GROUP BY sale_month
"""


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staging into a new warehouse and return its fact table.

    The stream fails after its first micro-batch is written to the fact table but before the batch
    is committed, so Spark replays it on restart. Each valid line is still loaded exactly once.
    """
    warehouse = create_empty_warehouse(spark)
    failing_warehouse = replace(warehouse, rollup=FailingWriteTable(warehouse.rollup))
    replay = StreamReplay(read_extract(spark, data_dir, "staged_lines"))
    try:
        replay.advance(
            lambda df, checkpoint: stream_to_warehouse(
                df, failing_warehouse, checkpoint
            )
        )
    except StreamingQueryException as exc:
        if DrillStop.__name__ not in str(exc):
            raise
    replay.advance(
        lambda df, checkpoint: stream_to_warehouse(df, warehouse, checkpoint)
    )
    return warehouse.fact.read()


STREAM_STAR_LOAD_SQL = f"SELECT * FROM {sql.STAGED_SALES}"
