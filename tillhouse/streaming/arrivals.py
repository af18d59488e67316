"""Ingest CSV files as they land, treating each file as a separate load."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.joins import drop_keys, keep_keys
from tillhouse.plans.ingest import filter_unstaged_records, with_load_time
from tillhouse.quality.gate import no_negatives, violation_counts
from tillhouse.schemas import REJECTED_FILE
from tillhouse.session import materialize
from tillhouse.sources.csv import (
    STANDARD,
    CsvFormat,
    first_files,
    read_arrivals,
    stream_records,
)
from tillhouse.sources.parquet import ParquetTable, ProgressMarker
from tillhouse.sources.table import TableLayout, Table
from tillhouse.streaming.runner import for_each_batch

REJECTED_FILES_LAYOUT = TableLayout(REJECTED_FILE)


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder to which CSV files are delivered atomically.

    Attributes:
        spark: The Spark session.
        path: The folder path.
        csv_format: The accepted CSV format.
        options: Options of Spark's file source, such as ``maxFilesPerTrigger``.
        relabel: A transform that overrides ``file_path`` and ``arrived_at``, e.g. for a replay.
    """

    spark: SparkSession
    path: str
    csv_format: CsvFormat = STANDARD
    options: Mapping[str, str] = field(default_factory=dict)
    relabel: Callable[[DataFrame], DataFrame] = lambda df: df

    def stream(self) -> DataFrame:
        """Stream records from the files as they land."""
        return self.relabel(
            stream_records(self.spark, self.path, self.csv_format, **self.options)
        )

    def with_ties(self, batch_df: DataFrame) -> DataFrame:
        """Add the records of all files that share the latest arrival time in ``batch_df``.

        Spark reads files in arrival order, so only a per-trigger limit splits ties across batches.
        """
        if not any(name.lower().endswith("pertrigger") for name in self.options):
            return batch_df
        latest_micros = lit(
            batch_df.agg(F.max(unix_micros("arrived_at"))).first()[0]
        ).cast("long")
        tied_df = read_arrivals(
            self.spark, self.path, self.csv_format, timestamp_micros(latest_micros)
        )
        return batch_df.unionByName(self.relabel(tied_df))


def ingest_arrivals(
    landing: LandingFolder,
    staging: Table,
    rejected_files: ParquetTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Stage new invoices from the files in ``landing`` as they arrive.

    A file with a negative quantity or price is rejected entirely and recorded in ``rejected_files``
    with its violation counts. Each invoice is staged from the first accepted file that contains it,
    ordered by ``arrived_at`` and then ``file_path``, even if that file belongs to a later batch.
    The result is therefore independent of batch boundaries, and resent files and replayed batches
    add no duplicates.
    """

    def ingest_batch(batch_df: DataFrame, progress: ProgressMarker) -> None:
        rejected_df = materialize(_find_rejected_files(batch_df))
        if not rejected_df.isEmpty():
            rejected_files.append(rejected_df, progress)
        candidates_df = landing.with_ties(batch_df)
        excluded_df = (
            rejected_df
            if candidates_df is batch_df
            else _find_rejected_files(candidates_df)
        )
        source_files_df = first_files(
            drop_keys(candidates_df, excluded_df, ["file_path"]), "invoice_no"
        )
        with staging.undisturbed():
            new_lines_df = keep_keys(
                filter_unstaged_records(batch_df, staging),
                source_files_df,
                ["invoice_no", "file_path"],
            )
            staging.append(with_load_time(new_lines_df))

    return for_each_batch(landing.stream(), checkpoint, ingest_batch)


def _find_rejected_files(df: DataFrame) -> DataFrame:
    return df.groupBy("file_path").agg(*violation_counts()).filter(~no_negatives())
