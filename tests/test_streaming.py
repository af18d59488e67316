"""Test the streaming jobs on real folders and tables, using synthetic invoice lines."""

import os
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import count_rows_by, make_line, make_staged_df, write_csv
from tillhouse.plans.ingest import STAGING_LAYOUT
from tillhouse.queries.recovery import DrillStop, FailingWriteTable
from tillhouse.schemas import CUSTOMER_INSERT, PRODUCT_INSERT, RFM
from tillhouse.sources.parquet import ParquetTable
from tillhouse.streaming.arrivals import (
    REJECTED_FILES_LAYOUT,
    LandingFolder,
    ingest_arrivals,
)
from tillhouse.streaming.replay import StreamReplay
from tillhouse.streaming.runner import run_available_now, for_each_batch


class FailAfterWrite(ParquetTable):
    """Table that fails after committing, so that Spark replays an already applied micro-batch."""

    def replace(self, *args, **kwargs):
        super().replace(*args, **kwargs)
        raise DrillStop


@pytest.fixture
def table(spark, tmp_path):
    return lambda name, layout, table_cls=ParquetTable: table_cls(
        spark, str(tmp_path / name), layout
    )


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.mark.parametrize("files_per_batch", ["1", "9"])
def test_invoice_is_staged_from_first_accepted_file(
    spark, tmp_path, table, checkpoint, files_per_batch
):
    files = {
        "refused.csv": ["1,A,MUG,1", "2,A,MUG,-1"],
        "first.csv": ["1,A,MUG,2", "1,A,MUG,2", ",A,MUG,-1"],
        "a-later.csv": ["1,A,MUG,3", "3,A,MUG,4"],
    }
    for minute, (name, records) in enumerate(files.items()):
        write_csv(tmp_path / "raw" / name, *records)
        os.utime(tmp_path / "raw" / name, (60 * minute, 60 * minute))
    staging = table("staging", STAGING_LAYOUT)
    rejected_files = table("refusals", REJECTED_FILES_LAYOUT)
    read_options = {"maxFilesPerTrigger": files_per_batch}
    landing = LandingFolder(spark, str(tmp_path / "raw"), options=read_options)

    with pytest.raises(StreamingQueryException, match="DrillStop"):
        run_available_now(
            ingest_arrivals(
                landing, FailingWriteTable(staging), rejected_files, checkpoint
            )
        )
    write_csv(tmp_path / "raw/resent.csv", *files["first.csv"])
    run_available_now(ingest_arrivals(landing, staging, rejected_files, checkpoint))

    assert count_rows_by(staging.read(), "invoice_no", "quantity") == {
        ("1", 2): 2,
        ("3", 4): 1,
    }
    (rejection,) = rejected_files.read().collect()
    assert rejection.file_path.endswith("/refused.csv") and rejection[1:] == (
        2,
        0,
        1,
        0,
    )


@pytest.mark.parametrize("files_per_batch", ["1", "9"])
def test_files_with_same_modification_time_are_ordered_by_name(
    spark, tmp_path, table, checkpoint, files_per_batch
):
    for name, quantity in {"d": 4, "a": -1, "b": 2, "c": 3}.items():
        write_csv(
            tmp_path / f"raw/{name}.csv", f"1,A,MUG,{quantity}", f"{name},A,MUG,1"
        )
        os.utime(tmp_path / f"raw/{name}.csv", (60.5, 60.5))
    read_options = {"maxFilesPerTrigger": files_per_batch}
    landing = LandingFolder(spark, str(tmp_path / "raw"), options=read_options)
    staging = table("staging", STAGING_LAYOUT)
    run_available_now(
        ingest_arrivals(
            landing, staging, table("refusals", REJECTED_FILES_LAYOUT), checkpoint
        )
    )
    staged_counts = count_rows_by(staging.read(), "invoice_no", "quantity")
    assert staged_counts == {("1", 2): 1, ("b", 1): 1, ("c", 1): 1, ("d", 1): 1}


def test_blank_first_line_is_treated_as_header(
    spark, tmp_path, table, checkpoint, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    write_csv(tmp_path / "raw/long.csv", *["1,A,MUG,1"] * 100)
    (tmp_path / "raw/blank.csv").write_text("\n\n2,A,MUG,1\n")
    (tmp_path / "raw/negative.csv").write_text("  \n3,A,MUG,-5\n4,A,MUG,1\n")
    staging = table("staging", STAGING_LAYOUT)
    rejected_files = table("refusals", REJECTED_FILES_LAYOUT)
    landing = LandingFolder(spark, str(tmp_path / "raw"))
    run_available_now(ingest_arrivals(landing, staging, rejected_files, checkpoint))
    assert count_rows_by(staging.read(), "invoice_no") == {"1": 100, "2": 1}
    assert count_rows_by(rejected_files.read(), "record_count", "neg_qty") == {
        (2, 1): 1
    }


def test_file_with_old_modification_time_is_ingested(
    spark, tmp_path, table, checkpoint
):
    staging = table("staging", STAGING_LAYOUT)
    rejected_files = table("refusals", REJECTED_FILES_LAYOUT)
    for name, file_times in [("new", None), ("old", (10**9, 10**9))]:
        write_csv(tmp_path / f"raw/{name}.csv", f"{name},A,MUG,1")
        os.utime(tmp_path / f"raw/{name}.csv", file_times)
        landing = LandingFolder(spark, str(tmp_path / "raw"))
        run_available_now(ingest_arrivals(landing, staging, rejected_files, checkpoint))
    assert count_rows_by(staging.read(), "invoice_no") == {"new": 1, "old": 1}


def test_equivalent_checkpoint_paths_share_stream_id(spark, table, checkpoint):
    staging = table("staging", STAGING_LAYOUT)
    markers = []
    for checkpoint_path in (checkpoint, f"file://{checkpoint}/", f"{checkpoint}-other"):
        staging.append(make_staged_df(spark, make_line("1", None)))
        run_available_now(
            for_each_batch(
                staging.stream(),
                checkpoint_path,
                lambda _, marker: markers.append(marker),
            )
        )
    first, resumed, other = markers
    assert first.source == resumed.source != other.source
    assert [marker.position for marker in markers] == [0, 1, 0]


def test_replay_delivers_each_row_exactly_once_across_batches(spark):
    batches = {}

    def record_batch(batch_df, progress):
        batches[progress.position] = [row.id for row in batch_df.collect()]

    StreamReplay(spark.range(90)).run_with_restart(
        lambda df, checkpoint_path: for_each_batch(df, checkpoint_path, record_batch)
    )
    assert list(batches) == [0, 1, 2]
    assert sorted(row_id for batch in batches.values() for row_id in batch) == list(
        range(90)
    )
