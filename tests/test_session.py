"""Test the shared scratch folder and concurrent step execution."""

import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tillhouse.session import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_with_cleanup,
    run_concurrently,
    create_scratch_folder,
    shared_folder,
    short_lived_tables,
)
from tillhouse.sources.jdbc import working_database


def make_fake_cluster_session(**settings: str) -> SimpleNamespace:
    """Return a stub of a SparkSession running on a YARN cluster."""
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=sc)


def test_cluster_uses_configured_shared_folder():
    assert (
        shared_folder(make_fake_cluster_session(**{CHECKPOINT_SETTING: "/shared"}))
        == "/shared"
    )


@pytest.mark.parametrize("locate", [shared_folder, working_database])
def test_cluster_does_not_fall_back_to_local_storage(locate):
    with pytest.raises(RuntimeError, match="all executors"):
        locate(make_fake_cluster_session())


def test_scratch_files_are_written_to_shared_folder(spark):
    shared_path = shared_folder(spark)
    assert create_scratch_folder(spark, "a") != create_scratch_folder(spark, "a")
    assert create_scratch_folder(spark, "a").startswith(shared_path)
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(shared_path in file for file in files)


def test_context_exit_deletes_only_short_lived_tables(spark):
    def create_materialized_file() -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    existing_file = create_materialized_file()
    with short_lived_tables():
        scoped_files = [
            create_materialized_file(),
            *run_concurrently(spark, create_materialized_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert existing_file.exists() and create_materialized_file().exists()


def test_result_is_readable_after_intermediate_table_cleanup(spark):
    files = []

    def compute():
        intermediate_df = materialize(spark.range(5))
        files.extend(Path(urlparse(file).path) for file in intermediate_df.inputFiles())
        return intermediate_df.filter("id < 3")

    result = materialize_with_cleanup(compute)
    assert files and not any(file.exists() for file in files)
    assert result.count() == 3


def test_steps_run_concurrently_and_finish_before_error_is_raised(spark):
    barrier = threading.Barrier(2, timeout=60)
    finished = []

    def fail():
        barrier.wait()
        raise KeyError

    with pytest.raises(KeyError):
        run_concurrently(spark, fail, lambda: finished.append(barrier.wait()))
    assert finished


def test_concurrent_steps_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def set_and_get_label(label: str) -> str:
        sc.setLocalProperty("label", label)
        barrier.wait()
        return sc.getLocalProperty("label")

    assert run_concurrently(
        spark, lambda: set_and_get_label("a"), lambda: set_and_get_label("b")
    ) == ["a", "b"]
