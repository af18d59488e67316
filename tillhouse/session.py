"""Spark session setup and helpers for scratch storage, materialization and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import TempFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_CONCURRENT_STEPS = 8
_RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# In local mode the data is small and on local disk, so per-job overhead dominates.
_LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.ui.showConsoleProgress": "false",
}

_working_folders: dict[tuple[str, str], TempFolder] = {}
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings. The jobs also run on any other session."""
    conf = {**_RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tillhouse").config(map=conf).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session tuned for small datasets."""
    parallelism = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**parallelism, **_LOCAL_SETTINGS, **(settings or {})})


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session and override its SQL settings, leaving the original unchanged."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    If no checkpoint folder is set, local sessions use the system temp folder and others raise.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return checkpoint_dir or tempfile.gettempdir()


def _working_folder(spark: SparkSession) -> TempFolder:
    """Return this application's subfolder of the shared folder, creating it on first use."""
    app_id = spark.sparkContext.applicationId
    shared_dir = shared_folder(spark)
    if (app_id, shared_dir) not in _working_folders:
        _working_folders[app_id, shared_dir] = TempFolder(spark, shared_dir)
    return _working_folders[app_id, shared_dir]


def _allocate_scratch_entry(spark: SparkSession, prefix: str) -> tuple[TempFolder, str]:
    """Return the working folder and a unique entry name, registered with any cleanup stack."""
    folder = _working_folder(spark)
    name = f"{prefix}-{uuid.uuid4().hex}"
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove, name)
    return folder, name


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder on shared storage.

    It is deleted when the enclosing ``short_lived_tables`` block or the application ends.
    """
    folder, name = _allocate_scratch_entry(spark, prefix)
    return folder.make(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage, safe from executor loss, and read them back.

    Unlike a checkpoint, the table supports column pruning and has size statistics, so Spark can
    broadcast it if it is small, before shuffling the other side of a join. The table is kept
    until it is released, or the enclosing ``short_lived_tables`` block or the application ends.
    """
    spark = rows.sparkSession
    folder, name = _allocate_scratch_entry(spark, "rows")
    rows.write.parquet(folder / name)
    table = spark.read.schema(rows.schema).parquet(folder / name)
    _cleanup_callbacks[table] = partial(folder.remove, name)
    return table


def release(*tables: DataFrame) -> None:
    """Delete ``materialize`` results, which must no longer be in use. Ignore other DataFrames."""
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            cleanup()


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for the next loop iteration, then release ``previous_df``."""
    next_df = materialize(rows)
    release(previous_df)
    return next_df


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, delete the materialized tables and scratch folders created inside the block."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    outer_context = copy_context()
    with short_lived_tables():
        return outer_context.run(materialize, compute())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    All steps finish before the first failure is raised, so no writes are left in progress.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        # Each call to the decorator copies the job properties, which steps must not share.
        wrapped_steps = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
    return [future.result() for future in futures]
