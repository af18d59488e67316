"""Shared helpers for the streaming jobs.

Every job returns a ``DataStreamWriter``. Call ``start()`` on it to run continuously, or pass it to
``run_available_now`` to process the available data and stop, as in a scheduled run.
"""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.session import cached, short_lived_tables
from tillhouse.sources.parquet import ProgressMarker


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, ProgressMarker], object],
    cache: bool = True,
) -> DataStreamWriter:
    """Pass each micro-batch to ``handler`` with a progress marker for idempotent writes.

    The marker contains the query ID, which Spark persists in ``checkpoint`` across restarts.
    Batches are cached by default; disable ``cache`` for a handler that reads them only once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_tables(), cached(batch_df) if cache else nullcontext():
            handler(batch_df, ProgressMarker(f"stream {query_id}", batch_id))

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a job from its checkpoint until all available data is processed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
