"""Replay a stored table through a streaming job, to rebuild the job's output or to test it."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.session import create_scratch_folder, with_settings
from tillhouse.sources.files import Folder
from tillhouse.streaming.runner import run_available_now

Job = Callable[[DataFrame, str], DataStreamWriter]


class StreamReplay:
    """A replay of a table's rows, randomly split into ``batches`` that are released in sequence.

    Invoices, loads and duplicate lines can therefore span batches, and rows arrive out of order.
    Set ``state_partitions`` for a job with little state: streaming state is never coalesced,
    and every state partition writes files in every batch.
    """

    def __init__(
        self, df: DataFrame, batches: int = 3, state_partitions: int | None = None
    ):
        spark = df.sparkSession
        self._folder = Folder(spark, create_scratch_folder(spark, "replay"))
        batched_df = df.withColumn("batch", floor(rand(seed=0) * batches))
        batched_df.write.partitionBy("batch").parquet(self._folder / "held")
        self._held = self._folder.names("held")
        max_files = max(
            (len(self._folder.names(f"held/{name}")) for name in self._held), default=1
        )
        if state_partitions:
            spark = with_settings(
                spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
            )
        reader = spark.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", max_files
        )
        self._stream = reader.parquet(self._folder / "released-*")

    def advance(self, job: Job, hold_back: int = 0) -> None:
        """Release all but the last ``hold_back`` batches and run ``job`` until it has caught up.

        ``job`` receives the stream and a checkpoint location, from which later calls resume.
        """
        while len(self._held) > hold_back:
            name = self._held.pop(0)
            self._folder.publish(f"held/{name}", name.replace("batch=", "released-"))
        run_available_now(job(self._stream, self._folder / "checkpoint"))

    def run_with_restart(self, job: Job) -> None:
        """Run ``job`` over all batches, restarting from the checkpoint before the last one."""
        self.advance(job, hold_back=1)
        self.advance(job)
