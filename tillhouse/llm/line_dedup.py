"""Remove lines shared by many documents, using an LSM-style index of sorted runs.

A run is a table of line hashes and their document counts, bucketed and sorted by hash. Each batch of
documents is sort-merge anti-joined against the hashes already known to be common, and the remainder
is written as a new run. A full level is compacted into one run of the next level. All runs use the
same bucketing, so they merge without a shuffle, and only the incoming batch is ever shuffled.
"""

import json
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.columns import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    ascii_lower,
    bind,
    select_key_and_text,
    text_or_empty,
    join_annotations,
)
from tillhouse.operators.joins import null_safe_join
from tillhouse.session import materialize, create_scratch_folder
from tillhouse.sources.files import Folder

MIN_DOCUMENTS = 10

_SETTINGS_FILE = "_settings.json"


class SortedRun(NamedTuple):
    """A sorted run covering the batches numbered ``first`` to ``last``."""

    level: int
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"run-{self.level}-{self.first}-{self.last}"


class LineIndex:
    """A persistent index of line hashes that later applications can reopen and extend.

    Runs are immutable and published only once complete. Compacted runs are left for a retention job
    to expire.

    Args:
        spark: The Spark session.
        path: The index directory. An existing index keeps the settings it was created with.
        min_documents: The document count at which a line becomes common. With 1, stripping each
            batch before adding it keeps a line only in the first batch that contains it.
        fan_in: The number of runs in a level that triggers compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = MIN_DOCUMENTS,
        fan_in: int = 4,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._fan_in = max(fan_in, 2)
        if not self._folder.exists(_SETTINGS_FILE):
            num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            settings = {"buckets": num_buckets, "min_documents": min_documents}
            self._folder.write_text(_SETTINGS_FILE, json.dumps(settings))
        settings = json.loads(self._folder.read_text(_SETTINGS_FILE))
        self._buckets = settings["buckets"]
        self.min_documents = settings["min_documents"]

    def runs(self) -> list[SortedRun]:
        """List the runs that have not been superseded by compaction, oldest first."""
        all_runs = [
            SortedRun(*map(int, name.split("-")[1:])) for name in self._folder.names()
        ]
        active_runs: list[SortedRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index a batch of ``hash_lines`` output. Batch ids must increase; replays are ignored."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            distinct_lines = lines.select("hash", *DOCUMENT_KEY).distinct()
            counts = distinct_lines.groupBy("hash").agg(count("*").alias("documents"))
            for run in runs:
                already_common = self._read(run).filter(
                    col("documents") >= self.min_documents
                )
                counts = counts.join(already_common.hint("merge"), "hash", "left_anti")
            self._write(counts, SortedRun(0, batch_id, batch_id))
        self._compact()

    def common_hashes(self) -> DataFrame:
        """Return the ``hash`` of every common line."""
        totals = self._merged(self.runs())
        return totals.filter(col("documents") >= self.min_documents).select("hash")

    def strip(self, docs: DataFrame, lines: DataFrame | None = None) -> DataFrame:
        """Remove common lines from ``docs``, reusing precomputed ``hash_lines`` output if given."""
        lines = hash_lines(docs) if lines is None else lines
        common_lines = null_safe_join(
            lines, self.common_hashes(), ["hash"], "left_semi"
        )
        lines_to_drop = common_lines.groupBy(*DOCUMENT_KEY).agg(
            collect_set("line_no").alias("line_nos")
        )
        return join_annotations(docs, lines_to_drop, _build_line_removal_columns)

    def _compact(self) -> None:
        while len(runs := self.runs()[-self._fan_in :]) == self._fan_in:
            if runs[0].level != runs[-1].level:
                return
            self._write(
                self._merged(runs),
                SortedRun(runs[0].level + 1, runs[0].first, runs[-1].last),
            )

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        if not runs:
            return self._spark.range(0).selectExpr("X'' AS hash", "id AS documents")
        # The filter forces a row-based union. In a columnar union, Spark 4.1 does not align the
        # buckets, although it plans the aggregate as if it did.
        entries = reduce(
            DataFrame.union, (self._read(run).filter("documents > 0") for run in runs)
        )
        return entries.groupBy("hash").agg(F.sum("documents").alias("documents"))

    def _read(self, run: SortedRun) -> DataFrame:
        """Read a run via a short-lived table, as Spark gets bucketing metadata only from a catalog."""
        table = f"line_run_{uuid.uuid4().hex}"
        location = (self._folder / run.name).replace("'", r"\'")
        self._spark.sql(
            f"CREATE TABLE {table} (hash binary, documents long) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _write(self, entries: DataFrame, run: SortedRun) -> None:
        table = f"line_run_{uuid.uuid4().hex}"
        writer = entries.repartition(self._buckets, "hash").write.format("parquet")
        writer.bucketBy(self._buckets, "hash").sortBy("hash").saveAsTable(
            table, path=self._folder / f"_drafts/{table}"
        )
        self._spark.sql(f"DROP TABLE {table}")
        self._folder.publish(f"_drafts/{table}", run.name)


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return the document key, ``line_no`` and 128-bit ``hash`` of each non-blank line.

    The hash ignores ASCII case and leading or trailing whitespace.
    """
    lines = select_key_and_text(docs).select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITE_SPACE))).filter(
        "line <> ''"
    )
    line_hash = unhex(md5(ascii_lower(col("line"))))
    return trimmed.select(*DOCUMENT_KEY, "line_no", line_hash.alias("hash"))


def drop_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = 4
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents from every ``text``.

    The corpus is added to a new index in ``batches`` batches; their number does not affect the result.
    All rows and other columns are preserved, and ``n_lines`` (before removal) and ``n_dropped`` are
    added. Blank lines are never dropped. A null text counts as one blank line and stays null. Rows
    with the same id and text count as one document, even if the id is null.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, create_scratch_folder(spark, "line-index"), min_documents)
    lines = materialize(hash_lines(docs))
    for batch_id in range(batches):
        index.add(
            lines.filter(pmod(xxhash64(*DOCUMENT_KEY), lit(batches)) == batch_id),
            batch_id,
        )
    return index.strip(docs, lines)


def _build_line_removal_columns(found: Column) -> dict[str, Column]:
    dropped_line_nos = coalesce(found.line_nos, array())

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), dropped_line_nos
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    lines = split(text_or_empty(), "\n")
    return {
        "text": when(found.isNull(), col("text")).otherwise(
            bind(lines, join_remaining_lines)
        ),
        "n_lines": size(lines).cast("long"),
        "n_dropped": size(dropped_line_nos).cast("long"),
    }
