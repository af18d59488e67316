"""Parquet tables with atomic writes.

Plain Parquet has no transactions: an interrupted append leaves partial invoices, and a failed
overwrite loses the data. Each write therefore goes to a new folder and is committed by a manifest::

    fact_sales/00000001/appended/yyyymm=201011/part-....parquet
    fact_sales/00000002/replaced/yyyymm=201011/part-....parquet
    fact_sales/00000002/_contents.json      manifest of the table's folders at version 2

Where folders can be renamed atomically, the write uses a hidden temporary name, so streams do not
see uncommitted data either. Committed files are never modified or deleted, and a running query
keeps a consistent snapshot. A table supports one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Observation, SparkSession

from tillhouse.sources.files import ALL_FILES_OPTIONS, Folder
from tillhouse.sources.table import (
    MONTH_COLUMN,
    TableLayout,
    Months,
    Table,
    empty_dataframe,
)

_MANIFEST_FILE = "_contents.json"
_APPENDED = "appended"
_REPLACED = "replaced"
_ARCHIVE_FOLDER = "_archive"
_DRAFT_PREFIX = "_draft-"


class ProgressMarker(NamedTuple):
    """The position that a write reaches in a source, such as a stream or another table.

    It is committed together with the data. A write at or before the committed position is skipped
    unless it is marked ``repeatable``, which makes replays idempotent.
    """

    source: str
    position: int
    repeatable: bool = False


def _parse_partition_month(folder: str) -> int | None:
    key = folder.rpartition(f"{MONTH_COLUMN}=")[2]
    return int(key) if key.lstrip("-").isdigit() else None


@dataclass(frozen=True)
class Snapshot:
    """The data folders that make up a table at ``version``.

    ``later - earlier`` is the data added in between, and ``earlier - later`` is the data replaced.
    ``progress`` maps each source to its committed position, in order of last write.
    """

    table: "ParquetTable"
    version: int
    folders: frozenset[str]
    progress: dict[str, int]

    def __sub__(self, other: Self) -> Self:
        return replace(self, folders=self.folders - other.folders)

    @property
    def pieces(self) -> Counter[int | None]:
        """The number of data folders per month partition."""
        return Counter(map(_parse_partition_month, self.folders))

    @property
    def months(self) -> set[int | None]:
        """The month partitions that contain data."""
        return set(self.pieces)

    @property
    def paths(self) -> list[str]:
        """The data folder paths. They contain plain Parquet files that any tool can read."""
        return [self.table.folder / folder for folder in sorted(self.folders)]

    def has_reached(self, progress: ProgressMarker) -> bool:
        """Return whether the write identified by ``progress`` is already committed."""
        committed_position = self.progress.get(progress.source)
        return (
            committed_position is not None and committed_position >= progress.position
        )

    def only(self, months: Months | None) -> Self:
        """Prune the snapshot to ``months``; ``None`` keeps all partitions."""
        if months is None or not self.table.layout.month_of:
            return self
        return replace(
            self,
            folders=frozenset(
                f for f in self.folders if _parse_partition_month(f) in months
            ),
        )

    def read(self, months: Months | None = None) -> DataFrame:
        """Read the given ``months`` without listing files in other partitions."""
        spark = self.table.spark
        schema = self.table.layout.schema
        paths = self.only(months).paths
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )


class ParquetTable(Table):
    """A versioned Parquet table stored in a folder. It reads as empty until the first write."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout
        self._expected_version: int | None = None

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest by default. Version 0 is empty."""
        if version is None:
            version = self._last_finished(self._started_writes())
        if version == 0:
            return Snapshot(self, 0, frozenset(), {})
        manifest = json.loads(self.folder.read_text(f"{version:08d}/{_MANIFEST_FILE}"))
        return Snapshot(
            self, version, frozenset(manifest["folders"]), manifest["progress"]
        )

    def exists(self) -> bool:
        return self._last_finished(self._started_writes()) > 0

    def read(self, months: Months | None = None) -> DataFrame:
        return self.snapshot().read(months)

    def stream(self, **options: str) -> DataFrame:
        """Read the table's appends as a stream. Rows written by ``replace`` are excluded."""
        if not self.folder.renames_atomically:
            raise ValueError(
                f"a stream over {self.folder.path} would see unfinished writes"
            )
        reader = self.spark.readStream.schema(self.layout.schema).options(
            **ALL_FILES_OPTIONS | options
        )
        return reader.parquet(self.folder / f"[0-9]*/{_APPENDED}")

    def append(self, df: DataFrame, progress: ProgressMarker | None = None) -> int:
        """Append ``df``, unless ``progress`` identifies a replay, and return the row count."""
        return self._publish(df, _APPENDED, None, progress)

    def replace(
        self,
        df: DataFrame,
        months: Months | None = None,
        progress: ProgressMarker | None = None,
    ) -> int:
        """Overwrite the whole table, or only ``months``. ``df`` may be read from this table."""
        return self._publish(df, _REPLACED, months, progress)

    @contextmanager
    def undisturbed(self) -> Iterator[None]:
        self._expected_version = self._last_finished(self._started_writes())
        try:
            yield
        finally:
            self._expected_version = None

    def compact(self, max_folders: int = 1) -> Months:
        """Compact each month that spans more than ``max_folders`` folders; return those months."""
        with self.undisturbed():
            current = self.snapshot()
            months = [
                month for month, count in current.pieces.items() if count > max_folders
            ]
            if months:
                self.replace(current.read(months), months)
        return months

    def superseded_paths(self) -> list[str]:
        """List the folders referenced by earlier versions but not by the current one.

        A retention job may delete them once no running query or lagging stream reads them.
        """
        current = self.snapshot()
        versions = filter(self._is_finished, range(1, current.version))
        superseded = {
            name for n in versions for name in (self.snapshot(n) - current).folders
        }
        return [
            self.folder / name
            for name in sorted(superseded)
            if self.folder.exists(name)
        ]

    def set_aside_superseded(self) -> None:
        """Move superseded and uncommitted files out of the table's folder.

        Running queries and lagging streams lose access to them, but nothing is deleted; see
        ``Folder.set_aside``.
        """
        uncommitted = [
            f"{n:08d}" for n in self._started_writes() if not self._is_finished(n)
        ]
        temp_names = [
            name
            for name in self.folder.names(hidden=True)
            if name.startswith(_DRAFT_PREFIX)
        ]
        superseded = [
            path.removeprefix(self.folder / "") for path in self.superseded_paths()
        ]
        for name in [*uncommitted, *temp_names, *superseded]:
            self.folder.set_aside(name)

    def archive(self) -> "ParquetTable | None":
        if not self.folder.exists(_ARCHIVE_FOLDER):
            return None
        return ParquetTable(
            self.spark, self.folder.read_text(_ARCHIVE_FOLDER), self.layout
        )

    def archive_to(self, archive: "ParquetTable") -> None:
        """Register the table's only archive. ``values_of`` then includes the archived rows."""
        parent, name = archive.folder.split()
        if not self.folder.exists(_ARCHIVE_FOLDER):
            self.folder.publish_text(_ARCHIVE_FOLDER, parent / name)
        elif (
            registered_path := self.folder.read_text(_ARCHIVE_FOLDER)
        ) != parent / name:
            raise ValueError(f"{self.folder.path} is archived to {registered_path}")

    def values_of(self, column: str, keys_df: DataFrame | None = None) -> DataFrame:
        values_df = super().values_of(column)
        archive = self.archive()
        return values_df.union(archive.values_of(column)) if archive else values_df

    def write_files(self, df: DataFrame, path: str) -> int:
        """Write ``df`` to a new folder using the table's layout and return the row count."""
        observation = Observation()
        self.layout.writer(df, observation).parquet(path)
        return observation.get["rows"]

    def _started_writes(self) -> list[int]:
        names = self.folder.names()
        if not all(name.isdigit() for name in names):
            raise ValueError(
                f"{self.folder.path} holds something other than a ParquetTable"
            )
        return sorted(map(int, names))

    def _is_finished(self, version: int) -> bool:
        return self.folder.exists(f"{version:08d}/{_MANIFEST_FILE}")

    def _last_finished(self, versions: list[int]) -> int:
        return next(filter(self._is_finished, reversed(versions)), 0)

    def _publish(
        self,
        df: DataFrame,
        mode: str,
        months: Months | None,
        progress: ProgressMarker | None,
    ) -> int:
        versions = self._started_writes()
        current = self.snapshot(self._last_finished(versions))
        if progress and not progress.repeatable and current.has_reached(progress):
            return 0
        if self._expected_version not in (None, current.version):
            raise FileExistsError(
                f"another job has written to {self.folder.path}; run this again"
            )

        name = f"{max(versions, default=0) + 1:08d}"
        write_dir = (
            f"{_DRAFT_PREFIX}{uuid.uuid4().hex}"
            if self.folder.renames_atomically
            else name
        )
        row_count = self.write_files(df, self.folder / f"{write_dir}/{mode}")

        retained = current if mode == _APPENDED else current - current.only(months)
        added = {f"{name}/{mode}"}
        if self.layout.month_of:
            added = {
                f"{name}/{mode}/{month}"
                for month in self.folder.names(f"{write_dir}/{mode}")
            }
        positions = dict(retained.progress)
        if progress:
            previous_position = positions.pop(progress.source, progress.position)
            positions[progress.source] = max(previous_position, progress.position)
        manifest = {"folders": sorted(retained.folders | added), "progress": positions}
        self.folder.write_text(
            f"{write_dir}/{_MANIFEST_FILE}", json.dumps(manifest, indent=1)
        )
        if write_dir != name:
            self.folder.publish(write_dir, name)
        return row_count
