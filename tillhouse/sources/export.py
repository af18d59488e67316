"""Plain Parquet exports that external tools can read without this library."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.files import Folder
from tillhouse.sources.table import cast_to_schema

_SOURCE_VERSION = "_source_version"


class ParquetExport:
    """A Parquet folder containing only the files of the latest export."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def read(self) -> DataFrame:
        """Read the export as a DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.folder.path)

    def source_version(self) -> int:
        """Return the source version the export was built from, or 0 if unknown."""
        has_version = self.folder.exists(_SOURCE_VERSION)
        return int(self.folder.read_text(_SOURCE_VERSION)) if has_version else 0

    def replace(self, df: DataFrame, source_version: int = 0) -> None:
        """Overwrite the export with ``df``, which may itself read from the export.

        Data is written to a temporary sibling folder, so a failed write leaves the export intact.
        Two renames then swap the folders. The previous export is kept; see ``Folder.set_aside``.
        """
        # Numbered folders belong to a ParquetTable, and names containing "=" are partitions.
        names = self.folder.names()
        if not all(
            name.endswith(".parquet") or name.isdigit() or "=" in name for name in names
        ):
            raise ValueError(f"{self.folder.path} holds something other than an export")
        parent, name = self.folder.split()
        temp_name = f"_{name}.draft-{uuid.uuid4().hex}"
        cast_to_schema(df, self.schema).write.parquet(parent / temp_name)
        parent.write_text(f"{temp_name}/{_SOURCE_VERSION}", str(source_version))
        if self.folder.exists():
            self.folder.set_aside()
        parent.publish(temp_name, name)
