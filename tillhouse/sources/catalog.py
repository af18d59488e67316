"""Tables registered in a Spark catalog for access from SQL and BI tools."""

from pyspark.sql import DataFrame, Observation, SparkSession

from tillhouse.sources.parquet import ParquetTable, ProgressMarker, Snapshot
from tillhouse.sources.table import MONTH_COLUMN, TableLayout, Months, Table, in_months

_VERSION_PROPERTY = "tillhouse.version"


class CatalogTable(Table):
    """A named table in the session catalog or an installed connector's catalog.

    ``options`` are passed to the writer; ``path`` sets an external location for the data files.
    Whether appends are atomic depends on ``table_format``.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        layout: TableLayout,
        table_format: str = "parquet",
        **options: str,
    ):
        self.spark = spark
        self.name = name
        self.layout = layout
        self.table_format = table_format
        self.options = options

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self, months: Months | None = None) -> DataFrame:
        df = self.spark.table(self.name)
        if months is None or not self.layout.month_of:
            return df
        return df.filter(in_months(months))

    def append(self, df: DataFrame) -> int:
        write_metrics = Observation()
        writer = self.layout.writer(df, write_metrics)
        writer.saveAsTable(self.name, self.table_format, "append", **self.options)
        # Streaming writes use a separate session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)
        return write_metrics.get["rows"]


class ExternalParquetTable(ParquetTable):
    """A ``ParquetTable`` registered in the session catalog as the external table ``name``.

    Each data folder is a partition, keyed by ``yyyymm`` for monthly tables (0 for null dates) and
    ``piece``, the folder's index within its month. SQL filters on month can thus prune partitions.
    The catalog is synced after every write. If a job stops in between, opening the table syncs it.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout, name: str):
        super().__init__(spark, path, layout)
        self.name = name
        parent, folder_name = self.folder.split()
        self._location = parent / folder_name
        self._keys = [MONTH_COLUMN, "piece"] if layout.month_of else ["piece"]
        columns = ", ".join(
            [layout.schema.toDDL(), *(f"{key} INT" for key in self._keys)]
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(self._keys)}) LOCATION {self._literal('')} "
            f"TBLPROPERTIES ('{_VERSION_PROPERTY}' = '0')"
        )
        self._update_listing()

    def _publish(
        self,
        df: DataFrame,
        kind: str,
        months: Months | None,
        progress: ProgressMarker | None,
    ) -> int:
        row_count = super()._publish(df, kind, months, progress)
        self._update_listing()
        return row_count

    def _update_listing(self) -> None:
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        current = self.snapshot()
        if (
            not 0
            <= (catalog_version := int(properties.get(_VERSION_PROPERTY, -1)))
            <= current.version
        ):
            raise ValueError(f"the name {self.name} belongs to another table")
        if catalog_version == current.version:
            return
        target = self._partitions(current)
        previous = self._partitions(self.snapshot(catalog_version))
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        registered = {
            f"PARTITION ({row[0].replace('/', ', ')})" for row in partition_rows
        }
        changes = [f"DROP {spec}" for spec in registered - target.keys()]
        changes += [
            f"{spec} SET LOCATION {target[spec]}"
            for spec in registered & target.keys()
            if target[spec] != previous.get(spec)
        ]
        if missing := target.keys() - registered:
            changes.append(
                "ADD " + " ".join(f"{spec} LOCATION {target[spec]}" for spec in missing)
            )
        for change in [
            *changes,
            f"SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{current.version}')",
        ]:
            self.spark.sql(f"ALTER TABLE {self.name} {change}")

    def _partitions(self, snapshot: Snapshot) -> dict[str, str]:
        """Map each partition spec in a snapshot to its location, both as SQL fragments."""
        partitions = {}
        for month in snapshot.months:
            prefix = f"{MONTH_COLUMN}={month or 0}, " if self.layout.month_of else ""
            for piece, folder in enumerate(sorted(snapshot.only([month]).folders)):
                partitions[f"PARTITION ({prefix}piece={piece})"] = self._literal(folder)
        return partitions

    def _literal(self, folder: str) -> str:
        path = f"{self._location}/{folder}"
        return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
