"""Customer and product dimensions (SCD Type 1): one row per key with its latest attribute."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, lit, when

from tillhouse import schemas
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import latest
from tillhouse.sources.parquet import ParquetTable, ProgressMarker
from tillhouse.sources.table import TableLayout


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension derived from staged lines.

    Each row stores its source line's ``ingested_at`` and ``invoice_date``, so later merges can
    determine which record is newer.

    Attributes:
        layout: The layout of the dimension table.
        key: The natural key column.
        attribute: The descriptive attribute column.
        source: The staging column that populates ``attribute``.
        has_null_member: Whether lines with a null key get their own dimension member.
    """

    layout: TableLayout
    key: str
    attribute: str
    source: str
    has_null_member: bool

    def from_inserts(self, inserts: DataFrame) -> DataFrame:
        """Deduplicate an insert log, keeping the latest record per key by ``loaded_at``."""
        return latest(inserts, [self.key], ["loaded_at", self.attribute]).selectExpr(
            self.key,
            self.attribute,
            "loaded_at AS ingested_at",
            "CAST(NULL AS timestamp_ntz) AS invoice_date",
        )

    def merge(
        self, current: DataFrame, lines: DataFrame, override: bool = True
    ) -> DataFrame:
        """Merge staged lines, including invalid sales, into the ``current`` dimension.

        The latest line per key is chosen by ingestion time, then event time, then attribute, with
        nulls lowest. With ``override``, it always replaces the current row (last write wins).
        Otherwise it must be newer than the current row, which handles out-of-order data.
        """
        if not self.has_null_member:
            lines = lines.filter(isnotnull(self.key))
        # A max over strings needs a sort aggregate, so reduce the rows with a hash aggregate first.
        grouped = lines.groupBy(
            self.key, col(self.source).alias(self.attribute), "ingested_at"
        )
        updates = grouped.agg(F.max("invoice_date").alias("invoice_date"))
        candidates = current.withColumn("overrides", lit(False)).unionByName(
            updates.withColumn("overrides", lit(override))
        )
        order_by = ["overrides", "ingested_at", "invoice_date", self.attribute]
        return latest(candidates, [self.key], order_by).select(current.columns)

    def upsert(
        self,
        table: ParquetTable,
        lines: DataFrame,
        override: bool = True,
        progress: ProgressMarker | None = None,
    ) -> None:
        """Atomically upsert ``lines`` into ``table``. A failed write leaves the table unchanged.

        If the table has already committed the ``progress`` marker, the lines are not read again.
        """
        table.replace(self.merge(table.read(), lines, override), progress=progress)

    def changes(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Label each row of ``after`` with an ``outcome``: inserted, updated or unchanged."""
        previous = before.selectExpr(
            self.key, f"{self.attribute} AS earlier", "true AS was_stored"
        )
        outcome = (
            when(isnull("was_stored"), "inserted")
            .when(equal_null(self.attribute, "earlier"), "unchanged")
            .otherwise("updated")
        )
        return lookup(after, previous, [self.key]).select(
            self.key, self.attribute, outcome.alias("outcome")
        )

    def attach(self, df: DataFrame, dimension_df: DataFrame) -> DataFrame:
        """Enrich ``df`` with the dimension attribute, which is null for unmatched keys."""
        return lookup(df, dimension_df.select(self.key, self.attribute), [self.key])


CUSTOMER_DIMENSION = Dimension(
    TableLayout(schemas.CUSTOMER, sort_by=("customer_id",)),
    key="customer_id",
    attribute="customer_country",
    source="country",
    has_null_member=False,
)
PRODUCT_DIMENSION = Dimension(
    TableLayout(schemas.PRODUCT, sort_by=("stock_code",)),
    key="stock_code",
    attribute="product_desc",
    source="description",
    has_null_member=True,
)
