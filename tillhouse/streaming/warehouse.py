"""Load the star schema from a stream of staged lines, which may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.plans.dimensions import CUSTOMER_DIMENSION, PRODUCT_DIMENSION
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.parquet import ProgressMarker
from tillhouse.streaming.runner import for_each_batch


def stream_to_warehouse(
    lines_df: DataFrame, warehouse: Warehouse, checkpoint: str, defaults: bool = False
) -> DataStreamWriter:
    """Load every batch into the fact table, the dimensions and the rollup.

    Lines are not deduplicated across batches. A replayed batch is detected by its batch ID. Lines
    already loaded by ``load_star`` are skipped, so the stream can continue from a backfill.
    After a takeover, a restatement, a selective load or another stream, a new stream fails until
    a full load has recorded the fact table's contents. See ``Warehouse.load`` for ``defaults``.
    """
    return for_each_batch(
        lines_df, checkpoint, partial(warehouse.load_batch, defaults=defaults)
    )


def stream_to_dimensions(
    lines_df: DataFrame, warehouse: Warehouse, checkpoint: str
) -> DataStreamWriter:
    """Upsert only the customer and product dimensions. Late lines never overwrite newer values."""

    def upsert_batch(batch_df: DataFrame, _: ProgressMarker) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: CUSTOMER_DIMENSION.upsert(
                warehouse.customers, batch_df, override=False
            ),
            lambda: PRODUCT_DIMENSION.upsert(
                warehouse.products, batch_df, override=False
            ),
        )

    return for_each_batch(
        lines_df.drop("invoice_no", "quantity", "unit_price"), checkpoint, upsert_batch
    )
