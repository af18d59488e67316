"""Helpers for building and inspecting small test DataFrames. All values are synthetic."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.plans.facts import to_sales
from tillhouse.schemas import STAGED_LINE_WITH_PATH

_LINE_DEFAULTS = {
    "stock_code": "A",
    "description": "MUG",
    "quantity": 1,
    "unit_price": 1.0,
    "customer_id": 1,
    "country": "UK",
    "file_path": None,
}


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_line(
    invoice_no: str | None,
    sold_at: str | None,
    loaded_at: str = "2012-01-01",
    **overrides,
) -> tuple:
    """Build a staged line with quantity 1 and unit price 1, unless set in ``overrides``."""
    row = _LINE_DEFAULTS | overrides
    row["invoice_no"] = invoice_no
    row["invoice_date"] = sold_at and datetime.fromisoformat(sold_at)
    row["ingested_at"] = datetime.fromisoformat(loaded_at)
    return tuple(row[name] for name in STAGED_LINE_WITH_PATH.names)


def make_staged_df(spark: SparkSession, *lines: tuple) -> DataFrame:
    return make_df(spark, STAGED_LINE_WITH_PATH, list(lines))


def make_sales_df(spark: SparkSession, *lines: tuple) -> DataFrame:
    return to_sales(make_staged_df(spark, *lines))


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count rows by ``columns`` (default: all). Keys are tuples, or scalars for a single column."""
    rows = df.select(*(columns or df.columns)).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def collect_unique_rows(df: DataFrame) -> set:
    """Collect the rows into a set, asserting that there are no duplicates."""
    row_counts = count_rows_by(df)
    assert set(row_counts.values()) <= {1}
    return set(row_counts)


def write_csv(path: Path, *records: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in ("any,header", *records)), encoding="utf-8"
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is final once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
