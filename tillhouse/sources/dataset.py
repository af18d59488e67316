"""Parquet extracts: a point-in-time snapshot of a retailer's raw files, staging and warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas

EXTRACTS = {
    "landing_lines": schemas.LANDING_LINE,
    "uploaded_lines": schemas.LANDING_LINE,
    "staged_lines": schemas.STAGED_LINE,
    "stored_facts": schemas.SALE,
    "stored_customers": schemas.CUSTOMER_INSERT,
    "stored_products": schemas.PRODUCT_INSERT,
    "stored_dates": schemas.CALENDAR_DAY,
    "quality_rules": schemas.QUALITY_RULE,
}


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(EXTRACTS[name]).parquet(f"{data_dir}/{name}.parquet")
