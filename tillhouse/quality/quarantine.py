"""Quarantine data that the ingest and the fact load would otherwise silently drop."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from tillhouse import schemas
from tillhouse.sources.csv import STANDARD, CsvFormat, split_lines
from tillhouse.sources.table import TableLayout

MALFORMED_RECORDS_LAYOUT = TableLayout(schemas.MALFORMED_RECORD)
REJECTED_LINES_LAYOUT = TableLayout(schemas.REJECTED_LINE)


def _first_reason(conditions: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(condition, reason) for reason, condition in conditions.items())
    )


def find_malformed_records(
    lines: DataFrame, csv_format: CsvFormat = STANDARD
) -> DataFrame:
    """Return the numbered CSV lines that would be dropped or lose a value, with the ``reason``."""
    parse_failures = {
        f"bad_{name}": isnotnull(name) & parsed_value.isNull()
        for name, parsed_value in csv_format.typed_cells().items()
    }
    reason = _first_reason(
        {
            "field_count": col("misshapen"),
            "no_invoice": isnull("invoice_no"),
            **parse_failures,
        }
    )
    flagged_lines = split_lines(lines, csv_format).withColumn("reason", reason)
    return flagged_lines.filter("reason IS NOT NULL").select(
        schemas.MALFORMED_RECORD.names
    )


def find_rejected_lines(staged: DataFrame) -> DataFrame:
    """Return the staged lines that are not valid sales, with the rejection ``reason``."""
    reason = _first_reason(
        {
            "null_quantity": isnull("quantity"),
            "negative_quantity": col("quantity") < 0,
            "null_price": isnull("unit_price"),
            "negative_price": col("unit_price") < 0,
        }
    )
    return staged.withColumn("reason", reason).filter("reason IS NOT NULL")
