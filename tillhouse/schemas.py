"""Schema definitions for all tables.

Timestamps are UTC and stored as TIMESTAMP_NTZ, so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


def _schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# The fields of a raw CSV record, in file order.
RAW_LINE = _schema(
    invoice_no=_TEXT,
    stock_code=_TEXT,
    description=_TEXT,
    quantity=_INT,
    invoice_date=_TIMESTAMP,
    unit_price=_DOUBLE,
    customer_id=_BIGINT,
    country=_TEXT,
)
STAGED_LINE = _schema(*RAW_LINE, ingested_at=_TIMESTAMP)
STAGED_LINE_WITH_PATH = _schema(*STAGED_LINE, file_path=_TEXT)

# The star schema. Each dimension row keeps the timestamps of its source line.
SALE = _schema(
    invoice_no=_TEXT,
    customer_id=_BIGINT,
    stock_code=_TEXT,
    invoice_date=_TIMESTAMP,
    sale_date=_DATE,
    quantity=_INT,
    unit_price=_DOUBLE,
    amount=_DOUBLE,
)
CUSTOMER = _schema(
    customer_id=_BIGINT,
    customer_country=_TEXT,
    ingested_at=_TIMESTAMP,
    invoice_date=_TIMESTAMP,
)
PRODUCT = _schema(
    stock_code=_TEXT,
    product_desc=_TEXT,
    ingested_at=_TIMESTAMP,
    invoice_date=_TIMESTAMP,
)
CALENDAR_DAY = _schema(cal_date=_DATE)

# Aggregates of the fact table.
DAILY_REVENUE = _schema(sale_date=_DATE, revenue=_DOUBLE)
HOURLY_REVENUE = _schema(
    hour_start=_TIMESTAMP, customer_country=_TEXT, line_count=_BIGINT, revenue=_DOUBLE
)
INVOICE_TOTAL = _schema(
    customer_id=_BIGINT, invoice_no=_TEXT, invoice_date=_TIMESTAMP, amount=_DOUBLE
)
RFM = _schema(
    customer_id=_BIGINT, recency_days=_INT, frequency=_BIGINT, monetary=_DOUBLE
)
REFRESHABLE_RFM = _schema(*RFM, last_purchase=_TIMESTAMP)
RFM_SNAPSHOT = _schema(StructField("snapshot_date", _DATE), *RFM)

# Data quality reports.
MALFORMED_RECORD = _schema(
    file_path=_TEXT, line_no=_BIGINT, line_text=_TEXT, reason=_TEXT
)
REJECTED_LINE = _schema(*STAGED_LINE, reason=_TEXT)
REJECTED_FILE = _schema(
    file_path=_TEXT,
    record_count=_BIGINT,
    null_invoice=_BIGINT,
    neg_qty=_BIGINT,
    neg_price=_BIGINT,
)
QUALITY_GATE_RESULT = _schema(
    folder=_TEXT,
    record_count=_BIGINT,
    null_invoice=_BIGINT,
    neg_qty=_BIGINT,
    neg_price=_BIGINT,
    accepted=_BOOLEAN,
    appended=_BIGINT,
)
LOAD_VIOLATIONS = _schema(
    ingested_at=_TIMESTAMP,
    line_count=_BIGINT,
    null_invoice=_BIGINT,
    null_customer=_BIGINT,
    neg_qty=_BIGINT,
    neg_price=_BIGINT,
    no_negatives=_BOOLEAN,
)

# Extracts from other systems.
LANDING_LINE = _schema(
    file_path=_TEXT, line_no=_BIGINT, arrived_at=_TIMESTAMP, line_text=_TEXT
)
CUSTOMER_INSERT = _schema(
    customer_id=_BIGINT, customer_country=_TEXT, loaded_at=_TIMESTAMP
)
PRODUCT_INSERT = _schema(stock_code=_TEXT, product_desc=_TEXT, loaded_at=_TIMESTAMP)
QUALITY_RULE = _schema(
    rule_id=_BIGINT,
    suite_name=_TEXT,
    rule_type=_TEXT,
    checked_column=_TEXT,
    min_value=_DOUBLE,
    max_value=_DOUBLE,
    mostly=_DOUBLE,
    type_name=_TEXT,
)
