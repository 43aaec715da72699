"""Explicit schemas for the inputs and published outputs. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(12, 2)
# Amounts parsed from text use extra precision so out-of-range values can be loaded and reported.
PARSED_PRICE = DecimalType(18, 2)
MONEY = DecimalType(38, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of `schema` with the given columns appended."""
    return StructType(schema.fields + columns(**types).fields)


ITEM = columns(sku=STRING, qty=LONG, unit_price=PRICE)
ORDER_HEADER = columns(
    order_id=STRING,
    customer_id=STRING,
    channel=STRING,
    created_at=STRING,
    payment_status=STRING,
)
ORDER_FEED = extend_schema(
    ORDER_HEADER, items=ArrayType(ITEM), batch_date=DATE, order_pos=LONG
)
CUSTOMERS = columns(
    customer_id=STRING,
    first_name=STRING,
    last_name=STRING,
    email=STRING,
    city=STRING,
    is_active=BOOLEAN,
)
CUSTOMER_SNAPSHOTS = extend_schema(CUSTOMERS, snapshot_date=DATE, row_pos=LONG)
REFUNDS = columns(
    refund_id=STRING,
    order_id=STRING,
    amount=PRICE,
    reason=STRING,
    created_at=TIMESTAMP_NTZ,
)
REFUND_REVIEWS = columns(
    review_id=LONG, customer_id=STRING, reviewed_on=DATE, is_abuse=BOOLEAN
)
TEXT_FILES = columns(path=STRING, content=STRING)
DUMP_LINES = columns(path=STRING, line_no=LONG, line_text=STRING)

REJECTED_ITEMS = columns(
    batch_date=DATE,
    sku=STRING,
    qty=LONG,
    unit_price=MONEY,
    order_id=STRING,
    customer_id=STRING,
    channel=STRING,
    created_at=TIMESTAMP_NTZ,
    payment_status=STRING,
)
ORDERS_CLEAN = columns(
    batch_date=DATE,
    order_id=STRING,
    gross_revenue=MONEY,
    customer_id=STRING,
    channel=STRING,
    city=STRING,
    created_at=TIMESTAMP_NTZ,
    refunds_amount=MONEY,
    net_revenue=MONEY,
    date=DATE,
    items_sold=LONG,
)
DAILY_CITY_SALES = columns(
    batch_date=DATE,
    date=DATE,
    city=STRING,
    channel=STRING,
    orders_count=LONG,
    unique_customers=LONG,
    items_sold=LONG,
    gross_revenue_eur=MONEY,
    refunds_eur=MONEY,
    net_revenue_eur=MONEY,
)
