"""Schemas for the order feed and the tables derived from it.

Timestamps have no time zone (TIMESTAMP_NTZ), so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(38, 2)

CORRUPT_RECORD = "_corrupt_record"
INGESTION_DATE = "_ingestion_date"

# Identifies the micro-batch that appended a row. Only present in tables written by streams.
LOAD_ID = "_load_id"


def make_fields(**types: DataType) -> list[StructField]:
    """Build nullable fields in the order given."""
    return [StructField(name, data_type) for name, data_type in types.items()]


def select_fields(schema: StructType, *names: str) -> list[StructField]:
    """Return the named fields of `schema` in the order given."""
    return [schema[name] for name in names]


# Columns of a source order file, in header order.
ORDER_FEED = StructType(
    make_fields(
        order_id=STRING,
        customer_id=STRING,
        product_id=STRING,
        order_amount=DOUBLE,
        order_status=STRING,
        order_date=TIMESTAMP,
        region=STRING,
    )
)

# Lineage metadata: the source and ingestion time of each row.
LINEAGE = StructType(
    make_fields(
        _source_system=STRING,
        _ingestion_timestamp=TIMESTAMP,
        _ingestion_date=DATE,
        _source_file=STRING,
    )
)


def build_bronze_schema(feed_schema: StructType) -> StructType:
    """Build the bronze table schema for CSV files with the columns of `feed_schema`."""
    return StructType([*feed_schema, StructField(CORRUPT_RECORD, STRING), *LINEAGE])


# `seq` is the arrival sequence number; rows with the same value are duplicates.
BRONZE_ORDERS = StructType([*make_fields(seq=LONG), *build_bronze_schema(ORDER_FEED)])

SILVER_ORDERS = StructType(
    [
        *make_fields(seq=LONG),
        *ORDER_FEED,
        *LINEAGE,
        *make_fields(_dq_amount_valid=BOOLEAN, _silver_processed_at=TIMESTAMP),
    ]
)

CUSTOMER = StructType(
    make_fields(customer_id=STRING, customer_name=STRING, city=STRING, segment=STRING)
)

# SCD Type 2 validity interval: `valid_from` is inclusive and `valid_to` is exclusive.
VALIDITY = StructType(make_fields(valid_from=DATE, valid_to=DATE, is_current=BOOLEAN))

CUSTOMER_DIMENSION = StructType(
    [*CUSTOMER, *VALIDITY, *make_fields(_scd_updated_at=TIMESTAMP)]
)

CUSTOMER_UPDATES = StructType(
    [
        *make_fields(seq=LONG),
        *CUSTOMER,
        *make_fields(effective_date=DATE, received_at=TIMESTAMP),
    ]
)

CUSTOMER_SNAPSHOT = StructType(
    [*make_fields(seq=LONG), *CUSTOMER, *make_fields(snapshot_date=DATE)]
)

LANDING_FILES = StructType(
    make_fields(
        file_name=STRING, source_system=STRING, arrived_at=TIMESTAMP, header=STRING
    )
)

LANDING_LINES = StructType(make_fields(seq=LONG, file_name=STRING, line=STRING))

AMOUNT_REVIEWS = StructType(
    make_fields(order_id=STRING, reviewed_on=DATE, is_wrong=BOOLEAN)
)

QUALITY_RULES = StructType(
    make_fields(
        rule_id=LONG,
        table_name=STRING,
        check_type=STRING,
        column_name=STRING,
        severity=STRING,
        allowed_values=ArrayType(STRING),
    )
)
