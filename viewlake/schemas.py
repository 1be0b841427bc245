"""Explicit schemas for the lake's input tables and layers.

Tables are always read with an explicit schema. With schema inference, a partition value such as
``20260130`` would be read as a number, and an all-null partition column would have no type.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from viewlake.feeds import SNAPSHOT_TABLES

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DAY = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
BINARY = BinaryType()
VARIANT = VariantType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a nullable schema from ``base_schemas``, then ``columns``. A duplicate name takes its last type."""
    types = {
        field.name: field.dataType
        for base_schema in base_schemas
        for field in base_schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def uniform_schema(names: tuple[str, ...], data_type: DataType) -> StructType:
    """Build a schema of nullable columns that all have the same type."""
    return schema(**dict.fromkeys(names, data_type))


LOG_SCHEMA = schema(
    topic=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    msg_timestamp=TIMESTAMP_NTZ,
    msg_key=BINARY,
    msg_value=BINARY,
    msg_headers=ArrayType(schema(key=STRING, value=BINARY)),
)
SAVED_OFFSETS_SCHEMA = schema(topic=STRING, msg_partition=INT, saved_text=STRING)

ENVELOPE_SCHEMA = schema(
    kafka_partition=INT,
    kafka_offset=LONG,
    kafka_timestamp=TIMESTAMP_NTZ,
    kafka_key=STRING,
)
INGEST_DATE_SCHEMA = schema(year=INT, month=INT, day=INT)

# The 17 web message fields stored in the bronze layer.
WEB_STRING_COLUMNS = (
    "report_type",
    "date",
    "pagePath",
    "pageTitle",
    "country",
    "city",
    "deviceCategory",
    "eventName",
    "source",
    "medium",
)
WEB_COUNT_COLUMNS = (
    "sessions",
    "screenPageViews",
    "activeUsers",
    "newUsers",
    "eventCount",
)
WEB_RATE_COLUMNS = ("bounceRate", "averageSessionDuration")
WEB_METRIC_COLUMNS = WEB_COUNT_COLUMNS + WEB_RATE_COLUMNS
WEB_PAYLOAD_SCHEMA = schema(
    uniform_schema(WEB_STRING_COLUMNS, STRING),
    uniform_schema(WEB_COUNT_COLUMNS, LONG),
    uniform_schema(WEB_RATE_COLUMNS, DOUBLE),
)

WEB_BRONZE_SCHEMA = schema(
    ENVELOPE_SCHEMA,
    schema(ingested_at=TIMESTAMP_NTZ),
    WEB_PAYLOAD_SCHEMA,
    INGEST_DATE_SCHEMA,
)
WEB_DERIVED_SCHEMA = schema(
    device_category_fr=STRING,
    is_new_user=BOOLEAN,
    bounce_rate_pct=DOUBLE,
    avg_session_duration_min=DOUBLE,
)
# A silver report line with the Kafka timestamp, partition and offset of its source message.
WEB_REPORT_LINE_SCHEMA = schema(
    uniform_schema(WEB_STRING_COLUMNS, STRING),
    uniform_schema(WEB_METRIC_COLUMNS, DOUBLE),
    WEB_DERIVED_SCHEMA,
    kafka_timestamp=TIMESTAMP_NTZ,
    kafka_partition=INT,
    kafka_offset=LONG,
)
WEB_SILVER_SCHEMA = schema(
    WEB_REPORT_LINE_SCHEMA,
    schema(kafka_key=STRING, ingested_at=TIMESTAMP_NTZ),
    INGEST_DATE_SCHEMA,
    transformed_at=TIMESTAMP_NTZ,
)

VOD_BRONZE_SCHEMA = schema(
    schema(table_name=STRING),
    ENVELOPE_SCHEMA,
    schema(raw_json=STRING, ingested_at=TIMESTAMP_NTZ),
    INGEST_DATE_SCHEMA,
)

WATCHINGS_SCHEMA = schema(
    id=LONG,
    user_id=LONG,
    content_id=LONG,
    device_id=LONG,
    device_type=STRING,
    origin=STRING,
    watched_s=INT,
    progress_pct=DecimalType(5, 2),
    created_at=TIMESTAMP_NTZ,
)
SUBSCRIPTION_TERMS_SCHEMA = schema(
    id=LONG,
    user_id=LONG,
    subscription_id=LONG,
    previous_id=LONG,
    amount=DecimalType(10, 2),
    auto_renew=BOOLEAN,
    start_date=DAY,
    end_date=DAY,
    created_at=TIMESTAMP_NTZ,
)

_RESPONSE_VALUES_SCHEMA = uniform_schema(
    ("dimension_values", "metric_values"), ArrayType(STRING)
)

INPUT_TABLE_SCHEMAS = {
    "web_log": LOG_SCHEMA,
    "vod_log": LOG_SCHEMA,
    "saved_offsets": SAVED_OFFSETS_SCHEMA,
    "landed_files": schema(
        file_path=STRING, size_bytes=LONG, modified_at=TIMESTAMP_NTZ
    ),
    "web_bronze": WEB_BRONZE_SCHEMA,
    "report_rows": schema(
        schema(poll_id=LONG, report=STRING, row_no=INT, fetched_at=TIMESTAMP_NTZ),
        _RESPONSE_VALUES_SCHEMA,
    ),
    "history_rows": schema(schema(row_id=LONG), _RESPONSE_VALUES_SCHEMA),
    "vod_watchings": WATCHINGS_SCHEMA,
    "vod_user_subscriptions": SUBSCRIPTION_TERMS_SCHEMA,
    "vod_users": schema(
        id=LONG,
        email=STRING,
        display_name=STRING,
        country=STRING,
        birth_date=DAY,
        is_verified=BOOLEAN,
        created_at=TIMESTAMP_NTZ,
    ),
    "vod_contents": schema(
        id=LONG,
        program_id=LONG,
        category_id=LONG,
        episode_no=INT,
        title=STRING,
        slug=STRING,
        kind=STRING,
        duration_s=INT,
        is_premium=BOOLEAN,
        synopsis=STRING,
        created_at=TIMESTAMP_NTZ,
    ),
    "vod_category_category": schema(
        child_id=LONG, parent_id=LONG, created_at=TIMESTAMP_NTZ
    ),
    "vod_bronze": VOD_BRONZE_SCHEMA,
}
INPUT_TABLE_SCHEMAS |= {
    f"snapshot_{table}": schema(INPUT_TABLE_SCHEMAS[f"vod_{table}"], snapshot_date=DAY)
    for table in SNAPSHOT_TABLES
}
