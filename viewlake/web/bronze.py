"""Web bronze table: parse messages with a fixed schema and maintain the table's partitions."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    lit,
    trim,
    when,
)

from viewlake.functions.payloads import parse_json_object
from viewlake.functions.text import utf8_text
from viewlake.functions.times import (
    to_calendar_date,
    hour_of,
    parse_iso_time,
    seconds_between,
)
from viewlake.logs import replays
from viewlake.schemas import (
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    WEB_BRONZE_SCHEMA,
    WEB_PAYLOAD_SCHEMA,
    schema,
)
from viewlake.sinks.table import Table
from viewlake.sources.log import BRONZE_MESSAGE_ID_COLUMNS, envelope_columns, header

PARTITIONS = ("year", "month", "day", "report_type")
UNKNOWN_REPORT = "unknown"
# The log is polled every minute; a message that misses two polls counts as delayed.
ALLOWED_DELAY_SECONDS = 120

POLL_COLUMNS = schema(fetched_at=TIMESTAMP_NTZ, poll_id=LONG, row_no=INT)


@dataclass(frozen=True)
class ParseOptions:
    """Optional parsing adjustments. By default, the seventeen payload fields are read exactly as sent."""

    aliases: Mapping[str, str] = field(default_factory=dict)
    """Map of alternative JSON keys to payload fields, used as a fallback when the field is missing."""
    date_from_timestamp: bool = False
    """Derive a missing ``date`` from the ``timestamp`` field."""
    blank_as_unknown: bool = False
    """Treat a blank report type as ``unknown``, so that silver keeps the row."""
    keep_poll: bool = False
    """Add ``POLL_COLUMNS``, which identify the response row that produced each message."""


DEFAULT_PARSE_OPTIONS = ParseOptions()


def bronze_table(
    spark: SparkSession, path: str, options: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> Table:
    """Return the table of parsed web messages, partitioned by ingestion date and report type."""
    table_schema = (
        schema(WEB_BRONZE_SCHEMA, POLL_COLUMNS)
        if options.keep_poll
        else WEB_BRONZE_SCHEMA
    )
    return Table(spark, path, table_schema, PARTITIONS, free_text=("report_type",))


def parse_messages(
    messages: DataFrame, options: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> DataFrame:
    """Extract the envelope and web payload fields from a batch or stream of messages.

    No messages are rejected: a value that is not a JSON object yields null fields and report type ``unknown``.
    """
    extra_fields = {
        alias: WEB_PAYLOAD_SCHEMA[name].dataType
        for alias, name in options.aliases.items()
    }
    if options.date_from_timestamp or options.keep_poll:
        extra_fields["timestamp"] = STRING
    payload = col("sent")
    fetched_at = parse_iso_time(payload["timestamp"])

    fields = {name: payload[name] for name in WEB_PAYLOAD_SCHEMA.names}
    for alias, name in options.aliases.items():
        fields[name] = coalesce(fields[name], payload[alias])
    if options.date_from_timestamp:
        fields["date"] = coalesce(
            fields["date"], date_format(to_calendar_date(fetched_at), "yyyyMMdd")
        )
    if options.blank_as_unknown:
        fields["report_type"] = when(
            trim(fields["report_type"]) != "", fields["report_type"]
        )
    fields["report_type"] = coalesce(fields["report_type"], lit(UNKNOWN_REPORT))
    if options.keep_poll:
        fields["fetched_at"] = fetched_at
        fields["poll_id"] = header("poll_id").try_cast("bigint")
        fields["row_no"] = header("row_no").try_cast("int")

    parsed_df = messages.withColumn(
        "sent",
        parse_json_object(
            utf8_text("msg_value"), schema(WEB_PAYLOAD_SCHEMA, **extra_fields)
        ),
    )
    return parsed_df.select(
        *envelope_columns(), *(value.alias(name) for name, value in fields.items())
    )


def compact(bronze: DataFrame, path: str) -> DataFrame:
    """Deduplicate replayed bronze messages, write the result to a new ``path`` and read it back.

    Empty and null report types share a partition, so an empty report type is read back as null.
    """
    return replays.compact(
        bronze, BRONZE_MESSAGE_ID_COLUMNS, bronze_table(bronze.sparkSession, path)
    )


def partition_inventory(bronze: DataFrame) -> DataFrame:
    """Summarize each partition: row count, distinct messages, time range and rows ingested after their send date."""
    return bronze.groupBy(*PARTITIONS).agg(
        count("*").alias("row_count"),
        count_distinct(*BRONZE_MESSAGE_ID_COLUMNS).alias("messages"),
        F.min("kafka_timestamp").alias("first_message_at"),
        F.max("kafka_timestamp").alias("last_message_at"),
        count_if(
            to_calendar_date("ingested_at") > to_calendar_date("kafka_timestamp")
        ).alias("late_rows"),
    )


def landing_delay(
    bronze: DataFrame, max_delay_seconds: int = ALLOWED_DELAY_SECONDS
) -> DataFrame:
    """Compute the latency to first ingestion and the number of delayed messages, grouped by the hour sent."""
    delay_seconds = seconds_between(col("kafka_timestamp"), col("landed_at")).cast(
        "double"
    )
    return (
        bronze.groupBy(*BRONZE_MESSAGE_ID_COLUMNS)
        .agg(F.min("ingested_at").alias("landed_at"))
        .groupBy(hour_of("kafka_timestamp").alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count_if(delay_seconds > max_delay_seconds).alias("delayed_messages"),
            avg(delay_seconds).alias("avg_delay_s"),
            F.max(delay_seconds).alias("max_delay_s"),
        )
    )
