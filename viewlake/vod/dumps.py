"""Change history, payload profiling and typed playbacks, built from the JSON dump rows on the VOD log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, when
from pyspark.sql.types import MapType, StructType

from viewlake.feeds import VOD_TOPIC_TABLES
from viewlake.functions.payloads import (
    JSON_OBJECT_SCHEMA,
    get_json_field_types,
    parse_json_object,
)
from viewlake.functions.text import device_label, map_text_values, utf8_text
from viewlake.functions.times import parse_iso_time, format_year_month
from viewlake.operators.joins import lookup
from viewlake.operators.ordered import collapse_runs
from viewlake.operators.ranking import latest_per_key
from viewlake.runs import report
from viewlake.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ, schema
from viewlake.scratch import materialize, materialized
from viewlake.sinks.table import Table, overwrite_and_read
from viewlake.sources.log import (
    MESSAGE_ID_COLUMNS,
    MESSAGE_ORDER_COLUMNS,
    count_distinct_messages,
    is_empty_value,
    messages_by,
    deduplicate_messages,
)

WATCHINGS_TOPIC = "vod-watchings"
# Category links have no id, so the message keys on their topic do not identify a row.
KEYED_TOPICS = tuple(topic for topic in VOD_TOPIC_TABLES if topic != "vod-categories")
RECORD_KEY_COLUMNS = ("table_name", "record_key")

_WATCHING_NUMERIC_SCHEMA = schema(
    id=LONG, user_id=LONG, content_id=LONG, watched_s=LONG, progress_pct=DOUBLE
)
_WATCHINGS_SILVER_SCHEMA = schema(
    _WATCHING_NUMERIC_SCHEMA,
    device_category_fr=STRING,
    created_at=TIMESTAMP_NTZ,
    period=STRING,
)
_QUARANTINE_SCHEMA = schema(
    msg_partition=INT,
    msg_offset=LONG,
    msg_timestamp=TIMESTAMP_NTZ,
    raw_json=STRING,
    reason=STRING,
)


def parse_json_objects(
    messages: DataFrame, payload_schema: StructType | MapType
) -> DataFrame:
    """Parse message values into ``sent`` using ``payload_schema``, keeping only well-formed JSON objects."""
    parsed = messages.withColumn(
        "sent", parse_json_object(utf8_text("msg_value"), payload_schema)
    )
    return parsed.filter(col("sent").isNotNull())


def extract_keyed_records(messages: DataFrame) -> DataFrame:
    """Return the messages that contain a database row identified by the message key. Supports batch and streaming."""
    keyed = messages.filter(
        col("topic").isin(*KEYED_TOPICS) & col("msg_key").isNotNull()
    )
    return parse_json_objects(keyed, schema(id=LONG)).select(
        *MESSAGE_ID_COLUMNS,
        "msg_timestamp",
        "msg_value",
        map_text_values(col("topic"), VOD_TOPIC_TABLES).alias("table_name"),
        utf8_text("msg_key").alias("record_key"),
        utf8_text("msg_value").alias("raw_json"),
    )


def change_history(messages: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each database row, with one version per run of byte-identical values.

    A version is valid from when it is first seen until the next version is first seen.
    """
    records = (
        extract_keyed_records(messages)
        .select(*RECORD_KEY_COLUMNS, *MESSAGE_ORDER_COLUMNS, "msg_value")
        .distinct()
    )
    versions = collapse_runs(
        records, RECORD_KEY_COLUMNS, MESSAGE_ORDER_COLUMNS, "msg_value"
    )
    return versions.select(
        *RECORD_KEY_COLUMNS,
        col("run_no").cast("int").alias("version_no"),
        utf8_text("msg_value").alias("raw_json"),
        col("run_rows").alias("sightings"),
        col("run_start.msg_timestamp").alias("valid_from"),
        col("next_start.msg_timestamp").alias("valid_to"),
        col("next_start").isNull().alias("is_current"),
    )


def build_change_history(messages: DataFrame, path: str) -> DataFrame:
    """Overwrite the change history at ``path``, partitioned by table name, and read it back."""
    return overwrite_and_read(change_history(messages), path, ("table_name",))


def profile_payloads(messages: DataFrame) -> DataFrame:
    """Return the message count, first and last seen times, and share of the topic per topic, field and JSON type.

    There are few distinct payload shapes, so messages are counted by shape and only the shapes are exploded.
    """
    with_shape = parse_json_objects(messages, JSON_OBJECT_SCHEMA).withColumn(
        "shape", get_json_field_types(col("sent"), utf8_text("msg_value"))
    )
    shape_stats = materialize(messages_by(with_shape, ["topic", "shape"]))
    field_stats = (
        shape_stats.select("*", inline("shape"))
        .groupBy("topic", "field", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    topic_totals = shape_stats.groupBy("topic").agg(F.sum("messages").alias("objects"))
    return (
        lookup(field_stats, topic_totals, ["topic"])
        .withColumn("share", expr("messages / objects"))
        .drop("objects")
    )


def validate_watchings(messages: DataFrame) -> DataFrame:
    """Parse playback messages into typed columns. Invalid rows get a rejection ``reason`` and keep ``raw_json``."""
    payload = col("sent")
    raw_json = utf8_text("msg_value")
    reason = (
        when(is_empty_value(), "empty")
        .when(payload.isNull(), "not_object")
        .when(payload["id"].isNull(), "bad_id")
        .when(col("created_at").isNull(), "bad_created_at")
    )
    return (
        messages.withColumn(
            "sent",
            parse_json_object(
                raw_json,
                schema(_WATCHING_NUMERIC_SCHEMA, device_type=STRING, created_at=STRING),
            ),
        )
        .withColumn("created_at", parse_iso_time(payload["created_at"]))
        .withColumn("reason", reason)
        .select(
            *MESSAGE_ID_COLUMNS,
            "msg_timestamp",
            "reason",
            when(col("reason").isNotNull(), raw_json).alias("raw_json"),
            "sent.id",
            "sent.user_id",
            "sent.content_id",
            when(payload["watched_s"] >= 0, payload["watched_s"]).alias("watched_s"),
            "sent.progress_pct",
            device_label(payload["device_type"]).alias("device_category_fr"),
            "created_at",
        )
    )


def build_watchings_silver(messages: DataFrame, location: str) -> DataFrame:
    """Overwrite ``<location>/silver`` with the latest valid message for each playback, and read it back.

    Invalid messages overwrite ``<location>/quarantine``. The JSON is parsed once for both outputs.
    """
    spark = messages.sparkSession
    silver = Table(spark, f"{location}/silver", _WATCHINGS_SILVER_SCHEMA, ("period",))
    quarantine = Table(spark, f"{location}/quarantine", _QUARANTINE_SCHEMA, ("reason",))
    with materialized(
        validate_watchings(messages.filter(col("topic") == WATCHINGS_TOPIC))
    ) as validated:
        invalid_count = quarantine.replace(
            deduplicate_messages(validated.filter(col("reason").isNotNull()))
        )["rows"]
        valid_messages = validated.filter(col("reason").isNull())
        latest = latest_per_key(valid_messages, ["id"], MESSAGE_ORDER_COLUMNS)
        playback_count = silver.replace(
            latest.withColumn("period", format_year_month("created_at"))
        )["rows"]
        valid_count = count_distinct_messages(valid_messages)
    report(
        "build_watchings_silver",
        {
            "valid": valid_count,
            "invalid": invalid_count,
            "superseded": valid_count - playback_count,
        },
    )
    return silver.read()
