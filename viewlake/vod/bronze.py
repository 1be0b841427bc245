"""VOD bronze tables, which store database dump rows as raw JSON."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewlake.feeds import VOD_TABLES, VOD_TOPIC_TABLES
from viewlake.functions.text import map_text_values, utf8_text
from viewlake.logs import replays
from viewlake.runs import TaskResult, report, run_concurrently
from viewlake.schemas import INGEST_DATE_SCHEMA, VOD_BRONZE_SCHEMA, schema
from viewlake.sinks.merge import MergeTable
from viewlake.sinks.table import JSON_TEXT_CODEC, Table
from viewlake.sources.log import BRONZE_MESSAGE_ID_COLUMNS, envelope_columns

PARTITION_COLUMNS = ("table_name", *INGEST_DATE_SCHEMA.names)
DEDUP_KEY = ("table_name", *BRONZE_MESSAGE_ID_COLUMNS)


def bronze_table(spark: SparkSession, path: str) -> Table:
    """Return the VOD bronze table, partitioned by ``table_name`` and ingestion date."""
    return Table(
        spark, path, VOD_BRONZE_SCHEMA, PARTITION_COLUMNS, compression=JSON_TEXT_CODEC
    )


def raw_rows(messages: DataFrame) -> DataFrame:
    """Select each message's table name, envelope and raw value. Nothing is parsed, so nothing is lost or rejected."""
    table_name = map_text_values(col("topic"), VOD_TOPIC_TABLES).alias("table_name")
    return messages.select(
        table_name, *envelope_columns(), utf8_text("msg_value").alias("raw_json")
    )


def bronze_merge_table(spark: SparkSession, path: str, table: str) -> MergeTable:
    """Return one bronze table for jobs that rewrite its daily partitions. Ingestion must be paused while they run."""
    table_path = bronze_table(spark, path).folder(table)
    return MergeTable(
        spark,
        table_path,
        VOD_BRONZE_SCHEMA[1:],
        PARTITION_COLUMNS[1:],
        compression=JSON_TEXT_CODEC,
    )


def compact(
    spark: SparkSession, path: str, tables: Sequence[str] = VOD_TABLES
) -> list[TaskResult]:
    """Rewrite each table to remove duplicates caused by replays. A failure in one table does not stop the others."""

    def compact_table(table: str) -> replays.CompactionResult:
        return replays.compact_in_place(
            bronze_merge_table(spark, path, table), BRONZE_MESSAGE_ID_COLUMNS
        )

    return report("compact_vod", run_concurrently(spark, tables, compact_table))


def read_compacted_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows with their duplicate statistics from the latest compaction (null for rows ingested since)."""
    return Table(
        spark,
        path,
        schema(VOD_BRONZE_SCHEMA, replays.COPY_STATS_SCHEMA),
        PARTITION_COLUMNS,
    ).read()


def bronze_to_messages(bronze: DataFrame) -> DataFrame:
    """Convert bronze rows back to messages, so that log-based jobs can process data past the log's retention."""
    topic_by_table = {table: topic for topic, table in VOD_TOPIC_TABLES.items()}
    return bronze.select(
        map_text_values(col("table_name"), topic_by_table).alias("topic"),
        col("kafka_partition").alias("msg_partition"),
        col("kafka_offset").alias("msg_offset"),
        col("kafka_timestamp").alias("msg_timestamp"),
        col("kafka_key").cast("binary").alias("msg_key"),
        col("raw_json").cast("binary").alias("msg_value"),
    )
