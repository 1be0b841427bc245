"""Publish database tables to the VOD message log as one keyed JSON message per row."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    from_json,
    map_values,
    size,
)

from viewlake.feeds import VOD_TOPIC_TABLES
from viewlake.functions.payloads import to_json_compatible_columns, to_json_object
from viewlake.functions.text import quoted_col, utf8_text
from viewlake.functions.times import timestamp_ntz_literal
from viewlake.operators.ordered import with_global_row_number
from viewlake.runs import TaskResult, report, run_concurrently, utc_now
from viewlake.sources.database import Database
from viewlake.sources.log import Log, MessageSpec

# Maps each database table to its topic. The "category_category" link table is named "categories" in the lake.
TABLE_TOPICS = {
    "category_category" if table == "categories" else table: topic
    for topic, table in VOD_TOPIC_TABLES.items()
}


def publish_rows(df: DataFrame, log: Log, topic: str, sent_at: datetime) -> int:
    """Publish each row as a JSON message keyed by ``id`` and return the message count.

    Tables without an ``id`` column are keyed by a row number ordered by all columns, so the same data
    gets the same keys in every dump.
    """
    payload = to_json_object(*to_json_compatible_columns(df.schema))
    if "id" not in df.columns:
        df = with_global_row_number(df, [quoted_col(name) for name in df.columns], "id")
    return log.publish(
        topic, df, MessageSpec(payload, timestamp_ntz_literal(sent_at), key=col("id"))
    )


def publish_tables(
    database: Database,
    log: Log,
    tables: Iterable[str] = tuple(TABLE_TOPICS),
    sent_at: datetime | None = None,
) -> list[TaskResult]:
    """Publish a full dump of each table to its topic and return the row counts.

    A table that is missing or has a column that cannot be serialized to JSON fails without affecting the others.
    """
    sent_at = sent_at or utc_now()

    def publish_table(table: str) -> int:
        return publish_rows(database.table(table), log, TABLE_TOPICS[table], sent_at)

    return report(
        "publish_tables", run_concurrently(database.spark, tables, publish_table)
    )


def spot_check_messages(messages: DataFrame) -> DataFrame:
    """Decode message keys and values as UTF-8 and apply :func:`with_spot_check`."""
    decoded = messages.select(
        "topic",
        utf8_text("msg_key").alias("msg_key"),
        utf8_text("msg_value").alias("msg_value"),
    )
    return with_spot_check(decoded, "msg_value")


def with_spot_check(df: DataFrame, json_column: str) -> DataFrame:
    """Parse ``json_column`` and add its total and null field counts, plus one sample field per data type."""

    def coalesce_fields(*names: str) -> Column:
        return coalesce(*(col("sent")[name] for name in names))

    return df.withColumn("sent", from_json(json_column, "map<string, string>")).select(
        *df.columns,
        size("sent").alias("members"),
        (size("sent") - size(array_compact(map_values("sent")))).alias("null_members"),
        coalesce_fields("created_at").alias("created_at_text"),
        coalesce_fields("birth_date", "start_date").alias("date_text"),
        coalesce_fields("progress_pct", "amount")
        .try_cast("double")
        .alias("decimal_value"),
        coalesce_fields("origin", "display_name", "title").alias("text_value"),
    )
