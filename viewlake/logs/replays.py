"""Auditing and deduplication of messages that were delivered or ingested more than once."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    lit,
    min_by,
    struct,
    when,
)

from viewlake.functions.numbers import total
from viewlake.functions.offsets import offset_bitmask, offset_word_index
from viewlake.functions.times import to_calendar_date
from viewlake.runs import report
from viewlake.schemas import LONG, TIMESTAMP_NTZ, schema
from viewlake.sinks.merge import MergeTable
from viewlake.sinks.table import Table
from viewlake.sources.log import is_empty_value

COPY_STATS_SCHEMA = schema(copies=LONG, last_ingested_at=TIMESTAMP_NTZ)


@dataclass(frozen=True)
class CompactionResult:
    """Row counts of a bronze table before and after deduplication."""

    rows_before: int
    rows_after: int
    rows_removed: int


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Count deliveries, distinct messages, and messages missing a key or value per ``log_name``, topic and day."""
    keys = ("log_name", "topic", "sent_day")
    conditions = {
        "messages": lit(True),
        "keyless_messages": col("msg_key").isNull(),
        "empty_messages": is_empty_value(),
    }

    def build_offset_bitmap(condition: Column) -> Column:
        return bit_or(when(condition, offset_bitmask()))

    return (
        deliveries.withColumn("sent_day", to_calendar_date("msg_timestamp"))
        .groupBy(*keys, "msg_partition", offset_word_index())
        .agg(
            count("*").alias("deliveries"),
            *(
                build_offset_bitmap(cond).alias(name)
                for name, cond in conditions.items()
            )
        )
        .groupBy(*keys)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            *(total(bit_count(name)).alias(name) for name in conditions)
        )
        .withColumn("repeat_share", 1 - col("messages") / col("deliveries"))
    )


def deduplicate_bronze(bronze: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the earliest ingested row for each message, adding its ``copies`` count and ``last_ingested_at``."""
    non_key_values = struct(
        *(name for name in bronze.columns if name not in key_columns)
    )
    return (
        bronze.groupBy(*key_columns)
        .agg(
            min_by(non_key_values, "ingested_at").alias("first"),
            count("*").alias("copies"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .select(*key_columns, "first.*", "copies", "last_ingested_at")
    )


def compact(bronze: DataFrame, key_columns: Sequence[str], target: Table) -> DataFrame:
    """Overwrite ``target`` with the deduplicated rows and read it back. ``target`` must not be the source table."""
    table = replace(target, schema=schema(bronze.schema, COPY_STATS_SCHEMA))
    metrics = table.replace(
        deduplicate_bronze(bronze, key_columns), before=total("copies")
    )
    report(
        "compact_bronze",
        CompactionResult(
            metrics["before"], metrics["rows"], metrics["before"] - metrics["rows"]
        ),
    )
    return table.read()


def compact_in_place(
    bronze: MergeTable, key_columns: Sequence[str]
) -> CompactionResult:
    """Deduplicate ``bronze`` in place, adding the ``COPY_STATS_SCHEMA`` columns. Rerun it if interrupted."""
    bronze.recover()
    rows_before = bronze.read().count()
    if rows_before:
        table_with_stats = replace(
            bronze, schema=schema(bronze.schema, COPY_STATS_SCHEMA)
        )
        table_with_stats.rewrite(
            deduplicate_bronze(bronze.read(), key_columns), owned=[bronze.path]
        )
    rows_after = bronze.read().count()
    return CompactionResult(rows_before, rows_after, rows_before - rows_after)
