"""Full rebuilds and incremental upserts of the web silver table from bronze."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct, when
from pyspark.sql.types import StructType

from viewlake.functions.times import timestamp_ntz_literal
from viewlake.operators.joins import lookup
from viewlake.runs import report, utc_now
from viewlake.schemas import STRING, WEB_SILVER_SCHEMA, schema
from viewlake.sinks.merge import MergeTable, merge_by_upsert
from viewlake.sinks.table import Table, WriteMetrics, value_count_aggregates
from viewlake.web.cleaning import (
    LINE_KEY,
    MESSAGE_POSITION,
    RECENCY_ORDER,
    has_report_type,
    to_silver,
)
from viewlake.web.silver_reports import ValidationSummary, validate

PARTITIONS = ("report_type", "date")


@dataclass(frozen=True)
class SilverBuildResult:
    """Row counts and validation summary for a silver build.

    ``rows_before`` counts bronze rows with a report type; ``rows_after`` counts those left after deduplication.
    """

    bronze_rows: int
    rows_before: int
    rows_after: int
    rows_removed: int
    validation: ValidationSummary


@dataclass(frozen=True)
class SilverMergeResult:
    """Counts of silver rows inserted, updated and left unchanged by a merge."""

    inserted: int
    updated: int
    kept: int


def silver_table(
    spark: SparkSession, path: str, table_schema: StructType = WEB_SILVER_SCHEMA
) -> MergeTable:
    """Return the table of cleaned report lines, partitioned by report type and date."""
    return MergeTable(spark, path, table_schema, PARTITIONS, free_text=PARTITIONS)


def _with_transformed_at(df: DataFrame, run_time: datetime | None) -> DataFrame:
    return df.withColumn("transformed_at", timestamp_ntz_literal(run_time or utc_now()))


def write_silver(
    bronze: DataFrame,
    silver: MergeTable,
    run_time: datetime | None = None,
    keys: Sequence[str] = LINE_KEY,
    order_by: Sequence[str] = RECENCY_ORDER,
) -> int:
    """Overwrite the silver table with the latest row for each report line and return the row count."""
    return silver.replace(
        _with_transformed_at(to_silver(bronze, keys, order_by), run_time)
    )["rows"]


def build_silver(
    bronze: DataFrame,
    silver: MergeTable,
    run_time: datetime | None = None,
    keys: Sequence[str] = LINE_KEY,
    order_by: Sequence[str] = RECENCY_ORDER,
) -> SilverBuildResult:
    """Write silver, count the rows removed by deduplication and validate the output."""
    rows_after = write_silver(bronze, silver, run_time, keys, order_by)
    bronze_rows, rows_before = bronze.agg(
        count("*"), count_if(has_report_type())
    ).first()
    return report(
        "build_silver",
        SilverBuildResult(
            bronze_rows,
            rows_before,
            rows_after,
            rows_before - rows_after,
            validate(silver.read()),
        ),
    )


def latest_changes_table(silver: MergeTable) -> Table:
    """Return the table of rows inserted or updated by the latest upsert, with their ``merge_action``."""
    return Table(
        silver.spark,
        f"{silver.path}/_changes/latest",
        schema(silver.schema, merge_action=STRING),
    )


def upsert_silver(
    bronze: DataFrame,
    silver: MergeTable,
    run_time: datetime | None = None,
    keys: Sequence[str] = LINE_KEY,
) -> WriteMetrics:
    """Upsert new bronze rows into silver, rewriting only the partitions with changes.

    A row replaces the existing row with the same key only if its message is strictly later, so late, duplicate
    and replayed messages have no effect. ``keys`` must match the keys the table was built with. Returns
    the ``inserted`` and ``updated`` row counts.
    """
    position = struct(*MESSAGE_POSITION)
    is_new_key = col("stored_position").isNull()
    with silver.paired_with_stored(
        _with_transformed_at(to_silver(bronze, keys), run_time)
    ) as (existing, incoming):
        changes = (
            lookup(
                incoming,
                existing.select(*keys, position.alias("stored_position")),
                keys,
                nulls_match=True,
            )
            .filter(is_new_key | (position > col("stored_position")))
            .withColumn(
                "merge_action", when(is_new_key, "inserted").otherwise("updated")
            )
        )
        write_metrics = latest_changes_table(silver).replace(
            changes, **value_count_aggregates("merge_action", ("inserted", "updated"))
        )
    if write_metrics["rows"]:
        upserts = latest_changes_table(silver).read().drop("merge_action")
        existing = silver.read_partitions(upserts)
        if silver.exists() and existing.isEmpty():
            # Skip staging: the target partitions are empty, so an interrupted write cannot lose existing data.
            silver.replace_partitions(upserts)
        else:
            silver.rewrite(merge_by_upsert(keys)(existing, upserts))
    return write_metrics


def merge_silver(
    bronze: DataFrame,
    silver: MergeTable,
    run_time: datetime | None = None,
    keys: Sequence[str] = LINE_KEY,
) -> SilverMergeResult:
    """Upsert new bronze rows and report the inserted, updated and unchanged row counts."""
    write_metrics = upsert_silver(bronze, silver, run_time, keys)
    unchanged_count = silver.read().count() - write_metrics["rows"]
    return report(
        "merge_silver",
        SilverMergeResult(
            write_metrics["inserted"], write_metrics["updated"], unchanged_count
        ),
    )


def with_merge_action(silver: MergeTable) -> DataFrame:
    """Return all silver rows with their ``merge_action`` from the latest upsert: inserted, updated or kept."""
    actions = latest_changes_table(silver).read().select(*LINE_KEY, "merge_action")
    return lookup(silver.read(), actions, LINE_KEY, nulls_match=True).fillna(
        {"merge_action": "kept"}
    )
