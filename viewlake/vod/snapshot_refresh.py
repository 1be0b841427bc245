"""Refresh daily snapshots that are stale because of late-arriving, updated or deleted source rows."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_if, struct

from viewlake.feeds import SNAPSHOT_TABLES
from viewlake.operators.frames import create_metrics_df
from viewlake.runs import TaskResult, report, run_concurrently, utc_now
from viewlake.schemas import DAY, LONG, STRING, uniform_schema, schema
from viewlake.sources.database import Database
from viewlake.sources.listing import parse_snapshot_listing
from viewlake.vod.snapshots import day_periods, snapshot_table, source_rows

_DIFF_COLUMNS = ("late_rows", "removed_rows", "changed_rows")
_REFRESHED_DAY_SCHEMA = schema(
    schema(table_name=STRING, snapshot_date=DAY, rows_before=LONG),
    uniform_schema(_DIFF_COLUMNS, LONG),
    schema(rows_after=LONG, status=STRING),
)


def diff_snapshots(snapshot_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Count the stored, late-arriving, removed and changed rows per ``snapshot_date``, comparing all columns."""

    def pack_rows(df: DataFrame, alias: str) -> DataFrame:
        return df.select("snapshot_date", "id", struct("*").alias(alias))

    old, new = col("old"), col("new")
    return (
        pack_rows(snapshot_df, "old")
        .join(pack_rows(source_df, "new"), ["snapshot_date", "id"], "full")
        .groupBy("snapshot_date")
        .agg(
            count(old).alias("rows_before"),
            count_if(old.isNull()).alias("late_rows"),
            count_if(new.isNull()).alias("removed_rows"),
            count_if(old != new).alias("changed_rows"),
        )
    )


def refresh_snapshots(
    database: Database,
    listing: DataFrame,
    location: str,
    tables: Sequence[str] = SNAPSHOT_TABLES,
) -> list[TaskResult]:
    """Compare landed snapshots with the database, overwrite stale partitions and return each table's daily metrics.

    A day has landed if its file is in the listing or its partition under ``location`` is marked complete. Its
    ``status`` is fresh, refreshed or emptied. A failed table does not stop the others, and a rerun completes the rest.
    """
    listed_days = dict(
        parse_snapshot_listing(listing, tables)
        .groupBy("table_name")
        .agg(collect_set("snapshot_date"))
        .collect()
    )

    def refresh_table(table: str) -> list[dict]:
        target = snapshot_table(database, location, table)
        read_source = partial(source_rows, database, table)
        landed_days = sorted(
            {
                *listed_days.get(table, []),
                *map(date.fromisoformat, target.complete_periods()),
            }
        )
        is_landed = col("snapshot_date").isin(landed_days)
        metrics_by_day = dict.fromkeys(
            landed_days, dict.fromkeys(("rows_before", *_DIFF_COLUMNS), 0)
        )
        diff_df = diff_snapshots(
            target.read().filter(is_landed),
            read_source(day_periods(landed_days).values()),
        )
        metrics_by_day |= {row.snapshot_date: row.asDict() for row in diff_df.collect()}

        stale_days = [
            day
            for day, metrics in metrics_by_day.items()
            if any(metrics[name] for name in _DIFF_COLUMNS)
        ]
        if stale_days:
            target.land(day_periods(stale_days), read_source, utc_now().date())
        counts_after = dict(
            target.read().filter(is_landed).groupBy("snapshot_date").count().collect()
        )

        def build_result(day: date) -> dict:
            status = (
                "fresh"
                if day not in stale_days
                else "refreshed" if day in counts_after else "emptied"
            )
            return metrics_by_day[day] | {
                "snapshot_date": day,
                "rows_after": counts_after.get(day, 0),
                "status": status,
            }

        return list(map(build_result, landed_days))

    return report(
        "refresh_snapshots", run_concurrently(database.spark, tables, refresh_table)
    )


def collect_refreshed_days(
    spark: SparkSession, task_results: list[TaskResult]
) -> DataFrame:
    """Combine the daily metrics of all successfully refreshed tables into one DataFrame."""
    records = (
        {"table_name": task.name, **metrics}
        for task in task_results
        for metrics in task.result or []
    )
    return create_metrics_df(spark, _REFRESHED_DAY_SCHEMA, records)
