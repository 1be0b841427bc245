"""Daily snapshots: copy the rows created on each day to ``<location>/<table>/snapshot_date=<day>``."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, lit, when

from viewlake.feeds import SNAPSHOT_TABLES
from viewlake.functions.text import quoted_col
from viewlake.functions.times import to_calendar_date
from viewlake.operators import calendars
from viewlake.operators.frames import union_all
from viewlake.runs import TaskResult, report, run_concurrently, utc_now
from viewlake.schemas import DAY, LONG, schema
from viewlake.sinks.periods import Periods, PeriodTable
from viewlake.sinks.table import Table
from viewlake.sources.database import Database
from viewlake.sources.listing import SNAPSHOT_PATH_TEMPLATE, with_landed_at

SNAPSHOT_KEY = ("table_name", "snapshot_date")

_ONE_DAY = timedelta(days=1)


def snapshot_table(database: Database, location: str, table: str) -> PeriodTable:
    """Return the snapshot table for a database table, with all source columns, partitioned by ``snapshot_date``."""
    table_schema = schema(database.created_within(table, []).schema, snapshot_date=DAY)
    return PeriodTable(
        database.spark, f"{location}/{table}", table_schema, ("snapshot_date",)
    )


def day_periods(days: Iterable[date]) -> Periods:
    """Map each ISO date to its one-day snapshot period."""
    return {day.isoformat(): (day, day + _ONE_DAY) for day in days}


def source_rows(
    database: Database, table: str, spans: Iterable[calendars.DateRange]
) -> DataFrame:
    """Read the source rows created within the given date ranges and add ``snapshot_date``."""
    return database.created_within(table, spans).withColumn(
        "snapshot_date", to_calendar_date("created_at")
    )


def snapshot_previous_day(
    database: Database,
    location: str,
    run_date: date,
    tables: Sequence[str] = SNAPSHOT_TABLES,
) -> list[TaskResult]:
    """Snapshot the rows created on the day before ``run_date`` and return the row count for each table.

    A rerun overwrites that day's partitions. A failure in one table does not stop the others.
    """

    def write_snapshot(table: str) -> int:
        target_table = snapshot_table(database, location, table)
        periods = day_periods([run_date - _ONE_DAY])
        return sum(
            target_table.land(
                periods, partial(source_rows, database, table), run_date
            ).values()
        )

    return report(
        "snapshot_previous_day",
        run_concurrently(database.spark, tables, write_snapshot),
    )


def read_snapshot_rows(
    database: Database, location: str, tables: Sequence[str] = SNAPSHOT_TABLES
) -> DataFrame:
    """Union the snapshot rows of the given tables, with a count of non-null source columns for each row."""

    def read_table_rows(table: str) -> DataFrame:
        snapshot = snapshot_table(database, location, table)
        source_columns = (
            name for name in snapshot.schema.names if name not in snapshot.partition_by
        )
        non_null_count = sum(
            quoted_col(name).isNotNull().cast("int") for name in source_columns
        )
        snapshot_df = snapshot.read().withColumn("table_name", lit(table))
        return snapshot_df.select(
            *SNAPSHOT_KEY, "id", "created_at", non_null_count.alias("filled_columns")
        )

    return union_all(map(read_table_rows, tables))


def read_snapshot_ids(
    spark: SparkSession, location: str, tables: Sequence[str] = SNAPSHOT_TABLES
) -> DataFrame:
    """Read ``table_name``, ``snapshot_date`` and ``id`` for all snapshot rows without querying the database."""
    id_schema = schema(id=LONG, snapshot_date=DAY)
    return union_all(
        Table(spark, f"{location}/{table}", id_schema)
        .read()
        .withColumn("table_name", lit(table))
        for table in tables
    )


def find_missing_snapshots(
    listing: DataFrame,
    start_date: date,
    end_date: date,
    tables: Sequence[str] = SNAPSHOT_TABLES,
) -> DataFrame:
    """Return the (``table_name``, ``snapshot_date``) pairs in the date range that have no file in the lake listing."""
    expected_df = calendars.days(
        listing.sparkSession, start_date, end_date, "snapshot_date"
    ).withColumn("table_name", explode(lit(list(tables))))
    joined_df = with_landed_at(
        expected_df, listing, SNAPSHOT_PATH_TEMPLATE, *SNAPSHOT_KEY
    )
    return joined_df.filter(col("landed_at").isNull()).select(*SNAPSHOT_KEY)


def catch_up(
    database: Database,
    listing: DataFrame,
    location: str,
    start_date: date,
    end_date: date,
    tables: Sequence[str] = SNAPSHOT_TABLES,
    today: date | None = None,
) -> list[TaskResult]:
    """Backfill missing snapshots in the date range with one scan per table and return the row counts.

    Days that are in the listing or already complete under ``location`` are skipped, so an interrupted run
    resumes with the remaining days. A day still in progress is written but not marked complete.
    """
    missing_df = find_missing_snapshots(listing, start_date, end_date, tables)
    missing_days_by_table = dict(
        missing_df.groupBy("table_name").agg(collect_list("snapshot_date")).collect()
    )

    def backfill_table(table: str) -> int:
        target_table = snapshot_table(database, location, table)
        periods = day_periods(
            day
            for day in missing_days_by_table.get(table, [])
            if not target_table.has(day)
        )
        return sum(
            target_table.land(
                periods,
                partial(source_rows, database, table),
                today or utc_now().date(),
            ).values()
        )

    return report("catch_up", run_concurrently(database.spark, tables, backfill_table))


def summarize_snapshots(
    expected_df: DataFrame, location: str, tables: Sequence[str] = SNAPSHOT_TABLES
) -> DataFrame:
    """Return the row count, id range and ``status`` (written or empty) of each snapshot in ``expected_df``."""
    stats_df = (
        read_snapshot_ids(expected_df.sparkSession, location, tables)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("rows_written"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
    status = when(col("rows_written") > 0, "written").otherwise("empty")
    return (
        expected_df.join(stats_df, list(SNAPSHOT_KEY), "left")
        .fillna({"rows_written": 0})
        .withColumn("status", status)
    )
