"""Detect and backfill the months of viewing statistics that are missing from the lake."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StructType

from viewlake.feeds import VIEWING_START
from viewlake.functions.payloads import to_json_compatible_columns
from viewlake.functions.times import truncate_to_month, format_year_month
from viewlake.operators import calendars
from viewlake.operators.frames import no_rows
from viewlake.runs import report
from viewlake.schemas import WATCHINGS_SCHEMA
from viewlake.sinks.periods import PeriodTable
from viewlake.sources.database import Database
from viewlake.sources.listing import MONTH_PATH_TEMPLATE, with_landed_at


@dataclass(frozen=True)
class MonthRecoveryResult:
    """Recovery status and number of rows written for one month."""

    period: str
    status: str
    """One of ``present``, ``empty`` or ``recovered``."""
    rows: int


def _months_with_landed_at(
    listing: DataFrame, first: date, run_month: date
) -> DataFrame:
    months = calendars.generate_months(
        listing.sparkSession, first, run_month
    ).withColumn("period", format_year_month("month"))
    return with_landed_at(months, listing, MONTH_PATH_TEMPLATE, "period")


def build_month_plan(
    watchings: DataFrame,
    listing: DataFrame,
    run_month: date,
    first: date = VIEWING_START,
) -> DataFrame:
    """Return every month up to ``run_month`` with its source row count and ``status`` (present, empty or missing)."""
    row_counts = watchings.groupBy(truncate_to_month("created_at").alias("month")).agg(
        count("*").alias("source_rows")
    )
    status = (
        when(col("landed_at").isNotNull(), "present")
        .when(col("source_rows") == 0, "empty")
        .otherwise("missing")
    )
    months = (
        _months_with_landed_at(listing, first, run_month)
        .join(row_counts, "month", "left")
        .fillna({"source_rows": 0})
    )
    return months.select("period", "source_rows", "landed_at", status.alias("status"))


def as_records(watchings: DataFrame) -> DataFrame:
    """Add the ``period`` partition column and convert the other columns to JSON-compatible types."""
    return watchings.select(
        format_year_month("created_at").alias("period"),
        *to_json_compatible_columns(watchings.schema)
    )


def recovered_table(
    spark: SparkSession, path: str, source_columns: StructType = WATCHINGS_SCHEMA
) -> PeriodTable:
    """Return the table of recovered months, stored as JSON Lines because a JSON array per month is not splittable."""
    return PeriodTable(
        spark,
        path,
        as_records(no_rows(spark, source_columns)).schema,
        ("period",),
        "json",
    )


def recover_months(
    database: Database,
    listing: DataFrame,
    path: str,
    run_month: date,
    first: date = VIEWING_START,
    source: str = "watchings",
) -> list[MonthRecoveryResult]:
    """Backfill every missing month of table ``source`` up to ``run_month`` into ``<path>/period=<month>``.

    A month is present if its statistics file is in the listing or an earlier run marked its partition complete.
    The completion marker is written after the data and never for the run month, so a month that was partially
    written or still in progress is backfilled again on the next run.
    """
    table = recovered_table(
        database.spark, path, database.created_within(source, []).schema
    )
    months = sorted(_months_with_landed_at(listing, first, run_month).collect())
    missing_periods = {
        period: (month, calendars.next_month(month))
        for month, period, landed_at in months
        if landed_at is None and not table.has(period)
    }
    row_counts = table.land(
        missing_periods,
        lambda ranges: as_records(database.created_within(source, ranges)),
        run_month,
    )

    def build_result(period: str) -> MonthRecoveryResult:
        if period not in missing_periods:
            return MonthRecoveryResult(period, "present", 0)
        return MonthRecoveryResult(
            period, "recovered" if row_counts[period] else "empty", row_counts[period]
        )

    return report("recover_months", [build_result(row.period) for row in months])
