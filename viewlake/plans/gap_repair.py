"""Backfill missing history windows and statistics months independently, tracking each period in a ledger."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

from viewlake.feeds import VIEWING_START
from viewlake.functions.times import truncate_to_month
from viewlake.operators import calendars
from viewlake.operators.frames import create_metrics_df
from viewlake.plans.lake import Lake
from viewlake.runs import (
    TaskResult,
    format_error,
    logger,
    report,
    call_with_retries,
    run_concurrently,
)
from viewlake.schemas import DAY, LONG, STRING, schema
from viewlake.scratch import materialized
from viewlake.sinks.periods import Periods, PeriodTable
from viewlake.sinks.table import Table, WriteMetrics
from viewlake.sources.database import Database
from viewlake.sources.listing import MONTH_PATH_TEMPLATE, WINDOW_PATH_TEMPLATE
from viewlake.vod import recovery
from viewlake.web import history

MONTH_RETRIES = 5
RETRY_DELAY_SECONDS = 60

# Files are bucketed by path hash, so the list collected for each month stays bounded regardless of export size.
_FILE_GROUPS = 2**16
_ONE_DAY = timedelta(days=1)
_LEDGER_SCHEMA = schema(
    schema(dataset=STRING, period_start=DAY, period_end=DAY, status=STRING),
    schema(rows_written=LONG, min_id=LONG, max_id=LONG, error=STRING),
)


def repair_gaps(
    read_history: Callable[[], DataFrame],
    database: Database,
    listing: DataFrame,
    lake: Lake,
    run_date: date,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Backfill periods that are neither listed nor already landed, then write and return the ledger of all periods.

    A period's status is ``present`` (in the file listing), ``landed``, ``open`` (written, but not yet ended),
    ``empty`` or ``failed``. The next run reprocesses the last three. ``read_history`` is called lazily, so a
    missing history table fails only the history windows.
    """
    ledger = Table(database.spark, lake.records("gap_ledger"), _LEDGER_SCHEMA)
    landed_entries = {
        row[:3]: row.asDict()
        for row in ledger.read().filter(col("status") == "landed").collect()
    }

    def repair_dataset(
        dataset: str,
        periods: Periods,
        paths: list[str],
        backfill: Callable[[Periods], list[TaskResult]],
    ) -> list:
        listed_paths = {
            row.file_path
            for row in listing.filter(col("file_path").isin(paths)).collect()
        }
        entries = {}
        for (name, (start, end)), path in zip(periods.items(), paths):
            key = dataset, start, end - _ONE_DAY
            entries[name] = landed_entries.get(key) or dict(
                zip(
                    _LEDGER_SCHEMA.names,
                    (*key, "present" if path in listed_paths else "", 0),
                )
            )
        missing_periods = {
            name: periods[name]
            for name, entry in entries.items()
            if not entry["status"]
        }
        for task_result in report(
            f"repair_{dataset}", backfill(missing_periods) if missing_periods else []
        ):
            entries[task_result.name] |= _build_ledger_metrics(
                task_result, is_over=periods[task_result.name][1] <= run_date
            )
        return list(entries.values())

    windows = history.FULL_HISTORY_WINDOWS.periods()
    months = _months(run_date)
    window_paths = [
        WINDOW_PATH_TEMPLATE % (start, end - _ONE_DAY)
        for start, end in windows.values()
    ]
    month_paths = [MONTH_PATH_TEMPLATE % name for name in months]
    entries = repair_dataset(
        "history",
        windows,
        window_paths,
        lambda gaps: _backfill_windows(read_history, lake, gaps),
    )
    entries += repair_dataset(
        "stats",
        months,
        month_paths,
        lambda gaps: _backfill_months(database, lake, gaps, retry_delay_seconds),
    )
    ledger.replace(
        create_metrics_df(database.spark, _LEDGER_SCHEMA, entries).coalesce(1)
    )
    return ledger.read()


def _months(run_date: date) -> Periods:
    months, month = {}, VIEWING_START
    while month <= run_date:
        months[f"{month:%Y-%m}"] = month, calendars.next_month(month)
        month = calendars.next_month(month)
    return months


def _build_ledger_metrics(task_result: TaskResult, is_over: bool) -> dict:
    if task_result.error:
        return {"status": "failed", "error": task_result.error}
    row_count = task_result.result["rows"]
    return {
        **task_result.result,
        "rows_written": row_count,
        "status": "empty" if not row_count else "landed" if is_over else "open",
    }


def _replace(
    table: PeriodTable, period: str, df: DataFrame, id_col: str
) -> WriteMetrics:
    return table.replace_partitions(
        df, [table.folder(period)], min_id=F.min(id_col), max_id=F.max(id_col)
    )


def _backfill_windows(
    read_history: Callable[[], DataFrame], lake: Lake, windows: Periods
) -> list[TaskResult]:
    """Write each window separately. The source cannot be pruned by date, so first partition it by window in one scan."""
    window_start = col("window_start")
    try:
        backfill_df = history.to_named_columns(read_history()).filter(
            window_start.isin([start for start, _ in windows.values()])
        )
        table = history.history_table(backfill_df.sparkSession, lake.bronze("history"))
        with materialized(backfill_df, ["window_start"]) as df:
            return run_concurrently(
                table.spark,
                windows,
                lambda period: _replace(
                    table, period, df.filter(window_start == period), "row_id"
                ),
            )
    except Exception as error:
        logger.exception("The history rows cannot be read")
        return [TaskResult(name, error=format_error(error)) for name in windows]


def _build_file_pruning_filters(
    database: Database, months: Periods
) -> dict[str, Column]:
    """Build a filter per month for a multi-file export, matching all files with rows for that month and few others.

    Spark does not push ``timestamp_ntz`` predicates down to Parquet, so each month would scan the whole export.
    One scan of that column maps months to files, and Spark does not open the files that a filter excludes.
    """
    file_bucket = pmod(F.hash("_metadata.file_path"), lit(_FILE_GROUPS))
    try:
        df = database.created_within("watchings", months.values())
        if len(months) < 2 or len(df.inputFiles()) < 2:
            return {}
        buckets_by_month = dict(
            df.groupBy(truncate_to_month("created_at"))
            .agg(collect_set(file_bucket))
            .collect()
        )
    except Exception as error:
        logger.warning(
            "Each month is looked for in all files after %s", format_error(error)
        )
        return {}
    return {
        month: file_bucket.isin(buckets_by_month.get(start, []))
        for month, (start, _) in months.items()
    }


def _backfill_months(
    database: Database, lake: Lake, months: Periods, retry_delay_seconds: float
) -> list[TaskResult]:
    file_filters = _build_file_pruning_filters(database, months)

    def backfill_month(month: str) -> WriteMetrics:
        df = database.created_within("watchings", [months[month]])
        if month in file_filters:
            # Prune files on the first attempt only, since the export's files may change before a retry.
            df = df.filter(file_filters.pop(month))
        table = recovery.recovered_table(
            database.spark, lake.bronze("stats"), df.schema
        )
        return _replace(table, month, recovery.as_records(df), "id")

    return run_concurrently(
        database.spark,
        months,
        lambda month: call_with_retries(
            lambda: backfill_month(month), MONTH_RETRIES, retry_delay_seconds
        ),
    )
