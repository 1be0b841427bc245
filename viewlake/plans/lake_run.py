"""Run all ingestion and backfill jobs and summarize the resulting lake contents."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from viewlake.operators.frames import create_metrics_df
from viewlake.plans.lake import Lake
from viewlake.runs import TaskResult, first_error, report, run_concurrently
from viewlake.schemas import LONG, STRING, schema
from viewlake.sinks.table import overwrite_and_read
from viewlake.sources.database import ExportedDatabase
from viewlake.sources.log import stored_log
from viewlake.sources.tables import read_table
from viewlake.streaming.landing import ingest_vod, ingest_web
from viewlake.vod import bronze as vod_bronze
from viewlake.vod import recovery, snapshots
from viewlake.web import bronze as web_bronze
from viewlake.web import history, silver

_SUMMARY_SCHEMA = schema(job=STRING, rows_written=LONG, chunks=LONG, error=STRING)


@dataclass(frozen=True, eq=False)
class _OverwriteStats:
    """A predicate for the periods a job overwrote, with the row and partition counts recorded during the write."""

    periods: Column
    rows: int
    chunks: int


@dataclass(frozen=True)
class _Job:
    run: Callable[[], object]
    output: Callable[[], DataFrame]
    chunk: tuple[str, ...]
    replaced: Callable[[Any], _OverwriteStats] | None = None
    """Converts the result of ``run`` to overwrite stats, for jobs that overwrite whole periods."""

    def take_stock(self, run_result: TaskResult) -> tuple[int, int]:
        """Return the output's total row and partition counts, scanning only partitions the run has not counted."""
        stats = (
            self.replaced(run_result.result)
            if self.replaced and not run_result.error
            else _OverwriteStats(lit(False), 0, 0)
        )
        uncounted_df = self.output().filter(~stats.periods.eqNullSafe(True))
        row_count, partition_count = (
            uncounted_df.groupBy(*self.chunk)
            .count()
            .agg(F.sum("count"), count("*"))
            .first()
        )
        return stats.rows + (row_count or 0), stats.chunks + partition_count


def _window_overwrite_stats(backfill: history.BackfillResult) -> _OverwriteStats:
    window_starts = [
        start for start, _ in history.FULL_HISTORY_WINDOWS.periods().values()
    ]
    return _OverwriteStats(
        col("window_start").isin(window_starts), backfill.rows_landed, backfill.windows
    )


def _snapshot_overwrite_stats(
    table_results: list[TaskResult], snapshot_date: date
) -> _OverwriteStats:
    row_counts = {table.name: table.result for table in table_results if table.result}
    is_overwritten = col("table_name").isin(list(row_counts)) & (
        col("snapshot_date") == snapshot_date
    )
    return _OverwriteStats(is_overwritten, sum(row_counts.values()), len(row_counts))


def _month_overwrite_stats(
    months: list[recovery.MonthRecoveryResult],
) -> _OverwriteStats:
    row_counts = {month.period: month.rows for month in months if month.rows}
    return _OverwriteStats(
        col("period").isin(list(row_counts)), sum(row_counts.values()), len(row_counts)
    )


def _build_jobs(
    spark: SparkSession, data_dir: str, lake: Lake, run_time: datetime
) -> dict[str, _Job]:
    """Return the jobs by name. Inputs are read lazily, so a missing input fails only the job that needs it."""

    def read_source(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    database = ExportedDatabase(spark, data_dir)
    web_log = stored_log(spark, data_dir, "web_log")
    vod_log = stored_log(spark, data_dir, "vod_log")
    web_path, vod_path, history_path, snapshots_path, stats_path = map(
        lake.bronze, ("web", "vod", "history", "snapshots", "stats")
    )
    web_silver = silver.silver_table(spark, lake.silver("web"))
    run_date = run_time.date()
    return {
        "web_bronze_ingest": _Job(
            lambda: ingest_web(web_log, web_path, lake.checkpoint("web"), run_time),
            web_bronze.bronze_table(spark, web_path).read,
            web_bronze.PARTITIONS,
        ),
        "vod_bronze_ingest": _Job(
            lambda: ingest_vod(vod_log, vod_path, lake.checkpoint("vod"), run_time),
            vod_bronze.bronze_table(spark, vod_path).read,
            vod_bronze.PARTITION_COLUMNS,
        ),
        "web_silver_build": _Job(
            lambda: silver.build_silver(
                read_source("web_bronze"), web_silver, run_time
            ),
            web_silver.read,
            silver.PARTITIONS,
        ),
        "web_history_backfill": _Job(
            lambda: history.backfill_history(read_source("history_rows"), history_path),
            history.history_table(spark, history_path).read,
            ("window_start",),
            _window_overwrite_stats,
        ),
        "vod_daily_snapshot": _Job(
            lambda: snapshots.snapshot_previous_day(database, snapshots_path, run_date),
            lambda: snapshots.read_snapshot_ids(spark, snapshots_path),
            snapshots.SNAPSHOT_KEY,
            lambda table_results: _snapshot_overwrite_stats(
                table_results, run_date - timedelta(days=1)
            ),
        ),
        "vod_month_recovery": _Job(
            lambda: recovery.recover_months(
                database, read_source("landed_files"), stats_path, run_date
            ),
            lambda: recovery.recovered_table(spark, stats_path).read(),
            ("period",),
            _month_overwrite_stats,
        ),
    }


def run_lake(
    spark: SparkSession, data_dir: str, lake: Lake, run_time: datetime
) -> DataFrame:
    """Run the six jobs concurrently, then write and return each job's rows, ``chunks`` (partitions) and ``error``.

    A failed job does not stop the others. All jobs are idempotent, so an interrupted or failed run can simply
    be restarted. Counts cover all data in the lake: periods overwritten by this run are counted during the
    write, and the rest are counted by reading the lake.
    """
    jobs = _build_jobs(spark, data_dir, lake, run_time)

    def build_summary_row(run_result: TaskResult, count_result: TaskResult) -> dict:
        return dict(
            zip(
                _SUMMARY_SCHEMA.names,
                (
                    run_result.name,
                    *(count_result.result or (None, None)),
                    first_error([run_result, count_result]),
                ),
            )
        )

    run_results = report(
        "run_lake", run_concurrently(spark, jobs, lambda name: jobs[name].run())
    )
    results_by_job = dict(zip(jobs, run_results))
    summary_rows = map(
        build_summary_row,
        run_results,
        run_concurrently(
            spark, jobs, lambda name: jobs[name].take_stock(results_by_job[name])
        ),
    )
    return overwrite_and_read(
        create_metrics_df(spark, _SUMMARY_SCHEMA, summary_rows),
        lake.records("run_summary"),
    )
