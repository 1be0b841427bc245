"""Tests that the run summary covers the whole lake without rereading newly written periods."""

from datetime import datetime

import pytest

from tests.support import append_parquet_file, collect_sorted_rows
from viewlake.plans.lake import Lake
from viewlake.plans.lake_run import run_lake
from viewlake.schemas import INPUT_TABLE_SCHEMAS
from viewlake.sinks.periods import PeriodTable

PERIOD_JOBS = ("vod_daily_snapshot", "vod_month_recovery", "web_history_backfill")


@pytest.fixture
def summary(spark, tmp_path):
    """Return a function that runs the lake on a day in March 2024 and returns row and chunk counts for ``PERIOD_JOBS``."""
    timestamps = [
        None,
        datetime(2024, 1, 9),
        datetime(2024, 3, 4),
        datetime(2024, 3, 5),
    ]
    days = [None, "20240501", "20240502", "20250110", "20250132"]
    tables = {
        "vod_watchings": 2
        * [
            {"id": row_id, "created_at": created_at}
            for row_id, created_at in enumerate(timestamps)
        ],
        "vod_users": [{"id": None, "created_at": datetime(2024, 3, 4)}],
        "history_rows": [
            (row_id, [day, "/", None, None, "s", "m"], ["1"] * 7)
            for row_id, day in enumerate(days)
        ],
    }
    for name in INPUT_TABLE_SCHEMAS:
        append_parquet_file(tmp_path, name, tables.get(name, []))

    def run(day: int) -> list[tuple]:
        summary_df = run_lake(
            spark, str(tmp_path), Lake(f"{tmp_path}/lake"), datetime(2024, 3, day, 6)
        )
        return [
            (row_count, chunk_count)
            for job, row_count, chunk_count, _ in collect_sorted_rows(summary_df)
            if job in PERIOD_JOBS
        ]

    return run


def test_summary_does_not_reread_newly_written_periods(summary, tmp_path, monkeypatch):
    replace_periods = PeriodTable.replace_periods

    def replace_and_corrupt_files(table, *args):
        result = replace_periods(table, *args)
        for file in (tmp_path / table.path).rglob("part-*"):
            # Overwrite with synthetic invalid content so that any read fails.
            file.write_text("neither Parquet nor JSON")
        return result

    monkeypatch.setattr(PeriodTable, "replace_periods", replace_and_corrupt_files)
    assert summary(5) == [(3, 2), (6, 2), (3, 2)]


def test_summary_includes_periods_from_earlier_runs_when_job_fails(summary, tmp_path):
    assert summary(5) == [(3, 2), (6, 2), (3, 2)]
    for name in ("history_rows", "vod_users"):
        # Simulate a corrupt export.
        (tmp_path / f"{name}.parquet/part-000.parquet").write_text("cut off")
    assert summary(6) == [(5, 3), (6, 2), (3, 2)]
