"""Tests for in-place lake maintenance jobs: compaction, erasure, snapshot refresh and gap repair."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
    NOON,
    append_parquet_file,
    list_data_files,
    make_df,
    collect_sorted_rows,
    stopping_after,
)
from viewlake.logs.replays import CompactionResult
from viewlake.plans.gap_repair import repair_gaps
from viewlake.plans.lake import Lake
from viewlake.sinks.periods import PeriodTable
from viewlake.sources.database import ExportedDatabase
from viewlake.vod import bronze, erasure, recovery, snapshot_refresh, snapshots


def landed(table_name: str, offset: int, day: int, raw_json: str = "{}") -> tuple:
    return (
        table_name,
        0,
        offset,
        NOON,
        None,
        raw_json,
        NOON.replace(day=day),
        2026,
        2,
        day,
    )


class FailingFebruaryDatabase(ExportedDatabase):
    """A database that raises an error when February rows are read."""

    def table(self, name: str):
        failing_id = when(
            F.month("created_at") == 2, raise_error("bad page")
        ).otherwise(col("id"))
        return super().table(name).withColumn("id", failing_id)


@pytest.fixture
def three_months(tmp_path) -> str:
    append_parquet_file(
        tmp_path,
        "vod_watchings",
        [{"id": month, "created_at": datetime(2024, month, 1)} for month in (1, 2, 4)],
    )
    return str(tmp_path)


@pytest.mark.parametrize("writes", [1, 3])
def test_interrupted_compaction_resumes_and_clears_duplicate_only_partitions(
    spark, tmp_path, writes
):
    table = bronze.bronze_table(spark, str(tmp_path))
    table.append(
        make_df(
            spark,
            "vod_bronze",
            [landed("users", 1, 25), landed("users", 1, 26), landed("users", 2, 27)],
        )
    )
    with stopping_after(writes):
        assert bronze.compact(spark, table.path, ["users"])[0].error
    users, programs = bronze.compact(spark, table.path, ["users", "programs"])
    assert (users.result, programs.result) == (
        CompactionResult(3, 2, 1),
        CompactionResult(0, 0, 0),
    )
    assert collect_sorted_rows(table.read(), "kafka_offset", "day") == [
        (1, 25),
        (2, 27),
    ]


def test_interrupted_erasure_rewrites_only_affected_partitions_and_leaves_no_erased_rows(
    spark, tmp_path
):
    active_user = '{"user_id": 1}'
    deleted_user = '{"user_id": "2"}'
    rows = [
        (25, active_user),
        (26, active_user),
        (26, deleted_user),
        (26, "{}"),
        (27, deleted_user),
    ]
    table = bronze.bronze_table(spark, str(tmp_path))
    table.append(
        make_df(
            spark,
            "vod_bronze",
            [landed("watchings", n, *row) for n, row in enumerate(rows)],
        )
    )
    files_before = list_data_files(tmp_path)
    accounts_df = make_df(spark, "vod_users", [{"id": 1}])
    with stopping_after(3), pytest.raises(RuntimeError, match="Stopped"):
        erasure.erase_deleted_accounts(accounts_df, table.path)
    summary_df = erasure.erase_deleted_accounts(accounts_df, table.path)

    assert collect_sorted_rows(
        summary_df, "day", "rows_without_owner", "rows_after"
    ) == [(25, 0, 1), (26, 1, 2), (27, 0, 0)]
    assert [
        name.split("/")[3] for name in files_before & list_data_files(tmp_path)
    ] == ["day=25"]
    all_files_df = spark.read.parquet(*map(str, tmp_path.rglob("part-*.parquet")))
    assert collect_sorted_rows(all_files_df, "raw_json") == [
        (active_user,),
        (active_user,),
        ("{}",),
    ]


def test_snapshot_refresh_overwrites_only_stale_partitions(spark, tmp_path):
    def make_database(name: str, *users: tuple) -> ExportedDatabase:
        rows = [
            {"id": user_id, "created_at": NOON.replace(day=day), "country": country}
            for user_id, day, country in users
        ]
        append_parquet_file(tmp_path / name, "vod_users", rows)
        return ExportedDatabase(spark, f"{tmp_path}/{name}")

    location = f"{tmp_path}/days"
    empty_listing_df = make_df(spark, "landed_files", [])
    old_database = make_database("old", (1, 1, None), (2, 2, "a"), (3, 3, "a"))
    snapshots.catch_up(
        old_database,
        empty_listing_df,
        location,
        date(2026, 2, 1),
        date(2026, 2, 4),
        ["users"],
        date(2026, 3, 1),
    )
    files_before = list_data_files(location)
    new_database = make_database(
        "new", (1, 1, None), (2, 2, "A"), (3, 2, "a"), (4, 4, "a")
    )
    results = snapshot_refresh.refresh_snapshots(
        new_database, empty_listing_df, location
    )

    assert [bool(result.error) for result in results] == [True, True, False]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            snapshot_refresh.collect_refreshed_days(spark, results)
        )
    ] == [
        (1, 0, 0, 0, 1, "fresh"),
        (1, 1, 0, 1, 2, "refreshed"),
        (1, 0, 1, 0, 0, "emptied"),
    ]
    assert [
        name.split("/")[1] for name in files_before & list_data_files(location)
    ] == ["snapshot_date=2026-02-01"]


def test_failed_month_does_not_roll_back_other_months(spark, three_months):
    path = f"{three_months}/stats"
    empty_listing_df = make_df(spark, "landed_files", [])
    with pytest.raises(Exception, match="bad page"):
        recovery.recover_months(
            FailingFebruaryDatabase(spark, three_months),
            empty_listing_df,
            path,
            date(2024, 5, 1),
        )
    assert collect_sorted_rows(recovery.recovered_table(spark, path).read(), "id") == [
        (1,),
        (4,),
    ]


def test_repair_rerun_retries_failed_and_open_periods_and_skips_landed_ones(
    spark, three_months, caplog
):
    lake = Lake(f"{three_months}/lake")
    empty_listing_df = make_df(spark, "landed_files", [])

    def run_repair(database: ExportedDatabase, run_date: date) -> list[str]:
        ledger_df = repair_gaps(
            lambda: make_df(spark, "history_rows", []),
            database,
            empty_listing_df,
            lake,
            run_date,
            0,
        )
        return [
            status
            for _, status in collect_sorted_rows(
                ledger_df.filter("dataset = 'stats'"), "period_start", "status"
            )
        ]

    assert run_repair(
        FailingFebruaryDatabase(spark, three_months), date(2024, 4, 30)
    ) == ["landed", "failed", "empty", "open"]
    assert caplog.text.count("Trying again") == 5
    files_before = list_data_files(lake.bronze("stats"))
    assert Counter(
        run_repair(ExportedDatabase(spark, three_months), date(2024, 5, 1))
    ) == {"landed": 3, "empty": 2}
    assert [
        name.split("/")[0]
        for name in files_before & list_data_files(lake.bronze("stats"))
    ] == ["period=2024-01"]


def repair_and_summarize_months(spark, export_dir) -> list[tuple]:
    """Repair gaps from ``export_dir`` and return each month's status, row count and ID range for January to April 2024."""
    database = ExportedDatabase(spark, str(export_dir))
    lake = Lake(f"{export_dir}/lake")
    history_df = make_df(spark, "history_rows", [])
    listing_df = make_df(spark, "landed_files", [])
    ledger_df = repair_gaps(
        lambda: history_df, database, listing_df, lake, date(2024, 4, 30), 0
    )
    return [
        row[3:7] for row in collect_sorted_rows(ledger_df.filter("dataset = 'stats'"))
    ]


def watched(row_id: int | None, month: int | None) -> dict:
    return {"id": row_id, "created_at": month and datetime(2024, month, 1)}


def test_repair_reads_only_files_containing_target_month(spark, tmp_path, monkeypatch):
    for month in (1, 12, 1, 2):
        append_parquet_file(tmp_path, "vod_watchings", [watched(month, month)])
    original_as_records = recovery.as_records

    def corrupt_december_then_convert(df):
        # Overwrite the December file with invalid Parquet so that any read of it fails.
        (tmp_path / "vod_watchings.parquet/part-002.parquet").write_text("not Parquet")
        return original_as_records(df)

    monkeypatch.setattr(recovery, "as_records", corrupt_december_then_convert)
    assert [status for status, *_ in repair_and_summarize_months(spark, tmp_path)] == [
        "landed",
        "landed",
        "empty",
        "empty",
    ]


def test_repair_handles_months_spanning_files_duplicates_and_null_ids(spark, tmp_path):
    export_dir = tmp_path / "export é 100%"
    for rows in (
        [(9, 1), (9, 1), (5, 4)],
        [],
        [(None, 2), (7, None)],
        [(1, 1), (None, 1)],
    ):
        append_parquet_file(
            export_dir, "vod_watchings", [watched(*row) for row in rows]
        )
    assert repair_and_summarize_months(spark, export_dir) == [
        ("landed", 4, 1, 9),
        ("landed", 1, None, None),
        ("empty", 0, None, None),
        ("open", 1, 5, 5),
    ]


def test_retry_picks_up_files_added_since_failed_attempt(spark, tmp_path, monkeypatch):
    for month in (1, 2):
        append_parquet_file(tmp_path, "vod_watchings", [watched(month, month)])
    original_replace_partitions = PeriodTable.replace_partitions

    def fail_january_once(table, df, target_partitions, **kwargs):
        if target_partitions == [table.folder("2024-01")]:
            monkeypatch.undo()
            append_parquet_file(tmp_path, "vod_watchings", [watched(3, 1)])
            raise OSError("storage is away")
        return original_replace_partitions(table, df, target_partitions, **kwargs)

    monkeypatch.setattr(PeriodTable, "replace_partitions", fail_january_once)
    assert repair_and_summarize_months(spark, tmp_path)[:2] == [
        ("landed", 2, 1, 3),
        ("landed", 1, 2, 2),
    ]
