"""Tests for the output, metrics and rerun behavior of the VOD jobs."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest

from tests.support import (
    NOON,
    append_parquet_file,
    list_data_files,
    make_df,
    make_message,
    get_logged_metrics,
    collect_sorted_rows,
    run_with_write_limit,
)
from viewlake.runs import TaskResult
from viewlake.schemas import WATCHINGS_SCHEMA
from viewlake.sources.database import ExportedDatabase
from viewlake.sources.log import FileLog
from viewlake.vod import dumps, extracts, marts, networks, publish, recovery, snapshots

MIDNIGHT = datetime(2026, 2, 25)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def database(spark, tmp_path) -> ExportedDatabase:
    return ExportedDatabase(spark, str(tmp_path))


def make_rows_created_at(*timestamps: datetime | None) -> list[dict]:
    return [
        {"id": row_id, "created_at": created_at}
        for row_id, created_at in enumerate(timestamps)
    ]


def listing(spark, *paths: str):
    return make_df(spark, "landed_files", [(path, 0, NOON) for path in paths])


def test_publish_uses_source_schemas_and_isolates_table_failures(
    spark, tmp_path, database
):
    append_parquet_file(
        tmp_path,
        "vod_programs",
        pa.table({"id": [7], "price": [Decimal("1.50")], "note": [None]}),
    )
    append_parquet_file(
        tmp_path, "vod_profiles", pa.table({"id": [1], "photo": [b"\x00"]})
    )
    append_parquet_file(
        tmp_path, "vod_category_category", [(2, 1, None), (None, 1, None), (2, 1, None)]
    )
    log = FileLog(spark, f"{tmp_path}/log")
    results = publish.publish_tables(
        database, log, ["programs", "category_category", "profiles", "users"]
    )

    assert results[:2] == [
        TaskResult("programs", 1),
        TaskResult("category_category", 3),
    ]
    assert "photo" in results[2].error
    assert "PATH_NOT_FOUND" in results[3].error
    published = collect_sorted_rows(
        log.read(publish.TABLE_TOPICS.values()), "msg_key", "msg_value"
    )
    category_link = {"child_id": 2, "parent_id": 1, "created_at": None}
    assert [(key, json.loads(value)) for key, value in published] == [
        (b"0", category_link | {"child_id": None}),
        (b"1", category_link),
        (b"2", category_link),
        (b"7", {"id": 7, "price": 1.5, "note": None}),
    ]


def test_structs_and_maps_are_published_as_nested_json(spark, tmp_path):
    schema_ddl = "id bigint, plan struct<since: date, note: string>, prices map<int, decimal(5,2)>, gone struct<a: int>"
    df = make_df(
        spark, schema_ddl, [(1, {"since": NOON.date()}, [(30, Decimal("1.50"))], None)]
    )
    log = FileLog(spark, str(tmp_path))
    publish.publish_rows(df, log, "topic", NOON)
    expected = {
        "id": 1,
        "plan": {"since": "2026-02-25", "note": None},
        "prices": {"30": 1.5},
        "gone": None,
    }
    assert json.loads(log.read(["topic"]).first().msg_value) == expected


def test_snapshot_overwrites_only_its_date_partition(spark, tmp_path, database):
    append_parquet_file(
        tmp_path,
        "vod_watchings",
        make_rows_created_at(
            MIDNIGHT - ONE_MICROSECOND, MIDNIGHT, MIDNIGHT + timedelta(days=1), None
        ),
    )
    append_parquet_file(tmp_path, "vod_users", [])
    location = f"{tmp_path}/snapshots"
    for day in (25, 26, 26):
        watchings, contents, users = snapshots.snapshot_previous_day(
            database, location, date(2026, 2, day)
        )

    assert (watchings, users) == (TaskResult("watchings", 1), TaskResult("users", 0))
    assert "PATH_NOT_FOUND" in contents.error
    assert not list_data_files(f"{location}/users")
    assert collect_sorted_rows(snapshots.read_snapshot_ids(spark, location), "id") == [
        (0,),
        (1,),
    ]
    assert (
        spark.read.parquet(f"{location}/watchings/snapshot_date=2026-02-25").schema
        == WATCHINGS_SCHEMA
    )


def test_catch_up_skips_listed_and_completed_days(spark, tmp_path, database):
    append_parquet_file(
        tmp_path,
        "vod_users",
        make_rows_created_at(*(MIDNIGHT + timedelta(days=day) for day in range(3))),
    )
    location = f"{tmp_path}/snapshots"
    snapshots.snapshot_previous_day(database, location, date(2026, 2, 26), ["users"])
    nightly_files = list_data_files(location)
    listing_df = listing(spark, "snapshots/users/2026-02-26/data.parquet")

    def run_catch_up() -> list[TaskResult]:
        return snapshots.catch_up(
            database,
            listing_df,
            location,
            date(2026, 2, 20),
            date(2026, 2, 28),
            ["users"],
        )

    assert [run_catch_up(), run_catch_up()] == [
        [TaskResult("users", 1)],
        [TaskResult("users", 0)],
    ]
    assert nightly_files < list_data_files(location)
    assert collect_sorted_rows(snapshots.read_snapshot_ids(spark, location), "id") == [
        (0,),
        (2,),
    ]


def test_snapshot_rerun_clears_day_whose_source_rows_were_deleted(spark, tmp_path):
    for name, rows in (("before", make_rows_created_at(MIDNIGHT)), ("after", [])):
        append_parquet_file(tmp_path / name, "vod_users", rows)
        database = ExportedDatabase(spark, f"{tmp_path}/{name}")
        snapshots.snapshot_previous_day(
            database, f"{tmp_path}/days", date(2026, 2, 26), ["users"]
        )
        assert snapshots.read_snapshot_ids(spark, f"{tmp_path}/days").count() == len(
            rows
        )


def test_open_period_is_reloaded_on_next_run(spark, tmp_path, database):
    for row_id, today in enumerate([date(2026, 2, 25), date(2026, 3, 1)]):
        append_parquet_file(
            tmp_path, "vod_watchings", [{"id": row_id, "created_at": NOON}]
        )
        recovery.recover_months(database, listing(spark), f"{tmp_path}/months", today)
        snapshots.catch_up(
            database,
            listing(spark),
            f"{tmp_path}/days",
            NOON.date(),
            today,
            ["watchings"],
            today,
        )
    assert collect_sorted_rows(
        recovery.recovered_table(spark, f"{tmp_path}/months").read(), "id"
    ) == [(0,), (1,)]
    assert collect_sorted_rows(
        snapshots.read_snapshot_ids(spark, f"{tmp_path}/days"), "id"
    ) == [(0,), (1,)]


def test_interrupted_recovery_resumes_only_unfinished_months(
    spark, tmp_path_factory, tmp_path
):
    export_dir = tmp_path_factory.mktemp("exports")
    append_parquet_file(
        export_dir,
        "vod_watchings",
        make_rows_created_at(*(datetime(2024, month, 1) for month in (1, 2, 4, 6))),
    )
    database = ExportedDatabase(spark, str(export_dir))
    listing_df = listing(
        spark, "stats/stats_2024-01.json", "stats/stats_2024-02.json.tmp"
    )

    def run_recovery() -> dict[str, str]:
        results = recovery.recover_months(
            database, listing_df, str(tmp_path), date(2024, 5, 15)
        )
        return {result.period: result.status for result in results}

    assert run_with_write_limit(run_recovery, writes=2)
    statuses = run_recovery()
    assert (statuses["2024-01"], statuses["2024-03"]) == ("present", "empty")
    assert {statuses["2024-02"], statuses["2024-04"]} == {"present", "recovered"}
    files_before = list_data_files(tmp_path)
    assert list(run_recovery().values()) == [
        "present",
        "present",
        "empty",
        "present",
        "empty",
    ]
    assert list_data_files(tmp_path) == files_before
    assert collect_sorted_rows(
        recovery.recovered_table(spark, str(tmp_path)).read(), "id"
    ) == [(1,), (2,)]


@pytest.mark.parametrize("cap", [1, 4, 6, 100])
def test_extract_keeps_lowest_ids_with_all_columns(spark, tmp_path, database, cap):
    ids = [-(2**40), -1, 3, 4, 2**14, 2**62]
    append_parquet_file(
        tmp_path,
        "vod_users",
        [{"id": user_id, "country": str(user_id)} for user_id in reversed(ids)],
    )
    extracts.extract_tables(database, f"{tmp_path}/extracts", cap, ["users"])
    extract_df = spark.read.parquet(f"{tmp_path}/extracts/users")
    assert collect_sorted_rows(
        extract_df, "position", "id", "country", "source_rows", "truncated"
    ) == [
        (position, user_id, str(user_id), 6, cap < 6)
        for position, user_id in enumerate(ids[:cap])
    ]


def test_invalid_watchings_are_quarantined_and_message_counts_reconcile(
    spark, tmp_path, caplog
):
    # The malformed values are synthetic.
    valid_record = {"id": 1, "created_at": "2026-02-25T12:00:00"}
    values = [
        valid_record,
        valid_record | {"watched_s": 9},
        None,
        '{"id": 1',
        valid_record | {"id": "1"},
        {"id": 2},
    ]
    messages_df = make_df(
        spark,
        "vod_log",
        2
        * [
            make_message(offset, value, "vod-watchings")
            for offset, value in enumerate(values)
        ],
    )
    assert collect_sorted_rows(
        dumps.build_watchings_silver(messages_df, str(tmp_path)), "id", "watched_s"
    ) == [(1, 9)]
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "msg_offset", "reason", "raw_json"
    )
    assert [reason for _, reason, _ in quarantined] == [
        "empty",
        "not_object",
        "bad_id",
        "bad_created_at",
    ]
    assert quarantined[1][2] == '{"id": 1'
    assert get_logged_metrics(caplog, "build_watchings_silver") == [
        {"valid": 2, "invalid": 4, "superseded": 1}
    ]


def test_incremental_fact_build_rewrites_only_recent_months(
    spark, awkward_dir, tmp_path
):
    database = ExportedDatabase(spark, awkward_dir)
    marts.build_watch_fact(database, str(tmp_path))
    files_before = list_data_files(tmp_path)
    marts.build_watch_fact(database, str(tmp_path), since=date(2026, 3, 20))
    assert {
        name.partition("/")[0] for name in files_before - list_data_files(tmp_path)
    } == {"period=2026-03", "period=2026-04"}
    fact_df = marts.watch_fact_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(fact_df, "id") == collect_sorted_rows(
        database.table("watchings"), "id"
    )


def test_playback_with_corrected_timestamp_is_not_duplicated(spark, tmp_path):
    for name, created_at in (("before", None), ("after", NOON)):
        for table in (
            "vod_contents",
            "vod_users",
            "vod_user_subscriptions",
            "vod_watchings",
        ):
            append_parquet_file(
                tmp_path / name, table, make_rows_created_at(created_at)
            )
        marts.build_watch_fact(
            ExportedDatabase(spark, f"{tmp_path}/{name}"), f"{tmp_path}/facts"
        )
    assert collect_sorted_rows(
        marts.watch_fact_table(spark, f"{tmp_path}/facts").read(), "id", "period"
    ) == [(0, "2026-02")]


def test_also_watched_ignores_duplicate_playbacks_and_null_ids(spark):
    def collect_also_watched(*playbacks: tuple) -> list[tuple]:
        return collect_sorted_rows(
            networks.also_watched(
                make_df(spark, "user_id bigint, content_id bigint", playbacks)
            )
        )

    null_id_rows = [(None, 1), (None, 2), (1, None), (None, None)]
    assert collect_also_watched(
        *null_id_rows, (1, 1), (1, 1), (1, 2), (2, 2), (3, 3)
    ) == [(1, 1, 2, 1, 0.5), (2, 1, 1, 1, 0.5)]
    assert collect_also_watched(*null_id_rows) == []
