"""Tests for the output, metrics and rerun behavior of the web jobs."""

import json
from datetime import date, timedelta

import pytest

from tests.support import (
    NOON,
    list_data_files,
    make_df,
    make_message,
    get_logged_metrics,
    collect_sorted_rows,
    run_with_write_limit,
)
from viewlake.sources.log import FileLog
from viewlake.web import bronze, history, polls, quality, silver
from viewlake.web.cleaning import FULL_KEY
from viewlake.web.silver_reports import (
    MAX_LISTED_REPORT_TYPES,
    ValidationSummary,
    validate,
)


def line(offset: int, report_type="events", day="20260225", **fields) -> dict:
    """Build a bronze row. A higher offset represents a later message."""
    envelope = {
        "kafka_partition": 0,
        "kafka_offset": offset,
        "kafka_timestamp": NOON,
        "ingested_at": NOON,
    }
    return (
        envelope
        | {"year": 2026, "month": 2, "day": 25, "report_type": report_type, "date": day}
        | fields
    )


def folders(path) -> set[str]:
    return {name.rpartition("/")[0] for name in list_data_files(path)}


@pytest.fixture
def bronze_rows(spark):
    return lambda *rows: make_df(spark, "web_bronze", rows)


@pytest.fixture
def silver_table(spark, tmp_path):
    return silver.silver_table(spark, f"{tmp_path}/silver")


def test_publish_is_idempotent_and_withholds_responses_with_incomplete_rows(
    spark, tmp_path
):
    rows = [
        (1, "events", 0, NOON, ["é", "surplus"], [" 12 ", "3.0"]),
        (1, "events", 1, NOON, [None], ["1e-05", str(2**62 + 1)]),
        (1, "user_traffic", 0, NOON, ["a", "b"], ["1", "2", "0.5"]),
        (1, "user_traffic", 1, NOON, ["a"], ["1", "2", "0.5"]),
        (2, "unlisted", 0, NOON, [], []),
    ]
    log = FileLog(spark, f"{tmp_path}/log")
    first_run, second_run = (
        polls.publish_polls(make_df(spark, "report_rows", rows), log, str(tmp_path))
        for _ in range(2)
    )
    assert (first_run, second_run) == (
        polls.PublishResult(2, 2, 1),
        polls.PublishResult(0, 0, 0),
    )

    common_fields = {"report_type": "events", "timestamp": "2026-02-25T12:00:00"}
    published = collect_sorted_rows(log.read(["web.events"]), "msg_key", "msg_value")
    assert [(key, json.loads(value, parse_float=str)) for key, value in published] == [
        (
            None,
            common_fields
            | {"eventName": "é", "eventCount": 12, "eventCountPerUser": "3.0"},
        ),
        (
            None,
            common_fields
            | {"eventName": None, "eventCount": None, "eventCountPerUser": 2**62 + 1},
        ),
    ]
    withheld_df = spark.read.parquet(f"{tmp_path}/responses/status=withheld")
    assert collect_sorted_rows(withheld_df, "poll_id", "report") == [
        (1, "user_traffic")
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/polls"), "poll_id", "messages_sent"
    ) == [(1, 2), (2, 0)]


def test_partial_responses_publish_each_row_exactly_once_despite_interruptions(
    spark, tmp_path
):
    log = FileLog(spark, f"{tmp_path}/log", partitions=1)

    def publish(num_rows: int) -> None:
        rows = [
            (1, "events", row_no, NOON, ["scroll"], ["1", "1"])
            for row_no in range(num_rows)
        ]
        polls.publish_polls(make_df(spark, "report_rows", rows), log, str(tmp_path))

    for num_rows, write_limit in enumerate((1, 3, 6), 1):
        assert run_with_write_limit(lambda: publish(num_rows), write_limit)
        publish(num_rows)
    assert collect_sorted_rows(
        polls.unpack_messages(log.read(["web.events"])), "row_no"
    ) == [(0,), (1,), (2,)]


def test_quarantine_counts_valid_messages_and_each_rejection_reason(
    spark, tmp_path, caplog
):
    # The malformed values are synthetic.
    values = [
        {"report_type": "events"},
        "",
        "{",
        {},
        {"report_type": "events", "sessions": "7", "newUsers": 1.0},
    ]
    messages_df = make_df(
        spark,
        "web_log",
        2 * [make_message(offset, value) for offset, value in enumerate(values)],
    )
    assert collect_sorted_rows(
        quality.quarantine(messages_df, f"{tmp_path}/quarantine"),
        "msg_offset",
        "reason",
        "bad_fields",
    ) == [
        (1, "empty", None),
        (2, "not_object", None),
        (3, "no_report_type", None),
        (4, "bad_metric", "newUsers,sessions"),
    ]
    assert get_logged_metrics(caplog, "quarantine") == [
        dict.fromkeys(["sound", *quality.FAULT_REASONS], 1) | {"unknown_report": 0}
    ]


def test_compaction_is_idempotent(bronze_rows, tmp_path, caplog):
    replayed = line(1, ingested_at=NOON + timedelta(hours=1))
    after_offset_reset = line(
        1,
        kafka_timestamp=NOON + timedelta(days=1),
        ingested_at=NOON + timedelta(days=1),
    )
    compacted_df = bronze.compact(
        bronze_rows(line(1), line(1), replayed, after_offset_reset), f"{tmp_path}/once"
    )
    bronze.compact(compacted_df.drop("copies", "last_ingested_at"), f"{tmp_path}/twice")
    assert [
        list(metrics.values())
        for metrics in get_logged_metrics(caplog, "compact_bronze")
    ] == [[4, 2, 2], [2, 2, 0]]


def test_build_silver_overwrites_table_and_reports_row_counts(
    bronze_rows, silver_table
):
    silver.write_silver(bronze_rows(line(0, "retired")), silver_table)
    event_rows = [
        line(
            n,
            " Events ",
            country=f"Land {n:02}",
            activeUsers=n,
            deviceCategory="TABLET",
        )
        for n in range(12)
    ]
    other_rows = [
        line(20, "page_views", None, activeUsers=9),
        line(21, "page_views", "", activeUsers=100),
        line(22, " "),
    ]
    result = silver.build_silver(
        bronze_rows(*event_rows, *other_rows), silver_table, NOON
    )

    top_countries = {f"Land {n:02}": n for n in range(11, 1, -1)}
    validation = ValidationSummary(
        13,
        {"events": 12, "page_views": 1},
        top_countries,
        {"Autre": 100, "Tablette": 66},
    )
    assert result == silver.SilverBuildResult(15, 14, 13, 1, validation)
    assert list(result.validation.top_countries) == list(top_countries)
    assert set(collect_sorted_rows(silver_table.read(), "date", "transformed_at")) == {
        (None, NOON),
        ("20260225", NOON),
    }
    assert not silver_table.read().filter("report_type = 'retired'").count()
    assert folders(silver_table.path) - {"report_type=retired/date=20260225"} == {
        "report_type=events/date=20260225",
        "report_type=page_views/date=__HIVE_DEFAULT_PARTITION__",
    }


def test_silver_rounds_half_up_on_decimal_representation(bronze_rows, silver_table):
    silver.write_silver(
        bronze_rows(line(1, averageSessionDuration=2.675, bounceRate=0.28505)),
        silver_table,
    )
    columns = (
        "averageSessionDuration",
        "avg_session_duration_min",
        "bounceRate",
        "bounce_rate_pct",
        "sessions",
    )
    assert collect_sorted_rows(silver_table.read(), *columns) == [
        (2.68, 0.04, 0.2851, 28.51, 0.0)
    ]


def test_merge_applies_only_newer_rows_and_is_idempotent(bronze_rows, silver_table):
    silver.write_silver(
        bronze_rows(line(5), line(5, day=None), line(5, day=None, city="Port")),
        silver_table,
    )
    unaffected_files = {
        name for name in list_data_files(silver_table.path) if "20260225" in name
    }
    updates_df = bronze_rows(line(4), line(6, day=None), line(7, day="20260226"))

    assert silver.merge_silver(updates_df, silver_table) == silver.SilverMergeResult(
        inserted=1, updated=1, kept=2
    )
    files_after_merge = list_data_files(silver_table.path)
    assert unaffected_files < files_after_merge
    assert silver.merge_silver(updates_df, silver_table) == silver.SilverMergeResult(
        inserted=0, updated=0, kept=4
    )
    assert list_data_files(silver_table.path) == files_after_merge


def test_interrupted_upsert_completes_on_retry(bronze_rows, silver_table):
    silver.write_silver(bronze_rows(line(0), line(0, city="Port")), silver_table)
    for write_limit in range(1, 5):
        updates_df = bronze_rows(line(write_limit))
        assert run_with_write_limit(
            lambda: silver.upsert_silver(updates_df, silver_table), write_limit
        )
        silver.upsert_silver(updates_df, silver_table)
        assert collect_sorted_rows(silver_table.read(), "city", "kafka_offset") == [
            (None, write_limit),
            ("Port", 0),
        ]


def test_validation_lists_top_report_types_and_counts_all_rows(spark):
    report_types = [f"type {i:03}" for i in range(MAX_LISTED_REPORT_TYPES + 50)]
    schema_ddl = "report_type string, country string, device_category_fr string, activeUsers double"
    df = make_df(
        spark,
        schema_ddl,
        [(name, None, "Autre", 1.0) for name in [*report_types, report_types[-1]]],
    )
    validation = validate(df)
    assert (validation.total_rows, validation.audience_by_device) == (
        len(report_types) + 1,
        {"Autre": len(report_types) + 1},
    )
    assert list(validation.rows_by_report_type) == [
        report_types[-1],
        *report_types[: MAX_LISTED_REPORT_TYPES - 1],
    ]
    assert validate(df.limit(0)) == ValidationSummary(0, {}, {}, {})


def test_upsert_skips_staging_for_new_partitions(
    bronze_rows, silver_table, monkeypatch
):
    monkeypatch.setattr(
        type(silver_table), "rewrite", lambda *_: pytest.fail("the rows were staged")
    )
    for offset, day in enumerate(["20260225", "20260226"]):
        silver.upsert_silver(bronze_rows(line(offset, day=day)), silver_table)
    assert collect_sorted_rows(silver_table.read(), "date", "kafka_offset") == [
        ("20260225", 0),
        ("20260226", 1),
    ]


def test_merge_on_full_key_distinguishes_traffic_sources(bronze_rows, silver_table):
    silver.write_silver(
        bronze_rows(line(1, source="a"), line(2, source="b")),
        silver_table,
        keys=FULL_KEY,
    )
    silver.merge_silver(bronze_rows(line(3, source=" A")), silver_table, keys=FULL_KEY)
    assert collect_sorted_rows(silver_table.read(), "source", "kafka_offset") == [
        ("a", 3),
        ("b", 2),
    ]


def make_response_row(row_id: int, day: str, metrics: int = 7) -> tuple:
    return row_id, [day, "/", "mobile", "Valmoria", "s", "m"], ["1"] * metrics


def test_backfill_overwrites_only_requested_windows_and_quarantines_invalid_rows(
    spark, tmp_path
):
    def run_backfill(
        windows: history.BackfillWindows, *rows: tuple
    ) -> history.BackfillResult:
        return history.backfill_history(
            make_df(spark, "history_rows", rows), str(tmp_path), windows
        )

    rows = [
        make_response_row(1, "20250110"),
        make_response_row(2, "20250121"),
        make_response_row(3, "20250126"),
    ]
    rows += [
        make_response_row(4, "20250132"),
        make_response_row(5, "20250101", metrics=6),
    ]
    assert run_backfill(
        history.BackfillWindows(date(2025, 1, 1), date(2025, 1, 25), 10), *rows
    ) == history.BackfillResult(2, 2, 2)
    assert folders(tmp_path / "windows") == {
        "window_start=2025-01-01",
        "window_start=2025-01-21",
    }
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    assert collect_sorted_rows(rejected_df, "row_id", "reason") == [
        (4, "invalid_date"),
        (5, "short_lists"),
    ]

    run_backfill(
        history.BackfillWindows(date(2025, 1, 21), date(2025, 2, 28), 10),
        make_response_row(6, "20250130"),
    )
    assert collect_sorted_rows(
        history.history_table(spark, str(tmp_path)).read(), "row_id", "window_end"
    ) == [
        (1, date(2025, 1, 10)),
        (6, date(2025, 1, 30)),
    ]


def test_backfill_rejects_windows_that_overlap_existing_ones(spark, tmp_path):
    history_df = make_df(spark, "history_rows", [make_response_row(1, "20250110")])
    history.backfill_history(
        history_df,
        str(tmp_path),
        history.BackfillWindows(date(2025, 1, 1), date(2025, 1, 31), 10),
    )
    with pytest.raises(ValueError, match="2025-01-01"):
        history.backfill_history(
            history_df,
            str(tmp_path),
            history.BackfillWindows(date(2025, 1, 5), date(2025, 1, 31), 10),
        )
    with pytest.raises(ValueError, match="2025-01-01"):
        history.backfill_history(
            history_df,
            str(tmp_path),
            history.BackfillWindows(date(2025, 1, 1), date(2025, 1, 4), 10),
        )
    history.backfill_history(
        history_df,
        str(tmp_path),
        history.BackfillWindows(date(2025, 1, 15), date(2025, 1, 31), 7),
    )
    assert history.history_table(spark, str(tmp_path)).read().count() == 1


def test_backfill_windows_reject_empty_date_range():
    with pytest.raises(ValueError):
        history.BackfillWindows(date(2025, 1, 2), date(2025, 1, 1))
