"""End-to-end tests of every CLI command, chained as an operator would run them."""

import json
import shlex
import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_matches_sql, list_data_files, connect_duckdb
from viewlake import cli
from viewlake.catalog import get_named_queries, load_sql
from viewlake.cli import options

RUN_TIME_ARG = "--run-time 2026-03-01T06:00"


@pytest.fixture
def data(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture
def viewlake(spark, capsys, data, tmp_path):
    """Return a CLI runner that replaces DATA with the input directory and OUT with a temporary directory."""

    def run(command: str, status: int = 0):
        argv = [
            arg.replace("DATA", data).replace("OUT", str(tmp_path))
            for arg in shlex.split(command)
        ]
        assert cli.run(spark, cli.build_parser().parse_args(argv)) == status
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith(("{", "[")) else stdout

    return run


@pytest.fixture
def rows_in(data):
    """Return a function that counts the rows of a named SQL query."""
    return lambda query_name: len(
        connect_duckdb(data).sql(load_sql(query_name)).fetchall()
    )


def test_lists_queries_with_descriptions(capsys):
    assert cli.main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_named_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_parses_connection_urls_and_timestamps(spark, monkeypatch):
    # The URLs and username are dummy test values.
    command = "publish-tables --log kafka://a.invalid:1,b.invalid:2?kafka.security.protocol=SSL --batch-messages 9"
    args = cli.build_parser().parse_args(
        f"{command} --database jdbc:postgresql://db.invalid/video --connections 3".split()
    )
    log = options.open_log(spark, args)
    assert (log.servers, log.options) == (
        "a.invalid:1,b.invalid:2",
        {"kafka.security.protocol": "SSL"},
    )
    monkeypatch.setenv("VIEWLAKE_DB_USER", "reader")
    monkeypatch.delenv("VIEWLAKE_DB_PASSWORD", raising=False)
    database = options.open_database(spark, args)
    assert (database.options, database.connections, log.batch_messages) == (
        {"user": "reader"},
        3,
        9,
    )
    assert options.utc_time("2026-03-01T01:00+02:00") == datetime(2026, 2, 28, 23)


def test_query_writes_output_and_fails_if_path_exists(spark, viewlake, data, tmp_path):
    viewlake("query month_gap_plan --data DATA --output OUT/plan")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/plan"), data, "month_gap_plan")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        viewlake("query month_gap_plan --data DATA --output OUT/plan")


@pytest.mark.parametrize(
    "line",
    [
        "compact-web --bronze OUT/bronze --output OUT/bronze/",
        "build-silver --bronze OUT/bronze --silver OUT",
    ],
)
def test_rejects_output_path_that_would_overwrite_input(viewlake, line):
    with pytest.raises(ValueError, match="would overwrite --bronze"):
        viewlake(line)


def test_web_pipeline_end_to_end(viewlake, rows_in, tmp_path):
    publish_metrics = viewlake(
        "publish-polls --rows DATA/report_rows.parquet --log OUT/log --records OUT/records"
    )
    ingest_metrics = viewlake(
        f"ingest-web --log OUT/log --bronze OUT/bronze --checkpoint OUT/state --fill-fields {RUN_TIME_ARG}"
    )
    compact_metrics = viewlake("compact-web --bronze OUT/bronze --output OUT/compacted")
    assert (
        publish_metrics["messages_sent"]
        == ingest_metrics["rows_landed"]
        == compact_metrics["rows"]
        == rows_in("published_fields")
    )

    build_metrics = viewlake(
        "build-silver --bronze OUT/compacted --silver OUT/silver --full-key"
    )
    merge_metrics = viewlake(
        "merge-silver --bronze OUT/bronze --silver OUT/silver --since 2026-03-01 --full-key"
    )
    assert (
        build_metrics["rows_after"]
        == merge_metrics["kept"]
        == rows_in("web_poll_to_silver")
    )
    assert "Tablette" in viewlake("report-silver devices --silver OUT/silver")

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        viewlake("build-silver --bronze OUT/mistyped --silver OUT/silver")
    assert list_data_files(tmp_path / "silver")


def test_web_pipeline_is_idempotent(viewlake, tmp_path):
    audience = viewlake("web-audience --log DATA/web_log.parquet --lake OUT")
    bronze_files = list_data_files(tmp_path / "bronze")
    assert viewlake("web-audience --log DATA/web_log.parquet --lake OUT") == audience
    assert list_data_files(tmp_path / "bronze") == bronze_files


def test_backfills_history_and_builds_silver(viewlake, rows_in):
    backfill_metrics = viewlake(
        "backfill-history --rows DATA/history_rows.parquet --output OUT/history --window-days 90"
    )
    assert (backfill_metrics["windows"], backfill_metrics["rows_landed"]) == (
        8,
        rows_in("web_history_backfill"),
    )
    assert viewlake(
        "build-history-silver --history OUT/history --silver OUT/silver"
    ) == {"rows": rows_in("history_to_silver")}


def test_vod_pipeline_end_to_end(viewlake, data):
    playback_count, dated_count = (
        connect_duckdb(data)
        .sql("SELECT count(*), count(created_at) FROM vod_watchings")
        .fetchall()[0]
    )
    publish_results = viewlake(
        "publish-tables --database DATA --log OUT/log --tables watchings profiles",
        status=1,
    )
    assert [table["result"] for table in publish_results] == [playback_count, None]
    ingest_metrics = viewlake(
        "ingest-vod --log OUT/log --bronze OUT/bronze --checkpoint OUT/progress"
    )
    assert ingest_metrics["vod-watchings"]["rows_landed"] == playback_count
    assert (
        viewlake("compact-vod --bronze OUT/bronze")[0]["result"]["rows_after"]
        == playback_count
    )
    assert viewlake(
        "build-from-bronze watchings --bronze OUT/bronze --output OUT/watchings"
    ) == {"rows": dated_count}


def test_maintenance_commands_are_idempotent(viewlake):
    nightly_command = f"dump-and-land --database DATA --log OUT/log --lake OUT/lake --tables watchings {RUN_TIME_ARG}"
    assert viewlake(nightly_command) == viewlake(nightly_command)
    erase_command = "erase-accounts --bronze OUT/lake/bronze/vod --database DATA"
    assert [bool(viewlake(erase_command)) for _ in range(2)] == [True, False]
    viewlake("snapshot --run-date 2026-03-01 --database DATA --output OUT/days")
    tables = viewlake("refresh-snapshots --database DATA --output OUT/days")
    assert {day["status"] for table in tables for day in table["result"]} == {"fresh"}


def test_repair_gaps_fails_only_history_windows_when_history_is_missing(viewlake):
    periods = viewlake(
        "repair-gaps --rows OUT/absent --database DATA --lake OUT/lake --run-date 2024-02-10",
        status=1,
    )
    assert [period["result"] for period in periods] == ["failed"] * 23 + [
        "landed",
        "open",
    ]


@pytest.mark.parametrize(
    ("line", "statement"),
    [
        (
            "polls-to-silver --rows DATA/report_rows.parquet --log OUT/log --lake OUT",
            "web_poll_to_silver",
        ),
        (
            "quarantine-web --log DATA/web_log.parquet --output OUT",
            "web_message_quarantine",
        ),
        (
            "follow-web silences --log DATA/web_log.parquet --output OUT",
            "stream_feed_silence",
        ),
        (
            "follow-tables --log DATA/vod_log.parquet --output OUT --key-buckets 2",
            "vod_current_state",
        ),
        (
            "follow-playbacks audience --data DATA --output OUT --grain week",
            "stream_program_daily_audience",
        ),
        (
            "build-from-log change-history --log DATA/vod_log.parquet --output OUT",
            "vod_change_history",
        ),
        ("build-watch-fact --database DATA --output OUT", "vod_watch_fact"),
    ],
)
def test_single_table_commands_report_expected_row_count(
    viewlake, rows_in, line, statement
):
    assert viewlake(line) == {"rows": rows_in(statement)}


@pytest.mark.parametrize(
    ("line", "figure", "statement"),
    [
        ("snapshot --run-date 2026-03-01", "result", "vod_daily_snapshot"),
        (
            "catch-up --first 2026-02-28 --last 2026-02-28",
            "result",
            "vod_daily_snapshot",
        ),
        ("extract", "result", "vod_capped_extract"),
        (
            "recover-months --run-month 2026-03 --landed OUT/landed",
            "rows",
            "vod_month_recovery",
        ),
    ],
)
def test_database_extract_commands_report_expected_row_count(
    viewlake, rows_in, data, tmp_path, line, figure, statement
):
    for (relative_path,) in (
        connect_duckdb(data).sql("SELECT file_path FROM landed_files").fetchall()
    ):
        path = Path(f"{tmp_path}/landed/{relative_path}")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.touch()
    results = viewlake(f"{line} --database DATA --output OUT/copy")
    assert sum(result[figure] for result in results) == rows_in(statement)


def test_repeated_copy_slice_consumes_all_pending_messages(viewlake, rows_in, data):
    command = "copy-slice --log DATA/web_log.parquet --output OUT --saved-offsets DATA/saved_offsets.parquet"
    slice_sizes = list(iter(lambda: viewlake(command)["messages"], 0))
    consumer_lag_sql = f"SELECT sum(pending) FROM ({load_sql('log_consumer_lag')}) WHERE topic = 'web.events'"
    assert slice_sizes[0] == rows_in("log_resume_slice")
    assert [(sum(slice_sizes),)] == connect_duckdb(data).sql(
        consumer_lag_sql
    ).fetchall()
