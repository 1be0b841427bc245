"""Tests that streaming results do not depend on batch boundaries, arrival order or interruptions."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import EdgeCaseTableGenerator
from tests.support import (
    NOON,
    append_parquet_file,
    assert_matches_sql,
    list_data_files,
    delete_last_commit,
    make_message,
    run_with_write_limit,
)
from viewlake.schemas import WEB_REPORT_LINE_SCHEMA
from viewlake.sinks.buffered import BufferedTable
from viewlake.sources.log import FileLog, stored_log
from viewlake.sources.tables import read_table, stream_table
from viewlake.streaming import activation, audience, current_state, sessions, web_feed

NUM_BATCHES = 3
EVENING = NOON.replace(hour=20)


def silver_lines(log, location):
    return web_feed.follow_silver(log, location, NOON).select(
        *WEB_REPORT_LINE_SCHEMA.names
    )


# Maps each reference SQL statement name to its streaming job and the reader for each input table.
STREAMS = {
    "stream_silver_upsert": (silver_lines, {"web_log": stored_log}),
    "stream_report_volume": (web_feed.monitor_volume, {"web_log": stored_log}),
    "stream_feed_silence": (web_feed.monitor_silences, {"web_log": stored_log}),
    "vod_current_state": (current_state.follow_current_state, {"vod_log": stored_log}),
    "stream_program_daily_audience": (
        audience.follow_program_audience,
        {"vod_watchings": stream_table, "vod_contents": read_table},
    ),
    "stream_trending_contents": (
        audience.follow_trending,
        {"vod_watchings": stream_table},
    ),
    "stream_viewing_sessions": (
        sessions.follow_sessions,
        {"vod_watchings": stream_table},
    ),
    "stream_subscription_activation": (
        activation.follow_activation,
        {"vod_user_subscriptions": stream_table, "vod_watchings": stream_table},
    ),
}


def run_stream_with_interruptions(
    spark, base_dir, statement: str, stops: dict[int, int], seed: int = 2
) -> None:
    """Run a stream on out-of-order batches and assert that its result matches the reference SQL.

    Batch n is interrupted after ``stops[n]`` writes and then retried. The last batch is replayed.
    """
    job, readers = STREAMS[statement]
    tables = {name: getattr(EdgeCaseTableGenerator(seed), name)() for name in readers}

    def run_stream():
        return job(
            *(reader(spark, str(base_dir), name) for name, reader in readers.items()),
            f"{base_dir}/output",
        )

    for batch_index in range(NUM_BATCHES):
        for name, rows in tables.items():
            if readers[name] is not read_table:
                append_parquet_file(base_dir, name, rows[batch_index::NUM_BATCHES])
            elif batch_index == 0:
                append_parquet_file(base_dir, name, rows)
        if batch_index in stops:
            run_with_write_limit(run_stream, stops[batch_index])
        run_stream()
    delete_last_commit(base_dir / "output/checkpoint")
    assert_matches_sql(run_stream(), base_dir, statement)


@pytest.mark.parametrize("statement", STREAMS)
def test_result_is_unaffected_by_late_data_interruptions_and_replays(
    spark, tmp_path, statement
):
    run_stream_with_interruptions(spark, tmp_path, statement, stops={0: 3, 1: 3})


@pytest.mark.parametrize(
    "statement",
    ["vod_current_state", "stream_trending_contents", "stream_viewing_sessions"],
)
def test_result_includes_unflushed_batches(spark, tmp_path, monkeypatch, statement):
    monkeypatch.setattr(BufferedTable, "flush", lambda _: None)
    run_stream_with_interruptions(spark, tmp_path, statement, stops={2: 1})


def test_late_playback_does_not_scan_later_session_partitions(spark, tmp_path):
    def append_and_run(*day_offsets: int) -> None:
        append_parquet_file(
            tmp_path,
            "vod_watchings",
            [
                {"user_id": 1, "created_at": NOON + timedelta(day)}
                for day in day_offsets
            ],
        )
        sessions.follow_sessions(
            stream_table(spark, str(tmp_path), "vod_watchings"), f"{tmp_path}/output"
        )

    append_and_run(0, 60)
    (
        tmp_path
        / "output/sessions"
        / max(list_data_files(tmp_path / "output/sessions"))
    ).write_bytes(b"unreadable")
    append_and_run(0)
    with pytest.raises(StreamingQueryException):
        append_and_run(60)


@pytest.mark.parametrize(
    "statement", ["stream_silver_upsert", "stream_report_volume", "stream_feed_silence"]
)
def test_batches_without_relevant_messages_do_not_affect_result(
    spark, tmp_path, statement
):
    for offset, topic in enumerate(["web.other", "web.events", "web.other"]):
        append_parquet_file(
            tmp_path,
            "web_log",
            [
                make_message(offset, "{}", topic),
                make_message(9 + offset, "{}", topic, at=EVENING),
            ],
        )
    job, _ = STREAMS[statement]
    log = FileLog(spark, f"{tmp_path}/web_log.parquet", batch_bytes=1)
    assert_matches_sql(job(log, f"{tmp_path}/output"), tmp_path, statement)


def test_stale_message_does_not_rewrite_silver_partition(spark, tmp_path):
    def append_and_run(*messages: dict) -> set[str]:
        append_parquet_file(tmp_path, "web_log", messages)
        web_feed.follow_silver(
            stored_log(spark, str(tmp_path), "web_log"), f"{tmp_path}/output"
        )
        return list_data_files(tmp_path / "output/silver")

    dated = {"report_type": "events", "date": "20260225"}
    undated = {"report_type": "events"}
    files_before = append_and_run(make_message(5, dated), make_message(6, undated))
    files_after = append_and_run(make_message(4, dated), make_message(7, undated))
    assert [name.split("/")[1] for name in files_before & files_after] == [
        "date=20260225"
    ]


def test_partition_grain_of_existing_output_cannot_change(spark, tmp_path):
    append_parquet_file(tmp_path, "vod_watchings", [])
    watchings_df = stream_table(spark, str(tmp_path), "vod_watchings")
    sessions.follow_sessions(watchings_df, f"{tmp_path}/output", grain="day")
    with pytest.raises(ValueError, match="grain"):
        sessions.follow_sessions(watchings_df, f"{tmp_path}/output", grain="week")
