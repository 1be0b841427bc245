"""Tests for exactly-once ingestion of logs into bronze despite duplicates, interruptions and topic failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, lit, raise_error, struct, to_json, when

from tests.support import (
    NOON,
    append_parquet_file,
    list_data_files,
    delete_last_commit,
    make_message,
    get_physical_plan,
    get_logged_metrics,
    collect_sorted_rows,
    session_settings,
    run_with_write_limit,
)
from viewlake.feeds import FIELD_ALIASES
from viewlake.functions.times import timestamp_ntz_literal
from viewlake.sinks.table import Table
from viewlake.sources.log import FileLog, MessageSpec
from viewlake.streaming.landing import (
    BronzeSink,
    IngestionStream,
    TopicProgress,
    ingest_vod,
    ingest_web,
)
from viewlake.streaming.runner import stop_polling
from viewlake.vod import bronze as vod_bronze
from viewlake.web import bronze as web_bronze

EVENT = {"report_type": "events", "eventCount": 3}


class WebLakeHarness:
    """A file-backed web log, read one file per micro-batch, and the bronze table it is ingested into."""

    def __init__(self, spark, base_dir):
        self.folder = base_dir
        self.log = FileLog(spark, f"{base_dir}/web_log.parquet", batch_bytes=1)
        self.bronze = web_bronze.bronze_table(spark, f"{base_dir}/bronze")

    def deliver(self, *messages: dict) -> None:
        append_parquet_file(self.folder, "web_log", messages)

    def ingest(self, run_time=NOON, **options) -> TopicProgress:
        return ingest_web(
            self.log, self.bronze.path, f"{self.folder}/checkpoint", run_time, **options
        )

    def offsets(self) -> list[int]:
        return [
            offset
            for (offset,) in collect_sorted_rows(self.bronze.read(), "kafka_offset")
        ]


@pytest.fixture
def lake(spark, tmp_path) -> WebLakeHarness:
    return WebLakeHarness(spark, tmp_path)


@pytest.fixture
def bronze_plans(monkeypatch) -> list[str]:
    """Capture the physical plan, before execution, of each DataFrame written to a bronze table."""
    plans, original_write = [], Table._write

    def capture_plan_and_write(table, df, *args, **options):
        if table.path.endswith("/bronze"):
            plans.append(get_physical_plan(df))
        return original_write(table, df, *args, **options)

    monkeypatch.setattr(Table, "_write", capture_plan_and_write)
    return plans


def test_each_batch_ingests_only_new_messages_and_logs_metrics(lake, caplog):
    lake.deliver(
        make_message(10, EVENT),
        make_message(10, EVENT),
        make_message(500, EVENT),
        make_message(10, EVENT, partition=1),
    )
    assert lake.ingest() == TopicProgress(3, {0: 501, 1: 11})

    lake.deliver(
        make_message(500, EVENT),
        make_message(11, EVENT),
        make_message(12, EVENT, topic="web.other"),
    )
    assert lake.ingest(NOON + timedelta(days=1)).rows_landed == 1
    assert lake.ingest() == TopicProgress()

    assert lake.offsets() == [10, 10, 11, 500]
    assert {name.rpartition("/")[0] for name in list_data_files(lake.bronze.path)} == {
        f"year=2026/month=2/day={day}/report_type=events" for day in (25, 26)
    }
    batches = [
        metrics["topics"]["web.events"]
        for metrics in get_logged_metrics(caplog, "landing")
    ]
    assert [
        (batch["rows_landed"], batch["next_offsets"]["0"]) for batch in batches
    ] == [(3, 501), (1, 501)]


def test_empty_batch_writes_nothing(lake):
    lake.deliver(make_message(1, EVENT, topic="web.other"))
    assert lake.ingest() == TopicProgress()
    assert not lake.bronze.exists()


def test_interruption_after_any_write_causes_no_loss_or_duplicates(lake):
    write_limit, interrupted = 0, True
    while interrupted:
        write_limit += 1
        lake.deliver(
            make_message(write_limit, EVENT), make_message(write_limit - 1, EVENT)
        )
        interrupted = run_with_write_limit(lake.ingest, write_limit)
        lake.ingest(NOON + timedelta(days=1))
    assert write_limit > 5
    assert lake.offsets() == list(range(write_limit + 1))


def test_partially_written_batch_is_completed_on_replay(lake):
    lake.deliver(make_message(1, EVENT), make_message(2, {"report_type": "page_views"}))
    lake.ingest()
    for name in list_data_files(lake.bronze.path):
        if "page_views" in name:
            (lake.folder / "bronze" / name).unlink()
    delete_last_commit(lake.folder / "checkpoint/stream")
    assert lake.ingest(NOON + timedelta(days=3)).rows_landed == 1
    assert lake.offsets() == [1, 2]


def test_malformed_messages_do_not_fail_ingestion(lake):
    # Synthetic poison-pill payloads.
    values = [
        None,
        b"\xff\xfe",
        "[" * 5000,
        {"report_type": "x" * 1000},
        {"report_type": "\0"},
        {"report_type": ""},
    ]
    lake.deliver(*(make_message(offset, value) for offset, value in enumerate(values)))
    lake.ingest()
    report_types = [
        report_type
        for _, report_type in collect_sorted_rows(
            lake.bronze.read(), "kafka_offset", "report_type"
        )
    ]
    assert report_types == ["unknown", "unknown", "unknown", "x" * 1000, "\0", None]


def test_parse_options_fill_missing_fields_in_polled_messages(lake):
    polled_payload = {
        "report_type": " ",
        "timestamp": "2026-02-24T23:59:59.5",
        "sessionSource": "a",
        "sessionMedium": "b",
    }
    lake.deliver(
        make_message(1, polled_payload),
        make_message(2, polled_payload | {"date": "20260101", "source": "own"}),
    )
    lake.ingest(
        parsing=web_bronze.ParseOptions(
            FIELD_ALIASES, date_from_timestamp=True, blank_as_unknown=True
        )
    )
    assert collect_sorted_rows(
        lake.bronze.read(), "kafka_offset", "report_type", "date", "source", "medium"
    ) == [
        (1, "unknown", "20260224", "a", "b"),
        (2, "unknown", "20260101", "own", "b"),
    ]


def test_polling_starts_on_empty_log_and_recovers_from_failed_batch(
    spark, lake, caplog, monkeypatch
):
    def fail_once(*_):
        monkeypatch.undo()
        raise OSError("storage is away")

    def wait_until(condition) -> None:
        deadline = time.monotonic() + 120
        while not (condition() or future.done() or time.monotonic() > deadline):
            time.sleep(0.2)

    monkeypatch.setattr(IngestionStream, "_append", fail_once)
    Path(lake.log.path).mkdir()
    publisher = FileLog(spark, lake.log.path, partitions=1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lake.ingest, every=1)
        wait_until(lambda: spark.streams.active)
        for batch_count in (1, 2):
            publisher.publish(
                "web.events",
                spark.range(1),
                MessageSpec(lit("{}"), timestamp_ntz_literal(NOON)),
            )
            wait_until(
                lambda: len(get_logged_metrics(caplog, "landing")) == batch_count
            )
        stop_polling()
    assert "storage is away" in caplog.text
    assert future.result().rows_landed == 2
    assert lake.offsets() == [0, 1]


def test_backlog_is_drained_in_bounded_batches_and_expired_offsets_are_reported(
    lake, caplog, monkeypatch
):
    monkeypatch.setattr(FileLog, "redelivers", False)
    lake.deliver(make_message(5, EVENT), make_message(6, EVENT))
    lake.ingest()
    lake.deliver(make_message(10, EVENT))
    lake.deliver(make_message(3, EVENT, partition=1))
    assert lake.ingest() == TopicProgress(2, {0: 11, 1: 4}, skipped_offsets=3)
    assert len(get_logged_metrics(caplog, "landing")) == 3


def test_vod_topics_are_ingested_raw_into_separate_partitions(spark, tmp_path):
    # The truncated JSON value is synthetic.
    messages = [
        make_message(1, '{"id":', "vod-user-fav", key=7),
        make_message(1, None, "vod-users"),
        make_message(1, "", "vod-x"),
    ]
    log = FileLog(spark, append_parquet_file(tmp_path, "vod_log", messages))
    progress = ingest_vod(log, f"{tmp_path}/bronze", f"{tmp_path}/checkpoint", NOON)

    assert progress["vod-user-fav"] == progress["vod-users"] == TopicProgress(1, {0: 2})
    assert progress["vod-programs"] == TopicProgress()
    bronze_df = vod_bronze.bronze_table(spark, f"{tmp_path}/bronze").read()
    raw_rows = collect_sorted_rows(bronze_df, "table_name", "kafka_key", "raw_json")
    assert raw_rows == [("user_fav", "7", '{"id":'), ("users", None, None)]
    assert collect_sorted_rows(
        vod_bronze.bronze_to_messages(bronze_df)
    ) == collect_sorted_rows(log.read(progress).drop("msg_headers"))


def test_failed_topic_is_retried_later_without_blocking_other_topics(spark, tmp_path):
    bronze = vod_bronze.bronze_table(spark, f"{tmp_path}/bronze")
    topic_filters = {
        f"vod-{table}": col("table_name") == table for table in ("users", "programs")
    }

    def fail_on_users_topic(messages_df):
        value = when(col("table_name") == "users", raise_error("folder is read-only"))
        return vod_bronze.raw_rows(messages_df).withColumn(
            "raw_json", value.otherwise(col("raw_json"))
        )

    def ingest(transform) -> dict[str, TopicProgress]:
        sink = BronzeSink(bronze, transform, topic_filters, vod_bronze.DEDUP_KEY)
        return IngestionStream(
            FileLog(spark, f"{tmp_path}/vod_log.parquet"),
            sink,
            f"{tmp_path}/progress",
            NOON,
        ).run()

    append_parquet_file(
        tmp_path, "vod_log", [make_message(1, "{}", topic) for topic in topic_filters]
    )
    progress = ingest(fail_on_users_topic)
    assert "read-only" in progress["vod-users"].error
    assert progress["vod-programs"] == TopicProgress(1, {0: 2})
    assert collect_sorted_rows(bronze.read(), "table_name") == [("programs",)]

    assert ingest(vod_bronze.raw_rows)["vod-users"] == TopicProgress(rows_landed=1)
    assert ingest(vod_bronze.raw_rows)["vod-users"] == TopicProgress()
    assert collect_sorted_rows(bronze.read(), "table_name") == [
        ("programs",),
        ("users",),
    ]
    assert not list_data_files(tmp_path / "progress/parked")


def test_large_dumps_are_ingested_without_shuffle_or_caching(
    spark, tmp_path, bronze_plans
):
    log = FileLog(spark, f"{tmp_path}/log", partitions=2)
    bronze = vod_bronze.bronze_table(spark, f"{tmp_path}/bronze")
    message_spec = MessageSpec(
        to_json(struct("id")), timestamp_ntz_literal(NOON), key=col("id")
    )
    for _ in range(2):
        log.publish("vod-watchings", spark.range(100_000), message_spec)
        log.publish("vod-users", spark.range(3), message_spec)
        progress = ingest_vod(log, bronze.path, f"{tmp_path}/checkpoint", NOON)
        assert (
            progress["vod-watchings"].rows_landed,
            progress["vod-users"].rows_landed,
        ) == (100_000, 3)

    assert [("Exchange" in plan, "InMemory" in plan) for plan in bronze_plans] == 2 * [
        (False, False)
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    dump_counts_df = (
        bronze.read()
        .groupBy("table_name", "kafka_key", "raw_json")
        .agg(count("*").alias("dumps"))
    )
    assert collect_sorted_rows(
        dump_counts_df.groupBy("table_name", "dumps").count()
    ) == [("users", 2, 3), ("watchings", 2, 100_000)]


def test_deduplicating_few_messages_does_not_shuffle_whole_batch(
    spark, lake, bronze_plans
):
    lake.deliver(
        *(make_message(offset, EVENT) for offset in [*range(20_000), 63, 64, 64])
    )
    lake.deliver(
        *(
            make_message(offset, EVENT)
            for offset in [*range(20_000, 40_000), 63, 19_999, 19_999, 20_000]
        )
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert lake.ingest().rows_landed == 40_000
    assert ["SortMergeJoin" in plan for plan in bronze_plans] == [False, False]
    assert lake.offsets() == list(range(40_000))


def test_log_and_bronze_use_zstd_compression(spark, tmp_path):
    log = FileLog(spark, f"{tmp_path}/log", partitions=1)
    bronze_path = f"{tmp_path}/bronze"
    log.publish(
        "vod-users", spark.range(3), MessageSpec(lit("{}"), timestamp_ntz_literal(NOON))
    )
    ingest_vod(log, bronze_path, f"{tmp_path}/checkpoint", NOON)
    for directory in (log.path, bronze_path):
        footers = [
            pq.read_metadata(f"{directory}/{name}")
            for name in list_data_files(directory)
        ]
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }
