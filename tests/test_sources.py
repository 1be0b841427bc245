"""Tests for log, database and file listing sources. Kafka and JDBC are mocked at the Spark reader and use fake addresses."""

import os
from datetime import UTC, date, timedelta

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from tests.support import (
    NOON,
    make_df,
    make_message,
    collect_sorted_rows,
    run_with_write_limit,
)
from viewlake.functions.times import timestamp_ntz_literal
from viewlake.logs import offsets
from viewlake.sources.database import JdbcDatabase
from viewlake.sources.listing import list_files
from viewlake.sources.log import FileLog, KafkaLog, MessageSpec, header

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)


def mock_reader_load(monkeypatch, reader_cls: type, side_effect) -> list[dict]:
    """Patch the reader's ``load`` to call ``side_effect`` and return a list that records each call's options."""
    calls = []

    def load(_reader, **options):
        calls.append(options)
        return side_effect(options)

    monkeypatch.setattr(reader_cls, "load", load)
    return calls


def test_publish_assigns_contiguous_offsets_per_partition(spark, tmp_path):
    log = FileLog(spark, str(tmp_path), partitions=3)
    df = make_df(
        spark,
        "id int, at timestamp_ntz",
        [(n, NOON - timedelta(seconds=n)) for n in range(60)],
    )
    message_spec = MessageSpec(
        lit("é"), col("at"), key=col("id"), headers={"row": col("id")}
    )
    assert [log.publish("topic", df, message_spec) for _ in range(2)] == [60, 60]

    published = (
        log.read(["topic"])
        .withColumn("row", header("row"))
        .orderBy("msg_offset")
        .collect()
    )
    assert {
        (row.msg_key.decode(), row.row, row.msg_value.decode()) for row in published
    } == {(str(n), str(n), "é") for n in range(60)}
    for partition in range(3):
        partition_rows = [row for row in published if row.msg_partition == partition]
        assert [row.msg_offset for row in partition_rows] == list(
            range(len(partition_rows))
        )
        assert [row.msg_timestamp for row in partition_rows] == 2 * sorted(
            {row.msg_timestamp for row in partition_rows}
        )


def test_key_maps_to_same_partition_regardless_of_dump_size(spark, tmp_path):
    message_spec = MessageSpec(lit("v"), timestamp_ntz_literal(NOON), key=col("id"))
    FileLog(spark, str(tmp_path), partitions=3).publish(
        "topic", spark.range(200), message_spec
    )
    log = FileLog(spark, str(tmp_path))
    log.publish("topic", spark.range(2_000_000).filter("id < 500"), message_spec)
    assert (
        log.read(["topic"]).select("msg_key", "msg_partition").distinct().count() == 500
    )
    with pytest.raises(ValueError, match="has 3 partitions"):
        FileLog(spark, str(tmp_path), partitions=4).publish(
            "topic", spark.range(1), message_spec
        )


def test_publish_does_not_reread_old_dumps(spark, tmp_path):
    log = FileLog(spark, str(tmp_path), partitions=1)
    message_spec = MessageSpec(lit("v"), timestamp_ntz_literal(NOON))
    for _ in range(3):
        log.publish("topic", spark.range(2), message_spec)
    oldest_file = min(
        tmp_path.glob("topic=topic/*.parquet"), key=lambda path: path.stat().st_mtime_ns
    )
    oldest_file.write_bytes(b"unreadable")
    os.utime(oldest_file, (0, 0))
    log.publish("topic", spark.range(2), message_spec)
    oldest_file.unlink()
    assert collect_sorted_rows(log.read(["topic"]), "msg_offset") == [
        (offset,) for offset in range(2, 8)
    ]


def test_keyless_messages_are_distributed_across_partitions(spark, tmp_path):
    log = FileLog(spark, str(tmp_path), partitions=3)
    log.publish(
        "topic", spark.range(60), MessageSpec(col("id"), timestamp_ntz_literal(NOON))
    )
    assert collect_sorted_rows(
        log.read(["topic"]).select("msg_partition", "msg_key").distinct()
    ) == [(n, None) for n in range(3)]


def test_kafka_records_are_mapped_to_log_schema(spark, monkeypatch):
    records_df = make_df(
        spark,
        KAFKA_RECORD_SCHEMA,
        [(b"k", b"v", "a", 2, 7, NOON.replace(tzinfo=UTC), None)],
    )
    calls = mock_reader_load(monkeypatch, DataStreamReader, lambda _: records_df)
    messages_df = KafkaLog(
        spark, "broker.invalid:9092", 50_000, {"minPartitions": "64"}
    ).stream(["a", "b"])
    assert collect_sorted_rows(messages_df) == [("a", 2, 7, NOON, b"k", b"v", None)]
    expected = {
        "subscribe": "a,b",
        "maxOffsetsPerTrigger": "50000",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    assert expected.items() <= calls[0].items()


def test_kafka_publish_writes_key_value_and_headers(spark, monkeypatch):
    published = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: published.append(
            (options["topic"], writer._df.first())
        ),
    )
    message_spec = MessageSpec(
        lit("v"), timestamp_ntz_literal(NOON), key=col("id"), headers={"h": lit(1)}
    )
    assert (
        KafkaLog(spark, "broker.invalid:9092").publish(
            "topic", spark.range(1), message_spec
        )
        == 1
    )
    assert [(topic, record.asDict()) for topic, record in published] == [
        ("topic", {"key": b"0", "value": b"v", "headers": [("h", b"1")]})
    ]


def test_jdbc_read_is_partitioned_by_id_range(spark, monkeypatch):
    bounds_df = make_df(spark, "lowest bigint, highest bigint", [(5, 900)])
    table_df = make_df(spark, "id bigint", [])
    calls = mock_reader_load(
        monkeypatch,
        DataFrameReader,
        lambda options: bounds_df if "query" in options else table_df,
    )
    # The password is a dummy test value.
    database = JdbcDatabase(
        spark,
        "jdbc:postgresql://db.invalid/video",
        {"password": "made-up"},
        connections=4,
    )
    database.table("users")
    expected = {
        "dbtable": "users",
        "lowerBound": "5",
        "upperBound": "900",
        "numPartitions": "4",
    }
    assert expected.items() <= calls[-1].items()
    assert "made-up" not in repr(database)


def test_jdbc_single_day_read_is_split_across_all_connections(spark, monkeypatch):
    hourly_df = make_df(
        spark,
        "created_at timestamp_ntz",
        [(NOON + timedelta(hours=hour),) for hour in range(-20, 20)],
    )
    captured_predicates = []
    monkeypatch.setattr(
        DataFrameReader,
        "jdbc",
        lambda *_, predicates, properties: captured_predicates.extend(predicates)
        or hourly_df,
    )
    database = JdbcDatabase(spark, "jdbc:postgresql://db.invalid/video", connections=4)
    database.created_within("watchings", [(date(2026, 2, 25), date(2026, 2, 26))])
    assert [
        hourly_df.filter(predicate).count() for predicate in captured_predicates
    ] == [6, 6, 6, 6]


def test_jdbc_table_without_id_column_is_read_unpartitioned(spark, monkeypatch):
    calls = mock_reader_load(
        monkeypatch,
        DataFrameReader,
        lambda _: make_df(spark, "vod_category_category", []),
    )
    JdbcDatabase(spark, "jdbc:postgresql://db.invalid/video").table("category_category")
    assert [call.get("partitionColumn") for call in calls] == [None]


def test_list_files_returns_all_files_with_relative_paths(spark, tmp_path):
    lake_dir = tmp_path / "old lake"
    sizes = {
        "snapshots/users/2026-01-01/data.parquet": 3,
        "stats/stats_2024-01.json": 0,
    }
    for name, size in sizes.items():
        (lake_dir / name).parent.mkdir(parents=True)
        (lake_dir / name).write_text("x" * size)
    assert (
        dict(
            collect_sorted_rows(
                list_files(spark, str(lake_dir)), "file_path", "size_bytes"
            )
        )
        == sizes
    )
    assert list_files(spark, f"{tmp_path}/absent").collect() == []


def test_copy_next_slice_resumes_after_interruption(spark, tmp_path):
    messages = [
        make_message(offset, "{}") for offset in (100, 101, 101, 103, 104, 900)
    ] + [make_message(5, "{}", partition=1)]
    log_df = make_df(spark, "web_log", messages)
    saved_offsets_df = make_df(
        spark,
        "saved_offsets",
        [("web.events", 0, "unreadable"), ("web.events", 1, " 77 ")],
    )

    def copy_slice() -> list[int]:
        return [
            row[0]
            for row in collect_sorted_rows(
                offsets.copy_next_slice(
                    log_df, saved_offsets_df, str(tmp_path), size=3
                ),
                "kafka_offset",
            )
        ]

    assert copy_slice() == [100, 101]
    assert run_with_write_limit(copy_slice, writes=1)
    assert [copy_slice(), copy_slice(), copy_slice()] == [[103, 104], [900], []]
    assert spark.read.parquet(f"{tmp_path}/slices").count() == 5
    offsets_df = offsets.offsets_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(offsets_df, "msg_partition", "saved_text") == [
        (0, "901"),
        (1, " 77 "),
    ]
