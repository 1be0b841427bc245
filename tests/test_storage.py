"""Tests for lake tables, merges, JSON state files and the shared scratch directory."""

import shutil
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    list_data_files,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    run_with_write_limit,
)
from viewlake import scratch
from viewlake.files import JsonStateFile
from viewlake.schemas import LONG, STRING, schema
from viewlake.sinks import buffered
from viewlake.sinks.merge import MergeTable, merge_by_aggregation
from viewlake.sinks.table import Table, value_count_aggregates

TABLE_SCHEMA = schema(part=STRING, n=LONG)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "part string, n bigint", values)


@pytest.fixture
def table(spark, tmp_path) -> MergeTable:
    return MergeTable(
        spark, f"{tmp_path}/table", TABLE_SCHEMA, ("part",), free_text=("part",)
    )


def add(table: MergeTable, batch_df, batch_id: int) -> None:
    table.merge(batch_df, merge_by_aggregation(["part"], n=F.sum("n")), batch_id)


def test_missing_table_reads_as_empty_but_read_existing_raises(table):
    assert table.read().collect() == []
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.read_existing()


def test_arbitrary_strings_round_trip_as_partition_values(table, rows):
    values = [
        "20260130",
        " A",
        "a",
        "a/b=%41{c}*",
        "é\t",
        "x" * 500,
        "y" * 500,
        "a\0b",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    values += ["__UNUSABLE_NAME__", "/" * 83, "/" * 84, "z" * 250, "z" * 251, None]
    table.replace(rows(*zip(values, count())))
    assert collect_sorted_rows(table.read(), "n", "part") == list(enumerate(values))
    assert Path(table.path, "part=" + "z" * 250).is_dir()
    for value in ("a/b=%41{c}*", "x" * 500, None):
        assert (value,) in collect_sorted_rows(
            table.read_partitions(rows((value, 0))), "part"
        )


def test_filter_on_free_text_column_prunes_partitions(table, rows):
    table.replace(rows(("a", 1), ("b", 2)))
    for path in Path(table.path, "part=b").glob("part-*"):
        path.write_bytes(b"unreadable")
    filtered_df = table.read().filter(col("part") == "a")
    assert collect_sorted_rows(filtered_df) == [("a", 1)]
    assert "PartitionFilters: []" not in get_physical_plan(filtered_df)


def test_replace_partitions_preserves_other_partitions(table, rows):
    table.replace(rows(("a", 1), ("b", 2)))
    metrics = table.replace_partitions(
        rows(("b", 3), ("c", 4), ("c", 5)), **value_count_aggregates("part", "ac")
    )
    assert metrics == {"rows": 3, "a": 0, "c": 2}
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3), ("c", 4), ("c", 5)]
    table.replace(rows(("d", 6)))
    assert collect_sorted_rows(table.read()) == [("d", 6)]


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_replace_preserves_existing_rows_on_task_failure(
    spark, tmp_path, rows, partition_by
):
    table = Table(spark, f"{tmp_path}/table", TABLE_SCHEMA, partition_by)
    table.replace(rows(("a", 1), ("b", 2)))
    failing_df = spark.range(2).selectExpr(
        "'a' AS part", "IF(id = 1, raise_error('disk is full'), id) AS n"
    )
    with pytest.raises(Exception, match="disk is full"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read_existing()) == [("a", 1), ("b", 2)]


def test_replace_clears_stale_partitions_with_arbitrary_names(table, rows):
    table.replace(rows(("a b/%41*", 1), (None, 2), ("x" * 500, 3), ("kept", 4)))
    table.replace(rows(("kept", 5)))
    assert collect_sorted_rows(table.read()) == [("kept", 5)]


def test_replace_rejects_directory_containing_another_table(table, rows):
    rows(("a", 1)).write.parquet(table.path)
    files_before = list_data_files(table.path)
    with pytest.raises(ValueError, match="some other table"):
        table.replace(rows(("b", 2)))
    assert list_data_files(table.path) == files_before


def test_small_batches_are_buffered_until_merge_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buffered, "BATCHES_PER_MERGE", 4)
    base_table = MergeTable(
        spark, f"{tmp_path}/table", schema(TABLE_SCHEMA, id=LONG), ("part",)
    )
    buffered_table = buffered.BufferedTable(
        base_table, buffered.aggregate_strategy(["part", "id"], n=F.sum("n"))
    )
    buffered_table.add(
        spark.range(50_000).selectExpr("'a' AS part", "1L AS n", "id"), 0
    )

    row_counts, original_write = [], Table._write

    def spy_write(*args, **kwargs):
        row_counts.append((metrics := original_write(*args, **kwargs))["rows"])
        return metrics

    monkeypatch.setattr(Table, "_write", spy_write)
    for batch_id in (1, 2, 2, 3, 4, 4, 6):
        buffered_table.add(
            spark.range(3).selectExpr("'a' AS part", "1L AS n", "id"), batch_id
        )
    assert row_counts == [3, 3, 3, 50_000, 50_000, 3]
    assert collect_sorted_rows(buffered_table.read().groupBy("n").count()) == [
        (1, 49_997),
        (6, 3),
    ]
    buffered_table.flush()
    assert collect_sorted_rows(base_table.read().groupBy("n").count()) == [
        (1, 49_997),
        (6, 3),
    ]


def test_merge_rewrites_only_affected_partitions(table, rows):
    add(table, rows(("a", 1), (None, 1)), 0)
    files_before = list_data_files(table.path)
    add(table, rows((None, 2)), 1)
    assert collect_sorted_rows(table.read()) == [(None, 3), ("a", 1)]
    assert {
        name.partition("/")[0] for name in files_before & list_data_files(table.path)
    } == {"part=a"}


def test_interrupted_merge_applies_batch_exactly_once(table, rows):
    for batch_id in range(7):
        batch_df = rows(("a", 1), (f"new {batch_id}", 1))
        run_with_write_limit(
            lambda: add(table, batch_df, batch_id), writes=batch_id or 2
        )
        add(table, batch_df, batch_id)
    assert collect_sorted_rows(table.read()) == [
        ("a", 7),
        *((f"new {batch_id}", 1) for batch_id in range(7)),
    ]


def test_merge_recovers_from_failure_between_partition_delete_and_move(table, rows):
    add(table, rows(("a", 1)), 0)
    assert run_with_write_limit(lambda: add(table, rows(("a", 2)), 1), writes=2)
    shutil.rmtree(Path(table.path, "part=a"))
    add(table, rows(("a", 2)), 1)
    assert collect_sorted_rows(table.read()) == [("a", 3)]
    assert not list_data_files(f"{table.path}/_merge")


def test_merge_rejects_batches_from_new_checkpoint(table, rows):
    add(table, rows(("a", 1)), 5)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        add(table, rows(("a", 1)), 0)


def test_json_table_preserves_null_fields(spark, tmp_path, rows):
    Table(spark, str(tmp_path), TABLE_SCHEMA, file_format="json").append(
        rows(("é", None))
    )
    assert (
        "".join(path.read_text("utf-8") for path in tmp_path.glob("part-*"))
        == '{"part":"é","n":null}\n'
    )


def test_truncated_state_file_falls_back_to_previous_version(spark, tmp_path):
    state_file = JsonStateFile(spark, f"{tmp_path}/note")
    assert state_file.load(default="nothing") == "nothing"
    for value in ("first", "second", "third"):
        state_file.save(value)
    assert state_file.load() == "third"
    (tmp_path / "note-1.json").write_text("")
    assert state_file.load() == "second"
    state_file.save("fourth")
    assert state_file.load() == "fourth"


def test_pinned_setting_cannot_change(spark, tmp_path):
    state_file = JsonStateFile(spark, f"{tmp_path}/grain")
    state_file.pin("day")
    state_file.pin("day")
    with pytest.raises(ValueError, match="'day'"):
        state_file.pin("month")


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark, rows):
    with scratch.materialized(rows(("a", 1))) as materialized_df:
        path = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not path.exists()


def test_cleanup_scratch_preserves_unrelated_files(spark, rows):
    unrelated_file = Path(spark.conf.get("spark.checkpoint.dir"), "foreign")
    unrelated_file.write_text("")
    scratch_file = Path(
        scratch.materialize(rows(("a", 1))).inputFiles()[0].removeprefix("file://")
    )
    scratch.cleanup_scratch(spark)
    assert unrelated_file.exists()
    assert not scratch_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(fake_spark)
