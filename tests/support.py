"""Test helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewlake import files
from viewlake.catalog import load_sql
from viewlake.schemas import INPUT_TABLE_SCHEMAS
from viewlake.sinks.table import Table

NOON = datetime(2026, 2, 25, 12)


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame using the schema of the named input table or a DDL string."""
    schema = INPUT_TABLE_SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[dict | tuple] | pa.Table
) -> str:
    """Append a Parquet file to an input table in ``data_dir`` and return the table's path."""
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(INPUT_TABLE_SCHEMAS[table_name], rows)
    )
    # Write to a temporary file and rename it, so a stream watching the directory never reads a partial file.
    pq.write_table(arrow_table, path / "_unfinished")
    (path / "_unfinished").rename(
        path / f"part-{len(list(path.iterdir())):03d}.parquet"
    )
    return str(path)


def make_message(
    offset: int, value, topic="web.events", partition=0, at=NOON, key=None
) -> dict:
    """Build a row for one message log delivery. A dict value is serialized as JSON."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "topic": topic,
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_timestamp": at,
        "msg_key": None if key is None else str(key).encode(),
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in ``data_dir`` as views. Missing tables are created empty."""
    connection = duckdb.connect()
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        else:
            connection.register("no_rows", make_arrow_table(schema, []))
            connection.execute(f"CREATE TABLE {name} AS FROM no_rows")
            connection.unregister("no_rows")
    return connection


def assert_matches_sql(df: DataFrame, data_dir: str | Path, query_name: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the named SQL query run on ``data_dir``."""
    expected = connect_duckdb(data_dir).sql(load_sql(query_name)).to_arrow_table()
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def list_data_files(table_dir: str | Path) -> set[str]:
    """Return the relative paths of a table's data files. Rewriting a partition changes its file names."""
    paths = (path.relative_to(table_dir) for path in Path(table_dir).rglob("part-*"))
    return {
        str(path)
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def get_logged_metrics(caplog, job_name: str) -> list:
    """Return the metrics logged by ``job_name``, in order."""
    log_entries = (
        record.getMessage().partition(" ")
        for record in caplog.records
        if record.name == "viewlake"
    )
    return [
        json.loads(metrics_json)
        for name, _, metrics_json in log_entries
        if name == job_name
    ]


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_after(writes: int) -> Iterator[None]:
    """Allow ``writes`` table or marker writes, raising ``Stopped`` after the last one and on any later attempt."""
    remaining_writes = writes

    def with_write_limit(write_fn: Callable) -> Callable:
        def write_unless_stopped(*args, **kwargs):
            nonlocal remaining_writes
            remaining_writes -= 1
            result = write_fn(*args, **kwargs) if remaining_writes >= 0 else None
            if remaining_writes <= 0:
                raise Stopped
            return result

        return write_unless_stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_text", with_write_limit(files.write_text))
        patch.setattr(Table, "_write", with_write_limit(Table._write))
        yield


def run_with_write_limit(job: Callable[[], object], writes: int) -> bool:
    """Run ``job`` for at most ``writes`` writes and return whether it was interrupted."""
    try:
        with stopping_after(writes):
            job()
    except (Stopped, StreamingQueryException) as error:
        assert isinstance(error, Stopped) or Stopped.__name__ in str(error), error
        return True
    return False


def delete_last_commit(checkpoint_dir: str | Path) -> None:
    """Delete a checkpoint's last commit to simulate a crash between processing a micro-batch and committing it."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max((path.name for path in commits_dir.glob("[0-9]*")), key=int)
    (commits_dir / last_batch_id).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
