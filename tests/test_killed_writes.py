"""Tests for writing to a table after a previous application was killed before it could clean up."""

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_df, collect_sorted_rows
from viewlake.sinks.table import Table


def test_append_does_not_commit_stale_task_output_from_killed_write(spark, tmp_path):
    df = make_df(spark, "id bigint, day int", [(1, 5), (2, 5)])
    table = Table(spark, f"{tmp_path}/table", df.schema, ("day",))
    # Simulate a finished task's output in the directory where Spark stages it until the job commits.
    staging_dir = tmp_path / "table/_temporary/0/task_202603010000_0001_m_000000/day=5"
    staging_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [1]}), staging_dir / "part-00000-killed.parquet")

    table.append(df)
    assert collect_sorted_rows(table.read()) == [(1, 5), (2, 5)]
