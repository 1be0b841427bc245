"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage and lets several branches of a job reuse it without
recomputation. The stored data survives executor loss.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from viewlake.files import ScratchDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maps (application ID, scratch root) to the parent directory of that application's scratch data.
_APP_SCRATCH_DIRS: dict[tuple[str, str], ScratchDirectory] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewlake-"))
    return sc.getCheckpointDir()


def _create_scratch_dir(spark: SparkSession, label: str) -> ScratchDirectory:
    app_key = (spark.sparkContext.applicationId, get_scratch_root(spark))
    app_dir = _APP_SCRATCH_DIRS.setdefault(
        app_key, ScratchDirectory(spark, app_key[1], "viewlake")
    )
    return ScratchDirectory(spark, app_dir.path, label)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch data. Previously materialized DataFrames can no longer be read."""
    for app_key in list(_APP_SCRATCH_DIRS):
        if app_key[0] == spark.sparkContext.applicationId:
            _APP_SCRATCH_DIRS.pop(app_key).discard()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the scratch root."""
    return _create_scratch_dir(spark, label).path


def _write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "rows"))


def materialize_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in a single pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count_if(condition).alias("matches"))
    )
    return materialized_df, observation.get["matches"]


@contextmanager
def materialized(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch data when the ``with`` block exits."""
    scratch_dir = _create_scratch_dir(rows.sparkSession, "rows")
    try:
        yield _write_and_read(rows, scratch_dir.path, partition_by)
    finally:
        scratch_dir.discard()
