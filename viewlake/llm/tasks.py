"""Helpers for running this package's functions on executors in batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from viewlake import files
from viewlake.llm.arrays import lengths_to_offsets
from viewlake.scratch import new_scratch_path, get_scratch_root

# Process text in slices small enough for the intermediate arrays to fit in the CPU cache.
MAX_SLICE_BYTES = 512 * 1024

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHIPPED_APP_IDS: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors, unless it was already submitted as an archive with ``--py-files``."""
    package_dir = Path(files.__file__).parent
    if spark.sparkContext.applicationId in _SHIPPED_APP_IDS or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    scratch_dir = files.ScratchDirectory(
        spark, get_scratch_root(spark), "viewlake-code"
    )
    path = files.qualify_path(spark, f"{scratch_dir.path}/{scratch_dir.name}.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _SHIPPED_APP_IDS.add(spark.sparkContext.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(func, schema)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, deleting its shuffle files right after the write."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, so trial runs reflect a full run's plan and cost."""
    return df.hint("merge")


def slice_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches into slices with at most ``MAX_SLICE_BYTES`` in ``column``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + MAX_SLICE_BYTES, "right"))
                - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def group_by_size(
    items: Iterable, limit: int, size: Callable[..., int] = len
) -> Iterator[list]:
    """Group consecutive items, yielding each group once its total size reaches ``limit`` or the input ends."""
    group, group_size = [], 0
    for item in items:
        group.append(item)
        group_size += size(item)
        if group_size >= limit:
            yield group
            group, group_size = [], 0
    if group:
        yield group


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark transfers much faster than an array."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
