"""Readers for input tables stored at ``<folder>/<name>.parquet``, as a single file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewlake import files
from viewlake.schemas import INPUT_TABLE_SCHEMAS

# A micro-batch reads whole files up to this total size, and always at least one file.
MAX_BATCH_BYTES = 16 * 1024**3


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        table_path(folder, name)
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables, in the given order."""
    return [read_table(spark, folder, name) for name in names]


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files in size-limited micro-batches. New files in a directory are picked up as they appear."""
    if files.is_file(spark, path):
        # The file source treats a plain path as a directory, but accepts a glob that matches a single file.
        folder, _, name = files.qualify_path(spark, path).rpartition("/")
        path = f"{folder}/{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream an input table with its declared schema."""
    return stream_files(
        spark, table_path(folder, name), INPUT_TABLE_SCHEMAS[name], batch_bytes
    )
