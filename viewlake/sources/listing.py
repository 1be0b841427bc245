"""List the lake files written by legacy single-file tools. The periods they cover need no backfill."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, regexp_extract

from viewlake import files
from viewlake.schemas import INPUT_TABLE_SCHEMAS

# Path templates for monthly statistics, history windows (by start and end date) and daily table snapshots.
MONTH_PATH_TEMPLATE = "stats/stats_%s.json"
WINDOW_PATH_TEMPLATE = "history/%s_%s/data.parquet"
SNAPSHOT_PATH_TEMPLATE = "snapshots/%s/%s/data.parquet"


def list_files(spark: SparkSession, root_dir: str) -> DataFrame:
    """List the legacy files (at most a few per day) as relative ``file_path``, ``size_bytes`` and ``modified_at``."""
    patterns = (
        template.replace("%s", "*")
        for template in (
            MONTH_PATH_TEMPLATE,
            WINDOW_PATH_TEMPLATE,
            SNAPSHOT_PATH_TEMPLATE,
        )
    )
    entries = [
        entry
        for pattern in patterns
        for entry in files.list_matching_files(spark, root_dir, pattern)
    ]
    return spark.createDataFrame(entries, INPUT_TABLE_SCHEMAS["landed_files"])


def with_landed_at(
    chunks_df: DataFrame, listing_df: DataFrame, template: str, *path_cols: str
) -> DataFrame:
    """Add ``landed_at``, the modification time of the file at ``template`` formatted with ``path_cols``, or null."""
    expected_path = format_string(
        template, *(col(name).cast("string") for name in path_cols)
    )
    landed_df = listing_df.select("file_path", col("modified_at").alias("landed_at"))
    return (
        chunks_df.withColumn("file_path", expected_path)
        .join(landed_df, "file_path", "left")
        .drop("file_path")
    )


def parse_snapshot_listing(listing_df: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Extract ``table_name`` and ``snapshot_date`` from exact snapshot paths of ``tables``, dropping invalid dates."""
    pattern = rf"\A{re.escape(SNAPSHOT_PATH_TEMPLATE)}\z" % (
        "([^/]+)",
        "((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})",
    )
    table_col, date_col = (
        regexp_extract("file_path", pattern, group) for group in (1, 2)
    )
    parsed_df = listing_df.select(
        table_col.alias("table_name"), date_col.try_cast("date").alias("snapshot_date")
    )
    return parsed_df.filter(col("table_name").isin(*tables)).dropna()
