"""Row-limited extracts of database tables for development. Extracts are deterministic and flag truncation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, shiftright

from viewlake.operators.frames import union_all
from viewlake.operators.joins import lookup
from viewlake.runs import TaskResult, report, run_concurrently
from viewlake.schemas import BOOLEAN, LONG, TIMESTAMP_NTZ, schema
from viewlake.scratch import materialize, materialized
from viewlake.sinks.table import Table
from viewlake.sources.database import Database

EXTRACT_TABLES = ("watchings", "users", "contents", "user_subscriptions")
MAX_EXTRACT_ROWS = 50_000

_BLOCK_BITS = 14
_COMMON_SCHEMA = schema(
    id=LONG,
    created_at=TIMESTAMP_NTZ,
    position=LONG,
    source_rows=LONG,
    truncated=BOOLEAN,
)


def limit_by_lowest_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest ``id``, adding ``position``, ``source_rows`` and ``truncated``.

    ``id`` must be unique. ``orderBy().limit()`` would shuffle ``max_rows`` full rows from every task to a single
    one. Counting ids per block instead gives each block's offset and an upper bound on ``id`` to filter the scan.
    """
    block = shiftright("id", _BLOCK_BITS).alias("_block")
    with materialized(df.groupBy(block).count()) as block_counts:
        lowest_blocks = block_counts.orderBy("_block").limit(max_rows)
        block_offsets = materialize(
            lowest_blocks.select(
                "_block",
                (F.sum("count").over(Window.orderBy("_block")) - col("count")).alias(
                    "_start"
                ),
                block_counts.agg(F.sum("count")).scalar().alias("source_rows"),
            ).filter(col("_start") < max_rows)
        )
    last_block = block_offsets.agg(F.max("_block")).first()[0] or 0
    candidates = df.filter(col("id") <= ((last_block + 1) << _BLOCK_BITS) - 1)
    index_in_block = row_number().over(Window.partitionBy("_block").orderBy("id")) - 1
    return (
        lookup(candidates.select("*", block), block_offsets, ["_block"], "inner")
        .withColumns(
            {
                "position": col("_start") + index_in_block,
                "truncated": col("source_rows") > max_rows,
            }
        )
        .filter(col("position") < max_rows)
        .drop("_block", "_start")
    )


def extract_tables(
    database: Database,
    location: str,
    max_rows: int = MAX_EXTRACT_ROWS,
    tables: Iterable[str] = EXTRACT_TABLES,
) -> list[TaskResult]:
    """Overwrite ``<location>/<table>`` with each table's extract, keeping all columns, and return the row counts."""

    def extract_table(table: str) -> int:
        extract_df = limit_by_lowest_id(database.table(table), max_rows)
        return Table(database.spark, f"{location}/{table}", extract_df.schema).replace(
            extract_df
        )["rows"]

    return report(
        "extract_tables", run_concurrently(database.spark, tables, extract_table)
    )


def read_extracts(
    spark: SparkSession, location: str, tables: Iterable[str] = EXTRACT_TABLES
) -> DataFrame:
    """Read the stored extracts and union them on their common columns."""
    return union_all(
        Table(spark, f"{location}/{table}", _COMMON_SCHEMA)
        .read()
        .select(lit(table).alias("table_name"), "*")
        for table in tables
    )
