"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewlake.functions.text import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_df_from_values(
    spark: SparkSession, values: Column, column_name: str
) -> DataFrame:
    """Create a DataFrame with one row per element of a constant array."""
    return spark.range(0, 1, numPartitions=1).select(explode(values).alias(column_name))


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_metrics_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame of job metrics, such as one row per day or table. Missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def select_exact_columns(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Select columns by exact name, quoting the names so that special characters are treated literally."""
    return df.selectExpr(*map(quoted, column_names))
