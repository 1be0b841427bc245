"""Joins that stay parallel when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from viewlake.scratch import materialize


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup ``table`` with few rows per key.

    ``where`` is an additional join condition.

    Spark broadcasts ``table`` if it is below the session's broadcast threshold. Otherwise, adaptive query
    execution (AQE) splits skewed partitions across tasks, but only if both sides come directly from a shuffle
    and no downstream operator relies on the join's partitioning. An aggregation on the same key before or
    after the join silently disables this optimization. Null-safe equality is planned with its own derived
    join keys, so this join never shares its partitioning and can always be split.
    """
    if not nulls_match:
        table = table.dropna(subset=list(keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_group_share(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of its group's ``value_col`` total, or null if the total is 0.

    Totals are aggregated and joined back because a window function would process each group in a single task.
    """
    rows = materialize(rows)
    totals = rows.groupBy(*keys).agg(F.sum(value_col).alias("_group_sum"))
    with_totals = lookup(rows, totals, keys, nulls_match=True)
    return with_totals.withColumn(output_col, try_divide(value_col, "_group_sum")).drop(
        "_group_sum"
    )


def find_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with the same ``keys`` (null-safe) as a lower ``id``, adding the lowest one as ``original_id``."""
    groups = rows.groupBy(*keys).agg(
        F.min("id").alias("original_id"), count("*").alias("_copies")
    )
    duplicate_groups = groups.filter(col("_copies") > 1).drop("_copies")
    return lookup(
        rows,
        duplicate_groups,
        keys,
        "inner",
        where=col("id") != col("original_id"),
        nulls_match=True,
    )
