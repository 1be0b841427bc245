"""Order-dependent operators for groups too large for a single task.

A standard window function sorts each key in one task. These operators range-partition the rows into evenly sized
blocks, regardless of key or time skew. They process each (key, block) in parallel, then combine only the first
and last row of each block.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from viewlake.operators.joins import lookup
from viewlake.scratch import materialize

# monotonically_increasing_id() stores the row index within its partition in the lower 33 bits.
_ROW_BITS = 33


def _with_range_block(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the range partition ID as ``_block``. Bounds are sampled, so materialize any derived result before reuse."""
    return df.repartitionByRange(*keys, *order_by).withColumn(
        "_block", spark_partition_id()
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], lag_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``lag_cols`` from the key's preceding row, or null for its first row.

    ``order_by`` must be unique within each key.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    previous_row = lag(struct(*lag_cols))

    flagged = materialize(
        _with_range_block(df, keys, order_by)
        .withColumns(
            {
                "previous": previous_row.over(block_window),
                "_last": lead(lit(1)).over(block_window).isNull(),
            }
        )
        .withColumn("_first", col("previous").isNull())
    )
    boundary_rows = flagged.filter(col("_first") | col("_last")).withColumn(
        "previous", previous_row.over(key_window)
    )
    return (
        flagged.filter(~col("_first"))
        .unionByName(boundary_rows.filter("_first"))
        .drop("_block", "_first", "_last")
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each run of consecutive equal ``value_col`` values into one row. ``order_by`` must be unique per key.

    Returns the keys, ``value_col``, ``run_no`` (1-based), ``run_rows``, and the structs ``run_start`` and
    ``next_start``, which hold the ``order_by`` columns of the first row of this run and of the next run.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy("run_start")
    key_window = Window.partitionBy(*keys).orderBy("run_start")

    def value_changed(window) -> Column:
        return (
            ~lag(struct(value_col)).over(window).eqNullSafe(struct(value_col))
        ).cast("int")

    partial_runs = materialize(
        _with_range_block(df, keys, order_by)
        .select(*keys, value_col, "_block", struct(*order_by).alias("run_start"))
        .withColumn("_piece", F.sum(value_changed(block_window)).over(block_window))
        .groupBy(*keys, "_block", "_piece")
        .agg(
            first(value_col).alias(value_col),
            F.min("run_start").alias("run_start"),
            count("*").alias("run_rows"),
        )
        .withColumn("next_start", lead("run_start").over(block_window))
    )

    # A block's first partial run may continue the previous run; its last advances run_no past the interior runs.
    is_first_in_block = col("_piece") == 1
    is_boundary = is_first_in_block | col("next_start").isNull()
    run_increment = when(is_first_in_block, value_changed(key_window)).otherwise(
        col("_piece") - 1
    )
    boundary_partials = partial_runs.filter(is_boundary).withColumns(
        {
            "run_no": F.sum(run_increment).over(key_window),
            "next_start": coalesce("next_start", lead("run_start").over(key_window)),
        }
    )
    boundary_runs = boundary_partials.groupBy(*keys, "run_no").agg(
        first(value_col).alias(value_col),
        F.sum("run_rows").alias("run_rows"),
        max_by("next_start", "run_start").alias("next_start"),
        F.min("run_start").alias("run_start"),
    )

    block_offsets = boundary_partials.filter(is_first_in_block).select(
        *keys, "_block", "run_no"
    )
    interior_runs = lookup(
        partial_runs.filter(~is_boundary),
        block_offsets,
        [*keys, "_block"],
        nulls_match=True,
    )
    interior_runs = interior_runs.withColumn(
        "run_no", col("run_no") + col("_piece") - 1
    )
    return boundary_runs.unionByName(interior_runs.drop("_block", "_piece"))


def row_index_in_partition() -> Column:
    """Return the 0-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 0-based global row number in ``order_by`` order, without a single-partition sort.

    Rows are range-partitioned, sorted and materialized with their index within the partition. Only the partition
    sizes are collected to the driver, to compute the offset of each partition.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), output_col: row_index_in_partition()}
        )
    )
    partition_sizes = dict(indexed.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    return indexed.withColumn(
        output_col, lit(list(offsets))[col("_slice")] + col(output_col)
    ).drop("_slice")
