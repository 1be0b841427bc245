"""Split candidate groups into bounded-size tiles for pairwise comparison, and label the connected components."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from viewlake.llm.tasks import materialize
from viewlake.operators.graphs import connected_components
from viewlake.operators.joins import lookup

TILE_COLUMNS = ("first_block", "second_block")


def into_tiles(
    members: DataFrame, group_columns: Sequence[str], block_weight: int
) -> DataFrame:
    """Hash-partition each group into blocks of about ``block_weight`` and replicate rows to block pairs (``TILE_COLUMNS``).

    ``members`` must have ``node``, ``weight`` and a ``settled`` flag. Each pair in a group is compared in exactly
    one tile, unless both members are settled. ``is_first`` marks the rows that belong to the tile's first block.
    """

    def count_blocks(condition):
        required_blocks = ceil(
            F.sum(when(condition, col("weight")).otherwise(0)) / block_weight
        )
        return least(required_blocks, count_if(condition))

    is_settled = col("settled")
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    block_counts = members.groupBy(*group_columns).agg(
        count_blocks(~is_settled).alias("open_blocks"),
        count_blocks(is_settled).alias("settled_blocks"),
    )
    # Few groups need more than one block. Materialize them so Spark can decide whether to broadcast the join.
    with_counts = lookup(
        members,
        materialize(block_counts.filter(open_blocks + settled_blocks > 1)),
        group_columns,
    )
    with_counts = with_counts.withColumn(
        "open_blocks", coalesce(open_blocks, (~is_settled).cast("bigint"))
    )
    with_counts = with_counts.fillna({"settled_blocks": 0}).filter(open_blocks > 0)

    node_hash = xxhash64("node")
    block = when(is_settled, open_blocks + pmod(node_hash, settled_blocks)).otherwise(
        pmod(node_hash, open_blocks)
    )
    partner_blocks = sequence(
        lit(0), open_blocks + when(is_settled, 0).otherwise(settled_blocks) - 1
    )
    return with_counts.select(
        *members.columns, block.alias("block"), explode(partner_blocks).alias("partner")
    ).select(
        *members.columns,
        least("block", "partner").alias("first_block"),
        greatest("block", "partner").alias("second_block"),
        (col("block") <= col("partner")).alias("is_first"),
    )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given the edges ``(left, right)``.

    A tile emits this single edge per member instead of all its pairs, which yields the same components.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def with_component_ids(df: DataFrame, id_column: str, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``id_column`` value in the connected component of each row's ``node``.

    ``links`` is an edge list with columns ``node`` and ``root``. A row with a null node forms its own component.
    """
    components = connected_components(links.select("node", "root").toDF("src", "dst"))
    df = materialize(
        lookup(df, components, ["node"]).withColumn(
            "component", coalesce("component", "node")
        )
    )
    min_ids = df.groupBy("component").agg(F.min(id_column).alias("component_id"))
    labeled = lookup(df, min_ids, ["component"]).drop("component")
    return labeled.withColumn("component_id", coalesce("component_id", id_column))
