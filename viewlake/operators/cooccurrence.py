"""Exact top-k item co-occurrence by shared owners, computed as a tiled sparse matrix product.

A self-join would produce n^2 rows for an owner of n items. To avoid materializing every pair, each task receives
baskets (arrays of items), counts co-occurrences for its assigned items in memory, and returns the top k.

Identical baskets are deduplicated, with their owner count kept as ``weight``. Four levels of partitioning then keep
each task small without dropping any data:

* items are hash-partitioned into *tiles*, sized by the number of basket entries each has to count;
* a hot item too large for one tile is split by owner into *shards*, whose partial counts Spark sums;
* baskets are split by item hash into *bands*, which limits array size for owners with many items;
* large baskets are salted into *parts*, so that replicating a basket to its tiles is spread over several tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    every,
    explode,
    explode_outer,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from viewlake.operators.joins import lookup
from viewlake.operators.ranking import top_k_per_group
from viewlake.scratch import materialize

ENTRIES_PER_TILE = 8_000_000
ITEMS_PER_BAND = 65_536

_PARTS_PER_TILE = 4
_PART_COLUMNS = ("owner", "weight", "parts", "part")


def top_cooccurring_items(
    owner_items: DataFrame,
    k: int,
    tile_entries: int = ENTRIES_PER_TILE,
    band_items: int = ITEMS_PER_BAND,
) -> DataFrame:
    """For each item, return the ``k`` others that share the most owners with it, breaking ties by lowest ID.

    ``owner_items`` must have distinct, non-null bigint (``owner``, ``item``) rows. Returns ``item``, ``rank``,
    ``partner``, ``shared``, and the owner counts ``item_owners`` and ``partner_owners``.

    A tile holds ``tile_entries`` bigint items, or twice as many if all items fit in an int.
    """
    owner_items = materialize(owner_items)
    basket_sizes = materialize(_deduplicate_baskets(owner_items))
    max_basket_size = basket_sizes.agg(F.max("basket_size")).first()[0]
    num_bands = math.ceil((max_basket_size or 1) / band_items)
    baskets = materialize(
        _build_baskets(owner_items, num_bands).join(basket_sizes.hint("merge"), "owner")
    )
    item_stats = materialize(
        baskets.withColumn("item", explode("basket"))
        .groupBy("item")
        .agg(F.sum("weight").alias("owners"), F.sum("basket_size").alias("entries"))
    )
    total_entries, fits_int = item_stats.agg(
        F.sum("entries"), every(col("item").try_cast("int").isNotNull())
    ).first()
    if fits_int:
        baskets = baskets.withColumn("basket", col("basket").cast("array<int>"))
    estimated_tiles = (total_entries or 0) / num_bands / tile_entries
    parallelism = owner_items.sparkSession.sparkContext.defaultParallelism
    num_tiles = max(
        math.ceil(estimated_tiles / 2 if fits_int else estimated_tiles), parallelism
    )

    shard_counts = item_stats.select(
        "item", ceil(col("entries") / num_bands / tile_entries).alias("shards")
    )
    # Materialize so that Spark knows how small this table is when it plans the join.
    shard_counts = materialize(shard_counts.filter(col("shards") > 1))
    salted_baskets = _salt_baskets(baskets, num_tiles, tile_entries).repartition(
        max(math.ceil(estimated_tiles), parallelism), *_PART_COLUMNS
    )
    pair_counts = (
        _join_baskets(
            _assign_anchors_to_tiles(salted_baskets, shard_counts, num_tiles),
            salted_baskets,
        )
        .repartitionById(
            num_tiles * num_bands,
            col("tile") * num_bands + _band_id(col("basket")[0], num_bands),
        )
        .drop("tile")
        .mapInArrow(_make_tile_counter(k), "item bigint, partner bigint, shared bigint")
        .groupBy("item", "partner")
        .agg(F.sum("shared").alias("shared"))
    )

    top_pairs = top_k_per_group(pair_counts, ["item"], [desc("shared"), "partner"], k)
    for side in ("item", "partner"):
        top_pairs = lookup(
            top_pairs,
            item_stats.select("item", "owners").toDF(side, f"{side}_owners"),
            [side],
        )
    return top_pairs


def _deduplicate_baskets(owner_items: DataFrame) -> DataFrame:
    """Deduplicate baskets by size and 128-bit hash, returning ``basket_size``, the lowest ``owner`` and ``weight``."""
    hashes = struct(*(bit_xor(xxhash64("item", lit(seed))) for seed in range(2)))
    fingerprints = owner_items.groupBy("owner").agg(
        count("*").alias("basket_size"), hashes.alias("hashes")
    )
    baskets = fingerprints.groupBy("basket_size", "hashes").agg(
        F.min("owner").alias("owner"), count("*").alias("weight")
    )
    return baskets.drop("hashes")


def _band_id(item: Column, num_bands: int) -> Column:
    return pmod(xxhash64(item.cast("bigint")), lit(num_bands)).cast("int")


def _build_baskets(owner_items: DataFrame, num_bands: int) -> DataFrame:
    """Collect each owner's items into one ``basket`` per band. With one band, a join on owner reuses this shuffle."""
    keys = ["owner", _band_id(col("item"), num_bands)] if num_bands > 1 else ["owner"]
    return (
        owner_items.groupBy(*keys)
        .agg(sort_array(collect_list("item")).alias("basket"))
        .select("owner", "basket")
    )


def _salt_baskets(baskets: DataFrame, num_tiles: int, tile_entries: int) -> DataFrame:
    """Replicate each basket once per ``part``. The skew comes from later join fan-out, which AQE cannot detect."""
    size = col("basket_size")
    num_parts = least(
        ceil(_PARTS_PER_TILE * size * least(size, lit(num_tiles)) / tile_entries),
        lit(num_tiles),
    )
    salted = baskets.withColumn("parts", num_parts).withColumn(
        "part", explode(sequence(lit(0), num_parts - 1))
    )
    return salted.select(*_PART_COLUMNS, "basket")


def _assign_anchors_to_tiles(
    salted_baskets: DataFrame, shard_counts: DataFrame, num_tiles: int
) -> DataFrame:
    """Per part and ``tile``, list the owner's items that the tile counts (``anchors``) and the ``sharded`` subset."""
    shard_id = pmod(xxhash64("owner"), coalesce("shards", lit(1)))
    sharded_item = when(col("shards").isNotNull(), col("item"))
    # Baskets are never empty. A plain explode would add a non-empty filter and prevent shuffle reuse on this side.
    return (
        lookup(
            salted_baskets.select(
                *_PART_COLUMNS, explode_outer("basket").alias("item")
            ),
            shard_counts,
            ["item"],
        )
        .withColumn("tile", pmod(F.hash("item") + shard_id, lit(num_tiles)).cast("int"))
        .filter(col("tile") % col("parts") == col("part"))
        .groupBy(*_PART_COLUMNS, "tile")
        .agg(
            collect_list("item").alias("anchors"),
            collect_list(sharded_item).alias("sharded"),
        )
    )


def _join_baskets(anchors: DataFrame, salted_baskets: DataFrame) -> DataFrame:
    """Replicate each basket to its tiles. If few items are sharded, both sides reuse the ``salted_baskets`` shuffle."""
    return anchors.join(salted_baskets.hint("merge"), list(_PART_COLUMNS)).select(
        "tile", "weight", "anchors", "sharded", "basket"
    )


def _make_tile_counter(k: int):
    """Build the ``mapInArrow`` function. Closures are pickled by value, so executors need not install this package."""

    def count_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        (tile,) = (
            pa.Table.from_batches([first_batch, *batches]).combine_chunks().to_batches()
        )
        baskets, anchors = tile["basket"], tile["anchors"]
        basket_items = baskets.values.to_numpy()
        offsets = baskets.offsets.to_numpy().astype(np.int64)
        anchor_items = anchors.flatten().to_numpy()
        sharded_items = set(tile["sharded"].flatten().unique().to_pylist())
        anchor_baskets = anchors.value_parent_indices().to_numpy()
        weights = tile["weight"].to_numpy()

        sort_order = np.argsort(anchor_items)
        results = []
        for positions in np.split(
            sort_order, np.flatnonzero(np.diff(anchor_items[sort_order])) + 1
        ):
            item = anchor_items[positions[0]]
            rows = anchor_baskets[positions]
            sizes = offsets[rows + 1] - offsets[rows]
            entry_indices = np.repeat(
                offsets[rows + 1] - np.cumsum(sizes), sizes
            ) + np.arange(sizes.sum())
            neighbours = basket_items[entry_indices]
            extra_owners = np.repeat(weights[rows] - 1, sizes)
            partners, shared_counts = np.unique(
                neighbours[neighbours != item], return_counts=True
            )
            weighted_indices = np.flatnonzero((extra_owners > 0) & (neighbours != item))
            np.add.at(
                shared_counts,
                np.searchsorted(partners, neighbours[weighted_indices]),
                extra_owners[weighted_indices],
            )
            # A shard has only partial counts for its item, so top-k selection must wait until they are summed.
            selected = (
                slice(None)
                if item in sharded_items
                else np.argsort(-shared_counts, kind="stable")[:k]
            )
            results.append(
                (
                    np.full(len(partners[selected]), item),
                    partners[selected],
                    shared_counts[selected],
                )
            )
        columns = [np.concatenate(column, dtype=np.int64) for column in zip(*results)]
        yield pa.record_batch(columns, ["item", "partner", "shared"])

    return count_tile
