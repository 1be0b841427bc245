"""Embedding deduplication using random-hyperplane LSH (Charikar, 2002), exact cosines and connected components.

In each LSH table, a vector's signature records which side of each random hyperplane it lies on. Vectors with the
same label and signature are compared in tiles. Pairs are never materialized as rows: for each member, a tile emits
the number of links it found and a single edge that preserves connectivity.

A very large group of near-duplicates would still have quadratic cost. However, vectors within half the threshold
angle of a common centroid are guaranteed to link, so such a *clique* is counted without pairwise comparisons.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    exists,
    first,
    forall,
    isnotnull,
    lit,
    max_by,
    mode,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from viewlake.llm.arrays import find_run_offsets
from viewlake.llm.groups import (
    TILE_COLUMNS,
    into_tiles,
    find_local_roots,
    with_component_ids,
)
from viewlake.llm.tasks import Batches, to_list_array, map_batches, materialize
from viewlake.operators.joins import lookup

COSINE_THRESHOLD = 0.93
TARGET_RECALL = 0.995
BLOCK_VECTORS = 1024

_MIN_SIGNATURE_BITS = 8
# Comparing a vector with a few hundred others is cheaper than shuffling it into another LSH table.
_VECTORS_PER_BUCKET = 256
# Safety margin, well above the floating-point error of a cosine similarity.
_CLIQUE_MARGIN = 1e-9
_BUCKET_KEY = ("table", "bucket")
_TILE_KEY = (*_BUCKET_KEY, *TILE_COLUMNS)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its component) and ``kept``.

    Rows with the same ``label`` are linked if the double-precision cosine similarity of their ``embedding`` is at
    least ``threshold``. There are no false positives. A pair exactly at the threshold is found with probability
    ``recall``, more similar pairs with higher probability, and identical vectors always.

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains a null or
    non-finite element. Vectors of different dimensions are never linked. Every row is processed, even if its id is
    null or duplicated. ``kept`` is true when ``vec_id`` equals ``component_id``. Other columns are ignored.
    """
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    )
    node = when(is_valid, xxhash64("label", "embedding")).alias("node")
    rows = vectors.select(
        col("vec_id").cast("bigint"),
        node,
        xxhash64("label").alias("label"),
        "embedding",
    )
    unique_vectors = materialize(
        rows.dropna(subset="node")
        .groupBy("node", "label")
        .agg(first("embedding").alias("embedding"), F.count("*").alias("copies"))
    )

    links = materialize(
        _find_links(
            unique_vectors,
            threshold,
            *choose_lsh_params(unique_vectors.count(), threshold, recall),
            block_vectors,
        )
    )
    exact_duplicate_links = unique_vectors.select(
        "node", (col("copies") - 1).alias("n_links")
    )
    degrees = (
        links.drop("root")
        .unionByName(exact_duplicate_links)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    return with_component_ids(
        lookup(rows.select("vec_id", "node"), degrees, ["node"]), "vec_id", links
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        "component_id",
        col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def choose_lsh_params(count: int, threshold: float, recall: float) -> tuple[int, int]:
    """Return the signature bits that keep buckets small for ``count`` vectors, and the table count for ``recall``."""
    num_bits = max(_MIN_SIGNATURE_BITS, (count // _VECTORS_PER_BUCKET).bit_length())
    table_miss_rate = 1 - (1 - math.acos(threshold) / math.pi) ** num_bits
    return num_bits, (
        math.ceil(math.log(1 - recall, table_miss_rate)) if table_miss_rate else 1
    )


@lru_cache(maxsize=4)
def _generate_hyperplanes(dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((dimensions, count))


def _find_links(
    unique_vectors: DataFrame,
    threshold: float,
    num_bits: int,
    tables: int,
    block_vectors: int,
) -> DataFrame:
    def add_signatures(batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            signatures = np.zeros((len(batch), tables), np.int64)
            for length in np.unique(lengths).tolist():
                indices = np.flatnonzero(lengths == length)
                matrix = _rescale_rows(
                    batch["embedding"]
                    .take(indices)
                    .flatten()
                    .to_numpy()
                    .reshape(-1, length)
                )
                sign_bits = (
                    matrix @ _generate_hyperplanes(length, tables * num_bits) > 0
                ).reshape(-1, tables, num_bits)
                signatures[indices] = sign_bits @ (1 << np.arange(num_bits))
            yield batch.append_column(
                "signatures",
                to_list_array(signatures.ravel(), tables * np.arange(len(batch) + 1)),
            )

    def verify_batches(batches: Batches) -> Batches:
        return (
            _verify_candidates(tiles, threshold)
            for tiles in _align_batches_to_tiles(batches)
        )

    hashed_vectors = materialize(
        map_batches(
            unique_vectors,
            add_signatures,
            f"{unique_vectors.schema.toDDL()}, signatures array<bigint>",
        )
    )
    cliques = materialize(_find_cliques(hashed_vectors, threshold, block_vectors))
    hashed_vectors = lookup(hashed_vectors, cliques.select("node", "clique"), ["node"])

    # Skip comparisons between members of each bucket's largest clique, which are already known to link.
    members = _explode_lsh_buckets(hashed_vectors)
    largest_cliques = (
        members.dropna(subset="clique")
        .groupBy(*_BUCKET_KEY)
        .agg(mode("clique", True).alias("largest"))
    )
    members = lookup(members, materialize(largest_cliques), _BUCKET_KEY).withColumn(
        "clique", coalesce("clique", "node")
    )
    members = members.withColumns(
        {"weight": lit(1), "settled": col("clique").eqNullSafe(col("largest"))}
    )

    earlier_signatures = F.slice("signatures", 1, col("table")).alias("earlier")
    tiles = into_tiles(members, _BUCKET_KEY, block_vectors)
    tiles = tiles.select(
        *_TILE_KEY,
        "is_first",
        "node",
        "clique",
        "copies",
        "embedding",
        earlier_signatures,
    )
    # Sort and process tiles in batches, since most are too small to justify one UDF call each.
    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "is_first", "node"
    )
    return map_batches(
        sorted_tiles, verify_batches, "node bigint, root bigint, n_links bigint"
    ).union(_link_clique_members(cliques))


def _explode_lsh_buckets(hashed_vectors: DataFrame) -> DataFrame:
    """Explode each vector into one row per LSH ``table``, with its ``bucket`` in that table."""
    members = hashed_vectors.select(
        "*", posexplode("signatures").alias("table", "signature")
    )
    return members.withColumn(
        "bucket", xxhash64("label", array_size("embedding"), "signature")
    )


def _find_cliques(
    hashed_vectors: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Return ``node``, ``copies`` and ``clique`` for vectors near the centroid of their largest oversized bucket."""
    members = _explode_lsh_buckets(hashed_vectors).select("node", *_BUCKET_KEY)
    oversized_buckets = materialize(
        members.groupBy(*_BUCKET_KEY).count().filter(col("count") > block_vectors)
    )
    largest_bucket = max_by(
        xxhash64(*_BUCKET_KEY), struct("count", *_BUCKET_KEY)
    ).alias("clique")
    assignments = (
        lookup(members, oversized_buckets, _BUCKET_KEY, "inner")
        .groupBy("node")
        .agg(largest_bucket)
    )
    candidates = hashed_vectors.join(assignments, "node").withColumn(
        "norm", _norm("embedding")
    )
    unit_vector = transform("embedding", lambda value: try_divide(value, "norm")).alias(
        "unit"
    )
    candidates = materialize(candidates.select("node", "copies", "clique", unit_vector))

    sums = (
        candidates.select("clique", posexplode("unit"))
        .groupBy("clique", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("clique").agg(
        sort_array(collect_list(struct("pos", "sum")))["sum"].alias("centre")
    )
    cosine = try_divide(_dot("unit", "centre"), _norm("unit") * _norm("centre"))
    is_near_centroid = cosine >= math.cos(math.acos(threshold) / 2) + _CLIQUE_MARGIN
    return (
        lookup(candidates, centroids, ["clique"])
        .filter(is_near_centroid)
        .select("node", "copies", "clique")
    )


def _link_clique_members(cliques: DataFrame) -> DataFrame:
    clique_stats = cliques.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("vectors")
    )
    return lookup(cliques, clique_stats, ["clique"]).selectExpr(
        "node", "root", "vectors - copies AS n_links"
    )


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a.cast("double") * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def _norm(vector: str) -> Column:
    return sqrt(_dot(vector, vector))


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, avoiding overflow when squaring and preserving cosines."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _tile_offsets(rows: pa.RecordBatch) -> np.ndarray:
    return find_run_offsets(*(rows[name].to_numpy() for name in _TILE_KEY))


def _align_batches_to_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        last_tile_start = int(_tile_offsets(rows)[-2])
        carryover = [rows.slice(last_tile_start)]
        yield rows.slice(0, last_tile_start)
    yield from carryover


def _verify_candidates(tiles: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    def make_matrix_slicer(column: str):
        values = tiles[column].values.to_numpy()
        offsets = tiles[column].offsets.to_numpy()
        return lambda start, end: values[offsets[start] : offsets[end]].reshape(
            end - start, -1
        )

    slice_vectors = make_matrix_slicer("embedding")
    slice_earlier_signatures = make_matrix_slicer("earlier")
    is_first = tiles["is_first"].to_numpy(zero_copy_only=False)
    copies = tiles["copies"].to_numpy()
    cliques = tiles["clique"].to_numpy()
    roots = np.arange(len(tiles))
    n_links = np.zeros(len(tiles), np.int64)
    is_diagonal = tiles["first_block"].to_numpy() == tiles["second_block"].to_numpy()
    for start, end in pairwise(_tile_offsets(tiles).tolist()):
        split = None if is_diagonal[start] else np.count_nonzero(~is_first[start:end])
        left, right = _find_similar_pairs(
            _rescale_rows(slice_vectors(start, end)), split, threshold
        )
        if len(left):
            # Count each pair only once: in its clique, or otherwise in the first table where it collides.
            for group_ids in (
                cliques[start:end],
                *slice_earlier_signatures(start, end).T,
            ):
                is_new = group_ids[left] != group_ids[right]
                left, right = left[is_new], right[is_new]
            roots[start:end] = start + find_local_roots(end - start, left, right)
            np.add.at(n_links, start + left, copies[start + right])
            np.add.at(n_links, start + right, copies[start + left])
    linked = np.flatnonzero(n_links)
    nodes = tiles["node"].to_numpy()
    return pa.record_batch(
        {
            "node": nodes[linked],
            "root": nodes[roots[linked]],
            "n_links": n_links[linked],
        }
    )


def _find_similar_pairs(
    matrix: np.ndarray, split: int | None, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs with cosine similarity >= ``threshold``, limited to pairs across ``split`` if given."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    cosines = matrix[:split] @ matrix[split:].T / (norms[:split, None] * norms[split:])
    left, right = np.nonzero(cosines >= threshold)
    right = right + (split or 0)
    return left[left < right], right[left < right]
