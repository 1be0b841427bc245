"""Exact Jaccard similarity self-join on documents' word shingles, using prefix filtering and prefix trees.

1. Deduplicate rows and sort shingles in one global order, rarest first. Documents with too many shingles unique
   to them cannot match and are pruned. Identical shingle sets are collapsed into one *node*.
2. Similar sets must share a prefix shingle. For each such shingle, choose a *pivot* among the sets that have it
   in their prefix. A set joins the candidate group of each of its pivots, usually one or two.
3. Split each group into blocks, and search a prefix tree of each block for similar sets.
4. Compare the blocks of a group with each other, except where both are already connected to the pivot. This
   keeps the runtime linear in the size of a very large group of near-duplicates.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from viewlake.llm.arrays import (
    KeyIndex,
    lengths_to_offsets,
    offsets_to_segment_ids,
    records,
    find_run_offsets,
    segment_sums,
)
from viewlake.llm.blocks import BLOCK_SCHEMA, Exchange
from viewlake.llm.documents import doc_key, deduplicate_by_doc_key, build_row_keys
from viewlake.llm.groups import (
    TILE_COLUMNS,
    into_tiles,
    find_local_roots,
    with_component_ids,
)
from viewlake.llm.prefix_tree import PrefixTree
from viewlake.llm.tasks import (
    to_list_array,
    map_groups,
    disable_broadcast,
    slice_batches,
    materialize,
)
from viewlake.llm.words import tokenize_on_whitespace
from viewlake.operators.joins import lookup
from viewlake.operators.ranking import top_k_per_group

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
BLOCK_SETS = 256

_SHINGLES_PER_BLOCK_SET = 1024
_POOL_BYTES = 8 * 1024**2
_COUNT_DTYPE = np.dtype([("cell", "u8"), ("pool", "u4"), ("documents", "u8")])
_SHINGLE_SET_SCHEMA = "doc_id bigint, doc_key bigint, n_shingles bigint, node bigint, shared array<bigint>"


class _Candidates(NamedTuple):
    keys: DataFrame
    """The ``doc_key`` of every input row."""
    rows: DataFrame
    """``doc_id``, ``n_shingles`` and ``node`` per ``doc_key``. The node is null if the document cannot match."""
    sets: DataFrame
    """``n_shingles`` and the sorted ``shared`` shingles per ``node``."""
    members: DataFrame
    """Candidate group membership, as ``pivot``, ``node`` and ``weight``."""

    def for_every_row(self, results: DataFrame) -> DataFrame:
        """Expand results keyed by ``doc_key`` to one row per input row, including duplicates."""
        return lookup(
            self.keys, disable_broadcast(results), ["doc_key"], "inner"
        ).select(*results.columns)


def find_similarity_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``n_shingles`` and ``component_id`` for each input row.

    Documents are linked when the Jaccard similarity of their distinct shingles is at least ``threshold``, using
    exact arithmetic. ``component_id`` is the smallest id in the connected component, and is null only if all of
    the component's ids are null.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle;
    a null or blank text has no shingles and no links. Every row is treated as a document, even if its id is
    duplicated. Other columns are ignored.
    """
    exact_threshold = Fraction(str(threshold))
    candidates = _build_candidate_groups(docs, shingle_words, exact_threshold)
    links = _find_spanning_links(candidates, exact_threshold, block_sets)
    return candidates.for_every_row(
        with_component_ids(candidates.rows, "doc_id", links).drop("node")
    )


def count_similarity_links(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return the output of :func:`find_similarity_classes` plus ``n_links``, the number of directly linked rows.

    Rows with identical shingle sets, including duplicate rows, are linked to each other and share a
    ``representative_id``: their smallest id, which identifies them in :func:`find_similar_pairs`. Pairs are never
    materialized as rows, but all pairs in a group are searched, so the runtime is quadratic in its distinct sets.
    """
    exact_threshold = Fraction(str(threshold))
    candidates = _build_candidate_groups(docs, shingle_words, exact_threshold)
    node = coalesce("node", when(col("n_shingles") > 0, col("doc_key")))
    rows = materialize(
        candidates.for_every_row(candidates.rows).withColumn("node", node)
    )
    nodes = materialize(
        rows.groupBy("node").agg(
            count("*").alias("copies"), F.min("doc_id").alias("representative_id")
        )
    )

    def count_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        left, right, _ = _find_unique_tile_pairs(tile, exact_threshold)
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        np.add.at(n_links, np.append(left, right), copies[np.append(right, left)])
        roots = node_ids[find_local_roots(len(tile), left, right)]
        return pa.table({"node": node_ids, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    sets = candidates.sets.join(nodes.select("node", "copies"), "node")
    tiles = _build_all_tiles(candidates.members, sets, block_sets)
    links = materialize(
        map_groups(
            tiles,
            ["pivot", *TILE_COLUMNS],
            count_links,
            "node bigint, root bigint, n_links bigint",
        )
    )
    nodes = lookup(
        nodes, links.groupBy("node").agg(F.sum("n_links").alias("to_others")), ["node"]
    )
    return with_component_ids(lookup(rows, nodes, ["node"]), "doc_id", links).select(
        "doc_id",
        "doc_key",
        "n_shingles",
        "component_id",
        (zeroifnull(col("copies") - 1) + zeroifnull("to_others")).alias("n_links"),
        coalesce("representative_id", "doc_id").alias("representative_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Keep the row with the smallest id in each class from :func:`find_similarity_classes`, with all its columns.

    Ties are broken by ``doc_key``. Rows with the same id and text are duplicates even if the text is null or blank.
    """
    exact_threshold = Fraction(str(threshold))
    candidates = _build_candidate_groups(docs, shingle_words, exact_threshold)
    rows = candidates.rows
    links = _find_spanning_links(candidates, exact_threshold, block_sets)
    precedence = struct(isnull("doc_id").alias("no_id"), "doc_id", "doc_key")
    classes = with_component_ids(
        rows.select("node", precedence.alias("precedence")), "precedence", links
    )
    retained_keys = disable_broadcast(
        classes.filter(col("precedence") == col("component_id")).select(
            "precedence.doc_key"
        )
    )
    keyed_docs = docs.select(struct("*").alias("document"), doc_key(docs))
    return (
        top_k_per_group(keyed_docs, ["doc_key"], ["doc_key"], 1)
        .join(retained_keys, "doc_key", "semi")
        .select("document.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return every similar pair of distinct sets as ``doc_id``, ``other_id`` and their ``overlap`` in shingles.

    Identical sets are represented by their smallest id. Unlike :func:`find_similarity_classes`, this is quadratic
    in the group size.
    """
    exact_threshold = Fraction(str(threshold))
    _, rows, sets, members = _build_candidate_groups(
        docs, shingle_words, exact_threshold
    )

    def list_pairs(tile: pa.Table) -> pa.Table:
        (left, right, overlap), nodes = (
            _find_unique_tile_pairs(tile, exact_threshold),
            tile["node"].to_numpy(),
        )
        return pa.table(
            {"node": nodes[left], "other": nodes[right], "overlap": overlap}
        )

    tiles = _build_all_tiles(members, sets, block_sets)
    pairs = map_groups(
        tiles,
        ["pivot", *TILE_COLUMNS],
        list_pairs,
        "node bigint, other bigint, overlap bigint",
    )
    representative_ids = rows.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    doc_pairs = lookup(
        lookup(pairs, representative_ids, ["node"]),
        representative_ids.toDF("other", "other_id"),
        ["other"],
    )
    ordered_ids = least("doc_id", "other_id").alias("doc_id"), greatest(
        "doc_id", "other_id"
    ).alias("other_id")
    return doc_pairs.select(*ordered_ids, "overlap")


def _build_all_tiles(members: DataFrame, sets: DataFrame, block_sets: int) -> DataFrame:
    """Build tiles covering every pair in a group, with each member's shingle set and ``earlier`` (smaller) pivots."""
    node_pivots = members.groupBy("node").agg(collect_list("pivot").alias("earlier"))
    tiles = into_tiles(members.withColumn("settled", lit(False)), ["pivot"], block_sets)
    tiles = lookup(tiles, sets.join(node_pivots, "node"), ["node"], "inner")
    return tiles.withColumn(
        "earlier", F.filter("earlier", lambda pivot: pivot < col("pivot"))
    )


def _find_spanning_links(
    candidates: _Candidates, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Return enough (``node``, ``root``) links to connect all similar nodes."""
    sets = candidates.sets
    members = candidates.members

    def find_tile_links(tile: pa.Table) -> pa.Table:
        # Sort so that a retried task emits the same links.
        tile = tile.sort_by("node")
        left, right, _ = _find_tile_pairs(tile, threshold)
        nodes = tile["node"].to_numpy()
        roots = find_local_roots(len(tile), left, right)
        is_connected_to_pivot = np.isin(roots, roots[nodes == tile["pivot"][0].as_py()])
        tile_members = tile.select(["pivot", "blocks", "node", "weight"])
        return tile_members.append_column("root", [nodes[roots]]).append_column(
            "settled", [is_connected_to_pivot]
        )

    def find_links(tiles: DataFrame, keys: list[str]) -> DataFrame:
        schema = "pivot bigint, blocks bigint, node bigint, weight bigint, root bigint, settled boolean"
        return map_groups(
            lookup(tiles, sets, ["node"], "inner"), keys, find_tile_links, schema
        )

    block_counts = members.groupBy("pivot").agg(
        ceil(F.sum("weight") / block_sets).alias("blocks")
    )
    assigned_block = array(pmod("node", "blocks"))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    block = explode(
        when(col("node") == col("pivot"), all_blocks).otherwise(assigned_block)
    )
    block_members = lookup(members, block_counts, ["pivot"], "inner").select(
        "*", block.alias("block"), lit(True).alias("is_first")
    )
    intra_block_links = materialize(find_links(block_members, ["pivot", "block"]))

    multi_block_members = intra_block_links.filter(
        (col("blocks") > 1) & (col("node") != col("pivot"))
    ).drop("root")
    cross_block_links = find_links(
        into_tiles(multi_block_members, ["pivot"], block_sets), ["pivot", *TILE_COLUMNS]
    )
    return intra_block_links.unionByName(cross_block_links)


def _find_tile_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices and overlaps of the similar pairs across a tile's two blocks, or within its only block."""
    shared = tile["shared"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    is_first = tile["is_first"].to_numpy()
    build_rows = np.flatnonzero(is_first == is_first[0])
    other_rows = np.flatnonzero(is_first != is_first[0])
    probe_rows = other_rows if len(other_rows) else build_rows
    left, right, overlap = PrefixTree(shared[build_rows], sizes[build_rows]).similar(
        shared[probe_rows], sizes[probe_rows], threshold
    )
    unique_pairs = slice(None) if len(other_rows) else left < right
    return (
        build_rows[left[unique_pairs]],
        probe_rows[right[unique_pairs]],
        overlap[unique_pairs],
    )


def _find_unique_tile_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return similar pairs, deduplicated across tiles by assigning each pair to its smallest common pivot."""
    left, right, overlap = _find_tile_pairs(tile, threshold)
    earlier_pivots = tile["earlier"].combine_chunks()
    is_first = tile["is_first"].to_numpy()
    pivots, pivot_indices = np.unique(
        earlier_pivots.flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(tile), len(pivots)), np.float32)
    membership[earlier_pivots.value_parent_indices().to_numpy(), pivot_indices] = 1
    belongs_to_tile = (membership @ membership.T)[left, right] == 0
    if tile["first_block"][0] != tile["second_block"][0]:
        belongs_to_tile &= is_first[left] != is_first[right]
    return left[belongs_to_tile], right[belongs_to_tile], overlap[belongs_to_tile]


def _build_candidate_groups(
    docs: DataFrame, width: int, threshold: Fraction
) -> _Candidates:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    keys = build_row_keys(docs)
    text_bytes = keys.agg(F.sum("text_bytes")).first()[0] or 0
    rows = materialize(
        _build_ordered_sets(
            deduplicate_by_doc_key(docs, keys), text_bytes, width, threshold
        )
    )
    sets = materialize(
        rows.select("node", "n_shingles", "shared")
        .dropna(subset="node")
        .dropDuplicates(["node"])
    )

    # Unshared shingles sort first, so they count toward the prefix length.
    n_unshared = col("n_shingles") - array_size("shared")
    max_unmatched = expr(
        f"n_shingles * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
    )
    prefixes = sets.select(
        "node",
        n_unshared.alias("unshared"),
        ceil(col("n_shingles") / _SHINGLES_PER_BLOCK_SET).alias("weight"),
        explode(
            F.slice("shared", 1, (max_unmatched + 1 - n_unshared).cast("int"))
        ).alias("shingle"),
    )
    # Pivot on the set with the fewest unshared shingles, as it is most likely the original the others were copied from.
    pivots = prefixes.groupBy("shingle").agg(
        F.min(struct("unshared", "node")).alias("best"), count("*").alias("n")
    )
    pivots = pivots.filter(col("n") > 1).select(
        "shingle", col("best.node").alias("pivot")
    )
    members = (
        lookup(prefixes, pivots, ["shingle"], "inner")
        .select("pivot", "node", "weight")
        .distinct()
    )
    return _Candidates(
        keys.select("doc_key"), rows.drop("shared"), sets, materialize(members)
    )


def _build_ordered_sets(
    texts: DataFrame, text_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``_SHINGLE_SET_SCHEMA`` rows, where ``shared`` lists shingles also found elsewhere, in global order.

    Documents are hash-partitioned into pools. Each pool sends its partial count of a shingle to that shingle's
    bucket and gets the total back, so a bucket receives a frequent shingle only once per pool.
    """
    exchange = Exchange.sized(texts.sparkSession, _COUNT_DTYPE, text_bytes, _POOL_BYTES)
    buckets = exchange.buckets

    def count_pool_shingles(pool: pa.Table) -> pa.Table:
        cells = [
            _hash_to_cells(_build_shingle_sets(batch["text"], width)[0], buckets)
            for batch in slice_batches(pool.to_batches())
        ]
        cells, doc_counts = np.unique(np.concatenate(cells), return_counts=True)
        counts = records(
            _COUNT_DTYPE, cell=cells, pool=pool["pool"][0].as_py(), documents=doc_counts
        )
        return exchange.scatter(counts, cells >> 32)

    def aggregate_counts(counts: np.ndarray) -> pa.Table:
        counts = counts.take(np.argsort(counts["cell"]))
        offsets = find_run_offsets(counts["cell"])
        counts["documents"] = np.repeat(
            segment_sums(counts["documents"], offsets), np.diff(offsets)
        )
        shared_counts = counts[counts["documents"] > 1]
        return exchange.scatter(shared_counts, shared_counts["pool"])

    def build_pool_sets(pool: pa.Table, count_blocks: pa.Table) -> pa.Table:
        totals = exchange.gather(count_blocks)
        rarity = np.minimum(np.frexp(totals["documents"] - 1)[1], 31).astype(np.uint64)
        build_batch = partial(
            _build_shingle_set_batch,
            KeyIndex.of(totals["cell"]),
            rarity,
            buckets,
            width,
            threshold,
        )
        return pa.Table.from_batches(map(build_batch, slice_batches(pool.to_batches())))

    texts = texts.withColumn("pool", pmod("doc_key", lit(buckets)))
    global_counts = exchange.deliver(
        exchange.reduce(
            map_groups(texts, ["pool"], count_pool_shingles, BLOCK_SCHEMA),
            aggregate_counts,
            BLOCK_SCHEMA,
        )
    )
    return (
        texts.groupBy("pool")
        .cogroup(global_counts.groupBy("bucket"))
        .applyInArrow(build_pool_sets, _SHINGLE_SET_SCHEMA)
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle fingerprints as a flat array, along with the per-text offsets."""
    shingles, offsets = tokenize_on_whitespace(texts, lower_ascii=True).shingles(width)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = find_run_offsets(offsets_to_segment_ids(offsets), shingles)[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _hash_to_cells(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Map shingles to counting cells (a bucket plus 32 hash bits). Collisions only overestimate frequency."""
    return shingles % (buckets << 32)


def _build_shingle_set_batch(
    shared_cells: KeyIndex,
    rarity: np.ndarray,
    buckets: int,
    width: int,
    threshold: Fraction,
    docs: pa.RecordBatch,
) -> pa.RecordBatch:
    shingles, offsets = _build_shingle_sets(docs["text"], width)
    cell_indices = shared_cells.find(_hash_to_cells(shingles, buckets))
    sizes = np.diff(offsets)
    n_shared = segment_sums(cell_indices >= 0, offsets)
    is_candidate = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )

    # Pack each shingle's log frequency into the high bits so that an ascending sort puts the rarest first.
    shared_indices = np.flatnonzero(
        (cell_indices >= 0) & np.repeat(is_candidate, sizes)
    )
    shared_offsets = lengths_to_offsets(n_shared * is_candidate)
    ordered_shingles = (
        rarity[cell_indices[shared_indices]] << 58 | shingles[shared_indices] >> 6
    ).view(np.int64)
    for doc_index in np.flatnonzero(is_candidate):
        ordered_shingles[
            shared_offsets[doc_index] : shared_offsets[doc_index + 1]
        ].sort()
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "doc_key": docs["doc_key"],
            "n_shingles": sizes,
            "node": pa.array(
                segment_sums(shingles, offsets).view(np.int64), mask=~is_candidate
            ),
            "shared": to_list_array(ordered_shingles, shared_offsets),
        }
    )
