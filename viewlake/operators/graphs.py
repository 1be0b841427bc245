"""Graph algorithms implemented with DataFrame joins and aggregations.

Iterations are materialized to the shared checkpoint directory, which truncates lineage and lets a job survive
executor loss. Neighbours are never collected into arrays, so a high-degree node is just a skewed join key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from viewlake.operators.frames import create_df_from_values, union_all
from viewlake.operators.joins import lookup
from viewlake.scratch import materialize, materialize_and_count

_ITERATIONS_PER_PLAN = 5


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every reachable (``src``, ``dst``) pair of distinct nodes, with the shortest path length as ``depth``.

    Each iteration doubles the search depth by extending only the longest known paths. Cycles are supported.
    """
    direct_paths = (
        edges.filter(col("src") != col("dst"))
        .select("src", "dst", lit(1).alias("depth"))
        .distinct()
    )
    max_depth = 1
    paths, frontier_count = materialize_and_count(direct_paths, lit(True))
    while frontier_count:
        frontier = paths.filter(col("depth") == max_depth).select(
            "src", col("dst").alias("via")
        )
        extended_paths = (
            lookup(frontier, paths.withColumnRenamed("src", "via"), ["via"], "inner")
            .filter(col("src") != col("dst"))
            .select("src", "dst", (col("depth") + max_depth).alias("depth"))
        )
        max_depth *= 2
        shortest_paths = (
            paths.unionByName(extended_paths)
            .groupBy("src", "dst")
            .agg(F.min("depth").alias("depth"))
        )
        paths, frontier_count = materialize_and_count(
            shortest_paths, col("depth") == max_depth
        )
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for each node with an edge to another; the component ID is a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the
    lowest hash, which shrinks the graph by a constant factor per iteration, even for a single long chain.
    The first iteration compares node IDs instead of hashes, which fully contracts any star centred on its lowest ID.
    """

    def sort_key(node: Column) -> Column:
        return xxhash64(lit(len(contractions)), node) if contractions else node

    def normalize_edges(df: DataFrame) -> tuple[DataFrame, int]:
        canonical_edges = df.filter(col("src") != col("dst")).select(
            least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
        return materialize_and_count(canonical_edges.distinct(), lit(True))

    def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
        joined = lookup(df, labels.toDF(column, "_label"), [column])
        return joined.withColumn(column, coalesce("_label", column)).drop("_label")

    contractions = []
    edges, edge_count = normalize_edges(edges)
    while edge_count:
        incident_edges = edges.select(
            explode(array("src", "dst")).alias("node"), "src", "dst"
        )
        min_endpoint = when(
            sort_key(col("src")) < sort_key(col("dst")), col("src")
        ).otherwise(col("dst"))
        labels = materialize(
            incident_edges.groupBy("node").agg(
                min_by(min_endpoint, sort_key(min_endpoint)).alias("component")
            )
        )
        contractions.append(labels)
        edges, edge_count = normalize_edges(
            relabel(relabel(edges, "src", labels), "dst", labels)
        )

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for labels in reversed(contractions):
        components = relabel(labels, "component", components)
    return components


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Resolve the root of each (``node``, ``parent``, ``weight``) row by following its ``parent`` pointers.

    Returns ``node``, ``root``, the path ``length`` in nodes, the total ``weight``, and ``dangling``, which is
    true if the root references a missing parent. The last four are null for a path that leads into a cycle.
    Pointer jumping doubles the distance covered in each iteration, and only unresolved paths are rewritten.
    """
    weight_type = nodes.schema["weight"].dataType
    is_unresolved = col("dangling").isNull()
    paths, unresolved_count = materialize_and_count(
        nodes.select(
            "node",
            "parent",
            col("node").alias("root"),
            lit(1).cast("bigint").alias("length"),
            "weight",
            when(col("parent").isNull(), False).alias("dangling"),
        ),
        is_unresolved,
    )
    resolved_dfs = []
    while unresolved_count:
        parent_paths = union_all([*resolved_dfs, paths]).select(
            col("node").alias("parent"), struct("*").alias("ahead")
        )
        extended_paths = lookup(
            paths.filter(is_unresolved), parent_paths, ["parent"]
        ).select(
            "node",
            col("ahead.parent").alias("parent"),
            coalesce("ahead.root", "root").alias("root"),
            (col("length") + coalesce("ahead.length", lit(0))).alias("length"),
            (col("weight") + coalesce("ahead.weight", lit(0)))
            .cast(weight_type)
            .alias("weight"),
            when(col("ahead").isNull(), True)
            .otherwise(col("ahead.dangling"))
            .alias("dangling"),
        )
        resolved_dfs.append(paths.filter(~is_unresolved))
        previous_count = unresolved_count
        paths, unresolved_count = materialize_and_count(extended_paths, is_unresolved)
        if unresolved_count == previous_count:
            # If any acyclic paths remained, at least one would have resolved, so the rest all lead into cycles.
            break

    result_cols = (
        when(~is_unresolved, col(name)).alias(name)
        for name in ("root", "length", "weight")
    )
    return union_all([*resolved_dfs, paths]).select("node", *result_cols, "dangling")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute weighted PageRank (``node``, ``score``) with a fixed number of iterations from uniform scores.

    ``edges`` has one row per (``src``, ``dst``) with its ``weight``. Both inputs are read several times.
    Dangling nodes (those with no outgoing edges) distribute their score uniformly.
    """

    def sum_contributions(transitions: DataFrame, outgoing_score: Column) -> DataFrame:
        return transitions.groupBy(col("dst").alias("src")).agg(
            F.sum(col("share") * outgoing_score).alias("score")
        )

    transitions = materialize(_build_transition_matrix(nodes, edges))
    is_virtual_node = col("src").isNull()
    scores = sum_contributions(transitions.filter(is_virtual_node), lit(1))
    outgoing_score = damping * col("score") + when(
        is_virtual_node, 1 - damping
    ).otherwise(0)
    for iteration in range(1, iterations + 1):
        scores = sum_contributions(
            lookup(transitions, scores, ["src"], nulls_match=True), outgoing_score
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
    return scores.filter(~is_virtual_node).toDF("node", "score")


def _build_transition_matrix(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``share`` of its score that each ``src`` passes to each ``dst``. Null represents a virtual node.

    The virtual node links uniformly to all nodes and receives a copy of every contribution to a dangling node.
    Its score therefore equals their total score, which avoids collecting a global sum in each iteration.
    """
    out_weights = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    out_weights, node_count = materialize_and_count(
        nodes.join(out_weights, "node", "left"), lit(True)
    )
    dangling_nodes = out_weights.filter(col("outflow").isNull()).select(
        col("node").alias("dst")
    )

    edge_transitions = lookup(
        edges, out_weights.withColumnRenamed("node", "src"), ["src"]
    ).select("src", "dst", (col("weight") / col("outflow")).alias("share"))
    teleport_transitions = out_weights.select(
        col("node").alias("dst"), lit(1 / max(node_count, 1)).alias("share")
    )
    to_real_nodes = union_all([edge_transitions, teleport_transitions])
    to_virtual_node = lookup(to_real_nodes, dangling_nodes, ["dst"], "semi").drop("dst")
    # The virtual node also distributes the (1 - damping) term, so it needs a score even with no dangling nodes.
    virtual_self_loop = create_df_from_values(nodes.sparkSession, lit([0.0]), "share")
    return union_all([to_real_nodes, to_virtual_node, virtual_self_loop])
