"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows
from viewlake.llm import embedding_dedup
from viewlake.llm.embedding_dedup import find_near_duplicate_vectors
from viewlake.llm.groups import into_tiles

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def generate_clustered_vectors(noise_std: float) -> tuple[list[tuple], np.ndarray]:
    """Return clustered vector rows, skewed towards one centroid, and their ground-truth adjacency matrix."""
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(120, 24))[
        np.append(rng.integers(0, 120, 300), [0] * 150)
    ]
    vectors = (centroids + rng.normal(0, noise_std, centroids.shape)).astype(np.float32)
    vectors[-30:] = vectors[-1]
    labels = rng.integers(0, 2, len(vectors))
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    return list(zip(range(len(labels)), vectors.tolist(), labels.tolist())), adjacency


@pytest.mark.parametrize("block_vectors", [1024, 16])
def test_links_are_counted_once_across_hash_tables_and_tiles(spark, block_vectors):
    rows, adjacency = generate_clustered_vectors(0.1)
    components = np.arange(len(rows))
    for _ in range(20):
        components = np.minimum(
            components, np.where(adjacency, components, len(rows)).min(axis=1)
        )
    expected = [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(rows))
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(
                make_df(spark, VECTOR_SCHEMA, rows), block_vectors=block_vectors
            )
        )
        == expected
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rows, adjacency = generate_clustered_vectors(0.27)
    link_counts = np.array(
        [
            row[1]
            for row in collect_sorted_rows(
                find_near_duplicate_vectors(make_df(spark, VECTOR_SCHEMA, rows))
            )
        ]
    )
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.98 * adjacency.sum()


def test_large_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(7)
    replication_factors = []
    vectors = rng.normal(size=16) + rng.normal(0, 0.02, (6000, 16))

    def into_tiles_spy(members_df, *args):
        tiles_df = into_tiles(members_df, *args)
        replication_factors.append(tiles_df.count() / members_df.count())
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "into_tiles", into_tiles_spy)
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
    )
    result_df = find_near_duplicate_vectors(vectors_df, block_vectors=64)
    assert set(collect_sorted_rows(result_df, "n_links", "component_id")) == {(5999, 0)}
    assert replication_factors[0] < 2


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unlinked_rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unlinked_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 1),
        (23, [1.0, 2.0, 0.0], 0),
    ]
    linked_rows = [
        (30, [1.0, 2.0], 0),
        (30, [1.0, 2.0], 0),
        (31, [1e30, 2e30], 0),
        (None, [1e-30, 2e-30], 0),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(
            make_df(spark, VECTOR_SCHEMA, unlinked_rows + linked_rows)
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in unlinked_rows]
    assert collect_sorted_rows(result_df) == [
        (None, 3, 30, False),
        *singletons,
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
    ]
