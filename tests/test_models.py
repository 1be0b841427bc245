"""Tests for fitted models, evaluated on holdout data or against a reference implementation."""

import shutil
from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice, pairwise

import numpy as np
import pytest

from tests.support import (
    NOON,
    append_parquet_file,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
)
from viewlake.models import queries, segments
from viewlake.vod.queries import content_pagerank


def get_contents_by_viewer(data_dir: str, condition: str) -> dict[int, set[int]]:
    sql = f"""SELECT user_id, list(content_id) FROM vod_watchings
                    WHERE user_id IS NOT NULL AND content_id IS NOT NULL AND {condition} GROUP BY user_id"""
    return {
        user: set(contents)
        for user, contents in connect_duckdb(data_dir).sql(sql).fetchall()
    }


def collect_recommendations(spark, data_dir: str) -> dict[int, list]:
    recommendations = defaultdict(list)
    for row in sorted(queries.content_recommendations(spark, data_dir).collect()):
        recommendations[row.user_id].append(row)
    return recommendations


@pytest.fixture
def future_dir(awkward_dir, tmp_path) -> str:
    """Return a copy of the edge-case dataset with extra views dated after all training cutoffs."""
    shutil.copytree(awkward_dir, tmp_path, dirs_exist_ok=True)
    after_cutoff = datetime(2026, 2, 1)
    future_views = [
        {
            "id": 10**9 + n,
            "user_id": n % 45,
            "content_id": 7,
            "created_at": after_cutoff,
        }
        for n in range(500)
    ]
    append_parquet_file(tmp_path, "vod_watchings", future_views)
    return str(tmp_path)


def test_recommendations_outperform_popularity_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    train = get_contents_by_viewer(data_dir, "created_at < '2026-01-01'")
    holdout = get_contents_by_viewer(data_dir, "created_at >= '2026-01-01'")
    viewer_counts = Counter(
        content for contents in train.values() for content in contents
    )
    popular = sorted(
        viewer_counts, key=lambda content: (-viewer_counts[content], content)
    )
    recommendations = collect_recommendations(spark, data_dir)

    eval_users = train.keys() & holdout.keys()
    hits = sum(
        any(row.content_id in holdout[user] for row in recommendations[user])
        for user in eval_users
    )
    baseline_hits = sum(
        bool(holdout[u] & set(islice((c for c in popular if c not in train[u]), 10)))
        for u in eval_users
    )
    assert len(eval_users) >= 1000
    assert hits > baseline_hits


def test_recommends_top_ten_unseen_items_per_viewer_without_data_leakage(
    spark, awkward_dir, future_dir
):
    train = get_contents_by_viewer(awkward_dir, "created_at < '2026-01-01'")
    catalogue = set().union(*train.values())
    recommendations = collect_recommendations(spark, awkward_dir)
    assert recommendations == collect_recommendations(spark, future_dir)
    assert recommendations.keys() <= train.keys()
    for user, watched in train.items():
        user_recs = recommendations[user]
        assert [row.rank for row in user_recs] == list(
            range(1, min(10, len(catalogue - watched)) + 1)
        )
        assert len(
            {row.content_id for row in user_recs} & (catalogue - watched)
        ) == len(user_recs)
        assert user_recs == sorted(
            user_recs, key=lambda row: (-row.score, row.content_id)
        )


def test_renewal_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, data_root
):
    predictions = (
        queries.subscription_renewal_model(spark, f"{data_root}/sf0.1")
        .toArrow()
        .to_pandas()
    )
    renewed, churned = (
        predictions.renew_probability[predictions.renewed == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(renewed[:, None] - churned).mean() + 1) / 2
    assert len(predictions) >= 1000
    assert auc >= 0.65
    assert predictions.renew_probability.mean() == pytest.approx(
        predictions.renewed.mean(), abs=0.1
    )


def test_renewal_model_scores_every_expiring_subscription_without_data_leakage(
    spark, awkward_dir, future_dir
):
    labels_sql = """SELECT id, EXISTS (FROM vod_user_subscriptions r WHERE r.previous_id = t.id AND r.id <> t.id)
                  FROM vod_user_subscriptions t WHERE end_date BETWEEN '2025-11-01' AND '2026-01-31' ORDER BY id"""
    predictions, with_future_data = (
        collect_sorted_rows(queries.subscription_renewal_model(spark, d))
        for d in (awkward_dir, future_dir)
    )
    assert [row[:2] for row in predictions] == connect_duckdb(awkward_dir).sql(
        labels_sql
    ).fetchall()
    assert all(0 <= row[2] <= 1 for row in predictions)
    assert [row[2] for row in with_future_data] == pytest.approx(
        [row[2] for row in predictions]
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_segments_are_compact_and_assign_viewers_to_nearest_centroid(
    spark, data_root, awkward_dir, tables
):
    data_dir = f"{data_root}/sf0.01" if tables == "sample" else awkward_dir
    share_exprs = ", ".join(
        f"sum(if(kind = '{kind}', watched_s, 0)) / sum(watched_s)"
        for kind in segments.CONTENT_KINDS
    )
    sql = f"""SELECT user_id, {share_exprs} FROM vod_watchings JOIN vod_contents c ON c.id = content_id
                    WHERE user_id IS NOT NULL AND watched_s > 0 AND kind IN {segments.CONTENT_KINDS} GROUP BY 1 ORDER BY 1"""
    actual = np.array(collect_sorted_rows(queries.viewer_segments(spark, data_dir)))
    np.testing.assert_allclose(
        actual[:, :5], connect_duckdb(data_dir).sql(sql).fetchall()
    )

    points = actual[:, 1:5]
    labels = actual[:, 5].astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize("different", [1, 3, 5])
def test_few_distinct_feature_vectors_each_get_own_segment(spark, different):
    points = [(1.0, 0.0, 0.0, 0.0)] * 300 + [
        (1 - n / 1000, n / 1000, 0.0, 0.0) for n in range(different)
    ]
    shares_df = make_df(
        spark, ", ".join(f"{name} double" for name in segments.SHARE_COLUMNS), points
    )
    assert collect_sorted_rows(
        segments.segment_viewers(shares_df).distinct(), "segment"
    ) == [(n,) for n in range(different)]


@pytest.mark.parametrize("tables", ["sample", "awkward", "dead ends"])
def test_pagerank_matches_reference_power_iteration(
    spark, data_root, awkward_dir, tmp_path, tables
):
    views = [
        (1, 10),
        (1, 11),
        (1, 12),
        (2, 11),
        (2, 13),
        (2, 11),
        (2, 12),
        (3, 14),
        (3, 14),
    ]
    rows = [
        {"id": n, "user_id": user, "content_id": item, "created_at": NOON}
        for n, (user, item) in enumerate(views)
    ]
    append_parquet_file(tmp_path, "vod_watchings", rows)
    data_dir = {
        "sample": f"{data_root}/sf0.01",
        "awkward": awkward_dir,
        "dead ends": str(tmp_path),
    }[tables]
    sql = """SELECT list(content_id ORDER BY created_at, id) FROM vod_watchings
                   WHERE user_id IS NOT NULL AND content_id IS NOT NULL AND created_at IS NOT NULL GROUP BY user_id"""
    paths = [path for (path,) in connect_duckdb(data_dir).sql(sql).fetchall()]
    node_index = {
        content: i
        for i, content in enumerate(
            sorted({content for path in paths for content in path})
        )
    }
    edge_weights = np.zeros((len(node_index), len(node_index)))
    for src, dst in (pair for path in paths for pair in pairwise(path)):
        edge_weights[node_index[src], node_index[dst]] += src != dst
    out_weights = edge_weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, edge_weights / np.maximum(out_weights, 1), 1 / len(node_index)
    )
    scores = np.full(len(node_index), 1 / len(node_index))
    for _ in range(20):
        scores = 0.15 / len(node_index) + 0.85 * scores @ transition_matrix
    expected = np.column_stack([list(node_index), scores, edge_weights.sum(axis=0)])
    np.testing.assert_allclose(
        collect_sorted_rows(content_pagerank(spark, data_dir)), expected, rtol=1e-9
    )
