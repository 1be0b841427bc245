"""Test that sketch-based estimates stay within their stated error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from tests.support import append_parquet_file, connect_duckdb
from viewlake.vod import queries as vod
from viewlake.web import queries as web

VIEWING_SQL = """
    SELECT w.*, c.program_id, c.kind, strftime(w.created_at, '%Y-%m') AS period,
           CASE lower(trim(device_type, ' ')) WHEN 'mobile' THEN 'Mobile' WHEN 'desktop' THEN 'Desktop'
                                              WHEN 'tablet' THEN 'Tablette' ELSE 'Autre' END AS label
    FROM vod_watchings w LEFT JOIN vod_contents c ON c.id = w.content_id
"""


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a multi-file dataset with far more distinct viewers and pages than a sketch can track exactly."""
    data_dir = tmp_path_factory.mktemp("crowded")
    rng = random.Random(5)
    append_parquet_file(
        data_dir,
        "vod_contents",
        [{"id": i, "program_id": i, "kind": "film"} for i in range(2)],
    )
    for _ in range(4):
        playbacks = [
            {
                "user_id": rng.randrange(90_000),
                "content_id": rng.randrange(2),
                "device_type": rng.choice(["mobile", "desktop"]),
                "watched_s": int(rng.expovariate(1 / 9_000)),
                "created_at": datetime(2026, rng.randint(1, 2), 1),
            }
            for _ in range(40_000)
        ]
        append_parquet_file(data_dir, "vod_watchings", playbacks)
        pages = (
            int(rng.paretovariate(0.7)) if rng.random() < 0.5 else rng.random()
            for _ in range(40_000)
        )
        append_parquet_file(
            data_dir, "web_bronze", [{"pagePath": f"/{page}"} for page in pages]
        )
    return str(data_dir)


@pytest.fixture(params=["sample", "awkward", "crowded"])
def folder(request, data_root) -> str:
    return (
        f"{data_root}/sf0.01"
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def run_exact_query(data_dir: str, query: str) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH viewing AS ({VIEWING_SQL}) {query}")
        .fetchall()
    )


def test_program_reach(spark, folder):
    exact_rows = run_exact_query(
        folder,
        """SELECT program_id, coalesce(period, 'all'), count(*), count(DISTINCT user_id) FROM viewing
           WHERE user_id IS NOT NULL AND period IS NOT NULL AND program_id IS NOT NULL
           GROUP BY program_id, ROLLUP (period)""",
    )
    for estimate, exact in zip(
        sorted(vod.approx_program_reach(spark, folder).collect()),
        sorted(exact_rows),
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert estimate.viewers == pytest.approx(exact[3], rel=0.05, abs=2)


def test_audience_overlap(spark, folder):
    audiences = run_exact_query(
        folder,
        """SELECT period, label, list(DISTINCT user_id) FROM viewing
           WHERE user_id IS NOT NULL AND period IS NOT NULL GROUP BY ALL""",
    )
    users_by_group = {(period, label): set(ids) for period, label, ids in audiences}
    estimates = vod.approx_audience_overlap(spark, folder).collect()
    expected_pairs = [
        (period, a, b)
        for period, a in users_by_group
        for other_period, b in users_by_group
        if period == other_period and a < b
    ]
    assert sorted(row[:3] for row in estimates) == sorted(expected_pairs)
    for period, label_a, label_b, union_size, intersection_size in estimates:
        a, b = users_by_group[period, label_a], users_by_group[period, label_b]
        assert (union_size, intersection_size) == pytest.approx(
            (len(a | b), len(a & b)), abs=max(2, 0.08 * len(a | b))
        )
        assert 0 <= intersection_size <= union_size


def test_watch_time_quantiles(spark, folder):
    groups = run_exact_query(
        folder,
        "SELECT kind, label, list(watched_s) FROM viewing WHERE watched_s >= 0 GROUP BY ALL",
    )
    watch_times = {(kind, label): sorted(values) for kind, label, values in groups}
    estimates = vod.approx_watch_time_quantiles(spark, folder).collect()
    assert {row[:2]: row.watchings for row in estimates} == {
        group: len(values) for group, values in watch_times.items()
    }
    for kind, label, group_size, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(watch_times[kind, label], value) + 1
            max_rank = bisect_right(watch_times[kind, label], value)
            rank_tolerance = 0.002 * group_size + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * group_size
                <= max_rank + rank_tolerance
            )


def test_frequent_pages(spark, folder):
    query = "SELECT pagePath, count(*) FROM web_bronze WHERE pagePath NOT IN ('', '(not set)', '(none)') GROUP BY 1"
    exact_counts = dict(run_exact_query(folder, query))
    exact_total = sum(exact_counts.values())
    estimates = web.approx_frequent_pages(spark, folder).collect()
    assert {
        page for page, count in exact_counts.items() if count >= 0.002 * exact_total
    } <= {row.pagePath for row in estimates}
    for page, estimated_rows, total_rows in estimates:
        assert total_rows == exact_total
        assert exact_counts[page] >= 0.001 * exact_total
        assert estimated_rows == pytest.approx(
            exact_counts[page], abs=0.001 * exact_total
        )
