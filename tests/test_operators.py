"""Tests for distributed operators against pure-Python references, using random data with key skew, ties and nulls."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby, permutations

import pytest
from pyspark.sql.functions import col, lit

from tests.support import NOON, make_df, collect_sorted_rows
from viewlake.operators import graphs, intervals, ordered
from viewlake.operators.cooccurrence import top_cooccurring_items
from viewlake.operators.joins import find_duplicates, lookup


@pytest.fixture
def draw() -> random.Random:
    return random.Random(11)


def sample_skewed_key(rng: random.Random, num_keys: int = 6) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(num_keys)


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, "k int", [(1,), (None,)])
    lookup_df = make_df(spark, "k int, v string", [(1, "one"), (None, "none")])
    assert collect_sorted_rows(lookup(df, lookup_df, ["k"])) == [
        (None, None),
        (1, "one"),
    ]
    assert collect_sorted_rows(lookup(df, lookup_df, ["k"], nulls_match=True)) == [
        (None, "none"),
        (1, "one"),
    ]


def test_find_duplicates_maps_duplicates_to_lowest_id(spark):
    df = make_df(
        spark,
        "id int, k string",
        [(3, "a"), (1, "a"), (2, "a"), (4, "b"), (5, None), (6, None)],
    )
    assert collect_sorted_rows(find_duplicates(df, ["k"]), "id", "original_id") == [
        (2, 1),
        (3, 1),
        (6, 5),
    ]


def test_previous_row_is_found_across_partitions(spark, draw, many_tasks):
    rows = [
        (sample_skewed_key(draw) or None, at) for at in draw.sample(range(400), 150)
    ]
    result_df = ordered.with_previous_row(
        make_df(spark, "k int, at int", rows), ["k"], ["at"], ["at"]
    )
    expected = {
        (k, at, max((b for a, b in rows if a == k and b < at), default=None))
        for k, at in rows
    }
    assert Counter(collect_sorted_rows(result_df, "k", "at", "previous.at")) == Counter(
        expected
    )


def test_runs_are_collapsed_across_partitions(spark, draw, many_tasks):
    rows = [
        (sample_skewed_key(draw), at, draw.choice(["a", "a", "a", "b", None]))
        for at in range(300)
    ]
    expected = []
    for key in sorted({row[0] for row in rows}):
        runs = [
            list(run)
            for _, run in groupby(
                (row for row in rows if row[0] == key), lambda row: row[2]
            )
        ]
        starts = [run[0][1] for run in runs] + [None]
        expected += [
            (key, n + 1, run[0][2], len(run), starts[n], starts[n + 1])
            for n, run in enumerate(runs)
        ]
    result_df = ordered.collapse_runs(
        make_df(spark, "k int, at int, v string", rows), ["k"], ["at"], "v"
    )
    assert (
        collect_sorted_rows(
            result_df, "k", "run_no", "v", "run_rows", "run_start.at", "next_start.at"
        )
        == expected
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, draw, many_tasks):
    values = [sample_skewed_key(draw, 50) for _ in range(200)]
    numbered_df = ordered.with_global_row_number(
        make_df(spark, "v int", [(v,) for v in values]), ["v"], "n"
    )
    assert collect_sorted_rows(numbered_df, "n", "v") == list(enumerate(sorted(values)))


def test_merges_intervals_within_max_gap(spark):
    intervals_df = make_df(
        spark,
        "k int, a int, b int, n int",
        [(1, 0, 10, 1), (1, 2, 3, 1), (1, 12, 12, 1), (1, 15, 16, 1)],
    )
    assert collect_sorted_rows(
        intervals.merge_intervals(intervals_df, ["k"], "a", "b", lit(2), ["n"])
    ) == [(1, 0, 12, 3), (1, 15, 16, 1)]


def test_interval_join_selects_max_value_among_covering_intervals(spark, draw):
    def random_date() -> date:
        return date(2024, 1, 20) + timedelta(days=draw.randrange(90))

    rows = [(row_id, sample_skewed_key(draw), random_date()) for row_id in range(300)]
    interval_rows = [
        (sample_skewed_key(draw), *sorted([random_date(), random_date()]), choice)
        for choice in range(25)
    ]
    interval_rows.append((1, date(2024, 3, 31), None, -1))
    result_df = intervals.join_covering_interval(
        make_df(
            spark,
            "id int, k int, day date",
            [*rows, (300, None, random_date()), (301, 0, None)],
        ),
        make_df(
            spark, "k int, first_day date, last_day date, choice int", interval_rows
        ),
        "k",
        col("day"),
        "best",
    )
    expected = [
        (
            row_id,
            max(
                (
                    c
                    for k, a, b, c in interval_rows
                    if k == key and a <= day <= (b or day)
                ),
                default=None,
            ),
        )
        for row_id, key, day in rows
    ]
    assert collect_sorted_rows(result_df, "id", "best") == [
        *expected,
        (300, None),
        (301, None),
    ]


@pytest.mark.parametrize("seconds", [300, 86_400])
def test_counts_events_in_half_open_window(spark, draw, seconds):
    def random_timestamp():
        return NOON + timedelta(
            days=draw.randrange(4),
            minutes=5 * draw.randrange(6),
            hours=12 * draw.randrange(2),
        )

    starts = [
        (row_id, sample_skewed_key(draw), random_timestamp()) for row_id in range(60)
    ]
    events = [(sample_skewed_key(draw), random_timestamp()) for _ in range(150)]
    result_df = intervals.count_events_in_window(
        make_df(spark, "id int, k int, start timestamp_ntz", starts),
        make_df(spark, "k int, at timestamp_ntz", events),
        "k",
        "start",
        "at",
        seconds,
    )
    events_by_window = [
        [at for k, at in events if k == key and 0 <= (at - s).total_seconds() < seconds]
        for _, key, s in starts
    ]
    expected = [
        (row_id, len(times), min(times, default=None))
        for row_id, times in enumerate(events_by_window)
    ]
    assert collect_sorted_rows(result_df, "id", "events", "first_event_at") == expected


def test_daily_peak_concurrency_matches_brute_force_hourly_count(spark, draw):
    midnight = NOON.replace(hour=0)
    hour_ranges = [
        (start := draw.randrange(0, 120, 3), start + draw.choice([3, 6, 24]))
        for _ in range(40)
    ] + [(200, 288)]
    expected = []
    for day in range(13):
        concurrency = [
            sum(a <= hour < b for a, b in hour_ranges)
            for hour in range(24 * day, 24 * day + 24)
        ]
        if peak := max(concurrency):
            peak_at = midnight + timedelta(days=day, hours=concurrency.index(peak))
            expected.append(
                (
                    peak_at.date(),
                    peak,
                    peak_at,
                    sum(a < 24 * day + 24 and b > 24 * day for a, b in hour_ranges),
                )
            )
    interval_rows = [
        tuple(midnight + timedelta(hours=hour) for hour in hour_range)
        for hour_range in hour_ranges
    ]
    assert (
        collect_sorted_rows(
            intervals.daily_peak_concurrency(
                make_df(spark, "a timestamp_ntz, b timestamp_ntz", interval_rows),
                "a",
                "b",
            )
        )
        == expected
    )


@pytest.mark.parametrize(("tile_entries", "band_items"), [(10**6, 10**6), (40, 12)])
def test_top_cooccurring_items_are_exact_regardless_of_tiling(
    spark, draw, tile_entries, band_items
):
    owner_items = {
        (sample_skewed_key(draw, 40), sample_skewed_key(draw, 30)) for _ in range(250)
    }
    pair_counts = Counter(
        (a, b) for (x, a), (y, b) in permutations(owner_items, 2) if x == y
    )
    expected = []
    for item in sorted({item for item, _ in pair_counts}):
        top_k = sorted(
            (-count, b) for (a, b), count in pair_counts.items() if a == item
        )[:3]
        expected += [
            (item, rank, partner, -count)
            for rank, (count, partner) in enumerate(top_k, 1)
        ]
    result_df = top_cooccurring_items(
        make_df(spark, "owner bigint, item bigint", owner_items),
        3,
        tile_entries,
        band_items,
    )
    assert (
        collect_sorted_rows(result_df, "item", "rank", "partner", "shared") == expected
    )


@pytest.mark.parametrize(("tile_entries", "band_items"), [(10**6, 10**6), (2, 2)])
def test_cooccurrence_counts_all_owners_with_identical_baskets(
    spark, tile_entries, band_items
):
    baskets = [(1, 2)] * 300 + [(1, 2, 3)] * 2 + [(1, 3), (3,), (3,), (4,)]
    owner_items = [
        (owner, item) for owner, basket in enumerate(baskets) for item in basket
    ]
    result_df = top_cooccurring_items(
        make_df(spark, "owner bigint, item bigint", owner_items),
        1,
        tile_entries,
        band_items,
    )
    assert collect_sorted_rows(
        result_df, "item", "partner", "shared", "item_owners", "partner_owners"
    ) == [
        (1, 2, 302, 303, 302),
        (2, 1, 302, 302, 303),
        (3, 1, 3, 5, 303),
    ]


@pytest.mark.parametrize("extreme", [2**31 - 1, 2**31, -(2**63)])
def test_cooccurrence_preserves_item_ids_within_and_beyond_int32_range(spark, extreme):
    owner_items = [(1, 0), (1, extreme), (1, -1), (2, 0), (2, extreme)]
    result_df = top_cooccurring_items(
        make_df(spark, "owner bigint, item bigint", owner_items),
        1,
        tile_entries=2,
        band_items=2,
    )
    expected = [(0, extreme, 2), (extreme, 0, 2), (-1, min(0, extreme), 1)]
    assert collect_sorted_rows(result_df, "item", "partner", "shared") == sorted(
        expected
    )


def test_connected_components_of_long_chain_star_and_cycle(spark, draw):
    chain = draw.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(501, 650)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in graphs.connected_components(
        make_df(spark, "src bigint, dst bigint", edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(range(500, 650)),
        {700, 701},
    ]
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )


def test_transitive_closure_returns_shortest_distances_in_cycle(spark):
    cycle_edges = [(node, (node + 1) % 7) for node in range(7)]
    result_df = graphs.transitive_closure(
        make_df(
            spark, "src int, dst int", [*cycle_edges, *cycle_edges, (3, 3), (3, None)]
        )
    )
    assert collect_sorted_rows(result_df) == [
        (a, b, (b - a) % 7) for a, b in permutations(range(7), 2)
    ]


def test_trace_to_roots_handles_chains_missing_parents_and_cycles(spark):
    chain = [(node, node - 1 if node else None, 2) for node in range(40)]
    orphans_and_cycles = [
        (50, 99, 1),
        (51, 50, 1),
        (60, 61, 1),
        (61, 60, 1),
        (62, 61, 1),
        (70, 70, 1),
    ]
    result_df = graphs.trace_to_roots(
        make_df(spark, "node int, parent int, weight int", chain + orphans_and_cycles)
    )
    assert collect_sorted_rows(result_df) == [
        *((node, 0, node + 1, 2 * node + 2, False) for node in range(40)),
        (50, 50, 1, 1, True),
        (51, 50, 2, 2, True),
        *((node, None, None, None, None) for node in (60, 61, 62, 70)),
    ]
