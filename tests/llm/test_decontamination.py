"""Test greedy string tiling against a brute-force reference, and leak detection on synthetic documents."""

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows
from viewlake.llm.arrays import mix64
from viewlake.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from viewlake.llm.string_tiling import find_greedy_tiles


def compute_reference_tiles(item: list, doc: list, min_length: int) -> list[tuple]:
    item, doc, tiles = [*item, "item's end"], [*doc, "document's end"], []

    def match_at(i: int, j: int) -> tuple:
        return i, j, next(n for n in range(len(item)) if item[i + n] != doc[j + n])

    while True:
        i, j, length = max(
            (
                match_at(*starts)
                for starts in product(range(len(item)), range(len(doc)))
            ),
            key=lambda m: m[2],
        )
        if length < min_length:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length], doc[j : j + length] = ["marked in item"] * length, [
            "marked in document"
        ] * length


def benchmark(spark, items: list[tuple]):
    return with_conflicting_columns(
        make_df(spark, "id bigint, text string", items)
    ).selectExpr("* EXCEPT (item_id)", "id AS item_id")


@pytest.mark.parametrize(
    ("vocabulary", "least_length"), [(1, 2), (2, 4), (3, 1), (4, 3)]
)
def test_greedy_tiles_match_reference(vocabulary, least_length):
    rng = np.random.default_rng(8)
    for _ in range(40):
        item, doc = (
            rng.integers(1, vocabulary + 1, rng.integers(45)) for _ in range(2)
        )
        assert find_greedy_tiles(
            mix64(item), mix64(doc), least_length
        ) == compute_reference_tiles(item, doc, least_length)


@pytest.mark.parametrize("block_bytes", [2**23, 400])
def test_seed_filter_has_no_false_negatives(spark, block_bytes):
    rng = random.Random(9)
    items, docs = (
        [generate_random_words(rng.randrange(size), rng, 3) for _ in range(25)]
        for size in (25, 50)
    )
    pair_tiles = (
        (i, j, compute_reference_tiles(items[i], docs[j], 4))
        for i, j in product(range(25), repeat=2)
    )
    expected = [
        (i, j)
        for i, j, tiles in pair_tiles
        if tiles and 2 * sum(tile[2] for tile in tiles) >= len(items[i])
    ]
    item_rows, doc_rows = (
        list(enumerate(map(" ".join, texts))) for texts in (items, docs)
    )
    leaks_df = find_leaks(
        documents(spark, doc_rows), benchmark(spark, item_rows), block_bytes=block_bytes
    )
    assert collect_sorted_rows(leaks_df, "item_id", "doc_id") == expected


def test_detects_reordered_and_reformatted_items_but_not_short_quotes(spark):
    rng = random.Random(10)
    item = generate_random_words(30, rng)
    filler = generate_random_words(120_000, rng)
    benchmark_df = benchmark(
        spark,
        [
            (7, " ".join(item)),
            (7, " ".join(item)),
            (8, " ".join(item)),
            (9, None),
            (None, "one"),
        ],
    )
    contaminated_rows = [
        (1, " ".join(filler + item)),
        (2, " ".join(item[20:] + filler[:9] + item[:10] + filler[9:20] + item[10:20])),
        (3, ", ".join(item).upper()),
        (3, ", ".join(item).upper()),
        (None, " ".join(item[:15])),
    ]
    clean_rows = [
        (3, " ".join(item[:14])),
        (4, " ".join(reversed(item))),
        *enumerate(EDGE_CASE_TEXTS, 5),
    ]
    docs = documents(spark, contaminated_rows + clean_rows)

    expected = [
        (doc_id, True, 2, 7, 1.0 if doc_id else 0.5) for doc_id, _ in contaminated_rows
    ]
    expected += [(doc_id, False, 0, None, 0.0) for doc_id, _ in clean_rows]
    assert collect_sorted_rows(
        flag_contaminated(docs, find_leaks(docs, benchmark_df))
    ) == sort_rows(expected)
    for block_bytes in (2**23, 200):
        clean_df = drop_contaminated(docs, benchmark_df, block_bytes=block_bytes)
        assert collect_sorted_rows(clean_df, "doc_id", "text") == clean_rows
        assert "Exchange" not in get_physical_plan(clean_df)
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(expected)
