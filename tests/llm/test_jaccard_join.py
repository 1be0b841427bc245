"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest

from tests.llm.support import (
    split_ascii_words,
    documents,
    sort_rows,
    generate_random_words,
    with_edge_case_rows,
)
from tests.support import collect_sorted_rows
from viewlake.llm.documents import deduplicate_by_doc_key, build_row_keys
from viewlake.llm.jaccard_join import (
    drop_near_duplicates,
    count_similarity_links,
    find_similar_pairs,
    find_similarity_classes,
)
from viewlake.llm.prefix_tree import PrefixTree


def shingles(text: str | None, width: int) -> frozenset:
    words = split_ascii_words(text, lower=True)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def is_similar(left: frozenset, right: frozenset, threshold: float) -> bool:
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate clusters of texts through successive single edits, so that many pairs fall near any threshold."""
    rng, corpus = random.Random(4), []
    for num_words, cluster_size in [
        (70, 90),
        (30, 20),
        (200, 30),
        (12, 8),
        (4, 5),
        (110_000, 2),
        *[(50, 1)] * 10,
    ]:
        cluster = [generate_random_words(num_words, rng) + "a common last line".split()]
        while len(cluster) < cluster_size:
            words = list(rng.choice(cluster))
            edit_pos = rng.randrange(len(words))
            words[edit_pos : edit_pos + rng.randrange(3)] = generate_random_words(
                rng.randrange(2), rng
            )
            cluster.append(words)
        corpus += cluster
    rng.shuffle(corpus)
    return [
        " ".join(words).upper() if i % 5 == 0 else "\n".join(words)
        for i, words in enumerate(corpus)
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_prefix_tree_matches_brute_force(threshold):
    rng = random.Random(5)
    sets = [sorted(rng.sample(range(10), rng.randint(1, 9))) for _ in range(160)]
    sizes = np.array([len(elements) + rng.choice([0, 0, 1]) for elements in sets])
    arrays = list(map(np.array, sets))
    matches = PrefixTree(arrays[:100], sizes[:100]).similar(
        arrays[100:], sizes[100:], threshold
    )
    overlaps = (
        (i, j, len({*sets[i]} & {*sets[100 + j]}))
        for i, j in product(range(100), range(60))
    )
    expected = [
        (i, j, n)
        for i, j, n in overlaps
        if n >= threshold * int(sizes[i] + sizes[100 + j] - n)
    ]
    assert sort_rows(matches.T.tolist()) == expected


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets", "fan_out"),
    [(3, 0.9, 256, 4096), (3, 0.9, 3, 4096), (5, 0.8, 7, 3)],
    indirect=["fan_out"],
)
def test_similarity_classes_are_exact_regardless_of_block_size(
    spark, texts, width, threshold, block_sets, fan_out
):
    rows = with_edge_case_rows([*texts, "one two"])
    sets, classes = [shingles(text, width) for _, text in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if len(sets[i]) < 2 * len(sets[j]) < 4 * len(sets[i]) and is_similar(
            sets[i], sets[j], threshold
        ):
            classes = [
                classes[i] if class_id == classes[j] else class_id
                for class_id in classes
            ]
    class_members = [
        [
            doc_id
            for (doc_id, _), c in zip(rows, classes)
            if c == class_id and doc_id is not None
        ]
        for class_id in classes
    ]
    expected = [
        (row[0], len(shingle_set), min(member_ids, default=None))
        for row, shingle_set, member_ids in zip(rows, sets, class_members)
    ]

    result_df = find_similarity_classes(
        documents(spark, rows), width, threshold, block_sets
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == sort_rows(expected)


def test_finds_all_similar_pairs_of_distinct_sets(spark, texts):
    rows = [row for row in enumerate(texts) if len(row[1]) < 10_000]
    id_by_set = {shingles(text, 3): doc_id for doc_id, text in reversed(rows)}
    expected = [
        (*sorted([id_by_set[a], id_by_set[b]]), len(a & b))
        for a, b in combinations(id_by_set, 2)
        if is_similar(a, b, 0.85)
    ]
    assert collect_sorted_rows(
        find_similar_pairs(documents(spark, rows), 3, 0.85, block_sets=9)
    ) == sorted(expected)


@pytest.mark.parametrize("block_sets", [256, 3])
def test_links_are_counted_once_per_endpoint(spark, texts, block_sets):
    rows = [
        *with_edge_case_rows([text for text in texts if len(text) < 1000]),
        *[(900, "a row like no other")] * 3,
    ]
    sets = [shingles(text, 3) for _, text in rows]
    docs = documents(spark, rows)
    expected = []
    for (doc_id, _), doc_set in zip(rows, sets):
        duplicate_ids = [
            other_id
            for (other_id, _), other_set in zip(rows, sets)
            if doc_set and other_set == doc_set and other_id is not None
        ]
        n_links = sum(
            is_similar(doc_set, other_set, 0.85) for other_set in sets
        ) - bool(doc_set)
        expected.append((doc_id, n_links, min(duplicate_ids, default=doc_id)))

    result_df = count_similarity_links(docs, 3, 0.85, block_sets)
    classes_df = find_similarity_classes(docs, 3, 0.85)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_links", "representative_id"
    ) == sort_rows(expected)
    assert collect_sorted_rows(result_df, *classes_df.columns) == collect_sorted_rows(
        classes_df
    )


def test_empty_input_has_no_links(spark):
    assert count_similarity_links(documents(spark, [])).collect() == []


def test_duplicate_rows_are_shingled_once_and_preserved_in_output(spark):
    docs = documents(
        spark,
        [(7, "a b c d")] * 3000
        + [(8, "A b c d"), (9, "e"), (None, None), (None, None)],
    )
    expected_distinct = [(None, ""), (7, "a b c d"), (8, "A b c d"), (9, "e")]
    assert (
        collect_sorted_rows(
            deduplicate_by_doc_key(docs, build_row_keys(docs)), "doc_id", "text"
        )
        == expected_distinct
    )
    expected_classes = [(None, None)] * 2 + [(7, 7)] * 3000 + [(8, 7), (9, 9)]
    assert (
        collect_sorted_rows(
            find_similarity_classes(docs, 3, 0.9), "doc_id", "component_id"
        )
        == expected_classes
    )


def test_drop_near_duplicates_keeps_one_row_per_class_and_all_columns(spark):
    nine_words = "a b c d e f g h i"
    ten_words = "a b c d e f g h i j"
    rows = [
        (3, nine_words),
        (2, ten_words),
        (2, ten_words),
        (None, ten_words),
        (2, "other"),
        (4, None),
        (5, None),
        (5, None),
        (None, "x"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs, shingle_words=1, threshold=0.9)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "x"),
        (2, ten_words),
        (2, "other"),
        (4, None),
        (5, None),
    ]
