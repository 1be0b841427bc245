"""Test substring deduplication against a brute-force count of all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    split_ascii_words,
    documents,
    sort_rows,
    generate_random_words,
    with_edge_case_rows,
)
from viewlake.llm.arrays import mix64
from viewlake.llm.recompression import anchors
from viewlake.llm.substring_dedup import remove_repeated_passages


def generate_words_with_repeats(
    rng: random.Random, vocab_size: int, num_repeats: int
) -> list[str]:
    """Generate a mix of repeated spans of varying length, random words, single-word runs and periodic patterns."""
    words = generate_random_words(80, rng, vocab_size)
    for _ in range(num_repeats):
        start = rng.randrange(len(words))
        words += words[start : start + rng.randrange(90)] + generate_random_words(
            rng.randrange(50), rng, vocab_size
        )
        words += generate_random_words(rng.randrange(4), rng, vocab_size) * rng.choice(
            [1, 1, 2, 3, 9, 40]
        )
    return words


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    words_by_doc = [split_ascii_words(text) for _, text in rows]
    windows_by_doc = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in words_by_doc
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    results = []
    for (doc_id, _), words, windows in zip(rows, words_by_doc, windows_by_doc):
        removed_positions = {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(width)
        }
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        ).decode()
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                deduped_text,
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("vocabulary", [2, 3, 10, 5000])
@pytest.mark.parametrize("width", [1, 6, 35])
def test_identical_windows_have_same_anchor_and_offset(vocabulary, width):
    rng = random.Random(vocabulary)
    anchor_by_window = {}
    word_ids = np.array(
        [
            int(word[1:]) + 1
            for word in generate_words_with_repeats(rng, vocabulary, 150)
        ]
    )
    starts = [rng.randrange(len(word_ids)) for _ in range(60)]
    for segment in [
        word_ids,
        *(word_ids[start : start + width + rng.randrange(20)] for start in starts),
    ]:
        anchor_ids, positions = anchors(mix64(segment), width)
        for i in range(len(segment) - width + 1):
            anchor = anchor_ids[i], positions[i] - i
            assert 0 <= anchor[1] < width
            assert (
                anchor_by_window.setdefault(segment[i : i + width].tobytes(), anchor)
                == anchor
            )


def test_anchors_are_sparse():
    _, positions = anchors(mix64(np.arange(1, 20_000)), 35)
    assert len(set(positions.tolist())) < 20_000 / 7


@pytest.mark.parametrize(
    ("vocabulary", "width", "fan_out"),
    [(5000, 35, 4096), (3, 12, 2)],
    indirect=["fan_out"],
)
def test_removes_exactly_the_duplicate_windows(
    spark, many_tasks, vocabulary, width, fan_out
):
    rng = random.Random(3)
    words = generate_words_with_repeats(rng, vocabulary, 300)
    boundaries = sorted(rng.sample(range(len(words)), 120))
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words[start:end])
        for start, end in zip(boundaries, boundaries[1:])
    ]
    frequent_passage = " ".join(words[:50])
    texts += [f"before{i} {frequent_passage} after{i}" for i in range(60)]
    rows = with_edge_case_rows(
        [*texts, " ".join(generate_random_words(120_000, rng) + words[100:200])]
    )

    results = remove_repeated_passages(documents(spark, rows), width).collect()
    expanded_rows = (
        (*row[:3], [i for span in row.removed_spans for i in range(*span)], row[4])
        for row in results
    )
    assert sort_rows(expanded_rows) == brute_force_dedup(rows, width)
