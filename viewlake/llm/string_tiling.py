"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from viewlake.llm.arrays import lengths_to_offsets
from viewlake.llm.words import NgramHasher


class Tile(NamedTuple):
    """A contiguous run of words shared by a benchmark item and a document."""

    item_start: int
    doc_start: int
    length: int


class _MarkedSequence:
    """A sequence of word hashes with a mask of the words not yet marked by a tile."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.is_free = np.ones(len(words), bool)
        self._passages = NgramHasher(words)

    def free_passages(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all fully unmarked n-grams of ``length`` words."""
        unmarked_cumsum = lengths_to_offsets(self.is_free)
        starts = np.flatnonzero(
            unmarked_cumsum[length:] - unmarked_cumsum[:-length] == length
        )
        return starts, self._passages.between(starts, starts + length)


def find_greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_length: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common run of unmarked words, down to ``min_length``.

    Tiles never overlap in either sequence but may appear in any order. Ties are broken by earliest position in
    the item, then in the document. The search length is halved after each pass to keep matches per pass low.
    """
    item = _MarkedSequence(item_words)
    doc = _MarkedSequence(doc_words)
    tiles = []
    search_length = min(len(item_words), len(doc_words))
    while search_length >= min_length:
        heap = _find_maximal_matches(item, doc, search_length)
        heapq.heapify(heap)
        while heap:
            negative_length, item_start, doc_start = heapq.heappop(heap)
            item_unmarked, doc_unmarked = (
                seq.is_free[start : start - negative_length]
                for seq, start in ((item, item_start), (doc, doc_start))
            )
            if (is_unmarked := item_unmarked & doc_unmarked).all():
                item_unmarked[:] = doc_unmarked[:] = False
                tiles.append(Tile(item_start, doc_start, len(is_unmarked)))
                continue
            for run_start, run_end in (
                np.flatnonzero(np.diff(is_unmarked, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if run_end - run_start >= search_length:
                    heapq.heappush(
                        heap,
                        (
                            run_start - run_end,
                            item_start + run_start,
                            doc_start + run_start,
                        ),
                    )
        search_length = (
            max(search_length // 2, min_length) if search_length > min_length else 0
        )
    return tiles


def _find_maximal_matches(
    item: _MarkedSequence, doc: _MarkedSequence, search_length: int
) -> list[tuple[int, int, int]]:
    """Return ``(-length, item_start, doc_start)`` for each maximal unmarked match of at least ``search_length`` words."""
    item_starts, item_hashes = item.free_passages(search_length)
    doc_starts, doc_hashes = doc.free_passages(search_length)
    starts_by_hash = defaultdict(list)
    for start, ngram_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        starts_by_hash[ngram_hash].append(start)

    is_candidate = np.isin(doc_hashes, item_hashes)
    matches, match_end_by_diagonal = [], {}
    for doc_start, ngram_hash in zip(
        doc_starts[is_candidate].tolist(), doc_hashes[is_candidate].tolist()
    ):
        for item_start in starts_by_hash[ngram_hash]:
            if (
                match_end_by_diagonal.get(diagonal := doc_start - item_start, 0)
                <= doc_start
            ):
                max_length = min(
                    len(item.words) - item_start, len(doc.words) - doc_start
                )
                item_slice = slice(item_start, item_start + max_length)
                doc_slice = slice(doc_start, doc_start + max_length)
                is_match = (
                    (item.words[item_slice] == doc.words[doc_slice])
                    & item.is_free[item_slice]
                    & doc.is_free[doc_slice]
                )
                length = max_length if is_match.all() else int(is_match.argmin())
                match_end_by_diagonal[diagonal] = doc_start + length
                if length >= search_length:
                    matches.append((-length, item_start, doc_start))
    return matches
