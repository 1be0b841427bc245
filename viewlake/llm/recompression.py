"""Recompression (Jeż, 2015): parse word sequences so that identical passages get the same interior symbols.

The algorithm alternates between compressing runs of one symbol and compressing pairs of a *left* and a *right*
symbol. A symbol's name is a hash of its children, and its side is a hash of its name and the round, so all
tasks agree on both without a shared dictionary.

Each symbol also tracks its *reach*: the span of words it depends on. Wherever those words repeat, the same
symbol is produced. A window's *anchor* is the longest symbol whose reach lies inside the window. It depends
only on the window's contents, so identical windows have identical anchors.
"""

from typing import NamedTuple

import numpy as np

from viewlake.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)

NUM_ROUNDS = 8

# Symbols of this many words rarely repeat by chance. Preferring longer ones would only produce more anchors.
_MIN_DISTINCTIVE_WORDS = 6
_CHUNK_WORDS = 2**15


class Symbols(NamedTuple):
    """Parallel arrays of each symbol's name, half-open word span and half-open reach span."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    reach_start: np.ndarray
    reach_end: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return a copy of the symbols at ``indices``."""
        return Symbols(*(column.take(indices) for column in self))


def anchors(word_hashes: np.ndarray, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's name and start position for each sliding window of ``window_size`` word hashes."""
    names = np.empty(len(word_hashes), np.uint64)
    starts = np.empty(len(word_hashes), np.int64)
    # Process overlapping chunks to bound memory. The result is the same, as an anchor depends only on its window.
    for offset in range(0, len(word_hashes), _CHUNK_WORDS):
        chunk_names, chunk_starts = _select_anchors(
            word_hashes[offset : offset + _CHUNK_WORDS + window_size - 1], window_size
        )
        names[offset : offset + _CHUNK_WORDS] = chunk_names[:_CHUNK_WORDS]
        starts[offset : offset + _CHUNK_WORDS] = offset + chunk_starts[:_CHUNK_WORDS]
    return names, starts


def _select_anchors(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    candidate_batches = [symbols]
    for round_number in range(NUM_ROUNDS):
        symbols, runs = _compress_runs(symbols, word_hashes)
        symbols, pairs = _compress_pairs(symbols, round_number)
        for new_symbols in (runs, pairs):
            candidate_batches.append(
                new_symbols.take(
                    np.flatnonzero(
                        new_symbols.reach_end - new_symbols.reach_start <= window_size
                    )
                )
            )

    candidates = Symbols(*map(np.concatenate, zip(*candidate_batches)))
    # Break length ties by name, then by round and position, so identical windows rank candidates the same way.
    rank = (
        np.minimum(candidates.end - candidates.start, _MIN_DISTINCTIVE_WORDS).astype(
            np.uint64
        )
        << 56
    )
    rank |= (candidates.name >> 40 << 32) | np.arange(len(rank), dtype=np.uint64)
    first_windows = np.maximum(candidates.reach_end - window_size, 0)
    valid_idx = len(word_hashes) + np.flatnonzero(
        candidates.reach_start[len(word_hashes) :] >= 0
    )
    best_rank = _max_over_spans(
        len(word_hashes),
        first_windows[valid_idx],
        candidates.reach_start[valid_idx] + 1,
        rank[valid_idx],
    )
    # A window with no interior run or pair falls back to its first word.
    anchor_idx = (np.maximum(best_rank, rank[: len(word_hashes)]) & 0xFFFFFFFF).astype(
        np.int64
    )
    return candidates.name[anchor_idx], candidates.start[anchor_idx]


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, Symbols]:
    """Merge each maximal run into one symbol. Return the resulting sequence and the new symbols."""
    offsets = find_run_offsets(symbols.name)
    merged = symbols.take(offsets[:-1])
    runs = np.flatnonzero(np.diff(offsets) > 1)
    run_lengths = offsets[runs + 1] - offsets[runs]
    members = symbols.take(concat_ranges(offsets[runs], run_lengths))
    run_starts = lengths_to_offsets(run_lengths)[:-1]
    merged.name[runs] = mix64(mix64(merged.name[runs]) + run_lengths.astype(np.uint64))
    merged.end[runs] = np.maximum.reduceat(members.end, run_starts)
    merged.reach_start[runs] = np.minimum.reduceat(members.reach_start, run_starts)
    merged.reach_end[runs] = np.maximum.reduceat(members.reach_end, run_starts)

    # One adjacent word is usually enough to detect a run boundary. Otherwise, include the neighbor's full reach.
    merged = merged._replace(
        reach_start=np.minimum(merged.reach_start, merged.start - 1),
        reach_end=np.maximum(merged.reach_end, merged.end + 1),
    )
    first_words = word_hashes.take(merged.start)
    last_words = word_hashes.take(merged.end - 1)
    ambiguous_left = 1 + np.flatnonzero(last_words[1:] == last_words[:-1])
    ambiguous_right = np.flatnonzero(first_words[1:] == first_words[:-1])
    _extend_reach(merged, ambiguous_left, symbols, offsets[ambiguous_left] - 1)
    _extend_reach(merged, ambiguous_right, symbols, offsets[ambiguous_right + 1])
    return merged, merged.take(runs)


def _extend_reach(
    symbols: Symbols, indices: np.ndarray, neighbors: Symbols, neighbor_idx: np.ndarray
) -> None:
    symbols.reach_start[indices] = np.minimum(
        symbols.reach_start[indices], neighbors.reach_start[neighbor_idx]
    )
    symbols.reach_end[indices] = np.maximum(
        symbols.reach_end[indices], neighbors.reach_end[neighbor_idx]
    )


def _compress_pairs(symbols: Symbols, round_number: int) -> tuple[Symbols, Symbols]:
    """Merge each adjacent left-right pair into one symbol. Return the resulting sequence and the new symbols."""
    is_left = (symbols.name & (1 << round_number)) != 0
    # A left symbol depends on the next symbol and a right symbol on the previous one, even if they do not pair.
    neighbor_idx = np.arange(-1, len(is_left) - 1) + 2 * is_left
    symbols = symbols._replace(
        reach_start=np.minimum(
            symbols.reach_start, symbols.reach_start.take(neighbor_idx, mode="clip")
        ),
        reach_end=np.maximum(
            symbols.reach_end, symbols.reach_end.take(neighbor_idx, mode="clip")
        ),
    )
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    keep_idx = np.flatnonzero(~np.roll(is_pair_start, 1))
    merged = symbols.take(keep_idx)
    pairs = np.flatnonzero(is_pair_start[keep_idx])
    merged.name[pairs] = mix64(
        merged.name[pairs] * GOLDEN_RATIO_64 + symbols.name[keep_idx[pairs] + 1]
    )
    merged.end[pairs] = symbols.end[keep_idx[pairs] + 1]
    return merged, merged.take(pairs)


def _max_over_spans(
    size: int, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the maximum value of the spans covering each position.

    Uses a reverse sparse table, inserting each span as two blocks of power-of-two length.
    """
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.zeros((levels.max(initial=0) + 1, size), np.uint64)
    np.maximum.at(table.ravel(), levels * size + starts, values)
    np.maximum.at(table.ravel(), levels * size + ends - (1 << levels), values)
    for level in range(len(table) - 1, 0, -1):
        parent_row = table[level]
        child_row = table[level - 1]
        half_width = 1 << (level - 1)
        np.maximum(child_row, parent_row, out=child_row)
        np.maximum(
            child_row[half_width:], parent_row[:-half_width], out=child_row[half_width:]
        )
    return table[0]
