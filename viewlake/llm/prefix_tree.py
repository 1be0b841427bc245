"""A prefix tree of sorted sets for batched Jaccard similarity search."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from viewlake.llm.arrays import lengths_to_offsets, offsets_to_segment_ids


@dataclass
class _Node:
    """A node with its incoming edge's elements, and the maximum suffix length and minimum set size in its subtree."""

    edge: np.ndarray
    depth: int
    longest_rest: int
    least_size: int
    first_set: int
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A set index in which sets with a common prefix share a path, so the prefix overlap is counted only once.

    Each set is given as its elements in ascending order and its size. Elements that occur in no other set may
    be omitted, as long as the size includes them.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._elements, element_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        paths = np.split(
            element_ids, np.cumsum([len(elements) for elements in sets[:-1]], dtype=int)
        )
        order = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        paths, sizes = [paths[i] for i in order], sizes[order].tolist()
        prefix_lengths = [_common_prefix_length(*pair) for pair in pairwise(paths)]

        self._top: list[_Node] = []
        stack = [(self._top, 0, len(paths), 0)]
        while stack:
            siblings, start, end, parent_depth = stack.pop()
            depth = min(prefix_lengths[start : end - 1], default=len(paths[start]))
            max_length = max(map(len, paths[start:end]))
            node = _Node(
                paths[start][parent_depth:depth],
                depth,
                max_length - depth,
                min(sizes[start:end]),
                order[start],
            )
            siblings.append(node)
            if end - start > 1:
                split_points = [
                    start,
                    *(
                        i + 1
                        for i in range(start, end - 1)
                        if prefix_lengths[i] == depth
                    ),
                    end,
                ]
                stack += [
                    (node.children, *child_range, depth)
                    for child_range in pairwise(split_points)
                ]

    def similar(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Find all pairs with similarity of at least ``threshold``, as three rows: stored set, probe and overlap.

        All probes traverse the tree together. A probe is pruned at a node when the similarity upper bound, given
        the elements remaining in the probe and in the subtree, is below the threshold.
        """
        elements = np.concatenate(probes)
        probe_ids = offsets_to_segment_ids(
            lengths_to_offsets([len(probe) for probe in probes])
        )
        element_ids = np.searchsorted(self._elements, elements)
        is_indexed = self._elements.take(element_ids, mode="clip") == elements
        element_ids = element_ids[is_indexed]
        probe_ids = probe_ids[is_indexed]
        membership = np.zeros((len(self._elements), len(probes)), bool)
        membership[element_ids, probe_ids] = True
        sorted_keys = probe_ids << 32 | element_ids
        probe_ends = np.cumsum(np.bincount(probe_ids, minlength=len(probes)))

        matches = [np.empty((3, 0), np.int64)]
        stack = [
            (
                self._top[0],
                np.arange(len(probes)),
                np.zeros(len(probes), np.int64),
                np.diff(probe_ends, prepend=0),
            )
        ]
        while stack:
            node, active_probes, overlap, remaining = stack.pop()
            if len(node.edge):
                overlap = (
                    overlap
                    + membership[node.edge].sum(axis=0, dtype=np.int32)[active_probes]
                )
                remaining = probe_ends[active_probes] - np.searchsorted(
                    sorted_keys, active_probes << 32 | node.edge[-1], "right"
                )
            max_overlap = overlap + np.minimum(remaining, node.longest_rest)
            min_union = sizes[active_probes] + np.maximum(
                node.depth - overlap, node.least_size - max_overlap
            )
            is_candidate = (
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )
            if is_candidate.any():
                active_probes, overlap, remaining = (
                    active_probes[is_candidate],
                    overlap[is_candidate],
                    remaining[is_candidate],
                )
                stack += [
                    (child, active_probes, overlap, remaining)
                    for child in node.children
                ]
                if not node.children:
                    matches.append(
                        np.stack(
                            [
                                np.full(len(active_probes), node.first_set),
                                active_probes,
                                overlap,
                            ]
                        )
                    )
        return np.concatenate(matches, axis=1)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:length] != right[:length], True)))
