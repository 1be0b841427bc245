"""Small numpy building blocks for work inside tasks."""

import numpy as np

# The odd multiplier of Fibonacci hashing.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into unsigned 64-bit values (the SplitMix64 finaliser)."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive segments begins, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of the segment that each element lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of each length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment; 0 for an empty one."""
    filled = np.flatnonzero(np.diff(offsets))
    filled_sums = np.add.reduceat(values, offsets[filled])
    sums = np.zeros(len(offsets) - 1, filled_sums.dtype)
    sums[filled] = filled_sums
    return sums


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which all columns stay the same."""
    is_edge = np.zeros(len(columns[0]) + 1, bool)
    is_edge[[0, -1]] = True
    for column in columns:
        is_edge[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_edge)


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the half-open spans."""
    changes = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(changes[:size]) > 0


def records(dtype: np.dtype, **columns: np.ndarray | int) -> np.ndarray:
    """A structured array as long as the first column; fields that are not given are zero."""
    rows = np.zeros(len(next(iter(columns.values()))), dtype)
    for name, values in columns.items():
        rows[name] = values
    return rows


class KeyIndex:
    """An open-addressing hash table that numbers well-mixed 64-bit keys from 0, in order of arrival."""

    def __init__(self, capacity: int):
        self.size = 0
        self._keys = np.zeros(capacity + 1, np.uint64)
        self._slots = np.full(2 << max(capacity - 1, 1).bit_length(), -1, np.int32)
        self._mask = len(self._slots) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> "KeyIndex":
        """The index of exactly these distinct keys."""
        index = cls(len(keys))
        index.add(keys)
        return index

    def add(self, keys: np.ndarray) -> None:
        """Number keys that are distinct and not yet present."""
        numbers = np.arange(self.size, self.size + len(keys))
        self._keys[numbers] = keys
        self.size += len(keys)
        slots = keys.astype(np.int64) & self._mask
        while len(numbers):
            free = self._slots[slots] < 0
            self._slots[slots[free]] = numbers[free]
            unplaced = self._slots[slots] != numbers
            numbers = numbers[unplaced]
            slots = (slots[unplaced] + 1) & self._mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        slots = keys.astype(np.int64) & self._mask
        numbers = self._slots[slots].astype(np.int64)
        pending = np.flatnonzero((numbers >= 0) & (self._keys[numbers] != keys))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & self._mask
            numbers[pending] = found = self._slots[slots]
            wrong = (found >= 0) & (self._keys[found] != keys[pending])
            pending, slots = pending[wrong], slots[wrong]
        return numbers
