"""Bit-packed and Elias-Fano encoded integer sequences that can be queried without decompression.

Each sequence is stored as one array of 64-bit words, so it can be a view of a memory-mapped file. All methods are
vectorized: they take and return arrays of positions or values.
"""

import numpy as np

from viewlake.llm.arrays import lengths_to_offsets, find_run_offsets

# Lookup table from each byte value to the positions of its set bits, in ascending order.
_SET_BIT_POSITIONS = np.argsort(
    1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"),
    kind="stable",
)


def concat_parts(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate arrays of 64-bit words, prefixed by a header with their count and lengths."""
    return np.concatenate(
        [
            np.array([len(parts), *map(len, parts)], "<u8"),
            *(part.view("<u8") for part in parts),
        ]
    )


def split_parts(words: np.ndarray) -> list[np.ndarray]:
    """Split the output of :func:`concat_parts` into views of the original arrays."""
    header_size = 1 + int(words[0])
    return np.split(
        words[header_size:],
        lengths_to_offsets(words[1:header_size].view(np.int64))[1:-1],
    )


class PackedInts:
    """Non-negative integers, bit-packed at the bit width of the largest value."""

    def __init__(self, words: np.ndarray):
        self._width = int(words[0])
        self._from_each_byte = np.ndarray(
            8 * len(words) - 15, "<i8", words, offset=8, strides=(1,)
        )

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode ``values`` as 64-bit words. All values must be below 2**56."""
        width = int(values.max(initial=0)).bit_length()
        bits = np.empty((len(values), width), bool)
        for bit in range(width):
            bits[:, bit] = values >> bit & 1
        return np.append(np.uint64(width), _pack_bits_to_words(bits.ravel()))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return self._from_each_byte[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )


class EliasFano:
    """A non-decreasing sequence encoded in about ``2 + log2(largest / count)`` bits per value.

    The low bits of each value are bit-packed. The value at index ``i`` with high part ``h`` sets bit ``h + i`` of a
    bit vector, so the zeros in that vector delimit groups of values with the same high part.
    """

    def __init__(self, words: np.ndarray):
        header, lows, self._highs, ones_before = split_parts(words)
        self._low_bits, self._highest = header.tolist()
        self._lows = PackedInts(lows)
        self._ones_before = ones_before.view(np.int64)
        self._zeros_before = 64 * np.arange(len(ones_before)) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode ``values`` as 64-bit words. The input must not be empty."""
        low_bits = max(int(values[-1]) // len(values), 1).bit_length() - 1
        highs = values >> low_bits
        bits = np.zeros(highs[-1] + len(values) + 2, bool)
        bits[highs + np.arange(len(values))] = True
        words = _pack_bits_to_words(bits)
        lows = PackedInts.encode(values & ((1 << low_bits) - 1))
        return concat_parts(
            [
                np.array([low_bits, highs[-1]]),
                lows,
                words,
                lengths_to_offsets(np.bitwise_count(words)),
            ]
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._select(positions, ones=True) - positions
        ) << self._low_bits | self._lows[positions]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each target, return the position of the first value >= the target and whether it is an exact match."""
        high = np.minimum(targets >> self._low_bits, self._highest + 1)
        low = targets & ((1 << self._low_bits) - 1)
        # Sorted targets often share a high part, so look up its range only once per run.
        run_offsets = find_run_offsets(high)
        high = high[run_offsets[:-1]]
        run_lengths = np.diff(run_offsets)
        start = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), ones=False) - high + 1, 0
        ).repeat(run_lengths)
        end = (self._select(high, ones=False) - high).repeat(run_lengths)

        active = np.flatnonzero(start < end)
        base = start[active]
        remaining = (end - start)[active]
        target_low = low[active]
        while len(active):
            half = remaining >> 1
            is_below = self._lows[base + half] < target_low
            base += is_below * (remaining - half)
            start[active] = base
            pending = np.flatnonzero(half)
            active = active[pending]
            base = base[pending]
            remaining = half[pending]
            target_low = target_low[pending]
        return start, (start < end) & (self._lows[start] == low)

    def _select(self, ranks: np.ndarray, *, ones: bool) -> np.ndarray:
        """Return the bit vector positions of the ones (or zeros) with the given zero-based ranks."""
        rank_index = self._ones_before if ones else self._zeros_before
        word_idx = np.searchsorted(rank_index, ranks, "right") - 1
        words = self._highs[word_idx] if ones else ~self._highs[word_idx]
        ranks = (ranks - rank_index[word_idx]).view(np.uint64)
        # Multiplying by 0x01...01 computes the prefix sums of the per-byte popcounts within each word.
        lsb_mask = 0x0101010101010101
        msb_mask = 0x8080808080808080
        prefix_sums = np.bitwise_count(words.view(np.uint8)).view("<u8") * lsb_mask
        shift = 8 * np.bitwise_count(
            (ranks * lsb_mask | msb_mask) - prefix_sums & msb_mask
        ).astype(np.uint64)
        table_idx = (
            8 * (words >> shift & 0xFF) + ranks - (prefix_sums << 8 >> shift & 0xFF)
        )
        return (
            64 * word_idx
            + shift.view(np.int64)
            + _SET_BIT_POSITIONS.take(table_idx.view(np.int64))
        )


def _pack_bits_to_words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, plus a padding word so that an eight-byte read from any data byte stays in bounds."""
    packed = np.packbits(bits, bitorder="little")
    return np.append(packed, np.zeros(-len(packed) % 8 + 8, np.uint8)).view("<u8")
