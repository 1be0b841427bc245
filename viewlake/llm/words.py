"""Vectorized word tokenization and 64-bit hashing. Words are represented as offsets into the texts' UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewlake.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_ALPHANUMERIC = np.array(
    [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word, reading them in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_word_indices = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_indices] - 1) >> 3
        chunk_indices = concat_ranges(1, extra_chunk_counts)
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_starts = self.starts[word_indices] + 8 * chunk_indices
        chunk_hashes = mix64(
            uint64_view[chunk_starts]
            & _PREFIX_BYTE_MASKS[np.minimum(self.ends[word_indices] - chunk_starts, 8)]
        )
        hashes[long_word_indices] += segment_sums(
            mix64(chunk_hashes + chunk_indices.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(extra_chunk_counts),
        )
        return mix64(hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(2 * indices)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every sliding window of ``width`` words within a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``width``-word shingle hashes and per-text offsets. A shorter, non-empty text is one shingle."""
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        lengths = np.repeat(np.minimum(self.counts, width), counts)
        return NgramHasher(self.hashes()).between(
            starts, starts + lengths
        ), lengths_to_offsets(counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and each value's offset. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def tokenize_on_whitespace(
    texts: pa.Array, *, lower_ascii: bool = False
) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    data, byte_offsets = text_bytes(texts)
    if lower_ascii:
        data = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)
    return _find_token_spans(data, byte_offsets, ~is_whitespace(data))


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Lowercase texts and split them on whitespace and on ASCII, Latin-1 and typographic punctuation."""
    data, byte_offsets = text_bytes(pc.utf8_lower(texts))
    is_word_byte = _IS_ALPHANUMERIC.take(data)
    # In UTF-8, U+0080 to U+00BF begin with C2, and U+2000 to U+203F with E2 80.
    latin_starts = np.flatnonzero(data == 0xC2)
    typographic_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    is_word_byte[
        np.concatenate(
            [
                latin_starts,
                latin_starts + 1,
                typographic_starts,
                typographic_starts + 1,
                typographic_starts + 2,
            ]
        )
    ] = False
    return _find_token_spans(data, byte_offsets, is_word_byte)


def _find_token_spans(
    data: np.ndarray, byte_offsets: np.ndarray, is_word_byte: np.ndarray
) -> TokenizedTexts:
    padded = np.concatenate([[False], is_word_byte, [False]])
    prev_is_word = padded[:-1]
    next_is_word = padded[1:]
    is_boundary = prev_is_word != next_is_word
    is_boundary[byte_offsets] = True
    starts = np.flatnonzero(is_boundary & next_is_word)
    return TokenizedTexts(
        data,
        starts,
        np.flatnonzero(is_boundary & prev_is_word),
        np.searchsorted(starts, byte_offsets),
    )


class NgramHasher:
    """Compute the Karp-Rabin hash of any word n-gram in constant time using prefix sums."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64, np.uint64)),
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(len(hashes) + 1, pow(GOLDEN_RATIO_64, -1, 1 << 64), np.uint64)
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open word range ``[start, end)``."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )
