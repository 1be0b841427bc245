"""Tokenization backed by a pre-token cache.

A subword tokenizer never merges across the start of whitespace, so a text's token ids are the concatenated ids
of its *pre-tokens* (a word with its leading whitespace). Most pre-tokens repeat, so the tokenizer only has to
run on cache misses.
"""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from viewlake.llm.arrays import KeyIndex, lengths_to_offsets, concat_ranges
from viewlake.llm.words import TokenizedTexts, is_whitespace, text_bytes

MAX_CACHE_ENTRIES = 2**21

_IDS_PER_ENTRY = 6
# Encode in small batches because the tokenizer uses far more memory per pre-token than the cache does.
_ENCODE_BATCH_SIZE = 2**10
# A tokenizer is supported if this text encodes to the same ids with and without splitting it into pre-tokens.
_PROBE_TEXT = "It's a Test,  isn't it?\n\nYes.\n\t12345 (naïve)\r\n  x\u00a0  y !\n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def split_pre_tokens(texts: pa.Array) -> TokenizedTexts:
    """Split texts wherever ASCII whitespace follows a character that is known not to be whitespace."""
    data, text_offsets = text_bytes(texts)
    is_boundary = np.append(is_whitespace(data), True)
    is_boundary[1:] &= data > 0x20
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return TokenizedTexts(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, text_offsets)
    )


class CachedTokenizer:
    """A tokenizer loaded from a ``tokenizers`` JSON file, with a pre-token cache that is cleared when full.

    Broadcast it so that each worker reuses one instance, and one cache, across tasks. It does not add special
    tokens, truncate or pad. Special token strings within a text are handled as configured in the file.
    """

    def __init__(self, path: str, cache_entries: int = MAX_CACHE_ENTRIES):
        self._definition = Path(path).read_text("utf-8")
        self._cache_entries = cache_entries
        self._cache: _TokenCache | None = None
        probe = split_pre_tokens(pa.array([_PROBE_TEXT]))
        ids, _ = self._encode_each(probe.strings(np.arange(len(probe.starts))))
        if (
            ids.tolist()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"{path} looks across white space, so its pre-tokens cannot be cached"
            )

    def __getstate__(self) -> dict:
        return {
            "_definition": self._definition,
            "_cache_entries": self._cache_entries,
            "_cache": None,
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        pre_tokens = split_pre_tokens(texts)
        starts, lengths = self._locate(
            pre_tokens, np.arange(len(pre_tokens.starts)), pre_tokens.hashes()
        )
        return (
            self._cache.ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[pre_tokens.offsets],
        )

    def lengths(
        self, pre_tokens: TokenizedTexts, indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the token counts of the pre-tokens at ``indices``, given their ``hashes``."""
        return self._locate(pre_tokens, indices, hashes)[1]

    def count_each(self, pre_tokens: pa.ChunkedArray) -> np.ndarray:
        """Return the token count of each pre-token, bypassing the cache."""
        lengths = np.empty(len(pre_tokens), np.int64)
        for i in range(0, len(pre_tokens), _ENCODE_BATCH_SIZE):
            _, lengths[i : i + _ENCODE_BATCH_SIZE] = self._encode_each(
                pre_tokens[i : i + _ENCODE_BATCH_SIZE]
            )
        return lengths

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            pre_tokens.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        pre_token_idx = np.array(encoding.word_ids, np.int64)
        return np.array(encoding.ids, "<u4"), np.bincount(
            pre_token_idx, minlength=len(pre_tokens)
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """The byte length of each token by id, or None if the tokenizer may not preserve the input bytes."""
        tokenizer = self._tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_are_plain = all(
            token.content.isascii() and not (token.lstrip or token.rstrip)
            for token in added_tokens
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        if (
            tokenizer.normalizer
            or not added_are_plain
            or not isinstance(pre_tokenizer, ByteLevel)
            or pre_tokenizer.add_prefix_space
        ):
            return None
        vocabulary = tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _encode_inner(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode interior pre-tokens as one string where possible, which is twice as fast.

        This is safe because pre-tokens from the middle of a text keep their boundaries when concatenated.
        """
        if self._token_bytes is None:
            return self._encode_each(pre_tokens)
        data, byte_offsets = text_bytes(pre_tokens)
        (encoding,) = self._tokenizer.encode_batch_fast(
            [data.tobytes().decode()], add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), byte_offsets)
        )

    def _locate(
        self, pre_tokens: TokenizedTexts, indices: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._cache is None or not self._cache.has_room(len(hashes)):
            self._cache = _TokenCache(max(self._cache_entries, len(hashes)))
        cache = self._cache
        entries = cache.index.find(hashes)
        misses = np.flatnonzero(entries < 0)
        new_hashes, first_idx = np.unique(hashes[misses], return_index=True)
        positions = indices[misses[first_idx]]
        is_first_or_last = np.isin(
            positions, [pre_tokens.offsets, pre_tokens.offsets - 1]
        )
        for mask, encode in (
            (is_first_or_last, self._encode_each),
            (~is_first_or_last, self._encode_inner),
        ):
            strings = pre_tokens.strings(positions[mask])
            keys = new_hashes[mask]
            for i in range(0, len(keys), _ENCODE_BATCH_SIZE):
                cache.add(
                    keys[i : i + _ENCODE_BATCH_SIZE],
                    *encode(strings[i : i + _ENCODE_BATCH_SIZE]),
                )
        entries[misses] = cache.index.find(hashes[misses])
        starts = cache.offsets[entries]
        return starts, cache.offsets[entries + 1] - starts


class _TokenCache:
    """Token ids keyed by pre-token hash. Index entry ``e`` maps to ``ids[offsets[e]:offsets[e + 1]]``."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self.index = KeyIndex(capacity)
        self.offsets = np.zeros(capacity + 1, np.int64)
        self.ids = np.empty(_IDS_PER_ENTRY * capacity, "<u4")

    def has_room(self, num_entries: int) -> bool:
        return self.index.size + num_entries <= self._capacity and self.offsets[
            self.index.size
        ] < len(self.ids)

    def add(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        first_entry = self.index.size
        write_offset = self.offsets[first_entry]
        if write_offset + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:write_offset], ids])
        else:
            self.ids[write_offset : write_offset + len(ids)] = ids
        self.offsets[first_entry : first_entry + len(hashes) + 1] = (
            write_offset + lengths_to_offsets(lengths)
        )
        self.index.add(hashes)
