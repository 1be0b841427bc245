"""A smoothed trigram model stored as a trie of Elias-Fano levels (Pibiri and Venturini, 2017).

The three levels are the previous word (``prev1``), the word before it (``prev2``), and the predicted ``word``. A
lookup only touches the subtree of one first-level node, so a model can be partitioned into independent shards.
``WILDCARD_ID`` marks an absent word: as ``prev2`` it denotes a bigram, and as the predicted word a context.

Probabilities are stored as *costs*: negative base-10 logarithms, quantized to ``1 / COST_STEPS``.
"""

import numpy as np
import pyarrow as pa
from pyarrow import fs

from viewlake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
    segment_sums,
)
from viewlake.llm.elias_fano import EliasFano, PackedInts, concat_parts, split_parts

WILDCARD_ID = 0
ID_BITS = 21
COST_STEPS = 256

_ID_MASK = (1 << ID_BITS) - 1


def encode_ngram_keys(
    prev1: np.ndarray, prev2: np.ndarray | int, word: np.ndarray | int
) -> np.ndarray:
    """Pack n-grams into integer keys that sort in trie order."""
    return (prev1.astype(np.int64) << ID_BITS | prev2) << ID_BITS | word


def decode_ngram_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack keys into their ``prev1``, ``prev2`` and predicted word ids."""
    return keys >> 2 * ID_BITS, keys >> ID_BITS & _ID_MASK, keys & _ID_MASK


def quantize_costs(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to quantized costs."""
    return np.rint(-np.log10(probabilities) * COST_STEPS).astype(np.int64)


class _TrieLevel:
    """One level of the trie, with nodes sorted by parent and then by word id.

    Pointers delimit each parent's children. Elias-Fano needs a monotone sequence, so each word id is stored
    relative to its context: offset by the last value before its parent's range.
    """

    def __init__(self, buffer: np.ndarray):
        self._pointers, self._values = map(EliasFano, split_parts(buffer))

    @staticmethod
    def encode(pointers: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        deltas = np.diff(word_ids, prepend=0)
        first_children = pointers[:-1][np.diff(pointers) > 0]
        deltas[first_children] = word_ids[first_children] + 1
        return concat_parts(
            [EliasFano.encode(pointers), EliasFano.encode(lengths_to_offsets(deltas))]
        )

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word id) pair, or -1 if it is missing or the parent is -1."""
        valid_idx = np.flatnonzero(parents >= 0)
        run_offsets = find_run_offsets(parents[valid_idx])
        run_parents = parents[valid_idx[run_offsets[:-1]]]
        run_lengths = np.diff(run_offsets)
        bases = np.repeat(self._values[self._pointers[run_parents]], run_lengths)
        position, is_equal = self._values.successor(bases + word_ids[valid_idx] + 1)
        is_child = is_equal & (
            position <= np.repeat(self._pointers[run_parents + 1], run_lengths)
        )
        nodes = np.full(len(parents), -1)
        nodes[valid_idx[is_child]] = position[is_child] - 1
        return nodes


class NgramTrie:
    """One model shard, queried directly from its serialized buffer."""

    def __init__(self, buffer: np.ndarray):
        *levels, backoffs, costs = split_parts(buffer)
        self._previous, self._contexts, self._ngrams = map(_TrieLevel, levels)
        self._backoffs = PackedInts(backoffs)
        self._costs = PackedInts(costs)

    @classmethod
    def open(cls, uri: str) -> "NgramTrie":
        """Open a shard, memory-mapping a local file or reading a remote one into memory."""
        file_system, path = _locate(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as file:
            return cls(np.frombuffer(file.read_buffer(), "<u8"))

    def costs(self, keys: np.ndarray, unigram_costs: np.ndarray) -> np.ndarray:
        """Return the cost of each key, backing off to the longest stored n-gram. Sorted keys are fastest."""
        context_offsets = find_run_offsets(keys >> ID_BITS)
        prev1, prev2, _ = decode_ngram_keys(keys[context_offsets[:-1]])
        prev1_offsets = find_run_offsets(prev1)
        root_words = prev1[prev1_offsets[:-1]]
        roots = self._previous.children(np.zeros_like(root_words), root_words)
        bigram_contexts = self._contexts.children(
            roots, np.full_like(roots, WILDCARD_ID)
        )[offsets_to_segment_ids(prev1_offsets)]
        trigram_contexts = self._contexts.children(
            np.where(
                prev2 == WILDCARD_ID, -1, roots[offsets_to_segment_ids(prev1_offsets)]
            ),
            prev2,
        )

        word_ids = keys & _ID_MASK
        context_ids = offsets_to_segment_ids(context_offsets)
        costs = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        for contexts in (trigram_contexts, bigram_contexts):
            contexts = contexts[context_ids[pending]]
            lookup_keys, inverse = np.unique(
                contexts << ID_BITS | word_ids[pending], return_inverse=True
            )
            nodes = self._ngrams.children(
                lookup_keys >> ID_BITS, lookup_keys & _ID_MASK
            )[inverse]
            needs_backoff = (nodes < 0) & (contexts >= 0)
            costs[pending[needs_backoff]] += self._backoffs[contexts[needs_backoff]]
            costs[pending[nodes >= 0]] += self._costs[nodes[nodes >= 0]]
            pending = pending[nodes < 0]
        costs[pending] += unigram_costs[word_ids[pending]]
        return costs


def encode_trie(
    keys: np.ndarray,
    counts: np.ndarray,
    word_counts: np.ndarray,
    unigram_probs: np.ndarray,
    discount: float,
) -> np.ndarray:
    """Encode sorted n-grams as a trie, smoothed by interpolated absolute discounting (Ney, Essen and Kneser, 1994).

    ``discount`` is subtracted from each count, and a context's remaining probability mass is redistributed by
    the lower-order model. For each trigram, ``keys`` must also contain its context and its bigram.
    """
    prev1, prev2, word = decode_ngram_keys(keys)
    context_offsets = find_run_offsets(keys >> ID_BITS)
    context_starts = context_offsets[:-1]
    context_ids = offsets_to_segment_ids(context_offsets)
    context_counts = np.where(
        prev2[context_starts] == WILDCARD_ID,
        word_counts[prev1[context_starts]],
        counts[context_starts],
    )
    is_ngram = word != WILDCARD_ID
    discounted_counts = np.where(is_ngram, counts - discount, 0)
    backoffs = 1 - segment_sums(discounted_counts, context_offsets) / context_counts

    probabilities = discounted_counts / context_counts[context_ids]
    bigrams = np.flatnonzero(prev2 == WILDCARD_ID)
    trigrams = np.flatnonzero((prev2 != WILDCARD_ID) & is_ngram)
    probabilities[bigrams] += (
        backoffs[context_ids[bigrams]] * unigram_probs[word[bigrams]]
    )
    lower_order_idx = np.searchsorted(
        keys, encode_ngram_keys(prev1[trigrams], WILDCARD_ID, word[trigrams])
    )
    probabilities[trigrams] += (
        backoffs[context_ids[trigrams]] * probabilities[lower_order_idx]
    )

    prev1_offsets = find_run_offsets(prev1[context_starts])
    return concat_parts(
        [
            _TrieLevel.encode(
                np.array([0, len(prev1_offsets) - 1]),
                prev1[context_starts[prev1_offsets[:-1]]],
            ),
            _TrieLevel.encode(prev1_offsets, prev2[context_starts]),
            _TrieLevel.encode(
                lengths_to_offsets(segment_sums(is_ngram, context_offsets)),
                word[is_ngram],
            ),
            PackedInts.encode(quantize_costs(backoffs)),
            PackedInts.encode(quantize_costs(probabilities[is_ngram])),
        ]
    )


def write_trie(uri: str, buffer: np.ndarray) -> None:
    """Write the output of :func:`encode_trie` to a new file."""
    file_system, path = _locate(uri)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(path) as file:
        file.write(pa.py_buffer(buffer))


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
