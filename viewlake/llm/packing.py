"""Pack documents into training sequences using best-fit decreasing bin packing (Ding et al., 2024).

Only documents longer than a sequence are split, into full-length pieces and a remainder. Each task packs a
few thousand sequences' worth of pieces at a time, which needs very little padding and avoids a shuffle.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from viewlake.llm.arrays import lengths_to_offsets, concat_ranges
from viewlake.llm.documents import select_texts
from viewlake.llm.pre_tokens import CachedTokenizer
from viewlake.llm.tasks import (
    Batches,
    to_binary_array,
    map_batches,
    group_by_size,
    slice_batches,
)

SEQUENCE_TOKENS = 2048
POOL_TOKENS = 2**23

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``sequence_tokens`` tokens.

    Each document is tokenized and terminated with ``end_id``, for a total of ``doc_tokens`` tokens. A piece
    holds ``length`` tokens from ``start``, stored in ``ids`` as little-endian 32-bit integers, and is placed at
    ``offset`` in sequence ``sequence_id``. Sequence ids are unique but not consecutive.

    Null or empty text yields only ``end_id``. Rows with a null or duplicate id are still packed. Pieces of
    equal length are placed in input order. Other columns are ignored, and empty input gives empty output.
    """
    tokenizer = docs_df.sparkSession.sparkContext.broadcast(
        CachedTokenizer(tokenizer_path)
    )

    def pack_partition(batches: Batches) -> Batches:
        pieces = (
            _split_into_pieces(batch, tokenizer.value, end_id, sequence_tokens)
            for batch in slice_batches(batches)
        )
        next_sequence_id = TaskContext.get().partitionId() << 32
        for pool in group_by_size(
            pieces, pool_tokens, lambda batch: batch["length"].to_numpy().sum()
        ):
            table = pa.Table.from_batches(pool)
            bin_ids, offsets = best_fit_decreasing(
                table["length"].to_numpy(), sequence_tokens
            )
            table = table.append_column(
                "sequence_id", [next_sequence_id + bin_ids]
            ).append_column("offset", [offsets])
            yield from table.to_batches()
            next_sequence_id += int(bin_ids.max()) + 1

    return map_batches(select_texts(docs_df), pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Build training rows: ``sequence_id``, padded ``ids``, and ``piece_lengths`` for the attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        concatenated_ids, 4 * sequence_tokens, lit(pad_id.to_bytes(4, "little"))
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin id and offset, placing pieces longest first into the fullest bin they fit in."""
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_bins = _CapacitySegmentTree(capacity)
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(length)
        bin_ids[piece_idx], offsets[piece_idx] = bin_id, capacity - free_space
        if free_space > length:
            open_bins.put_back(bin_id, free_space - length)
    return bin_ids, offsets


class _CapacitySegmentTree:
    """A segment tree with one leaf per remaining capacity; each node stores the maximum over bins in its subtree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._by_room = defaultdict(list)
        self._opened = 0

    def take_tightest(self, length: int) -> tuple[int, int]:
        """Pop the best-fit bin for ``length``, or open a new one, and return its id and free space."""
        if self._most_room[1] < length:
            self._opened += 1
            return self._opened - 1, self._capacity
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._first_leaf
        bin_id = self._by_room[free_space].pop()
        self._refresh(free_space)
        return bin_id, free_space

    def put_back(self, bin_id: int, free_space: int) -> None:
        self._by_room[free_space].append(bin_id)
        self._refresh(free_space)

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        max_free_space = free_space if self._by_room[free_space] else 0
        while node and self._most_room[node] != max_free_space:
            self._most_room[node] = max_free_space
            max_free_space = max(max_free_space, self._most_room[node ^ 1])
            node //= 2


def _split_into_pieces(
    batch: pa.RecordBatch, tokenizer: CachedTokenizer, end_id: int, max_length: int
) -> pa.RecordBatch:
    ids, offsets = tokenizer.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    doc_tokens = np.diff(offsets) + 1
    piece_counts = -(-doc_tokens // max_length)
    doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
    start = max_length * concat_ranges(0, piece_counts)
    length = np.minimum(doc_tokens[doc_idx] - start, max_length)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "ids": to_binary_array(ids, lengths_to_offsets(length)),
            "doc_tokens": doc_tokens[doc_idx],
        }
    )
