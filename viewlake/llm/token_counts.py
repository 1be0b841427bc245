"""Exact token counts using a two-tier lookup within each task.

The first tier is a broadcast hash table with the token count of each frequent pre-token. Misses fall back
to the worker-local cache, and cache misses fall back to the tokenizer.

Frequent pre-tokens are found across all texts with mergeable Misra-Gries summaries (Agarwal et al., 2012).
Each task writes one summary of bounded size, and later tasks read and merge them, so no shuffle is needed.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from viewlake.llm.arrays import KeyIndex, find_run_offsets, segment_sums
from viewlake.llm.documents import select_texts
from viewlake.llm.pre_tokens import MAX_CACHE_ENTRIES, CachedTokenizer, split_pre_tokens
from viewlake.llm.tasks import (
    Batches,
    map_batches,
    group_by_size,
    slice_batches,
    materialize,
)

TABLE_ENTRIES = 2**18
MERGE_FAN_IN = 16

# Longer pre-tokens are left to the worker caches, which bounds a summary's byte size as well as its entry count.
_ENTRY_BYTES = 64
_POOL_ENTRIES = 2**19
_SUMMARY_SCHEMA = pa.schema(
    {"hash": pa.uint64(), "count": pa.int64(), "pre_token": pa.large_string()}
)
_SERIALIZED_SUMMARY_SCHEMA = "summary binary"


@dataclass(frozen=True)
class TokenCountLookup:
    """Token count for each index entry. ``lengths`` ends with a -1 sentinel for pre-tokens missing from the index."""

    index: KeyIndex
    lengths: np.ndarray


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = TABLE_ENTRIES,
    cache_entries: int = MAX_CACHE_ENTRIES,
    frequent: pa.Table | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, without adding special tokens.

    The table and cache sizes affect only performance. So does ``frequent``, a precomputed result of
    :func:`find_frequent_pre_tokens` that saves one pass over the texts. Null and empty texts count as 0. Every
    input row produces one output row regardless of its id, and other columns are ignored.
    """
    if frequent is None:
        frequent = find_frequent_pre_tokens(docs, table_entries)
    tokenizer = CachedTokenizer(tokenizer_path, cache_entries)
    broadcast = docs.sparkSession.sparkContext.broadcast
    known_lengths = np.append(tokenizer.count_each(frequent["pre_token"]), -1).astype(
        np.int32
    )
    broadcast_table = broadcast(
        TokenCountLookup(KeyIndex.of(frequent["hash"].to_numpy()), known_lengths)
    )
    broadcast_tokenizer = broadcast(tokenizer)

    def count_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            pre_tokens = split_pre_tokens(batch["text"])
            hashes = pre_tokens.hashes()
            lengths = broadcast_table.value.lengths[
                broadcast_table.value.index.find(hashes)
            ]
            miss_indices = np.flatnonzero(lengths < 0)
            lengths[miss_indices] = broadcast_tokenizer.value.lengths(
                pre_tokens, miss_indices, hashes[miss_indices]
            )
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = segment_sums(lengths, pre_tokens.offsets)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return map_batches(
        select_texts(docs),
        count_partition,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )


def find_frequent_pre_tokens(
    docs: DataFrame, max_entries: int = TABLE_ENTRIES, fan_in: int = MERGE_FAN_IN
) -> pa.Table:
    """Return up to ``max_entries`` recurring pre-tokens as ``pre_token``, ``hash`` and a lower-bound ``count``.

    For N pre-tokens, a count is underestimated by at most N / (``max_entries`` + 1). Summaries are merged by tree
    reduction, about ``fan_in`` per task, and only the final one is collected to the driver.
    """
    if fan_in < 2:
        raise ValueError(f"A task has to merge at least two summaries, not {fan_in}")

    def summarize_partition(batches: Batches) -> Batches:
        yield _serialize_summary(
            _merge_summaries(
                (_count_pre_tokens(batch["text"]) for batch in slice_batches(batches)),
                max_entries,
            )
        )

    def merge_partition(batches: Batches) -> Batches:
        yield _serialize_summary(
            _merge_summaries(_deserialize_summaries(batches), max_entries)
        )

    summaries = materialize(
        map_batches(
            select_texts(docs).select("text"),
            summarize_partition,
            _SERIALIZED_SUMMARY_SCHEMA,
        )
    )
    while (n_summaries := summaries.count()) > 1:
        summaries = materialize(
            map_batches(
                summaries.coalesce(math.ceil(n_summaries / fan_in)),
                merge_partition,
                _SERIALIZED_SUMMARY_SCHEMA,
            )
        )
    return _merge_summaries(
        _deserialize_summaries(summaries.toArrow().to_batches()), max_entries
    ).filter(pc.field("count") > 1)


def _count_pre_tokens(texts: pa.Array) -> pa.Table:
    pre_tokens = split_pre_tokens(texts)
    short_indices = np.flatnonzero(pre_tokens.ends - pre_tokens.starts <= _ENTRY_BYTES)
    hashes = pre_tokens.hashes()[short_indices]
    unique_indices, counts = _totals(hashes, np.ones(len(hashes), np.int64))
    return pa.table(
        [
            hashes[unique_indices],
            counts,
            pre_tokens.strings(short_indices[unique_indices]),
        ],
        schema=_SUMMARY_SCHEMA,
    )


def _merge_summaries(summaries: Iterable[pa.Table], max_entries: int) -> pa.Table:
    """Sum counts by hash. On overflow, subtract the (``max_entries`` + 1)-th largest count and keep positive ones."""
    merged = _SUMMARY_SCHEMA.empty_table()
    for group in group_by_size(summaries, _POOL_ENTRIES):
        combined = pa.concat_tables([merged, *group])
        unique_indices, counts = _totals(
            combined["hash"].to_numpy(), combined["count"].to_numpy()
        )
        if len(counts) > max_entries:
            counts -= np.partition(counts, -max_entries - 1)[-max_entries - 1]
        merged = combined.take(unique_indices[counts > 0]).set_column(
            1, "count", [counts[counts > 0]]
        )
    return merged


def _totals(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the total count for each distinct hash."""
    order = np.argsort(hashes)
    offsets = find_run_offsets(hashes[order])
    return order[offsets[:-1]], segment_sums(counts[order], offsets)


def _serialize_summary(summary: pa.Table) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _SUMMARY_SCHEMA) as writer:
        writer.write_table(summary)
    return pa.record_batch({"summary": [sink.getvalue().to_pybytes()]})


def _deserialize_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (
        pa.ipc.open_stream(summary.as_buffer()).read_all()
        for batch in batches
        for summary in batch["summary"]
    )
