"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

Recompression assigns each window of words an anchor symbol, which is identical for identical windows. Consecutive
windows with the same anchor form a *span*. Only spans are shuffled, about one per ten words:

1. A span with a unique anchor contains no duplicates.
2. A span whose words all match those around another occurrence of its anchor is flagged ``repeated`` as a whole.
3. An anchor that recurs with different surrounding words, e.g. at the boundary of a duplicate, is ``contested``.
   The windows of its distinct spans are compared individually in a second, much smaller shuffle.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, sort_array, struct

from viewlake.llm.arrays import (
    span_coverage_mask,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    records,
    find_run_offsets,
    segment_sums,
)
from viewlake.llm.blocks import BLOCK_SCHEMA, Exchange
from viewlake.llm.documents import doc_key, select_texts, total_text_bytes
from viewlake.llm.recompression import anchors
from viewlake.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    disable_broadcast,
    group_by_size,
    slice_batches,
    materialize,
)
from viewlake.llm.words import NgramHasher, TokenizedTexts, tokenize_on_whitespace
from viewlake.operators.joins import lookup

WINDOW_WORDS = 35

_SPANS_PER_BUCKET = 2**19
_TEXT_BYTES_PER_SPAN = 48
_SPAN_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("wording", "u8"),
        ("doc_key", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
        ("repeated", "?"),
        ("contested", "?"),
    ]
)
_MATCH_SCHEMA = (
    "doc_key bigint, start int, windows int, repeated boolean, contested boolean"
)
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<start: bigint, end: bigint>>, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    the first, and duplicates are detected on the original input. Returns one row per input row with ``doc_id``,
    ``n_words``, ``n_removed``, ``removed_spans`` (half-open word ranges) and ``kept_text`` (the remaining words,
    joined by single spaces).

    Null and empty texts have no words, and texts shorter than a window keep all of theirs. Every row is treated as
    a document, even with a null or duplicate id, so duplicate rows match each other. Other columns are ignored.
    """
    texts = select_texts(docs, doc_key(docs))

    estimated_spans = total_text_bytes(docs) // _TEXT_BYTES_PER_SPAN
    span_matches = materialize(
        _find_duplicate_candidates(
            texts,
            lambda batch: _build_anchored_spans(batch, window_words),
            estimated_spans,
        )
    )

    contested_spans = span_matches.filter("contested")
    estimated_spans = contested_spans.agg(F.sum("windows")).first()[0] or 0
    contested_texts = lookup(
        texts, _group_matches_by_document(contested_spans), ["doc_key"], "inner"
    )
    window_matches = _find_duplicate_candidates(
        contested_texts,
        lambda batch: _expand_to_windows(batch, window_words),
        estimated_spans,
    )

    def remove_duplicates(batches: Batches) -> Batches:
        return (
            _remove_matched_spans(batch, window_words)
            for batch in slice_batches(batches)
        )

    # Both joins reuse the same shuffle of the texts, so Spark writes it only once.
    duplicates = _group_matches_by_document(
        span_matches.unionByName(window_matches).filter("repeated")
    )
    return map_batches(
        lookup(texts, duplicates, ["doc_key"]), remove_duplicates, _RESULT_SCHEMA
    )


def _group_matches_by_document(matches: DataFrame) -> DataFrame:
    sorted_spans = sort_array(collect_set(struct("start", "windows")))
    return disable_broadcast(
        matches.groupBy("doc_key").agg(sorted_spans.alias("found"))
    )


def _find_duplicate_candidates(
    texts: DataFrame,
    build_spans: Callable[[pa.RecordBatch], np.ndarray],
    estimated_spans: int,
) -> DataFrame:
    """Return the spans that are repeated or contested across the corpus. ``estimated_spans`` sizes the shuffle."""
    exchange = Exchange.sized(
        texts.sparkSession, _SPAN_DTYPE, estimated_spans, _SPANS_PER_BUCKET
    )

    def partition_spans(batches: Batches) -> Batches:
        for span_arrays in group_by_size(
            map(build_spans, slice_batches(batches)), _SPANS_PER_BUCKET
        ):
            spans, representatives = _flag_duplicate_spans(np.concatenate(span_arrays))
            # Only one span per anchor is partitioned by anchor. The others are already flagged and can go to any
            # bucket, which avoids skew even if a single passage makes up a third of the corpus.
            partition_keys = mix64(spans["doc_key"] + np.arange(len(spans)))
            partition_keys[representatives] = spans["anchor"][representatives]
            yield from exchange.scatter(
                spans, mix64(partition_keys) % exchange.buckets
            ).to_batches()

    def reduce_bucket(bucket: np.ndarray) -> pa.Table:
        spans, _ = _flag_duplicate_spans(bucket)
        matches = spans[spans["repeated"] | spans["contested"]]
        return pa.table(
            {
                name: np.ascontiguousarray(matches[name])
                for name in _SPAN_DTYPE.names[2:]
            }
        )

    # Partition keys depend on row order, so sort to keep them deterministic across task retries.
    return exchange.reduce(
        map_batches(
            texts.sortWithinPartitions("doc_key"), partition_spans, BLOCK_SCHEMA
        ),
        reduce_bucket,
        _MATCH_SCHEMA,
    )


def _flag_duplicate_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Update the ``repeated`` and ``contested`` flags; return the sorted spans and each anchor's first index.

    Among spans with the same content hash (``wording``), only one stays contested, as their windows are identical.
    """
    spans = spans.take(np.lexsort([spans["wording"], spans["anchor"]]))
    anchor_offsets = find_run_offsets(spans["anchor"])
    content_offsets = find_run_offsets(spans["anchor"], spans["wording"])
    copy_counts = np.diff(content_offsets)
    spans["repeated"] |= np.repeat(copy_counts > 1, copy_counts)

    variant_counts = np.diff(np.searchsorted(content_offsets, anchor_offsets))
    is_contested = (variant_counts > 1) | (
        segment_sums(spans["contested"], anchor_offsets) > 0
    )
    spans["contested"] = False
    spans["contested"][content_offsets[:-1]] = np.repeat(is_contested, variant_counts)
    return spans, anchor_offsets[:-1]


def _build_anchored_spans(batch: pa.RecordBatch, window_words: int) -> np.ndarray:
    words = tokenize_on_whitespace(batch["text"])
    hashes = words.hashes()
    window_starts, window_offsets = words.windows(window_words)
    anchor_symbols, anchor_positions = anchors(hashes, window_words)
    doc_indices = offsets_to_segment_ids(window_offsets)
    run_offsets = find_run_offsets(
        doc_indices, anchor_positions[window_starts], anchor_symbols[window_starts]
    )
    doc_indices = doc_indices[run_offsets[:-1]]
    span_starts = window_starts[run_offsets[:-1]]
    window_counts = np.diff(run_offsets)
    return records(
        _SPAN_DTYPE,
        anchor=anchor_symbols[span_starts],
        wording=NgramHasher(hashes).between(
            span_starts, span_starts + window_counts - 1 + window_words
        ),
        doc_key=batch["doc_key"].to_numpy()[doc_indices],
        start=span_starts - words.offsets[doc_indices],
        windows=window_counts,
    )


def _expand_to_windows(batch: pa.RecordBatch, window_words: int) -> np.ndarray:
    """Expand the matched spans into single-window spans, each identified by two independent hashes."""
    words = tokenize_on_whitespace(batch["text"])
    hashes = words.hashes()
    doc_indices, span_starts, window_counts = _unpack_matched_spans(batch, words)
    doc_indices = np.repeat(doc_indices, window_counts)
    window_starts = concat_ranges(span_starts, window_counts)
    return records(
        _SPAN_DTYPE,
        anchor=NgramHasher(mix64(hashes)).between(
            window_starts, window_starts + window_words
        ),
        wording=NgramHasher(hashes).between(
            window_starts, window_starts + window_words
        ),
        doc_key=batch["doc_key"].to_numpy()[doc_indices],
        start=window_starts - words.offsets[doc_indices],
        windows=1,
    )


def _unpack_matched_spans(
    batch: pa.RecordBatch, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, batch-relative start position and window count of each span in ``found``."""
    doc_indices = np.repeat(
        np.arange(len(batch)),
        pc.list_value_length(batch["found"]).fill_null(0).to_numpy(),
    )
    span_starts, window_counts = (
        field.to_numpy() for field in batch["found"].flatten().flatten()
    )
    return doc_indices, words.offsets[doc_indices] + span_starts, window_counts


def _remove_matched_spans(batch: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    words = tokenize_on_whitespace(batch["text"])
    _, span_starts, window_counts = _unpack_matched_spans(batch, words)
    is_removed = span_coverage_mask(
        len(words.starts), span_starts, span_starts + window_counts - 1 + window_words
    )
    n_removed = segment_sums(is_removed, words.offsets)
    kept_words = to_list_array(
        words.strings(np.flatnonzero(~is_removed)).cast(pa.string()),
        lengths_to_offsets(words.counts - n_removed),
    )

    doc_indices = offsets_to_segment_ids(words.offsets)
    run_offsets = find_run_offsets(doc_indices, is_removed)
    removed_runs = np.flatnonzero(is_removed[run_offsets[:-1]])
    starts = run_offsets[removed_runs]
    ends = run_offsets[removed_runs + 1]
    doc_starts = words.offsets[doc_indices[starts]]
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed_spans": to_list_array(
                removed_spans, np.searchsorted(starts, words.offsets)
            ),
            "kept_text": pc.binary_join(kept_words, " "),
        }
    )
