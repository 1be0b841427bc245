"""Deduplicate redelivered messages across batches, however late the duplicates arrive.

Streaming ``dropDuplicates`` would keep a state row for every message ever seen. Offsets are dense, so the
ledger stores one bit per offset instead, in a table where each batch touches only its own offset ranges.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    lit,
    shiftright,
)

from viewlake.functions.offsets import offset_bitmask, offset_word_index
from viewlake.operators.frames import no_rows
from viewlake.operators.joins import lookup
from viewlake.schemas import INT, LONG, STRING, schema
from viewlake.scratch import materialized
from viewlake.sinks.merge import MergeTable
from viewlake.sources.log import (
    MESSAGE_ID_COLUMNS,
    Log,
    deduplicate_messages,
    positions_of,
)

# Each table partition holds 2**14 bitmap words (about a million offsets) per log partition.
_RANGE_BITS = 14
_BITMAP_WORD_KEY = ("topic", "msg_partition", "word")

# ``repeated`` marks the offsets in the word's latest batch that were already seen in an earlier batch.
_LEDGER_SCHEMA = schema(
    topic=STRING,
    msg_partition=INT,
    word=LONG,
    word_range=LONG,
    seen=LONG,
    repeated=LONG,
)


class DeliveryLedger:
    """Tracks the offsets a stream has consumed from ``log``. Must be kept with that stream's checkpoint."""

    def __init__(self, log: Log, path: str):
        self._needed = log.redelivers
        self._table = MergeTable(log.spark, path, _LEDGER_SCHEMA, ("word_range",))

    @contextmanager
    def first_deliveries(
        self, batch_df: DataFrame, batch_id: int
    ) -> Iterator[DataFrame]:
        """Yield the batch's previously unseen messages, deduplicated. Replaying a batch gives the same result.

        The result is only valid inside the ``with`` block. Duplicates are detected by topic, partition and offset
        alone, and materialized before being joined to the batch. Spark then knows how small that side is when it
        plans the join, instead of finding out after shuffling every message value.
        """
        duplicates_df = (
            self._record(positions_of(batch_df), batch_id) if self._needed else None
        )
        if duplicates_df is None:
            yield batch_df
        else:
            with materialized(duplicates_df) as materialized_df:
                yield _deduplicate_batch(batch_df, materialized_df)

    def _record(self, offsets_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Record a batch. Return bitmaps of its cross-batch (``repeated``) and in-batch (``copied``) duplicates, if any."""
        batch_bitmaps_df = (
            _group_by_bitmap_word(offsets_df)
            .agg(
                bit_or(offset_bitmask()).alias("offered"),
                count("*").alias("deliveries"),
            )
            .withColumn("word_range", shiftright("word", _RANGE_BITS))
        )
        self._table.merge(batch_bitmaps_df, _merge_offset_bitmaps, batch_id)
        ledger_df = (
            self._table.read_partitions(batch_bitmaps_df)
            if batch_id
            else no_rows(self._table.spark, _LEDGER_SCHEMA)
        )
        cross_batch_df = ledger_df.filter(col("repeated") != 0).select(
            *_BITMAP_WORD_KEY, "repeated"
        )
        if (
            batch_bitmaps_df.filter(col("deliveries") > bit_count("offered")).isEmpty()
            and cross_batch_df.isEmpty()
        ):
            return None
        duplicate_offsets_df = (
            offsets_df.groupBy(*MESSAGE_ID_COLUMNS).count().filter(col("count") > 1)
        )
        in_batch_df = _group_by_bitmap_word(duplicate_offsets_df).agg(
            bit_or(offset_bitmask()).alias("copied")
        )
        return cross_batch_df.join(in_batch_df, list(_BITMAP_WORD_KEY), "full").fillna(
            0, ["repeated", "copied"]
        )


def _group_by_bitmap_word(offsets_df: DataFrame) -> GroupedData:
    return offsets_df.groupBy(
        "topic", "msg_partition", offset_word_index().alias("word")
    )


def _deduplicate_batch(batch_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Return one row per new message. Only messages duplicated within the batch are shuffled for deduplication."""
    is_seen, is_batch_duplicate = (
        col(bitmap_col).bitwiseAND(offset_bitmask()) != 0
        for bitmap_col in ("repeated", "copied")
    )
    indexed_df = batch_df.withColumn("word", offset_word_index())
    unique_df = lookup(
        indexed_df,
        duplicates_df,
        _BITMAP_WORD_KEY,
        "anti",
        where=is_seen | is_batch_duplicate,
    )
    non_unique_df = lookup(
        indexed_df,
        duplicates_df,
        _BITMAP_WORD_KEY,
        "semi",
        where=is_batch_duplicate & ~is_seen,
    )
    return unique_df.unionByName(deduplicate_messages(non_unique_df)).drop("word")


def _merge_offset_bitmaps(stored: DataFrame, offered: DataFrame) -> DataFrame:
    seen_bits = coalesce("seen", lit(0))
    batch_bits = coalesce("offered", lit(0))
    return stored.join(offered, [*_BITMAP_WORD_KEY, "word_range"], "full").select(
        *_BITMAP_WORD_KEY,
        "word_range",
        seen_bits.bitwiseOR(batch_bits).alias("seen"),
        seen_bits.bitwiseAND(batch_bits).alias("repeated")
    )
