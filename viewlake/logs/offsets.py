"""Consumer offset tracking, lag reporting and offset gap detection for the message logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from viewlake.functions.numbers import matching
from viewlake.functions.offsets import offset_bitmask, offset_word_index
from viewlake.functions.text import utf8_text
from viewlake.operators.joins import lookup
from viewlake.operators.ordered import with_previous_row
from viewlake.runs import report
from viewlake.schemas import ENVELOPE_SCHEMA, LONG, SAVED_OFFSETS_SCHEMA, STRING, schema
from viewlake.scratch import materialize
from viewlake.sinks.merge import MergeTable, merge_by_upsert
from viewlake.sinks.table import Table
from viewlake.sources.log import envelope_columns, deduplicate_messages

LOG_PARTITION_KEY = ("topic", "msg_partition")
OFFSETS_PER_SLICE = 50_000

_SLICE_SCHEMA = schema(
    schema(topic=STRING), ENVELOPE_SCHEMA, raw_json=STRING, slice_start=LONG
)


def with_saved_offset(messages: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Add ``saved_offset``: the next offset to read, or 0 if the saved value is missing or cannot be parsed."""
    parsed_offset = matching(col("saved_text"), "[0-9]{1,18}").cast("bigint")
    joined = lookup(
        messages,
        saved_offsets.select(*LOG_PARTITION_KEY, parsed_offset.alias("saved")),
        LOG_PARTITION_KEY,
    )
    return joined.withColumn("saved_offset", coalesce("saved", lit(0))).drop("saved")


def consumer_lag(messages: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Return the offset range and unread message count per ``log_name``, topic and partition.

    ``status`` is ``reset`` if the saved offset is past the end of the log, ``expired`` if it is before the
    earliest retained offset, and ``ok`` otherwise.
    """
    keys = ("log_name", *LOG_PARTITION_KEY)
    is_pending = col("msg_offset") >= col("saved_offset")
    offset_bitmaps = (
        with_saved_offset(messages, saved_offsets)
        .groupBy(*keys, "saved_offset", offset_word_index())
        .agg(
            bit_or(offset_bitmask()).alias("present"),
            bit_or(when(is_pending, offset_bitmask()).otherwise(0)).alias("pending"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min(when(is_pending, col("msg_timestamp"))).alias("oldest_pending"),
        )
    )
    saved_offset = col("saved_offset")
    status = (
        when(saved_offset > col("next_offset"), "reset")
        .when((saved_offset > 0) & (saved_offset < col("first_offset")), "expired")
        .otherwise("ok")
    )
    partition_stats = offset_bitmaps.groupBy(*keys).agg(
        F.sum(bit_count("present")).alias("messages"),
        F.min("first_offset").alias("first_offset"),
        (F.max("last_offset") + 1).alias("next_offset"),
        F.max("saved_offset").alias("saved_offset"),
        F.sum(bit_count("pending")).alias("pending"),
        F.min("oldest_pending").alias("oldest_pending"),
    )
    return partition_stats.withColumn("status", status)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets in a partition, with the timestamps of the messages on either side.

    Offsets are grouped into 64-bit bitmaps. A message with both adjacent offsets set in its bitmap cannot
    border a gap, so only the few remaining messages need to be sorted.
    """
    keys = ("log_name", *LOG_PARTITION_KEY)
    position_columns = ("msg_offset", "msg_timestamp")
    offset_bitmaps = messages.groupBy(*keys, offset_word_index()).agg(
        bit_or(offset_bitmask()).alias("present"),
        collect_set(struct(*position_columns)).alias("messages"),
    )
    is_run_start = shiftleft("present", 1).bitwiseAND(offset_bitmask()) == 0
    is_run_end = shiftrightunsigned("present", 1).bitwiseAND(offset_bitmask()) == 0
    boundaries = offset_bitmaps.select(*keys, "present", inline("messages")).filter(
        is_run_start | is_run_end
    )

    with_previous = with_previous_row(
        boundaries, keys, ["msg_offset"], position_columns
    )
    gap_size = col("msg_offset") - col("previous.msg_offset") - 1
    return with_previous.filter(is_run_start & (gap_size > 0)).select(
        *keys,
        (col("previous.msg_offset") + 1).alias("first_lost"),
        (col("msg_offset") - 1).alias("last_lost"),
        gap_size.alias("lost"),
        col("previous.msg_timestamp").alias("time_before"),
        col("msg_timestamp").alias("time_after"),
    )


def get_next_slice(
    messages: DataFrame, saved_offsets: DataFrame, size: int = OFFSETS_PER_SLICE
) -> DataFrame:
    """Return the messages in the next ``size`` offsets of each partition.

    A slice starts at the first message at or after the saved offset, so a consumer whose offset has
    expired skips ahead instead of polling an empty range forever.
    """
    unread = with_saved_offset(messages, saved_offsets).filter(
        col("msg_offset") >= col("saved_offset")
    )
    # Materialize the start offsets so Spark knows their size and can join them without shuffling the log.
    start_offsets = materialize(
        unread.groupBy(*LOG_PARTITION_KEY).agg(F.min("msg_offset").alias("slice_start"))
    )
    # Literal bounds are pushed down to the scan, which then skips the values of most other messages.
    min_offset, max_offset = start_offsets.agg(
        F.min("slice_start"), F.max("slice_start") + size - 1
    ).first()
    in_slice = lookup(
        messages.filter(col("msg_offset").between(min_offset, max_offset)),
        start_offsets,
        LOG_PARTITION_KEY,
        "inner",
        where=(col("msg_offset") - col("slice_start")).between(0, size - 1),
    )
    return deduplicate_messages(in_slice).select(
        "topic",
        *envelope_columns(),
        utf8_text("msg_value").alias("raw_json"),
        "slice_start",
    )


def offsets_table(spark: SparkSession, location: str) -> MergeTable:
    """Return the table of offsets that :func:`copy_next_slice` saves under ``location``."""
    return MergeTable(spark, f"{location}/offsets", SAVED_OFFSETS_SCHEMA, ("topic",))


def copy_next_slice(
    messages: DataFrame,
    starting_offsets: DataFrame,
    location: str,
    size: int = OFFSETS_PER_SLICE,
) -> DataFrame:
    """Write the next slice under ``location``, advance the saved offsets past it, and return the slice.

    ``starting_offsets`` apply to partitions with no saved offset at ``location`` yet. A failure between the
    two writes is safe: the next run reads the same slice and overwrites its output partitions.
    """
    spark = messages.sparkSession
    offset_store = offsets_table(spark, location)
    offset_store.recover()
    upsert = merge_by_upsert(LOG_PARTITION_KEY)
    saved_offsets = upsert(starting_offsets, offset_store.read())

    slice_df = materialize(get_next_slice(messages, saved_offsets, size))
    slices_table = Table(
        spark,
        f"{location}/slices",
        _SLICE_SCHEMA,
        ("topic", "kafka_partition", "slice_start"),
    )
    report(
        "copy_next_slice",
        {"messages": slices_table.replace_partitions(slice_df)["rows"]},
    )

    end_offsets = slice_df.groupBy("topic", "kafka_partition").agg(
        (F.max("kafka_offset") + 1).alias("next_offset")
    )
    new_offsets = end_offsets.withColumn(
        "next_offset", col("next_offset").cast("string")
    ).toDF(*SAVED_OFFSETS_SCHEMA.names)
    offset_store.rewrite(upsert(saved_offsets, new_offsets))
    return lookup(slice_df, end_offsets, ["topic", "kafka_partition"])
