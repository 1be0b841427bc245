"""Maintain the latest version of each dumped database row by upserting from the VOD log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from viewlake.files import JsonStateFile
from viewlake.functions.numbers import integer_in
from viewlake.schemas import INT, LONG, STRING, TIMESTAMP_NTZ, schema
from viewlake.sinks.buffered import BufferedTable, UpdateStrategy
from viewlake.sinks.merge import MergeTable
from viewlake.sources.log import MESSAGE_ORDER_COLUMNS, Log
from viewlake.streaming.deliveries import DeliveryLedger
from viewlake.streaming.runner import run_stream, with_cached_batch
from viewlake.vod.dumps import KEYED_TOPICS, RECORD_KEY_COLUMNS, extract_keyed_records

NUM_KEY_BUCKETS = 1024
# About four million consecutive ids share a bucket.
_ID_RANGE_BITS = 22

_CURRENT_STATE_SCHEMA = schema(
    table_name=STRING,
    record_key=STRING,
    raw_json=STRING,
    msg_timestamp=TIMESTAMP_NTZ,
    msg_partition=INT,
    msg_offset=LONG,
    versions=LONG,
    key_bucket=LONG,
)


def follow_current_state(
    log: Log,
    location: str,
    key_buckets: int = NUM_KEY_BUCKETS,
    every: int | None = None,
) -> DataFrame:
    """Upsert each batch of dumped rows into ``<location>/current``, partitioned by table, and return all rows.

    Each table is split into up to ``key_buckets`` partitions. The bucket count cannot change for an existing
    location. A merge rewrites only the partitions that contain its keys.
    """
    JsonStateFile(log.spark, f"{location}/key_buckets").pin(key_buckets)
    target_table = MergeTable(
        log.spark,
        f"{location}/current",
        _CURRENT_STATE_SCHEMA,
        ("table_name", "key_bucket"),
    )
    current_state = BufferedTable(
        target_table, UpdateStrategy(RECORD_KEY_COLUMNS, _keep_latest)
    )
    ledger = DeliveryLedger(log, f"{location}/deliveries")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ledger.first_deliveries(batch_df, batch_id) as messages_df:
            versions = messages_df.withColumns(
                {"versions": lit(1), "key_bucket": _key_bucket(key_buckets)}
            )
            current_state.add(versions, batch_id)

    records_df = extract_keyed_records(log.stream(KEYED_TOPICS)).drop("msg_value")
    run_stream(
        records_df, f"{location}/checkpoint", with_cached_batch(upsert_batch), every
    )
    current_state.flush()
    return current_state.read().drop("key_bucket")


def _key_bucket(num_buckets: int) -> Column:
    """Bucket numeric keys by range, so a batch of recent rows does not rewrite older partitions. Hash other keys."""
    id_range = shiftright(integer_in(col("record_key")), _ID_RANGE_BITS)
    return pmod(coalesce(id_range, xxhash64("record_key")), lit(num_buckets))


def _keep_latest(versions: DataFrame) -> DataFrame:
    latest = max_by(
        struct("raw_json", *MESSAGE_ORDER_COLUMNS), struct(*MESSAGE_ORDER_COLUMNS)
    )
    return (
        versions.groupBy(*RECORD_KEY_COLUMNS, "key_bucket")
        .agg(latest.alias("latest"), F.sum("versions").alias("versions"))
        .select(*RECORD_KEY_COLUMNS, "key_bucket", "latest.*", "versions")
    )
