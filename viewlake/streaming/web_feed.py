"""Streaming jobs on the web topic: silver upserts, hourly volume and outage detection.

Each job stores its output, state and checkpoint under a single ``location``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, octet_length

from viewlake.feeds import WEB_TOPIC
from viewlake.functions.numbers import total
from viewlake.functions.payloads import parse_json_object
from viewlake.functions.text import utf8_text
from viewlake.functions.times import (
    to_calendar_date,
    hour_of,
    truncate_to_month,
    seconds_between,
    time_bucket_index,
)
from viewlake.schemas import VARIANT, DAY, DOUBLE, LONG, STRING, TIMESTAMP_NTZ, schema
from viewlake.sinks.merge import MergeTable, merge_by_aggregation
from viewlake.sinks.table import Table
from viewlake.sources.log import MESSAGE_ID_COLUMNS, Log, with_ingestion_time
from viewlake.streaming.deliveries import DeliveryLedger
from viewlake.streaming.runner import run_stream, with_cached_batch
from viewlake.web.bronze import UNKNOWN_REPORT, parse_messages
from viewlake.web.quality import normalize_report_type
from viewlake.web.silver import silver_table, upsert_silver

# Reports are polled every five minutes; missing two polls is an outage.
MIN_SILENCE_SECONDS = 600

_VOLUME_SCHEMA = schema(
    hour_start=TIMESTAMP_NTZ,
    report_type=STRING,
    messages=LONG,
    value_bytes=LONG,
    last_message_at=TIMESTAMP_NTZ,
    day=DAY,
)
_ACTIVE_SLOTS_SCHEMA = schema(
    topic=STRING, slot=LONG, first_at=TIMESTAMP_NTZ, last_at=TIMESTAMP_NTZ, month=DAY
)
_SILENCES_SCHEMA = schema(
    silent_from=TIMESTAMP_NTZ, silent_until=TIMESTAMP_NTZ, silent_s=DOUBLE
)


def follow_silver(
    log: Log, location: str, run_time: datetime | None = None, every: int | None = None
) -> DataFrame:
    """Upsert each batch of web messages directly into ``<location>/silver`` and return that table.

    The latest message per key wins regardless of arrival order, so redeliveries need no deduplication ledger.
    """
    silver = silver_table(log.spark, f"{location}/silver")

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        upsert_silver(with_ingestion_time(batch, run_time), silver, run_time)

    run_stream(
        parse_messages(log.stream([WEB_TOPIC])),
        f"{location}/checkpoint",
        upsert_batch,
        every,
    )
    return silver.read()


def monitor_volume(log: Log, location: str, every: int | None = None) -> DataFrame:
    """Track message and byte counts per hour and report type. Late messages count toward the hour they were sent."""
    volume = MergeTable(log.spark, f"{location}/volume", _VOLUME_SCHEMA, ("day",))
    ledger = DeliveryLedger(log, f"{location}/deliveries")
    merge_keys = ("day", "hour_start", "report_type")
    merge_totals = merge_by_aggregation(
        merge_keys,
        messages=F.sum("messages"),
        value_bytes=F.sum("value_bytes"),
        last_message_at=F.max("last_message_at"),
    )

    def update_volume(batch: DataFrame, batch_id: int) -> None:
        with ledger.first_deliveries(batch, batch_id) as messages:
            by_hour = messages.groupBy(
                to_calendar_date("msg_timestamp").alias("day"),
                hour_of("msg_timestamp").alias("hour_start"),
                "report_type",
            )
            hourly_totals = by_hour.agg(
                count("*").alias("messages"),
                total("value_bytes").alias("value_bytes"),
                F.max("msg_timestamp").alias("last_message_at"),
            )
            volume.merge(hourly_totals, merge_totals, batch_id)

    payload = parse_json_object(utf8_text("msg_value"), schema(report_type=VARIANT))
    report_type = coalesce(
        normalize_report_type(col("sent.report_type")), lit(UNKNOWN_REPORT)
    )
    message_sizes = (
        log.stream([WEB_TOPIC])
        .withColumn("sent", payload)
        .withColumns(
            {"report_type": report_type, "value_bytes": octet_length("msg_value")}
        )
        .select(*MESSAGE_ID_COLUMNS, "msg_timestamp", "report_type", "value_bytes")
    )
    run_stream(
        message_sizes, f"{location}/checkpoint", with_cached_batch(update_volume), every
    )
    return volume.read().drop("day")


def monitor_silences(
    log: Log,
    location: str,
    seconds: int = MIN_SILENCE_SECONDS,
    every: int | None = None,
) -> DataFrame:
    """Track gaps of more than ``seconds`` between messages. A late message can split or close a gap.

    Such a gap cannot fit inside a time slot of that length, so the only state needed is the first and
    last message timestamp per slot: at most 144 rows a day by default, regardless of traffic.
    """
    slots = MergeTable(
        log.spark, f"{location}/busy_slots", _ACTIVE_SLOTS_SCHEMA, ("month",)
    )
    silences = Table(log.spark, f"{location}/silences", _SILENCES_SCHEMA)
    merge_keys = ("topic", "month", "slot")
    sent_at = col("msg_timestamp")

    def update_silences(batch: DataFrame, _batch_id: int) -> None:
        by_slot = batch.groupBy(
            "topic",
            truncate_to_month(sent_at).alias("month"),
            time_bucket_index(sent_at, seconds).alias("slot"),
        )
        slots.merge(
            by_slot.agg(
                F.min(sent_at).alias("first_at"), F.max(sent_at).alias("last_at")
            ),
            merge_by_aggregation(
                merge_keys, first_at=F.min("first_at"), last_at=F.max("last_at")
            ),
        )
        silent_from = lag("last_at").over(Window.partitionBy("topic").orderBy("slot"))
        gaps = slots.read().select(
            silent_from.alias("silent_from"),
            col("first_at").alias("silent_until"),
            seconds_between(silent_from, col("first_at"))
            .cast("double")
            .alias("silent_s"),
        )
        silences.replace(gaps.filter(col("silent_s") > seconds))

    run_stream(
        log.stream([WEB_TOPIC]).select("topic", sent_at),
        f"{location}/checkpoint",
        update_silences,
        every,
    )
    return silences.read()
