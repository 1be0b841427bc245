"""Exactly-once ingestion of message logs into bronze tables.

Three failure modes could duplicate or lose a message, and each is handled:

* the log redelivers it: the delivery ledger deduplicates it by offset;
* the job stops between appending a batch and checkpointing: the attempt is recorded before the write,
  and the retry appends only the rows missing from the table;
* one topic cannot be written: its messages are spilled under the checkpoint directory while the other
  topics continue, and are retried until the write succeeds.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from viewlake.feeds import VOD_TOPIC_TABLES, WEB_TOPIC
from viewlake.files import JsonStateFile
from viewlake.runs import format_error, logger, report, utc_now
from viewlake.sinks.table import Table, WriteMetrics
from viewlake.sources.log import (
    BRONZE_MESSAGE_ID_COLUMNS,
    Log,
    filter_ingested_since,
    positions_of,
    with_ingestion_time,
)
from viewlake.streaming.deliveries import DeliveryLedger
from viewlake.streaming.parking import PendingMessageStore
from viewlake.streaming.runner import run_stream, with_cached_batch
from viewlake.vod import bronze as vod_bronze
from viewlake.web import bronze as web_bronze

WEB_POLL_SECONDS = 60
VOD_POLL_SECONDS = 120

# Smaller batches are shuffled into one file per partition. Batches of at least this size skip the shuffle.
BULK_MESSAGE_THRESHOLD = 100_000


@dataclass
class TopicProgress:
    """Ingestion metrics for one topic."""

    rows_landed: int = 0
    next_offsets: dict[int, int] = field(default_factory=dict)
    error: str | None = None
    skipped_offsets: int = 0
    """Number of offsets that expired from the log before they were read."""

    def add(self, other: "TopicProgress") -> None:
        """Accumulate the metrics of a later batch."""
        self.rows_landed += other.rows_landed
        self.skipped_offsets += other.skipped_offsets
        for partition, offset in other.next_offsets.items():
            self.next_offsets[partition] = max(
                offset, self.next_offsets.get(partition, offset)
            )
        self.error = other.error or self.error


@dataclass(frozen=True, eq=False)
class BronzeSink:
    """A bronze table and the configuration for writing messages to it."""

    table: Table
    to_rows: Callable[[DataFrame], DataFrame]
    """Transforms messages into table rows, excluding the ingestion time columns."""
    topics: Mapping[str, Column]
    """The topics to ingest, each mapped to a predicate that matches its rows in the table."""
    identity: Sequence[str] = BRONZE_MESSAGE_ID_COLUMNS
    """The columns that uniquely identify a row."""


class IngestionStream:
    """Streams messages from ``log`` to ``destination``, saving progress under ``checkpoint``.

    The ingestion timestamp is ``run_time`` if given, otherwise the time of the write.
    """

    def __init__(
        self,
        log: Log,
        destination: BronzeSink,
        checkpoint: str,
        run_time: datetime | None = None,
    ):
        self._log = log
        self._destination = destination
        self._checkpoint = checkpoint
        self._run_time = run_time
        self._ledger = DeliveryLedger(log, f"{checkpoint}/deliveries")
        self._parked = PendingMessageStore(log.spark, f"{checkpoint}/parked")
        self._last_attempt = JsonStateFile(log.spark, f"{checkpoint}/attempt")
        self._next_offsets = JsonStateFile(log.spark, f"{checkpoint}/next_offsets")
        self._totals = {topic: TopicProgress() for topic in destination.topics}

    def run(self, every: int | None = None) -> dict[str, TopicProgress]:
        """Ingest all available messages, or poll continuously. Report each batch and return per-topic totals."""
        self._land_parked()
        messages_df = self._log.stream(self._destination.topics)
        process_batch = with_cached_batch(
            self._land_batch, positions_of if self._log.rereads_cheaply else None
        )
        run_stream(messages_df, f"{self._checkpoint}/stream", process_batch, every)
        return self._totals

    def _land_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._land_parked()
        offsets_df = positions_of(batch_df)
        progress = self._offsets_read(offsets_df)
        if not progress:
            return

        # Partition values taken from message content can have too high a cardinality for one file per task in each.
        is_bulk = (
            not self._destination.table.free_text
            and offsets_df.count() >= BULK_MESSAGE_THRESHOLD
        )
        if is_bulk:
            # One open writer per topic avoids sorting each task's rows by partition. Only this stream's session is affected.
            batch_df.sparkSession.conf.set(
                "spark.sql.maxConcurrentOutputFileWriters",
                len(self._destination.topics) + 1,
            )

        with self._ledger.first_deliveries(batch_df, batch_id) as messages_df:
            first_attempt_date, is_replay = self._note_attempt(batch_id)
            try:
                write_metrics = self._append(
                    messages_df, first_attempt_date if is_replay else None, is_bulk
                )
                for topic, topic_progress in progress.items():
                    topic_progress.rows_landed = write_metrics[topic]
            except Exception:
                if len(self._destination.topics) == 1:
                    raise
                logger.exception(
                    "Batch %d failed as a whole; landing it topic by topic", batch_id
                )
                for topic, topic_progress in progress.items():
                    topic_df = messages_df.filter(col("topic") == topic)
                    if not self._try_again(
                        topic, topic_df, first_attempt_date, topic_progress
                    ):
                        self._parked.park(topic, topic_df, first_attempt_date)

        report("landing", {"batch": batch_id, "topics": progress})
        for topic, topic_progress in progress.items():
            self._totals[topic].add(topic_progress)

    def _offsets_read(self, offsets_df: DataFrame) -> dict[str, TopicProgress]:
        """Return the batch's end offsets per topic. For ordered logs without redelivery, also count skipped offsets."""
        progress: dict[str, TopicProgress] = {}
        expected_offsets = self._next_offsets.load(default={})
        partition_stats_df = offsets_df.groupBy("topic", "msg_partition").agg(
            F.max("msg_offset") + 1, count("*")
        )
        for topic, partition, end_offset, message_count in partition_stats_df.collect():
            topic_progress = progress.setdefault(topic, TopicProgress())
            topic_progress.skipped_offsets += max(
                end_offset
                - message_count
                - expected_offsets.get(f"{topic}/{partition}", end_offset),
                0,
            )
            topic_progress.next_offsets[partition] = expected_offsets[
                f"{topic}/{partition}"
            ] = end_offset
        if not self._log.redelivers:
            self._next_offsets.save(expected_offsets)
        if skipped_count := sum(
            topic_progress.skipped_offsets for topic_progress in progress.values()
        ):
            logger.warning(
                "%d offsets expired before they could be landed", skipped_count
            )
        return progress

    def _land_parked(self) -> None:
        for topic, messages_df, first_attempt_date in self._parked.waiting():
            if self._try_again(
                topic, messages_df, first_attempt_date, self._totals[topic]
            ):
                self._parked.release(topic)

    def _note_attempt(self, batch_id: int) -> tuple[date, bool]:
        """Record an upcoming write attempt. Return the batch's first attempt date and whether this is a replay."""
        last_attempt = self._last_attempt.load(default={})
        is_replay = last_attempt.get("batch_id") == batch_id
        today = (self._run_time or utc_now()).date()
        first_attempt_date = (
            min(today, date.fromisoformat(last_attempt["day"])) if is_replay else today
        )
        self._last_attempt.save(
            {"batch_id": batch_id, "day": first_attempt_date.isoformat()}
        )
        return first_attempt_date, is_replay

    def _append(
        self,
        messages_df: DataFrame,
        first_attempt_date: date | None,
        is_bulk: bool = False,
    ) -> WriteMetrics:
        """Append messages, skipping any already written since ``first_attempt_date``. Return row counts by topic."""
        table = self._destination.table
        topics = self._destination.topics
        bronze_df = with_ingestion_time(
            self._destination.to_rows(messages_df), self._run_time
        )
        if first_attempt_date:
            join_keys = list(self._destination.identity)
            min_offset, max_offset = messages_df.agg(
                F.min("msg_offset"), F.max("msg_offset")
            ).first()
            existing_df = filter_ingested_since(
                table.read_partitions(bronze_df.select(*join_keys)), first_attempt_date
            )
            bronze_df = bronze_df.join(
                existing_df.filter(col("kafka_offset").between(min_offset, max_offset)),
                join_keys,
                "anti",
            )
        append = table.append_unshuffled if is_bulk else table.append
        return append(
            bronze_df,
            **{topic: count_if(predicate) for topic, predicate in topics.items()},
        )

    def _try_again(
        self,
        topic: str,
        messages_df: DataFrame,
        first_attempt_date: date,
        topic_progress: TopicProgress,
    ) -> bool:
        try:
            topic_progress.rows_landed += self._append(messages_df, first_attempt_date)[
                topic
            ]
            topic_progress.error = None
        except Exception as error:
            logger.exception("Topic %s cannot be landed", topic)
            topic_progress.error = format_error(error)
        return topic_progress.error is None


def ingest_web(
    log: Log,
    path: str,
    checkpoint: str,
    run_time: datetime | None = None,
    parsing: web_bronze.ParseOptions = web_bronze.DEFAULT_PARSE_OPTIONS,
    every: int | None = None,
) -> TopicProgress:
    """Parse and ingest the web topic into the bronze table at ``path``, once or at ``every``-second intervals."""
    destination = BronzeSink(
        web_bronze.bronze_table(log.spark, path, parsing),
        lambda messages_df: web_bronze.parse_messages(messages_df, parsing),
        {WEB_TOPIC: lit(True)},
    )
    return IngestionStream(log, destination, checkpoint, run_time).run(every)[WEB_TOPIC]


def ingest_vod(
    log: Log,
    path: str,
    checkpoint: str,
    run_time: datetime | None = None,
    every: int | None = None,
) -> dict[str, TopicProgress]:
    """Ingest the ten VOD topics, unparsed, into the bronze table at ``path`` with a single read of the log."""
    destination = BronzeSink(
        vod_bronze.bronze_table(log.spark, path),
        vod_bronze.raw_rows,
        {
            topic: col("table_name") == table
            for topic, table in VOD_TOPIC_TABLES.items()
        },
        vod_bronze.DEDUP_KEY,
    )
    return IngestionStream(log, destination, checkpoint, run_time).run(every)
