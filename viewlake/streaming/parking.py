"""Retry storage for messages whose topic failed to ingest, so that the failure does not block the stream."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewlake.files import JsonStateFile, ScratchDirectory
from viewlake.runs import logger
from viewlake.schemas import LOG_SCHEMA
from viewlake.sources.log import deduplicate_messages

_ACTIVE_SPILL_DIRS: dict[str, ScratchDirectory] = {}


class PendingMessageStore:
    """Stores messages in spill directories under ``base_dir``, with a manifest of those pending retry."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir
        self._waiting = JsonStateFile(spark, f"{base_dir}/waiting")

    def park(
        self, topic: str, messages_df: DataFrame, first_attempt_date: date
    ) -> None:
        """Persist messages for a later retry, recording the date of their first ingestion attempt."""
        spill_dir = ScratchDirectory(self._spark, self._folder, topic)
        messages_df.write.parquet(spill_dir.path)
        _ACTIVE_SPILL_DIRS[spill_dir.name] = spill_dir
        manifest = self._waiting.load(default={})
        manifest.setdefault(topic, {})[spill_dir.name] = first_attempt_date.isoformat()
        self._waiting.save(manifest)

    def waiting(self) -> Iterator[tuple[str, DataFrame, date]]:
        """Yield each topic with its pending messages and their earliest attempt date."""
        for topic, attempt_dates_by_dir in self._waiting.load(default={}).items():
            messages_df = self._spark.read.schema(LOG_SCHEMA).parquet(
                *(f"{self._folder}/{name}" for name in attempt_dates_by_dir)
            )
            yield topic, deduplicate_messages(messages_df), date.fromisoformat(
                min(attempt_dates_by_dir.values())
            )

    def release(self, topic: str) -> None:
        """Mark the topic's pending messages as ingested and delete its spill directories created by this run."""
        manifest = self._waiting.load()
        ingested_dirs = manifest.pop(topic)
        self._waiting.save(manifest)
        for name in ingested_dirs:
            if spill_dir := _ACTIVE_SPILL_DIRS.pop(name, None):
                spill_dir.discard()
            else:
                logger.warning(
                    "%s/%s was parked by an earlier run, and is no longer needed",
                    self._folder,
                    name,
                )
