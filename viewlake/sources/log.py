"""Message log sources: Kafka, or Parquet files with the same schema (``schemas.LOG_SCHEMA``)."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    get,
    lit,
    make_date,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from viewlake import files, schemas
from viewlake.functions.numbers import total
from viewlake.functions.offsets import offset_bitmask, offset_word_index
from viewlake.functions.text import utf8_text
from viewlake.functions.times import timestamp_ntz_literal, to_utc_ntz
from viewlake.operators.ordered import row_index_in_partition
from viewlake.runs import utc_now
from viewlake.scratch import materialized
from viewlake.sinks.table import JSON_TEXT_CODEC, Table
from viewlake.sources.tables import MAX_BATCH_BYTES, stream_files, table_path

MESSAGE_ID_COLUMNS = ("topic", "msg_partition", "msg_offset")
MESSAGE_ORDER_COLUMNS = ("msg_timestamp", "msg_partition", "msg_offset")
# Offsets restart after a log reset, so bronze also needs the timestamp to uniquely identify a message.
BRONZE_MESSAGE_ID_COLUMNS = ("kafka_partition", "kafka_offset", "kafka_timestamp")

MAX_BATCH_MESSAGES = 5_000_000


@dataclass(frozen=True, eq=False)
class MessageSpec:
    """Column expressions that serialize a row to a message. Key, value and headers are encoded as UTF-8."""

    value: Column
    time: Column
    key: Column | None = None
    headers: Mapping[str, Column] = field(default_factory=dict)

    def columns(self) -> list[Column]:
        """Return the log columns, excluding topic, partition and offset."""
        entries = [
            struct(lit(name), _encode_utf8(text)) for name, text in self.headers.items()
        ]
        return [
            self.time.alias("msg_timestamp"),
            _encode_utf8(self.key).alias("msg_key"),
            _encode_utf8(self.value).alias("msg_value"),
            array(*entries)
            .cast(schemas.LOG_SCHEMA["msg_headers"].dataType)
            .alias("msg_headers"),
        ]


def _encode_utf8(text: Column | None) -> Column:
    return lit(text).cast("string").cast("binary")


class Log(Protocol):
    """Interface for reading from and publishing to a message log."""

    spark: SparkSession
    redelivers: ClassVar[bool]
    """Whether a reader can receive the same (topic, partition, offset) more than once."""
    rereads_cheaply: ClassVar[bool]
    """Whether re-reading a batch is deterministic and cheaper than caching it."""

    def read(self, topics: Collection[str]) -> DataFrame:
        """Read all messages of the given topics, across all partitions."""

    def published(self, topic: str) -> DataFrame:
        """Read the messages published to a topic that may not exist yet."""

    def stream(self, topics: Collection[str]) -> DataFrame:
        """Stream the given topics in size-limited micro-batches."""

    def publish(self, topic: str, df: DataFrame, message_spec: MessageSpec) -> int:
        """Publish one message per row to a topic and return the message count."""


def header(name: str) -> Column:
    """Return the named message header as a string, or null if it is missing."""
    return utf8_text(
        get(F.filter("msg_headers", lambda entry: entry["key"] == name), 0)["value"]
    )


def is_empty_value() -> Column:
    """Return whether the message value is null or empty."""
    return coalesce(octet_length("msg_value"), lit(0)) == 0


def envelope_columns() -> list[Column]:
    """Return the message partition, offset, timestamp and key, aliased to their bronze column names."""
    return [
        col("msg_partition").alias("kafka_partition"),
        col("msg_offset").alias("kafka_offset"),
        col("msg_timestamp").alias("kafka_timestamp"),
        utf8_text("msg_key").alias("kafka_key"),
    ]


def with_ingestion_time(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add ``ingested_at`` (default: now) and the ``year``, ``month`` and ``day`` columns derived from it."""
    ingested_at = run_time or utc_now()
    date_columns = {
        part: lit(getattr(ingested_at, part))
        for part in schemas.INGEST_DATE_SCHEMA.names
    }
    return df.withColumns(
        {"ingested_at": timestamp_ntz_literal(ingested_at), **date_columns}
    )


def filter_ingested_since(bronze_df: DataFrame, start_date: date) -> DataFrame:
    """Return the bronze rows ingested on or after ``start_date``. Earlier partitions are pruned."""
    return bronze_df.filter(make_date(*schemas.INGEST_DATE_SCHEMA.names) >= start_date)


def positions_of(deliveries: DataFrame) -> DataFrame:
    """Select the topic, partition and offset of each delivered message."""
    return deliveries.select(*MESSAGE_ID_COLUMNS)


def deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Return one row per message. Deduplicates map-side first; drop unneeded columns before calling."""
    return deliveries.dropDuplicates([*MESSAGE_ID_COLUMNS, "msg_timestamp"])


def messages_by(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct ``messages`` count and the ``first_seen`` and ``last_seen`` timestamps per group.

    Offsets are aggregated into bitmaps before the shuffle, which is far cheaper than deduplicating rows.
    """
    bitmaps_df = deliveries.groupBy(
        *dict.fromkeys([*keys, "topic", "msg_partition"]), offset_word_index()
    ).agg(
        bit_or(offset_bitmask()).alias("offsets"),
        F.min("msg_timestamp").alias("first_seen"),
        F.max("msg_timestamp").alias("last_seen"),
    )
    return bitmaps_df.groupBy(*keys).agg(
        total(bit_count("offsets")).alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def count_distinct_messages(deliveries: DataFrame) -> int:
    """Count distinct messages, ignoring redeliveries."""
    return messages_by(deliveries, []).select("messages").first()[0]


@dataclass(frozen=True)
class FileLog:
    """A Parquet-backed log. Publishing writes one ``topic=`` directory per topic; one publisher at a time.

    A new topic is created with ``partitions`` partitions, by default one per cluster core. The count sets the
    write parallelism and is fixed after creation, so a key always maps to the same partition.
    """

    spark: SparkSession
    path: str
    batch_bytes: int = MAX_BATCH_BYTES
    partitions: int | None = None
    redelivers: ClassVar[bool] = True
    rereads_cheaply: ClassVar[bool] = True

    def read(self, topics: Collection[str]) -> DataFrame:
        return (
            Table(self.spark, self.path, schemas.LOG_SCHEMA)
            .read_existing()
            .filter(col("topic").isin(*topics))
        )

    def published(self, topic: str) -> DataFrame:
        return self._topic_table(topic).read().select(lit(topic).alias("topic"), "*")

    def stream(self, topics: Collection[str]) -> DataFrame:
        # Spark puts partition columns last. Matching that keeps the schema stable when the first partition appears.
        stream_schema = schemas.schema(schemas.LOG_SCHEMA[1:], topic=schemas.STRING)
        deliveries = stream_files(
            self.spark, self.path, stream_schema, self.batch_bytes
        )
        return deliveries.filter(col("topic").isin(*topics)).select(
            *schemas.LOG_SCHEMA.names
        )

    def publish(self, topic: str, df: DataFrame, message_spec: MessageSpec) -> int:
        """Publish with one task per log partition. Rows are serialized after the shuffle to keep it small."""
        table = self._topic_table(topic)
        end_offsets = _TopicEndOffsets(
            table, f"{self.path}/_topics/{topic}"
        ).next_offsets(self.partitions)
        num_partitions = len(end_offsets)
        next_offsets = lit(end_offsets)

        # Hash-partition by key. Messages with a null key are hashed by their headers, falling back to their value.
        key = _encode_utf8(message_spec.key)
        fallback_hash = xxhash64(
            *(message_spec.headers.values() or [message_spec.value])
        )
        partition_hash = when(key.isNull(), fallback_hash).otherwise(xxhash64(key))
        partitioned_df = (
            df.withColumn(
                "_partition", pmod(partition_hash, lit(num_partitions)).cast("int")
            )
            .repartitionById(num_partitions, "_partition")
            .sortWithinPartitions(message_spec.time)
        )
        partition = col("_partition")
        offset = next_offsets[partition] + row_index_in_partition()
        messages_df = partitioned_df.select(
            partition.alias("msg_partition"),
            offset.alias("msg_offset"),
            *message_spec.columns(),
        )
        return table.append(messages_df)["rows"]

    def _topic_table(self, topic: str) -> Table:
        return Table(
            self.spark,
            f"{self.path}/topic={topic}",
            schemas.LOG_SCHEMA[1:],
            compression=JSON_TEXT_CODEC,
        )


class _TopicEndOffsets:
    """Tracks a topic's end offset per partition, saved with the modification time of the newest file scanned."""

    def __init__(self, topic: Table, path: str):
        self._topic = topic
        self._note = files.JsonStateFile(topic.spark, path)

    def next_offsets(self, num_partitions: int | None) -> list[int]:
        """Return the next offset of each partition, scanning only the files written since the last call."""
        spark = self._topic.spark
        folder = self._topic.path
        initial_state = {
            "offsets": [0] * (num_partitions or spark.sparkContext.defaultParallelism),
            "read_until": "",
        }
        state = self._note.load(default=initial_state)
        if num_partitions not in (None, len(state["offsets"])):
            raise ValueError(
                f"{folder} has {len(state['offsets'])} partitions and cannot change to {num_partitions}"
            )

        mtimes = {
            name: mtime.isoformat()
            for name, _, mtime in files.list_matching_files(spark, folder, "*.parquet")
        }
        new_paths = [
            files.escape_glob(f"{folder}/{name}")
            for name in mtimes
            if mtimes[name] >= state["read_until"]
        ]
        max_offsets = {}
        if new_paths:
            messages_df = spark.read.schema(self._topic.schema).parquet(*new_paths)
            max_offsets = dict(
                messages_df.groupBy("msg_partition").max("msg_offset").collect()
            )
        offsets = [
            max(offset, max_offsets.get(partition, -1) + 1)
            for partition, offset in enumerate(state["offsets"])
        ]
        self._note.save(
            {"offsets": offsets, "read_until": max(mtimes.values(), default="")}
        )
        return offsets


def stored_log(spark: SparkSession, folder: str, name: str) -> FileLog:
    """Return a ``FileLog`` backed by the input table ``name`` in ``folder``."""
    return FileLog(spark, table_path(folder, name))


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed log. Requires Spark's Kafka connector, to which ``options`` are passed unchanged.

    Each poll reads all new messages in batches of up to ``batch_messages``. Offsets deleted by retention are
    skipped instead of failing the job.
    """

    spark: SparkSession
    servers: str
    batch_messages: int = MAX_BATCH_MESSAGES
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    redelivers: ClassVar[bool] = False
    rereads_cheaply: ClassVar[bool] = False

    def read(self, topics: Collection[str]) -> DataFrame:
        return self._as_messages(
            self.spark.read.load(format="kafka", **self._reading(topics))
        )

    def published(self, topic: str) -> DataFrame:
        return self.read([topic])

    def stream(self, topics: Collection[str]) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": str(self.batch_messages),
            **self._reading(topics),
        }
        return self._as_messages(self.spark.readStream.load(format="kafka", **options))

    def publish(self, topic: str, df: DataFrame, message_spec: MessageSpec) -> int:
        """Publish at least once: a retried task may send duplicates. Kafka assigns the message timestamps."""
        records_df = (
            df.select(*message_spec.columns())
            .drop("msg_timestamp")
            .toDF("key", "value", "headers")
        )
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        with materialized(records_df) as materialized_df:
            materialized_df.write.save(
                format="kafka", mode="append", topic=topic, **options
            )
            return materialized_df.count()

    def _reading(self, topics: Collection[str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            **self.options,
        }

    @staticmethod
    def _as_messages(records_df: DataFrame) -> DataFrame:
        sent_at = to_utc_ntz(col("timestamp"))
        columns = ("topic", "partition", "offset", sent_at, "key", "value", "headers")
        return records_df.select(*columns).toDF(*schemas.LOG_SCHEMA.names)
