"""Incremental sessionization of the playback stream.

Sessions and playbacks are merged by the same interval logic, so the output table is the only state. It is
partitioned by session end, so a new playback only needs the partitions from just before its start to a day after
its end. That pruning could miss the few sessions longer than a day, so they go to the undated partition, which
every batch reads. A session that is merged into another is tombstoned with the ``absorbed`` flag.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    date_add,
    explode,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from viewlake.functions.numbers import clamp_non_negative
from viewlake.functions.times import to_calendar_date, add_seconds, time_bucket_index
from viewlake.operators.intervals import merge_intervals
from viewlake.operators.joins import lookup
from viewlake.schemas import BOOLEAN, LONG, TIMESTAMP_NTZ, schema
from viewlake.sinks.buffered import latest_batch_strategy
from viewlake.sinks.merge import merge_by_upsert
from viewlake.streaming.dated_table import (
    DEFAULT_GRAIN,
    DatePartitionedState,
    DatePartitionedTable,
)
from viewlake.streaming.runner import run_stream, with_cached_batch

IDLE_SECONDS = 1800

_SESSIONS_SCHEMA = schema(
    user_id=LONG,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    watchings=LONG,
    watched_s=LONG,
    absorbed=BOOLEAN,
)
_INTERVAL_COLUMNS = ("user_id", "session_start", "session_end")
_SUM_COLUMNS = ("watchings", "watched_s")


def follow_sessions(
    watchings: DataFrame,
    location: str,
    *,
    idle_seconds: int = IDLE_SECONDS,
    grain: str = DEFAULT_GRAIN,
    every: int | None = None,
) -> DataFrame:
    """Maintain each viewer's sessions, grouping playbacks that are at most ``idle_seconds`` apart."""
    is_short = col("session_end") <= col("session_start") + make_dt_interval(
        days=lit(1)
    )
    partition_time = when(is_short, col("session_end"))
    sessions = DatePartitionedState(
        DatePartitionedTable(
            watchings.sparkSession,
            location,
            "sessions",
            _SESSIONS_SCHEMA,
            partition_time,
            grain,
        ),
        latest_batch_strategy(_INTERVAL_COLUMNS, tombstone="absorbed"),
    )
    idle_gap = make_dt_interval(secs=lit(idle_seconds))

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        existing = sessions.read_around(_candidate_session_days(batch, idle_gap)).drop(
            "absorbed"
        )
        candidates = _filter_candidate_sessions(existing, batch, idle_gap)
        intervals = candidates.unionByName(_preaggregate_playbacks(batch, idle_seconds))
        merged = merge_intervals(
            intervals,
            ["user_id"],
            "session_start",
            "session_end",
            idle_gap,
            _SUM_COLUMNS,
        )
        changes = merge_by_upsert(_INTERVAL_COLUMNS)(
            candidates.withColumn("absorbed", lit(True)),
            merged.withColumn("absorbed", lit(False)),
        )
        sessions.add(changes, batch_id)

    playbacks = watchings.dropna(subset=["user_id", "created_at"]).select(
        "user_id",
        col("created_at").alias("session_start"),
        add_seconds("created_at", clamp_non_negative("watched_s")).alias("session_end"),
        clamp_non_negative("watched_s").alias("watched_s"),
    )
    run_stream(
        playbacks, f"{location}/checkpoint", with_cached_batch(update_sessions), every
    )
    return sessions.finish().drop("absorbed")


def _candidate_session_days(playbacks: DataFrame, idle_gap: Column) -> DataFrame:
    """Return each possible end ``day`` of a short session the playbacks could join, plus null for long sessions."""
    first_day = to_calendar_date(col("session_start") - idle_gap)
    last_day = date_add(to_calendar_date(col("session_end") + idle_gap), 1)
    date_ranges = playbacks.groupBy(first_day.alias("first")).agg(
        F.max(last_day).alias("last")
    )
    return date_ranges.select(
        explode(array_append(sequence("first", "last"), None)).alias("day")
    )


def _preaggregate_playbacks(playbacks: DataFrame, idle_seconds: int) -> DataFrame:
    """Aggregate a viewer's playbacks that start in the same ``idle_seconds`` bucket, as they must share a session.

    Partial aggregation reduces even the most active viewer to a few rows per hour before the shuffle.
    """
    buckets = playbacks.groupBy(
        "user_id", time_bucket_index(col("session_start"), idle_seconds)
    ).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        count("*").alias("watchings"),
        F.sum("watched_s").alias("watched_s"),
    )
    return buckets.select(*_INTERVAL_COLUMNS, *_SUM_COLUMNS)


def _filter_candidate_sessions(
    sessions: DataFrame, playbacks: DataFrame, idle_gap: Column
) -> DataFrame:
    """Return the sessions that overlap their viewer's playback time range, padded by ``idle_gap`` on both sides."""
    user_bounds = playbacks.groupBy("user_id").agg(
        (F.min("session_start") - idle_gap).alias("earliest"),
        (F.max("session_end") + idle_gap).alias("latest"),
    )
    overlaps_bounds = (col("session_end") >= col("earliest")) & (
        col("session_start") <= col("latest")
    )
    return lookup(sessions, user_bounds, ["user_id"], "semi", where=overlaps_bounds)
