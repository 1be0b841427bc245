"""Streaming playback aggregates: daily audience per program and top contents per rolling week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from viewlake.functions.numbers import clamp_non_negative
from viewlake.functions.times import to_calendar_date
from viewlake.operators.calendars import explode_days_around
from viewlake.operators.joins import lookup
from viewlake.operators.ranking import top_k_per_group
from viewlake.schemas import DAY, INT, LONG, schema
from viewlake.scratch import materialized
from viewlake.sinks.buffered import aggregate_strategy, latest_batch_strategy
from viewlake.streaming.dated_table import (
    DEFAULT_GRAIN,
    DatePartitionedState,
    DatePartitionedTable,
)
from viewlake.streaming.runner import run_stream, with_cached_batch

_AUDIENCE_SCHEMA = schema(
    watch_day=DAY,
    program_id=LONG,
    watchings=LONG,
    anonymous_watchings=LONG,
    watched_s=LONG,
)
_DAILY_PLAYS_SCHEMA = schema(watch_day=DAY, content_id=LONG, watchings=LONG)
_TRENDING_SCHEMA = schema(week_end=DAY, rank=INT, content_id=LONG, watchings=LONG)


def follow_program_audience(
    watchings: DataFrame,
    contents: DataFrame,
    location: str,
    *,
    grain: str = DEFAULT_GRAIN,
    every: int | None = None,
) -> DataFrame:
    """Maintain playback counts and seconds watched per day and program. Null programs form their own group."""
    programs_df = contents.select(col("id").alias("content_id"), "program_id")
    aggregations = {
        name: F.sum(name) for name in ("watchings", "anonymous_watchings", "watched_s")
    }
    audience_state = DatePartitionedState(
        DatePartitionedTable(
            watchings.sparkSession,
            location,
            "audience",
            _AUDIENCE_SCHEMA,
            "watch_day",
            grain,
        ),
        aggregate_strategy(("watch_day", "program_id"), **aggregations),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        content_totals_df = batch_df.groupBy("watch_day", "content_id").agg(
            count("*").alias("watchings"),
            count_if(col("user_id").isNull()).alias("anonymous_watchings"),
            F.sum(clamp_non_negative("watched_s")).alias("watched_s"),
        )
        audience_state.add(
            lookup(content_totals_df, programs_df, ["content_id"]), batch_id
        )

    playbacks_df = watchings.select(
        to_calendar_date("created_at").alias("watch_day"),
        "content_id",
        "user_id",
        "watched_s",
    )
    run_stream(
        playbacks_df.dropna(subset="watch_day"),
        f"{location}/checkpoint",
        process_batch,
        every,
    )
    return audience_state.finish()


def follow_trending(
    watchings: DataFrame,
    location: str,
    *,
    k: int = 10,
    grain: str = DEFAULT_GRAIN,
    every: int | None = None,
) -> DataFrame:
    """Maintain the top ``k`` contents by play count for the seven-day window ending on each date.

    Plays are counted per day and content. Each batch re-ranks only the windows that contain one of its dates.
    """
    daily_state = DatePartitionedState(
        DatePartitionedTable(
            watchings.sparkSession,
            location,
            "daily_plays",
            _DAILY_PLAYS_SCHEMA,
            "watch_day",
            grain,
        ),
        aggregate_strategy(("watch_day", "content_id"), watchings=F.sum("watchings")),
    )
    trending_state = DatePartitionedState(
        DatePartitionedTable(
            watchings.sparkSession,
            location,
            "trending",
            _TRENDING_SCHEMA,
            "week_end",
            grain,
        ),
        latest_batch_strategy(["week_end"]),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_state.add(
            batch_df.groupBy("watch_day", "content_id").agg(
                count("*").alias("watchings")
            ),
            batch_id,
        )
        with materialized(
            _explode_rolling_weeks(batch_df.select("watch_day").distinct()).distinct()
        ) as weeks_df:
            daily_df = daily_state.read_around(
                weeks_df.select(explode_days_around("week_end", before=6).alias("day"))
            )
            trending_state.add(_rank_weekly_contents(daily_df, weeks_df, k), batch_id)

    playbacks_df = watchings.select(
        to_calendar_date("created_at").alias("watch_day"), "content_id"
    ).dropna()
    run_stream(
        playbacks_df, f"{location}/checkpoint", with_cached_batch(process_batch), every
    )
    return trending_state.finish()


def _explode_rolling_weeks(daily_df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``week_end`` whose seven-day window contains its ``watch_day``."""
    return daily_df.withColumn(
        "week_end", explode_days_around("watch_day", after=6)
    ).drop("watch_day")


def _rank_weekly_contents(
    daily_df: DataFrame, weeks_df: DataFrame, k: int
) -> DataFrame:
    weekly_df = (
        lookup(_explode_rolling_weeks(daily_df), weeks_df, ["week_end"], "semi")
        .groupBy("week_end", "content_id")
        .agg(F.sum("watchings").alias("watchings"))
    )
    return top_k_per_group(
        weekly_df, ["week_end"], [desc("watchings"), "content_id"], k
    )
