"""Exact audience metrics computed from playbacks."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from viewlake.functions.numbers import clamp_non_negative, total
from viewlake.functions.text import place_name
from viewlake.functions.times import (
    to_calendar_date,
    truncate_to_month,
    calendar_months_between,
    format_year_month,
    add_seconds,
)
from viewlake.operators import calendars
from viewlake.operators.intervals import daily_peak_concurrency
from viewlake.operators.joins import lookup
from viewlake.operators.ordered import with_previous_row
from viewlake.operators.ranking import top_k_per_group
from viewlake.scratch import materialize

ACTIVE_WINDOW_DAYS = (1, 7, 30)


def select_titles(contents: DataFrame) -> DataFrame:
    """Return the ``content_id`` and ``title`` of each content item."""
    return contents.select(col("id").alias("content_id"), "title")


def content_audience(contents: DataFrame, watchings: DataFrame) -> DataFrame:
    """Return playbacks, viewers, watch time, mean progress and last playback per content item, even if unwatched."""
    audience = watchings.groupBy("content_id").agg(
        count("*").alias("watchings"),
        count_if(col("user_id").isNull()).alias("anonymous_watchings"),
        count_distinct("user_id").alias("viewers"),
        F.sum(clamp_non_negative("watched_s")).alias("watched_s"),
        try_divide(F.sum("progress_pct").cast("double"), count("progress_pct")).alias(
            "avg_progress_pct"
        ),
        F.max("created_at").alias("last_watched_at"),
    )
    zero_fill_columns = ["watchings", "anonymous_watchings", "viewers", "watched_s"]
    return (
        select_titles(contents)
        .join(audience, "content_id", "left")
        .fillna(0, subset=zero_fill_columns)
    )


def top_contents_by_country(
    watchings: DataFrame, users: DataFrame, contents: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` content items by viewers per month and country, breaking ties by watch time."""
    countries = users.select(
        col("id").alias("user_id"), place_name("country").alias("country")
    ).dropna()
    audience = (
        lookup(
            watchings.dropna(subset=["user_id", "content_id", "created_at"]),
            countries,
            ["user_id"],
            "inner",
        )
        .groupBy(
            truncate_to_month("created_at").alias("month"), "country", "content_id"
        )
        .agg(
            count_distinct("user_id").alias("viewers"),
            F.sum(clamp_non_negative("watched_s")).alias("watched_s"),
        )
    )
    with_titles = lookup(audience, select_titles(contents), ["content_id"], "inner")
    top_contents = top_k_per_group(
        with_titles,
        ["month", "country"],
        [desc("viewers"), desc("watched_s"), "content_id"],
        k,
    )
    return top_contents.select(
        format_year_month("month").alias("period"),
        "country",
        "rank",
        "content_id",
        "title",
        "viewers",
        "watched_s",
    )


def active_viewers(watchings: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return exact daily counts of active viewers over rolling 1, 7 and 30 day windows, and of first-time viewers.

    A viewer counts in a window if it contains their latest active day. Each active day stays the latest
    until the viewer's next one, so it is enough to count active days by the gap that follows them. Only
    these counts, at most 30 per day, are exploded across the calendar.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    user_window = Window.partitionBy("user_id").orderBy("day")
    gap_counts = (
        watchings.select("user_id", to_calendar_date("created_at").alias("day"))
        .dropna()
        .distinct()
        .withColumns(
            {
                "gap": least(
                    datediff(lead("day").over(user_window), "day"), lit(max_window_days)
                ),
                "is_first": lag("day").over(user_window).isNull(),
            }
        )
        .groupBy("day", "gap")
        .agg(count("*").alias("viewers"), count_if("is_first").alias("newcomers"))
    )

    def sum_in_window(days: int, metric: str) -> Column:
        return total(when(col("days_idle") < days, col(metric)))

    daily_counts = (
        gap_counts.withColumn("days_idle", explode(sequence(lit(0), col("gap") - 1)))
        .groupBy(date_add("day", "days_idle").alias("watch_day"))
        .agg(
            *(
                sum_in_window(days, "viewers").alias(f"viewers_{days}d")
                for days in ACTIVE_WINDOW_DAYS
            ),
            sum_in_window(1, "newcomers").alias("new_viewers"),
        )
    )
    return (
        calendars.days(watchings.sparkSession, start_date, end_date, "watch_day")
        .join(daily_counts, "watch_day", "left")
        .fillna(0)
        .withColumn(
            "stickiness", try_divide("viewers_1d", f"viewers_{max_window_days}d")
        )
    )


def peak_concurrency(watchings: DataFrame) -> DataFrame:
    """Return each day's peak concurrent playbacks, the time the peak was first reached, and total playbacks."""
    valid_playbacks = watchings.filter(
        col("created_at").isNotNull() & (col("watched_s") > 0)
    )
    intervals = valid_playbacks.withColumn(
        "ended_at", add_seconds("created_at", col("watched_s"))
    )
    return daily_peak_concurrency(intervals, "created_at", "ended_at").toDF(
        "watch_day", "peak_playbacks", "peak_at", "playbacks"
    )


def cohort_retention(
    users: DataFrame, watchings: DataFrame, last_month: date
) -> DataFrame:
    """Return the share of each monthly sign-up cohort that is active in each month from sign-up to ``last_month``."""
    user_cohorts = users.select(
        col("id").alias("user_id"), truncate_to_month("created_at").alias("cohort")
    )
    user_cohorts = user_cohorts.filter(col("cohort") <= last_month)
    cohort_months = (
        user_cohorts.groupBy("cohort")
        .agg(count("*").alias("cohort_size"))
        .withColumn(
            "months_since",
            explode(
                sequence(lit(0), calendar_months_between("cohort", lit(last_month)))
            ),
        )
    )
    active_counts = (
        watchings.select("user_id", truncate_to_month("created_at").alias("month"))
        .distinct()
        .join(user_cohorts, "user_id")
        .groupBy(
            "cohort", calendar_months_between("cohort", "month").alias("months_since")
        )
        .agg(count("*").alias("active_users"))
    )
    return (
        cohort_months.join(active_counts, ["cohort", "months_since"], "left")
        .fillna({"active_users": 0})
        .select(
            format_year_month("cohort").alias("cohort"),
            "months_since",
            "cohort_size",
            "active_users",
            (col("active_users") / col("cohort_size")).alias("retention"),
        )
    )


def episode_dropoff(contents: DataFrame, watchings: DataFrame) -> DataFrame:
    """Count each episode's viewers and how many of them watched the next episode after first watching this one."""
    episode_keys = ["program_id", "episode_no"]
    content_episodes = contents.select(
        col("id").alias("content_id"), *episode_keys
    ).dropna()
    with_reverse_order = (
        content_episodes.select(*episode_keys)
        .distinct()
        .withColumn("countdown", bitwise_not("episode_no"))
    )
    episodes = with_previous_row(
        with_reverse_order, ["program_id"], ["countdown"], ["episode_no"]
    ).select(*episode_keys, col("previous.episode_no").alias("next_episode_no"))

    episode_views = materialize(
        lookup(
            watchings.dropna(subset=["user_id", "created_at"]),
            content_episodes,
            ["content_id"],
            "inner",
        )
        .groupBy(*episode_keys, "user_id")
        .agg(
            F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
        )
    )
    next_episode_views = episode_views.select(
        "program_id",
        col("episode_no").alias("next_episode_no"),
        "user_id",
        col("last_at").alias("next_at"),
    )
    viewer_counts = (
        lookup(episode_views, episodes, episode_keys)
        .transform(
            lookup, next_episode_views, ["program_id", "next_episode_no", "user_id"]
        )
        .groupBy(*episode_keys)
        .agg(
            count("*").alias("viewers"),
            count_if(col("next_at") > col("first_at")).alias("continued"),
        )
    )
    return (
        episodes.join(viewer_counts, episode_keys, "left")
        .fillna(0, subset=["viewers", "continued"])
        .withColumn(
            "continued", when(col("next_episode_no").isNotNull(), col("continued"))
        )
        .withColumn("continue_rate", try_divide("continued", "viewers"))
    )
