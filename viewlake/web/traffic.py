"""Traffic reports on the web history silver table."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    grouping_id,
    lag,
    lit,
    row_number,
    size,
    transform,
    try_divide,
    weekday,
    when,
)

from viewlake.feeds import HISTORY_END, HISTORY_START
from viewlake.functions.numbers import total
from viewlake.functions.times import (
    to_calendar_date,
    truncate_to_month,
    parse_compact_date,
    format_year_month,
)
from viewlake.operators.calendars import date_sequence, fill_missing_days
from viewlake.operators.frames import union_all
from viewlake.operators.joins import with_group_share

DEVICE_LABEL_COLUMN = "device_category_fr"
CONTENT_PAGE_PREFIX = "/watch/"

BASELINE_WEEKS = 8
ANOMALY_SCORE_THRESHOLD = 3.5
# Scale factor from median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826


def traffic_sources(history: DataFrame) -> DataFrame:
    """Aggregate sessions, new users, session-weighted quality metrics and monthly share by month, source and medium."""

    def weighted_mean(metric: str) -> Column:
        return try_divide(F.sum(col(metric) * col("sessions")), F.sum("sessions"))

    sources = history.groupBy(
        format_year_month("report_day").alias("period"), "source", "medium"
    ).agg(
        F.sum("sessions").alias("sessions"),
        F.sum("newUsers").alias("new_users"),
        weighted_mean("bounceRate").alias("bounce_rate"),
        weighted_mean("averageSessionDuration").alias("avg_session_s"),
    )
    return with_group_share(sources, ["period"], "sessions", "session_share")


def audience_rollup(history: DataFrame) -> DataFrame:
    """Build a cube of audience metrics by month, country and device label.

    ``rollup_level`` is a bitmask: 4 means aggregated over months, 2 over countries and 1 over devices. Rows are
    pre-aggregated at the finest grain so the cube expands those totals rather than every history row.
    """
    dimensions = ("period", "country", DEVICE_LABEL_COLUMN)
    aggregates = {
        "active_users": F.sum("activeUsers"),
        "sessions": F.sum("sessions"),
        "page_views": F.sum("screenPageViews"),
        "silver_rows": count("*"),
    }
    return (
        history.withColumn("period", format_year_month("report_day"))
        .groupBy(*dimensions)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            *(F.sum(name).alias(name) for name in aggregates)
        )
        .select("rollup_level", *dimensions, *aggregates)
    )


def daily_sessions(history: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return sessions per device label for every day in the date range, filling missing days with 0."""
    daily = history.groupBy("report_day", DEVICE_LABEL_COLUMN).agg(
        F.sum("sessions").alias("sessions")
    )
    filled = fill_missing_days(
        daily,
        [DEVICE_LABEL_COLUMN],
        "report_day",
        "sessions",
        date_sequence(start_date, end_date),
    )
    return filled.select("report_day", DEVICE_LABEL_COLUMN, "sessions")


def daily_trend(
    history: DataFrame, start_date: date = HISTORY_START, end_date: date = HISTORY_END
) -> DataFrame:
    """Return daily sessions per device label with 7-day moving average, week-over-week change and month-to-date total."""
    device_window = Window.partitionBy(DEVICE_LABEL_COLUMN).orderBy("report_day")
    month_window = Window.partitionBy(
        DEVICE_LABEL_COLUMN, truncate_to_month("report_day")
    ).orderBy("report_day")
    has_full_week = row_number().over(device_window) >= 7
    return daily_sessions(history, start_date, end_date).withColumns(
        {
            "avg_7d": when(
                has_full_week, avg("sessions").over(device_window.rowsBetween(-6, 0))
            ),
            "week_change": try_divide(
                "sessions", lag("sessions", 7).over(device_window)
            )
            - 1,
            "month_to_date": F.sum("sessions").over(month_window),
        }
    )


def detect_traffic_anomalies(
    history: DataFrame, start_date: date = HISTORY_START, end_date: date = HISTORY_END
) -> DataFrame:
    """Score each day's sessions against the same weekday in the previous eight weeks.

    Uses the median and median absolute deviation so that an earlier spike does not mask a later one.
    """

    def median(values: Column) -> Column:
        sorted_values = array_sort(values)
        return (
            sorted_values[(BASELINE_WEEKS - 1) // 2]
            + sorted_values[BASELINE_WEEKS // 2]
        ) / 2

    weekday_window = Window.partitionBy(
        DEVICE_LABEL_COLUMN, weekday("report_day")
    ).orderBy("report_day")
    score = col("score")
    anomaly_label = (
        when(score > ANOMALY_SCORE_THRESHOLD, "spike")
        .when(score < -ANOMALY_SCORE_THRESHOLD, "drop")
        .otherwise("normal")
    )
    return (
        daily_sessions(history, start_date, end_date)
        .withColumn(
            "baseline",
            collect_list("sessions").over(
                weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
            ),
        )
        .filter(size("baseline") == BASELINE_WEEKS)
        .withColumn("expected", median(col("baseline")))
        .withColumn(
            "spread",
            median(transform("baseline", lambda value: F.abs(value - col("expected")))),
        )
        .withColumn(
            "score",
            try_divide(
                col("sessions") - col("expected"), _MAD_TO_SIGMA * col("spread")
            ),
        )
        .withColumn("verdict", anomaly_label)
        .drop("baseline")
    )


def compare_live_to_history(live_silver: DataFrame, history: DataFrame) -> DataFrame:
    """Compare live and historical daily page views per device label, preferring history as the more reliable source."""
    live = (
        live_silver.filter(col("report_type") == "page_views")
        .select(
            parse_compact_date(col("date")).alias("report_day"),
            DEVICE_LABEL_COLUMN,
            col("screenPageViews").alias("live"),
        )
        .dropna(subset="report_day")
    )
    backfilled = history.select(
        "report_day", DEVICE_LABEL_COLUMN, col("screenPageViews").alias("history")
    )
    live_views = F.sum("live")
    history_views = F.sum("history")
    found_in = (
        when(live_views.isNull(), "history")
        .when(history_views.isNull(), "live")
        .otherwise("both")
    )
    return (
        union_all([live, backfilled])
        .groupBy("report_day", DEVICE_LABEL_COLUMN)
        .agg(
            live_views.alias("live_views"),
            history_views.alias("history_views"),
            (live_views - history_views).alias("difference"),
            found_in.alias("found_in"),
            coalesce(history_views, live_views).alias("best_views"),
        )
    )


def content_funnel(
    history: DataFrame,
    contents: DataFrame,
    watchings: DataFrame,
    start_date: date = HISTORY_START,
    end_date: date = HISTORY_END,
) -> DataFrame:
    """Return monthly web page views and playbacks per content item. Duplicate slugs resolve to the lowest id."""
    content_pages = contents.groupBy(
        concat(lit(CONTENT_PAGE_PREFIX), "slug").alias("pagePath")
    ).agg(F.min("id").alias("content_id"))
    views = (
        history.filter(col("pagePath").startswith(CONTENT_PAGE_PREFIX))
        .groupBy(truncate_to_month("report_day").alias("month"), "pagePath")
        .agg(F.sum("screenPageViews").alias("page_views"))
        .join(content_pages, "pagePath")
    )
    playbacks = (
        watchings.filter(to_calendar_date("created_at").between(start_date, end_date))
        .groupBy(truncate_to_month("created_at").alias("month"), "content_id")
        .agg(count("*").alias("watchings"))
        .join(contents.select(col("id").alias("content_id")), "content_id", "semi")
    )
    return (
        union_all([views, playbacks])
        .groupBy(format_year_month("month").alias("period"), "content_id")
        .agg(
            total("page_views").alias("page_views"),
            total("watchings").alias("watchings"),
        )
        .withColumn("watchings_per_view", try_divide("watchings", "page_views"))
    )
