"""Reports built directly from poll responses, which include fields that bronze does not keep.

Each poll returns cumulative totals for the day, so readings from the same day must not be summed.
Reports use either the latest reading or the deltas between consecutive readings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    max_by,
    posexplode,
    struct,
    try_divide,
)

from viewlake.feeds import LIVE_REPORTS
from viewlake.functions.numbers import total
from viewlake.functions.text import PAGE_PLACEHOLDERS, lower_trim
from viewlake.functions.times import to_calendar_date, hour_of
from viewlake.operators.joins import with_group_share
from viewlake.operators.ordered import with_previous_row
from viewlake.operators.ranking import latest_per_key
from viewlake.web.polls import POLL_ORDER, parse_metric, case_by_report, readings


def _poll_day() -> Column:
    return to_calendar_date("fetched_at").alias("poll_day")


def metric_audit(report_rows: DataFrame) -> DataFrame:
    """Count integer, float, invalid and missing values for each report and metric, with the minimum and maximum."""
    metric_names = case_by_report(
        {
            name: lit(list(definition.metrics))
            for name, definition in LIVE_REPORTS.items()
        }
    )
    values_df = (
        report_rows.select(
            "report",
            "metric_values",
            posexplode(metric_names).alias("position", "metric"),
        )
        .withColumn("text", get("metric_values", "position"))
        .withColumn("number", parse_metric(col("text")))
    )
    is_numeric = col("number").isNotNull()
    has_decimal_point = col("text").contains(".")
    return values_df.groupBy("report", "metric").agg(
        count_if(is_numeric & ~has_decimal_point).alias("integers"),
        count_if(is_numeric & has_decimal_point).alias("floats"),
        (count("text") - count("number")).alias("invalid"),
        count_if(col("text").isNull()).alias("missing"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def content_engagement(report_rows: DataFrame) -> DataFrame:
    """Return daily engagement metrics for each page, using the day's latest reading."""
    metrics = struct("userEngagementDuration", "engagedSessions", "scrolledUsers")
    return (
        readings(report_rows, "content_engagement")
        .filter(~col("pagePath").isin(*PAGE_PLACEHOLDERS))
        .groupBy(_poll_day(), "pagePath")
        .agg(
            max_by(metrics, struct(*POLL_ORDER)).alias("latest"),
            count("*").alias("readings"),
        )
        .select(
            "poll_day",
            "pagePath",
            col("latest.userEngagementDuration").alias("engagement_s"),
            col("latest.engagedSessions").alias("engaged_sessions"),
            col("latest.scrolledUsers").alias("scrolled_users"),
            try_divide("latest.userEngagementDuration", "latest.engagedSessions").alias(
                "seconds_per_session"
            ),
            "readings",
        )
    )


def platform_share(report_rows: DataFrame) -> DataFrame:
    """Aggregate users and sessions by day, operating system and browser, with each group's share of daily users."""
    platform_keys = ("poll_day", "operatingSystem", "browser")
    readings_df = readings(report_rows, "device_info").withColumns(
        {"poll_day": _poll_day(), "deviceCategory": lower_trim("deviceCategory")}
    )
    platform_totals_df = (
        latest_per_key(readings_df, [*platform_keys, "deviceCategory"], POLL_ORDER)
        .groupBy(*platform_keys)
        .agg(
            total("activeUsers").alias("active_users"),
            total("sessions").alias("sessions"),
        )
    )
    return with_group_share(
        platform_totals_df, ["poll_day"], "active_users", "user_share"
    )


def page_view_growth(report_rows: DataFrame) -> DataFrame:
    """Compute hourly views gained per page from the deltas between consecutive totals for each day, page and title.

    A negative delta is a downward revision by the analytics service. It is included in ``views_gained``
    and counted in ``revisions``.
    """
    totals_df = readings(report_rows, "page_views").dropna(
        subset=["pagePath", "screenPageViews"]
    )
    series_keys = ("poll_day", "pagePath", "pageTitle")
    hour = hour_of("fetched_at")
    lagged_df = with_previous_row(
        totals_df.select("*", _poll_day()), series_keys, POLL_ORDER, ["screenPageViews"]
    )
    delta = col("screenPageViews") - col("previous.screenPageViews")
    return (
        lagged_df.filter(col("previous").isNotNull())
        .groupBy(hour.alias("hour_start"), "pagePath")
        .agg(
            count("*").alias("steps"),
            F.sum(delta).alias("views_gained"),
            count_if(delta < 0).alias("revisions"),
        )
    )
