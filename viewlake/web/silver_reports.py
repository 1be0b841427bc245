"""Audience reports on the web silver table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    grouping_id,
    max_by,
    row_number,
    struct,
    when,
)

from viewlake.functions.numbers import total
from viewlake.functions.text import DEVICE_LABELS, OTHER_DEVICE_LABEL
from viewlake.operators.joins import with_group_share
from viewlake.operators.ranking import top_k_per_group
from viewlake.web.cleaning import RECENCY_ORDER

TOP_N = 10
MAX_LISTED_REPORT_TYPES = 100


@dataclass(frozen=True)
class ValidationSummary:
    """Summary metrics for checking a silver build. Each breakdown is sorted by value in descending order."""

    total_rows: int
    rows_by_report_type: dict[str, int]
    top_countries: dict[str, float]
    audience_by_device: dict[str, float]


def _sum_active_users() -> Column:
    return F.sum("activeUsers").alias("active_users")


def rows_by_report_type(silver: DataFrame) -> DataFrame:
    """Return the row count per report type in descending order, along with the table's total row count."""
    counts = silver.groupBy("report_type").agg(count("*").alias("silver_rows"))
    total_rows = counts.agg(F.sum("silver_rows")).scalar()
    return counts.withColumn("total_rows", total_rows).orderBy(
        desc("silver_rows"), "report_type"
    )


def top_countries(silver: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the ``k`` countries with the most active users."""
    order_by = (desc("active_users"), "country")
    top_k = (
        silver.dropna(subset="country")
        .groupBy("country")
        .agg(_sum_active_users())
        .orderBy(*order_by)
        .limit(k)
    )
    return top_k.select(row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")


def device_audience(silver: DataFrame) -> DataFrame:
    """Return active users per device label in descending order."""
    audience = silver.groupBy("device_category_fr").agg(_sum_active_users())
    return audience.orderBy(desc("active_users"), "device_category_fr")


def device_overview(silver: DataFrame) -> DataFrame:
    """Return the row count, active users and new-user row count per device label, by descending active users."""
    overview = silver.groupBy("device_category_fr").agg(
        count("*").alias("silver_rows"),
        _sum_active_users(),
        count_if("is_new_user").alias("new_user_rows"),
    )
    return overview.orderBy(desc("active_users"), "device_category_fr")


def validate(silver: DataFrame) -> ValidationSummary:
    """Compute the validation summary for a build in a single table scan.

    Producers control the report types, so only the ``MAX_LISTED_REPORT_TYPES`` largest are listed. The total
    still includes every row; use :func:`rows_by_report_type` for the full breakdown.
    """
    dimensions = ("report_type", "country", "device_category_fr")
    metric = when(grouping("report_type") == 0, count("*")).otherwise(
        F.sum("activeUsers")
    )
    totals = silver.groupingSets(
        [[], *([name] for name in dimensions)], *dimensions
    ).agg(
        grouping_id().alias("listing"),
        count("*").alias("silver_rows"),
        metric.alias("figure"),
    )
    grand_total_id = 2 ** len(dimensions) - 1
    filtered_totals = totals.filter(
        coalesce(*dimensions).isNotNull() | (col("listing") == grand_total_id)
    )
    ranked = top_k_per_group(
        filtered_totals,
        ["listing"],
        [desc("figure"), *dimensions],
        max(MAX_LISTED_REPORT_TYPES, TOP_N),
    )
    rows = sorted(ranked.collect(), key=lambda row: row.rank)

    def get_breakdown(dimension: str, value_column: str, limit: int) -> dict:
        return {
            row[dimension]: row[value_column]
            for row in rows
            if row[dimension] is not None and row.rank <= limit
        }

    return ValidationSummary(
        total_rows=sum(
            row.silver_rows for row in rows if row.listing == grand_total_id
        ),
        rows_by_report_type=get_breakdown(
            "report_type", "silver_rows", MAX_LISTED_REPORT_TYPES
        ),
        top_countries=get_breakdown("country", "figure", TOP_N),
        audience_by_device=get_breakdown("device_category_fr", "figure", TOP_N),
    )


def top_pages_daily(silver: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the ``k`` most viewed pages per date, with their latest title and share of that date's views."""
    pages = (
        silver.filter(col("report_type") == "page_views")
        .dropna(subset=["date", "pagePath"])
        .groupBy("date", "pagePath")
        .agg(
            max_by("pageTitle", struct(*RECENCY_ORDER)).alias("pageTitle"),
            F.sum("screenPageViews").alias("views"),
        )
    )
    shares = with_group_share(pages, ["date"], "views", "view_share")
    top_k = top_k_per_group(shares, ["date"], [desc("views"), "pagePath"], k)
    return top_k.select("date", "rank", "pagePath", "pageTitle", "views", "view_share")


def event_mix(silver: DataFrame) -> DataFrame:
    """Return event counts per date and event name, pivoted by device label, with each event's daily share."""
    device_aggregates = [
        total(when(col("device_category_fr") == label, col("eventCount"))).alias(
            f"{device}_events"
        )
        for device, label in {**DEVICE_LABELS, "other": OTHER_DEVICE_LABEL}.items()
    ]
    events = (
        silver.filter((col("report_type") == "events") & col("eventName").isNotNull())
        .groupBy("date", "eventName")
        .agg(*device_aggregates, F.sum("eventCount").alias("total_events"))
    )
    return with_group_share(events, ["date"], "total_events", "day_share")
