"""Audits of how the silver transformation filters, cleans and deduplicates bronze rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from viewlake.functions.numbers import total
from viewlake.web.cleaning import (
    FULL_KEY,
    LINE_KEY,
    RECENCY_ORDER,
    has_report_type,
    metric_cleaning_rules,
    text_cleaning_rules,
    to_silver,
)

_CLEANING_OUTCOMES = ("was_null", "nulled", "changed", "unchanged")


def dedup_counts(bronze: DataFrame) -> DataFrame:
    """Return a single row counting bronze rows dropped by the report type filter, removed as duplicates, or kept."""
    key_counts = (
        bronze.withColumns(text_cleaning_rules())
        .groupBy(*LINE_KEY)
        .agg(count("*").alias("line_rows"))
    )
    valid_count = when(has_report_type(), col("line_rows"))
    return key_counts.agg(
        total("line_rows").alias("bronze_rows"),
        (total("line_rows") - total(valid_count)).alias("dropped_rows"),
        total(valid_count).alias("rows_before"),
        count(valid_count).alias("rows_after"),
        (total(valid_count) - count(valid_count)).alias("rows_removed"),
        coalesce(F.max(valid_count), lit(0)).alias("largest_group"),
    )


def key_collisions(bronze: DataFrame) -> DataFrame:
    """Compare row counts and audience per report type when deduplicating on the default key versus the full key.

    The latest row per default key is selected from the latest rows per full key, so bronze is shuffled only once.
    """
    key_stats = (
        to_silver(bronze, FULL_KEY)
        .groupBy(*LINE_KEY)
        .agg(
            count("*").alias("full_rows"),
            max_by(struct("sessions", "activeUsers"), struct(*RECENCY_ORDER)).alias(
                "winner"
            ),
            F.sum("sessions").alias("full_sessions"),
            F.sum("activeUsers").alias("full_active_users"),
        )
    )
    return key_stats.groupBy("report_type").agg(
        count("*").alias("default_rows"),
        F.sum("full_rows").alias("full_rows"),
        count_if(col("full_rows") > 1).alias("colliding_keys"),
        F.sum("winner.sessions").alias("default_sessions"),
        F.sum("full_sessions").alias("full_sessions"),
        F.sum("winner.activeUsers").alias("default_active_users"),
        F.sum("full_active_users").alias("full_active_users"),
    )


def cleaning_audit(bronze: DataFrame) -> DataFrame:
    """Count the values in each cleaned column that were already null, set to null, changed or left unchanged."""
    rules = text_cleaning_rules() | metric_cleaning_rules(bronze.schema)
    del rules["date"]

    def classify_outcome(name: str) -> Column:
        raw, cleaned = col(name), rules[name]
        return (
            when(raw.isNull(), 0)
            .when(cleaned.isNull(), 1)
            .when(raw != cleaned, 2)
            .otherwise(3)
        )

    def count_outcomes(name: str) -> Column:
        counts = (
            total(when(col(name) == code, col("count"))).alias(outcome)
            for code, outcome in enumerate(_CLEANING_OUTCOMES)
        )
        return struct(lit(name).alias("column_name"), *counts)

    # There are few distinct outcome combinations, so pre-aggregating by them keeps the per-row work small.
    combination_counts = (
        bronze.filter(has_report_type())
        .groupBy(*(classify_outcome(name).alias(name) for name in rules))
        .count()
    )
    return combination_counts.agg(
        array(*map(count_outcomes, rules)).alias("tallies")
    ).select(inline("tallies"))
