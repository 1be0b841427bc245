"""Date spines that give reports a row for every day, month or window, and date range filters."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
)

from viewlake.functions.times import timestamp_ntz_literal
from viewlake.operators.frames import create_df_from_values

# Half-open interval: [start, end).
DateRange = tuple[date, date]


def _steps(start_date: date, end_date: date, step: str) -> Column:
    if end_date < start_date:
        return array().cast("array<date>")
    return sequence(lit(start_date), lit(end_date), expr(f"INTERVAL {step}"))


def date_sequence(start_date: date, end_date: date) -> Column:
    """Return an array of the dates from ``start_date`` to ``end_date``, inclusive."""
    return _steps(start_date, end_date, "1 DAY")


def days(
    spark: SparkSession, start_date: date, end_date: date, column_name: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    return create_df_from_values(
        spark, date_sequence(start_date, end_date), column_name
    )


def explode_days_around(day: Column | str, before: int = 0, after: int = 0) -> Column:
    """Explode ``day`` into one row per date from ``before`` days earlier to ``after`` days later."""
    return explode(sequence(date_sub(day, before), date_add(day, after)))


def generate_months(
    spark: SparkSession, start_date: date, end_date: date, column_name: str = "month"
) -> DataFrame:
    """Return the first day of each month, from the month of ``start_date`` through the month of ``end_date``."""
    return create_df_from_values(
        spark, _steps(start_date.replace(day=1), end_date, "1 MONTH"), column_name
    )


def next_month(month: date) -> date:
    """Return the first day of the following month."""
    return (month.replace(day=1) + timedelta(days=31)).replace(day=1)


def windows(
    spark: SparkSession, start_date: date, end_date: date, window_days: int
) -> DataFrame:
    """Return the ``window_start`` of each ``window_days``-day tumbling window from ``start_date`` to ``end_date``."""
    return create_df_from_values(
        spark, _steps(start_date, end_date, f"{window_days:d} DAY"), "window_start"
    )


def merge_date_ranges(date_ranges: Iterable[DateRange]) -> list[DateRange]:
    """Merge overlapping and adjacent date ranges and return them in sorted order."""
    merged: list[DateRange] = []
    for start, end in sorted(date_ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def in_date_ranges(timestamp: Column, date_ranges: Iterable[DateRange]) -> Column:
    """Return whether ``timestamp`` falls in any [start, end) range in ``date_ranges``.

    Overlapping and adjacent ranges are merged. The predicate uses simple comparisons, so it can be
    pushed down to Parquet and JDBC.
    """
    predicates = (
        (timestamp >= timestamp_ntz_literal(start))
        & (timestamp < timestamp_ntz_literal(end))
        for start, end in merge_date_ranges(date_ranges)
    )
    return reduce(or_, predicates, lit(False))


def fill_missing_days(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    calendar: Column,
) -> DataFrame:
    """Return a row per key for each date in the ``calendar`` array, filling missing ``value_col`` values with 0.

    ``daily`` must have at most one row per key and day, so the size of a key's series is bounded by the calendar.
    """
    series = daily.groupBy(*keys).agg(
        map_from_entries(collect_list(struct(date_col, value_col))).alias("_series")
    )
    return series.withColumn(date_col, explode(calendar)).select(
        *keys,
        date_col,
        coalesce(col("_series")[col(date_col)], lit(0)).alias(value_col),
    )
