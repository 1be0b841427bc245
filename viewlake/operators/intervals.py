"""Time interval operators that avoid a per-key cross join between intervals and points in time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    get,
    greatest,
    last_day,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from viewlake.functions.times import (
    to_calendar_date,
    hour_of,
    truncate_to_month,
    add_seconds,
    time_bucket_index,
)
from viewlake.operators.frames import union_all
from viewlake.operators.joins import lookup
from viewlake.scratch import materialize

# Events are sorted within time buckets of this length, so no single task sorts all events for a key.
_SLOT_SECONDS = 600


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, summing ``sum_cols``.

    Each key is sorted in a single task. For skewed keys, pre-aggregate the intervals that start in the same
    time bucket of length ``max_gap``, which limits each key to one interval per bucket.
    """
    key_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_opens", col(start_col) > previous_max_end + max_gap)
        .withColumn("_span", count_if("_opens").over(key_window))
        .groupBy(*keys, "_span")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_span")
    )


def join_aggregates_as_of(
    df: DataFrame,
    timeline: DataFrame,
    key: str,
    date_col: str,
    aggregates: dict[str, Column],
    last_days: int | None = None,
) -> DataFrame:
    """Add point-in-time aggregates over the key's ``timeline`` rows, up to and including each row's date.

    ``timeline`` must have at most one row per key and date. ``aggregates`` maps output names to aggregates of its
    columns, which are cumulative or, with ``last_days``, cover a rolling window. They are computed once per
    distinct (key, date), so the number of dates bounds the size of each window partition.
    """
    lookup_keys = (
        df.select(key, date_col).dropna().distinct().withColumn("_asked", lit(True))
    )
    frame_start = Window.unboundedPreceding if last_days is None else 1 - last_days
    as_of_window = (
        Window.partitionBy(key)
        .orderBy(unix_date(date_col))
        .rangeBetween(frame_start, Window.currentRow)
    )
    aggregated = union_all([timeline, lookup_keys]).select(
        key,
        date_col,
        "_asked",
        *(
            aggregate.over(as_of_window).alias(name)
            for name, aggregate in aggregates.items()
        ),
    )
    return lookup(df, aggregated.filter("_asked").drop("_asked"), [key, date_col])


def join_covering_interval(
    df: DataFrame, intervals: DataFrame, key: str, row_date: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the maximum ``choice`` among the key's intervals that contain ``row_date``.

    ``intervals`` has ``key``, ``first_day``, ``last_day`` (inclusive; null is open-ended) and ``choice``. Intervals
    are clipped to each month present in ``df`` and deduplicated, keeping the maximum choice. A month has at most
    496 distinct clipped intervals, which reduce to at most 31 disjoint segments, so each row is compared with
    only a few segments and matches at most one, regardless of how many intervals its key has.
    """
    months = df.agg(collect_set(truncate_to_month(row_date))).scalar()
    end_date = coalesce("last_day", lit("9999-12-31").cast("date"))
    monthly_intervals = (
        intervals.withColumn("_months", months)
        .withColumn(
            "_month",
            explode(
                F.filter(
                    "_months",
                    lambda month: month.between(
                        truncate_to_month("first_day"), end_date
                    ),
                )
            ),
        )
        .groupBy(
            key,
            "_month",
            greatest("first_day", "_month").alias("first_day"),
            date_add(least("last_day", last_day("_month")), 1).alias("next_day"),
        )
        .agg(F.max("choice").alias("choice"))
        .groupBy(key, "_month")
        .agg(collect_list(struct("choice", "first_day", "next_day")).alias("_cuts"))
    )
    boundaries = sort_array(array_union("_cuts.first_day", "_cuts.next_day"))
    segment_start = col("_from")
    covering_intervals = F.filter(
        "_cuts",
        lambda x: (x["first_day"] <= segment_start) & (segment_start < x["next_day"]),
    )
    # Spark's size estimates ignore exploded rows. Materialize so the segments are broadcast only if actually small.
    segments = materialize(
        monthly_intervals.withColumn("_edges", boundaries)
        .select("*", posexplode("_edges").alias("_place", "_from"))
        .withColumns(
            {
                "_until": get("_edges", col("_place") + 1),
                output_col: array_max(covering_intervals)["choice"],
            }
        )
        .select(key, "_month", "_from", "_until", output_col)
    )
    dated_df = df.withColumn("_day", row_date).withColumn(
        "_month", truncate_to_month("_day")
    )
    in_segment = (segment_start <= col("_day")) & (col("_day") < col("_until"))
    joined = lookup(
        dated_df, segments.dropna(subset=output_col), [key, "_month"], where=in_segment
    )
    return joined.drop("_day", "_month", "_from", "_until")


def count_events_in_window(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    start_col: str,
    time_col: str,
    seconds: int,
) -> DataFrame:
    """For each distinct row of ``anchors``, count its key's events in [``start_col``, ``start_col`` + ``seconds``).

    Adds ``events`` and ``first_event_at``. Running counts replace a range join: sum the events from the window
    start through the end of its last day, one day at a time, then subtract those from the window end to midnight.
    """
    window_end = add_seconds(start_col, seconds)
    anchor_struct = struct(*anchors.columns).alias("_start")
    anchor_days = anchors.withColumn(
        "_day",
        explode(sequence(to_calendar_date(start_col), to_calendar_date(window_end))),
    )
    start_probes = anchor_days.select(
        key,
        anchor_struct,
        greatest(start_col, col("_day").cast("timestamp_ntz")).alias(time_col),
    )
    end_probes = anchors.select(key, anchor_struct, window_end.alias(time_col))
    probes = start_probes.withColumn("_sign", lit(1)).unionByName(
        end_probes.withColumn("_sign", lit(-1))
    )

    event_count = F.sum(col("_sign") * col("events"))
    return (
        _with_rest_of_day_counts(probes, events, key, time_col)
        .groupBy("_start")
        .agg(
            event_count.alias("events"),
            when(event_count > 0, F.min("first_event_at")).alias("first_event_at"),
        )
        .select("_start.*", "events", "first_event_at")
    )


def _with_rest_of_day_counts(
    probes: DataFrame, events: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add ``events``, the key's event count from ``time_col`` until midnight, and ``first_event_at``.

    Counts accumulate in reverse time order, first within short time buckets and then across each day's buckets.
    """
    bucket_cols = {
        "_day": to_calendar_date(time_col),
        "_slot": time_bucket_index(col(time_col), _SLOT_SECONDS),
    }
    timeline = union_all(
        [probes, events.select(key, time_col, col(time_col).alias("_event_at"))]
    ).withColumns(bucket_cols)
    event_count = count("_event_at")
    min_event_time = F.min("_event_at")

    # The default window frame includes ties, so an event with the same timestamp as a probe is counted.
    bucket_window = Window.partitionBy(key, *bucket_cols).orderBy(desc(time_col))
    bucket_counts = timeline.withColumns(
        {
            "_near": event_count.over(bucket_window),
            "_first_near": min_event_time.over(bucket_window),
        }
    )
    later_buckets_window = (
        Window.partitionBy(key, "_day")
        .orderBy(desc("_slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_counts = timeline.groupBy(key, *bucket_cols).agg(
        F.sum(event_count).over(later_buckets_window).alias("_far"),
        F.min(min_event_time).over(later_buckets_window).alias("_first_far"),
    )
    return lookup(
        bucket_counts.filter(col("_event_at").isNull()),
        later_counts,
        [key, *bucket_cols],
    ).select(
        *probes.columns,
        (col("_near") + coalesce("_far", lit(0))).alias("events"),
        coalesce("_first_near", "_first_far").alias("first_event_at"),
    )


def daily_peak_concurrency(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Return ``day``, ``peak``, ``peak_at`` and ``spans`` for each day the non-empty [start, end) intervals overlap.

    Concurrency is a running sum of +1 and -1 deltas. It is computed within each hour in parallel, then
    accumulated across the hours of each day, and finally across days, with one row per day.
    """
    deltas = (
        intervals.select(posexplode(array(end_col, start_col)).alias("begun", "at"))
        .groupBy("at")
        .agg(F.sum("begun").alias("begun"), F.sum(2 * col("begun") - 1).alias("net"))
    )
    midnight = to_calendar_date("at").cast("timestamp_ntz")
    timestamp_deltas = deltas.withColumns(
        {
            "rise": col("net"),
            "rise_at": col("at"),
            "ended_at_midnight": when(col("at") == midnight, col("begun") - col("net")),
        }
    )
    daily_deltas = _aggregate_deltas(
        _aggregate_deltas(timestamp_deltas, hour_of("at")), to_calendar_date("at")
    )

    date_window = Window.orderBy("at")
    closing_count = F.sum("net").over(date_window)
    last_covered_day = when(
        closing_count > 0, date_sub(lead("at").over(date_window), 1)
    ).otherwise(col("at"))
    filled_days = daily_deltas.withColumns(
        {"closing": closing_count, "last_covered": last_covered_day}
    ).withColumn("day", explode(sequence("at", "last_covered")))

    has_deltas = col("day") == col("at")
    opening_count = col("closing") - when(has_deltas, col("net")).otherwise(0)
    is_peak_at_delta = has_deltas & (
        (col("rise") > 0) | col("ended_at_midnight").isNotNull()
    )
    added_count = when(
        has_deltas, col("begun") - coalesce("ended_at_midnight", lit(0))
    ).otherwise(0)
    return filled_days.select(
        "day",
        (opening_count + when(is_peak_at_delta, col("rise")).otherwise(0)).alias(
            "peak"
        ),
        when(is_peak_at_delta, col("rise_at"))
        .otherwise(col("day").cast("timestamp_ntz"))
        .alias("peak_at"),
        (opening_count + added_count).alias("spans"),
    ).filter(col("spans") > 0)


def _aggregate_deltas(deltas: DataFrame, time_bucket: Column) -> DataFrame:
    """Roll up deltas to one row per ``time_bucket``, with its net change and peak ``rise`` over its opening count."""
    bucket_window = Window.partitionBy("unit").orderBy("at")
    return (
        deltas.withColumn("unit", time_bucket)
        .withColumn("rise", F.sum("net").over(bucket_window) - col("net") + col("rise"))
        .groupBy(col("unit").alias("at"))
        .agg(
            min_by("rise_at", struct(-col("rise"), "rise_at")).alias("rise_at"),
            F.max("rise").alias("rise"),
            *(
                F.sum(name).alias(name)
                for name in ("begun", "net", "ended_at_midnight")
            ),
        )
    )
