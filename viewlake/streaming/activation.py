"""Subscription activation: join the purchase and playback streams to find subscriptions used within a day.

Either side may arrive first and arbitrarily late, so both are persisted. Each batch recomputes the counts for
its new purchases and for existing purchases that its playbacks could match, so replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from viewlake.functions.times import to_calendar_date
from viewlake.operators.calendars import explode_days_around
from viewlake.operators.intervals import count_events_in_window
from viewlake.operators.joins import lookup
from viewlake.schemas import LONG, TIMESTAMP_NTZ, schema
from viewlake.scratch import materialized
from viewlake.sinks.buffered import latest_batch_strategy
from viewlake.streaming.dated_table import (
    DEFAULT_GRAIN,
    DatePartitionedState,
    DatePartitionedTable,
)
from viewlake.streaming.runner import run_stream, with_cached_batch

_SECONDS_PER_DAY = 24 * 3600

_PLAYBACKS_SCHEMA = schema(id=LONG, user_id=LONG, created_at=TIMESTAMP_NTZ)
_PURCHASES_SCHEMA = schema(term_id=LONG, user_id=LONG, purchased_at=TIMESTAMP_NTZ)
_ACTIVATION_SCHEMA = schema(
    _PURCHASES_SCHEMA, watchings=LONG, first_watched_at=TIMESTAMP_NTZ
)


def follow_activation(
    terms: DataFrame,
    watchings: DataFrame,
    location: str,
    *,
    grain: str = DEFAULT_GRAIN,
    every: int | None = None,
) -> DataFrame:
    """Maintain the count of the buyer's playbacks in the 24 hours after each first purchase."""
    playbacks_table = DatePartitionedTable(
        watchings.sparkSession,
        location,
        "playbacks",
        _PLAYBACKS_SCHEMA,
        "created_at",
        grain,
    )
    activation_state = DatePartitionedState(
        DatePartitionedTable(
            watchings.sparkSession,
            location,
            "activation",
            _ACTIVATION_SCHEMA,
            "purchased_at",
            grain,
        ),
        latest_batch_strategy(["term_id"]),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_playbacks_df = batch_df.filter(~col("is_purchase"))
        new_purchases_df = (
            batch_df.filter("is_purchase")
            .drop("is_purchase")
            .toDF(*_PURCHASES_SCHEMA.names)
        )
        playbacks_table.append(new_playbacks_df)

        affected_df = _read_user_days(
            activation_state,
            "purchased_at",
            _explode_user_days(new_playbacks_df, "created_at", before=1),
        )
        with materialized(
            new_purchases_df.unionByName(
                affected_df.select(*_PURCHASES_SCHEMA.names)
            ).distinct()
        ) as purchases_df:
            # Deduplicate, since a retried batch may have appended its playbacks twice.
            candidates_df = _read_user_days(
                playbacks_table,
                "created_at",
                _explode_user_days(purchases_df, "purchased_at", after=1),
            ).distinct()
            counts_df = count_events_in_window(
                purchases_df,
                candidates_df,
                "user_id",
                "purchased_at",
                "created_at",
                _SECONDS_PER_DAY,
            )
            activation_state.add(counts_df.toDF(*_ACTIVATION_SCHEMA.names), batch_id)

    first_terms_df = terms.filter(col("previous_id").isNull())
    events_df = _tag_events(first_terms_df, is_purchase=True).unionByName(
        _tag_events(watchings, is_purchase=False)
    )
    run_stream(
        events_df, f"{location}/checkpoint", with_cached_batch(process_batch), every
    )
    return activation_state.finish()


def _tag_events(df: DataFrame, is_purchase: bool) -> DataFrame:
    return (
        df.select(*_PLAYBACKS_SCHEMA.names)
        .dropna()
        .withColumn("is_purchase", lit(is_purchase))
    )


def _explode_user_days(
    df: DataFrame, time_col: str, before: int = 0, after: int = 0
) -> DataFrame:
    return df.select(
        "user_id",
        explode_days_around(to_calendar_date(time_col), before, after).alias("day"),
    )


def _read_user_days(
    table: DatePartitionedTable | DatePartitionedState,
    time_col: str,
    user_days_df: DataFrame,
) -> DataFrame:
    """Read the rows whose user and ``time_col`` date appear in ``user_days_df``."""
    stored_df = table.read_around(user_days_df).withColumn(
        "day", to_calendar_date(time_col)
    )
    return lookup(stored_df, user_days_df.distinct(), ["user_id", "day"], "semi").drop(
        "day"
    )
