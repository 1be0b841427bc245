"""Data quality checks: source reconciliation, referential integrity, duplicates and late-arriving rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    struct,
    when,
)

from viewlake.functions.numbers import total
from viewlake.functions.payloads import cast_variant_strict, is_json_non_null
from viewlake.functions.times import to_calendar_date
from viewlake.operators.frames import create_df_from_values, union_all
from viewlake.operators.joins import find_duplicates, lookup
from viewlake.operators.ranking import latest_per_key
from viewlake.schemas import VARIANT, LONG, schema
from viewlake.scratch import materialize
from viewlake.sources.database import Database
from viewlake.sources.log import MESSAGE_ORDER_COLUMNS
from viewlake.vod.categories import category_ids
from viewlake.vod.dumps import parse_json_objects
from viewlake.vod.publish import TABLE_TOPICS

# Maps each table to a mutable column to compare and the expected type of its JSON field.
CHECKED_COLUMNS = {
    "watchings": ("watched_s", "bigint"),
    "users": ("country", "string"),
    "contents": ("title", "string"),
    "user_subscriptions": ("auto_renew", "boolean"),
}


def reconcile(
    messages: DataFrame,
    database: Database,
    checked_columns: Mapping[str, tuple[str, str]] = CHECKED_COLUMNS,
) -> DataFrame:
    """Compare each source row with its latest message and count matching, stale and unpublished rows per topic.

    ``log_only`` counts published rows that are no longer in the source table. The log is parsed once for all topics.
    """
    topics = [TABLE_TOPICS[table] for table in checked_columns]
    payload_schema = schema(
        id=LONG, **{column: VARIANT for column, _ in checked_columns.values()}
    )

    topic_values = []
    for topic, (column, sql_type) in zip(topics, checked_columns.values()):
        field = col("sent")[column]
        value = struct(
            is_json_non_null(field).alias("filled"),
            cast_variant_strict(field, sql_type).cast("string").alias("text"),
        )
        topic_values.append(when(col("topic") == topic, value))
    parsed_df = parse_json_objects(
        messages.filter(col("topic").isin(topics)), payload_schema
    ).select(
        "topic",
        "sent.id",
        *MESSAGE_ORDER_COLUMNS,
        coalesce(*topic_values).alias("copy"),
    )
    latest_df = latest_per_key(
        parsed_df.dropna(subset="id"), ["topic", "id"], MESSAGE_ORDER_COLUMNS
    )

    source_df = union_all(
        database.table(table).select(
            lit(TABLE_TOPICS[table]).alias("topic"),
            "id",
            struct(
                col(column).isNotNull().alias("filled"),
                col(column).cast("string").alias("text"),
            ).alias("original"),
        )
        for table, (column, _) in checked_columns.items()
    )
    source_value = col("original")
    log_value = col("copy")
    counts = (
        source_df.join(latest_df, ["topic", "id"], "full")
        .groupBy("topic")
        .agg(
            count(source_value).alias("source_rows"),
            count_if(source_value == log_value).alias("matching"),
            count_if(source_value != log_value).alias("stale"),
            count_if(log_value.isNull()).alias("never_sent"),
            count_if(source_value.isNull()).alias("log_only"),
        )
    )
    return (
        create_df_from_values(database.spark, lit(topics), "topic")
        .join(counts, "topic", "left")
        .fillna(0)
    )


def check_foreign_key(
    name: str, child_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Return a one-row summary of the ``child_keys`` that are null or missing from ``parent_keys``.

    Both inputs must have a single column, and ``parent_keys`` must be unique. Keys are aggregated before
    the join to avoid skew from hot or null keys.
    """
    key_counts = child_keys.toDF("value").groupBy("value").count()
    joined = key_counts.join(
        parent_keys.toDF("value").withColumn("found", lit(True)), "value", "left"
    )
    orphan_rows = when(col("value").isNotNull() & col("found").isNull(), col("count"))
    return joined.agg(
        lit(name).alias("reference_name"),
        total("count").alias("checked_rows"),
        total(when(col("value").isNull(), col("count"))).alias("null_rows"),
        total(orphan_rows).alias("orphan_rows"),
        count(orphan_rows).alias("orphan_values"),
        min_by("value", when(orphan_rows > 0, struct(-orphan_rows, "value"))).alias(
            "worst_value"
        ),
    )


def check_referential_integrity(database: Database) -> DataFrame:
    """Count the null and orphaned values of every foreign key between the VOD tables."""
    tables = {
        name: database.table(name)
        for name in ("watchings", "users", "contents", "user_subscriptions")
    }
    primary_keys = {name: df.select("id") for name, df in tables.items()}
    foreign_keys = (
        ("watchings", "user_id", primary_keys["users"]),
        ("watchings", "content_id", primary_keys["contents"]),
        ("user_subscriptions", "user_id", primary_keys["users"]),
        ("user_subscriptions", "previous_id", primary_keys["user_subscriptions"]),
        ("contents", "category_id", category_ids(database.table("category_category"))),
    )
    return union_all(
        check_foreign_key(
            f"vod_{table}.{column}", tables[table].select(column), parent_keys
        )
        for table, column, parent_keys in foreign_keys
    )


def find_duplicate_playbacks(watchings: DataFrame) -> DataFrame:
    """Return playbacks that duplicate the user, device, content and timestamp of the row with id ``original_id``."""
    key_columns = ("user_id", "device_id", "content_id", "created_at")
    identifiable_df = watchings.dropna(subset="created_at").dropna(
        how="all", subset=["user_id", "device_id"]
    )
    return find_duplicates(identifiable_df, key_columns).select(
        "id", "original_id", *key_columns, "watched_s"
    )


def late_playbacks(watchings: DataFrame) -> DataFrame:
    """Count each day's late-arriving playbacks, which a nightly snapshot can miss.

    Ids are assigned in insertion order, so a playback is late if its id exceeds the minimum id of any later day.
    """
    playback_days = watchings.select(
        "id", to_calendar_date("created_at").alias("watch_day")
    ).dropna()
    # Materialize the daily aggregate so Spark knows it is small enough to broadcast, avoiding a shuffle of playbacks.
    later_days_window = Window.orderBy(desc("watch_day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    min_later_id = F.min(F.min("id")).over(later_days_window)
    daily_cutoffs = materialize(
        playback_days.groupBy("watch_day").agg(min_later_id.alias("next_opening"))
    )
    return (
        lookup(playback_days, daily_cutoffs, ["watch_day"])
        .groupBy("watch_day")
        .agg(
            count("*").alias("playbacks"),
            count_if(col("id") > col("next_opening")).alias("late_playbacks"),
        )
        .withColumn("late_share", col("late_playbacks") / col("playbacks"))
    )
