"""Denormalized data marts for analysts: playback facts, account overviews and content reactions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from viewlake import files
from viewlake.functions.numbers import MONEY_TYPE, clamp_non_negative
from viewlake.functions.text import device_label, place_name
from viewlake.functions.times import (
    to_calendar_date,
    format_year_month,
    timestamp_ntz_literal,
)
from viewlake.operators.intervals import join_covering_interval
from viewlake.operators.joins import lookup
from viewlake.runs import report
from viewlake.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP_NTZ, schema
from viewlake.sinks.table import Table, WriteMetrics
from viewlake.sources.database import Database
from viewlake.vod.audience import select_titles
from viewlake.vod.dumps import parse_json_objects
from viewlake.vod.subscriptions import filter_effective_terms

PROFILES_TOPIC = "vod-profiles"
LIKES_TOPIC = "vod-user-like"
FAVOURITES_TOPIC = "vod-user-fav"

_WATCH_FACT_SCHEMA = schema(
    schema(
        id=LONG,
        user_id=LONG,
        content_id=LONG,
        created_at=TIMESTAMP_NTZ,
        period=STRING,
        watched_s=INT,
    ),
    schema(
        program_id=LONG,
        kind=STRING,
        is_premium=BOOLEAN,
        country=STRING,
        device_category_fr=STRING,
    ),
    schema(term_id=LONG, subscription_id=LONG),
)


def watch_fact(
    watchings: DataFrame, contents: DataFrame, users: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return exactly one row per playback, enriched with its content, viewer country, device label and active term.

    If several subscription terms cover the playback date, the one with the latest start date is used.
    """
    content_columns = ("program_id", "kind", "is_premium")
    content_dim = contents.select(col("id").alias("content_id"), *content_columns)
    user_countries = users.select(
        col("id").alias("user_id"), place_name("country").alias("country")
    )
    term_intervals = filter_effective_terms(terms).select(
        "user_id",
        col("start_date").alias("first_day"),
        col("end_date").alias("last_day"),
        struct("start_date", "id", "subscription_id").alias("choice"),
    )
    return (
        join_covering_interval(
            watchings, term_intervals, "user_id", to_calendar_date("created_at"), "term"
        )
        .transform(lookup, user_countries, ["user_id"])
        .transform(lookup, content_dim, ["content_id"])
        .select(
            "id",
            "user_id",
            "content_id",
            "created_at",
            format_year_month("created_at").alias("period"),
            clamp_non_negative("watched_s").alias("watched_s"),
            *content_columns,
            "country",
            device_label("device_type").alias("device_category_fr"),
            col("term.id").alias("term_id"),
            "term.subscription_id",
        )
    )


def watch_fact_table(spark: SparkSession, path: str) -> Table:
    """Return the playback fact table, partitioned by month."""
    return Table(spark, path, _WATCH_FACT_SCHEMA, ("period",))


def build_watch_fact(
    database: Database, path: str, since: date | None = None
) -> WriteMetrics:
    """Overwrite the whole fact table or, if ``since`` is given, only the partitions from that month onward."""
    watchings, *dimensions = map(
        database.table, ("watchings", "contents", "users", "user_subscriptions")
    )
    table = watch_fact_table(database.spark, path)
    overwrite_paths = [path]
    if since:
        watchings = watchings.filter(
            col("created_at") >= timestamp_ntz_literal(since.replace(day=1))
        )
        months = (
            name.removeprefix("period=")
            for name in files.list_child_names(database.spark, path)
        )
        overwrite_paths = [
            table.folder(month)
            for month in months
            if month[0].isdigit() and month >= f"{since:%Y-%m}"
        ]
    return report(
        "build_watch_fact",
        table.replace_partitions(watch_fact(watchings, *dimensions), overwrite_paths),
    )


def account_overview(
    users: DataFrame, watchings: DataFrame, terms: DataFrame, messages: DataFrame
) -> DataFrame:
    """Summarize each account's profiles, viewing and spending. Inputs are aggregated per account before joining."""
    profile_counts = (
        parse_json_objects(
            messages.filter(col("topic") == PROFILES_TOPIC),
            schema(id=LONG, user_id=LONG),
        )
        .groupBy("sent.user_id")
        .agg(count_distinct("sent.id").alias("profiles"))
    )
    top_content_order = when(
        col("content_id").isNotNull(), struct(-col("watchings"), "content_id")
    )
    viewing_stats = (
        watchings.groupBy("user_id", "content_id")
        .agg(
            count("*").alias("watchings"),
            F.sum(clamp_non_negative("watched_s")).alias("watched_s"),
            F.max("created_at").alias("last_watched_at"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("watchings").alias("watchings"),
            F.sum("watched_s").alias("watched_s"),
            F.max("last_watched_at").alias("last_watched_at"),
            min_by("content_id", top_content_order).alias("top_content_id"),
        )
    )
    spending_stats = terms.groupBy("user_id").agg(
        count("*").alias("terms"), F.sum("amount").alias("net_amount")
    )
    return (
        users.select(col("id").alias("user_id"))
        .join(profile_counts, "user_id", "left")
        .join(viewing_stats, "user_id", "left")
        .join(spending_stats, "user_id", "left")
        .fillna(0, subset=["profiles", "watchings", "watched_s", "terms"])
        .withColumn("net_amount", coalesce("net_amount", lit(0)).cast(MONEY_TYPE))
    )


def content_reactions(
    messages: DataFrame, contents: DataFrame, watchings: DataFrame
) -> DataFrame:
    """Count the users who liked each content item, favourited it, did both, or liked and watched it."""
    key_columns = ["content_id", "user_id"]
    reactions = parse_json_objects(
        messages.filter(col("topic").isin(LIKES_TOPIC, FAVOURITES_TOPIC)),
        schema(content_id=LONG, user_id=LONG),
    )
    reaction_flags = (
        reactions.select("sent.content_id", "sent.user_id", "topic")
        .dropna()
        .groupBy(*key_columns)
        .agg(
            bool_or(col("topic") == LIKES_TOPIC).alias("likes"),
            bool_or(col("topic") == FAVOURITES_TOPIC).alias("favours"),
        )
    )
    watched_pairs = (
        watchings.select(*key_columns).distinct().withColumn("watched", lit(True))
    )
    counts = (
        reaction_flags.join(watched_pairs, key_columns, "left")
        .groupBy("content_id")
        .agg(
            count_if("likes").alias("likes"),
            count_if("favours").alias("favourites"),
            count_if(col("likes") & col("favours")).alias("liked_and_favourite"),
            count_if(col("likes") & col("watched")).alias("likes_by_viewers"),
        )
    )
    return select_titles(contents).join(counts, "content_id", "right")
