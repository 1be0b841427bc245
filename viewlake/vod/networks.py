"""Graph analytics on playbacks: content co-occurrence, content transitions and accounts that share devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, nullif, when

from viewlake.operators.cooccurrence import top_cooccurring_items
from viewlake.operators.graphs import connected_components, page_rank
from viewlake.operators.joins import lookup
from viewlake.operators.ordered import with_previous_row
from viewlake.scratch import materialize

DAMPING = 0.85
PAGE_RANK_ITERATIONS = 20


def also_watched(watchings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` related items per content item by shared viewers; ``overlap`` is their Jaccard index."""
    user_items = watchings.select(
        col("user_id").alias("owner"), col("content_id").alias("item")
    )
    union_size = col("item_owners") + col("partner_owners") - col("shared")
    return top_cooccurring_items(user_items.dropna().distinct(), k).select(
        col("item").alias("content_id"),
        "rank",
        col("partner").alias("other_content_id"),
        col("shared").alias("shared_viewers"),
        (col("shared") / union_size).alias("overlap"),
    )


def count_content_transitions(watchings: DataFrame) -> DataFrame:
    """Count how often viewers play content ``dst`` immediately after content ``src``, as the edge ``weight``.

    ``src`` is null for a viewer's first playback and for consecutive playbacks of the same content.
    """
    playbacks = watchings.select("id", "user_id", "content_id", "created_at").dropna()
    with_previous = with_previous_row(
        playbacks, ["user_id"], ["created_at", "id"], ["content_id"]
    )
    return with_previous.groupBy(
        nullif("previous.content_id", "content_id").alias("src"),
        col("content_id").alias("dst"),
    ).agg(count("*").alias("weight"))


def content_page_rank(
    watchings: DataFrame,
    damping: float = DAMPING,
    iterations: int = PAGE_RANK_ITERATIONS,
) -> DataFrame:
    """Compute PageRank on the content transition graph, with each node's weighted in-degree as ``arrivals``."""
    transitions = materialize(count_content_transitions(watchings))
    in_degrees = transitions.groupBy(col("dst").alias("node")).agg(
        F.sum(when(col("src").isNotNull(), col("weight")).otherwise(0)).alias(
            "arrivals"
        )
    )
    scores = page_rank(
        in_degrees.select("node"), transitions.dropna(subset="src"), damping, iterations
    )
    return scores.join(in_degrees, "node").withColumnRenamed("node", "content_id")


def group_accounts_by_device(watchings: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared devices and return each account's group and its size.

    Accounts are linked to each device's minimum ``user_id`` rather than pairwise, so a device with
    n accounts adds n edges instead of n^2.
    """
    user_devices = materialize(
        watchings.select("user_id", "device_id").dropna(subset="user_id").distinct()
    )
    devices = (
        user_devices.dropna(subset="device_id")
        .groupBy("device_id")
        .agg(F.min("user_id").alias("lowest_user"))
    )
    user_devices = materialize(lookup(user_devices, devices, ["device_id"]))
    components = connected_components(
        user_devices.select(
            col("user_id").alias("src"), col("lowest_user").alias("dst")
        )
    )

    # Count each device once, under its minimum user_id; all of a device's accounts are in the same component.
    accounts = materialize(
        user_devices.groupBy("user_id")
        .agg(count_if(col("user_id") == col("lowest_user")).alias("devices"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    groups = accounts.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_users"),
        F.sum("devices").alias("group_devices"),
    )
    return lookup(accounts, groups, ["component"]).drop("component", "devices")
