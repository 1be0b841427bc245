"""The category hierarchy, in which a category may have several parents and links may form cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, lit

from viewlake.functions.numbers import clamp_non_negative, total
from viewlake.operators.frames import union_all
from viewlake.operators.graphs import transitive_closure
from viewlake.operators.joins import lookup
from viewlake.scratch import materialize


def category_ids(links: DataFrame) -> DataFrame:
    """Return each distinct ``category_id`` that appears as a child or a parent."""
    return (
        links.select(explode(array("child_id", "parent_id")).alias("category_id"))
        .dropna()
        .distinct()
    )


def _find_ancestors(links: DataFrame, categories: DataFrame) -> DataFrame:
    closure = transitive_closure(
        links.select(col("child_id").alias("src"), col("parent_id").alias("dst"))
    )
    self_links = categories.select(
        "category_id", col("category_id").alias("ancestor_id"), lit(0).alias("depth")
    )
    return self_links.union(closure)


def build_closure_table(links: DataFrame) -> DataFrame:
    """Pair each category with itself and all its ancestors, with the depth and whether the ancestor is a root."""
    children = links.filter(col("child_id") != col("parent_id")).select(
        col("child_id").alias("ancestor_id")
    )
    non_roots = children.distinct().withColumn("is_top", lit(False))
    return lookup(
        _find_ancestors(links, category_ids(links)), non_roots, ["ancestor_id"]
    ).fillna({"is_top": True})


def watch_rollup(
    links: DataFrame, contents: DataFrame, watchings: DataFrame
) -> DataFrame:
    """Roll up content items, playbacks, viewers and watch time by category, without double counting across paths.

    Playbacks are pre-aggregated by direct category and viewer, so only those totals fan out to the ancestors.
    """
    content_categories = contents.select(
        col("id").alias("content_id"), "category_id"
    ).dropna()
    categories = (
        category_ids(links).union(content_categories.select("category_id")).distinct()
    )
    ancestors = materialize(_find_ancestors(links, categories).drop("depth"))

    viewer_totals = (
        lookup(watchings, content_categories, ["content_id"], "inner")
        .groupBy("category_id", "user_id")
        .agg(
            count("*").alias("watchings"),
            F.sum(clamp_non_negative("watched_s")).alias("watched_s"),
        )
    )
    content_counts = content_categories.groupBy("category_id").agg(
        count("*").alias("contents")
    )
    return (
        lookup(
            union_all([viewer_totals, content_counts, categories]),
            ancestors,
            ["category_id"],
            "inner",
        )
        .groupBy(col("ancestor_id").alias("category_id"))
        .agg(
            total("contents").alias("contents"),
            total("watchings").alias("watchings"),
            count_distinct("user_id").alias("viewers"),
            total("watched_s").alias("watched_s"),
        )
    )
