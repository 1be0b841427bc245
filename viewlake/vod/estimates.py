"""Approximate audience metrics from sketches: a single pass, fixed memory per group, and no shuffle by viewer."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from viewlake.functions.text import DEVICE_LABELS, OTHER_DEVICE_LABEL, device_label
from viewlake.functions.times import truncate_to_month, format_year_month
from viewlake.operators.joins import lookup
from viewlake.sinks.table import overwrite_and_read

ALL_PERIODS = "all"
QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}

# Both the HLL and theta sketches have a standard error of about 1% at these sizes.
_HLL_LG_CONFIG_K = 13
_THETA_LG_NOM_ENTRIES = 13
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000


def program_sketches(watchings: DataFrame, contents: DataFrame) -> DataFrame:
    """Return the playback count and a HyperLogLog sketch of viewers per program and month, excluding anonymous ones."""
    programs = contents.select(col("id").alias("content_id"), "program_id").dropna()
    return (
        lookup(
            watchings.dropna(subset=["user_id", "created_at"]),
            programs,
            ["content_id"],
            "inner",
        )
        .groupBy("program_id", truncate_to_month("created_at").alias("month"))
        .agg(
            count("*").alias("watchings"),
            hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .select(
            "program_id",
            format_year_month("month").alias("period"),
            "watchings",
            "sketch",
        )
    )


def reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate each program's distinct viewers per month, and overall from the union of its monthly sketches."""
    overall = sketches.groupBy("program_id").agg(
        lit(ALL_PERIODS).alias("period"),
        F.sum("watchings").alias("watchings"),
        hll_union_agg("sketch"),
    )
    return sketches.union(overall).select(
        "program_id",
        "period",
        "watchings",
        hll_sketch_estimate("sketch").alias("viewers"),
    )


def program_reach(
    watchings: DataFrame, contents: DataFrame, sketch_path: str
) -> DataFrame:
    """Write the monthly sketches to ``sketch_path`` and estimate reach from the stored sketches."""
    return reach_from_sketches(
        overwrite_and_read(program_sketches(watchings, contents), sketch_path)
    )


def watch_time_quantiles(watchings: DataFrame, contents: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of seconds watched per content kind and device label."""
    content_kinds = contents.select(col("id").alias("content_id"), "kind")
    valid_playbacks = watchings.filter(col("watched_s") >= 0).withColumn(
        "device_category_fr", device_label("device_type")
    )
    quantiles = percentile_approx(
        "watched_s", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lookup(valid_playbacks, content_kinds, ["content_id"])
        .groupBy("kind", "device_category_fr")
        .agg(
            count("*").alias("watchings"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def device_overlap(watchings: DataFrame) -> DataFrame:
    """Estimate the union and intersection of viewers per month and pair of device labels, using theta sketches."""
    sketches = (
        watchings.dropna(subset=["user_id", "created_at"])
        .groupBy(
            truncate_to_month("created_at").alias("month"),
            device_label("device_type").alias("label"),
        )
        .agg(theta_sketch_agg("user_id", _THETA_LG_NOM_ENTRIES).alias("sketch"))
        .groupBy("month")
        .agg(
            map_from_entries(collect_list(struct("label", "sketch"))).alias("sketches")
        )
    )

    def estimate_overlap(label_a: str, label_b: str) -> Column:
        sketch_a = col("sketches")[label_a]
        sketch_b = col("sketches")[label_b]
        union_size = theta_sketch_estimate(
            theta_union(sketch_a, sketch_b, _THETA_LG_NOM_ENTRIES)
        )
        intersection_size = least(
            theta_sketch_estimate(theta_intersection(sketch_a, sketch_b)), union_size
        )
        return struct(
            lit(label_a).alias("label_a"),
            lit(label_b).alias("label_b"),
            union_size.alias("either_viewers"),
            intersection_size.alias("both_viewers"),
        )

    overlaps = array(
        *(
            estimate_overlap(a, b)
            for a, b in combinations(
                sorted([*DEVICE_LABELS.values(), OTHER_DEVICE_LABEL]), 2
            )
        )
    )
    return sketches.select(
        format_year_month("month").alias("period"), inline(overlaps)
    ).dropna(subset="either_viewers")
