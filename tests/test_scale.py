"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support import list_data_files, get_physical_plan, session_settings
from viewlake.operators.calendars import in_date_ranges
from viewlake.operators.cooccurrence import top_cooccurring_items
from viewlake.operators.joins import lookup
from viewlake.sinks.table import Table
from viewlake.sources.tables import read_table
from viewlake.web import queries as web

SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on key 0, lowering size thresholds so Spark treats it as large."""
    with session_settings(spark, SMALL_PARTITION_CONF):
        yield spark.range(600_000, numPartitions=8).withColumn(
            "key", expr("IF(id % 3 = 0, 0, id % 1000)")
        )


def test_skew_join_optimization_applies_between_two_aggregations(skewed):
    key_counts_df = skewed.groupBy("key").count()
    result_df = (
        lookup(skewed, key_counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum(col("id") / col("count")))
    )
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    df = skewed.withColumn("key", col("key") % 2)
    Table(spark, str(tmp_path), df.schema, ("key",)).replace(df)
    assert len(list_data_files(tmp_path / "key=0")) > 4


def test_silver_deduplicates_before_shuffle_and_prunes_unused_columns(spark, data_root):
    plan = get_physical_plan(web.silver_top_countries(spark, f"{data_root}/sf0.001"))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
    )
    assert "pageTitle" not in plan
    assert "bounceRate" not in plan


def test_date_range_filter_is_pushed_down_to_scan(spark, data_root):
    date_ranges = [(date(2026, 1, day), date(2026, 1, day + 1)) for day in (1, 2, 3)]
    watchings_df = read_table(spark, f"{data_root}/sf0.001", "vod_watchings")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            watchings_df.filter(in_date_ranges(col("created_at"), date_ranges))
        )
    assert (
        "GreaterThanOrEqual(created_at,2026-01-01T00:00), LessThan(created_at,2026-01-04T00:00)"
        in plan
    )


def test_cooccurrence_shuffles_once_by_owner_and_casts_baskets_to_int_arrays(spark):
    owner_items_df = spark.range(600).select(
        (col("id") % 100).alias("owner"), (col("id") % 37).alias("item")
    )
    result_df = top_cooccurring_items(owner_items_df, 3)
    result_df.collect()
    plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert plan.count("- Exchange hashpartitioning(owner") == 1
    assert "as array<int>" in plan
