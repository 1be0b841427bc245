"""Named queries on the message logs. Each takes a Spark session and the input data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewlake.feeds import WEB_TOPIC
from viewlake.logs import offsets, replays
from viewlake.operators.frames import union_all
from viewlake.scratch import new_scratch_path
from viewlake.sources.log import stored_log
from viewlake.sources.tables import read_table


def _read_web_and_vod_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        read_table(spark, data_dir, f"{name}_log").withColumn("log_name", lit(name))
        for name in ("web", "vod")
    )


def log_resume_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the next slice of each web log partition, starting from the saved offsets, and advance the offsets."""
    messages = stored_log(spark, data_dir, "web_log").read([WEB_TOPIC])
    saved_offsets = read_table(spark, data_dir, "saved_offsets")
    return offsets.copy_next_slice(
        messages, saved_offsets, new_scratch_path(spark, "log-slices")
    ).drop("topic")


def log_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer lag of each log partition and whether its saved offset is still valid."""
    return offsets.consumer_lag(
        _read_web_and_vod_logs(spark, data_dir),
        read_table(spark, data_dir, "saved_offsets"),
    )


def log_lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps in the logs, which ingestion skips silently."""
    return offsets.find_offset_gaps(_read_web_and_vod_logs(spark, data_dir))


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics per topic on duplicate deliveries and messages missing a key or value."""
    return replays.audit_deliveries(_read_web_and_vod_logs(spark, data_dir))
