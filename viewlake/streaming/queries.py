"""Named streaming queries. Each takes a Spark session and the input data directory.

Each query streams all available input, writes to a new location in the shared checkpoint
directory, and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from viewlake.feeds import AS_OF
from viewlake.schemas import WEB_REPORT_LINE_SCHEMA
from viewlake.scratch import new_scratch_path
from viewlake.sources.log import stored_log
from viewlake.sources.tables import read_table, stream_table
from viewlake.streaming import (
    activation,
    audience,
    current_state,
    landing,
    sessions,
    web_feed,
)
from viewlake.vod import bronze as vod_bronze
from viewlake.web import bronze as web_bronze


def web_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each web message into bronze exactly once, parsed into the seventeen web fields."""
    location = new_scratch_path(spark, "web-ingest")
    log = stored_log(spark, data_dir, "web_log")
    landing.ingest_web(log, f"{location}/bronze", f"{location}/checkpoint", AS_OF)
    return web_bronze.bronze_table(spark, f"{location}/bronze").read()


def vod_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each message of the ten VOD topics exactly once, as raw JSON, into its table's bronze partition."""
    location = new_scratch_path(spark, "vod-ingest")
    log = stored_log(spark, data_dir, "vod_log")
    landing.ingest_vod(log, f"{location}/bronze", f"{location}/checkpoint", AS_OF)
    return vod_bronze.bronze_table(spark, f"{location}/bronze").read()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain silver directly from the web log, without waiting for a rebuild from bronze."""
    log = stored_log(spark, data_dir, "web_log")
    return web_feed.follow_silver(log, new_scratch_path(spark, "upsert"), AS_OF).select(
        *WEB_REPORT_LINE_SCHEMA.names
    )


def stream_report_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the web feed's messages and bytes per hour and report type."""
    return web_feed.monitor_volume(
        stored_log(spark, data_dir, "web_log"), new_scratch_path(spark, "volume")
    )


def stream_feed_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect web feed outages: gaps of more than ten minutes between consecutive messages."""
    return web_feed.monitor_silences(
        stored_log(spark, data_dir, "web_log"), new_scratch_path(spark, "silences")
    )


def vod_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the VOD database: return the latest message and version count for each dumped row."""
    log = stored_log(spark, data_dir, "vod_log")
    return current_state.follow_current_state(
        log, new_scratch_path(spark, "current-state")
    )


def stream_program_daily_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily playbacks and seconds watched per program."""
    watchings_df = stream_table(spark, data_dir, "vod_watchings")
    contents_df = read_table(spark, data_dir, "vod_contents")
    location = new_scratch_path(spark, "program-audience")
    return audience.follow_program_audience(watchings_df, contents_df, location)


def stream_trending_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten contents for the seven-day window ending on each date."""
    watchings_df = stream_table(spark, data_dir, "vod_watchings")
    return audience.follow_trending(watchings_df, new_scratch_path(spark, "trending"))


def stream_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each viewer's playbacks across devices, with a maximum inactivity gap of 30 minutes."""
    watchings_df = stream_table(spark, data_dir, "vod_watchings")
    return sessions.follow_sessions(watchings_df, new_scratch_path(spark, "sessions"))


def stream_subscription_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether, and how soon, new subscribers watch anything in their first 24 hours."""
    terms_df = stream_table(spark, data_dir, "vod_user_subscriptions")
    watchings_df = stream_table(spark, data_dir, "vod_watchings")
    location = new_scratch_path(spark, "activation")
    return activation.follow_activation(terms_df, watchings_df, location)
