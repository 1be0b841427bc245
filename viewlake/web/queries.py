"""Named queries for the web pipeline. Each takes a SparkSession and the input table directory.

Queries that run a job write to a new path under the shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from viewlake.feeds import AS_OF, WEB_TOPIC
from viewlake.schemas import WEB_REPORT_LINE_SCHEMA
from viewlake.scratch import new_scratch_path
from viewlake.sinks.table import overwrite_and_read
from viewlake.sources.log import (
    BRONZE_MESSAGE_ID_COLUMNS,
    FileLog,
    stored_log,
    with_ingestion_time,
)
from viewlake.sources.tables import read_table, read_tables
from viewlake.web import (
    bronze,
    cleaning,
    history,
    poll_reports,
    polls,
    quality,
    silver,
    silver_audits,
    silver_reports,
    traffic,
)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_log(spark, data_dir, "web_log").read([WEB_TOPIC])


def _build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.to_silver(read_table(spark, data_dir, "web_bronze"))


def _build_history_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_silver(
        history.to_named_columns(read_table(spark, data_dir, "history_rows"))
    )


def web_report_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the polled report rows as JSON messages and return the log contents parsed into columns."""
    output_path = new_scratch_path(spark, "web-publish")
    log = FileLog(spark, f"{output_path}/log")
    polls.publish_polls(read_table(spark, data_dir, "report_rows"), log, output_path)
    return polls.unpack_messages(log.read([WEB_TOPIC]))


def report_poll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each polling cycle: reports sent, withheld or empty, and the corresponding row counts."""
    return polls.summarize_polls(
        polls.classify_responses(read_table(spark, data_dir, "report_rows"))
    )


def report_metric_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which metrics have values that cannot be parsed as numbers, and how often."""
    return poll_reports.metric_audit(read_table(spark, data_dir, "report_rows"))


def report_content_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time spent, engaged sessions and scrolling per page and day, as of the day's last poll."""
    return poll_reports.content_engagement(read_table(spark, data_dir, "report_rows"))


def report_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily audience share by operating system and browser."""
    return poll_reports.platform_share(read_table(spark, data_dir, "report_rows"))


def report_page_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hourly page views from the deltas between cumulative daily totals."""
    return poll_reports.page_view_growth(read_table(spark, data_dir, "report_rows"))


def web_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine web messages that are malformed, lack a known report type or have metrics of the wrong type."""
    return quality.quarantine(
        _read_messages(spark, data_dir), new_scratch_path(spark, "web-quarantine")
    ).drop("msg_timestamp")


def web_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between messages and bronze: fields sent but dropped, or declared but never sent."""
    return quality.field_coverage(_read_messages(spark, data_dir))


def approx_frequent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent page paths in bronze using a frequent-items sketch."""
    return quality.find_frequent_pages(read_table(spark, data_dir, "web_bronze"))


def bronze_replay_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze, keeping the first ingested copy of each message and counting its copies."""
    compacted = bronze.compact(
        read_table(spark, data_dir, "web_bronze"), new_scratch_path(spark, "web-bronze")
    )
    ingestion_columns = ("ingested_at", "report_type", "year", "month", "day")
    return compacted.select(
        *BRONZE_MESSAGE_ID_COLUMNS, *ingestion_columns, "copies", "last_ingested_at"
    )


def bronze_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the partitioned bronze table, read it back and return per-partition statistics."""
    table = bronze.bronze_table(spark, new_scratch_path(spark, "web-bronze"))
    table.replace(read_table(spark, data_dir, "web_bronze"))
    return bronze.partition_inventory(table.read())


def bronze_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ingestion latency: the time from sending a message to ingesting it into bronze."""
    return bronze.landing_delay(read_table(spark, data_dir, "web_bronze"))


def web_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and validate silver: one cleaned, enriched row per report line, from its latest message."""
    table = silver.silver_table(spark, new_scratch_path(spark, "web-silver"))
    silver.build_silver(read_table(spark, data_dir, "web_bronze"), table, AS_OF)
    return table.read().drop("transformed_at")


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from bronze, upsert the web log into it and return each row with its merge action."""
    table = silver.silver_table(spark, new_scratch_path(spark, "web-silver"))
    silver.write_silver(read_table(spark, data_dir, "web_bronze"), table, AS_OF)
    new_bronze_rows = with_ingestion_time(
        bronze.parse_messages(_read_messages(spark, data_dir)), AS_OF
    )
    silver.merge_silver(new_bronze_rows, table, AS_OF)
    return silver.with_merge_action(table).select(
        *WEB_REPORT_LINE_SCHEMA.names, "merge_action"
    )


def silver_rows_by_report_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows per report type, as a sanity check that every report was loaded."""
    return silver_reports.rows_by_report_type(_build_silver(spark, data_dir))


def silver_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the most active users."""
    return silver_reports.top_countries(_build_silver(spark, data_dir))


def silver_device_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active users by device category: mobile, desktop, tablet and other."""
    return silver_reports.device_audience(_build_silver(spark, data_dir))


def silver_top_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most viewed pages and their share of that day's views."""
    return silver_reports.top_pages_daily(_build_silver(spark, data_dir))


def silver_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event counts by event name and device."""
    return silver_reports.event_mix(_build_silver(spark, data_dir))


def silver_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver row counts by counting dropped, duplicate and retained rows."""
    return silver_audits.dedup_counts(read_table(spark, data_dir, "web_bronze"))


def silver_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the audience lost because the silver deduplication key omits traffic source, medium and page title."""
    return silver_audits.key_collisions(read_table(spark, data_dir, "web_bronze"))


def silver_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values affected by the cleaning rules in each column."""
    return silver_audits.cleaning_audit(read_table(spark, data_dir, "web_bronze"))


def history_window_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history backfill plan: each 30-day window, its size and whether it is already in the lake."""
    return history.build_window_plan(
        *read_tables(spark, data_dir, "history_rows", "landed_files")
    )


def web_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily history as named string columns, partitioned by window, and read it back."""
    output_path = new_scratch_path(spark, "web-history")
    history.backfill_history(read_table(spark, data_dir, "history_rows"), output_path)
    return history.history_table(spark, output_path).read()


def history_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as a silver table, typed and cleaned as in the live pipeline, and return it."""
    raw_history = history.to_named_columns(read_table(spark, data_dir, "history_rows"))
    return history.build_history_silver(
        raw_history, new_scratch_path(spark, "history-silver")
    ).drop("report_day", "period")


def history_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the analytics service revised each month between fetches, to assess whether to refetch."""
    return history.revisions(
        history.to_named_columns(read_table(spark, data_dir, "history_rows"))
    )


def web_traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sessions and session quality metrics by source and medium."""
    return traffic.traffic_sources(_build_history_silver(spark, data_dir))


def web_audience_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard table of audience by month, country and device with every subtotal."""
    return overwrite_and_read(
        traffic.audience_rollup(_build_history_silver(spark, data_dir)),
        new_scratch_path(spark, "audience-rollup"),
    )


def web_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled series of daily sessions per device, with weekly and month-to-date metrics."""
    return traffic.daily_trend(_build_history_silver(spark, data_dir))


def web_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with unusually high or low sessions for their weekday, such as spikes and tracking outages."""
    return traffic.detect_traffic_anomalies(_build_history_silver(spark, data_dir))


def web_live_history_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily page views between the live pipeline and the history, and select the more reliable value."""
    return traffic.compare_live_to_history(
        _build_silver(spark, data_dir), _build_history_silver(spark, data_dir)
    )


def web_vod_content_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly playbacks per web page view for each content item."""
    contents, watchings = read_tables(spark, data_dir, "vod_contents", "vod_watchings")
    return traffic.content_funnel(
        _build_history_silver(spark, data_dir), contents, watchings
    )
