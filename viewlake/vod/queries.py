"""Named queries for the VOD pipeline. Each takes a SparkSession and the directory of input tables.

Queries that run a job write to a new location in the shared checkpoint directory.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewlake.feeds import AS_OF, SNAPSHOT_TABLES, VIEWING_START, VOD_TABLES
from viewlake.runs import require_success, run_concurrently, get_successful_names
from viewlake.scratch import new_scratch_path
from viewlake.sources.database import ExportedDatabase
from viewlake.sources.log import FileLog
from viewlake.sources.tables import read_table, read_tables
from viewlake.vod import (
    audience,
    bronze,
    categories,
    dumps,
    erasure,
    estimates,
    extracts,
    marts,
    networks,
    publish,
    quality,
    recovery,
    snapshot_refresh,
    snapshots,
    subscriptions,
    typed_tables,
)

_LAST_FULL_DAY = AS_OF.date() - timedelta(days=1)
EXPORTED_TABLES = (
    "watchings",
    "users",
    "contents",
    "user_subscriptions",
    "category_category",
)


def vod_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the VOD tables to a log as keyed JSON, then read back and spot-check every message."""
    log = FileLog(spark, new_scratch_path(spark, "vod-log"))
    publish.publish_tables(
        ExportedDatabase(spark, data_dir), log, EXPORTED_TABLES, AS_OF
    )
    return publish.spot_check_messages(log.read(publish.TABLE_TOPICS.values()))


def vod_capped_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 50,000 rows with the lowest ids from each VOD table and flag truncated tables."""
    location = new_scratch_path(spark, "extracts")
    require_success(
        extracts.extract_tables(ExportedDatabase(spark, data_dir), location)
    )
    return extracts.read_extracts(spark, location)


def vod_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot yesterday's new playbacks, contents and users into daily partitions and return their rows."""
    database = ExportedDatabase(spark, data_dir)
    location = new_scratch_path(spark, "snapshots")
    copied_tables = get_successful_names(
        snapshots.snapshot_previous_day(database, location, AS_OF.date())
    )
    return snapshots.read_snapshot_rows(database, location, copied_tables)


def vod_snapshot_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill this year's missing daily snapshots and summarize each one."""
    database = ExportedDatabase(spark, data_dir)
    listing = read_table(spark, data_dir, "landed_files")
    location = new_scratch_path(spark, "snapshots")
    date_range = (_LAST_FULL_DAY.replace(month=1, day=1), _LAST_FULL_DAY)
    require_success(
        snapshots.catch_up(database, listing, location, *date_range, today=AS_OF.date())
    )
    return snapshots.summarize_snapshots(
        snapshots.find_missing_snapshots(listing, *date_range), location
    )


def vod_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the snapshots that no longer match the database and report the changes per day."""
    database = ExportedDatabase(spark, data_dir)
    listing = read_table(spark, data_dir, "landed_files")
    location = new_scratch_path(spark, "snapshots")

    def copy_snapshots(table: str) -> None:
        snapshots.snapshot_table(database, location, table).append(
            read_table(spark, data_dir, f"snapshot_{table}")
        )

    tables = get_successful_names(
        run_concurrently(spark, SNAPSHOT_TABLES, copy_snapshots)
    )
    task_results = snapshot_refresh.refresh_snapshots(
        database, listing, location, tables
    )
    return snapshot_refresh.collect_refreshed_days(spark, task_results)


def _copy_bronze_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> str:
    """Copy the given bronze tables to a scratch path and return it, for jobs that modify them in place."""
    scratch_table = bronze.bronze_table(spark, new_scratch_path(spark, "vod-bronze"))
    scratch_table.append(
        read_table(spark, data_dir, "vod_bronze").filter(
            col("table_name").isin(*tables)
        )
    )
    return scratch_table.path


def vod_bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate VOD bronze, keeping the first ingested copy of each message, and report the copy counts."""
    path = _copy_bronze_tables(spark, data_dir, VOD_TABLES)
    require_success(bronze.compact(spark, path))
    return bronze.read_compacted_rows(spark, path)


def vod_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the rows of deleted accounts from VOD bronze and report the result for every daily partition."""
    path = _copy_bronze_tables(spark, data_dir, erasure.OWNER_FIELDS)
    return erasure.erase_deleted_accounts(
        read_table(spark, data_dir, "vod_users"), path
    )


def month_gap_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which months of viewing statistics are missing from the lake and how many rows each needs backfilled."""
    return recovery.build_month_plan(
        *read_tables(spark, data_dir, "vod_watchings", "landed_files"), AS_OF.date()
    )


def vod_month_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the missing months of playbacks as JSON and read them back."""
    database = ExportedDatabase(spark, data_dir)
    listing = read_table(spark, data_dir, "landed_files")
    path = new_scratch_path(spark, "stats")
    recovery.recover_months(database, listing, path, AS_OF.date())
    return recovery.recovered_table(spark, path).read()


def vod_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of every dumped row, with each version's validity period (SCD Type 2)."""
    return dumps.build_change_history(
        read_table(spark, data_dir, "vod_log"), new_scratch_path(spark, "changes")
    )


def vod_watchings_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed silver table of playbacks from their dumps, quarantining invalid messages."""
    messages = read_table(spark, data_dir, "vod_log")
    return dumps.build_watchings_silver(messages, new_scratch_path(spark, "watchings"))


def vod_payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dump payloads: each field's JSON types, their frequency and when they first appeared."""
    return dumps.profile_payloads(read_table(spark, data_dir, "vod_log"))


def vod_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed table per VOD topic and list the inferred columns with their completeness and type mismatches."""
    messages = read_table(spark, data_dir, "vod_log")
    return typed_tables.update_typed_tables(
        messages, new_scratch_path(spark, "typed-tables")
    )


def vod_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest dumps against the source database and report the drift per table."""
    return quality.reconcile(
        read_table(spark, data_dir, "vod_log"), ExportedDatabase(spark, data_dir)
    )


def vod_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows that reference a nonexistent user, content item, term or category."""
    return quality.check_referential_integrity(ExportedDatabase(spark, data_dir))


def vod_duplicate_playbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate playbacks stored under different ids, which inflate audience metrics."""
    return quality.find_duplicate_playbacks(
        read_table(spark, data_dir, "vod_watchings")
    )


def vod_late_playbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's playbacks that arrived too late for the nightly snapshot."""
    return quality.late_playbacks(read_table(spark, data_dir, "vod_watchings"))


def vod_watch_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the playback fact table: every playback with its content, country, device and subscription."""
    path = new_scratch_path(spark, "watch-fact")
    marts.build_watch_fact(ExportedDatabase(spark, data_dir), path)
    return marts.watch_fact_table(spark, path).read()


def vod_account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account with its profile count, viewing totals, most played content and net spending."""
    tables = read_tables(
        spark,
        data_dir,
        "vod_users",
        "vod_watchings",
        "vod_user_subscriptions",
        "vod_log",
    )
    return marts.account_overview(*tables)


def vod_content_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes and favourites per content item, including how many likes come from users who watched it."""
    return marts.content_reactions(
        *read_tables(spark, data_dir, "vod_log", "vod_contents", "vod_watchings")
    )


def vod_content_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime audience metrics for every content item in the catalogue."""
    return audience.content_audience(
        *read_tables(spark, data_dir, "vod_contents", "vod_watchings")
    )


def vod_top_contents_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten content items per country and month, ranked by distinct viewers."""
    tables = read_tables(spark, data_dir, "vod_watchings", "vod_users", "vod_contents")
    return audience.top_contents_by_country(*tables)


def vod_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, weekly and monthly active viewers, new viewers and stickiness for every day."""
    return audience.active_viewers(
        read_table(spark, data_dir, "vod_watchings"), VIEWING_START, _LAST_FULL_DAY
    )


def vod_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent playbacks per day, for streaming capacity planning."""
    return audience.peak_concurrency(read_table(spark, data_dir, "vod_watchings"))


def vod_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly viewer retention for each sign-up cohort."""
    return audience.cohort_retention(
        *read_tables(spark, data_dir, "vod_users", "vod_watchings"), _LAST_FULL_DAY
    )


def vod_episode_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure series drop-off using the share of viewers who continue from each episode to the next."""
    return audience.episode_dropoff(
        *read_tables(spark, data_dir, "vod_contents", "vod_watchings")
    )


def approx_program_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers per program, monthly and overall, from stored mergeable sketches."""
    watchings, contents = read_tables(spark, data_dir, "vod_watchings", "vod_contents")
    return estimates.program_reach(
        watchings, contents, new_scratch_path(spark, "program-sketches")
    )


def approx_watch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate watch time quantiles by content kind and device."""
    return estimates.watch_time_quantiles(
        *read_tables(spark, data_dir, "vod_watchings", "vod_contents")
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly viewer overlap between pairs of device types, to avoid double-counting reach."""
    return estimates.device_overlap(read_table(spark, data_dir, "vod_watchings"))


def vod_also_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the "viewers also watched" list for each content item: the top ten items by shared viewers."""
    return networks.also_watched(read_table(spark, data_dir, "vod_watchings"))


def content_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score content items by PageRank over the transitions between viewers' consecutive playbacks."""
    return networks.content_page_rank(read_table(spark, data_dir, "vod_watchings"))


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared devices, such as households and account-sharing rings."""
    return networks.group_accounts_by_device(
        read_table(spark, data_dir, "vod_watchings")
    )


def category_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the category hierarchy into a closure table of category-ancestor pairs for non-recursive joins."""
    return categories.build_closure_table(
        read_table(spark, data_dir, "vod_category_category")
    )


def category_watch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up audience metrics for every category, including its descendants."""
    tables = read_tables(
        spark, data_dir, "vod_category_category", "vod_contents", "vod_watchings"
    )
    return categories.watch_rollup(*tables)


def vod_subscription_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales, refunds and cumulative net revenue per plan."""
    return subscriptions.monthly_revenue_by_plan(
        read_table(spark, data_dir, "vod_user_subscriptions")
    )


def vod_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly revenue to programs by allocating each payment across what the subscriber watched."""
    tables = read_tables(
        spark, data_dir, "vod_user_subscriptions", "vod_watchings", "vod_contents"
    )
    return subscriptions.revenue_by_program(*tables)


def vod_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscription terms that were charged more than once and need a refund."""
    return subscriptions.find_double_charges(
        read_table(spark, data_dir, "vod_user_subscriptions")
    )


def vod_subscriber_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, reactivated and churned subscribers between consecutive month ends."""
    terms = read_table(spark, data_dir, "vod_user_subscriptions")
    return subscriptions.subscriber_movement(terms, VIEWING_START, _LAST_FULL_DAY)


def subscription_renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's original purchase, position in the renewal chain and cumulative chain value."""
    return subscriptions.build_renewal_chains(
        read_table(spark, data_dir, "vod_user_subscriptions")
    )


def vod_unentitled_watchings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find premium playbacks by viewers without an entitlement: anonymous, lapsed or never subscribed."""
    tables = read_tables(
        spark, data_dir, "vod_watchings", "vod_contents", "vod_user_subscriptions"
    )
    return subscriptions.find_unentitled_watchings(*tables)
