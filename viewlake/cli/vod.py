"""CLI commands for the VOD pipeline: table dumps, bronze, snapshots and derived tables."""

from pyspark.sql import SparkSession

from viewlake.cli.options import (
    BRONZE_OPTION,
    CHECKPOINT_OPTION,
    DATA,
    DATABASE_OPTION,
    LAKE_OPTION,
    LANDED_OPTION,
    LOG_OPTION,
    OUTPUT_OPTION,
    RUN_TIME_OPTION,
    Arguments,
    CommandRegistry,
    day,
    every,
    month,
    open_database,
    open_log,
    option,
    read_landed_file_listing,
)
from viewlake.feeds import VIEWING_START, VOD_TOPIC_TABLES
from viewlake.functions.times import TIME_GRAINS
from viewlake.plans import vod_path
from viewlake.plans.lake import Lake
from viewlake.runs import utc_now
from viewlake.sources.tables import read_table, stream_table
from viewlake.streaming import activation, audience, current_state, landing, sessions
from viewlake.streaming.dated_table import DEFAULT_GRAIN
from viewlake.vod import (
    bronze,
    dumps,
    erasure,
    extracts,
    marts,
    publish,
    recovery,
    snapshot_refresh,
    snapshots,
    typed_tables,
)

command = CommandRegistry()

# Tables built from database dumps, mapped to their build function and source topics.
_DUMP_TABLES = {
    "change-history": (dumps.build_change_history, dumps.KEYED_TOPICS),
    "watchings": (dumps.build_watchings_silver, [dumps.WATCHINGS_TOPIC]),
    "typed-tables": (typed_tables.update_typed_tables, VOD_TOPIC_TABLES),
}
_DUMP_TABLE_OPTION = option("table", "the table to write", choices=_DUMP_TABLES)
_TABLES_OPTION = option(
    "--tables",
    "tables to dump",
    nargs="+",
    choices=publish.TABLE_TOPICS,
    default=publish.TABLE_TOPICS,
)


@command(DATABASE_OPTION, LOG_OPTION, RUN_TIME_OPTION, _TABLES_OPTION)
def publish_tables(spark: SparkSession, args: Arguments):
    """Publish the VOD database tables as keyed JSON messages, one topic per table."""
    database = open_database(spark, args)
    log = open_log(spark, args)
    return publish.publish_tables(database, log, args.tables, args.run_time)


@command(
    LOG_OPTION,
    BRONZE_OPTION,
    CHECKPOINT_OPTION,
    RUN_TIME_OPTION,
    every(landing.VOD_POLL_SECONDS),
)
def ingest_vod(spark: SparkSession, args: Arguments):
    """Ingest new messages from the ten VOD topics into bronze as raw JSON, exactly once."""
    return landing.ingest_vod(
        open_log(spark, args), args.bronze, args.checkpoint, args.run_time, args.every
    )


@command(DATABASE_OPTION, LOG_OPTION, LAKE_OPTION, RUN_TIME_OPTION, _TABLES_OPTION)
def dump_and_land(spark: SparkSession, args: Arguments):
    """Publish the VOD database to the message log, ingest it into bronze and reconcile row counts across stages."""
    database = open_database(spark, args)
    log = open_log(spark, args)
    return vod_path.dump_and_land(
        database, log, Lake(args.lake), args.run_time or utc_now(), args.tables
    )


@command(BRONZE_OPTION)
def compact_vod(spark: SparkSession, args: Arguments):
    """Compact the VOD bronze table in place, removing duplicates caused by replays."""
    return bronze.compact(spark, args.bronze)


@command(
    BRONZE_OPTION,
    DATABASE_OPTION,
    option("--table", "table of the accounts that still exist", default="users"),
)
def erase_accounts(spark: SparkSession, args: Arguments):
    """Erase VOD bronze rows that belong to accounts deleted from the source database."""
    daily_counts_df = erasure.erase_deleted_accounts(
        open_database(spark, args).table(args.table), args.bronze
    )
    return [row.asDict() for row in daily_counts_df.filter("rows_erased > 0").collect()]


@command(
    DATABASE_OPTION,
    OUTPUT_OPTION,
    day("--run-date", "the day after the one to copy (default: today)", default=None),
)
def snapshot(spark: SparkSession, args: Arguments):
    """Snapshot the previous day's new playbacks, contents and users into daily partitions."""
    run_date = args.run_date or utc_now().date()
    return snapshots.snapshot_previous_day(
        open_database(spark, args), args.output, run_date
    )


@command(
    DATABASE_OPTION,
    OUTPUT_OPTION,
    LANDED_OPTION,
    day("--first", "first day to check"),
    day("--last", "last day to check"),
)
def catch_up(spark: SparkSession, args: Arguments):
    """Backfill the missing daily snapshots in a date range."""
    database = open_database(spark, args)
    listing_df = read_landed_file_listing(spark, args.landed)
    return snapshots.catch_up(database, listing_df, args.output, args.first, args.last)


@command(DATABASE_OPTION, OUTPUT_OPTION, LANDED_OPTION)
def refresh_snapshots(spark: SparkSession, args: Arguments):
    """Refresh daily snapshots that are stale because of late-arriving, updated or deleted rows."""
    return snapshot_refresh.refresh_snapshots(
        open_database(spark, args),
        read_landed_file_listing(spark, args.landed),
        args.output,
    )


@command(
    DATABASE_OPTION,
    OUTPUT_OPTION,
    LANDED_OPTION,
    option("--table", "table of the viewing statistics", default="watchings"),
    option(
        "--first-month",
        "first month to check",
        type=month,
        default=VIEWING_START,
        metavar="YYYY-MM",
    ),
    option(
        "--run-month",
        "last month to check (default: this one)",
        type=month,
        default=None,
        metavar="YYYY-MM",
    ),
)
def recover_months(spark: SparkSession, args: Arguments):
    """Backfill the months of viewing statistics that are missing from the lake."""
    database = open_database(spark, args)
    listing_df = read_landed_file_listing(spark, args.landed)
    run_month = args.run_month or utc_now().date()
    return recovery.recover_months(
        database, listing_df, args.output, run_month, args.first_month, args.table
    )


@command(
    DATABASE_OPTION,
    OUTPUT_OPTION,
    option("--cap", "rows per table", type=int, default=extracts.MAX_EXTRACT_ROWS),
)
def extract(spark: SparkSession, args: Arguments):
    """Extract the rows with the lowest IDs from each VOD table, up to a row limit."""
    return extracts.extract_tables(open_database(spark, args), args.output, args.cap)


@command(_DUMP_TABLE_OPTION, LOG_OPTION, OUTPUT_OPTION)
def build_from_log(spark: SparkSession, args: Arguments):
    """Build a table from the dumps still retained in the VOD message log."""
    build_fn, topics = _DUMP_TABLES[args.table]
    return {"rows": build_fn(open_log(spark, args).read(topics), args.output).count()}


@command(_DUMP_TABLE_OPTION, BRONZE_OPTION, OUTPUT_OPTION)
def build_from_bronze(spark: SparkSession, args: Arguments):
    """Build a table from the full history of dumps in the VOD bronze table."""
    build_fn, _ = _DUMP_TABLES[args.table]
    messages_df = bronze.bronze_to_messages(
        bronze.bronze_table(spark, args.bronze).read_existing()
    )
    return {"rows": build_fn(messages_df, args.output).count()}


@command(
    DATABASE_OPTION,
    OUTPUT_OPTION,
    option(
        "--since",
        "first month to rebuild (default: all)",
        type=month,
        default=None,
        metavar="YYYY-MM",
    ),
)
def build_watch_fact(spark: SparkSession, args: Arguments):
    """Build the denormalized playback fact table, overwriting the rebuilt months."""
    return marts.build_watch_fact(open_database(spark, args), args.output, args.since)


@command(
    LOG_OPTION,
    OUTPUT_OPTION,
    option(
        "--key-buckets",
        "folders per table",
        type=int,
        default=current_state.NUM_KEY_BUCKETS,
    ),
    every(landing.VOD_POLL_SECONDS),
)
def follow_tables(spark: SparkSession, args: Arguments):
    """Upsert the latest version of each row from the VOD message log into current-state tables."""
    log = open_log(spark, args)
    return {
        "rows": current_state.follow_current_state(
            log, args.output, args.key_buckets, args.every
        ).count()
    }


@command(
    option(
        "table",
        "the table to keep current",
        choices=("audience", "trending", "sessions", "activation"),
    ),
    DATA,
    OUTPUT_OPTION,
    option(
        "--grain",
        "period that one folder holds",
        choices=TIME_GRAINS,
        default=DEFAULT_GRAIN,
    ),
    every(60),
)
def follow_playbacks(spark: SparkSession, args: Arguments):
    """Incrementally update a table by streaming new files from the playbacks table."""
    watchings_df = stream_table(spark, args.data, "vod_watchings")
    stream_kwargs = {"location": args.output, "grain": args.grain, "every": args.every}
    match args.table:
        case "audience":
            result_df = audience.follow_program_audience(
                watchings_df,
                read_table(spark, args.data, "vod_contents"),
                **stream_kwargs,
            )
        case "trending":
            result_df = audience.follow_trending(watchings_df, **stream_kwargs)
        case "sessions":
            result_df = sessions.follow_sessions(watchings_df, **stream_kwargs)
        case _:
            subscriptions_df = stream_table(spark, args.data, "vod_user_subscriptions")
            result_df = activation.follow_activation(
                subscriptions_df, watchings_df, **stream_kwargs
            )
    return {"rows": result_df.count()}
