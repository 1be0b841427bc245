"""CLI commands that span the web and VOD pipelines."""

from functools import partial

from pyspark.sql import SparkSession

from viewlake.catalog import get_named_queries
from viewlake.cli.options import (
    DATA,
    DATABASE_OPTION,
    LAKE_OPTION,
    LANDED_OPTION,
    LOG_OPTION,
    OUTPUT_OPTION,
    RESULT_OPTION,
    ROWS_OPTION,
    RUN_TIME_OPTION,
    Arguments,
    CommandRegistry,
    day,
    deliver,
    open_database,
    open_log,
    option,
    read_input,
    read_landed_file_listing,
)
from viewlake.feeds import WEB_TOPIC
from viewlake.logs import offsets
from viewlake.plans import gap_repair, lake_run
from viewlake.plans.lake import Lake
from viewlake.runs import TaskResult, utc_now

command = CommandRegistry()


@command(
    LOG_OPTION,
    OUTPUT_OPTION,
    option("--topic", "topic to copy", default=WEB_TOPIC),
    option(
        "--saved-offsets",
        "Parquet table of the offsets to start from on a first run",
        default=None,
    ),
    option(
        "--size", "offsets per partition", type=int, default=offsets.OFFSETS_PER_SLICE
    ),
)
def copy_slice(spark: SparkSession, args: Arguments):
    """Copy the next offset range of a topic and checkpoint the end offsets."""
    messages_df = open_log(spark, args).read([args.topic])
    saved_offsets_df = read_input(spark, args.saved_offsets, "saved_offsets")
    return {
        "messages": offsets.copy_next_slice(
            messages_df, saved_offsets_df, args.output, args.size
        ).count()
    }


@command(DATA, LAKE_OPTION, RUN_TIME_OPTION)
def run_lake(spark: SparkSession, args: Arguments):
    """Run all ingestion and backfill jobs and report row and chunk counts for each."""
    summary_df = lake_run.run_lake(
        spark, args.data, Lake(args.lake), args.run_time or utc_now()
    )
    return [
        TaskResult(job, {"rows": row_count, "chunks": chunk_count}, error)
        for job, row_count, chunk_count, error in summary_df.collect()
    ]


@command(
    ROWS_OPTION,
    DATABASE_OPTION,
    LAKE_OPTION,
    LANDED_OPTION,
    day(
        "--run-date",
        "periods that end before this day are over (default: today)",
        default=None,
    ),
    option(
        "--retry-seconds",
        "pause before a month is tried again",
        type=float,
        default=gap_repair.RETRY_DELAY_SECONDS,
    ),
)
def repair_gaps(spark: SparkSession, args: Arguments):
    """Backfill each missing history window and statistics month independently, and record the results in an audit table."""
    sources = partial(read_input, spark, args.rows, "history_rows"), open_database(
        spark, args
    )
    listing_df = read_landed_file_listing(spark, args.landed)
    run_date = args.run_date or utc_now().date()
    audit_df = gap_repair.repair_gaps(
        *sources, listing_df, Lake(args.lake), run_date, args.retry_seconds
    )
    return [
        TaskResult(f"{row.dataset} {row.period_start}", row.status, row.error)
        for row in audit_df.collect()
    ]


@command(
    option(
        "name",
        "a name that 'queries' lists",
        choices=get_named_queries(),
        metavar="NAME",
    ),
    DATA,
    RESULT_OPTION,
)
def query(spark: SparkSession, args: Arguments):
    """Run a named query on a directory of input tables."""
    deliver(get_named_queries()[args.name](spark, args.data), args.output)
