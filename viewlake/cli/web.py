"""CLI commands for the web pipeline: polling, message log, bronze, silver and history."""

from pyspark.sql import DataFrame, SparkSession

from viewlake.cli.options import (
    BRONZE_OPTION,
    CHECKPOINT_OPTION,
    LAKE_OPTION,
    LOG_OPTION,
    OUTPUT_OPTION,
    RESULT_OPTION,
    ROWS_OPTION,
    RUN_TIME_OPTION,
    SILVER_OPTION,
    Arguments,
    CommandRegistry,
    day,
    deliver,
    every,
    open_log,
    option,
    read_input,
    flag_option,
)
from viewlake.feeds import FIELD_ALIASES, HISTORY_END, HISTORY_START, WEB_TOPIC
from viewlake.plans import web_path
from viewlake.plans.lake import Lake
from viewlake.sources.log import filter_ingested_since
from viewlake.streaming import landing, web_feed
from viewlake.web import (
    bronze,
    cleaning,
    history,
    polls,
    quality,
    silver,
    silver_reports,
)

command = CommandRegistry()

_FULL_KEY_OPTION = option(
    "--full-key",
    "also tell report lines apart by source, medium and title; use it for all of a table's runs or none",
    action="store_const",
    const=cleaning.FULL_KEY,
    default=cleaning.LINE_KEY,
    dest="keys",
)
_SILVER_REPORTS = {
    "report-types": silver_reports.rows_by_report_type,
    "top-countries": silver_reports.top_countries,
    "devices": silver_reports.device_overview,
    "top-pages": silver_reports.top_pages_daily,
    "events": silver_reports.event_mix,
}
_STREAMING_JOBS = {
    "silver": web_feed.follow_silver,
    "volume": web_feed.monitor_volume,
    "silences": web_feed.monitor_silences,
}


def _read_bronze(spark: SparkSession, args: Arguments) -> DataFrame:
    return bronze.bronze_table(spark, args.bronze).read_existing()


@command(
    ROWS_OPTION,
    LOG_OPTION,
    option("--records", "location of the record of handled responses and polls"),
)
def publish_polls(spark: SparkSession, args: Arguments):
    """Publish newly polled report rows to the web topic as JSON messages."""
    return polls.publish_polls(
        read_input(spark, args.rows, "report_rows"), open_log(spark, args), args.records
    )


@command(
    LOG_OPTION,
    BRONZE_OPTION,
    CHECKPOINT_OPTION,
    RUN_TIME_OPTION,
    every(landing.WEB_POLL_SECONDS),
    flag_option(
        "--fill-fields", "fill source, medium and date from what polled messages carry"
    ),
    flag_option("--blank-as-unknown", "keep rows with a blank report type, as unknown"),
)
def ingest_web(spark: SparkSession, args: Arguments):
    """Ingest new web messages into bronze, exactly once."""
    log = open_log(spark, args)
    parse_options = bronze.ParseOptions(
        FIELD_ALIASES if args.fill_fields else {},
        args.fill_fields,
        args.blank_as_unknown,
    )
    return landing.ingest_web(
        log, args.bronze, args.checkpoint, args.run_time, parse_options, args.every
    )


@command(LOG_OPTION, OUTPUT_OPTION)
def quarantine_web(spark: SparkSession, args: Arguments):
    """Quarantine web messages that would lose data during bronze ingestion."""
    return {
        "rows": quality.quarantine(
            open_log(spark, args).read([WEB_TOPIC]), args.output
        ).count()
    }


@command(BRONZE_OPTION, OUTPUT_OPTION)
def compact_web(spark: SparkSession, args: Arguments):
    """Compact the web bronze table into a new location, removing duplicates caused by replays."""
    return {"rows": bronze.compact(_read_bronze(spark, args), args.output).count()}


@command(BRONZE_OPTION, SILVER_OPTION, RUN_TIME_OPTION, _FULL_KEY_OPTION)
def build_silver(spark: SparkSession, args: Arguments):
    """Rebuild and validate the web silver table from bronze."""
    return silver.build_silver(
        _read_bronze(spark, args),
        silver.silver_table(spark, args.silver),
        args.run_time,
        args.keys,
    )


@command(
    BRONZE_OPTION,
    SILVER_OPTION,
    day("--since", "first landing day to take from bronze"),
    RUN_TIME_OPTION,
    _FULL_KEY_OPTION,
)
def merge_silver(spark: SparkSession, args: Arguments):
    """Upsert recently ingested bronze rows into silver, rewriting only the partitions that change."""
    recent_df = filter_ingested_since(_read_bronze(spark, args), args.since)
    return silver.merge_silver(
        recent_df, silver.silver_table(spark, args.silver), args.run_time, args.keys
    )


@command(
    option("report", "the report to run", choices=_SILVER_REPORTS),
    SILVER_OPTION,
    RESULT_OPTION,
)
def report_silver(spark: SparkSession, args: Arguments):
    """Run an audience report on an existing silver table."""
    deliver(
        _SILVER_REPORTS[args.report](
            silver.silver_table(spark, args.silver).read_existing()
        ),
        args.output,
    )


@command(
    option("table", "the table to keep current", choices=_STREAMING_JOBS),
    LOG_OPTION,
    OUTPUT_OPTION,
    every(landing.WEB_POLL_SECONDS),
)
def follow_web(spark: SparkSession, args: Arguments):
    """Incrementally update a table by streaming directly from the web message log."""
    return {
        "rows": _STREAMING_JOBS[args.table](
            open_log(spark, args), args.output, every=args.every
        ).count()
    }


@command(LOG_OPTION, LAKE_OPTION, RUN_TIME_OPTION)
def web_audience(spark: SparkSession, args: Arguments):
    """Process the web message log through bronze and silver, then report the audience by device."""
    audience_df = web_path.run_audience_pipeline(
        open_log(spark, args), Lake(args.lake), args.run_time
    )
    return [row.asDict() for row in audience_df.collect()]


@command(ROWS_OPTION, LOG_OPTION, LAKE_OPTION, RUN_TIME_OPTION)
def polls_to_silver(spark: SparkSession, args: Arguments):
    """Load polled report rows into silver via the message log and bronze, preserving their date and source."""
    report_rows_df = read_input(spark, args.rows, "report_rows")
    log = open_log(spark, args)
    return {
        "rows": web_path.polls_to_silver(
            report_rows_df, log, Lake(args.lake), args.run_time
        ).count()
    }


@command(
    ROWS_OPTION,
    OUTPUT_OPTION,
    day("--first", "first day of the period", default=HISTORY_START),
    day("--last", "last day of the period", default=HISTORY_END),
    option(
        "--window-days",
        "length of a window",
        type=int,
        default=history.FULL_HISTORY_WINDOWS.days,
    ),
)
def backfill_history(spark: SparkSession, args: Arguments):
    """Backfill the daily web history, writing each window to a partition that can be overwritten independently."""
    windows = history.BackfillWindows(args.first, args.last, args.window_days)
    return history.backfill_history(
        read_input(spark, args.rows, "history_rows"), args.output, windows
    )


@command(option("--history", "location that backfill-history wrote to"), SILVER_OPTION)
def build_history_silver(spark: SparkSession, args: Arguments):
    """Rebuild the history silver table from the backfilled data."""
    history_df = history.history_table(spark, args.history).read_existing()
    return {"rows": history.build_history_silver(history_df, args.silver).count()}
