"""End-to-end web analytics pipelines. Each stage reads the output of the previous stage."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from viewlake.feeds import FIELD_ALIASES
from viewlake.plans.lake import Lake
from viewlake.runs import report
from viewlake.schemas import WEB_SILVER_SCHEMA, schema
from viewlake.sources.log import Log
from viewlake.streaming.landing import ingest_web
from viewlake.web.bronze import POLL_COLUMNS, ParseOptions, bronze_table
from viewlake.web.polls import POLL_ORDER, publish_polls
from viewlake.web.silver import build_silver, silver_table
from viewlake.web.silver_reports import device_overview

# Polled reports have no country or city, but their rows are distinguished by traffic source and page title.
POLL_LINE_KEY = (
    "report_type",
    "date",
    "pagePath",
    "pageTitle",
    "deviceCategory",
    "eventName",
    "source",
    "medium",
)


def run_audience_pipeline(
    log: Log, lake: Lake, run_time: datetime | None = None
) -> DataFrame:
    """Ingest new web messages, fully rebuild silver from bronze, and return the audience by device."""
    ingest_web(log, lake.bronze("web"), lake.checkpoint("web"), run_time)
    silver = silver_table(log.spark, lake.silver("web"))
    build_silver(bronze_table(log.spark, lake.bronze("web")).read(), silver, run_time)
    return device_overview(silver.read())


def polls_to_silver(
    report_rows: DataFrame,
    log: Log,
    lake: Lake,
    run_time: datetime | None = None,
    aliases: Mapping[str, str] = FIELD_ALIASES,
    keys: Sequence[str] = POLL_LINE_KEY,
) -> DataFrame:
    """Publish polls to the message log, ingest them into bronze, then rebuild and return silver.

    Polled messages have no ``date`` and use different traffic source field names than the lake. With default
    parsing, all traffic rows would be deduplicated into one, so this pipeline populates the date and traffic
    source and includes them in the deduplication key.
    """
    publish_result = publish_polls(report_rows, log, lake.records("web_polls"))

    parse_options = ParseOptions(aliases, date_from_timestamp=True, keep_poll=True)
    ingest_result = ingest_web(
        log,
        lake.bronze("web_polls"),
        lake.checkpoint("web_polls"),
        run_time,
        parse_options,
    )

    bronze = bronze_table(log.spark, lake.bronze("web_polls"), parse_options)
    silver = silver_table(
        log.spark, lake.silver("web_polls"), schema(WEB_SILVER_SCHEMA, POLL_COLUMNS)
    )
    silver_result = build_silver(bronze.read(), silver, run_time, keys, POLL_ORDER)

    stage_counts = {
        "published": publish_result.messages_sent,
        "bronze": ingest_result.rows_landed,
        "silver": silver_result.rows_after,
    }
    report("polls_to_silver", stage_counts)
    return silver.read()
