"""Publish polled report rows as messages on the web topic.

A response is the set of rows for one report in one poll. Values are positional, so a single row with missing
values makes the other rows unreliable: the whole response is withheld and the rest of the poll is still published.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    when,
)

from viewlake.feeds import LIVE_REPORTS, WEB_TOPIC, ReportSpec
from viewlake.files import JsonStateFile
from viewlake.functions.numbers import float_in, integer_in, total
from viewlake.functions.payloads import parse_json_object, to_json_object
from viewlake.functions.text import utf8_text
from viewlake.functions.times import iso_text
from viewlake.operators.joins import lookup
from viewlake.runs import report
from viewlake.schemas import (
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    uniform_schema,
    schema,
)
from viewlake.scratch import materialized
from viewlake.sinks.table import Table, value_count_aggregates
from viewlake.sources.log import Log, MessageSpec, header

RESPONSE_KEY = ("poll_id", "report")
POLL_ORDER = ("fetched_at", "poll_id", "row_no")

_HANDLED_ROWS_SCHEMA = schema(poll_id=LONG, report=STRING, row_no=INT)
_RESPONSES_SCHEMA = schema(
    poll_id=LONG,
    report=STRING,
    fetched_at=TIMESTAMP_NTZ,
    response_rows=LONG,
    short_rows=LONG,
    status=STRING,
)


@dataclass(frozen=True)
class PublishResult:
    """Counts from a single publish run."""

    polls: int
    messages_sent: int
    responses_withheld: int


def has_all_values(spec: ReportSpec) -> Column:
    """Return whether a row has a value (possibly null) for every field of the report. The result is never null."""
    has_all_dimensions = array_size("dimension_values") >= len(spec.dimensions)
    has_all_metrics = array_size("metric_values") >= len(spec.metrics)
    return coalesce(has_all_dimensions & has_all_metrics, lit(False))


def array_to_columns(
    array_column: str, field_names: tuple[str, ...]
) -> dict[str, Column]:
    """Map each field name to the array element at the same index."""
    return {name: get(array_column, index) for index, name in enumerate(field_names)}


def case_by_report(exprs_by_report: Mapping[str, Column]) -> Column:
    """Select the expression for each row's report, or null if the report is not in the mapping."""
    return coalesce(
        *(when(col("report") == name, expr) for name, expr in exprs_by_report.items())
    )


def classify_responses(report_rows: DataFrame) -> DataFrame:
    """Return one row per response with its row counts and ``status``: sent, withheld, or ignored (unknown report)."""
    is_incomplete = case_by_report(
        {name: ~has_all_values(spec) for name, spec in LIVE_REPORTS.items()}
    )
    responses = report_rows.groupBy(*RESPONSE_KEY).agg(
        F.min("fetched_at").alias("fetched_at"),
        count("*").alias("response_rows"),
        count_if(is_incomplete).alias("short_rows"),
    )
    status = (
        when(col("short_rows") > 0, "withheld")
        .when(col("report").isin(*LIVE_REPORTS), "sent")
        .otherwise("ignored")
    )
    return responses.withColumn("status", status)


def summarize_polls(responses: DataFrame) -> DataFrame:
    """Aggregate classified responses into report and row counts by status for each poll."""
    is_sent, is_withheld, is_ignored = (
        col("status") == status for status in ("sent", "withheld", "ignored")
    )
    row_count = col("response_rows")
    return responses.groupBy("poll_id").agg(
        F.min("fetched_at").alias("started_at"),
        count_if(is_sent).cast("int").alias("reports_sent"),
        count_if(is_withheld).cast("int").alias("reports_failed"),
        (len(LIVE_REPORTS) - count_if(~is_ignored)).cast("int").alias("reports_empty"),
        total(when(is_sent, row_count)).alias("messages_sent"),
        total(when(is_withheld, row_count)).alias("rows_withheld"),
        total(when(is_ignored, row_count)).alias("rows_ignored"),
    )


def parse_metric(raw_value: Column) -> Column:
    """Parse a live metric string as a double; null unless it is an integer or a float with a decimal point."""
    return coalesce(float_in(raw_value), integer_in(raw_value).cast("double"))


def readings(report_rows: DataFrame, report_name: str) -> DataFrame:
    """Return one report's publishable rows with poll order columns, named dimensions and metrics as doubles."""
    spec = LIVE_REPORTS[report_name]
    rows = report_rows.filter(col("report") == report_name)
    withheld_polls = rows.filter(~has_all_values(spec)).select("poll_id").distinct()
    dimensions = array_to_columns("dimension_values", spec.dimensions)
    metrics = array_to_columns("metric_values", spec.metrics)
    parsed = rows.select(
        *POLL_ORDER,
        *(column.alias(field) for field, column in dimensions.items()),
        *(parse_metric(column).alias(field) for field, column in metrics.items()),
    )
    return lookup(parsed, withheld_polls, ["poll_id"], "anti")


def _with_json_values(df: DataFrame) -> DataFrame:
    """Add ``timestamp`` and ``metric_<position>`` columns, converted once and shared by all report types.

    Metrics are cast to variant so the same field can be a JSON integer in one message and a float in another.
    """
    columns = {"timestamp": iso_text(col("fetched_at"))}
    for position in range(max(len(spec.metrics) for spec in LIVE_REPORTS.values())):
        raw_value = get("metric_values", position)
        columns[f"metric_{position}"] = coalesce(
            float_in(raw_value).cast("variant"), integer_in(raw_value).cast("variant")
        )
    return df.withColumns(columns)


def _build_message_value(spec: ReportSpec) -> Column:
    dimensions = array_to_columns("dimension_values", spec.dimensions)
    return to_json_object(
        col("report").alias("report_type"),
        col("timestamp"),
        *(column.alias(field) for field, column in dimensions.items()),
        *(
            col(f"metric_{position}").alias(field)
            for position, field in enumerate(spec.metrics)
        ),
    )


def publish_polls(report_rows: DataFrame, log: Log, state_path: str) -> PublishResult:
    """Publish one keyless JSON message for each unprocessed row of a valid response.

    ``poll_id`` and ``row_no`` are sent as headers. Three tables are written under ``state_path``: ``polls`` (a
    summary of each poll), ``responses`` (the status of each response) and ``rows`` (the processed rows). A response
    may arrive in parts; once a part is withheld, so are all later ones. After an interrupted run, rows already in
    the log are skipped to avoid publishing duplicates.
    """
    spark = log.spark
    handled_rows_table = Table(spark, f"{state_path}/rows", _HANDLED_ROWS_SCHEMA)
    responses_table = Table(
        spark, f"{state_path}/responses", _RESPONSES_SCHEMA, ("status",)
    )
    in_progress_flag = JsonStateFile(spark, f"{state_path}/unfinished")
    new_rows = lookup(
        report_rows, handled_rows_table.read(), _HANDLED_ROWS_SCHEMA.names, "anti"
    )

    payload = case_by_report(
        {name: _build_message_value(spec) for name, spec in LIVE_REPORTS.items()}
    )
    message_spec = MessageSpec(
        payload,
        col("fetched_at"),
        headers={name: col(name) for name in ("poll_id", "row_no")},
    )
    with materialized(
        _carry_forward_withheld_status(
            classify_responses(new_rows), responses_table.read()
        )
    ) as responses:
        known_report_rows = new_rows.filter(col("report").isin(*LIVE_REPORTS))
        pending_rows = lookup(
            known_report_rows,
            responses.filter(col("status") == "withheld"),
            RESPONSE_KEY,
            "anti",
        )
        if in_progress_flag.load():
            published_keys = unpack_messages(log.published(WEB_TOPIC)).select(
                "poll_id", "report_type", "row_no"
            )
            pending_rows = lookup(
                pending_rows,
                published_keys.toDF(*_HANDLED_ROWS_SCHEMA.names),
                _HANDLED_ROWS_SCHEMA.names,
                "anti",
            )
        in_progress_flag.save(True)
        sent_count = log.publish(
            WEB_TOPIC, _with_json_values(pending_rows), message_spec
        )
        summary = summarize_polls(responses)
        poll_count = Table(spark, f"{state_path}/polls", summary.schema).append(
            summary
        )["rows"]
        withheld_count = responses_table.append(
            responses, **value_count_aggregates("status", ["withheld"])
        )["withheld"]
    handled_rows_table.append(new_rows)
    in_progress_flag.save(False)
    return report(
        "publish_polls", PublishResult(poll_count, sent_count, withheld_count)
    )


def _carry_forward_withheld_status(
    responses: DataFrame, previous_responses: DataFrame
) -> DataFrame:
    withheld = previous_responses.filter(col("status") == "withheld").select(
        *RESPONSE_KEY, col("status").alias("earlier")
    )
    joined = lookup(responses, withheld.distinct(), RESPONSE_KEY)
    return joined.withColumn("status", coalesce("earlier", "status")).drop("earlier")


def unpack_messages(messages: DataFrame) -> DataFrame:
    """Parse published messages into one column per field across all reports, with metrics as doubles."""
    specs = LIVE_REPORTS.values()
    fields_schema = schema(
        *(uniform_schema(spec.dimensions, STRING) for spec in specs),
        *(uniform_schema(spec.metrics, DOUBLE) for spec in specs),
    )
    raw_json = utf8_text("msg_value")
    parsed = messages.withColumn(
        "sent",
        parse_json_object(
            raw_json, schema(fields_schema, report_type=STRING, timestamp=STRING)
        ),
    )
    return parsed.select(
        header("poll_id").try_cast("bigint").alias("poll_id"),
        "sent.report_type",
        header("row_no").try_cast("int").alias("row_no"),
        col("sent.timestamp").alias("sent_at"),
        *(f"sent.{name}" for name in fields_schema.names),
        raw_json.alias("msg_value"),
    )
