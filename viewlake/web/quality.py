"""Data quality checks that surface problems hidden by permissive parsing of web messages into bronze."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    map_entries,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
)

from viewlake.feeds import LIVE_REPORTS
from viewlake.functions.numbers import total
from viewlake.functions.payloads import (
    JSON_OBJECT_SCHEMA,
    deduplicate_json_fields,
    cast_variant_strict,
    is_json_non_null,
    is_json_number,
    parse_json_object,
)
from viewlake.functions.text import PAGE_PLACEHOLDERS, lower_trim, null_if_in, utf8_text
from viewlake.operators.joins import lookup
from viewlake.runs import report
from viewlake.schemas import (
    VARIANT,
    WEB_COUNT_COLUMNS,
    WEB_PAYLOAD_SCHEMA,
    WEB_METRIC_COLUMNS,
    uniform_schema,
)
from viewlake.scratch import materialize
from viewlake.sinks.table import Table, value_count_aggregates
from viewlake.sources.log import (
    MESSAGE_ID_COLUMNS,
    count_distinct_messages,
    is_empty_value,
    messages_by,
    deduplicate_messages,
)
from viewlake.web.bronze import UNKNOWN_REPORT

# Quarantine reasons, in evaluation order.
FAULT_REASONS = (
    "empty",
    "not_object",
    "no_report_type",
    "unknown_report",
    "bad_metric",
)

# Merge the per-task sketches in this many groups so that no single task receives them all.
_SKETCH_GROUPS = 256


def normalize_report_type(value: Column) -> Column:
    """Trim and lowercase a variant ``report_type`` value; return null unless it is a non-blank string."""
    return null_if_in(lower_trim(cast_variant_strict(value, "string")), ("",))


def find_faulty_messages(messages: DataFrame) -> DataFrame:
    """Return the deduplicated messages that would lose data in bronze, with the first matching ``reason``."""
    payload = col("sent")
    report_type = normalize_report_type(payload["report_type"])

    def is_invalid_metric(metric: str) -> Column:
        has_valid_type = (
            cast_variant_strict(payload[metric], "bigint").isNotNull()
            if metric in WEB_COUNT_COLUMNS
            else is_json_number(payload[metric])
        )
        return is_json_non_null(payload[metric]) & ~has_valid_type

    invalid_fields = concat_ws(
        ",",
        *(
            when(is_invalid_metric(metric), metric)
            for metric in sorted(WEB_METRIC_COLUMNS)
        ),
    )
    reason = (
        when(is_empty_value(), "empty")
        .when(payload.isNull(), "not_object")
        .when(report_type.isNull(), "no_report_type")
        .when(~report_type.isin(*LIVE_REPORTS), "unknown_report")
        .when(invalid_fields != "", "bad_metric")
    )
    raw_json = utf8_text("msg_value")
    invalid_messages = (
        messages.withColumn(
            "sent",
            parse_json_object(
                raw_json, uniform_schema(("report_type", *WEB_METRIC_COLUMNS), VARIANT)
            ),
        )
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .select(
            *MESSAGE_ID_COLUMNS,
            "msg_timestamp",
            "reason",
            when(col("reason") == "bad_metric", invalid_fields).alias("bad_fields"),
            raw_json.alias("raw_json"),
        )
    )
    return deduplicate_messages(invalid_messages).drop("topic")


def quarantine(messages: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table at ``path`` with invalid messages, partitioned by reason, and read it back."""
    invalid_messages = find_faulty_messages(messages)
    table = Table(messages.sparkSession, path, invalid_messages.schema, ("reason",))
    write_metrics = table.replace(
        invalid_messages, **value_count_aggregates("reason", FAULT_REASONS)
    )
    report(
        "quarantine",
        {
            "sound": count_distinct_messages(messages) - write_metrics.pop("rows"),
            **write_metrics,
        },
    )
    return table.read()


def field_coverage(messages: DataFrame) -> DataFrame:
    """Count how often each field is present and non-null per report type, and flag whether bronze keeps it.

    There are few distinct payload shapes, so messages are counted by shape before exploding into fields.
    """
    payload_fields = transform(
        deduplicate_json_fields(col("sent")),
        lambda entry: struct(
            entry["key"].alias("field"),
            is_json_non_null(entry["value"]).alias("filled"),
        ),
    )
    report_type_entries = F.filter(
        map_entries("sent"), lambda entry: entry["key"] == "report_type"
    )
    report_type = normalize_report_type(
        try_element_at(report_type_entries, lit(-1))["value"]
    )
    shape_counts = materialize(
        messages.withColumn(
            "sent", parse_json_object(utf8_text("msg_value"), JSON_OBJECT_SCHEMA)
        )
        .filter(col("sent").isNotNull())
        .withColumns(
            {
                "report_type": coalesce(report_type, lit(UNKNOWN_REPORT)),
                "members": payload_fields,
            }
        )
        .transform(messages_by, ["report_type", "members"])
    )
    field_position = array_position("members.field", col("field")).cast("int")
    exploded = shape_counts.withColumn(
        "field", explode(array_union("members.field", lit(WEB_PAYLOAD_SCHEMA.names)))
    )
    field_counts = exploded.groupBy("report_type", "field").agg(
        total(when(field_position > 0, col("messages"))).alias("sent"),
        total(when(get("members.filled", field_position - 1), col("messages"))).alias(
            "filled"
        ),
    )
    status = (
        when(~col("field").isin(*WEB_PAYLOAD_SCHEMA.names), "dropped")
        .when(col("sent") == 0, "never_sent")
        .otherwise("kept")
    )
    message_counts = shape_counts.groupBy("report_type").agg(
        F.sum("messages").alias("messages")
    )
    return lookup(field_counts, message_counts, ["report_type"]).select(
        "report_type", "field", "messages", "sent", "filled", status.alias("status")
    )


def find_frequent_pages(bronze: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find page paths that account for at least ``min_share`` of the rows with a page, with estimated row counts.

    Uses frequent-items sketches in a single pass, so only the paths a sketch retains are shuffled. Every path
    at or above ``min_share`` is returned, no path below half of that threshold is, and the estimation error is
    less than a quarter of the threshold.
    """
    max_items_tracked = math.ceil(24 / min_share)
    sketches = materialize(
        bronze.filter(~col("pagePath").isin(*PAGE_PLACEHOLDERS))
        .select(
            "pagePath", (spark_partition_id() % _SKETCH_GROUPS).alias("sketch_group")
        )
        .groupBy("sketch_group")
        .agg(
            expr(
                f"approx_top_k(pagePath, {max_items_tracked}, {max_items_tracked}) AS top"
            ),
            count("*").alias("page_rows"),
        )
    )
    return (
        sketches.select(inline("top").alias("pagePath", "estimated_rows"))
        .groupBy("pagePath")
        .agg(F.sum("estimated_rows").alias("estimated_rows"))
        .withColumn("total_rows", sketches.agg(F.sum("page_rows")).scalar())
        .filter(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
    )
