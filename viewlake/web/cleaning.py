"""Bronze-to-silver transformations for web data: clean, deduplicate and enrich.

Cleaning and enrichment are plain projections and run unchanged on a stream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trim
from pyspark.sql.types import IntegralType, StructType

from viewlake.functions.text import (
    PAGE_PLACEHOLDERS,
    PLACEHOLDERS,
    device_label,
    lower_trim,
    null_if_in,
    place_name,
)
from viewlake.operators.ranking import latest_per_key
from viewlake.schemas import WEB_METRIC_COLUMNS

# Deduplication key: a report line is resent repeatedly as its counts grow.
LINE_KEY = (
    "report_type",
    "date",
    "pagePath",
    "country",
    "city",
    "deviceCategory",
    "eventName",
)
# Extended key that also distinguishes lines differing only in traffic source or page title.
FULL_KEY = (*LINE_KEY, "source", "medium", "pageTitle")

MESSAGE_POSITION = ("kafka_timestamp", "kafka_partition", "kafka_offset")
RECENCY_ORDER = (*MESSAGE_POSITION, "ingested_at")

# Number of decimal places each metric is rounded to in silver.
METRIC_DECIMAL_PLACES = dict.fromkeys(WEB_METRIC_COLUMNS, 2) | {"bounceRate": 4}


def has_report_type() -> Column:
    """Check that the report type is neither null nor blank. Enables partition pruning on partitioned bronze."""
    return col("report_type").isNotNull() & (trim("report_type") != "")


def text_cleaning_rules() -> dict[str, Column]:
    """Return the text cleaning expressions, keyed by column name."""
    return {
        "report_type": lower_trim("report_type"),
        "date": null_if_in(col("date"), ("",)),
        "source": lower_trim("source"),
        "country": place_name("country"),
        "city": place_name("city"),
        "deviceCategory": lower_trim("deviceCategory"),
        "eventName": null_if_in(lower_trim("eventName"), PLACEHOLDERS),
        "pagePath": null_if_in(col("pagePath"), PAGE_PLACEHOLDERS),
    }


def metric_cleaning_rules(input_schema: StructType) -> dict[str, Column]:
    """Return expressions that cast each metric to double, replace nulls with 0 and round half up.

    Integer columns skip the expensive rounding step.
    """
    rules = {}
    for name, scale in METRIC_DECIMAL_PLACES.items():
        value = coalesce(col(name).cast("double"), lit(0.0))
        rules[name] = (
            value
            if isinstance(input_schema[name].dataType, IntegralType)
            else F.round(value, scale)
        )
    return rules


def clean_text_columns(bronze: DataFrame) -> DataFrame:
    """Drop rows without a report type and clean whichever text columns are present."""
    input_columns = set(bronze.columns)
    rules = {
        name: rule
        for name, rule in text_cleaning_rules().items()
        if name in input_columns
    }
    return bronze.filter(has_report_type()).withColumns(rules)


def clean_metrics(df: DataFrame) -> DataFrame:
    """Apply :func:`metric_cleaning_rules` to all seven metrics."""
    return df.withColumns(metric_cleaning_rules(df.schema))


def enrich(cleaned_df: DataFrame) -> DataFrame:
    """Add dashboard columns: device label, new-user flag, bounce rate percentage and session duration in minutes."""
    return cleaned_df.withColumns(
        {
            "device_category_fr": device_label("deviceCategory"),
            "is_new_user": coalesce(col("newUsers") > 0, lit(False)),
            "bounce_rate_pct": F.round(col("bounceRate") * 100, 2),
            "avg_session_duration_min": F.round(col("averageSessionDuration") / 60, 2),
        }
    )


def to_silver(
    bronze: DataFrame,
    keys: Sequence[str] = LINE_KEY,
    order_by: Sequence[str] = RECENCY_ORDER,
) -> DataFrame:
    """Return the latest row for each report line, cleaned and enriched, using a single shuffle.

    Metrics are not part of any key, so they are rounded after deduplication.
    """
    return enrich(
        clean_metrics(latest_per_key(clean_text_columns(bronze), keys, order_by))
    )
