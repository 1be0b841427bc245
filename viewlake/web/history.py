"""Daily web history: plan the backfill, load it in date windows and build the silver table."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    get,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from viewlake.feeds import FIELD_ALIASES, HISTORY_END, HISTORY_REPORT, HISTORY_START
from viewlake.functions.numbers import number_in
from viewlake.functions.times import parse_compact_date, format_year_month
from viewlake.operators import calendars
from viewlake.operators.ranking import latest_per_key
from viewlake.runs import report
from viewlake.schemas import (
    DAY,
    LONG,
    STRING,
    WEB_DERIVED_SCHEMA,
    WEB_METRIC_COLUMNS,
    uniform_schema,
    schema,
)
from viewlake.sinks.periods import Periods, PeriodTable
from viewlake.sinks.table import Table, overwrite_and_read
from viewlake.sources.listing import WINDOW_PATH_TEMPLATE, with_landed_at
from viewlake.web.cleaning import clean_metrics, clean_text_columns, enrich
from viewlake.web.polls import array_to_columns, has_all_values

# Maximum number of rows the analytics service returns per request.
REQUEST_ROW_LIMIT = 100_000

HISTORY_KEY = ("date", "pagePath", "deviceCategory", "country", "source", "medium")

_LANDED_SCHEMA = schema(
    schema(row_id=LONG, window_start=DAY, window_end=DAY),
    uniform_schema(HISTORY_REPORT.dimensions + HISTORY_REPORT.metrics, STRING),
)


@dataclass(frozen=True)
class BackfillWindows:
    """An inclusive date range split into windows of ``days`` days. The last window may be shorter."""

    first: date = HISTORY_START
    last: date = HISTORY_END
    days: int = 30

    def __post_init__(self):
        if self.days < 1 or self.last < self.first:
            raise ValueError(f"{self} holds no day")

    def periods(self) -> Periods:
        """Return all windows, keyed by ISO start date."""
        window_size = timedelta(self.days)
        end_exclusive = self.last + timedelta(1)
        start_dates = (
            self.first + timedelta(offset)
            for offset in range(0, (end_exclusive - self.first).days, self.days)
        )
        return {
            start.isoformat(): (start, min(start + window_size, end_exclusive))
            for start in start_dates
        }

    def covers(self, day: Column) -> Column:
        """Check whether ``day`` is within the date range."""
        return day.between(self.first, self.last)

    def index_of(self, day: Column) -> Column:
        """Return the zero-based index of the window containing ``day``."""
        return floor(datediff(day, lit(self.first)) / self.days).cast("int")

    def start_of(self, day: Column) -> Column:
        """Return the start date of the window containing ``day``."""
        return date_add(lit(self.first), self.index_of(day) * self.days)

    def end_of(self, start: Column) -> Column:
        """Return the inclusive end date of the window that begins on ``start``."""
        return least(date_add(start, self.days - 1), lit(self.last))


FULL_HISTORY_WINDOWS = BackfillWindows()


@dataclass(frozen=True)
class BackfillResult:
    """Counts of the non-empty windows, written rows and rejected rows in a backfill."""

    windows: int
    rows_landed: int
    rows_rejected: int


def _parse_row_date() -> Column:
    return parse_compact_date(get("dimension_values", 0))


def build_window_plan(
    history_rows: DataFrame,
    listing: DataFrame,
    windows: BackfillWindows = FULL_HISTORY_WINDOWS,
) -> DataFrame:
    """List each window with its row count, whether it exceeds the request row limit, and its load status."""
    window_counts_df = (
        history_rows.groupBy(_parse_row_date().alias("day"))
        .count()
        .filter(windows.covers(col("day")))
        .groupBy(windows.start_of(col("day")).alias("window_start"))
        .agg(
            F.sum("count").alias("source_rows"),
            count("*").cast("int").alias("days_with_rows"),
        )
    )
    start = col("window_start")
    plan_df = (
        calendars.windows(
            history_rows.sparkSession, windows.first, windows.last, windows.days
        )
        .withColumn("window_end", windows.end_of(start))
        .join(window_counts_df, "window_start", "left")
        .fillna(0)
    )
    status = (
        when(col("landed_at").isNotNull(), "landed")
        .when(col("source_rows") == 0, "empty")
        .otherwise("to_fetch")
    )
    return with_landed_at(
        plan_df, listing, WINDOW_PATH_TEMPLATE, "window_start", "window_end"
    ).select(
        (windows.index_of(start) + 1).alias("window_no"),
        "window_start",
        "window_end",
        "source_rows",
        "days_with_rows",
        (col("source_rows") > REQUEST_ROW_LIMIT).alias("over_limit"),
        status.alias("status"),
    )


def to_named_columns(
    history_rows: DataFrame, windows: BackfillWindows = FULL_HISTORY_WINDOWS
) -> DataFrame:
    """Keep complete rows in the date range, add their window bounds and unpack their arrays into raw string columns."""
    value_columns = array_to_columns("dimension_values", HISTORY_REPORT.dimensions)
    value_columns |= array_to_columns("metric_values", HISTORY_REPORT.metrics)
    # Compare as strings so that the date is parsed once instead of once per range bound.
    in_period = value_columns["date"].between(
        f"{windows.first:%Y%m%d}", f"{windows.last:%Y%m%d}"
    )
    return (
        history_rows.filter(
            has_all_values(HISTORY_REPORT) & in_period & _parse_row_date().isNotNull()
        )
        .withColumns(
            {"window_start": windows.start_of(_parse_row_date()), **value_columns}
        )
        .withColumn("window_end", windows.end_of(col("window_start")))
        .select(*_LANDED_SCHEMA.names)
    )


def find_rejected_rows(history_rows: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with a ``reason`` of ``short_lists`` or ``invalid_date``."""
    reason = when(~has_all_values(HISTORY_REPORT), "short_lists").when(
        _parse_row_date().isNull(), "invalid_date"
    )
    return history_rows.withColumn("reason", reason).dropna(subset="reason")


def history_table(spark: SparkSession, location: str) -> PeriodTable:
    """Return the raw history table, partitioned by window start so a longer backfill overwrites a partial window."""
    return PeriodTable(spark, f"{location}/windows", _LANDED_SCHEMA, ("window_start",))


def _validate_window_overlap(table: Table, windows: BackfillWindows) -> None:
    """Raise if the backfill overlaps an existing window without fully replacing it, which would duplicate or lose days."""
    start = col("window_start")
    end = col("window_end")
    overlapping_df = table.read().filter(
        (start <= windows.last) & (end >= windows.first)
    )
    is_replaced = (
        (start >= windows.first)
        & (start == windows.start_of(start))
        & (end <= windows.end_of(start))
    )
    if conflict := overlapping_df.filter(~is_replaced).select(start, end).first():
        raise ValueError(
            f"The windows of this period cut across the landed window {conflict[0]} to {conflict[1]}"
        )


def backfill_history(
    history_rows: DataFrame,
    location: str,
    windows: BackfillWindows = FULL_HISTORY_WINDOWS,
) -> BackfillResult:
    """Write all windows in the date range in one pass with no row limit, overwriting or clearing existing ones.

    Windows outside the range are unchanged. Rejected rows are written to the period's partition under
    ``<location>/rejected``.
    """
    spark = history_rows.sparkSession
    table = history_table(spark, location)
    if table.exists():
        _validate_window_overlap(table, windows)
    valid_df = to_named_columns(history_rows, windows)
    row_counts = table.replace_periods(
        windows.periods(),
        lambda date_ranges: valid_df.filter(
            col("window_start").between(min(date_ranges)[0], max(date_ranges)[0])
        ),
    ).values()
    rejected_df = find_rejected_rows(history_rows)
    rejected_path = f"{location}/rejected/period={windows.first}_{windows.last}"
    rejected_metrics = Table(
        spark, rejected_path, rejected_df.schema, ("reason",)
    ).replace(rejected_df)
    return report(
        "backfill_history",
        BackfillResult(
            sum(map(bool, row_counts)), sum(row_counts), rejected_metrics["rows"]
        ),
    )


def _clean_landed_rows(raw_df: DataFrame) -> DataFrame:
    return clean_text_columns(
        raw_df.withColumnsRenamed(FIELD_ALIASES).withColumn(
            "report_type", lit("history")
        )
    )


def _numeric_metric_columns() -> dict[str, Column]:
    return {name: number_in(col(name)) for name in WEB_METRIC_COLUMNS}


def history_silver(raw_df: DataFrame) -> DataFrame:
    """Convert raw history to silver: keep the latest fetch of each report line, cast metrics and add ``report_day``."""
    latest_df = latest_per_key(_clean_landed_rows(raw_df), HISTORY_KEY, ["row_id"])
    return enrich(
        clean_metrics(latest_df.withColumns(_numeric_metric_columns()))
    ).select(
        "report_type",
        *HISTORY_KEY,
        *WEB_METRIC_COLUMNS,
        *WEB_DERIVED_SCHEMA.names,
        "row_id",
        parse_compact_date(col("date")).alias("report_day"),
    )


def build_history_silver(raw_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the history silver table, partitioned by month, and read it back."""
    return overwrite_and_read(
        history_silver(raw_df).withColumn("period", format_year_month("report_day")),
        path,
        ("period",),
    )


def revisions(raw_df: DataFrame) -> DataFrame:
    """Count refetched and revised report lines per month, with session totals from the first and latest fetches."""
    fetches_df = clean_metrics(
        _clean_landed_rows(raw_df).withColumns(_numeric_metric_columns())
    )
    first_sessions = col("first")
    latest_sessions = col("latest")
    return (
        fetches_df.groupBy(*HISTORY_KEY)
        .agg(
            count("*").alias("fetches"),
            min_by("sessions", "row_id").alias("first"),
            max_by("sessions", "row_id").alias("latest"),
        )
        .groupBy(format_year_month(parse_compact_date(col("date"))).alias("period"))
        .agg(
            count("*").alias("report_lines"),
            count_if(col("fetches") > 1).alias("refetched_lines"),
            count_if(first_sessions != latest_sessions).alias("revised_lines"),
            F.sum(first_sessions).alias("first_sessions"),
            F.sum(latest_sessions).alias("latest_sessions"),
        )
    )
