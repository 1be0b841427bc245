"""Tables loaded by period (day, window or month), with a completion marker for each finished period."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from viewlake import files
from viewlake.operators.calendars import DateRange
from viewlake.runs import first_error, logger, run_concurrently
from viewlake.sinks.table import Table, value_count_aggregates

# Maps each period's partition value to its date range.
Periods = Mapping[str, DateRange]
DateRangeReader = Callable[[list[DateRange]], DataFrame]

_COMPLETION_MARKER = "_COMPLETE"


class PeriodTable(Table):
    """A table with one partition column. A partition is complete once its marker is written, after all its data."""

    def has(self, period: str | date) -> bool:
        """Return whether the period was fully loaded after it had ended."""
        return files.exists(self.spark, self._mark(period))

    def complete_periods(self) -> list[str]:
        """Return the names of all periods marked as complete."""
        marker_files = files.list_matching_files(
            self.spark, self.path, f"*/{_COMPLETION_MARKER}"
        )
        return [
            path.partition("=")[2].removesuffix(f"/{_COMPLETION_MARKER}")
            for path, _, _ in marker_files
        ]

    def land(
        self, periods: Periods, read_date_ranges: DateRangeReader, today: date
    ) -> dict[str, int]:
        """Overwrite the periods and mark the non-empty ones that ended before ``today`` as complete."""
        row_counts = self.replace_periods(periods, read_date_ranges)
        for period, (_, end) in periods.items():
            if row_counts[period] and end <= today:
                files.write_text(self.spark, self._mark(period))
        return row_counts

    def replace_periods(
        self, periods: Periods, read_date_ranges: DateRangeReader
    ) -> dict[str, int]:
        """Overwrite each period with its current source rows, even if there are none, and return the row counts.

        All periods are read and written together. If that fails, each is retried separately so that only the failing
        periods are affected. If any retry fails, the original error is re-raised afterwards.
        """
        try:
            return self._replace(periods, read_date_ranges)
        except Exception:
            if len(periods) < 2:
                raise
            logger.exception(
                "Writing %d periods at once failed; writing each on its own",
                len(periods),
            )
            outcomes = run_concurrently(
                self.spark,
                periods,
                lambda period: self._replace(
                    {period: periods[period]}, read_date_ranges
                ),
            )
            if first_error(outcomes):
                raise
            return {outcome.name: outcome.result[outcome.name] for outcome in outcomes}

    def _replace(
        self, periods: Periods, read_date_ranges: DateRangeReader
    ) -> dict[str, int]:
        count_exprs = value_count_aggregates(*self.partition_by, periods)
        metrics = self.replace_partitions(
            read_date_ranges(list(periods.values())),
            map(self.folder, periods),
            **count_exprs,
        )
        return {period: metrics[period] for period in periods}

    def _mark(self, period: str | date) -> str:
        return f"{self.folder(period)}/{_COMPLETION_MARKER}"
