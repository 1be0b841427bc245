"""State tables for playback streams, partitioned by day, week or month.

A merge rewrites every partition it touches, so use a finer grain for higher data volumes.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewlake.files import JsonStateFile
from viewlake.functions.times import truncate_to_grain
from viewlake.schemas import DAY, schema
from viewlake.sinks.buffered import BufferedTable, UpdateStrategy
from viewlake.sinks.merge import MergeTable

DEFAULT_GRAIN = "week"

_PARTITION_COLUMN = "period_start"


class DatePartitionedTable:
    """A table at ``<location>/<name>``, partitioned by ``time_col`` at a grain that is fixed per location."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str,
        data_schema: StructType,
        time_col: Column | str,
        grain: str,
    ):
        JsonStateFile(spark, f"{location}/grain").pin(grain)
        self.stored = MergeTable(
            spark,
            f"{location}/{name}",
            schema(data_schema, **{_PARTITION_COLUMN: DAY}),
            (_PARTITION_COLUMN,),
        )
        self._time = time_col
        self._grain = grain

    def filed(self, rows: DataFrame) -> DataFrame:
        """Add the partition column to ``rows``."""
        return rows.withColumn(
            _PARTITION_COLUMN, truncate_to_grain(self._time, self._grain)
        )

    def folders_of(self, days_df: DataFrame) -> DataFrame:
        """Return the partition value for each ``day``."""
        return days_df.select(
            truncate_to_grain("day", self._grain).alias(_PARTITION_COLUMN)
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to their partitions."""
        self.stored.append(self.filed(rows))

    def read_around(self, days_df: DataFrame) -> DataFrame:
        """Read the partitions that contain any ``day`` in ``days_df``."""
        return self.stored.read_partitions(self.folders_of(days_df)).drop(
            _PARTITION_COLUMN
        )


class DatePartitionedState:
    """A date-partitioned table that is updated incrementally by each batch; see :class:`BufferedTable`."""

    def __init__(self, table: DatePartitionedTable, strategy: UpdateStrategy):
        self._table = table
        self._buffered = BufferedTable(
            table.stored,
            replace(strategy, fold=lambda rows: table.filed(strategy.fold(rows))),
        )

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Apply a batch, unless a previous run already applied it."""
        self._buffered.add(self._table.filed(rows), batch_id)

    def read_around(self, days_df: DataFrame) -> DataFrame:
        """Read the current rows of the partitions that contain any ``day`` in ``days_df``."""
        return self._buffered.read(self._table.folders_of(days_df)).drop(
            _PARTITION_COLUMN
        )

    def finish(self) -> DataFrame:
        """Flush buffered updates and return all rows."""
        self._buffered.flush()
        return self._buffered.read().drop(_PARTITION_COLUMN)
