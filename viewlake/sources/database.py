"""Read the video database, either live over JDBC or from a directory of Parquet exports.

Schemas come from the source, so jobs that copy these tables preserve undeclared columns.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, time
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from viewlake.operators.calendars import DateRange, merge_date_ranges, in_date_ranges
from viewlake.sources.tables import table_path

DEFAULT_CONNECTIONS = 8


class Database(Protocol):
    """The interface that jobs use to read the video database."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        """Read a full table, such as ``watchings``. Filters on the result are pushed down to the source."""

    def created_within(self, name: str, date_ranges: Iterable[DateRange]) -> DataFrame:
        """Read the rows of a table whose ``created_at`` falls within any of the date ranges."""


@dataclass(frozen=True)
class ExportedDatabase:
    """Tables exported as ``<folder>/vod_<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, f"vod_{name}"))

    def created_within(self, name: str, date_ranges: Iterable[DateRange]) -> DataFrame:
        return self.table(name).filter(in_date_ranges(col("created_at"), date_ranges))


@dataclass(frozen=True)
class JdbcDatabase:
    """A live database read over parallel ``connections``, partitioning full reads by ``id`` and date ranges by time.

    ``options`` are passed to Spark's JDBC source. Set the user and password there; they have no defaults.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    def table(self, name: str) -> DataFrame:
        df = self._load(dbtable=name)
        if "id" not in df.columns or not isinstance(
            df.schema["id"].dataType, IntegralType
        ):
            return df
        min_id, max_id = self._load(
            query=f"SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {name}"
        ).first()
        if min_id is None:
            return df
        return self._load(
            dbtable=name,
            partitionColumn="id",
            lowerBound=str(min_id),
            upperBound=str(max_id),
            numPartitions=str(self.connections),
        )

    def created_within(self, name: str, date_ranges: Iterable[DateRange]) -> DataFrame:
        """Read each range in time slices. IDs increase over time, so ID ranges would put a day on one connection."""
        predicates = []
        for date_range in merge_date_ranges(date_ranges):
            start, end = (datetime.combine(day, time.min) for day in date_range)
            boundaries = (
                start + (end - start) * i / self.connections
                for i in range(self.connections + 1)
            )
            predicates += [
                f"created_at >= TIMESTAMP '{lower}' AND created_at < TIMESTAMP '{upper}'"
                for lower, upper in pairwise(boundaries)
            ]
        df = self.spark.read.jdbc(
            self.url,
            name,
            predicates=predicates or ["1 = 0"],
            properties=self._settings(),
        )
        return df.coalesce(self.connections)

    def _settings(self) -> dict[str, str]:
        return {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}

    def _load(self, **read_options: str) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", **{**self._settings(), "url": self.url, **read_options}
        )
