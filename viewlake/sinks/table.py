"""Read and write partitioned lake tables with an explicit schema."""

import secrets
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from operator import or_
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    octet_length,
    regexp_count,
    when,
)
from pyspark.sql.types import StructType

from viewlake import files
from viewlake.operators.frames import no_rows, select_exact_columns
from viewlake.schemas import STRING, schema
from viewlake.scratch import materialized

# The partition in which Spark stores null and empty partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The fallback partition for all values that cannot be used in a directory name.
_FALLBACK_PARTITION = "__UNUSABLE_NAME__"
_MAX_DIR_NAME_BYTES = 255
# Characters that Spark percent-encodes in partition directory names, taking three bytes each.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
# Hadoop stages completed task output in ``_temporary/<attempt>`` and commits everything in that directory.
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"

# This codec compresses JSON string columns to about half the size that Spark's default codec does.
JSON_TEXT_CODEC = "zstd"

WriteMetrics = dict[str, Any]


@dataclass(frozen=True)
class Table:
    """A Parquet or JSON Lines table at ``path``, with Hive-style ``column=value`` partition directories.

    Every write returns its row count as ``rows``, plus any named aggregates passed to it. These metrics
    are collected by the write tasks, so they need no second pass and retries are not double-counted.

    ``free_text`` lists the partition columns with untrusted values. A value that cannot be used in a
    directory name would fail the whole write, so it goes to a fallback partition instead. The original
    value is stored in ``<column>_in_full`` and restored on read.

    ``compression`` is the codec for new files and defaults to the session's. Reads support any codec.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    free_text: tuple[str, ...] = ()
    compression: str | None = None

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self._load([self.path] if self.exists() else [])

    def read_existing(self) -> DataFrame:
        """Read the table and fail if it is missing, so a mistyped path is not mistaken for an empty table."""
        return self._load([self.path])

    def read_partitions(self, partitions_df: DataFrame) -> DataFrame:
        """Read the partitions whose values occur in ``partitions_df``, without listing files in the others.

        ``partitions_df`` may have just the leading partition columns. One row per partition is collected to the driver.
        """
        partition_cols = list(
            takewhile(set(partitions_df.columns).__contains__, self.partition_by)
        )
        if not partition_cols or not self.exists():
            return self.read()
        values_df = partitions_df.select(
            *(self._folder_value(name).cast("string") for name in partition_cols)
        ).distinct()
        return self._load(
            self._folders(self.path, values_df.collect()), basePath=self.path
        )

    def append(self, rows: DataFrame, /, **aggregates: Column) -> WriteMetrics:
        """Append rows, rebalancing them to write few files per partition."""
        return self._write(self._clustered(rows), aggregates, "append")

    def append_unshuffled(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> WriteMetrics:
        """Append rows without a shuffle, in one file per task and partition. Use for large writes to few partitions."""
        return self._write(self._stored_form(rows), aggregates, "append")

    def replace(self, rows: DataFrame, /, **aggregates: Column) -> WriteMetrics:
        """Overwrite the table with ``rows``. Existing data is kept until all new rows are computed and stored."""
        if self.partition_by:
            return self.replace_partitions(rows, [self.path], **aggregates)
        if not self.exists():
            return self.append(rows, **aggregates)
        with materialized(rows) as materialized_df:
            return self._write(
                self._stored_form(materialized_df), aggregates, "overwrite"
            )

    def replace_partitions(
        self, rows: DataFrame, owned: Iterable[str] = (), /, **aggregates: Column
    ) -> WriteMetrics:
        """Dynamically overwrite only the partitions present in ``rows``, committing once all of them are written.

        Partitions under the ``owned`` directories are always overwritten: those that receive no rows are truncated.
        """
        old_files = self._one_file_per_partition(owned)
        metrics = self._write(
            self._clustered(rows),
            aggregates,
            "overwrite",
            partitionOverwriteMode="dynamic",
        )
        empty_df = no_rows(self.spark, self.schema).drop(*self.partition_by)
        for file in old_files:
            if files.exists(self.spark, file):
                empty_df.write.save(
                    file.rpartition("/")[0], self.file_format, "overwrite"
                )
        return metrics

    def folder(self, *values: object) -> str:
        """Return the directory for the given leading partition values, which must not need escaping."""
        return "/".join(
            [
                self.path,
                *(f"{name}={value}" for name, value in zip(self.partition_by, values)),
            ]
        )

    def _one_file_per_partition(self, directories: Iterable[str]) -> list[str]:
        """Return one data file path for each non-empty partition under ``directories``."""
        patterns = [
            files.escape_glob(directory)
            for directory in directories
            if files.exists(self.spark, directory)
        ]
        if not patterns:
            return []
        existing_df = self.spark.read.load(
            patterns, self.file_format, self.schema, basePath=self.path
        )
        partition_files = (
            existing_df.groupBy(*self.partition_by)
            .agg(first("_metadata.file_path"))
            .collect()
        )
        paths = [unquote(row[-1]) for row in partition_files]
        if unexpected_paths := [
            path
            for path in paths
            if not path.split("/")[-2].startswith(f"{self.partition_by[-1]}=")
        ]:
            raise ValueError(
                f"{unexpected_paths[0]} lies in no partition, so {self.path} holds some other table"
            )
        return paths

    def _folder_value(self, name: str) -> Column:
        value = col(name)
        return (
            when(_is_invalid_partition_value(name), _FALLBACK_PARTITION).otherwise(
                value
            )
            if name in self.free_text
            else value
        )

    def _stored_form(self, rows: DataFrame) -> DataFrame:
        rows = select_exact_columns(rows, self.schema.names)
        for name in self.free_text:
            original_value = when(_is_invalid_partition_value(name), col(name))
            rows = rows.withColumns(
                {name: self._folder_value(name), f"{name}_in_full": original_value}
            )
        return rows

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Prepare and rebalance rows so small partitions get one file and skewed ones are split across tasks."""
        rows = self._stored_form(rows)
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _write(
        self, rows: DataFrame, aggregates: dict[str, Column], mode: str, **options: str
    ) -> WriteMetrics:
        # Use a random attempt ID so this write cannot commit leftover output from a killed job.
        options[_ATTEMPT_OPTION] = str(1 + secrets.randbelow(2**31 - 1))
        if self.compression:
            options["compression"] = self.compression
        observation = Observation()
        metric_exprs = (
            expr.alias(name)
            for name, expr in {"rows": count("*"), **aggregates}.items()
        )
        rows.observe(observation, *metric_exprs).write.save(
            self.path,
            self.file_format,
            mode,
            list(self.partition_by),
            ignoreNullFields="false",
            **options,
        )
        return observation.get

    def _load(self, directories: list[str], **options: str) -> DataFrame:
        if not directories:
            return no_rows(self.spark, self.schema)
        patterns = [files.escape_glob(directory) for directory in directories]
        read_schema = schema(
            self.schema, **{f"{name}_in_full": STRING for name in self.free_text}
        )
        rows = self.spark.read.load(
            patterns, self.file_format, read_schema, mode="FAILFAST", **options
        )
        if self.free_text:
            # Restore fallback partitions separately so partition pruning still works for all the others.
            is_fallback = reduce(
                or_,
                (col(name).eqNullSafe(_FALLBACK_PARTITION) for name in self.free_text),
            )
            restored_cols = {
                name: coalesce(f"{name}_in_full", name) for name in self.free_text
            }
            rows = rows.filter(~is_fallback).unionByName(
                rows.filter(is_fallback).withColumns(restored_cols)
            )
        return select_exact_columns(rows, self.schema.names)

    def _folders(self, parent: str, partitions: list[tuple]) -> list[str]:
        """Return the existing directories under ``parent`` that match the tuples of remaining partition values."""
        subpartitions_by_value = defaultdict(list)
        for value, *rest in partitions:
            subpartitions_by_value[value or _NULL_PARTITION].append(tuple(rest))
        directories = []
        for name in files.list_child_names(self.spark, parent):
            if subpartitions := subpartitions_by_value.get(
                unquote(name.partition("=")[2])
            ):
                directories += (
                    self._folders(f"{parent}/{name}", subpartitions)
                    if subpartitions[0]
                    else [f"{parent}/{name}"]
                )
        return directories


def _is_invalid_partition_value(name: str) -> Column:
    value = col(name)
    max_bytes = _MAX_DIR_NAME_BYTES - len(f"{name}=")
    num_bytes = octet_length(value)
    is_too_long = (num_bytes > max_bytes // 3) & (
        num_bytes + 2 * regexp_count(value, lit(_ESCAPED_CHARS_PATTERN)) > max_bytes
    )
    return (
        is_too_long
        | value.contains("\0")
        | value.isin(_NULL_PARTITION, _FALLBACK_PARTITION)
    )


def value_count_aggregates(column: str, values: Iterable[str]) -> dict[str, Column]:
    """Build write aggregates that count the rows for each of a small set of known ``values`` in ``column``."""
    return {value: count_if(col(column) == value) for value in values}


def overwrite_and_read(
    rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema, partition_by)
    table.replace(rows)
    return table.read()
