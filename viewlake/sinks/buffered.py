"""Merge-on-read streaming state, where a micro-batch normally writes only its own rows.

A merge rewrites entire partitions, even if few rows change. Batches are therefore buffered alongside the table,
applied at read time, and periodically merged in bulk.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, rank

from viewlake.files import JsonStateFile
from viewlake.operators.frames import no_rows
from viewlake.operators.joins import lookup
from viewlake.schemas import LONG, schema
from viewlake.sinks.merge import MergeTable
from viewlake.sinks.table import Table

BATCHES_PER_MERGE = 60


@dataclass(frozen=True, eq=False)
class UpdateStrategy:
    """Defines how a key's rows, each tagged with its source ``batch_id``, are reduced to that key's state."""

    keys: Sequence[str]
    fold: Callable[[DataFrame], DataFrame]
    tombstone: str | None = None
    """Name of the boolean column that marks a key as deleted."""


def aggregate_strategy(keys: Sequence[str], **aggregates: Column) -> UpdateStrategy:
    """Return a strategy that aggregates all rows for each key."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return UpdateStrategy(keys, lambda rows: rows.groupBy(*keys).agg(*agg_exprs))


def latest_batch_strategy(
    keys: Sequence[str], tombstone: str | None = None
) -> UpdateStrategy:
    """Return a strategy that keeps each key's rows from its latest batch. Requires few rows per key and batch."""
    batch_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("batch_id")))
    return UpdateStrategy(
        keys,
        lambda rows: rows.withColumn("_age", batch_rank).filter(col("_age") == 1),
        tombstone,
    )


class BufferedTable:
    """Wraps ``table`` with a ring buffer of pending batches, stored as partitions under ``_waiting``."""

    def __init__(self, table: MergeTable, strategy: UpdateStrategy):
        self._table = table
        self._update = strategy
        buffer_schema = schema(table.schema, batch_id=LONG, slot=LONG)
        self._slots = Table(
            table.spark, f"{table.path}/_waiting/batches", buffer_schema, ("slot",)
        )
        self._waiting = JsonStateFile(table.spark, f"{table.path}/_waiting/ids")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Buffer or merge a batch, skipping it if an earlier run already added it."""
        if self.has(batch_id):
            return
        rows = rows.select(*self._table.schema.names, lit(batch_id).alias("batch_id"))
        rows = rows.withColumn("slot", lit(batch_id % BATCHES_PER_MERGE)).to(
            self._slots.schema
        )
        last_merged_id = self._table.merged_batch()
        if last_merged_id is None or batch_id - last_merged_id >= BATCHES_PER_MERGE:
            self._table.merge(
                self._waiting_rows().unionByName(rows), self._applied, batch_id
            )
        else:
            self._slots.replace_partitions(rows)
            self._waiting.save([*self._waiting_ids(), batch_id])

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been buffered or merged."""
        return batch_id in self._waiting_ids() or self._table.has_merged(batch_id)

    def flush(self) -> None:
        """Merge all pending batches now, making them visible to plain Parquet readers."""
        if pending_ids := self._waiting_ids():
            self._table.merge(self._waiting_rows(), self._applied, max(pending_ids))

    def read(self, partitions_df: DataFrame | None = None) -> DataFrame:
        """Read the current state, optionally limited to the partitions in ``partitions_df``."""
        has_pending = bool(self._waiting_ids())
        rows = (
            self._table.read()
            if partitions_df is None
            else self._table.read_partitions(partitions_df)
        )
        if has_pending:
            changes_df = self._waiting_rows()
            partition_cols = self._table.partition_by
            if partitions_df is not None:
                changes_df = lookup(
                    changes_df,
                    partitions_df.select(*partition_cols).distinct(),
                    partition_cols,
                    "semi",
                    nulls_match=True,
                )
            rows = self._applied(rows, changes_df)
        return self._alive(rows)

    def _waiting_ids(self) -> list[int]:
        last_merged_id = self._table.merged_batch()
        return [
            batch_id
            for batch_id in self._waiting.load(default=[])
            if batch_id > last_merged_id
        ]

    def _waiting_rows(self) -> DataFrame:
        if pending_ids := self._waiting_ids():
            return self._slots.read().filter(col("batch_id").isin(pending_ids))
        return no_rows(self._table.spark, self._slots.schema)

    def _alive(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter(~col(self._update.tombstone))
            if self._update.tombstone
            else rows
        )

    def _applied(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply changes. New tombstones stay until the next merge, or an emptied partition would not be overwritten."""
        keys, existing_df = self._update.keys, self._alive(existing_df)
        changed_keys_df = changes_df.select(*keys).distinct()
        matched_df, unmatched_df = (
            lookup(existing_df, changed_keys_df, keys, how, nulls_match=True)
            for how in ("semi", "anti")
        )
        updated_df = self._update.fold(
            matched_df.withColumn("batch_id", lit(-1)).unionByName(
                changes_df.drop("slot")
            )
        )
        return unmatched_df.unionByName(updated_df.select(*existing_df.columns))
