"""Crash-safe merges into Parquet tables.

Spark overwrites a partition by deleting it and moving the new files in. A merge reads the rows that it
overwrites, so a crash between those two steps would lose data. Merged partitions are therefore staged
in the table's ``_merge`` directory before being copied into the table, and the next writer completes any
interrupted copy. A table's first merge has no existing data to protect and is written directly.

Concurrent writers to the same table are not supported.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame

from viewlake.files import JsonStateFile, ScratchDirectory
from viewlake.operators.joins import lookup
from viewlake.runs import logger
from viewlake.scratch import materialized
from viewlake.sinks.table import Table, WriteMetrics

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_ACTIVE_STAGING_DIRS: dict[str, ScratchDirectory] = {}


@dataclass(frozen=True)
class _MergeManifest:
    batch_id: int | None = None
    creating: bool = False
    """True if the table's first merge has started but not finished."""
    staged_at: str | None = None
    """Name of the staging directory with merged partitions still to be copied into the table."""


class MergeTable(Table):
    """A copy-on-write table, updated by rewriting the partitions affected by incoming rows."""

    def exists(self) -> bool:
        """Return whether the table exists, ignoring output of an interrupted first merge, which is simply rerun."""
        return super().exists() and not self._last_merge().creating

    def replace(self, rows: DataFrame, /, **aggregates: Column) -> WriteMetrics:
        """Overwrite the table, first recovering any interrupted merge so it cannot later clobber the new rows."""
        self.recover()
        metrics = super().replace(rows, **aggregates)
        if self._last_merge() != _MergeManifest():
            self._record(_MergeManifest())
        return metrics

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: MergeFunction,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``incoming_df`` with ``merge_fn(existing_df, incoming_df)``.

        Passing a ``batch_id`` makes the merge idempotent: a batch replayed after a restart is merged only once.
        """
        if batch_id is not None and self.has_merged(batch_id):
            return
        with self.paired_with_stored(incoming_df) as (existing_df, new_df):
            self.rewrite(merge_fn(existing_df, new_df), batch_id)

    def merged_batch(self) -> int | None:
        """Return the ID of the latest fully merged batch."""
        self.recover()
        manifest = self._last_merge()
        return None if manifest.creating else manifest.batch_id

    def has_merged(self, batch_id: int) -> bool:
        """Return whether an earlier run merged this batch. A stream only ever replays its latest batch."""
        last_merged_id = self.merged_batch()
        if last_merged_id is not None and last_merged_id > batch_id:
            raise RuntimeError(
                f"{self.path} holds batch {last_merged_id}, so it belongs to another checkpoint"
            )
        return last_merged_id == batch_id

    @contextmanager
    def paired_with_stored(
        self, incoming_df: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the existing rows of the affected partitions and ``incoming_df``, which is computed only once."""
        self.recover()
        if self.exists():
            with materialized(incoming_df) as new_df:
                yield self.read_partitions(new_df), new_df
        else:
            yield self.read(), incoming_df

    def rewrite(
        self, rows: DataFrame, batch_id: int | None = None, owned: Iterable[str] = ()
    ) -> None:
        """Like :meth:`replace_partitions`, but ``rows`` may be read from this table once it has been recovered."""
        if not self.exists():
            self._record(_MergeManifest(batch_id, creating=True))
            self.replace_partitions(rows)
            self._record(_MergeManifest(batch_id))
            return
        staging_dir = ScratchDirectory(self.spark, f"{self.path}/_merge", "rows")
        try:
            Table(self.spark, staging_dir.path, self.schema).append(rows)
        except Exception:
            staging_dir.discard()
            raise
        _ACTIVE_STAGING_DIRS[staging_dir.name] = staging_dir
        self._record(_MergeManifest(batch_id, staged_at=staging_dir.name))
        self.recover(owned)

    def recover(self, owned: Iterable[str] = ()) -> None:
        """Complete any pending merge by copying its staged partitions into the table."""
        manifest = self._last_merge()
        if not manifest.staged_at:
            return
        staging_table = Table(
            self.spark, f"{self.path}/_merge/{manifest.staged_at}", self.schema
        )
        self.replace_partitions(staging_table.read_existing(), owned)
        self._record(_MergeManifest(manifest.batch_id))
        if staging_dir := _ACTIVE_STAGING_DIRS.pop(manifest.staged_at, None):
            staging_dir.discard()
        else:
            logger.warning(
                "%s was left by a run that was killed, and is no longer needed",
                staging_table.path,
            )

    def _last_merge(self) -> _MergeManifest:
        return _MergeManifest(
            **JsonStateFile(self.spark, f"{self.path}/_merge/last").load(default={})
        )

    def _record(self, manifest: _MergeManifest) -> None:
        JsonStateFile(self.spark, f"{self.path}/_merge/last").save(asdict(manifest))


def merge_by_aggregation(keys: Sequence[str], **aggregates: Column) -> MergeFunction:
    """Return a merge function that unions existing and incoming rows and aggregates them by ``keys``."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        lambda existing_df, incoming_df: existing_df.unionByName(incoming_df)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def merge_by_upsert(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts incoming rows, replacing all existing rows with the same ``keys``."""

    def upsert(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        unmatched_df = lookup(
            existing_df,
            incoming_df.select(*keys).distinct(),
            keys,
            "anti",
            nulls_match=True,
        )
        return unmatched_df.unionByName(incoming_df)

    return upsert
