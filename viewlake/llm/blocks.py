"""Block-based shuffle for small fixed-width records.

Shuffling one row per word would spend most of an operator's time and disk space on row overhead. Instead, each task
emits one row per destination, containing a compressed block of that destination's records split into byte planes.

With millions of buckets, each block would hold only one record, so a task writes to at most ``FAN_OUT``
destinations. Above that limit, records are first shuffled to a range of buckets and then repartitioned within it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from viewlake.llm.arrays import records, find_run_offsets
from viewlake.llm.tasks import Batches, map_batches, map_groups, group_by_size

BLOCK_SCHEMA = "bucket bigint, block binary"
FAN_OUT = 4096

_RELAY_CHUNK_RECORDS = 2**20


@dataclass(frozen=True)
class Exchange:
    """A multi-stage shuffle of ``dtype`` records into ``buckets``. ``spans`` holds each stage's bucket range width."""

    dtype: np.dtype
    buckets: int
    spans: tuple[int, ...]

    @classmethod
    def sized(
        cls, spark: SparkSession, dtype: np.dtype, total: int, per_bucket: int
    ) -> "Exchange":
        """Size an exchange for ``per_bucket`` per bucket and at least one bucket per core. Sizing never affects results."""
        buckets = max(
            math.ceil(total / per_bucket), spark.sparkContext.defaultParallelism
        )
        spans = (1,)
        while spans[0] * FAN_OUT < buckets:
            spans = (spans[0] * FAN_OUT, *spans)
        return cls(dtype, buckets, (math.ceil(buckets / FAN_OUT), *spans[1:]))

    def scatter(self, rows: np.ndarray, buckets: np.ndarray) -> pa.Table:
        """Partition records into ``BLOCK_SCHEMA`` rows for the first stage, preserving order. Runs inside a task."""
        return _build_blocks(rows, buckets.astype(np.int64), self.spans[0])

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Run all shuffle stages but the last, after which ``bucket`` is the final bucket of each block's records."""
        for span in self.spans[1:]:
            partitioned = blocks.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            blocks = map_batches(
                partitioned, partial(_relay_blocks, self.dtype, span), BLOCK_SCHEMA
            )
        return blocks

    def reduce(
        self, blocks: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle scattered blocks to their final buckets and apply ``func`` to all records of each bucket."""
        return map_groups(
            self.deliver(blocks),
            ["bucket"],
            lambda bucket: func(self.gather(bucket)),
            schema,
        )

    def gather(self, blocks: pa.Table) -> np.ndarray:
        """Decompress delivered blocks into a single array of records. Runs inside a task."""
        return np.concatenate(
            [
                np.empty(0, self.dtype),
                *(_decompress_records(block, self.dtype) for block in blocks["block"]),
            ]
        )


def iter_record_chunks(
    batches: Batches, key_column: str, dtype: np.dtype, size: int
) -> Iterator[tuple[object, np.ndarray]]:
    """Yield ``(key, records)`` in chunks of about ``size`` records. The blocks must be sorted by ``key_column``."""
    keyed_blocks = (
        pair
        for batch in batches
        for pair in zip(batch[key_column].to_pylist(), batch["block"])
    )
    for key, group in groupby(keyed_blocks, key=lambda pair: pair[0]):
        for chunk in group_by_size(
            (_decompress_records(block, dtype) for _, block in group), size
        ):
            yield key, np.concatenate(chunk)


def _bucketed_dtype(dtype: np.dtype) -> np.dtype:
    return np.dtype([("record", dtype), ("bucket", "i4")])


def _relay_blocks(dtype: np.dtype, span: int, batches: Batches) -> Batches:
    for _, rows in iter_record_chunks(
        batches, "bucket", _bucketed_dtype(dtype), _RELAY_CHUNK_RECORDS
    ):
        yield from _build_blocks(
            rows["record"].copy(), rows["bucket"].astype(np.int64), span
        ).to_batches()


def _build_blocks(rows: np.ndarray, buckets: np.ndarray, span: int) -> pa.Table:
    if span > 1:
        rows = records(_bucketed_dtype(rows.dtype), record=rows, bucket=buckets)
    sort_keys = np.sort(buckets // span << 32 | np.arange(len(rows)))
    destinations = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    offsets = find_run_offsets(destinations)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        _compress_records(rows.take(order[start:end]), compressor)
        for start, end in pairwise(offsets)
    ]
    return pa.table(
        {"bucket": destinations[offsets[:-1]], "block": pa.array(blocks, pa.binary())}
    )


def _compress_records(rows: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    stream = compressor.compressobj(rows.nbytes)
    planes = np.ascontiguousarray(rows.view(np.uint8).reshape(len(rows), -1).T)
    # Flush after each byte plane so that it is entropy-coded separately.
    parts = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*parts, stream.flush()])


def _decompress_records(block: pa.BinaryScalar, dtype: np.dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(block.as_buffer()), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return planes.T.ravel().view(dtype)
