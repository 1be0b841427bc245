"""Benchmark decontamination: detect documents that contain benchmark items, even if fragmented or reordered.

Each task joins its documents' *seeds* (short word n-grams) against a broadcast hash table of the items' seeds.
Candidate pairs whose shared seeds could reach the coverage threshold are then verified with greedy string tiling.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewlake.llm.arrays import (
    KeyIndex,
    span_coverage_mask,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from viewlake.llm.documents import (
    doc_key,
    sanitize_text,
    select_texts,
    total_text_bytes,
)
from viewlake.llm.string_tiling import Tile, find_greedy_tiles
from viewlake.llm.tasks import (
    Batches,
    map_batches,
    ship_library,
    slice_batches,
    materialize,
)
from viewlake.llm.words import NgramHasher, tokenize_normalized
from viewlake.operators.frames import union_all
from viewlake.operators.joins import lookup

MIN_TILE_WORDS = 4
COVERAGE_THRESHOLD = 0.5
BLOCK_BYTES = 8 * 1024**2

_LEAK_SCHEMA = (
    "doc_id bigint, doc_key bigint, item_id bigint, coverage double, "
    "tiles array<struct<item_start: int, doc_start: int, length: int>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    coverage: float = COVERAGE_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return a row per document-item pair whose matching tiles cover at least ``coverage`` of the item's words.

    ``benchmark`` must have ``item_id`` and ``text``. It is broadcast in blocks of about ``block_bytes``, and each
    block requires one scan of the documents. The output columns are ``doc_id``, ``doc_key``, ``item_id``,
    ``coverage`` and ``tiles`` (as word positions). Matching ignores case and punctuation.

    Tiles span at least ``min_tile_words`` words, so null, empty and shorter texts never match on either side. Each
    row is evaluated independently, even if its id is null or duplicated. Other columns are ignored.
    """
    texts = select_texts(docs, doc_key(docs))
    schema = to_arrow_schema(StructType.fromDDL(_LEAK_SCHEMA))

    def search_index(index: Broadcast) -> DataFrame:
        def match_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                ids = batch.drop_columns("text").to_pylist()
                rows = [
                    ids[doc_idx] | leak
                    for doc_idx, leak in index.value.leaks(batch["text"])
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

        return materialize(map_batches(texts, match_batches, _LEAK_SCHEMA))

    return union_all(
        map(
            search_index,
            _broadcast_seed_indexes(benchmark, min_tile_words, coverage, block_bytes),
        )
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items``, and its top leak's ``item_id`` and ``coverage``.

    The top leak has the highest coverage, with ties broken by lowest ``item_id``. Clean rows get a null item and coverage 0.
    """
    leak_stats = (
        leaks.select("doc_key", "item_id", "coverage").distinct().groupBy("doc_key")
    )
    leak_stats = leak_stats.agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    flagged = lookup(select_texts(docs, doc_key(docs)), leak_stats, ["doc_key"]).fillna(
        {"n_items": 0, "coverage": 0.0}
    )
    return flagged.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "coverage",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    coverage: float = COVERAGE_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` would match, preserving all columns and without shuffling ``docs``."""

    def filter_clean_rows(df: DataFrame, index: Broadcast) -> DataFrame:
        @arrow_udf("boolean")
        def is_clean(texts: pa.Array) -> pa.Array:
            clean_flags = []
            for batch in slice_batches([pa.record_batch({"text": texts})]):
                contaminated = {
                    doc_idx for doc_idx, _ in index.value.leaks(batch["text"])
                }
                clean_flags += (
                    doc_idx not in contaminated for doc_idx in range(len(batch))
                )
            return pa.array(clean_flags, pa.bool_())

        return df.where(is_clean(sanitize_text(df["text"])))

    ship_library(docs.sparkSession)
    for block_idx, index in enumerate(
        _broadcast_seed_indexes(benchmark, min_tile_words, coverage, block_bytes)
    ):
        # Materialize the previous block's output so that workers never hold two indexes at once.
        docs = filter_clean_rows(materialize(docs) if block_idx else docs, index)
    return docs


def _broadcast_seed_indexes(
    benchmark: DataFrame, seed_words: int, coverage: float, block_bytes: int
) -> Iterator[Broadcast]:
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text(col("text")).alias("text")
    ).distinct()
    num_blocks = max(1, math.ceil(total_text_bytes(items) / block_bytes))
    for block_idx in range(num_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        ).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(
            _SeedIndex(block_items, seed_words, coverage)
        )


class _SeedIndex:
    """The word hashes and seeds of a block of benchmark items, with an inverted index from seed to candidate items."""

    def __init__(self, items: pa.Table, seed_words: int, coverage: float):
        self._seed_words = seed_words
        self._coverage = coverage
        self._item_ids = items["item_id"].combine_chunks()
        words = tokenize_normalized(items["text"].combine_chunks())
        self._words = words.hashes()
        self._word_offsets = words.offsets
        starts, self._seed_offsets = words.windows(seed_words)
        seed_hashes, self._seeds = np.unique(
            NgramHasher(self._words).between(starts, starts + seed_words),
            return_inverse=True,
        )
        self._index = KeyIndex.of(seed_hashes)

        is_indexed = self._telling_seeds()
        postings = np.unique(
            self._seeds[is_indexed] << 32
            | offsets_to_segment_ids(self._seed_offsets)[is_indexed]
        )
        self._listed_items = postings & 0xFFFFFFFF
        self._listing_offsets = lengths_to_offsets(
            np.bincount(postings >> 32, minlength=len(seed_hashes))
        )

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        """For each match, yield the text's index and a dict of the matched item's id, coverage and tiles."""
        words = tokenize_normalized(texts)
        hashes = words.hashes()
        starts, offsets = words.windows(self._seed_words)
        seeds = self._index.find(
            NgramHasher(hashes).between(starts, starts + self._seed_words)
        )
        hits = np.flatnonzero(seeds >= 0)
        hits = np.unique(
            (np.searchsorted(offsets, hits, "right") - 1) << 32 | seeds[hits]
        )
        for start, end in pairwise(find_run_offsets(hits >> 32)):
            doc_idx = int(hits[start] >> 32)
            doc_seeds = hits[start:end] & 0xFFFFFFFF
            for item_idx, coverage, tiles in self._tiled(
                hashes[words.offsets[doc_idx] : words.offsets[doc_idx + 1]], doc_seeds
            ):
                yield doc_idx, {
                    "item_id": self._item_ids[item_idx].as_py(),
                    "coverage": coverage,
                    "tiles": tiles,
                }

    def _tiled(
        self, doc_words: np.ndarray, doc_seeds: np.ndarray
    ) -> Iterator[tuple[int, float, list[Tile]]]:
        starts = self._listing_offsets[doc_seeds]
        for item_idx in set(
            self._listed_items[
                concat_ranges(starts, self._listing_offsets[doc_seeds + 1] - starts)
            ].tolist()
        ):
            item_seeds = self._seeds[
                self._seed_offsets[item_idx] : self._seed_offsets[item_idx + 1]
            ]
            is_shared = (
                doc_seeds.take(np.searchsorted(doc_seeds, item_seeds), mode="clip")
                == item_seeds
            )
            if self._could_cover(is_shared):
                item_words = self._words[
                    self._word_offsets[item_idx] : self._word_offsets[item_idx + 1]
                ]
                tiles = find_greedy_tiles(item_words, doc_words, self._seed_words)
                if (
                    coverage := sum(tile.length for tile in tiles) / len(item_words)
                ) >= self._coverage:
                    yield item_idx, coverage, tiles

    def _could_cover(self, seed_mask: np.ndarray) -> bool:
        """Check whether an item's selected seeds span enough of its words to reach the coverage threshold."""
        starts = np.flatnonzero(seed_mask)
        num_words = len(seed_mask) + self._seed_words - 1
        return (
            np.count_nonzero(
                span_coverage_mask(num_words, starts, starts + self._seed_words)
            )
            / num_words
            >= self._coverage
        )

    def _telling_seeds(self) -> np.ndarray:
        """Return a mask of the seeds to index, pruning each item's most frequent seeds without losing any match.

        Without pruning, a common phrase would pair every item that contains it with every document that does.
        """
        frequencies = np.bincount(self._seeds)[self._seeds]
        is_indexed = frequencies == 1
        for item_idx in np.unique(
            offsets_to_segment_ids(self._seed_offsets)[~is_indexed]
        ):
            item_slice = slice(
                self._seed_offsets[item_idx], self._seed_offsets[item_idx + 1]
            )
            cutoff = 1
            while cutoff < frequencies[item_slice].max() and self._could_cover(
                frequencies[item_slice] > cutoff
            ):
                cutoff *= 2
            is_indexed[item_slice] = frequencies[item_slice] <= cutoff
        return is_indexed
