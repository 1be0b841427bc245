"""Train a trigram language model on a full corpus and score documents with it.

The model grows with the corpus, so it is never collected to a single machine. It consists of a table of exact
word counts and a set of trie shards in shared storage. Scoring shuffles each document's n-grams to their shards,
which return only partial sums per document.

Frequent words have their own ids. All other words share the id ``RARE`` in n-grams, and that class's probability
is split among them according to their exact counts, so the probabilities of all words still sum to one.
"""

import math
import uuid
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    log10,
    monotonically_increasing_id,
)

from viewlake import files
from viewlake.llm.arrays import (
    KeyIndex,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    records,
    find_run_offsets,
    segment_sums,
)
from viewlake.llm.blocks import BLOCK_SCHEMA, Exchange, iter_record_chunks
from viewlake.llm.documents import select_texts, total_text_bytes
from viewlake.llm.ngram_trie import (
    WILDCARD_ID,
    COST_STEPS,
    ID_BITS,
    NgramTrie,
    quantize_costs,
    encode_trie,
    encode_ngram_keys,
    decode_ngram_keys,
    write_trie,
)
from viewlake.llm.tasks import (
    Batches,
    to_binary_array,
    to_list_array,
    map_batches,
    map_groups,
    disable_broadcast,
    group_by_size,
    slice_batches,
    materialize,
)
from viewlake.llm.words import tokenize_on_whitespace, text_bytes
from viewlake.operators.joins import lookup
from viewlake.scratch import new_scratch_path

MAX_VOCABULARY_SIZE = 2**20
DISCOUNT = 1.0
SHARD_TOKENS = 2**21

END, RARE, _FIRST_WORD = 1, 2, 3

_POOL_TOKENS = 2**20
_WORD_BUCKET_BYTES = 32 * 1024**2
# Aggregate the costs of consecutive rows in the same bucket so that their row ids compress well.
_ROW_RANGE_BITS = 10
_COUNT_DTYPE = np.dtype([("key", "i8"), ("count", "i8")])
_LOOKUP_DTYPE = np.dtype([("key", "i8"), ("row", "i8")])


@dataclass(frozen=True)
class Vocabulary:
    """The index of frequent words, the training count per id, and the number of distinct training tokens."""

    index: KeyIndex
    counts: np.ndarray
    distinct_tokens: int

    @cached_property
    def tokens(self) -> int:
        """The total number of training tokens, including end-of-text tokens."""
        return int(self.counts.sum())

    @property
    def total_weight(self) -> int:
        """The add-one smoothing denominator: total tokens plus distinct tokens, plus one for the unknown word."""
        return self.tokens + self.distinct_tokens + 1

    @cached_property
    def unigrams(self) -> np.ndarray:
        """The add-one smoothed probability of each id. ``RARE`` covers all rare words and the unknown word."""
        weights = self.counts + 1.0
        weights[RARE] += self.distinct_tokens - self.index.size - (self.counts[END] > 0)
        return weights / self.total_weight

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids with ``END`` after each text, the per-text offsets, and the rare word hashes."""
        words = tokenize_on_whitespace(texts, lower_ascii=True)
        hashes = words.hashes()
        # The index returns -1 for out-of-vocabulary words, which maps them to ``RARE``.
        ids = (self.index.find(hashes) + _FIRST_WORD).astype("<i4")
        return (
            np.insert(ids, words.offsets[1:], END),
            lengths_to_offsets(words.counts + 1),
            hashes[ids == RARE],
        )


@dataclass(frozen=True)
class Sharding:
    """Partition n-grams by their previous word, splitting hot keys into ``parts`` by the word before it."""

    shards: int
    parts: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard that can score each n-gram."""
        previous, earlier, _ = decode_ngram_keys(keys)
        return self.of_part(previous, earlier % self.parts[previous])

    def of_part(self, previous: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Return the shard for each (previous word, part) pair."""
        return ((mix64(previous) >> 2).view(np.int64) + part) % self.shards


@dataclass(frozen=True)
class LanguageModel:
    """A broadcast :class:`Vocabulary` and :class:`Sharding`, plus tables of rare word counts and shard files."""

    vocabulary: Broadcast
    sharding: Broadcast
    rare_counts: DataFrame
    trie_files: DataFrame


def train_model(
    docs: DataFrame,
    vocabulary_words: int = MAX_VOCABULARY_SIZE,
    discount: float = DISCOUNT,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Count the words, bigrams and trigrams of all texts, and build the trie shards.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Null texts are treated as
    empty, and duplicate rows each count. At most ``vocabulary_words`` words get ids, which bounds the broadcast size.

    The default ``discount`` of 1 reduces the count of n-grams seen once to zero. They need no storage, and a training
    text gains nothing from having been seen, so its score is comparable with an unseen text's. ``shard_tokens``
    controls task size and does not affect scores.
    """
    if not 0 < discount <= 1 or vocabulary_words + _FIRST_WORD > 1 << ID_BITS:
        raise ValueError(
            f"The discount must be in (0, 1], and word ids must fit in {ID_BITS} bits"
        )
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    vocabulary, rare_counts = _choose_vocabulary(
        materialize(_count_words(texts)), texts.count(), vocabulary_words
    )
    shard_exchange = Exchange.sized(
        spark, _COUNT_DTYPE, vocabulary.tokens, shard_tokens
    )
    parts = np.clip(
        -(-2 * vocabulary.counts // shard_tokens), 1, shard_exchange.buckets
    ).astype(np.int32)

    broadcast = spark.sparkContext.broadcast
    vocabulary = broadcast(vocabulary)
    sharding = broadcast(Sharding(shard_exchange.buckets, parts))
    trie_files = _build_tries(texts, vocabulary, sharding, shard_exchange, discount)
    return LanguageModel(vocabulary, sharding, rare_counts, trie_files)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is the add-one unigram baseline.
    A null or empty text is scored as a single end token. Every row is scored regardless of its id; other columns
    are ignored. A model trained on an empty corpus scores every text as 0.
    """
    vocabulary = model.vocabulary.value
    encoded = materialize(
        _encode_texts(select_texts(docs), model.vocabulary).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    rare_words = encoded.select("row", explode("rare_words").alias("key"))
    known_rare = lookup(rare_words, model.rare_counts, ["key"], "inner").groupBy("row")
    known_rare = known_rare.agg(
        count("*").alias("rare_known"), F.sum(log10(col("count") + 1)).alias("rare_log")
    )
    totals = encoded.join(_compute_ngram_costs(encoded, model), "row").join(
        known_rare, "row", "left"
    )

    rare_weight = vocabulary.unigrams[RARE] * vocabulary.total_weight
    rare_log_prob = col("rare_log") - col("n_rare") * math.log10(rare_weight)
    score = least(rare_log_prob - col("cost") / COST_STEPS, lit(0.0))
    base_score = (
        col("frequent_log")
        + col("rare_log")
        - col("n_tokens") * math.log10(vocabulary.total_weight)
    )
    return totals.fillna(0, ["rare_known", "rare_log"]).select(
        "doc_id",
        "n_tokens",
        (col("frequent_known") + col("rare_known")).alias("n_known"),
        lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _count_keys(keys: np.ndarray) -> np.ndarray:
    unique_keys, counts = np.unique(keys, return_counts=True)
    return records(_COUNT_DTYPE, key=unique_keys, count=counts)


def _sum_counts_by_key(counts: np.ndarray) -> np.ndarray:
    """Sum counts into one ``_COUNT_DTYPE`` record per key, sorted by key."""
    counts = counts.take(np.argsort(counts["key"]))
    offsets = find_run_offsets(counts["key"])
    return records(
        _COUNT_DTYPE,
        key=counts["key"][offsets[:-1]],
        count=segment_sums(counts["count"], offsets),
    )


def _totals(exchange: Exchange, blocks: DataFrame) -> DataFrame:
    """Return the total ``count`` per ``key`` across blocks of ``_COUNT_DTYPE`` records."""

    def aggregate_bucket(bucket: np.ndarray) -> pa.Table:
        totals = _sum_counts_by_key(bucket)
        return pa.table(
            {name: np.ascontiguousarray(totals[name]) for name in _COUNT_DTYPE.names}
        )

    return exchange.reduce(blocks, aggregate_bucket, "key bigint, count bigint")


def _count_words(texts: DataFrame) -> DataFrame:
    exchange = Exchange.sized(
        texts.sparkSession, _COUNT_DTYPE, total_text_bytes(texts), _WORD_BUCKET_BYTES
    )

    def emit_partial_counts(batches: Batches) -> Batches:
        hashes = (
            tokenize_on_whitespace(batch["text"], lower_ascii=True).hashes()
            for batch in slice_batches(batches)
        )
        for chunk in group_by_size(hashes, 2 * _POOL_TOKENS):
            counts = _count_keys(np.concatenate(chunk).view(np.int64))
            yield from exchange.scatter(
                counts, counts["key"] % exchange.buckets
            ).to_batches()

    return _totals(exchange, map_batches(texts, emit_partial_counts, BLOCK_SCHEMA))


def _choose_vocabulary(
    word_counts: DataFrame, n_texts: int, max_size: int
) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary of frequent words and the counts of the remaining rare words.

    Uses the lowest count cutoff that leaves at most ``max_size`` frequent words. Words seen once are always rare.
    """
    # The histogram is safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
    histogram = word_counts.groupBy("count").agg(count("*").alias("words")).toArrow()
    frequencies, n_words = (
        column.to_numpy()
        for column in histogram.sort_by([("count", "descending")]).columns
    )
    is_rare = (np.cumsum(n_words) > max_size) | (frequencies == 1)
    max_rare_count = int(frequencies[is_rare].max(initial=0))

    frequent_words = word_counts.filter(col("count") > max_rare_count).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("key", "ascending")]
    )
    counts = np.append(
        np.zeros(_FIRST_WORD, np.int64), frequent_words["count"].to_numpy()
    )
    counts[END], counts[RARE] = n_texts, (frequencies * n_words)[is_rare].sum()
    index = KeyIndex.of(frequent_words["key"].to_numpy().view(np.uint64))
    return Vocabulary(
        index, counts, int(n_words.sum()) + (n_texts > 0)
    ), word_counts.filter(col("count") <= max_rare_count)


def _build_prediction_ngrams(ids: np.ndarray) -> np.ndarray:
    """Return the n-gram key for each token of complete texts. A text's first token has only ``END`` as context."""
    previous = np.roll(ids, 1)
    return encode_ngram_keys(
        previous, np.where(previous == END, WILDCARD_ID, np.roll(ids, 2)), ids
    )


def _build_tries(
    texts: DataFrame,
    vocabulary: Broadcast,
    sharding: Broadcast,
    shard_exchange: Exchange,
    discount: float,
) -> DataFrame:
    """Write the trie shards and return their file paths. N-grams are first aggregated by full key to avoid skew."""
    count_exchange = Exchange.sized(
        texts.sparkSession, _COUNT_DTYPE, 2 * shard_exchange.buckets, 1
    )
    output_dir = files.qualify_path(
        texts.sparkSession, new_scratch_path(texts.sparkSession, "tries")
    )

    def count_ngrams(batches: Batches) -> Batches:
        for chunk in group_by_size(
            (
                vocabulary.value.encode(batch["text"])[0]
                for batch in slice_batches(batches)
            ),
            _POOL_TOKENS,
        ):
            ids = np.concatenate(chunk)
            previous = np.roll(ids, 1)
            for keys in (
                _build_prediction_ngrams(ids)[previous != END],
                encode_ngram_keys(previous, WILDCARD_ID, ids),
            ):
                counts = _count_keys(keys)
                yield from count_exchange.scatter(
                    counts, mix64(counts["key"]) % count_exchange.buckets
                ).to_batches()

    def route_to_shards(bucket: np.ndarray) -> pa.Table:
        counts = _sum_counts_by_key(bucket)
        counts = counts[counts["count"] > discount]
        previous, earlier, word = decode_ngram_keys(counts["key"])
        # A bigram also serves as a trigram context, and must be replicated to every part of its first word.
        context_indices = np.flatnonzero((earlier == WILDCARD_ID) & (word != END))
        contexts = counts[context_indices]
        contexts["key"] = encode_ngram_keys(
            word[context_indices], previous[context_indices], WILDCARD_ID
        )
        trigram_records = np.concatenate([counts[earlier != WILDCARD_ID], contexts])
        n_replicas = np.where(earlier == WILDCARD_ID, sharding.value.parts[previous], 0)
        shard_ids = sharding.value.of(trigram_records["key"]), sharding.value.of_part(
            previous.repeat(n_replicas), concat_ranges(0, n_replicas)
        )
        return shard_exchange.scatter(
            np.concatenate([trigram_records, counts.repeat(n_replicas)]),
            np.concatenate(shard_ids),
        )

    def write_shard(shard: pa.Table) -> pa.Table:
        counts = _sum_counts_by_key(shard_exchange.gather(shard))
        vocab = vocabulary.value
        # Each task attempt writes to a unique path, and only the successful attempt's file is ever referenced.
        path = f"{output_dir}/{uuid.uuid4().hex}.trie"
        write_trie(
            path,
            encode_trie(
                counts["key"].copy(),
                counts["count"],
                vocab.counts,
                vocab.unigrams,
                discount,
            ),
        )
        return pa.table({"bucket": shard["bucket"][:1], "file": [path]})

    sharded_counts = shard_exchange.deliver(
        count_exchange.reduce(
            map_batches(texts, count_ngrams, BLOCK_SCHEMA),
            route_to_shards,
            BLOCK_SCHEMA,
        )
    )
    return materialize(
        map_groups(
            sharded_counts, ["bucket"], write_shard, "bucket bigint, file string"
        )
    )


def _encode_texts(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return each text's token ids, rare word hashes, and the frequent words' share of its unigram statistics."""

    def encode_batches(batches: Batches) -> Batches:
        log_counts = np.log10(vocabulary.value.counts + 1)
        log_counts[RARE] = 0
        for batch in slice_batches(batches):
            ids, offsets, rare_words = vocabulary.value.encode(batch["text"])
            token_log_counts = log_counts.take(ids)
            n_rare = segment_sums(ids == RARE, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_binary_array(ids, offsets),
                    "rare_words": to_list_array(
                        rare_words.view(np.int64), lengths_to_offsets(n_rare)
                    ),
                    "n_tokens": np.diff(offsets),
                    "n_rare": n_rare,
                    "frequent_known": segment_sums(token_log_counts > 0, offsets),
                    "frequent_log": segment_sums(token_log_counts, offsets),
                }
            )

    stats_schema = (
        "n_tokens bigint, n_rare bigint, frequent_known bigint, frequent_log double"
    )
    return map_batches(
        texts,
        encode_batches,
        f"doc_id bigint, ids binary, rare_words array<bigint>, {stats_schema}",
    )


def _compute_ngram_costs(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the total n-gram ``cost`` of the tokens in each ``row``."""
    spark = encoded.sparkSession
    vocabulary = model.vocabulary
    sharding = model.sharding
    shard_exchange = Exchange.sized(spark, _LOOKUP_DTYPE, sharding.value.shards, 1)
    row_exchange = Exchange.sized(
        spark,
        _COUNT_DTYPE,
        encoded.agg(F.sum("n_tokens")).first()[0] or 0,
        2 * _POOL_TOKENS,
    )

    def build_queries(batch: pa.RecordBatch) -> np.ndarray:
        data, byte_offsets = text_bytes(batch["ids"])
        row_ids = np.repeat(batch["row"].to_numpy(), np.diff(byte_offsets) // 4)
        return records(
            _LOOKUP_DTYPE, key=_build_prediction_ngrams(data.view("<i4")), row=row_ids
        )

    def route_queries(batches: Batches) -> Batches:
        for chunk in group_by_size(
            map(build_queries, slice_batches(batches, "ids")), _POOL_TOKENS
        ):
            queries = np.concatenate(chunk)
            yield from shard_exchange.scatter(
                queries, sharding.value.of(queries["key"])
            ).to_batches()

    def score_queries(batches: Batches) -> Batches:
        unigram_costs = quantize_costs(vocabulary.value.unigrams)
        for path, queries in iter_record_chunks(
            batches, "file", _LOOKUP_DTYPE, _POOL_TOKENS // 4
        ):
            keys, inverse = np.unique(queries["key"], return_inverse=True)
            costs = (
                NgramTrie.open(path).costs(keys, unigram_costs)
                if path
                else unigram_costs[decode_ngram_keys(keys)[2]]
            )
            row_offsets = find_run_offsets(queries["row"])
            partial_sums = records(
                _COUNT_DTYPE,
                key=queries["row"][row_offsets[:-1]],
                count=segment_sums(costs[inverse], row_offsets),
            )
            yield from row_exchange.scatter(
                partial_sums,
                mix64(partial_sums["key"] >> _ROW_RANGE_BITS) % row_exchange.buckets,
            ).to_batches()

    # Any task can open any shard, so Spark is free to split a skewed partition.
    queries = shard_exchange.deliver(
        map_batches(encoded.select("row", "ids"), route_queries, BLOCK_SCHEMA)
    )
    queries_by_shard = lookup(queries, disable_broadcast(model.trie_files), ["bucket"])
    return _totals(
        row_exchange, map_batches(queries_by_shard, score_queries, BLOCK_SCHEMA)
    ).toDF("row", "cost")
