"""Score documents for toxicity with a convolutional classifier and filter them using per-language thresholds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from viewlake.llm.documents import doc_key, select_texts, anti_join_by_doc_key
from viewlake.llm.tasks import Batches, map_batches, slice_batches, materialize
from viewlake.llm.text_cnn import TextCnn
from viewlake.llm.words import tokenize_normalized
from viewlake.operators.frames import union_all
from viewlake.operators.joins import lookup
from viewlake.operators.ranking import top_k_per_group

SAMPLE_ROWS = 16_000
SAMPLE_BYTES = 32 * 1024**2
DEFAULT_THRESHOLD = 0.5
MIN_CALIBRATION_EXAMPLES = 20

_THRESHOLD_STEPS = 100
_SIGNATURE_WORDS = 4


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``lang``, ``score``, the language's ``threshold`` and ``rejected`` for each row.

    ``docs`` must also have ``lang``, and ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The classifier is trained on
    at most ``sample_rows`` labeled documents totaling at most ``sample_bytes`` of text; thresholds are calibrated
    on all labeled documents. Scores depend only on the text, and null text is scored as empty.

    Null labels and labels without an id are ignored, and an id with conflicting labels counts as toxic. Without toxic
    examples, nothing is rejected. Every row gets a result regardless of its id; other columns are ignored.
    """
    labels = labels.filter(col("toxic").cast("int").isin(0, 1) & isnotnull("doc_id"))
    labels = materialize(
        labels.groupBy("doc_id").agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    scores = materialize(
        score_texts(docs, fit_classifier(docs, labels, sample_rows, sample_bytes))
    )
    thresholds = calibrate_thresholds(lookup(scores, labels, ["doc_id"], "inner"))
    scores_with_thresholds = lookup(
        scores, thresholds, ["lang"], nulls_match=True
    ).fillna({"threshold": DEFAULT_THRESHOLD})
    return scores_with_thresholds.withColumn(
        "rejected", col("score") >= col("threshold")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the rows that :func:`classify_toxicity` rejects, preserving all columns."""
    return anti_join_by_doc_key(
        docs, classify_toxicity(docs, labels).filter("rejected")
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> TextCnn:
    """Train on a sample of full texts, given one label per id. Each class gets up to half of the row and byte limits."""
    sample = _sample_training_data(docs, labels, sample_rows // 2, sample_bytes // 2)
    return TextCnn.fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy())


def score_texts(docs: DataFrame, classifier: TextCnn) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``lang`` and a ``score`` between 0 and 1 for each full text."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(classifier)

    def score_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield batch.drop_columns("text").append_column(
                "score", broadcast_model.value.scores(batch["text"])
            )

    texts = select_texts(docs, doc_key(docs), docs["lang"].cast("string").alias("lang"))
    return map_batches(
        texts,
        score_partition,
        "doc_id bigint, doc_key bigint, lang string, score double",
    )


def calibrate_thresholds(
    examples: DataFrame, min_examples: int = MIN_CALIBRATION_EXAMPLES
) -> DataFrame:
    """Find the ``threshold`` that maximizes F1 per language, in steps of 0.01, from (``lang``, ``score``, ``toxic``).

    Ties go to the threshold closest to the default. Languages with fewer than ``min_examples`` of either class are
    omitted, and null is treated as a separate language.
    """
    histogram = examples.groupBy(
        "lang", floor(col("score") * _THRESHOLD_STEPS).alias("step")
    ).agg(F.sum("toxic").alias("toxic"), count("*").alias("examples"))
    is_rejected = (col("step") >= col("cut")).cast("int")
    threshold_stats = (
        histogram.withColumn(
            "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.sum(is_rejected * col("toxic")).alias("caught"),
            F.sum(is_rejected * col("examples")).alias("rejected"),
            F.sum("toxic").alias("toxic"),
            F.sum(col("examples") - col("toxic")).alias("clean"),
        )
        .filter(least("toxic", "clean") >= max(min_examples, 1))
    )
    f1 = 2 * col("caught") / (col("rejected") + col("toxic"))
    ranking_key = struct(f1, -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold")
    return threshold_stats.groupBy("lang").agg(
        max_by("threshold", ranking_key).alias("threshold")
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, rows_per_label: int, bytes_per_label: int
) -> pa.Table:
    """Return ``text`` and ``toxic`` for a deterministic random sample within the per-label row and byte limits.

    Texts are deduplicated by MinHash signature, since near-duplicates would make all their rare words look predictive.
    """
    sampled_labels = union_all(
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(rows_per_label)
        for label in (0, 1)
    )
    texts = select_texts(docs, doc_key(docs)).filter(
        octet_length("text") <= bytes_per_label
    )
    texts = texts.join(broadcast(sampled_labels), "doc_id").select(
        "doc_key", "text", "toxic"
    )
    texts_with_signatures = map_batches(
        texts,
        _add_minhash_signatures,
        "doc_key bigint, text string, toxic int, signature bigint",
    )
    candidates = materialize(
        top_k_per_group(texts_with_signatures, ["signature", "toxic"], ["doc_key"], 1)
    )

    def take_within_limits(label: int) -> DataFrame:
        label_candidates = candidates.filter(col("toxic") == label)
        keys, sizes = (
            label_candidates.select("doc_key", octet_length("text"))
            .orderBy("doc_key")
            .limit(rows_per_label)
            .toArrow()
        )
        selected_keys = keys.to_numpy()[np.cumsum(sizes.to_numpy()) <= bytes_per_label]
        return (
            label_candidates.filter(col("doc_key") <= int(selected_keys[-1]))
            if len(selected_keys)
            else label_candidates
        )

    return union_all(map(take_within_limits, (0, 1))).toArrow().sort_by("doc_key")


def _add_minhash_signatures(batches: Batches) -> Batches:
    """Append each text's minimum shingle hash as ``signature``. Near-duplicates usually share the same value."""
    for batch in slice_batches(batches):
        shingle_hashes, offsets = tokenize_normalized(batch["text"]).shingles(
            _SIGNATURE_WORDS
        )
        min_hashes = [
            hashes.min() if len(hashes) else 0
            for hashes in np.split(shingle_hashes.view(np.int64), offsets[1:-1])
        ]
        yield batch.append_column("signature", pa.array(min_hashes, pa.int64()))
