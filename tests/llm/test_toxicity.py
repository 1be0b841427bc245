"""Test the toxicity classifier on unseen documents. The toxic words in these tests are made up."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_random_words
from tests.support import make_df, collect_sorted_rows
from viewlake.llm import queries
from viewlake.llm.text_cnn import TextCnn
from viewlake.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_classifier,
    classify_toxicity,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
TOXIC_WORDS = ["grobnik", "snarfle", "vlotch"]


@pytest.fixture(scope="module")
def examples() -> tuple[list[tuple], list[tuple]]:
    rng, rows = random.Random(11), []
    for doc_id in range(400):
        words = generate_random_words(rng.randrange(5, 80), rng, 900) + rng.choices(
            TOXIC_WORDS, k=2 * (doc_id % 4 == 0)
        )
        rng.shuffle(words)
        rows.append((doc_id, " ".join(words)))
    return rows, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]


def test_classifies_full_text_and_accepts_edge_case_rows(spark, examples):
    rows, labels = examples
    long_text = " ".join(generate_random_words(130_000, random.Random(12), 900))
    toxic_rows = [
        (500, f"{long_text} Grobnik, SNARFLE!"),
        (501, "vlotch grobnik"),
        (501, "vlotch grobnik"),
    ]
    clean_rows = [
        (None, "w1 w2"),
        (501, "w3"),
        *enumerate([*EDGE_CASE_TEXTS, long_text], 502),
    ]
    labels = make_df(
        spark, LABEL_SCHEMA, [*labels, (0, 0), (1, None), (None, 1), (9999, 1)]
    )

    classified_df = classify_toxicity(
        documents(spark, rows + toxic_rows + clean_rows), labels
    ).filter("doc_id IS NULL OR doc_id >= 500")
    assert collect_sorted_rows(classified_df.filter("rejected"), "doc_id") == [
        (500,),
        (501,),
        (501,),
    ]
    assert collect_sorted_rows(
        classified_df.filter("NOT rejected AND score BETWEEN 0 AND 0.5"), "doc_id"
    ) == [row[:1] for row in clean_rows]


def test_scores_are_independent_of_batching(spark, examples):
    rows, labels = examples
    classifier = fit_classifier(
        documents(spark, rows), make_df(spark, LABEL_SCHEMA, labels)
    )
    texts = ["grobnik", "", "w1", "snarfle vlotch", "w2 " * 20_000, "vlotch"]
    unbatched_scores = [
        classifier.scores(pa.array([text]))[0].as_py() for text in texts
    ]
    assert classifier.scores(pa.array(texts)).to_pylist() == pytest.approx(
        unbatched_scores, abs=1e-5
    )


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(TextCnn, "fit", lambda texts, labels: sorted(labels.tolist()))
    docs_df = documents(spark, [(doc_id, f"{doc_id:010}") for doc_id in range(100)])
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(100)]
    )
    assert fit_classifier(docs_df, labels_df, sample_rows=6) == [0, 0, 0, 1, 1, 1]
    assert fit_classifier(docs_df, labels_df, sample_bytes=50) == [0, 0, 1, 1]


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_keeps_all_documents_without_positive_labels(spark, labels):
    docs_df = documents(spark, [(1, "w1"), (2, "grobnik"), (3, None)])
    assert collect_sorted_rows(
        drop_toxic(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    ) == collect_sorted_rows(docs_df)


def test_calibrates_separating_threshold_per_language(spark):
    scores_by_lang = {"en": (0.1, 0.9), "fr": (0.705, 0.9), None: (0.1, 0.305)}
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
    ] * 20
    examples_df = make_df(
        spark,
        "lang string, score double, toxic int",
        [*rows, ("de", 0.2, 1), ("de", 0.1, 0)],
    )
    assert collect_sorted_rows(calibrate_thresholds(examples_df)) == [
        (None, 0.3),
        ("en", 0.5),
        ("fr", 0.71),
    ]


def test_held_out_f1_score_on_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = held_out_df.join(queries.read(spark, data_dir, "labels"), "doc_id")
    f1 = (
        2
        * F.sum(col("toxic") * col("predicted"))
        / F.sum(col("toxic") + col("predicted"))
    )
    assert labeled_df.agg(f1).first()[0] > 0.95
