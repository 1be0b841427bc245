"""Test the sharded n-gram trie model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    split_ascii_words,
    documents,
    sort_rows,
    with_edge_case_rows,
)
from tests.support import collect_sorted_rows
from viewlake.llm import queries
from viewlake.llm.language_model import score_documents, train_model
from viewlake.llm.ngram_trie import COST_STEPS


def tokenize_text(text: str | None) -> list:
    return [*split_ascii_words(text, lower=True), "end"]


class ReferenceLanguageModel:
    def __init__(self, texts: list, discount: float):
        self.counts = Counter(token for text in texts for token in tokenize_text(text))
        self.total = self.counts.total() + len(self.counts) + 1
        self.rare_weight = 1 + sum(
            count + 1 for count in self.counts.values() if count == 1
        )
        self.discount = discount
        self.followers = defaultdict(Counter)
        for text in texts:
            for contexts, word in self.predictions(text):
                for context in contexts:
                    self.followers[context][word] += 1
        self.seen = {
            context: next_word_counts.total()
            for context, next_word_counts in self.followers.items()
        }

    def predictions(self, text: str | None):
        tokens = [
            "end",
            *(
                token if self.counts[token] > 1 else "rare"
                for token in tokenize_text(text)
            ),
        ]
        return [
            ([tuple(tokens[i - n : i]) for n in (1, 2) if n <= i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, contexts: list[tuple], word) -> float:
        probability = (
            self.rare_weight if word == "rare" else self.counts[word] + 1
        ) / self.total
        for context in filter(self.seen.get, contexts):
            next_word_counts = self.followers[context]
            discounted_count = max(next_word_counts[word] - self.discount, 0)
            probability = (
                discounted_count + self.discount * len(next_word_counts) * probability
            ) / self.seen[context]
        return probability

    def figures(self, text: str | None) -> tuple:
        counts = [self.counts[token] for token in tokenize_text(text)]
        score = sum(
            math.log10(self.probability(*prediction))
            for prediction in self.predictions(text)
        )
        score += sum(
            math.log10((count + 1) / self.rare_weight) for count in counts if count <= 1
        )
        base_score = sum(math.log10((count + 1) / self.total) for count in counts)
        return (
            len(counts),
            sum(count > 0 for count in counts),
            self.counts.total(),
            base_score,
            score,
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(7)

    def generate_text(length: int) -> str:
        word_ids = [0]
        for _ in range(length):
            word_ids.append(
                word_ids[-1] % 20 + 1
                if rng.random() < 0.4
                else int(rng.paretovariate(0.5))
            )
        return " ".join(f"W{word_id}" for word_id in word_ids)

    return with_edge_case_rows(
        [generate_text(rng.randrange(60)) for _ in range(301)]
        + [generate_text(150_000)]
    )


@pytest.mark.parametrize(
    ("discount", "shard_tokens", "fan_out"),
    [(1.0, 2**21, 4096), (0.7, 6000, 6)],
    indirect=["fan_out"],
)
def test_scores_match_reference_within_quantization_error(
    spark, rows, discount, shard_tokens, fan_out
):
    train_rows = [row for i, row in enumerate(rows) if i % 4]
    reference = ReferenceLanguageModel([text for _, text in train_rows], discount)
    vocabulary = [
        *(token for token, count in reference.counts.items() if count > 1),
        "rare",
    ]
    assert sum(
        reference.probability([(b"w2",), (b"w1", b"w2")], word) for word in vocabulary
    ) == pytest.approx(1)

    model = train_model(
        documents(spark, train_rows), discount=discount, shard_tokens=shard_tokens
    )
    results = collect_sorted_rows(score_documents(documents(spark, rows), model))
    for actual, expected in zip(
        results,
        sort_rows((doc_id, *reference.figures(text)) for doc_id, text in rows),
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert actual[4] == pytest.approx(expected[4], rel=1e-9)
        assert actual[5] == pytest.approx(expected[5], abs=1.5 * actual[1] / COST_STEPS)


def test_out_of_vocabulary_counts_are_exact_and_scores_are_independent_of_sharding(
    spark, rows
):
    docs_df = documents(spark, rows[:200])
    reference = ReferenceLanguageModel([text for _, text in rows[:200]], 1.0)
    large_shard_rows, small_shard_rows = (
        collect_sorted_rows(
            score_documents(docs_df, train_model(docs_df, 10, shard_tokens=size))
        )
        for size in (10**6, 300)
    )
    assert [row[4] for row in large_shard_rows] == pytest.approx(
        [reference.figures(text)[3] for _, text in rows[:200]], rel=1e-9
    )
    assert [row[5] for row in large_shard_rows] == pytest.approx(
        [row[5] for row in small_shard_rows], rel=1e-12
    )


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    scores_df = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), train_model(documents(spark, []))
    )
    assert collect_sorted_rows(scores_df) == [
        (1, 3, 0, 0, 0.0, 0.0, 1.0),
        (2, 1, 0, 0, 0.0, 0.0, 1.0),
    ]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    held_out_df = queries.language_model_scores(spark, f"{data_root}/sf0.01").filter(
        "held_out"
    )
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
