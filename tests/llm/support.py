"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "one",
    "One Two",
    "naïve ÉCOLE 東京 😀\u00a0 \u2003  x\u3000 y\x85  z\x1c  e\u0301 \u0301",
    "it's  <|endoftext|>  they'll\n\n<|startoftext|> 12345 ... \x00 ΟΔΟΣ ",
    "w" * 3000,
]

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "doc_key document lines removed score threshold toxic rejected node pool bucket block row rank ids start "
    "length component component_id item_id coverage found n_tokens unwanted_key copies table"
).split()


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (``doc_id``, ``text``) rows, with a null ``lang`` and columns to test name collisions."""
    docs = make_df(spark, "doc_id bigint, text string, lang string", rows).coalesce(
        num_partitions
    )
    return with_conflicting_columns(docs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Return (ID, text) rows for ``texts``, followed by edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, texts[2]),
        (None, None),
    ]


def generate_random_words(
    count: int, rng: random.Random, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def split_ascii_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Split text into words using ``bytes`` methods, which, like the operators, only handle ASCII whitespace and case."""
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching :func:`tests.support.collect_sorted_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
