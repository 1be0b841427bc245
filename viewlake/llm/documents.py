"""Helpers for document tables. Operators require only the ``doc_id`` and ``text`` columns.

Ids may be null or duplicated, so results are joined back to the input on ``doc_key``, a hash of the id and
text. Unlike a row number, this key is deterministic across scans and task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from viewlake.llm.tasks import disable_broadcast, materialize
from viewlake.operators.joins import lookup
from viewlake.operators.ranking import top_k_per_group


def doc_key(docs: DataFrame) -> Column:
    """Return the join key for ``docs``. Rows with the same id and text have the same key."""
    return xxhash64(docs["doc_id"].cast("bigint"), docs["text"]).alias("doc_key")


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and ``extra_columns`` to avoid clashes with internal column names."""
    return docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        sanitize_text(docs["text"]).alias("text"),
        *extra_columns
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def build_row_keys(docs: DataFrame) -> DataFrame:
    """Materialize the ``doc_key`` and ``text_bytes`` of every row."""
    return materialize(
        docs.select(doc_key(docs), octet_length(docs["text"]).alias("text_bytes"))
    )


def deduplicate_by_doc_key(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return one row of ``doc_id``, sanitized ``text`` and ``doc_key`` per key, given :func:`build_row_keys` of ``docs``.

    Shuffling by ``doc_key`` would cause skew by sending all duplicates of a row to one task. Duplicated rows are
    therefore deduplicated within each task first, while unique rows bypass this step.
    """
    texts = select_texts(docs, doc_key(docs))
    duplicate_keys = materialize(
        row_keys.groupBy("doc_key").count().filter(col("count") > 1).select("doc_key")
    )
    deduplicated = top_k_per_group(
        lookup(texts, duplicate_keys, ["doc_key"], "semi"), ["doc_key"], ["doc_key"], 1
    ).drop("rank")
    return lookup(texts, duplicate_keys, ["doc_key"], "anti").unionByName(
        materialize(deduplicated)
    )


def anti_join_by_doc_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_key`` does not appear in an operator's ``results``."""
    excluded_keys = disable_broadcast(results.select("doc_key").toDF("unwanted_key"))
    return docs.join(
        excluded_keys, doc_key(docs) == excluded_keys["unwanted_key"], "anti"
    )
