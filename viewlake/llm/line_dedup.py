"""Deduplicate multi-line passages across a corpus using only built-in DataFrame functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from viewlake.llm.documents import doc_key, select_texts
from viewlake.llm.tasks import disable_broadcast, materialize
from viewlake.operators.joins import lookup

WINDOW_LINES = 3

_WHITE_SPACE = " \t\x0b\f\r"
_WINDOW_KEY = ("window_hash", "first_line_hash")


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate windows of consecutive lines, keeping only the first occurrence of each.

    Lines are split on ``\\n`` and trimmed before comparison. Windows skip blank lines, which are removed only if
    they fall inside a removed window. Occurrences are ordered by ``doc_id`` (nulls last), then ``doc_key``, then
    position. Duplicates are detected on the original input, before any lines are removed.

    Returns one row per input row: the original row as the struct ``document`` (to avoid column name collisions),
    the remaining ``text``, ``n_lines`` and ``removed_lines`` (zero-based). A null text stays null and has no lines.
    Texts shorter than a window are unchanged. Rows with the same id and text count once and get the same result.
    """
    windows = materialize(_build_line_windows(docs, window_lines))
    sort_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", "doc_key", "first_line"
    )
    repeated_windows = (
        windows.groupBy(*_WINDOW_KEY)
        .agg(F.min(sort_key).alias("first_place"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    duplicates = lookup(
        windows,
        repeated_windows,
        _WINDOW_KEY,
        "inner",
        where=sort_key != col("first_place"),
    )
    covered_lines = flatten(collect_set(sequence("first_line", "last_line")))
    removals = duplicates.groupBy("doc_key").agg(
        sort_array(array_distinct(covered_lines)).alias("removed")
    )

    rows = docs.select(struct("*").alias("document"), doc_key(docs))
    rows = lookup(rows, disable_broadcast(materialize(removals)), ["doc_key"])
    rows = rows.withColumn("lines", split("document.text", "\n"))
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed"
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    return rows.select(
        "document",
        when(isnull("removed"), col("document.text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("bigint").alias("n_lines"),
        coalesce("removed", array().cast("array<int>")).alias("removed_lines"),
    )


def _build_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    def to_line_struct(line, index):
        return when(
            line != "", struct(index.alias("number"), xxhash64(line).alias("hash"))
        )

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITE_SPACE))
    )
    non_blank_lines = array_compact(transform(trimmed_lines, to_line_struct))
    lines = select_texts(docs, doc_key(docs)).select(
        "doc_id", "doc_key", non_blank_lines.alias("lines")
    )

    n_windows = greatest(array_size("lines") - window_lines + 1, lit(0))
    column_names = [f"line_{offset}" for offset in range(window_lines)]
    shifted_lines = (
        F.slice("lines", offset + 1, n_windows).alias(name)
        for offset, name in enumerate(column_names)
    )
    return lines.select("doc_id", "doc_key", inline(arrays_zip(*shifted_lines))).select(
        xxhash64(*(f"{name}.hash" for name in column_names)).alias("window_hash"),
        col(f"{column_names[0]}.hash").alias("first_line_hash"),
        "doc_id",
        "doc_key",
        col(f"{column_names[0]}.number").alias("first_line"),
        col(f"{column_names[-1]}.number").alias("last_line"),
    )
