"""Top-k selection and deduplication per group.

Spark pushes a limit on ``row_number`` down to each map task before the shuffle, so even the largest
group sends only a few rows per task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group in ``order_by`` order, with a 1-based ``rank`` column."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys`` (null-safe), keeping the row with the greatest ``recency_cols`` values."""
    # Spark sorts fastest when the leading sort column has high cardinality, so prepend a hash of the key.
    hashed = df.withColumn("_key_hash", F.hash(*keys))
    newest_first = [desc(name) for name in recency_cols]
    return top_k_per_group(hashed, ["_key_hash", *keys], newest_first, 1).drop(
        "rank", "_key_hash"
    )
