"""Recommendations from a smoothed item-to-item model.

The model learns from every move of a viewer from one content to the next discovery. As in absolute discounting,
a small share of each content's viewers is taken off every one of its rates and credited to the general appeal of
the content that was moved to. A move thus counts either for a specific link or for that appeal, and since
rates add up to at most one, no content can have more than ``1 / DISCOUNT`` links.

A content's score for a viewer is the sum of its links from what the viewer has watched, recent playbacks weighing
most, plus its appeal. The best candidates are found exactly, without scoring the whole catalogue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    least,
    lit,
    sequence,
    try_divide,
)

from viewlake.functions.times import to_calendar_date, timestamp_ntz_literal
from viewlake.operators.frames import union_all
from viewlake.operators.joins import lookup
from viewlake.operators.ordered import with_global_row_number, with_previous_row
from viewlake.operators.ranking import top_k_per_group
from viewlake.scratch import materialize

DISCOUNT = 0.01
HALF_LIFE_DAYS = 45
# Contents with few viewers give unreliable rates; this many are added to every denominator.
_SHRINKAGE = 5
# Weights are whole millionths. Their sums are then exact, and rankings do not depend on the order of rows.
_WEIGHT_SCALE = 1_000_000


def _time_decay_weight(days: Column) -> Column:
    return ceil(_WEIGHT_SCALE * F.pow(0.5, days / HALF_LIFE_DAYS))


def _fit_model(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rate`` of each link from ``content_id`` to ``candidate``, and each content's ``appeal`` and ``place``."""
    moves = (
        with_previous_row(
            history, ["user_id"], ["first_at", "content_id"], ["content_id"]
        )
        .groupBy("previous.content_id", col("content_id").alias("candidate"))
        .agg(count("*").alias("moves"), F.sum("weight").alias("heat"))
    )
    viewers = history.groupBy("content_id").agg(count("*").alias("viewers"))
    # A viewer's first discovery follows nothing, so it counts for appeal alone.
    observed = col("moves") / (col("viewers") + _SHRINKAGE)
    shares = materialize(
        lookup(moves, viewers, ["content_id"]).select(
            "content_id",
            "candidate",
            (observed - DISCOUNT).alias("rate"),
            ceil(col("heat") * least(DISCOUNT / observed, lit(1.0))).alias("heat"),
        )
    )
    appeal = coalesce(try_divide("heat", shares.agg(F.sum("heat")).scalar()), lit(0.0))
    contents = (
        shares.groupBy("candidate")
        .sum("heat")
        .toDF("content_id", "heat")
        .withColumn("appeal", appeal)
    )
    # Stored apart, the links have a known size, and their fan-out runs in the many tasks that read the history.
    links = materialize(shares.filter(col("rate") > 0).drop("heat"))
    return links, with_global_row_number(
        contents, [desc("appeal"), "content_id"], "place"
    )


def recommend(watchings: DataFrame, before: date, k: int = 10) -> DataFrame:
    """The ``k`` best unseen contents for every viewer, learnt only from playbacks before ``before``."""
    history = materialize(
        watchings.filter(col("created_at") < timestamp_ntz_literal(before))
        .dropna(subset=["user_id", "content_id"])
        .groupBy("user_id", "content_id")
        .agg(
            F.min("created_at").alias("first_at"),
            F.max(to_calendar_date("created_at")).alias("last_day"),
        )
        .withColumn("weight", _time_decay_weight(datediff(lit(before), "last_day")))
    )
    links, contents = _fit_model(history)

    followed = lookup(history, links, ["content_id"], "inner").select(
        "user_id",
        col("candidate").alias("content_id"),
        ceil(col("weight") * col("rate")).alias("pull"),
    )
    # Among a viewer's n + k most appealing contents at least k are unseen, and none further down can beat them.
    places = (
        history.groupBy("user_id")
        .count()
        .select(
            "user_id", explode(sequence(lit(0), col("count") + k - 1)).alias("place")
        )
    )
    popular = lookup(places, contents.select("place", "content_id"), ["place"], "inner")
    seen = history.select("user_id", "content_id", lit(True).alias("seen"))

    candidates = (
        union_all([followed, popular, seen])
        .groupBy("user_id", "content_id")
        .agg(F.sum("pull").alias("pull"), count("seen").alias("seen"))
        .filter(col("seen") == 0)
    )
    scored = lookup(
        candidates, contents.select("content_id", "appeal"), ["content_id"]
    ).withColumn("score", coalesce("pull", lit(0)) / _WEIGHT_SCALE + col("appeal"))
    best = top_k_per_group(scored, ["user_id"], [desc("score"), "content_id"], k)
    return best.select("user_id", "rank", "content_id", "score")
