"""Predict subscription renewals with logistic regression on term attributes and recent viewing activity."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from viewlake.functions.numbers import clamp_non_negative
from viewlake.functions.times import to_calendar_date
from viewlake.operators.intervals import join_aggregates_as_of
from viewlake.scratch import materialize

RECENT_DAYS = 30


def build_term_features(terms: DataFrame, watchings: DataFrame) -> DataFrame:
    """Return ``id``, ``end_date`` and ``features`` for each term, using no data from after its end date."""
    daily_playbacks = (
        watchings.groupBy("user_id", to_calendar_date("created_at").alias("end_date"))
        .count()
        .dropna()
    )
    activity_aggs = {
        "playbacks": F.sum("count"),
        "last_active": F.max(when(col("count") > 0, col("end_date"))),
    }
    enriched = join_aggregates_as_of(
        terms,
        daily_playbacks,
        "user_id",
        "end_date",
        activity_aggs,
        last_days=RECENT_DAYS,
    )
    term_days = datediff("end_date", "start_date")
    features = [
        col("auto_renew"),
        col("auto_renew").isNull(),
        col("previous_id").isNotNull(),
        col("user_id").isNull(),
        col("amount") < 0,
        term_days < 0,
        log1p(clamp_non_negative(term_days)),
        col("playbacks") > 0,
        log1p("playbacks"),
        1 - datediff("end_date", "last_active") / RECENT_DAYS,
    ]
    feature_array = array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    )
    return enriched.select("id", "end_date", feature_array.alias("features"))


def predict_renewals(
    terms: DataFrame, watchings: DataFrame, min_end_date: date, max_end_date: date
) -> DataFrame:
    """Return ``renew_probability`` and the actual outcome for terms ending from ``min_end_date`` to ``max_end_date``.

    The model is trained only on terms that ended before ``min_end_date``. If those do not include both
    classes, every prediction falls back to their Laplace-smoothed renewal rate.
    """
    renewed_ids = terms.filter(col("previous_id") != col("id")).select(
        col("previous_id").alias("id")
    )
    examples = materialize(
        build_term_features(terms.filter(col("end_date") <= max_end_date), watchings)
        .join(renewed_ids.distinct().withColumn("renewed", lit(True)), "id", "left")
        .fillna({"renewed": False})
    )
    train_df = examples.filter(col("end_date") < min_end_date)
    holdout_df = examples.filter(col("end_date") >= min_end_date)

    train_count, renewed_count = train_df.agg(count("*"), count_if("renewed")).first()
    if 0 < renewed_count < train_count:
        train_vectors = train_df.select(
            array_to_vector(col("features")), col("renewed").cast("double")
        )
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(
            train_vectors.toDF("features", "label")
        )
        # Score with a column expression: Spark cannot serialize a model whose session has observed metrics.
        weighted_features = (
            float(weight) * col("features")[i]
            for i, weight in enumerate(model.coefficients)
        )
        probability = 1 / (1 + exp(-sum(weighted_features, model.intercept)))
    else:
        probability = lit((renewed_count + 1) / (train_count + 2))
    return holdout_df.select("id", "renewed", probability.alias("renew_probability"))
