"""Named queries that fit a model. Each takes a Spark session and the input data directory.

Predictive models train on data up to a cutoff date; later data is held out for evaluation.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from viewlake.feeds import HISTORY_END
from viewlake.models import forecast, recommendations, renewal, segments
from viewlake.sources.tables import read_table, read_tables
from viewlake.web.history import history_silver, to_named_columns

RECOMMENDATION_CUTOFF = date(2026, 1, 1)
RENEWAL_PERIOD = (date(2025, 11, 1), date(2026, 1, 31))


def content_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten unwatched items each viewer is most likely to watch next."""
    return recommendations.recommend(
        read_table(spark, data_dir, "vod_watchings"), RECOMMENDATION_CUTOFF
    )


def subscription_renewal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renewal probability and actual outcome of each term ending from November to January."""
    terms, watchings = read_tables(
        spark, data_dir, "vod_user_subscriptions", "vod_watchings"
    )
    return renewal.predict_renewals(terms, watchings, *RENEWAL_PERIOD)


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster viewers into five segments by their mix of episodes, films, clips and live television."""
    watchings, contents = read_tables(spark, data_dir, "vod_watchings", "vod_contents")
    return segments.segment_viewers(
        segments.compute_viewing_shares(watchings, contents)
    )


def web_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast web sessions per country for the four weeks after the history ends."""
    history = history_silver(
        to_named_columns(read_table(spark, data_dir, "history_rows"))
    )
    return forecast.forecast_sessions(history, HISTORY_END + timedelta(days=1))
