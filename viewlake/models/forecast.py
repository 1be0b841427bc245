"""Forecast daily web sessions per country using a linear trend with a separate intercept per weekday."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    datediff,
    explode,
    greatest,
    lit,
    sqrt,
    try_divide,
    weekday,
    when,
)

from viewlake.operators.calendars import date_sequence, fill_missing_days
from viewlake.scratch import materialize

HORIZON_DAYS = 28

# Results this close to zero are floating-point noise.
_EPSILON = 1e-6


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)


def forecast_sessions(
    history: DataFrame, start_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each country's sessions for ``horizon_days`` days from ``start_date``, with the fit's slope and RMSE.

    The model is fitted on days with data for at least one country; other days are treated as tracking outages.
    Least squares with an intercept per weekday reduces to a simple regression on deviations from the weekday
    means, so all countries are fitted at once with window sums. The training days must cover every weekday,
    and at least one weekday twice; otherwise the model is underdetermined and the result is empty.
    """
    daily = materialize(
        history.groupBy("country", "report_day").agg(
            F.sum("sessions").alias("sessions")
        )
    )
    training_days = daily.agg(collect_set("report_day")).scalar()
    series = fill_missing_days(
        daily.dropna(subset="country"),
        ["country"],
        "report_day",
        "sessions",
        training_days,
    )

    weekday_window = Window.partitionBy("country", "weekday")
    country_window = Window.partitionBy("country")
    dx, dy = col("dx"), col("dy")
    fitted = (
        series.withColumns(
            {
                "weekday": weekday("report_day"),
                "x": datediff("report_day", lit(start_date)),
            }
        )
        .withColumns(
            {
                "mean_x": avg("x").over(weekday_window),
                "mean_y": avg("sessions").over(weekday_window),
            }
        )
        .withColumns(
            {"dx": col("x") - col("mean_x"), "dy": col("sessions") - col("mean_y")}
        )
        .withColumn(
            "slope",
            try_divide(
                F.sum(dx * dy).over(country_window), F.sum(dx * dx).over(country_window)
            ),
        )
        .withColumn(
            "rmse", sqrt(avg((dy - col("slope") * dx) ** 2).over(country_window))
        )
    )
    models = (
        fitted.select("country", "weekday", "mean_x", "mean_y", "slope", "rmse")
        .distinct()
        .withColumn("weekdays", count("*").over(country_window))
        .filter((col("weekdays") == 7) & col("slope").isNotNull())
    )

    horizon = date_sequence(start_date, start_date + timedelta(days=horizon_days - 1))
    dates_for_weekday = F.filter(horizon, lambda day: weekday(day) == col("weekday"))
    prediction = col("mean_y") + col("slope") * (
        datediff("forecast_day", lit(start_date)) - col("mean_x")
    )
    return models.withColumn("forecast_day", explode(dates_for_weekday)).select(
        "country",
        "forecast_day",
        _snap_to_zero(greatest(prediction, lit(0.0))).alias("forecast"),
        _snap_to_zero(col("slope")).alias("slope"),
        _snap_to_zero(col("rmse")).alias("rmse"),
    )
