"""Forecast the daily number of successful payments for each main payment method."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.domain import MAIN_METHODS, SUCCESS
from paytide.functions.times import day_of
from paytide.operators.rows import fill_missing_days

_WEEK = 7
_MIN_HISTORY_DAYS = 2 * _WEEK


def forecast_daily_volume(payments: DataFrame, weeks: int = 2) -> DataFrame:
    """Forecast daily volume by least squares, with per-weekday intercepts and a shared slope.

    The fit is closed-form: the slope is the within-weekday covariance of day and count divided by
    the within-weekday variance of day, and each weekday's line passes through its means.
    Returns no rows if there are fewer than two weeks of history.
    """
    is_success = F.col("status") == SUCCESS
    success_counts = (
        F.count_if(is_success & (F.col("method") == method)).alias(method)
        for method in MAIN_METHODS
    )
    daily = fill_missing_days(
        payments.groupBy(day_of("txn_ts").alias("day")).agg(*success_counts)
    ).fillna(0)
    points = daily.unpivot("day", None, "method", "y").withColumn(
        "x", F.unix_date("day")
    )
    weekday_stats = points.groupBy("method", F.weekday("day")).agg(
        F.count("*").alias("n"),
        F.max("day").alias("last_day"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
    )
    method_window = Window.partitionBy("method")
    fitted = weekday_stats.withColumns(
        {
            "slope": F.try_divide(
                F.sum("sxy").over(method_window), F.sum("sxx").over(method_window)
            ),
            "n_days": F.sum("n").over(method_window),
        }
    ).filter(F.col("n_days") >= _MIN_HISTORY_DAYS)

    forecast_days = F.array(
        *(F.date_add("last_day", _WEEK * week) for week in range(1, weeks + 1))
    )
    forecast = F.col("mean_y") + F.col("slope") * (F.unix_date("day") - F.col("mean_x"))
    future_df = fitted.withColumn("day", F.explode(forecast_days))
    return future_df.select("method", "day", forecast.alias("forecast"))
