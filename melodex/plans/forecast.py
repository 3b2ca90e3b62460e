"""Trend forecasts from a dated history.

The history is one value per key and day (for example a genre's mean trend
score per daily run).  Each key gets an ordinary least-squares line over
its days, fitted with Spark's regression aggregates (``regr_slope``,
``regr_intercept``, ``regr_r2``), which are partially aggregated like a sum,
so a key with a long history never gathers in one task.  The line is
extended ``horizon`` days past the key's last observed day.

``video_engagement_history`` derives such a history from the landing zone:
every accepted video-detail response is a dated observation of a video's
counters, so each batch day gives each genre a mean trend score over the
videos observed that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.functions.metrics import engagement_rate
from melodex.functions.text import norm

HORIZON_DAYS = 7


def video_engagement_history(video_rows: DataFrame, hits: DataFrame) -> DataFrame:
    """(genre, day, avg_trend_score, observations) from flattened video-detail rows.

    ``video_rows`` are flattened video-detail rows with their ``batch``
    (yyyymmdd); ``hits`` holds one genre per video.  A video observed twice
    on one day counts twice.
    """
    day = F.to_date(F.col("batch").cast("string"), "yyyyMMdd")
    rated = video_rows.select(
        "video_id", day.alias("day"),
        engagement_rate(F.col("likes"), F.col("favorite_count"), F.col("comment_count"),
                        F.col("views")).alias("rate"))
    genres = hits.select("video_id", norm(F.col("genre")).alias("genre")).filter(F.col("genre").isNotNull())
    return (rated.join(genres, "video_id").filter(F.col("day").isNotNull())
            .groupBy("genre", "day")
            .agg((F.avg("rate") * 100).alias("avg_trend_score"), F.count(F.lit(1)).alias("observations")))


def linear_forecast(history: DataFrame, key: str, day_col: str, value_col: str,
                    horizon: int = HORIZON_DAYS) -> DataFrame:
    """Least-squares line per ``key`` over (day, value), extended ``horizon`` days.

    Output: key, forecast_date, forecast, slope_per_day, intercept (at the
    last observed day), r2, history_days.  A key with one observed day gets
    a flat line through it.
    """
    x = F.datediff(F.col(day_col), F.lit("1970-01-01")).cast("double")
    y = F.col(value_col).cast("double")
    fit = history.filter(F.col(value_col).isNotNull()).groupBy(key).agg(
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("icpt"), F.regr_r2(y, x).alias("r2"),
        F.count(F.lit(1)).alias("history_days"), F.max(day_col).alias("last_day"), F.avg(y).alias("mean_y"))
    last_x = F.datediff(F.col("last_day"), F.lit("1970-01-01")).cast("double")
    slope = F.coalesce(F.col("slope"), F.lit(0.0))
    at_last = F.when(F.col("slope").isNull(), F.col("mean_y")).otherwise(F.col("icpt") + F.col("slope") * last_x)
    steps = F.sequence(F.lit(1), F.lit(horizon))
    return (fit.select(key, "r2", "history_days", "last_day", slope.alias("slope_per_day"),
                       at_last.alias("at_last"), F.explode(steps).alias("step"))
            .select(key, F.date_add("last_day", F.col("step")).alias("forecast_date"),
                    (F.col("at_last") + F.col("slope_per_day") * F.col("step")).alias("forecast"),
                    "slope_per_day", F.col("at_last").alias("intercept"), "r2", "history_days"))


def trend_forecast(video_rows: DataFrame, hits: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per genre, the next ``horizon`` days of mean trend score from the daily engagement history."""
    history = video_engagement_history(video_rows, hits)
    return linear_forecast(history, "genre", "day", "avg_trend_score", horizon)
