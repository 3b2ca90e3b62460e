"""A forecast of hits: how many views each video will gain in the coming week.

Each video's counters give, for every day, what it gained over the last day, the last three and seven
days and the week before, and on past days also what the following week brought.  A linear model of the
logarithms learns from the days whose following week had ended by the cutoff, so nothing
that happened later can reach a prediction.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HORIZON = 7
#: The model learns from the videos of so many days, the last whose following week has ended: each has a
#: row for every video, and older ones say less about the present.
LEARN_DAYS = 3
FEATURES = ("last_day", "last_3_days", "last_week", "week_before", "views_so_far", "new", "rising")
#: Ranks are counted within groups of nearly equal predictions, this many for each unit of the logarithm.
GROUPS = 1000


def _log(gain: Column) -> Column:
    return F.log1p(F.greatest(gain, F.lit(0)).cast("double"))


def daily_gains(counters: DataFrame, began: _dt.date | None, horizon: int = HORIZON) -> DataFrame:
    """Each snapshot with the logarithms of its video's past gains, and ``gain``, its views ``horizon`` days later minus now.

    Where a day lacks a snapshot, the last one before it counts.  Before its first, a video had no views,
    unless that is of the day when the counting ``began``: then nothing is known of earlier days, and gains start there.
    ``gain`` needs the snapshot of that very day.
    """
    of_video = Window.partitionBy("video_id").orderBy("day")

    def since(days: int) -> Column:
        before = F.last("views").over(of_video.rangeBetween(Window.unboundedPreceding, -days))
        return F.coalesce(before, F.when(F.col("first_day") == F.lit(began), F.col("first_views")), F.lit(0))

    later = F.first("views").over(of_video.rangeBetween(horizon, horizon))
    views = F.col("views")
    known = F.last("views").over(of_video.rangeBetween(Window.unboundedPreceding, -7)).isNotNull()
    so_far = of_video.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (counters.withColumn("day", F.datediff("snapshot_date", F.lit("1970-01-01")))
            .withColumns({"first_day": F.first("snapshot_date").over(so_far), "first_views": F.first("views").over(so_far)})
            .select("video_id", "snapshot_date", (later - views).alias("gain"),
                    _log(views - since(1)).alias("last_day"), _log(views - since(3)).alias("last_3_days"),
                    _log(views - since(7)).alias("last_week"), _log(since(7) - since(14)).alias("week_before"),
                    _log(views).alias("views_so_far"), (~known).cast("double").alias("new"))
            .withColumn("rising", F.col("last_day") - F.col("last_week")))


def ranked(predictions: DataFrame) -> DataFrame:
    """Adds ``predicted_rank``: 1 for the largest prediction; ties by video id.

    Rows are counted in groups of close predictions, whose first ranks come from the sizes of the groups before
    them; so no task holds all rows.
    """
    grouped = predictions.withColumn("group", F.floor(F.log1p("predicted_gain") * GROUPS))
    before = F.sum("size").over(Window.orderBy(F.desc("group")).rowsBetween(Window.unboundedPreceding, -1))
    starts = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("size")).select("group", F.coalesce(before, F.lit(0)).alias("start"))
    nth = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("predicted_gain"), "video_id"))
    return (grouped.withColumn("nth", nth).join(starts, "group")
            .withColumn("predicted_rank", (F.col("start") + F.col("nth")).cast("bigint")))


def hit_forecast(counters: DataFrame, cutoff: _dt.date | None = None, horizon: int = HORIZON) -> DataFrame:
    """Predicted gain and rank of every video with a snapshot on ``cutoff``, and the gain it really had if known.

    The cutoff is ``horizon`` days before the latest snapshot unless given.  With no finished week to
    learn from, last week's gain is the prediction.
    """
    began, latest = counters.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    cutoff = cutoff or (latest or _dt.date(1970, 1, 1)) - _dt.timedelta(days=horizon)
    learn_to = cutoff - _dt.timedelta(days=horizon)
    gains = daily_gains(counters.select("video_id", "snapshot_date", "views"), began, horizon)
    examples = gains.filter(F.col("gain").isNotNull() & (F.col("snapshot_date") <= F.lit(learn_to))
                            & (F.col("snapshot_date") > F.date_sub(F.lit(learn_to), LEARN_DAYS)))
    now = gains.filter(F.col("snapshot_date") == F.lit(cutoff))
    if examples.isEmpty():
        logged = now.withColumn("prediction", F.col("last_week"))
    else:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = LinearRegression(labelCol="target", regParam=1e-4, solver="normal").fit(
            vectors.transform(examples.withColumn("target", _log(F.col("gain")))))
        logged = model.transform(vectors.transform(now))
    predicted = logged.select("video_id", F.expm1(F.least(F.greatest("prediction", F.lit(0.0)), F.lit(40.0))).alias("predicted_gain"),
                              F.col("gain").alias("actual_gain"))
    return ranked(predicted).select("video_id", "predicted_gain", "predicted_rank", "actual_gain")
