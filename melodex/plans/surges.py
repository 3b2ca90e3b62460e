"""Viral surges: when a video's daily views took off, for how long, and what that brought.

Whether a day belongs to a surge depends on when the surge began, so each video's days are folded in
their order.  A video has one snapshot a day, so its days make a short array, and gains, medians and the fold are
taken inside Spark's own expressions.  Counters compress so well that a task gets millions of
them: they are sorted once, by video, with nothing but the date and the views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_GAIN = 100
FACTOR = 3
BASE_GAINS = 7


def viral_surges(counters: DataFrame, least_gain: float = LEAST_GAIN, factor: float = FACTOR) -> DataFrame:
    """One row per surge of a video: first and last day, usual and peak gain a day, and the views gained.

    A surge begins on a day whose gain is at least ``least_gain`` and more than ``factor`` times the median of the seven
    gains before it, and lasts as long as the gains pass the same test against that median.  The
    day that ends it begins none.
    """
    dated = (counters.select("video_id", "snapshot_date", "views").repartition("video_id").groupBy("video_id")
             .agg(F.array_sort(F.collect_list(F.struct("snapshot_date", "views"))).alias("dated")))

    def with_gain(day, i):
        before = F.get("dated", i - 1)
        gain = (day["views"] - before["views"]) / F.datediff(day["snapshot_date"], before["snapshot_date"])
        return F.struct(day["snapshot_date"].alias("snapshot_date"), gain.alias("gain"), day["views"].alias("views"),
                        before["views"].alias("views_before"))

    def with_base(day, i):
        past = F.array_sort(F.slice(F.col("gains")["gain"], i + 1 - BASE_GAINS, BASE_GAINS))  # an odd number, so the median is the middle one
        base = F.when((i > BASE_GAINS) & (day["gain"] >= least_gain), past[BASE_GAINS // 2])  # the first day has no gain
        return F.struct(day["snapshot_date"].alias("snapshot_date"), day["gain"].alias("gain"), base.alias("base"),
                        day["views"].alias("views"), day["views_before"].alias("views_before"))

    history = (dated.select("video_id", F.transform("dated", with_gain).alias("gains"))
               .select("video_id", F.transform("gains", with_base).alias("days")))
    passes = lambda gain, base: (gain >= least_gain) & (gain > factor * base)

    nothing = F.lit(None)
    start = F.struct(nothing.cast("date").alias("started"), nothing.cast("double").alias("usual_gain"),
                     F.array().cast("array<struct<day:struct<snapshot_date:date,gain:double,base:double,views:bigint,views_before:bigint>,"
                                    "started:date,usual_gain:double>>").alias("marked"))

    def step(state, day):
        inside = state["started"].isNotNull()
        base = F.when(inside, state["usual_gain"]).otherwise(day["base"])
        on = F.coalesce(passes(day["gain"], base), F.lit(False))
        started = F.when(on, F.coalesce(state["started"], day["snapshot_date"]))
        usual = F.when(on, base)
        mark = F.struct(day.alias("day"), started.alias("started"), usual.alias("usual_gain"))
        return F.struct(started.alias("started"), usual.alias("usual_gain"),
                        F.when(on, F.concat(state["marked"], F.array(mark))).otherwise(state["marked"]).alias("marked"))

    # days that pass no test anywhere still end surges, so all days of a video with some start are folded
    starts = F.exists("days", lambda day: F.coalesce(passes(day["gain"], day["base"]), F.lit(False)))
    marked = history.select("video_id", F.when(starts, F.aggregate("days", start, step)["marked"]).alias("marked"))
    rows = marked.select("video_id", F.explode_outer("marked").alias("m")).select("video_id", "m.started", "m.usual_gain", "m.day.*")
    return (rows.filter("started IS NOT NULL").groupBy("video_id", "started")
            .agg(F.max("snapshot_date").alias("ended"), F.first("usual_gain").alias("usual_gain"), F.max("gain").alias("peak_gain"),
                 (F.max_by("views", "snapshot_date") - F.min_by("views_before", "snapshot_date")).alias("views_gained")))
