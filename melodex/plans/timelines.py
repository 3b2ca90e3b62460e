"""What changes from day to day: tracks moving through the charts, and what videos gain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from melodex.functions.metrics import engagement_rate
from melodex.operators import payloads
from melodex.plans import bronze, duck


def chart_movement(chart_rows: DataFrame) -> DataFrame:
    """Each track's place on every chart day, against the chart day before and its own past.

    ``chart_rows`` are flattened chart responses. A batch with any of them is a chart day.
    Of a track's rows on a day the best placed one counts; of several, the latest request's.
    """
    best = F.min(F.struct("item_pos", -F.col("request_seq"), -F.col("response_id"), "title", "artist"))
    placed = (chart_rows.groupBy("batch", "id").agg(best.alias("best"))
              .select("batch", "id", "best.title", "best.artist", (F.col("best.item_pos") + 1).cast("int").alias("position")))
    # one row per chart day, so a single task can put them in order
    days = chart_rows.select("batch").distinct().withColumn("day_before", F.lag("batch").over(Window.orderBy("batch")))
    past = Window.partitionBy("id").orderBy("batch")
    so_far = past.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stayed = F.lag("batch").over(past) == F.col("day_before")
    previous, position = F.col("previous_position"), F.col("position")
    return (placed.join(days, "batch")
            .select("batch", "id", "title", "artist", "position",
                    F.when(stayed, F.lag("position").over(past)).alias("previous_position"),
                    F.min("position").over(so_far).alias("peak_position"),
                    F.count(F.lit(1)).over(so_far).alias("chart_days"))
            .withColumn("movement", F.when(F.col("chart_days") == 1, "new").when(previous.isNull(), "return")
                        .when(position < previous, "up").when(position > previous, "down").otherwise("same")))


def engagement_timeline(counters: DataFrame, hits: DataFrame) -> DataFrame:
    """What each genre's videos gain per day, with the views gained in the week up to that day.

    ``counters`` holds running totals per video and day, ``hits`` a genre per video; videos
    without one form the NULL genre. A gain is the change since a video's previous snapshot,
    however long ago; the first one gains nothing.
    """
    past = Window.partitionBy("video_id").orderBy("snapshot_date")
    gain = lambda c: F.coalesce(F.col(c) - F.lag(c).over(past), F.lit(0)).alias(f"{c}_gain")
    rate = engagement_rate(F.col("likes"), F.col("favorite_count"), F.col("comment_count"), F.col("views"))
    gains = counters.select("video_id", "snapshot_date", gain("views"), gain("likes"), gain("comment_count"), rate.alias("rate"))
    daily = (gains.join(hits.select("video_id", "genre"), "video_id", "left").groupBy("genre", "snapshot_date")
             .agg(F.count(F.lit(1)).alias("videos"), F.sum("views_gain").alias("views_gained"), F.sum("likes_gain").alias("likes_gained"),
                  F.sum("comment_count_gain").alias("comments_gained"), F.avg("rate").alias("engagement_rate")))
    week = Window.partitionBy("genre").orderBy(F.unix_date("snapshot_date")).rangeBetween(-6, Window.currentRow)
    return daily.withColumn("views_gained_week", F.sum("views_gained").over(week))


CHART_MOVEMENT_SQL = f"""
WITH shown AS ({payloads.CHART_FLATTEN_SQL}),
days AS (SELECT batch, row_number() OVER (ORDER BY batch) AS day FROM (SELECT DISTINCT batch FROM shown)),
placed AS (
  SELECT day, s.* FROM shown s JOIN days USING (batch)
  QUALIFY row_number() OVER (PARTITION BY batch, id ORDER BY item_pos, request_seq DESC, response_id DESC) = 1)
SELECT p.batch, p.id, p.title, p.artist, CAST(p.item_pos + 1 AS INTEGER) AS position,
       CAST(y.item_pos + 1 AS INTEGER) AS previous_position,
       (SELECT CAST(min(o.item_pos) + 1 AS INTEGER) FROM placed o WHERE o.id = p.id AND o.day <= p.day) AS peak_position,
       (SELECT count(*) FROM placed o WHERE o.id = p.id AND o.day <= p.day) AS chart_days,
       CASE WHEN NOT EXISTS (SELECT 1 FROM placed o WHERE o.id = p.id AND o.day < p.day) THEN 'new'
            WHEN y.id IS NULL THEN 'return' WHEN p.item_pos < y.item_pos THEN 'up'
            WHEN p.item_pos > y.item_pos THEN 'down' ELSE 'same' END AS movement
FROM placed p LEFT JOIN placed y ON y.id = p.id AND y.day = p.day - 1
"""

ENGAGEMENT_TIMELINE_SQL = f"""
WITH g AS (
  SELECT h.genre, c.*, lag(c) OVER (PARTITION BY c.video_id ORDER BY c.snapshot_date) AS old
  FROM video_counters c LEFT JOIN ({bronze.VIDEO_HITS_BRONZE_SQL}) h ON h.video_id = c.video_id),
d AS (
  SELECT genre, snapshot_date, count(*) AS videos, CAST(sum(coalesce(views - old.views, 0)) AS BIGINT) AS views_gained,
         CAST(sum(coalesce(likes - old.likes, 0)) AS BIGINT) AS likes_gained,
         CAST(sum(coalesce(comment_count - old.comment_count, 0)) AS BIGINT) AS comments_gained,
         avg({duck.rate('likes', 'favorite_count', 'comment_count', 'views')}) AS engagement_rate
  FROM g GROUP BY ALL)
SELECT d.*, (SELECT CAST(sum(w.views_gained) AS BIGINT) FROM d w WHERE w.genre IS NOT DISTINCT FROM d.genre
             AND w.snapshot_date BETWEEN d.snapshot_date - 6 AND d.snapshot_date) AS views_gained_week
FROM d
"""
