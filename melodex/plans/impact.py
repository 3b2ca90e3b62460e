"""What a new release does for the artist's earlier videos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = 7


def release_impact(albums_b: DataFrame, videos_b: DataFrame, counters: DataFrame) -> DataFrame:
    """Per release, the views that the artist's earlier videos gained in the week after it and the week before.

    Albums of one artist and day are one release.  Only videos on the artist's own channel count that have
    counters for all three days.  Each release looks up just those days, so the counters are joined by video and
    date and never by video alone.
    """
    releases = (albums_b.filter(F.col("release_date").isNotNull() & F.col("artist_name").isNotNull())
                .select("artist_name", "release_date").distinct())
    videos = videos_b.select(F.col("channel_title").alias("artist_name"), "video_id", "published_at")
    counted = counters.agg(F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last")).first()
    # other releases can't have counters for all three days
    recent = releases.filter(F.col("release_date").between(F.date_add(F.lit(counted["first"]).cast("date"), WEEK),
                                                           F.date_sub(F.lit(counted["last"]).cast("date"), WEEK)))
    earlier = recent.join(videos, "artist_name").filter(F.col("published_at") < F.col("release_date").cast("timestamp_ntz"))
    days = F.explode(F.array(*[F.struct(F.lit(k).alias("week"), F.date_add("release_date", k * WEEK).alias("snapshot_date"))
                               for k in (-1, 0, 1)]))
    views = (earlier.select("artist_name", "release_date", "video_id", days.alias("at"))
             .select("artist_name", "release_date", "video_id", "at.*")
             .join(counters.select("video_id", "snapshot_date", "views"), ["video_id", "snapshot_date"])
             .groupBy("artist_name", "release_date", "video_id")
             .agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.when(F.col("week") == k, F.col("views"))).alias(name)
                                                  for k, name in ((-1, "before"), (0, "on_day"), (1, "after"))])
             .filter("n = 3"))
    gained = views.groupBy("artist_name", "release_date").agg(
        F.count(F.lit(1)).alias("videos"), F.sum(F.col("on_day") - F.col("before")).alias("gained_before"),
        F.sum(F.col("after") - F.col("on_day")).alias("gained_after"))
    return gained.withColumn("lift", F.when(F.col("gained_before") > 0, F.col("gained_after") / F.col("gained_before")))


RELEASE_IMPACT_SQL = """
WITH releases AS (SELECT DISTINCT artist_name, release_date FROM catalog_albums_bronze WHERE release_date IS NOT NULL),
own AS (
  SELECT r.artist_name, r.release_date, now.views - old.views AS before, new.views - now.views AS after
  FROM releases r JOIN videos_bronze v ON v.channel_title = r.artist_name AND v.published_at < r.release_date
  JOIN video_counters old ON old.video_id = v.video_id AND old.snapshot_date = r.release_date - 7
  JOIN video_counters now ON now.video_id = v.video_id AND now.snapshot_date = r.release_date
  JOIN video_counters new ON new.video_id = v.video_id AND new.snapshot_date = r.release_date + 7
)
SELECT artist_name, release_date, count(*) AS videos, CAST(sum(before) AS BIGINT) AS gained_before,
       CAST(sum(after) AS BIGINT) AS gained_after,
       CASE WHEN sum(before) > 0 THEN CAST(sum(after) AS DOUBLE) / CAST(sum(before) AS DOUBLE) END AS lift
FROM own GROUP BY ALL
"""
