"""Gold models: per-artist and per-genre-month summaries of the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.functions.metrics import month_start
from melodex.plans import silver as _silver


def artist_performance(silver: DataFrame) -> DataFrame:
    """Per artist: exact distinct track count, mean engagement rate, mean trend score.

    Rows repeated by join fan-out count every time in both means.
    """
    return (silver.groupBy("artist_name")
            .agg(F.count_distinct("track_id").cast("bigint").alias("track_count"),
                 F.avg("youtube_engagement_rate").alias("avg_engagement"),
                 F.avg("trend_score").alias("avg_trend_score"))
            .orderBy(F.col("avg_trend_score").desc(), "artist_name"))


def genre_trends(silver: DataFrame) -> DataFrame:
    """Per video genre (the missing genre included) and month of the analysis date:
    mean engagement rate and mean trend score."""
    return (silver.groupBy(F.col("youtube_genre").alias("genre"),
                           month_start(F.col("analysis_date")).alias("month"))
            .agg(F.avg("youtube_engagement_rate").alias("avg_engagement"),
                 F.avg("trend_score").alias("avg_trend_score"))
            .orderBy(F.col("month").desc(), F.col("genre").asc_nulls_last()))


ARTIST_PERFORMANCE_SQL = f"""
SELECT artist_name, CAST(count(DISTINCT track_id) AS BIGINT) AS track_count,
       avg(youtube_engagement_rate) AS avg_engagement, avg(trend_score) AS avg_trend_score
FROM ({_silver.TREND_SILVER_SQL}) s
GROUP BY artist_name
"""

GENRE_TRENDS_SQL = f"""
SELECT youtube_genre AS genre, CAST(date_trunc('month', analysis_date) AS TIMESTAMP) AS month,
       avg(youtube_engagement_rate) AS avg_engagement, avg(trend_score) AS avg_trend_score
FROM ({_silver.TREND_SILVER_SQL}) s
GROUP BY 1, 2
"""
