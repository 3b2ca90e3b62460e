"""Derived video columns: cleaned titles and engagement rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.functions.metrics import engagement_rate
from melodex.functions.text import clean_title
from melodex.plans import duck


def video_engagement_rate(videos: DataFrame) -> DataFrame:
    """Each video's counters and its engagement rate (zero views count as one)."""
    return videos.select(
        "video_id", "views", "likes", "favorite_count", "comment_count",
        engagement_rate(F.col("likes"), F.col("favorite_count"), F.col("comment_count"),
                        F.col("views")).alias("engagement_rate"))


def video_text_clean(videos: DataFrame) -> DataFrame:
    """The video snapshot with cleaned titles and an engagement-rate column.

    Titles lose every character that is not a letter, number, underscore,
    white space or . , ! ? - and their white-space runs collapse to one space.
    """
    cols = [clean_title(F.col("title")).alias("title") if c == "title" else F.col(c)
            for c in videos.columns if c != "engagement_rate"]
    rate = engagement_rate(F.col("likes"), F.col("favorite_count"), F.col("comment_count"), F.col("views"))
    return videos.select(*cols, rate.alias("engagement_rate"))


VIDEO_ENGAGEMENT_RATE_SQL = f"""
SELECT video_id, views, likes, favorite_count, comment_count,
       {duck.rate('likes', 'favorite_count', 'comment_count', 'views')} AS engagement_rate
FROM video_details
"""
