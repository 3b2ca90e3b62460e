"""Which videos name which catalog songs, and what reach that gives songs and artists.

A video names a song when its title holds the words of the song's title in a row, and its title
or channel the artist's words likewise.  Searching each title in each video would be a
product of the two tables.  Instead every run of words in a video becomes a row and is looked up
among the names of the catalog, each of which is one row there: a word like "love" makes no
more rows than there are videos that hold it, and adaptive execution splits them over tasks.
Titles and artists found in the same video are then paired and looked up among the songs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodex.functions.text import words
from melodex.plans import duck


def _phrase(text: str) -> Column:
    return F.array_join(words(F.col(text)), " ")


def catalog_songs(tracks: DataFrame) -> DataFrame:
    """Distinct (title, artist) of the catalog as words joined by single spaces; both have words."""
    return (tracks.select(_phrase("name").alias("title"), _phrase("artist").alias("artist"))
            .filter("title != '' AND artist != ''").distinct())


def phrases(text_words: str, lengths: str) -> Column:
    """The distinct runs of words of an array, of those lengths that an array of numbers holds."""
    def starting(i: Column) -> Column:
        fitting = F.filter(lengths, lambda n: i + n <= F.size(text_words) + 1)
        return F.transform(fitting, lambda n: F.array_join(F.slice(text_words, i, n), " "))
    return F.when(F.size(text_words) > 0, F.array_distinct(F.flatten(
        F.transform(F.sequence(F.lit(1), F.size(text_words)), starting))))


def song_mentions(songs: DataFrame, videos: DataFrame) -> DataFrame:
    """(title, artist) of each song that a video names, once, beside the video's id, channel and counters."""
    title, artist = F.lit(True).alias("is_title"), F.lit(True).alias("is_artist")
    names = (songs.select(F.col("title").alias("phrase"), title)
             .unionByName(songs.select(F.col("artist").alias("phrase"), artist), allowMissingColumns=True)
             .groupBy("phrase").agg(F.count("is_title").alias("titles"), F.count("is_artist").alias("artists")))
    # the numbers of words that names have: one small array
    lengths = songs.select(F.explode(F.array("title", "artist")).alias("phrase")).agg(
        F.collect_set(F.size(F.split("phrase", " ")))).scalar()
    runs = (videos.select("video_id", words(F.col("title")).alias("title"), words(F.col("channel_title")).alias("channel"),
                          lengths.alias("lengths"))
            .select("video_id", phrases("title", "lengths").alias("title"), phrases("channel", "lengths").alias("channel")))
    channel_only = F.array_except("channel", F.coalesce("title", F.array().cast("array<string>")))
    # the outer form: for the plain one Spark first filters on the size of the array, and computes all runs twice for it
    found = (runs.select("video_id", F.explode_outer("title").alias("phrase"), F.lit(True).alias("in_title"))
             .unionByName(runs.select("video_id", F.explode_outer(channel_only).alias("phrase"), F.lit(False).alias("in_title")))
             .join(names, "phrase")
             .groupBy("video_id").agg(
                 F.collect_list(F.when(F.col("in_title") & (F.col("titles") > 0), F.col("phrase"))).alias("titles"),
                 F.collect_list(F.when(F.col("artists") > 0, F.col("phrase"))).alias("artists")))
    counters = videos.select("video_id", _phrase("channel_title").alias("channel"), "views", "likes", "comment_count")
    return (found.join(counters, "video_id")
            .withColumn("title", F.explode("titles")).withColumn("artist", F.explode("artists")).drop("titles", "artists")
            .join(songs, ["title", "artist"]))


def _sums(**columns: str) -> list[Column]:
    return [F.coalesce(F.sum(F.expr(c)), F.lit(0)).cast("bigint").alias(name) for name, c in columns.items()]


def song_reach(tracks: DataFrame, videos: DataFrame) -> DataFrame:
    """Videos that name each catalog song, with their views, likes and comments; songs without videos have zeros."""
    songs = catalog_songs(tracks)
    named = song_mentions(songs, videos).select("title", "artist", F.lit(1).alias("videos"), "views", "likes", "comment_count")
    return (songs.unionByName(named, allowMissingColumns=True).groupBy("title", "artist")
            .agg(*_sums(videos="videos", views="views", likes="likes", comments="comment_count")))


def marketing_audit(tracks: DataFrame, chart: DataFrame, videos: DataFrame) -> DataFrame:
    """Per catalog artist: songs, those in the charts, those without a video, and the videos that name any of them.

    A video counts once for an artist.  Own videos are those on a channel named as the artist.
    """
    songs = catalog_songs(tracks)
    mentions = song_mentions(songs, videos)
    charted = catalog_songs(chart.select(F.col("title").alias("name"), "artist")).withColumn("charted", F.lit(1))
    seen = mentions.select("title", "artist").distinct().withColumn("seen", F.lit(1))
    per_song = (songs.join(charted, ["title", "artist"], "left").join(seen, ["title", "artist"], "left")
                .select("artist", F.lit(1).alias("song"), "charted", F.when(F.col("seen").isNull(), 1).alias("unseen")))
    own = F.when(F.col("channel") == F.col("artist"), 1)
    per_video = (mentions.select("artist", "video_id", "views", own.alias("own")).distinct()
                 .select("artist", F.lit(1).alias("video"), "views", "own"))
    return (per_song.unionByName(per_video, allowMissingColumns=True).groupBy("artist")
            .agg(*_sums(songs="song", charted_songs="charted", unseen_songs="unseen", videos="video", views="views",
                        own_videos="own", own_views="own * views")))


# DuckDB SQL that looks for every song in every video.
_NAMED_SQL = f"""
songs AS (
  SELECT DISTINCT {duck.phrase('name')} AS title, {duck.phrase('artist')} AS artist FROM catalog_tracks
  WHERE {duck.phrase('name')} <> '' AND {duck.phrase('artist')} <> ''
),
texts AS (
  SELECT *, ' ' || coalesce({duck.phrase('title')}, '') || ' ' AS named,
         coalesce({duck.phrase('channel_title')}, '') AS channel
  FROM video_details
),
mentions AS (
  SELECT s.title, s.artist, t.* EXCLUDE (title) FROM songs s JOIN texts t
  ON contains(named, ' ' || s.title || ' ')
     AND (contains(named, ' ' || s.artist || ' ') OR contains(' ' || channel || ' ', ' ' || s.artist || ' '))
)"""

SONG_REACH_SQL = f"""
WITH {_NAMED_SQL}
SELECT s.title, s.artist, count(video_id) AS videos, CAST(ifnull(sum(views), 0) AS BIGINT) AS views,
       CAST(ifnull(sum(likes), 0) AS BIGINT) AS likes, CAST(ifnull(sum(comment_count), 0) AS BIGINT) AS comments
FROM songs s LEFT JOIN mentions m USING (title, artist)
GROUP BY ALL
"""

MARKETING_AUDIT_SQL = f"""
WITH {_NAMED_SQL},
charted AS (SELECT DISTINCT {duck.phrase('title')} AS title, {duck.phrase('artist')} AS artist FROM chart_entries),
per_song AS (
  SELECT artist, count(*) AS songs, count(*) FILTER ((title, artist) IN (FROM charted)) AS charted_songs,
         count(*) FILTER ((title, artist) NOT IN (SELECT (title, artist) FROM mentions)) AS unseen_songs
  FROM songs GROUP BY artist
),
per_video AS (SELECT DISTINCT artist, video_id, views, channel = artist AS own FROM mentions)
SELECT s.*, count(video_id) AS videos, CAST(ifnull(sum(views), 0) AS BIGINT) AS views, count(*) FILTER (own) AS own_videos,
       CAST(ifnull(sum(views) FILTER (own), 0) AS BIGINT) AS own_views
FROM per_song s LEFT JOIN per_video USING (artist)
GROUP BY ALL
"""
