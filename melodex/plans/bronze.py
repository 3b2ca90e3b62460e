"""Bronze models: typed, normalised copies of the six stored snapshots.

Each model is a projection with a NULL filter; they differ in trimming and
filtering, and these differences decide which rows can later join.  Every
model appends ``ingested_at``, the run timestamp.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.constants import DEFAULT_RUN_TS
from melodex.functions.metrics import utc_wall_clock
from melodex.functions.text import norm, parse_release_date, strip_marks
from melodex.plans import duck


RUNS = "runs"


def _run_ts(run_ts: _dt.datetime) -> F.Column:
    return F.lit(run_ts).cast("timestamp").alias("ingested_at")


def _runs(source: DataFrame) -> list[str]:
    """The column that lists the runs in which a row holds, where a source has it; bronze tables keep it."""
    return [RUNS] if RUNS in source.columns else []


def catalog_tracks_bronze(tracks: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Catalog tracks with id, name and artist: normalised names, parsed dates, whole seconds."""
    return (tracks
            .filter(F.col("track_id").isNotNull() & F.col("name").isNotNull() & F.col("artist").isNotNull())
            .select(
                *_runs(tracks), "track_id",
                norm(F.col("name")).alias("track_title"),
                norm(F.col("artist")).alias("artist_name"),
                norm(F.col("album")).alias("album_name"),
                parse_release_date(F.col("release_date")).alias("release_date"),
                F.floor(F.col("duration_ms") / 1000).cast("int").alias("duration_seconds"),
                F.trim(F.lower(F.col("query"))).alias("query"),
                _run_ts(run_ts)))


def catalog_albums_bronze(albums: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Album search results keyed for the release-date fallback join; the album name is dropped."""
    return (albums
            .filter(F.col("album_id").isNotNull() & F.col("artist").isNotNull())
            .select(
                *_runs(albums), "album_id",
                norm(F.col("query")).alias("search_query"),
                norm(F.col("artist")).alias("artist_name"),
                parse_release_date(F.col("release_date")).alias("release_date"),
                F.col("total_tracks").cast("int").alias("total_tracks"),
                _run_ts(run_ts)))


def chart_tracks_bronze(chart: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Chart tracks, lower-cased and stripped but never trimmed nor filtered."""
    return chart.select(
        *_runs(chart), F.col("id").alias("deezer_chart_id"),
        strip_marks(F.col("title")).alias("track_title"),
        strip_marks(F.col("artist")).alias("artist_name"),
        strip_marks(F.col("album")).alias("album_name"),
        F.col("duration").cast("int").alias("duration_seconds"),
        _run_ts(run_ts))


def genre_tracks_bronze(genre_chart: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Genre-chart tracks with id, title and artist; keeps the genre id."""
    return (genre_chart
            .filter(F.col("id").isNotNull() & F.col("title").isNotNull() & F.col("artist").isNotNull())
            .select(
                *_runs(genre_chart), F.col("id").alias("deezer_genre_id"),
                strip_marks(F.col("title")).alias("track_title"),
                strip_marks(F.col("artist")).alias("artist_name"),
                strip_marks(F.col("album")).alias("album_name"),
                "genre_id",
                F.col("duration").cast("int").alias("duration_seconds"),
                _run_ts(run_ts)))


def videos_bronze(clean_videos: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Cleaned videos with video and channel ids: lower-cased title and channel, UTC wall-clock time."""
    return (clean_videos
            .filter(F.col("video_id").isNotNull() & F.col("channel_id").isNotNull())
            .select(
                *_runs(clean_videos), "video_id", "channel_id",
                F.lower(F.col("title")).alias("video_title"),
                F.lower(F.col("channel_title")).alias("channel_title"),
                utc_wall_clock(F.col("published_at")).alias("published_at"),
                "duration_seconds", "views", "likes", "comment_count", "tags", "engagement_rate",
                _run_ts(run_ts)))


def video_hits_bronze(merged_hits: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Merged video hits with a normalised genre (spaces inside and '&' stay)."""
    return (merged_hits
            .filter(F.col("video_id").isNotNull() & F.col("genre").isNotNull())
            .select(*_runs(merged_hits), "video_id", norm(F.col("genre")).alias("genre"), _run_ts(run_ts)))


# Rows each bronze model drops, with the first NULL required column.
REQUIRED_COLUMNS = {
    "catalog_tracks_bronze": ("track_id", "name", "artist"),
    "catalog_albums_bronze": ("album_id", "artist"),
    "genre_tracks_bronze": ("id", "title", "artist"),
    "videos_bronze": ("video_id", "channel_id"),
    "video_hits_bronze": ("video_id", "genre"),
}


def rejects(model: str, source: DataFrame) -> DataFrame:
    """Rows of ``source`` that ``model``'s NULL filter drops: model, first column as text, reason."""
    required = REQUIRED_COLUMNS[model]
    reason = None
    for c in required:
        reason = F.when(F.col(c).isNull(), F.lit(c)) if reason is None else reason.when(F.col(c).isNull(), F.lit(c))
    key = F.col(source.columns[0]).cast("string")
    return (source.select(F.lit(model).alias("model"), key.alias("row_key"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def rejected_rows(model: str, source: DataFrame) -> DataFrame:
    """Whole rows of ``source`` that ``model``'s NULL filter drops, with the model and the reason."""
    reason = None
    for c in REQUIRED_COLUMNS[model]:
        reason = F.when(F.col(c).isNull(), F.lit(c)) if reason is None else reason.when(F.col(c).isNull(), F.lit(c))
    return (source.select("*", F.lit(model).alias("model"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def bronze_rejects(sources: dict[str, DataFrame]) -> DataFrame:
    """Union of the rejects of every filtering bronze model; ``sources`` maps model to its input."""
    out = None
    for model in REQUIRED_COLUMNS:
        part = rejects(model, sources[model])
        out = part if out is None else out.unionByName(part)
    return out


_TS = duck.ts_literal()

CATALOG_TRACKS_BRONZE_SQL = f"""
SELECT track_id,
       {duck.norm('name')} AS track_title,
       {duck.norm('artist')} AS artist_name,
       {duck.norm('album')} AS album_name,
       {duck.release_date('release_date')} AS release_date,
       CAST(duration_ms // 1000 AS INTEGER) AS duration_seconds,
       trim({duck.lower('query')}, ' ') AS query,
       {_TS} AS ingested_at
FROM catalog_tracks
WHERE track_id IS NOT NULL AND name IS NOT NULL AND artist IS NOT NULL
"""

CATALOG_ALBUMS_BRONZE_SQL = f"""
SELECT album_id,
       {duck.norm('query')} AS search_query,
       {duck.norm('artist')} AS artist_name,
       {duck.release_date('release_date')} AS release_date,
       CAST(total_tracks AS INTEGER) AS total_tracks,
       {_TS} AS ingested_at
FROM album_hits
WHERE album_id IS NOT NULL AND artist IS NOT NULL
"""

CHART_TRACKS_BRONZE_SQL = f"""
SELECT id AS deezer_chart_id,
       {duck.strip_marks('title')} AS track_title,
       {duck.strip_marks('artist')} AS artist_name,
       {duck.strip_marks('album')} AS album_name,
       CAST(duration AS INTEGER) AS duration_seconds,
       {_TS} AS ingested_at
FROM chart_entries
"""

GENRE_TRACKS_BRONZE_SQL = f"""
SELECT id AS deezer_genre_id,
       {duck.strip_marks('title')} AS track_title,
       {duck.strip_marks('artist')} AS artist_name,
       {duck.strip_marks('album')} AS album_name,
       genre_id,
       CAST(duration AS INTEGER) AS duration_seconds,
       {_TS} AS ingested_at
FROM genre_chart_entries
WHERE id IS NOT NULL AND title IS NOT NULL AND artist IS NOT NULL
"""

# The cleaned video snapshot, as DuckDB SQL over video_details.
CLEAN_VIDEOS_SQL = f"""
SELECT video_id, {duck.clean_title('title')} AS title, channel_id, channel_title, published_at,
       duration_seconds, views, likes, favorite_count, comment_count, tags, thumbnail_url,
       {duck.rate('likes', 'favorite_count', 'comment_count', 'views')} AS engagement_rate
FROM video_details
"""

VIDEOS_BRONZE_SQL = f"""
SELECT video_id, channel_id, {duck.lower('title')} AS video_title,
       {duck.lower('channel_title')} AS channel_title,
       CAST(timezone('UTC', published_at) AS TIMESTAMP) AS published_at,
       duration_seconds, views, likes, comment_count, tags, engagement_rate,
       {_TS} AS ingested_at
FROM ({CLEAN_VIDEOS_SQL}) v
WHERE video_id IS NOT NULL AND channel_id IS NOT NULL
"""

# One genre per video: the earliest search term, unknown terms last by binary order.
MERGED_HITS_SQL = """
SELECT video_id, genre FROM (
  SELECT video_id, genre,
         row_number() OVER (PARTITION BY video_id ORDER BY
           coalesce(list_position(['pop', 'electronic', 'heavy metal', 'country', 'jazz', 'hip hop',
                                   'classical', 'folk', 'rock', 'reggae', 'blues', 'r&b'], genre), 13),
           encode(genre)) AS rn
  FROM video_hits WHERE video_id IS NOT NULL) t
WHERE rn = 1
"""

VIDEO_HITS_BRONZE_SQL = f"""
SELECT video_id, {duck.norm('genre')} AS genre, {_TS} AS ingested_at
FROM ({MERGED_HITS_SQL}) h
WHERE video_id IS NOT NULL AND genre IS NOT NULL
"""

BRONZE_REJECTS_SQL = f"""
SELECT 'catalog_tracks_bronze' AS model, CAST(track_id AS VARCHAR) AS row_key,
       CASE WHEN track_id IS NULL THEN 'track_id' WHEN name IS NULL THEN 'name' ELSE 'artist' END AS reason
FROM catalog_tracks WHERE track_id IS NULL OR name IS NULL OR artist IS NULL
UNION ALL
SELECT 'catalog_albums_bronze', CAST(album_id AS VARCHAR),
       CASE WHEN album_id IS NULL THEN 'album_id' ELSE 'artist' END
FROM album_hits WHERE album_id IS NULL OR artist IS NULL
UNION ALL
SELECT 'genre_tracks_bronze', CAST(id AS VARCHAR),
       CASE WHEN id IS NULL THEN 'id' WHEN title IS NULL THEN 'title' ELSE 'artist' END
FROM genre_chart_entries WHERE id IS NULL OR title IS NULL OR artist IS NULL
UNION ALL
SELECT 'videos_bronze', CAST(video_id AS VARCHAR),
       CASE WHEN video_id IS NULL THEN 'video_id' ELSE 'channel_id' END
FROM video_details WHERE video_id IS NULL OR channel_id IS NULL
UNION ALL
SELECT 'video_hits_bronze', CAST(video_id AS VARCHAR),
       CASE WHEN video_id IS NULL THEN 'video_id' ELSE 'genre' END
FROM ({MERGED_HITS_SQL}) h WHERE video_id IS NULL OR genre IS NULL
"""
