"""Declared schemas of the stored snapshots and the landing table."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ALBUM_HITS = _schema(
    ("album_id", S), ("name", S), ("artist", S), ("release_date", S),
    ("total_tracks", L), ("query", S),
)

CATALOG_TRACKS = _schema(
    ("track_id", S), ("name", S), ("artist", S), ("album", S), ("release_date", S),
    ("duration_ms", L), ("popularity", L), ("query", S),
)

CHART_ENTRIES = _schema(
    ("id", L), ("title", S), ("artist", S), ("album", S), ("link", S), ("duration", L),
)

GENRE_CHART_ENTRIES = _schema(*[(f.name, f.dataType) for f in CHART_ENTRIES.fields], ("genre_id", L))

VIDEO_DETAILS = _schema(
    ("video_id", S), ("title", S), ("channel_id", S), ("channel_title", S),
    ("published_at", TS), ("duration_seconds", D), ("views", L), ("likes", L),
    ("favorite_count", L), ("comment_count", L), ("tags", S), ("thumbnail_url", S),
)

VIDEO_DETAILS_RATED = _schema(*[(f.name, f.dataType) for f in VIDEO_DETAILS.fields], ("engagement_rate", D))

VIDEO_HITS = _schema(("video_id", S), ("genre", S))

VIDEO_COUNTERS = _schema(
    ("video_id", S), ("snapshot_date", T.DateType()), ("views", L), ("likes", L), ("favorite_count", L), ("comment_count", L),
)

LANDED_RESPONSES = _schema(
    ("response_id", L), ("batch", L), ("request_seq", L), ("endpoint", S), ("query", S),
    ("album_id", S), ("page_offset", L), ("genre_id", L), ("artist_id", L),
    ("fetched_at", TS), ("http_status", I), ("body", S),
)

BY_NAME = {
    "album_hits": ALBUM_HITS,
    "catalog_tracks": CATALOG_TRACKS,
    "chart_entries": CHART_ENTRIES,
    "genre_chart_entries": GENRE_CHART_ENTRIES,
    "video_details": VIDEO_DETAILS,
    "video_hits": VIDEO_HITS,
    "video_counters": VIDEO_COUNTERS,
    "landed_responses": LANDED_RESPONSES,
}
