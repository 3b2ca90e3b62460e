"""Fixed values of the workload: search-term order, genre ids and defaults."""

from __future__ import annotations

import datetime as _dt

# Search terms of the catalog and video searches, in their fixed order.  The
# order decides which duplicate survives a merge: an earlier term wins.
SEARCH_TERMS = (
    "pop", "electronic", "heavy metal", "country", "jazz", "hip hop",
    "classical", "folk", "rock", "reggae", "blues", "r&b",
)

# Genre ids of the chart service's genre lists, in the order they are fetched.
GENRE_IDS = (132, 116, 152, 113, 106)

# Endpoints of the landing zone and the JSON path of each one's item list.
ENDPOINT_LISTS = {
    "album_search": "$.albums.items",
    "album_tracks": "$.items",
    "chart": "$.tracks.data",
    "chart_album_tracks": "$.data",
    "genre_artists": "$.data",
    "artist_top": "$.data",
    "video_search": "$.items",
    "video_details": "$.items",
}

# Scoring thresholds of the silver model.
HIGH_RATE = 0.05          # rate above which a recent release is 'High'
MEDIUM_RATE = 0.02        # rate above which a row is at least 'Medium'
RECENT_DAYS = 30          # a release this many days before as_of is recent
VIDEO_LOOKBACK_DAYS = 7   # channel videos may be published this long after release

# Noise filters of the silver model (SQL LIKE patterns on lower-cased text).
NOISE_TITLE_CONTAINS = "drop t"
NOISE_TITLE_PREFIX = "$"
NOISE_ARTIST_CONTAINS = "electronic"

# Default run date and run timestamp: the day after the last landed batch.
DEFAULT_AS_OF = _dt.date(2024, 7, 1)
DEFAULT_RUN_TS = _dt.datetime(2024, 7, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Names of the stored snapshots (one parquet table each under a root folder).
SOURCE_TABLES = (
    "album_hits", "catalog_tracks", "chart_entries", "genre_chart_entries",
    "video_details", "video_hits",
)
LANDED_TABLE = "landed_responses"
