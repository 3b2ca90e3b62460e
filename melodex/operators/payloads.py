"""Flattening of accepted API responses into typed rows.

Each flattener takes the accepted responses (``sources.landed``) with their
parsed ``payload`` and explodes one endpoint's item list with its 0-based
position, which later merges use to decide "first" and "last" rows.  Fields
are read with ``try_variant_get``, so a malformed item yields NULLs instead of
failing the job, and items without an id are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodex.constants import ENDPOINT_LISTS
from melodex.functions.text import iso8601_seconds
from melodex.sources.landed import ACCEPTED_RESPONSES_SQL as _ACCEPTED


def _get(path: str, type_: str, col: str = "item") -> Column:
    return F.try_variant_get(F.col(col), path, type_)


def _present(path: str, col: str = "item") -> Column:
    """The key exists (a JSON null value counts as present)."""
    return F.variant_get(F.col(col), path, "variant").isNotNull()


def explode_items(accepted: DataFrame, endpoint: str, *context: str) -> DataFrame:
    """One row per element of ``endpoint``'s item list, with ``item_pos`` and ``item``."""
    arr = F.try_variant_get(F.col("payload"), ENDPOINT_LISTS[endpoint], "array<variant>")
    return (accepted.filter(F.col("endpoint") == endpoint)
            .select(*context, F.posexplode(arr).alias("item_pos", "item")))


def _chart_item_cols() -> list[Column]:
    return [
        _get("$.id", "bigint").alias("id"),
        _get("$.title", "string").alias("title"),
        _get("$.artist.name", "string").alias("artist"),
        _get("$.album.title", "string").alias("album"),
        _get("$.link", "string").alias("link"),
        _get("$.duration", "bigint").alias("duration"),
    ]


def album_search_flatten(accepted: DataFrame) -> DataFrame:
    """Album search results: one row per album item, tagged with the search term."""
    items = explode_items(accepted, "album_search", "response_id", "batch", "request_seq", "query")
    return (items.select(
        "response_id", "batch", "request_seq", "query", "item_pos",
        _get("$.id", "string").alias("album_id"),
        _get("$.name", "string").alias("name"),
        _get("$.artists[0].name", "string").alias("artist"),
        _get("$.release_date", "string").alias("release_date"),
        _get("$.total_tracks", "bigint").alias("total_tracks"),
    ).filter(F.col("album_id").isNotNull()))


def first_pages(accepted: DataFrame) -> DataFrame:
    """One album-track page per (batch, album_id, page_offset): the earliest fetched.

    A grouped ``min_by`` picks it, so repeated pages collapse in the
    map-side partial aggregation before any shuffle.
    """
    pages = accepted.filter(F.col("endpoint") == "album_tracks")
    order = F.struct("fetched_at", "response_id")
    chosen = (pages.groupBy("batch", "album_id", "page_offset")
              .agg(F.min_by(F.struct("response_id", "body"), order).alias("_p")))
    return chosen.select("batch", "album_id", "page_offset", "_p.response_id",
                         F.try_parse_json(F.col("_p.body")).alias("payload"))


def album_track_flatten(accepted: DataFrame, albums: DataFrame) -> DataFrame:
    """Album tracks, each inheriting name, release date and term from its album rows of the same batch."""
    pages = first_pages(accepted)
    arr = F.try_variant_get(F.col("payload"), ENDPOINT_LISTS["album_tracks"], "array<variant>")
    tracks = (pages.select("batch", "album_id", "page_offset", F.posexplode(arr).alias("pos", "item"))
              .select(
                  "batch", "album_id", "page_offset",
                  (F.col("page_offset") + F.col("pos")).alias("item_pos"),
                  _get("$.id", "string").alias("track_id"),
                  _get("$.name", "string").alias("name"),
                  _get("$.artists[0].name", "string").alias("artist"),
                  _get("$.duration_ms", "bigint").alias("duration_ms"),
                  _get("$.popularity", "bigint").alias("popularity"))
              .filter(F.col("track_id").isNotNull()))
    album_rows = albums.select("batch", "album_id", "request_seq", "query",
                               F.col("name").alias("album"), "release_date")
    joined = tracks.join(album_rows, ["batch", "album_id"], "inner")
    return joined.select(
        "batch", "request_seq", "query", "album_id", "page_offset", "item_pos", "track_id",
        "name", "artist", "album", "release_date", "duration_ms", "popularity")


def chart_flatten(accepted: DataFrame) -> DataFrame:
    """Chart tracks: one row per element of ``tracks.data`` with an id."""
    items = explode_items(accepted, "chart", "response_id", "batch", "request_seq")
    return (items.select("response_id", "batch", "request_seq", "item_pos", *_chart_item_cols())
            .filter(F.col("id").isNotNull()))


def genre_chart_flatten(accepted: DataFrame) -> DataFrame:
    """Top tracks of every artist of a genre list, once per listing of the artist."""
    listed = (explode_items(accepted, "genre_artists", "batch", "genre_id")
              .select("batch", "genre_id", F.col("item_pos").alias("artist_pos"),
                      _get("$.id", "bigint").alias("artist_id"))
              .filter(F.col("artist_id").isNotNull()))
    tops = (accepted.filter(F.col("endpoint") == "artist_top")
            .select("batch", "artist_id", "response_id", "payload"))
    paired = listed.join(tops, ["batch", "artist_id"], "inner")
    arr = F.try_variant_get(F.col("payload"), ENDPOINT_LISTS["artist_top"], "array<variant>")
    items = paired.select("batch", "genre_id", "artist_pos", "artist_id", "response_id",
                          F.posexplode(arr).alias("item_pos", "item"))
    return (items.select("batch", "genre_id", "artist_pos", "artist_id", "response_id", "item_pos",
                         *_chart_item_cols())
            .filter(F.col("id").isNotNull()))


def chart_album_flatten(accepted: DataFrame) -> DataFrame:
    """Tracks of chart albums, keeping the album reference (a title) that was sent."""
    items = explode_items(accepted, "chart_album_tracks", "response_id", "batch", "request_seq", "album_id")
    return (items.select("response_id", "batch", "request_seq", "album_id", "item_pos", *_chart_item_cols())
            .filter(F.col("id").isNotNull()))


def video_search_flatten(accepted: DataFrame) -> DataFrame:
    """Video search hits: one (video_id, genre) per result, the genre being the search term."""
    items = explode_items(accepted, "video_search", "response_id", "batch", "request_seq", "query")
    vid = _get("$.id.videoId", "string")
    return (items.select("response_id", "batch", "request_seq", "item_pos",
                         vid.alias("video_id"), F.col("query").alias("genre"))
            .filter(F.col("video_id").isNotNull() & (F.length("video_id") > 0)))


# Keys an item of a video-detail response must carry to be kept.
VIDEO_REQUIRED = ("$.id", "$.snippet.title", "$.snippet.channelId", "$.snippet.channelTitle",
                  "$.snippet.publishedAt", "$.snippet.thumbnails", "$.contentDetails.duration",
                  "$.statistics")


def video_details_flatten(accepted: DataFrame) -> DataFrame:
    """Video details as the twelve typed video columns; incomplete items are skipped."""
    items = explode_items(accepted, "video_details", "response_id", "batch", "request_seq")
    complete = None
    for path in VIDEO_REQUIRED:
        complete = _present(path) if complete is None else complete & _present(path)

    def counter(name: str) -> Column:
        return F.coalesce(_get(f"$.statistics.{name}", "bigint"), F.lit(0).cast("bigint"))

    return (items.filter(complete).select(
        "response_id", "batch", "request_seq", "item_pos",
        _get("$.id", "string").alias("video_id"),
        _get("$.snippet.title", "string").alias("title"),
        _get("$.snippet.channelId", "string").alias("channel_id"),
        _get("$.snippet.channelTitle", "string").alias("channel_title"),
        F.try_to_timestamp(_get("$.snippet.publishedAt", "string")).alias("published_at"),
        iso8601_seconds(_get("$.contentDetails.duration", "string")).alias("duration_seconds"),
        counter("viewCount").alias("views"),
        counter("likeCount").alias("likes"),
        counter("favoriteCount").alias("favorite_count"),
        counter("commentCount").alias("comment_count"),
        F.coalesce(F.array_join(_get("$.snippet.tags", "array<string>"), ","), F.lit("")).alias("tags"),
        F.coalesce(_get("$.snippet.thumbnails.maxres.url", "string"), F.lit("")).alias("thumbnail_url"),
    ))


# ---------------------------------------------------------------------------
# DuckDB SQL stating the results: one row per list element, with its 0-based position.



def _items_sql(endpoint: str, cols: str) -> str:
    path = ENDPOINT_LISTS[endpoint]
    return f"""
SELECT a.*, CAST(r.range AS INTEGER) AS item_pos,
       json_extract(a.body, '{path}[' || r.range || ']') AS item
FROM ({_ACCEPTED}) a, range(CAST(json_array_length(a.body, '{path}') AS BIGINT)) r
WHERE a.endpoint = '{endpoint}'
"""


def _chart_item_sql() -> str:
    return """TRY_CAST(json_extract_string(item, '$.id') AS BIGINT) AS id,
       json_extract_string(item, '$.title') AS title,
       json_extract_string(item, '$.artist.name') AS artist,
       json_extract_string(item, '$.album.title') AS album,
       json_extract_string(item, '$.link') AS link,
       TRY_CAST(json_extract_string(item, '$.duration') AS BIGINT) AS duration"""


ALBUM_SEARCH_FLATTEN_SQL = f"""
SELECT * FROM (
  SELECT response_id, batch, request_seq, query, item_pos,
         json_extract_string(item, '$.id') AS album_id,
         json_extract_string(item, '$.name') AS name,
         json_extract_string(item, '$.artists[0].name') AS artist,
         json_extract_string(item, '$.release_date') AS release_date,
         TRY_CAST(json_extract_string(item, '$.total_tracks') AS BIGINT) AS total_tracks
  FROM ({_items_sql("album_search", "")}) i) t
WHERE album_id IS NOT NULL
"""

CHART_FLATTEN_SQL = f"""
SELECT * FROM (
  SELECT response_id, batch, request_seq, item_pos, {_chart_item_sql()}
  FROM ({_items_sql("chart", "")}) i) t
WHERE id IS NOT NULL
"""

CHART_ALBUM_FLATTEN_SQL = f"""
SELECT * FROM (
  SELECT response_id, batch, request_seq, album_id, item_pos, {_chart_item_sql()}
  FROM ({_items_sql("chart_album_tracks", "")}) i) t
WHERE id IS NOT NULL
"""

VIDEO_SEARCH_FLATTEN_SQL = f"""
SELECT * FROM (
  SELECT response_id, batch, request_seq, item_pos,
         json_extract_string(item, '$.id.videoId') AS video_id, query AS genre
  FROM ({_items_sql("video_search", "")}) i) t
WHERE video_id IS NOT NULL AND length(video_id) > 0
"""

GENRE_CHART_FLATTEN_SQL = f"""
SELECT l.batch, l.genre_id, l.artist_pos, l.artist_id, t.response_id, t.item_pos, t.id, t.title, t.artist,
       t.album, t.link, t.duration
FROM (SELECT batch, genre_id, item_pos AS artist_pos,
             TRY_CAST(json_extract_string(item, '$.id') AS BIGINT) AS artist_id
      FROM ({_items_sql("genre_artists", "")}) g) l
JOIN (SELECT response_id, batch, artist_id, item_pos, {_chart_item_sql()}
      FROM ({_items_sql("artist_top", "")}) i) t
  ON l.batch = t.batch AND l.artist_id = t.artist_id
WHERE l.artist_id IS NOT NULL AND t.id IS NOT NULL
"""

_DURATION_RE = (r"^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?)?$")


def _duration_sql(x: str) -> str:
    def part(i: int) -> str:
        return f"coalesce(TRY_CAST(nullif(regexp_extract({x}, '{_DURATION_RE}', {i}), '') AS DOUBLE), 0)"

    valid = (f"regexp_full_match({x}, '{_DURATION_RE[1:-1]}') AND regexp_full_match({x}, 'P(\\d.*|T\\d.*)') "
             f"AND NOT regexp_full_match({x}, '.*T')")
    return (f"CASE WHEN {valid} THEN {part(1)} * 604800 + {part(2)} * 86400 + {part(3)} * 3600 "
            f"+ {part(4)} * 60 + {part(5)} END")


_REQUIRED_SQL = " AND ".join(f"json_type(item, '{p}') IS NOT NULL" for p in VIDEO_REQUIRED)


def _counter_sql(name: str) -> str:
    return f"coalesce(TRY_CAST(json_extract_string(item, '$.statistics.{name}') AS BIGINT), 0)"


VIDEO_DETAILS_FLATTEN_SQL = f"""
SELECT response_id, batch, request_seq, item_pos,
       json_extract_string(item, '$.id') AS video_id,
       json_extract_string(item, '$.snippet.title') AS title,
       json_extract_string(item, '$.snippet.channelId') AS channel_id,
       json_extract_string(item, '$.snippet.channelTitle') AS channel_title,
       TRY_CAST(json_extract_string(item, '$.snippet.publishedAt') AS TIMESTAMPTZ) AS published_at,
       {_duration_sql("json_extract_string(item, '$.contentDetails.duration')")} AS duration_seconds,
       {_counter_sql("viewCount")} AS views, {_counter_sql("likeCount")} AS likes,
       {_counter_sql("favoriteCount")} AS favorite_count, {_counter_sql("commentCount")} AS comment_count,
       coalesce(array_to_string(CAST(json_extract(item, '$.snippet.tags') AS VARCHAR[]), ','), '') AS tags,
       coalesce(json_extract_string(item, '$.snippet.thumbnails.maxres.url'), '') AS thumbnail_url
FROM ({_items_sql("video_details", "")}) i
WHERE {_REQUIRED_SQL}
"""

# One page per (batch, album, offset): the earliest fetched.
_FIRST_PAGES_SQL = f"""
SELECT * FROM (
  SELECT a.*, row_number() OVER (PARTITION BY batch, album_id, page_offset ORDER BY fetched_at, response_id) AS rn
  FROM ({_ACCEPTED}) a WHERE endpoint = 'album_tracks') p
WHERE rn = 1
"""

ALBUM_TRACK_FLATTEN_SQL = f"""
SELECT t.batch, a.request_seq, a.query, t.album_id, t.page_offset, t.item_pos, t.track_id, t.name, t.artist,
       a.name AS album, a.release_date, t.duration_ms, t.popularity
FROM (SELECT p.batch, p.album_id, p.page_offset, p.page_offset + r.range AS item_pos,
             json_extract_string(p.body, '$.items[' || r.range || '].id') AS track_id,
             json_extract_string(p.body, '$.items[' || r.range || '].name') AS name,
             json_extract_string(p.body, '$.items[' || r.range || '].artists[0].name') AS artist,
             TRY_CAST(json_extract_string(p.body, '$.items[' || r.range || '].duration_ms') AS BIGINT) AS duration_ms,
             TRY_CAST(json_extract_string(p.body, '$.items[' || r.range || '].popularity') AS BIGINT) AS popularity
      FROM ({_FIRST_PAGES_SQL}) p, range(CAST(json_array_length(p.body, '$.items') AS BIGINT)) r) t
JOIN ({ALBUM_SEARCH_FLATTEN_SQL}) a ON a.batch = t.batch AND a.album_id = t.album_id
WHERE t.track_id IS NOT NULL
"""
