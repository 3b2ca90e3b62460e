"""Keyed merges of stored snapshots with newly flattened rows.

Spark has no row order, so "first" and "last" are decided by explicit
ordering columns: the batch, the search-term or genre order, the request
number and the item position.  Every merge is a grouped ``min`` or ``max`` of
a struct whose leading fields are the ordering and whose last field is the
row.  This is a hash aggregate with a map-side partial step, so copies of one
key collapse before the shuffle and no key's rows gather in one task, unlike
a window with ``row_number``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodex.constants import GENRE_IDS, SEARCH_TERMS
from melodex.functions.metrics import engagement_rate, genre_rank, term_rank
from melodex.operators import payloads as _payloads
from melodex.plans import duck as _duck


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 values: Sequence[str], last: bool) -> DataFrame:
    """One row per key: the row with the smallest (or, with ``last``, largest) ``order``."""
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*values).alias("_row"))
    agg = F.max(packed) if last else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_w")).select(*keys, "_w._row.*")


def _merged(both: DataFrame, key: str, order: Sequence[Column], values: Sequence[str], last: bool, dated: bool) -> DataFrame:
    """The chosen row of each key; with ``dated`` also those chosen on earlier days, told apart by ``since``.

    ``since`` is the first batch after which a row is the chosen one, 0 for stored rows.  A first row stays
    for good, while a last row gives way to one of each later batch that has the key.
    """
    if not dated:
        return pick_per_key(both, [key], order, values, last)
    if last:
        chosen = pick_per_key(both, [key, "_b"], order, values, last)
    else:
        chosen = pick_per_key(both, [key], order, [*values, "_b"], last)
    return chosen.withColumnRenamed("_b", "since")


def _lit_long(v: int) -> Column:
    return F.lit(v).cast("bigint")


# -- video search hits ---------------------------------------------------------

def merge_video_hits(stored: DataFrame, new_hits: DataFrame) -> DataFrame:
    """Stored hits plus new (video_id, genre) pairs, each pair once."""
    return (stored.select("video_id", "genre")
            .unionByName(new_hits.select("video_id", "genre"))
            .distinct())


def missing_video_ids(hits: DataFrame, videos: DataFrame) -> DataFrame:
    """Distinct hit ids without stored details: the fetch work list."""
    return (hits.select("video_id").filter(F.col("video_id").isNotNull()).distinct()
            .join(videos.select("video_id"), "video_id", "left_anti"))


def earliest_term_per_video(hits: DataFrame) -> DataFrame:
    """One row per video: the genre that comes first in the term order.

    Genres outside the order rank after every listed term, and among them
    the smallest in binary string order wins.
    """
    return pick_per_key(hits.filter(F.col("video_id").isNotNull()), ["video_id"],
                        [term_rank(F.col("genre")), F.col("genre")], ["genre"], last=False)


# -- videos --------------------------------------------------------------------

VIDEO_COLUMNS = ("title", "channel_id", "channel_title", "published_at", "duration_seconds",
                 "views", "likes", "favorite_count", "comment_count", "tags", "thumbnail_url")


def with_engagement_rate(videos: DataFrame) -> DataFrame:
    return videos.withColumn("engagement_rate", engagement_rate(
        F.col("likes"), F.col("favorite_count"), F.col("comment_count"), F.col("views")))


def upsert_videos(stored: DataFrame, flattened: DataFrame, dated: bool = False) -> DataFrame:
    """Latest flattened row of each video wins whole; other stored rows stay.

    The engagement rate is recomputed for every row.
    """
    old = stored.select("video_id", *VIDEO_COLUMNS,
                        F.lit(0).alias("_src"), *[_lit_long(0).alias(c) for c in ("_b", "_s", "_p", "_r")])
    new = flattened.select("video_id", *VIDEO_COLUMNS, F.lit(1).alias("_src"),
                           F.col("batch").alias("_b"), F.col("request_seq").alias("_s"),
                           F.col("item_pos").cast("bigint").alias("_p"), F.col("response_id").alias("_r"))
    both = old.unionByName(new).filter(F.col("video_id").isNotNull())
    order = [F.col(c) for c in ("_src", "_b", "_s", "_p", "_r")]
    return with_engagement_rate(_merged(both, "video_id", order, VIDEO_COLUMNS, True, dated))


# -- catalog albums and tracks -------------------------------------------------

ALBUM_COLUMNS = ("name", "artist", "release_date", "total_tracks", "query")
TRACK_COLUMNS = ("name", "artist", "album", "release_date", "duration_ms", "popularity", "query")


def insert_albums(stored: DataFrame, flattened: DataFrame, dated: bool = False) -> DataFrame:
    """Insert-only album merge: a stored album keeps its earliest-term stored row;
    a new album takes its first flattened row (batch, term order, request, position)."""
    old = stored.select(
        "album_id", *ALBUM_COLUMNS, F.lit(0).alias("_src"), _lit_long(0).alias("_b"),
        term_rank(F.col("query")).alias("_t"), _lit_long(0).alias("_s"), _lit_long(0).alias("_p"),
        _lit_long(0).alias("_r"))
    new = flattened.select(
        "album_id", *ALBUM_COLUMNS, F.lit(1).alias("_src"), F.col("batch").alias("_b"),
        term_rank(F.col("query")).alias("_t"), F.col("request_seq").alias("_s"),
        F.col("item_pos").cast("bigint").alias("_p"), F.col("response_id").alias("_r"))
    both = old.unionByName(new).filter(F.col("album_id").isNotNull())
    order = [F.col(c) for c in ("_src", "_b", "_t", "_s", "_p")] + [F.col("query"), F.col("_r")]
    return _merged(both, "album_id", order, ALBUM_COLUMNS, False, dated)


def insert_tracks(stored: DataFrame, flattened: DataFrame, dated: bool = False) -> DataFrame:
    """Insert-only track merge: a stored track keeps its earliest-term stored row;
    a new track takes its first flattened row (batch, term order, album request, position)."""
    old = stored.select(
        "track_id", *TRACK_COLUMNS, F.lit(0).alias("_src"), _lit_long(0).alias("_b"),
        term_rank(F.col("query")).alias("_t"), _lit_long(0).alias("_s"), _lit_long(0).alias("_p"),
        F.lit("").alias("_a"), _lit_long(0).alias("_o"))
    new = flattened.select(
        "track_id", *TRACK_COLUMNS, F.lit(1).alias("_src"), F.col("batch").alias("_b"),
        term_rank(F.col("query")).alias("_t"), F.col("request_seq").alias("_s"),
        F.col("item_pos").cast("bigint").alias("_p"), F.col("album_id").alias("_a"),
        F.col("page_offset").alias("_o"))
    both = old.unionByName(new).filter(F.col("track_id").isNotNull())
    order = [F.col(c) for c in ("_src", "_b", "_t", "_s", "_p")] + [F.col("query"), F.col("_a"), F.col("_o")]
    return _merged(both, "track_id", order, TRACK_COLUMNS, False, dated)


# -- chart tables ----------------------------------------------------------------

CHART_COLUMNS = ("title", "artist", "album", "link", "duration")
# Of stored rows that share an id but differ, the greatest by these columns is kept.
STORED_ORDER = ("title", "artist", "album", "duration")


def upsert_chart(stored: DataFrame, flattened: DataFrame, dated: bool = False) -> DataFrame:
    """Latest flattened row per chart id wins whole (batch, request, position); else a stored row."""
    old = stored.select("id", *CHART_COLUMNS, F.lit(0).alias("_src"),
                        *[_lit_long(0).alias(c) for c in ("_b", "_s", "_p", "_r")])
    new = flattened.select("id", *CHART_COLUMNS, F.lit(1).alias("_src"), F.col("batch").alias("_b"),
                           F.col("request_seq").alias("_s"), F.col("item_pos").cast("bigint").alias("_p"),
                           F.col("response_id").alias("_r"))
    both = old.unionByName(new).filter(F.col("id").isNotNull())
    order = [F.col(c) for c in ("_src", "_b", "_s", "_p", "_r", *STORED_ORDER)]
    return _merged(both, "id", order, CHART_COLUMNS, True, dated)


def upsert_genre_chart(stored: DataFrame, flattened: DataFrame, dated: bool = False) -> DataFrame:
    """Latest genre-chart row per track id wins whole, ordered by batch, genre order,
    artist position and element position; else a stored row."""
    cols = CHART_COLUMNS + ("genre_id",)
    old = stored.select("id", *cols, F.lit(0).alias("_src"), _lit_long(0).alias("_b"),
                        F.lit(0).alias("_g"), *[_lit_long(0).alias(c) for c in ("_a", "_p", "_r")])
    new = flattened.select("id", *cols, F.lit(1).alias("_src"), F.col("batch").alias("_b"),
                           genre_rank(F.col("genre_id")).alias("_g"),
                           F.col("artist_pos").cast("bigint").alias("_a"),
                           F.col("item_pos").cast("bigint").alias("_p"), F.col("response_id").alias("_r"))
    both = old.unionByName(new).filter(F.col("id").isNotNull())
    order = [F.col(c) for c in ("_src", "_b", "_g", "_a", "_p")] + [
        F.when(F.col("_src") == 1, F.col("genre_id")), F.col("_r"), *map(F.col, STORED_ORDER)]
    return _merged(both, "id", order, cols, True, dated)


def chart_album_titles(chart: DataFrame) -> DataFrame:
    """Distinct non-NULL album values of the chart: the album work list."""
    return chart.select("album").filter(F.col("album").isNotNull()).distinct()


def latest_chart_album_tracks(flattened: DataFrame, worklist: DataFrame) -> DataFrame:
    """Tracks of album responses that answer a work-list title; latest row per id wins."""
    answered = flattened.join(worklist.select(F.col("album").alias("album_id")), "album_id", "left_semi")
    order = [F.col("batch"), F.col("request_seq"), F.col("item_pos").cast("bigint"), F.col("response_id")]
    return pick_per_key(answered, ["id"], order, CHART_COLUMNS, last=True)


# ---------------------------------------------------------------------------
# DuckDB SQL stating the results of the keyed merges over the stored tables and the
# flattened landed rows.

_TERMS = "[" + ", ".join(f"'{t}'" for t in SEARCH_TERMS) + "]"
_GENRES = "[" + ", ".join(str(g) for g in GENRE_IDS) + "]"


def _term_rank(x: str) -> str:
    return f"coalesce(nullif(list_position({_TERMS}, {x}), 0), {len(SEARCH_TERMS) + 1})"


def _genre_rank(x: str) -> str:
    return f"coalesce(nullif(list_position({_GENRES}, {x}), 0), {len(GENRE_IDS) + 1})"


def _desc(cols: tuple[str, ...]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


VIDEO_SEARCH_INGEST_SQL = f"""
SELECT DISTINCT video_id, genre FROM (
  SELECT video_id, genre FROM video_hits
  UNION ALL SELECT video_id, genre FROM ({_payloads.VIDEO_SEARCH_FLATTEN_SQL}) f) u
"""

MISSING_VIDEO_WORKLIST_SQL = f"""
SELECT DISTINCT h.video_id FROM ({VIDEO_SEARCH_INGEST_SQL}) h
WHERE h.video_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM video_details v WHERE v.video_id = h.video_id)
"""

_VIDEO_COLS = ", ".join(VIDEO_COLUMNS)

VIDEO_DETAILS_INGEST_SQL = f"""
SELECT video_id, {_VIDEO_COLS},
       {_duck.rate('likes', 'favorite_count', 'comment_count', 'views')} AS engagement_rate
FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY src DESC, b DESC, s DESC, p DESC, r DESC,
                                                        {_desc(VIDEO_COLUMNS)}) AS rn
  FROM (SELECT video_id, {_VIDEO_COLS}, 0 AS src, 0 AS b, 0 AS s, 0 AS p, 0 AS r FROM video_details
        UNION ALL
        SELECT video_id, {_VIDEO_COLS}, 1, batch, request_seq, item_pos, response_id
        FROM ({_payloads.VIDEO_DETAILS_FLATTEN_SQL}) f) u
  WHERE video_id IS NOT NULL) t
WHERE rn = 1
"""

_ALBUM_COLS = ", ".join(ALBUM_COLUMNS)

CATALOG_ALBUM_INGEST_SQL = f"""
SELECT album_id, {_ALBUM_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY album_id ORDER BY src, b, t, s, p, encode(query), r,
                                                        {", ".join(ALBUM_COLUMNS)}) AS rn
  FROM (SELECT album_id, {_ALBUM_COLS}, 0 AS src, 0 AS b, {_term_rank('query')} AS t, 0 AS s, 0 AS p, 0 AS r
        FROM album_hits
        UNION ALL
        SELECT album_id, {_ALBUM_COLS}, 1, batch, {_term_rank('query')}, request_seq, item_pos, response_id
        FROM ({_payloads.ALBUM_SEARCH_FLATTEN_SQL}) f) u
  WHERE album_id IS NOT NULL) t
WHERE rn = 1
"""

_TRACK_COLS = ", ".join(TRACK_COLUMNS)

CATALOG_TRACK_INGEST_SQL = f"""
SELECT track_id, {_TRACK_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY src, b, t, s, p, encode(query), encode(a), o,
                                                        {", ".join(TRACK_COLUMNS)}) AS rn
  FROM (SELECT track_id, {_TRACK_COLS}, 0 AS src, 0 AS b, {_term_rank('query')} AS t, 0 AS s, 0 AS p,
               '' AS a, 0 AS o
        FROM catalog_tracks
        UNION ALL
        SELECT track_id, {_TRACK_COLS}, 1, batch, {_term_rank('query')}, request_seq, item_pos, album_id,
               page_offset
        FROM ({_payloads.ALBUM_TRACK_FLATTEN_SQL}) f) u
  WHERE track_id IS NOT NULL) t
WHERE rn = 1
"""

_CHART_COLS = ", ".join(CHART_COLUMNS)

CHART_INGEST_SQL = f"""
SELECT id, {_CHART_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY src DESC, b DESC, s DESC, p DESC, r DESC,
                                                  {_desc(CHART_COLUMNS)}) AS rn
  FROM (SELECT id, {_CHART_COLS}, 0 AS src, 0 AS b, 0 AS s, 0 AS p, 0 AS r FROM chart_entries
        UNION ALL
        SELECT id, {_CHART_COLS}, 1, batch, request_seq, item_pos, response_id
        FROM ({_payloads.CHART_FLATTEN_SQL}) f) u
  WHERE id IS NOT NULL) t
WHERE rn = 1
"""

_GENRE_COLS = _CHART_COLS + ", genre_id"

GENRE_CHART_INGEST_SQL = f"""
SELECT id, {_GENRE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY src DESC, b DESC, g DESC, a DESC, p DESC,
                                                  gid DESC, r DESC, {_desc(CHART_COLUMNS + ("genre_id",))}) AS rn
  FROM (SELECT id, {_GENRE_COLS}, 0 AS src, 0 AS b, 0 AS g, 0 AS a, 0 AS p, genre_id AS gid, 0 AS r
        FROM genre_chart_entries
        UNION ALL
        SELECT id, {_GENRE_COLS}, 1, batch, {_genre_rank('genre_id')}, artist_pos, item_pos, genre_id,
               response_id
        FROM ({_payloads.GENRE_CHART_FLATTEN_SQL}) f) u
  WHERE id IS NOT NULL) t
WHERE rn = 1
"""

CHART_ALBUM_WORKLIST_SQL = f"SELECT DISTINCT album FROM ({CHART_INGEST_SQL}) c WHERE album IS NOT NULL"

CHART_ALBUM_INGEST_SQL = f"""
SELECT id, {_CHART_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch DESC, request_seq DESC, item_pos DESC,
                                                  response_id DESC, {_desc(CHART_COLUMNS)}) AS rn
  FROM ({_payloads.CHART_ALBUM_FLATTEN_SQL}) f
  WHERE id IS NOT NULL AND album_id IN (SELECT album FROM ({CHART_ALBUM_WORKLIST_SQL}) w)) t
WHERE rn = 1
"""
