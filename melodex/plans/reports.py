"""Report queries behind the dashboard and the data endpoint.

Each report is a lazy plan over a stored layer; only its (small) result
reaches the driver.  Top-k reports sort by the measure and then by the key,
so ties are decided and ``limit`` is deterministic; Spark plans them as a
per-partition top-k followed by one merge (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from melodex.plans import bronze as _bronze
from melodex.plans import gold as _gold
from melodex.plans import silver as _silver

# -- shared helpers ---------------------------------------------------------------
# ``rows`` says how many rows a row stands for: 1, or the name of a column where ``df`` holds counts.


def _counted(rows: str) -> Column:
    return F.sum(F.expr(rows)).cast("bigint")


def top_k_counts(df: DataFrame, key: str, count_name: str, k: int, rows: str = "1") -> DataFrame:
    """The ``k`` non-NULL keys with the most rows; ties by key ascending."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(_counted(rows).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col(key).asc())
            .limit(k))


def count_per_year(df: DataFrame, date_col: str, year_name: str, count_name: str) -> DataFrame:
    """Rows per calendar year of a date or timestamp column, ascending, gaps not filled."""
    return (df.filter(F.col(date_col).isNotNull())
            .groupBy(F.year(date_col).cast("int").alias(year_name))
            .agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(year_name))


HISTOGRAM_SCHEMA = T.StructType([
    T.StructField("bin", T.IntegerType()), T.StructField("bin_lower", T.DoubleType()),
    T.StructField("bin_upper", T.DoubleType()), T.StructField("row_count", T.LongType()),
])


def equal_width_histogram(df: DataFrame, col: str, bins: int, rows: str = "1") -> DataFrame:
    """Counts in ``bins`` equal-width bins from the smallest to the largest value.

    The bounds come from one aggregate row; the counts are a grouped count,
    outer-joined to the list of bins so that empty bins show 0.  The largest
    value falls in the last bin; when all values are equal there is one bin.
    """
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("x"), F.expr(rows).alias("n")).filter(F.col("x").isNotNull())
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    if lo == hi:
        return values.agg(F.lit(0).alias("bin"), F.lit(lo).alias("bin_lower"), F.lit(hi).alias("bin_upper"),
                          _counted("n").alias("row_count"))
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = values.groupBy(b.alias("bin")).agg(_counted("n").alias("row_count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_upper"),
                    F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"))
            .orderBy("bin"))


def _total_order(df: DataFrame) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in df.columns]


# -- layer previews ---------------------------------------------------------------

def table_preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ascending order of all columns (NULLs first), each
    carrying the table's total row count."""
    total = df.count()
    return df.orderBy(*_total_order(df)).limit(n).withColumn("total_rows", F.lit(total).cast("bigint"))


def ingested_at_format(df: DataFrame) -> DataFrame:
    """Adds ``ingested_at_formatted``, the UTC minute of ``ingested_at``; unreadable values become NULL.

    A table without ``ingested_at`` is returned unchanged.
    """
    if "ingested_at" not in df.columns:
        return df
    field = df.schema["ingested_at"].dataType
    ts = F.col("ingested_at")
    if not isinstance(field, T.TimestampType):
        ts = F.try_to_timestamp(ts.cast("string"))
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    return (df.withColumn("ingested_at", ts)
            .withColumn("ingested_at_formatted", F.date_format(utc, "yyyy-MM-dd HH:mm")))


# -- bronze video and catalog reports ---------------------------------------------

def top_video_genres(videos_b: DataFrame, hits_b: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` genres with the most videos, each video's genre from the merged hits."""
    joined = videos_b.select("video_id").join(hits_b.select("video_id", "genre"), "video_id", "left")
    return top_k_counts(joined, "genre", "video_count", k)


def top_channels(videos_b: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` channel titles with the most videos."""
    return top_k_counts(videos_b, "channel_title", "video_count", k)


ENGAGEMENT_METRICS = ("likes", "comment_count", "views")


def engagement_totals(videos_b: DataFrame) -> DataFrame:
    """(metric, total) for likes, comments and views, where the column exists; an empty sum is 0."""
    present = [m for m in ENGAGEMENT_METRICS if m in videos_b.columns]
    sums = videos_b.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in present])
    return sums.unpivot([], present, "metric", "total")


def videos_per_year(videos_b: DataFrame) -> DataFrame:
    """Videos per publish year (UTC), ascending."""
    return count_per_year(videos_b, "published_at", "year", "video_count")


def top_track_artists(tracks_b: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artists with the most catalog track rows."""
    return top_k_counts(tracks_b, "artist_name", "track_count", k)


def track_duration_histogram(tracks_b: DataFrame, bins: int = 50) -> DataFrame:
    """Catalog track durations in ``bins`` equal-width bins."""
    return equal_width_histogram(tracks_b, "duration_seconds", bins)


def tracks_per_release_year(tracks_b: DataFrame) -> DataFrame:
    """Catalog tracks per release year, ascending."""
    return count_per_year(tracks_b, "release_date", "year", "track_count")


def top_searched_artists(albums_b: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artists with the most album search rows."""
    return top_k_counts(albums_b, "artist_name", "album_count", k)


def album_size_histogram(albums_b: DataFrame, bins: int = 20) -> DataFrame:
    """Album track counts in ``bins`` equal-width bins."""
    return equal_width_histogram(albums_b, "total_tracks", bins)


# -- silver reports (on the genre-filtered rows) ---------------------------------

def genre_options(silver: DataFrame) -> DataFrame:
    """Distinct non-NULL video genres, ascending: the choices of the genre filter."""
    return (silver.select(F.col("youtube_genre").alias("genre")).filter(F.col("genre").isNotNull())
            .distinct().orderBy("genre"))


def genre_filter(silver: DataFrame, selection: Sequence[str] = ()) -> DataFrame:
    """Rows whose genre is selected; an empty selection keeps every row (NULL genres too)."""
    if not selection:
        return silver
    return silver.filter(F.col("youtube_genre").isin(list(selection)))


def trend_by_genre(filtered: DataFrame) -> DataFrame:
    """Mean trend score per non-NULL video genre."""
    return (filtered.filter(F.col("youtube_genre").isNotNull()).groupBy("youtube_genre")
            .agg(F.avg("trend_score").alias("avg_trend_score")))


def top_artists_by_engagement(filtered: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` artists with the highest mean rate; artists without a rate sort last."""
    return (filtered.groupBy("artist_name")
            .agg(F.avg("youtube_engagement_rate").alias("avg_engagement"))
            .orderBy(F.col("avg_engagement").desc_nulls_last(), F.col("artist_name").asc())
            .limit(k))


def trend_by_release_year(filtered: DataFrame) -> DataFrame:
    """Mean trend score per release year, ascending."""
    return (filtered.filter(F.col("release_date").isNotNull())
            .groupBy(F.year("release_date").cast("int").alias("release_year"))
            .agg(F.avg("trend_score").alias("avg_trend_score"))
            .orderBy("release_year"))


def virality_by_genre(filtered: DataFrame) -> DataFrame:
    """Rows per (virality tier, video genre); NULL genres are not counted."""
    return (filtered.filter(F.col("youtube_genre").isNotNull())
            .groupBy("virality_potential", "youtube_genre")
            .agg(F.count(F.lit(1)).alias("row_count")))


def duration_vs_engagement(filtered: DataFrame) -> DataFrame:
    """Duration, rate, genre, title and artist of rows having both a duration and a rate."""
    return (filtered.filter(F.col("duration_seconds").isNotNull()
                            & F.col("youtube_engagement_rate").isNotNull())
            .select("duration_seconds", "youtube_engagement_rate", "youtube_genre", "track_title",
                    "artist_name"))


def music_data(silver: DataFrame, limit: int = 10) -> DataFrame:
    """The first ``limit`` silver rows for the data endpoint, in a total order led by trend score."""
    rest = [c for c in _silver.SILVER_COLUMNS if c not in ("trend_score", "analysis_date")]
    order = [F.col("trend_score").desc(), F.col("analysis_date").asc()] + \
        [F.col(c).asc_nulls_first() for c in rest]
    return silver.orderBy(*order).limit(limit)


# -- gold reports ------------------------------------------------------------------

def top_artists_by_trend(artist_gold: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` artists with the highest mean trend score; ties by name."""
    return artist_gold.orderBy(F.col("avg_trend_score").desc(), F.col("artist_name").asc()).limit(k)


def track_count_vs_engagement(artist_gold: DataFrame) -> DataFrame:
    """Track count beside mean rate, for artists with a rate."""
    return (artist_gold.filter(F.col("avg_engagement").isNotNull())
            .select("artist_name", "track_count", "avg_engagement"))


def genre_scorecard(genre_gold: DataFrame) -> DataFrame:
    """Each gold genre row's mean rate and mean score, month dropped."""
    return genre_gold.select("genre", "avg_engagement", "avg_trend_score")


def genre_engagement_vs_trend(genre_gold: DataFrame) -> DataFrame:
    """Mean rate against mean score per genre and month, for rows with a rate."""
    return (genre_gold.filter(F.col("avg_engagement").isNotNull())
            .select("genre", "month", "avg_engagement", "avg_trend_score"))


# ---------------------------------------------------------------------------
# DuckDB SQL stating the results of the reports.

_SILVER = f"({_silver.TREND_SILVER_SQL})"
_ARTISTS = f"({_gold.ARTIST_PERFORMANCE_SQL})"
_GENRES = f"({_gold.GENRE_TRENDS_SQL})"
_TRACKS_B = f"({_bronze.CATALOG_TRACKS_BRONZE_SQL})"
_ALBUMS_B = f"({_bronze.CATALOG_ALBUMS_BRONZE_SQL})"
_VIDEOS_B = f"({_bronze.VIDEOS_BRONZE_SQL})"
_HITS_B = f"({_bronze.VIDEO_HITS_BRONZE_SQL})"


def _top_k_sql(source: str, key: str, count_name: str, k: int, key_alias: str | None = None) -> str:
    alias = key_alias or key
    return (f"SELECT {key} AS {alias}, count(*) AS {count_name} FROM {source} t WHERE {key} IS NOT NULL "
            f"GROUP BY {key} ORDER BY {count_name} DESC, encode({key}) LIMIT {k}")


def _histogram_sql(source: str, col: str, bins: int) -> str:
    return f"""
WITH v AS (SELECT CAST({col} AS DOUBLE) AS x FROM {source} s WHERE {col} IS NOT NULL),
st AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
b AS (SELECT CAST(least(floor((x - lo) / ((hi - lo) / {bins}.0)), {bins - 1}) AS INTEGER) AS bin
      FROM v, st WHERE hi > lo),
c AS (SELECT bin, count(*) AS row_count FROM b GROUP BY bin)
SELECT CAST(r.range AS INTEGER) AS bin, lo + r.range * ((hi - lo) / {bins}.0) AS bin_lower,
       lo + (r.range + 1) * ((hi - lo) / {bins}.0) AS bin_upper, CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count
FROM st, range({bins}) r LEFT JOIN c ON c.bin = r.range WHERE st.hi > st.lo
UNION ALL
SELECT 0, lo, hi, n FROM st WHERE hi = lo
"""


TOP_VIDEO_GENRES_SQL = _top_k_sql(
    f"(SELECT h.genre FROM {_VIDEOS_B} v LEFT JOIN {_HITS_B} h ON v.video_id = h.video_id)",
    "genre", "video_count", 10)
TOP_CHANNELS_SQL = _top_k_sql(_VIDEOS_B, "channel_title", "video_count", 10)
TOP_TRACK_ARTISTS_SQL = _top_k_sql(_TRACKS_B, "artist_name", "track_count", 10)
TOP_SEARCHED_ARTISTS_SQL = _top_k_sql(_ALBUMS_B, "artist_name", "album_count", 10)
TRACK_DURATION_HISTOGRAM_SQL = _histogram_sql(_TRACKS_B, "duration_seconds", 50)
ALBUM_SIZE_HISTOGRAM_SQL = _histogram_sql(_ALBUMS_B, "total_tracks", 20)

ENGAGEMENT_TOTALS_SQL = f"""
SELECT 'likes' AS metric, CAST(coalesce(sum(likes), 0) AS BIGINT) AS total FROM {_VIDEOS_B} v
UNION ALL SELECT 'comment_count', CAST(coalesce(sum(comment_count), 0) AS BIGINT) FROM {_VIDEOS_B} v
UNION ALL SELECT 'views', CAST(coalesce(sum(views), 0) AS BIGINT) FROM {_VIDEOS_B} v
"""

VIDEOS_PER_YEAR_SQL = f"""
SELECT CAST(year(published_at) AS INTEGER) AS year, count(*) AS video_count FROM {_VIDEOS_B} v
WHERE published_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TRACKS_PER_RELEASE_YEAR_SQL = f"""
SELECT CAST(year(release_date) AS INTEGER) AS year, count(*) AS track_count FROM {_TRACKS_B} t
WHERE release_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

GENRE_OPTIONS_SQL = f"""
SELECT DISTINCT youtube_genre AS genre FROM {_SILVER} s WHERE youtube_genre IS NOT NULL
"""

GENRE_FILTER_SQL = f"SELECT * FROM {_SILVER} s"

TREND_BY_GENRE_SQL = f"""
SELECT youtube_genre, avg(trend_score) AS avg_trend_score FROM {_SILVER} s
WHERE youtube_genre IS NOT NULL GROUP BY youtube_genre
"""

TOP_ARTISTS_BY_ENGAGEMENT_SQL = f"""
SELECT artist_name, avg(youtube_engagement_rate) AS avg_engagement FROM {_SILVER} s
GROUP BY artist_name ORDER BY avg_engagement DESC NULLS LAST, encode(artist_name) LIMIT 15
"""

TREND_BY_RELEASE_YEAR_SQL = f"""
SELECT CAST(year(release_date) AS INTEGER) AS release_year, avg(trend_score) AS avg_trend_score
FROM {_SILVER} s WHERE release_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

VIRALITY_BY_GENRE_SQL = f"""
SELECT virality_potential, youtube_genre, count(*) AS row_count FROM {_SILVER} s
WHERE youtube_genre IS NOT NULL GROUP BY 1, 2
"""

DURATION_VS_ENGAGEMENT_SQL = f"""
SELECT duration_seconds, youtube_engagement_rate, youtube_genre, track_title, artist_name
FROM {_SILVER} s WHERE duration_seconds IS NOT NULL AND youtube_engagement_rate IS NOT NULL
"""

MUSIC_DATA_SQL = f"""
SELECT * FROM {_SILVER} s
ORDER BY trend_score DESC, analysis_date ASC, encode(track_id) NULLS FIRST,
         encode(track_title) NULLS FIRST, encode(artist_name) NULLS FIRST,
         encode(album_name) NULLS FIRST, release_date NULLS FIRST, duration_seconds NULLS FIRST,
         youtube_engagement_rate NULLS FIRST, encode(youtube_genre) NULLS FIRST,
         virality_potential NULLS FIRST
LIMIT 10
"""

TOP_ARTISTS_BY_TREND_SQL = f"""
SELECT * FROM {_ARTISTS} a ORDER BY avg_trend_score DESC, encode(artist_name) LIMIT 15
"""

TRACK_COUNT_VS_ENGAGEMENT_SQL = f"""
SELECT artist_name, track_count, avg_engagement FROM {_ARTISTS} a WHERE avg_engagement IS NOT NULL
"""

GENRE_SCORECARD_SQL = f"SELECT genre, avg_engagement, avg_trend_score FROM {_GENRES} g"

GENRE_ENGAGEMENT_VS_TREND_SQL = f"""
SELECT genre, month, avg_engagement, avg_trend_score FROM {_GENRES} g WHERE avg_engagement IS NOT NULL
"""

TABLE_PREVIEW_SQL = f"""
SELECT *, (SELECT count(*) FROM {_SILVER} c) AS total_rows FROM {_SILVER} s
ORDER BY encode(track_id) NULLS FIRST, encode(track_title) NULLS FIRST,
         encode(artist_name) NULLS FIRST, encode(album_name) NULLS FIRST,
         release_date NULLS FIRST, duration_seconds NULLS FIRST, youtube_engagement_rate NULLS FIRST,
         encode(youtube_genre) NULLS FIRST, trend_score NULLS FIRST,
         virality_potential NULLS FIRST, analysis_date NULLS FIRST
LIMIT 20
"""

INGESTED_AT_FORMAT_SQL = f"""
SELECT video_id, ingested_at, strftime(timezone('UTC', ingested_at), '%Y-%m-%d %H:%M') AS ingested_at_formatted
FROM {_VIDEOS_B} v
"""
