"""All dashboard reports of one build, from one pass over each stored table.

A table that several reports read is summarised once, by grouping sets: one scan gives
a row for each channel, one for each publish year and so on.  The reports are then
taken from these summaries, which are small beside the tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.plans import reports
from melodex.plans.models import of
from melodex.sources.layers import Layers, Model

ROWS = "row_count"


@dataclass(frozen=True)
class Summary:
    """Values of a table for each group of several sets of keys, all from one scan; keys and values are SQL."""

    keys: dict[str, str]
    sets: Sequence[Sequence[str]]
    values: dict[str, str]

    def build(self, df: DataFrame) -> DataFrame:
        keyed = df.select(*[F.expr(c).alias(f"key_{k}") for k, c in self.keys.items()], "*")
        values = {"row_count": "count(1)"} | self.values
        return (keyed.groupingSets([[f"key_{k}" for k in s] for s in self.sets], *[f"key_{k}" for k in self.keys])
                .agg(F.grouping_id().alias("grouping_set"), *[F.expr(v).alias(n) for n, v in values.items()])
                .withColumnsRenamed({f"key_{k}": k for k in self.keys}))

    def groups(self, rows: DataFrame, *kept: str) -> DataFrame:
        """The groups by ``kept``, one of the sets."""
        absent = "".join("0" if k in kept else "1" for k in self.keys)
        return rows.filter(F.col("grouping_set") == int(absent, 2)).select(*kept, "row_count", *self.values)


VIDEOS = Summary({"channel_title": "channel_title", "year": "year(published_at)"},
                 [["channel_title"], ["year"], []], {m: f"sum({m})" for m in reports.ENGAGEMENT_METRICS})
TRACKS = Summary({"artist_name": "artist_name", "year": "year(release_date)", "duration_seconds": "duration_seconds"},
                 [["artist_name"], ["year"], ["duration_seconds"]], {})
ALBUMS = Summary({"artist_name": "artist_name", "total_tracks": "total_tracks"},
                 [["artist_name"], ["total_tracks"]], {})
SILVER = Summary({"youtube_genre": "youtube_genre", "virality_potential": "virality_potential",
                  "artist_name": "artist_name", "release_year": "year(release_date)"},
                 [["youtube_genre"], ["virality_potential", "youtube_genre"], ["artist_name"], ["release_year"]],
                 {"avg_trend_score": "avg(trend_score)", "avg_engagement": "avg(youtube_engagement_rate)"})


def _per_year(rows: DataFrame, year: str, value: str) -> DataFrame:
    return rows.filter(F.col(year).isNotNull()).select(F.col(year).cast("int"), value).orderBy(year)


def _with_genre(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("youtube_genre").isNotNull())


def _from(summary: Summary, table: str, kept: Sequence[str], report: Callable[[DataFrame], DataFrame]) -> Model:
    return of(lambda rows: report(summary.groups(rows, *kept)), table)


SUMMARIES = {
    "videos_summary": of(VIDEOS.build, "videos_bronze"),
    "tracks_summary": of(TRACKS.build, "catalog_tracks_bronze"),
    "albums_summary": of(ALBUMS.build, "catalog_albums_bronze"),
    "silver_summary": of(SILVER.build, "trend_silver"),
}

REPORTS = {
    "top_video_genres": of(reports.top_video_genres, "videos_bronze", "video_hits_bronze"),
    "top_channels": _from(VIDEOS, "videos_summary", ["channel_title"],
                          lambda r: reports.top_k_counts(r, "channel_title", "video_count", 10, ROWS)),
    "engagement_totals": _from(VIDEOS, "videos_summary", [], reports.engagement_totals),
    "videos_per_year": _from(VIDEOS, "videos_summary", ["year"],
                             lambda r: _per_year(r.withColumnRenamed("row_count", "video_count"), "year", "video_count")),
    "top_track_artists": _from(TRACKS, "tracks_summary", ["artist_name"],
                               lambda r: reports.top_k_counts(r, "artist_name", "track_count", 10, ROWS)),
    "track_duration_histogram": _from(TRACKS, "tracks_summary", ["duration_seconds"],
                                      lambda r: reports.equal_width_histogram(r, "duration_seconds", 50, ROWS)),
    "tracks_per_release_year": _from(TRACKS, "tracks_summary", ["year"],
                                     lambda r: _per_year(r.withColumnRenamed("row_count", "track_count"), "year", "track_count")),
    "top_searched_artists": _from(ALBUMS, "albums_summary", ["artist_name"],
                                  lambda r: reports.top_k_counts(r, "artist_name", "album_count", 10, ROWS)),
    "album_size_histogram": _from(ALBUMS, "albums_summary", ["total_tracks"],
                                  lambda r: reports.equal_width_histogram(r, "total_tracks", 20, ROWS)),
    "genre_options": _from(SILVER, "silver_summary", ["youtube_genre"],
                           lambda r: _with_genre(r).select(F.col("youtube_genre").alias("genre")).orderBy("genre")),
    "trend_by_genre": _from(SILVER, "silver_summary", ["youtube_genre"],
                            lambda r: _with_genre(r).select("youtube_genre", "avg_trend_score")),
    "top_artists_by_engagement": _from(
        SILVER, "silver_summary", ["artist_name"],
        lambda r: r.select("artist_name", "avg_engagement").orderBy(F.desc_nulls_last("avg_engagement"), "artist_name").limit(15)),
    "trend_by_release_year": _from(SILVER, "silver_summary", ["release_year"],
                                   lambda r: _per_year(r, "release_year", "avg_trend_score")),
    "virality_by_genre": _from(SILVER, "silver_summary", ["virality_potential", "youtube_genre"],
                               lambda r: _with_genre(r).select("virality_potential", "youtube_genre", "row_count")),
    "duration_vs_engagement": of(reports.duration_vs_engagement, "trend_silver"),
    "top_artists_by_trend": of(reports.top_artists_by_trend, "artist_performance"),
    "track_count_vs_engagement": of(reports.track_count_vs_engagement, "artist_performance"),
    "genre_scorecard": of(reports.genre_scorecard, "genre_trends"),
    "genre_engagement_vs_trend": of(reports.genre_engagement_vs_trend, "genre_trends"),
}

DASHBOARD_MODELS = SUMMARIES | REPORTS


def refresh(layers: Layers) -> DataFrame:
    """Stores every report of the present build under its name; (report, row_count) for each.

    Reports that are stored for this build already stay as they are.
    """
    stored = layers.tables(REPORTS)
    return layers.store.spark.createDataFrame([(name, rows.count()) for name, rows in stored.items()],
                                              "report string, row_count bigint")
