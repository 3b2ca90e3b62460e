"""Runnable jobs: one function per query, each taking ``(spark, root)``.

``root`` is the folder holding the stored snapshots (``album_hits.parquet``,
``catalog_tracks.parquet``, ... and ``landed_responses.parquet``).  Derived tables
are stored under the session's shared work folder, one store for each ``root``:
a job that returns one writes it if its inputs changed since it was last written,
and the jobs that build on it read the stored rows.  Run date and run timestamp default
to ``constants.DEFAULT_AS_OF`` and ``constants.DEFAULT_RUN_TS``.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from melodex import schemas
from melodex.constants import DEFAULT_AS_OF, DEFAULT_RUN_TS, LANDED_TABLE, SOURCE_TABLES
from melodex.operators import components, enrich, merge
from melodex.plans import (
    approx, bronze, checks, dashboard, forecast, history, hits, impact, mentions, pipeline, reports, silver, surges, timelines,
)
from melodex.plans.models import MODEL_TABLES, MODELS, parsed
from melodex.session import work_root
from melodex.sources import landed as _landed
from melodex.sources import warehouse
from melodex.sources.layers import Layers, Run, Source, digest, files_state
from melodex.sources.store import SnapshotStore
from melodex.sources.tables import is_missing, read_sources, read_table, table_path
from melodex.streaming import upserts


# -- shared inputs ------------------------------------------------------------------

def sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_sources(spark, root, SOURCE_TABLES)


def _source_state(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> str:
    try:
        return files_state(spark, table_path(root, name))
    except AnalysisException as err:
        if missing_ok and is_missing(err):
            return "missing"
        raise


def _folder(spark: SparkSession, root: str, job: str) -> str:
    """The folder of ``job`` for the tables under ``root``: the same for every run."""
    return f"{work_root(spark)}/{job}/{root.rstrip('/').rsplit('/', 1)[-1]}-{digest(root.rstrip('/'))[:8]}"


def layers(spark: SparkSession, root: str, run: Run = Run()) -> Layers:
    """The derived tables over the stored tables under ``root``."""
    tables = {}
    for name in (*SOURCE_TABLES, LANDED_TABLE, "video_counters"):
        for key, missing_ok in ((name, False), (f"{name}_or_empty", True)):
            tables[key] = Source(lambda n=name, ok=missing_ok: read_table(spark, root, n, ok),
                                 lambda n=name, ok=missing_ok: _source_state(spark, root, n, ok))
    return Layers(SnapshotStore(spark, _folder(spark, root, "layers")), MODELS | dashboard.DASHBOARD_MODELS, tables, run)


def accepted(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, non-retry landed responses with their parsed payload."""
    return parsed(layers(spark, root).table("accepted_responses"))


def bronze_tables(src: dict[str, DataFrame], run_ts: _dt.datetime = DEFAULT_RUN_TS) -> dict[str, DataFrame]:
    """The six bronze models over given snapshots (videos cleaned, hits merged first), without storing them."""
    return {
        "catalog_tracks_bronze": bronze.catalog_tracks_bronze(src["catalog_tracks"], run_ts),
        "catalog_albums_bronze": bronze.catalog_albums_bronze(src["album_hits"], run_ts),
        "chart_tracks_bronze": bronze.chart_tracks_bronze(src["chart_entries"], run_ts),
        "genre_tracks_bronze": bronze.genre_tracks_bronze(src["genre_chart_entries"], run_ts),
        "videos_bronze": bronze.videos_bronze(enrich.video_text_clean(src["video_details"]), run_ts),
        "video_hits_bronze": bronze.video_hits_bronze(merge.earliest_term_per_video(src["video_hits"]), run_ts),
    }


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("trend_silver")


# -- bronze -------------------------------------------------------------------------

def catalog_tracks_bronze(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("catalog_tracks_bronze")


def catalog_albums_bronze(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("catalog_albums_bronze")


def chart_tracks_bronze(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("chart_tracks_bronze")


def genre_tracks_bronze(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("genre_tracks_bronze")


def videos_bronze(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("videos_bronze")


def video_hits_bronze(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("video_hits_bronze")


def bronze_rejects(spark: SparkSession, root: str) -> DataFrame:
    """What the quarantine table holds of each rejected row but the row itself."""
    return layers(spark, root).table("bronze_quarantine").select("model", "row_key", "reason")


# -- enrichment -----------------------------------------------------------------------

def video_text_clean(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("video_text_clean")


def video_engagement_rate(spark: SparkSession, root: str) -> DataFrame:
    return enrich.video_engagement_rate(read_table(spark, root, "video_details"))


# -- silver and gold ------------------------------------------------------------------

def cross_source_track_match(spark: SparkSession, root: str) -> DataFrame:
    stored = layers(spark, root)
    return silver.cross_source_track_match(stored.table("catalog_tracks_bronze"), stored.table("chart_tracks_bronze"),
                                           stored.table("genre_tracks_bronze"))


def track_video_match(spark: SparkSession, root: str) -> DataFrame:
    stored = layers(spark, root)
    return silver.track_video_match(stored.table("matched_catalog"), stored.table("videos_bronze"))


def unified_tracks(spark: SparkSession, root: str) -> DataFrame:
    stored = layers(spark, root)
    return silver.unified_tracks(stored.table("matched_catalog"), stored.table("videos_bronze"),
                                 stored.table("video_hits_bronze"))


def trend_silver(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, root)


def artist_performance(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("artist_performance")


def genre_trends(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("genre_trends")


# -- reports ----------------------------------------------------------------------------

def table_preview(spark: SparkSession, root: str) -> DataFrame:
    return reports.table_preview(_silver(spark, root))


def ingested_at_format(spark: SparkSession, root: str) -> DataFrame:
    return reports.ingested_at_format(layers(spark, root).table("videos_bronze")).select(
        "video_id", "ingested_at", "ingested_at_formatted")


def top_video_genres(spark: SparkSession, root: str) -> DataFrame:
    stored = layers(spark, root)
    return reports.top_video_genres(stored.table("videos_bronze"), stored.table("video_hits_bronze"))


def top_channels(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_channels(layers(spark, root).table("videos_bronze"))


def engagement_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.engagement_totals(layers(spark, root).table("videos_bronze"))


def videos_per_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.videos_per_year(layers(spark, root).table("videos_bronze"))


def top_track_artists(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_track_artists(layers(spark, root).table("catalog_tracks_bronze"))


def track_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.track_duration_histogram(layers(spark, root).table("catalog_tracks_bronze"))


def tracks_per_release_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.tracks_per_release_year(layers(spark, root).table("catalog_tracks_bronze"))


def top_searched_artists(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_searched_artists(layers(spark, root).table("catalog_albums_bronze"))


def album_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.album_size_histogram(layers(spark, root).table("catalog_albums_bronze"))


def genre_options(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_options(_silver(spark, root))


def genre_filter(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_filter(_silver(spark, root))


def trend_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return reports.trend_by_genre(reports.genre_filter(_silver(spark, root)))


def top_artists_by_engagement(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_artists_by_engagement(reports.genre_filter(_silver(spark, root)))


def trend_by_release_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.trend_by_release_year(reports.genre_filter(_silver(spark, root)))


def virality_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return reports.virality_by_genre(reports.genre_filter(_silver(spark, root)))


def duration_vs_engagement(spark: SparkSession, root: str) -> DataFrame:
    return reports.duration_vs_engagement(reports.genre_filter(_silver(spark, root)))


def top_artists_by_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_artists_by_trend(artist_performance(spark, root))


def track_count_vs_engagement(spark: SparkSession, root: str) -> DataFrame:
    return reports.track_count_vs_engagement(artist_performance(spark, root))


def genre_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_scorecard(genre_trends(spark, root))


def genre_engagement_vs_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.genre_engagement_vs_trend(genre_trends(spark, root))


def music_data_endpoint(spark: SparkSession, root: str) -> DataFrame:
    return reports.music_data(_silver(spark, root))


def song_reach(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog song's videos, lyric videos and label uploads included."""
    return mentions.song_reach(read_table(spark, root, "catalog_tracks"), read_table(spark, root, "video_details"))


def marketing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each artist's songs and videos across the three services."""
    return mentions.marketing_audit(*[read_table(spark, root, t) for t in ("catalog_tracks", "chart_entries", "video_details")])


# -- landing zone and flattening -------------------------------------------------------

def landed_response_validation(spark: SparkSession, root: str) -> DataFrame:
    layers(spark, root).table("quarantined_responses")
    return _landed.landed_response_validation(read_table(spark, root, "landed_responses"))


def album_search_flatten(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("album_search_flatten")


def album_track_flatten(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("album_track_flatten")


def chart_flatten(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("chart_flatten")


def chart_movement(spark: SparkSession, root: str) -> DataFrame:
    """Climbs, falls, debuts and returns of every track in the landed charts."""
    return timelines.chart_movement(chart_flatten(spark, root))


def engagement_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Views, likes and comments that each genre's videos gain per day."""
    return timelines.engagement_timeline(read_table(spark, root, "video_counters"), video_hits_bronze(spark, root))


def genre_chart_flatten(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("genre_chart_flatten")


def chart_album_flatten(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("chart_album_flatten")


def video_search_flatten(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("video_search_flatten")


def video_details_flatten(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("video_details_flatten")


# -- keyed merges -------------------------------------------------------------------------

def video_search_ingest(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("video_search_ingest")


def missing_video_worklist(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("missing_video_worklist")


def video_details_ingest(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("video_details_ingest")


def video_search_merge(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("video_search_merge")


def catalog_album_ingest(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("catalog_album_ingest")


def catalog_track_ingest(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("catalog_track_ingest")


def chart_ingest(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("chart_ingest")


def genre_chart_ingest(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("genre_chart_ingest")


def chart_album_worklist(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("chart_album_worklist")


def chart_album_ingest(spark: SparkSession, root: str) -> DataFrame:
    return layers(spark, root).table("chart_album_ingest")


# -- approximate summaries, graph grouping, history ----------------------------------------

def artist_track_count_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx.artist_track_count_approx(_silver(spark, root))


def engagement_quantiles_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return approx.engagement_quantiles_by_genre(_silver(spark, root))


def top_channels_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx.top_channels_approx(layers(spark, root).table("videos_bronze"))


def track_match_components(spark: SparkSession, root: str) -> DataFrame:
    stored = layers(spark, root)
    return components.track_match_components(stored.table("matched_catalog"), stored.table("videos_bronze"))


def genre_trends_history(spark: SparkSession, root: str) -> DataFrame:
    return history.genre_trends_history(_silver(spark, root), history.default_run_dates())


def silver_history_runs(spark: SparkSession, root: str) -> DataFrame:
    """The silver rows of every landed batch day, each over the snapshots of that day."""
    return layers(spark, root).table("silver_history_runs")


def hit_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The videos that will gain most views in the coming week."""
    return hits.hit_forecast(read_table(spark, root, "video_counters"))


def release_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each release did for the views of the artist's earlier videos."""
    stored = layers(spark, root)
    return impact.release_impact(*[stored.table(t) for t in ("catalog_albums_bronze", "videos_bronze", "video_counters")])


def viral_surges(spark: SparkSession, root: str) -> DataFrame:
    """Every time that a video took off."""
    return surges.viral_surges(read_table(spark, root, "video_counters"))


# -- sinks and the daily pipeline -----------------------------------------------------------

def _run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's shared work folder."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def _staged(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    stored = layers(spark, root)
    return {name: stored.table(name) for name in (
        "album_hits", "catalog_tracks", "chart_entries", "genre_chart_entries", "video_text_clean", "video_search_merge")}


def warehouse_stage(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.stage_sources(spark, _staged(spark, root))


def warehouse_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publishes to one database for each ``root``, whose tables every run replaces."""
    folder = _folder(spark, root, "warehouse")
    return warehouse.publish_tables(spark, _staged(spark, root), f"melodex_{folder[-8:]}")


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    folder = _run_folder(spark, "csv_export")
    warehouse.write_csv(read_table(spark, root, "video_details"), folder)
    return warehouse.read_csv(spark, folder, schemas.VIDEO_DETAILS)


def model_build(spark: SparkSession, root: str) -> DataFrame:
    """Writes all nine models anew and counts their rows."""
    written = layers(spark, root).rebuild(["video_text_clean", "video_search_merge", "matched_catalog", *MODEL_TABLES])
    return pipeline.row_counts([(name, written[name]) for name in MODEL_TABLES])


def incremental_build(spark: SparkSession, root: str) -> DataFrame:
    """After the day's video job: new video snapshots, and only the models that read them."""
    return pipeline.incremental_build(layers(spark, root), {
        "video_details": "video_details_ingest", "video_hits": "video_search_ingest"})


def model_tests(spark: SparkSession, root: str) -> DataFrame:
    """The data tests of the nine stored models; a failed build raises before any test runs."""
    return checks.model_tests(layers(spark, root).tables(MODEL_TABLES))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stores all dashboard reports of the present build."""
    return dashboard.refresh(layers(spark, root))


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One day over the tables as they are now; a second call resumes the first or finds it done."""
    state = digest(*[_source_state(spark, root, t) for t in (*SOURCE_TABLES, LANDED_TABLE)])
    store = SnapshotStore(spark, f"{_folder(spark, root, 'daily_refresh')}/{state}")
    pipeline.seed_store(store, sources(spark, root))
    day = DEFAULT_AS_OF.strftime("%Y%m%d")
    return pipeline.daily_refresh(spark, store, read_table(spark, root, LANDED_TABLE), day)


# -- streaming ------------------------------------------------------------------------------

def _landing(root: str) -> str:
    """The landing files as a stream source: a glob, since a file source reads folders or globs."""
    return table_path(root, "landed_responses") + "*"


def _stream_setup(spark: SparkSession, root: str, table: str) -> tuple[DataFrame, str, SnapshotStore, str]:
    """The stored table, the landing files, and the store and checkpoint that every run of the stream goes on with."""
    folder = f"{_folder(spark, root, 'streams')}/{table}-{_source_state(spark, root, table)}"
    return read_table(spark, root, table), _landing(root), SnapshotStore(spark, f"{folder}/snapshots"), f"{folder}/checkpoint"


def video_details_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    return upserts.video_details_stream_upsert(spark, *_stream_setup(spark, root, "video_details"))


def chart_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    return upserts.chart_stream_upsert(spark, *_stream_setup(spark, root, "chart_entries"))


def video_search_stream(spark: SparkSession, root: str) -> DataFrame:
    return upserts.video_search_stream(spark, *_stream_setup(spark, root, "video_hits"))


def trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Genre trend forecast from the dated video observations of the landing zone."""
    stored = layers(spark, root)
    hits = merge.earliest_term_per_video(stored.table("video_search_ingest"))
    return forecast.trend_forecast(stored.table("video_details_flatten"), hits)
