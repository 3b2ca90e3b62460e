"""The daily pipeline: ingest landed responses, stage snapshots, rebuild all models.

Every table is written through ``SnapshotStore``: a new version first, then
the switch, so a stop leaves each earlier table readable and a rerun writes
the same content again.  Each layer reads the written layer before it, which
also cuts the lineage between layers.  A finished job leaves a marker, so a
restarted day resumes at the first unfinished job and a rerun of a finished
day changes no table.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from melodex import schemas
from melodex.constants import DEFAULT_AS_OF, DEFAULT_RUN_TS, SOURCE_TABLES
from melodex.operators import enrich, merge, payloads
from melodex.plans import bronze, checks, gold, impact, silver
from melodex.plans.models import BRONZE_ORDER, MODEL_TABLES
from melodex.session import write_through
from melodex.sources import landed as _landed
from melodex.sources.layers import Layers, Source, rows_state
from melodex.sources.store import SnapshotStore
from melodex.sources.warehouse import stage_sources

COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("row_count", T.LongType())])


def write_and_read(store: SnapshotStore, name: str, df: DataFrame, partition_col: str | None = None) -> DataFrame:
    """Writes ``df`` as the next version of ``name`` and returns the written rows."""
    store.write(name, df, partition_col)
    return store.read(name, missing_ok=False)


def build_models(store: SnapshotStore, snapshots: dict[str, DataFrame], clean_videos: DataFrame,
                 merged_hits: DataFrame, as_of: _dt.date = DEFAULT_AS_OF,
                 run_ts: _dt.datetime = DEFAULT_RUN_TS) -> list[tuple[str, DataFrame]]:
    """Writes the six bronze tables, then silver from them, then the two gold tables from silver."""
    plans = {
        "catalog_tracks_bronze": bronze.catalog_tracks_bronze(snapshots["catalog_tracks"], run_ts),
        "catalog_albums_bronze": bronze.catalog_albums_bronze(snapshots["album_hits"], run_ts),
        "chart_tracks_bronze": bronze.chart_tracks_bronze(snapshots["chart_entries"], run_ts),
        "genre_tracks_bronze": bronze.genre_tracks_bronze(snapshots["genre_chart_entries"], run_ts),
        "videos_bronze": bronze.videos_bronze(clean_videos, run_ts),
        "video_hits_bronze": bronze.video_hits_bronze(merged_hits, run_ts),
    }
    written = {name: write_and_read(store, name, plans[name]) for name in BRONZE_ORDER}
    matched = write_through(silver.matched_catalog(written), "matched_catalog")
    silver_df = silver.sorted_silver(matched, written["videos_bronze"], written["video_hits_bronze"], as_of)
    stored_silver = write_and_read(store, "trend_silver", silver_df)
    artist = write_and_read(store, "artist_performance", gold.artist_performance(stored_silver))
    genre = write_and_read(store, "genre_trends", gold.genre_trends(stored_silver))
    return [(n, written[n]) for n in BRONZE_ORDER] + [
        ("trend_silver", stored_silver), ("artist_performance", artist), ("genre_trends", genre)]


def row_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """(table_name, row_count) of written tables, as one union of count aggregates."""
    out = None
    for name, df in tables:
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def incremental_build(layers: Layers, changed: Mapping[str, str]) -> DataFrame:
    """Puts ingested snapshots in the place of stored ones, and rebuilds the models that read what changed.

    ``changed`` maps a source to the derived table that replaces it.  A snapshot whose rows are
    the same as before, in any order, counts as unchanged, and so do the tables built from it.
    Returns (table_name, rebuilt, row_count) for the nine models.
    """
    layers.tables(MODEL_TABLES)
    sources = dict(layers.sources)
    for source, ingest in changed.items():
        before, after = layers.table(source), layers.table(ingest)
        after = after.select(*before.columns)
        state = rows_state(after)
        if state != rows_state(before):
            sources[source] = Source(lambda rows=after: rows, lambda s=state: s)
    now = Layers(layers.store, layers.models, sources, layers.run)
    tables = now.tables(MODEL_TABLES)
    counts = row_counts(list(tables.items()))
    rebuilt = [name for name in MODEL_TABLES if now.state(name) != layers.state(name)]
    return counts.select("table_name", F.col("table_name").isin(rebuilt).alias("rebuilt"), "row_count")


class DailyRun:
    """One day of the pipeline over a snapshot store, restartable job by job."""

    def __init__(self, spark: SparkSession, store: SnapshotStore, day: str,
                 as_of: _dt.date = DEFAULT_AS_OF, run_ts: _dt.datetime = DEFAULT_RUN_TS):
        self.spark, self.store, self.day = spark, store, day
        self.as_of, self.run_ts = as_of, run_ts

    def _marker(self, job: str) -> str:
        return f"_runs/{self.day}/{job}.done"

    def done(self, job: str) -> bool:
        return self.store.read_marker(self._marker(job)) is not None

    def run_job(self, job: str, fn: Callable[[], None]) -> None:
        if not self.done(job):
            fn()
            self.store.write_marker(self._marker(job), {"job": job, "day": self.day})

    def snapshot(self, name: str) -> DataFrame:
        """A stored snapshot; one never written is empty."""
        return self.store.read(name, schemas.BY_NAME[name], missing_ok=True)


def seed_store(store: SnapshotStore, stored: dict[str, DataFrame]) -> None:
    """Copies the stored snapshots into an empty store as their first versions.

    Search hits are a set of (video, term) pairs kept in one partition per
    term, so repeated stored pairs are written once.
    """
    for name in SOURCE_TABLES:
        if not store.exists(name):
            if name == "video_hits":
                store.write(name, stored[name].distinct(), "genre")
            else:
                store.write(name, stored[name])


def daily_refresh(spark: SparkSession, store: SnapshotStore, landed: DataFrame, day: str,
                  as_of: _dt.date = DEFAULT_AS_OF, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Runs one day in schedule order and returns the row count of every table it wrote.

    Order: clean videos (over the previous day's snapshot), video search
    ingest, video detail ingest, search merge, album ingest, track ingest,
    chart ingest, genre-chart ingest, chart-album ingest, staging, model build.
    Rejected landed responses and the rows the bronze NULL filters drop are
    also written whole, to quarantine tables beside the snapshots.
    """
    run = DailyRun(spark, store, day, as_of, run_ts)
    validated = _landed.validate_responses(landed)
    run.run_job("landed_quarantine", lambda: store.write("landed_quarantine", _landed.rejected_responses(validated)))
    acc = _landed.accepted_responses(validated)
    snap = run.snapshot

    run.run_job("video_text_clean", lambda: store.write(
        "video_text_clean", enrich.video_text_clean(snap("video_details"))))

    def video_search() -> None:
        new = payloads.video_search_flatten(acc).select("video_id", "genre")
        stored = snap("video_hits")
        merged_hits = merge.merge_video_hits(stored, new)
        changed = new.join(stored, ["video_id", "genre"], "left_anti").select("genre").distinct()
        store.write("video_hits", merged_hits.join(changed, "genre", "left_semi"), "genre")
    run.run_job("video_search_ingest", video_search)

    def video_details() -> None:
        worklist = merge.missing_video_ids(snap("video_hits"), snap("video_details"))
        store.write("missing_video_worklist", worklist)
        upserted = merge.upsert_videos(snap("video_details"), payloads.video_details_flatten(acc))
        store.write("video_details", upserted.drop("engagement_rate"))
        store.write("video_details_rated", upserted)
    run.run_job("video_details_ingest", video_details)

    run.run_job("video_search_merge", lambda: store.write(
        "video_search_merge", merge.earliest_term_per_video(snap("video_hits"))))

    albums_flat = payloads.album_search_flatten(acc)
    run.run_job("catalog_album_ingest", lambda: store.write(
        "album_hits", merge.insert_albums(snap("album_hits"), albums_flat)))
    run.run_job("catalog_track_ingest", lambda: store.write(
        "catalog_tracks", merge.insert_tracks(snap("catalog_tracks"), payloads.album_track_flatten(acc, albums_flat))))
    run.run_job("chart_ingest", lambda: store.write(
        "chart_entries", merge.upsert_chart(snap("chart_entries"), payloads.chart_flatten(acc))))
    run.run_job("genre_chart_ingest", lambda: store.write(
        "genre_chart_entries", merge.upsert_genre_chart(snap("genre_chart_entries"), payloads.genre_chart_flatten(acc))))
    run.run_job("chart_album_ingest", lambda: store.write(
        "chart_album_tracks", merge.latest_chart_album_tracks(
            payloads.chart_album_flatten(acc), merge.chart_album_titles(snap("chart_entries")))))

    clean = store.read("video_text_clean", missing_ok=False)
    merged = store.read("video_search_merge", missing_ok=False)
    staged = {"album_hits": snap("album_hits"), "catalog_tracks": snap("catalog_tracks"),
              "chart_entries": snap("chart_entries"), "genre_chart_entries": snap("genre_chart_entries"),
              "video_text_clean": clean, "video_search_merge": merged}
    run.run_job("warehouse_stage", lambda: store.write("warehouse_stage", stage_sources(spark, staged)))

    def quarantine() -> None:
        inputs = {"catalog_tracks_bronze": snap("catalog_tracks"), "catalog_albums_bronze": snap("album_hits"),
                  "genre_tracks_bronze": snap("genre_chart_entries"), "videos_bronze": clean,
                  "video_hits_bronze": merged}
        for model, source in inputs.items():
            store.write(f"{model}__rejects", bronze.rejected_rows(model, source))
    run.run_job("bronze_quarantine", quarantine)

    def models() -> None:
        snapshots = {n: snap(n) for n in SOURCE_TABLES}
        build_models(store, snapshots, clean, merged, as_of, run_ts)
    run.run_job("model_build", models)

    written = {
        "video_text_clean": "video_text_clean", "video_search_ingest": "video_hits",
        "video_details_ingest": "video_details_rated", "video_search_merge": "video_search_merge",
        "catalog_album_ingest": "album_hits", "catalog_track_ingest": "catalog_tracks",
        "chart_ingest": "chart_entries", "genre_chart_ingest": "genre_chart_entries",
        "chart_album_ingest": "chart_album_tracks",
    }
    tables = [(query, store.read(table, missing_ok=False)) for query, table in written.items()]
    tables += [(name, store.read(name, missing_ok=False))
               for name in BRONZE_ORDER + ("trend_silver", "artist_performance", "genre_trends")]
    return row_counts(tables)


MODEL_SQL = {
    "catalog_tracks_bronze": bronze.CATALOG_TRACKS_BRONZE_SQL,
    "catalog_albums_bronze": bronze.CATALOG_ALBUMS_BRONZE_SQL,
    "chart_tracks_bronze": bronze.CHART_TRACKS_BRONZE_SQL,
    "genre_tracks_bronze": bronze.GENRE_TRACKS_BRONZE_SQL,
    "videos_bronze": bronze.VIDEOS_BRONZE_SQL,
    "video_hits_bronze": bronze.VIDEO_HITS_BRONZE_SQL,
    "trend_silver": silver.TREND_SILVER_SQL,
    "artist_performance": gold.ARTIST_PERFORMANCE_SQL,
    "genre_trends": gold.GENRE_TRENDS_SQL,
}

MODEL_TESTS_SQL = checks.model_tests_sql(MODEL_SQL, {
    "catalog_tracks_bronze": "track_id", "catalog_albums_bronze": "album_id", "chart_tracks_bronze": "deezer_chart_id",
    "genre_tracks_bronze": "deezer_genre_id", "videos_bronze": "video_id", "video_hits_bronze": "video_id",
    "trend_silver": "track_id", "artist_performance": "artist_name", "genre_trends": "genre"})

RELEASE_IMPACT_SQL = (f"WITH catalog_albums_bronze AS ({bronze.CATALOG_ALBUMS_BRONZE_SQL}), videos_bronze AS ({bronze.VIDEOS_BRONZE_SQL}) "
                      f"SELECT * FROM ({impact.RELEASE_IMPACT_SQL}) r")

MODEL_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) t" for name, sql in MODEL_SQL.items())


SILVER_RUNS = "trend_silver_runs"


def keep_silver_run(store: SnapshotStore, silver_run: DataFrame) -> int:
    """Keeps a dated silver run: one partition per analysis date, replacing only that date's rows."""
    return store.write(SILVER_RUNS, silver_run, "analysis_date")


def genre_trends_from_runs(store: SnapshotStore) -> DataFrame:
    """Genre-by-month averages over every kept silver run (the genre history table)."""
    return gold.genre_trends(store.read(SILVER_RUNS, missing_ok=False))


# The tables a daily refresh writes, with their row counts, as DuckDB SQL.
# Ingest and clean jobs read the stored tables; the models read the updated
# snapshots, which the WITH clause puts in place of the stored tables (the
# cleaned videos stay those of the previous day).
_INGEST_COUNT_SQL = {
    "video_text_clean": bronze.CLEAN_VIDEOS_SQL,
    "video_search_ingest": merge.VIDEO_SEARCH_INGEST_SQL,
    "video_details_ingest": merge.VIDEO_DETAILS_INGEST_SQL,
    "video_search_merge": f"WITH video_hits AS ({merge.VIDEO_SEARCH_INGEST_SQL}) {bronze.MERGED_HITS_SQL}",
    "catalog_album_ingest": merge.CATALOG_ALBUM_INGEST_SQL,
    "catalog_track_ingest": merge.CATALOG_TRACK_INGEST_SQL,
    "chart_ingest": merge.CHART_INGEST_SQL,
    "genre_chart_ingest": merge.GENRE_CHART_INGEST_SQL,
    "chart_album_ingest": merge.CHART_ALBUM_INGEST_SQL,
}

_UPDATED_SNAPSHOTS = f"""
album_hits AS ({merge.CATALOG_ALBUM_INGEST_SQL}),
catalog_tracks AS ({merge.CATALOG_TRACK_INGEST_SQL}),
chart_entries AS ({merge.CHART_INGEST_SQL}),
genre_chart_entries AS ({merge.GENRE_CHART_INGEST_SQL}),
video_hits AS ({merge.VIDEO_SEARCH_INGEST_SQL})
"""

DAILY_REFRESH_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) t"
     for name, sql in _INGEST_COUNT_SQL.items()]
    + [f"SELECT * FROM (WITH {_UPDATED_SNAPSHOTS} {MODEL_BUILD_SQL}) m"])
