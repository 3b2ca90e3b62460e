"""The derived tables of the library and what each is built from.

One graph from the stored sources and the landing zone to the gold tables:
``melodex.sources.layers`` stores every table of it and rebuilds those whose inputs changed.
The ingests take a source that was never stored for an empty one (``..._or_empty``);
all others need it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.operators import enrich, merge, payloads
from melodex.plans import bronze, dated, gold, silver
from melodex.sources import landed
from melodex.sources.layers import Model, Run

BRONZE_ORDER = ("catalog_tracks_bronze", "catalog_albums_bronze", "chart_tracks_bronze",
                "genre_tracks_bronze", "videos_bronze", "video_hits_bronze")
MODEL_TABLES = (*BRONZE_ORDER, "trend_silver", "artist_performance", "genre_trends")


def of(build: Callable[..., DataFrame], *inputs: str, partition: str | None = None) -> Model:
    """A model whose rows depend on nothing but its input tables, given to ``build`` in this order."""
    return Model(inputs, lambda t, run: build(*[t[i] for i in inputs]), partition=partition)


def stamped(build: Callable[..., DataFrame], source: str) -> Model:
    """A bronze table: its rows carry the run timestamp."""
    return Model((source,), lambda t, run: build(t[source], run.run_ts), uses=("run_ts",))


def _accepted_bodies(responses: DataFrame) -> DataFrame:
    """Accepted first copies with their body as text; ``parsed`` gives the payload again."""
    return landed.accepted_responses(landed.validate_responses(responses)).drop("payload", "reason", "is_retry")


def parsed(accepted: DataFrame) -> DataFrame:
    return accepted.withColumn("payload", F.try_parse_json("body"))


def _flat(flatten: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    return lambda accepted, *more: flatten(parsed(accepted), *more)


def _trend_silver(tables: Mapping[str, DataFrame], run: Run) -> DataFrame:
    return silver.sorted_silver(tables["matched_catalog"], tables["videos_bronze"], tables["video_hits_bronze"], run.as_of)


def _dated(ingest: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    return lambda stored, flattened: ingest(stored, flattened, dated=True)


def _silver_runs(tables: Mapping[str, DataFrame], run: Run) -> DataFrame:
    histories = {"album_hits": "album_history", "catalog_tracks": "track_history", "chart_entries": "chart_history",
                 "genre_chart_entries": "genre_chart_history", "video_details": "video_history", "video_hits": "hit_history"}
    return dated.silver_runs({source: tables[h] for source, h in histories.items()}, tables["video_counters"],
                             dated.run_days(tables["landed_responses"]))


def _rejects(*sources: DataFrame) -> DataFrame:
    """The rejected rows whole, as JSON, since the sources differ in their columns."""
    out = None
    for model, source in zip(bronze.REQUIRED_COLUMNS, sources, strict=True):
        rows = bronze.rejected_rows(model, source)
        part = rows.select("model", F.col(source.columns[0]).cast("string").alias("row_key"), "reason", F.to_json(F.struct(*source.columns), {"ignoreNullFields": "false"}).alias("source_row"))
        out = part if out is None else out.unionByName(part)
    return out


MODELS: dict[str, Model] = {
    "accepted_responses": of(_accepted_bodies, "landed_responses", partition="endpoint"),
    "quarantined_responses": of(lambda r: landed.rejected_responses(landed.validate_responses(r)), "landed_responses"),

    "album_search_flatten": of(_flat(payloads.album_search_flatten), "accepted_responses"),
    "album_track_flatten": of(_flat(payloads.album_track_flatten), "accepted_responses", "album_search_flatten"),
    "chart_flatten": of(_flat(payloads.chart_flatten), "accepted_responses"),
    "genre_chart_flatten": of(_flat(payloads.genre_chart_flatten), "accepted_responses"),
    "chart_album_flatten": of(_flat(payloads.chart_album_flatten), "accepted_responses"),
    "video_search_flatten": of(_flat(payloads.video_search_flatten), "accepted_responses"),
    "video_details_flatten": of(_flat(payloads.video_details_flatten), "accepted_responses"),

    "catalog_album_ingest": of(merge.insert_albums, "album_hits_or_empty", "album_search_flatten"),
    "catalog_track_ingest": of(merge.insert_tracks, "catalog_tracks_or_empty", "album_track_flatten"),
    "chart_ingest": of(merge.upsert_chart, "chart_entries_or_empty", "chart_flatten"),
    "genre_chart_ingest": of(merge.upsert_genre_chart, "genre_chart_entries_or_empty", "genre_chart_flatten"),
    "video_search_ingest": of(merge.merge_video_hits, "video_hits_or_empty", "video_search_flatten", partition="genre"),
    "video_details_ingest": of(merge.upsert_videos, "video_details_or_empty", "video_details_flatten"),
    "chart_album_worklist": of(merge.chart_album_titles, "chart_ingest"),
    "chart_album_ingest": of(merge.latest_chart_album_tracks, "chart_album_flatten", "chart_album_worklist"),
    "missing_video_worklist": of(merge.missing_video_ids, "video_search_ingest", "video_details"),

    "album_history": of(_dated(merge.insert_albums), "album_hits_or_empty", "album_search_flatten"),
    "track_history": of(_dated(merge.insert_tracks), "catalog_tracks_or_empty", "album_track_flatten"),
    "chart_history": of(_dated(merge.upsert_chart), "chart_entries_or_empty", "chart_flatten"),
    "genre_chart_history": of(_dated(merge.upsert_genre_chart), "genre_chart_entries_or_empty", "genre_chart_flatten"),
    "video_history": of(_dated(merge.upsert_videos), "video_details_or_empty", "video_details_flatten"),
    "hit_history": of(dated.hit_history, "video_hits_or_empty", "video_search_flatten"),
    "silver_history_runs": Model(("album_history", "track_history", "chart_history", "genre_chart_history", "video_history",
                                  "hit_history", "video_counters", "landed_responses"), _silver_runs, partition="analysis_date"),

    "video_text_clean": of(enrich.video_text_clean, "video_details"),
    "video_search_merge": of(merge.earliest_term_per_video, "video_hits"),
    "bronze_quarantine": of(_rejects, "catalog_tracks", "album_hits", "genre_chart_entries", "video_text_clean",
                            "video_search_merge"),

    "catalog_tracks_bronze": stamped(bronze.catalog_tracks_bronze, "catalog_tracks"),
    "catalog_albums_bronze": stamped(bronze.catalog_albums_bronze, "album_hits"),
    "chart_tracks_bronze": stamped(bronze.chart_tracks_bronze, "chart_entries"),
    "genre_tracks_bronze": stamped(bronze.genre_tracks_bronze, "genre_chart_entries"),
    "videos_bronze": stamped(bronze.videos_bronze, "video_text_clean"),
    "video_hits_bronze": stamped(bronze.video_hits_bronze, "video_search_merge"),

    "matched_catalog": Model(BRONZE_ORDER[:5], lambda t, run: silver.matched_catalog(t)),
    "trend_silver": Model(("matched_catalog", "videos_bronze", "video_hits_bronze"), _trend_silver, uses=("as_of",)),
    "artist_performance": of(gold.artist_performance, "trend_silver"),
    "genre_trends": of(gold.genre_trends, "trend_silver"),
}
