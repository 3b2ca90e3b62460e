"""Model build and daily refresh: written tables hold the query results; reruns change nothing."""

from __future__ import annotations

from melodex import jobs
from melodex.plans import pipeline
from melodex.sources.store import SnapshotStore


def test_daily_refresh_rerun_changes_nothing(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    store = SnapshotStore(spark, str(tmp_path))
    pipeline.seed_store(store, jobs.sources(spark, root))
    landed = jobs.read_table(spark, root, "landed_responses")
    first = {r.table_name: r.row_count for r in pipeline.daily_refresh(spark, store, landed, "20240701").collect()}
    versions = {t: store.versions(t) for t in ("video_hits", "video_details", "trend_silver")}
    second = {r.table_name: r.row_count for r in pipeline.daily_refresh(spark, store, landed, "20240701").collect()}
    assert first == second
    assert versions == {t: store.versions(t) for t in versions}
    assert first["video_search_ingest"] == jobs.video_search_ingest(spark, root).count()
    assert first["video_details_ingest"] == jobs.video_details_ingest(spark, root).count()
    assert first["catalog_album_ingest"] == jobs.catalog_album_ingest(spark, root).count()
    assert first["chart_album_ingest"] == jobs.chart_album_ingest(spark, root).count()
    assert len(first) == 18


def test_quarantine_tables(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    store = SnapshotStore(spark, str(tmp_path))
    pipeline.seed_store(store, jobs.sources(spark, root))
    pipeline.daily_refresh(spark, store, jobs.read_table(spark, root, "landed_responses"), "20240701").collect()
    rejects = store.read("catalog_tracks_bronze__rejects")
    tracks = store.read("catalog_tracks")
    bronze_rows = store.read("catalog_tracks_bronze").count()
    assert rejects.count() + bronze_rows == tracks.count()
    assert set(rejects.columns) >= set(tracks.columns) | {"model", "reason"}
    landed = store.read("landed_quarantine")
    assert landed.filter("reason IS NULL").count() == 0 and landed.count() > 0
