"""Plan shape: no nested-loop or cartesian joins, no Python UDFs, filters pushed to the scan."""

from __future__ import annotations

import pytest

from melodex import jobs

PLANNED = ["trend_silver", "track_video_match", "artist_performance", "genre_trends", "unified_tracks",
           "video_details_ingest", "catalog_track_ingest", "genre_chart_flatten", "landed_response_validation",
           "top_video_genres", "music_data_endpoint", "engagement_quantiles_by_genre", "top_channels_approx"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_nested_loops_or_python(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)


def test_bronze_filter_reaches_scan(spark, data_dir):
    plan = _plan(jobs.bronze_tables(jobs.sources(spark, f"{data_dir}/sf0.001"))["catalog_tracks_bronze"])
    assert "PushedFilters: [IsNotNull(track_id), IsNotNull(name), IsNotNull(artist)]" in plan
