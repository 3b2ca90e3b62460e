"""Approximate summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from melodex import jobs
from melodex.plans import approx, gold


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_artist_track_count_approx(spark, root):
    silver = jobs.trend_silver(spark, root).cache()
    exact = {r.artist_name: r.track_count for r in gold.artist_performance(silver).collect()}
    est = {r.artist_name: r.approx_track_count for r in approx.artist_track_count_approx(silver).collect()}
    assert set(est) == set(exact)
    big = []
    for a, n in exact.items():
        if n <= 100:
            assert abs(est[a] - n) <= 1, (a, n, est[a])
        else:
            assert abs(est[a] - n) <= 0.1 * n
            big.append(((est[a] - n) / n) ** 2)
    assert not big or math.sqrt(sum(big) / len(big)) <= 0.03
    doubled = approx.artist_track_count_approx(silver.unionAll(silver)).collect()
    assert {r.artist_name: r.approx_track_count for r in doubled} == est
    silver.unpersist()


def test_engagement_quantiles(spark, root):
    silver = jobs.trend_silver(spark, root)
    rated = silver.filter(F.col("youtube_genre").isNotNull() & F.col("youtube_engagement_rate").isNotNull())
    values = {}
    for r in rated.select("youtube_genre", "youtube_engagement_rate").collect():
        values.setdefault(r[0], []).append(r[1])
    for row in approx.engagement_quantiles_by_genre(silver).collect():
        vals = sorted(values[row.genre])
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (row.genre, q, v)
            assert min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n), (row.genre, q)


def test_top_channels_approx(spark, root):
    videos = jobs.videos_bronze(spark, root)
    n = videos.count()
    exact = {r.channel_title: r.c for r in videos.filter(F.col("channel_title").isNotNull())
             .groupBy("channel_title").agg(F.count("*").alias("c")).collect()}
    got = {r.channel_title: r.approx_count for r in approx.top_channels_approx(videos).collect()}
    for ch, c in exact.items():
        if c >= 0.01 * n:
            assert ch in got
        if c < 0.009 * n:
            assert ch not in got
    for ch, est in got.items():
        assert abs(est - exact[ch]) <= 0.001 * n
