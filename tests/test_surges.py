"""Surges agree with a plain walk over each video's days."""

from __future__ import annotations

from statistics import median

from melodex import jobs
from tests.helpers import bag


def _walk(days):
    """(started, ended, usual, peak, views gained) of one video's surges; ``days`` are its (date, views) in order."""
    gains = [(d, (v - w) / (d - c).days, v, w) for (c, w), (d, v) in zip(days, days[1:])]
    found, base = [], None
    for i, (day, gain, views, before) in enumerate(gains):
        fresh = base is None
        if fresh and i >= 7:
            base = median(g[1] for g in gains[i - 7:i])
        if base is not None and gain >= 100 and gain > 3 * base:
            if fresh:
                found.append([day, day, base, gain, before, views])
            found[-1][1], found[-1][3], found[-1][5] = day, max(found[-1][3], gain), views
        else:
            base = None
    return [(s, e, float(u), p, v - b) for s, e, u, p, b, v in found]


def test_surges(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    videos = {}
    for r in jobs.read_table(spark, root, "video_counters").orderBy("snapshot_date").collect():
        videos.setdefault(r.video_id, []).append((r.snapshot_date, r.views))
    want = [(v, *s) for v, days in videos.items() for s in _walk(days)]
    got = jobs.viral_surges(spark, root)
    assert got.columns == ["video_id", "started", "ended", "usual_gain", "peak_gain", "views_gained"]
    assert want and bag(got.collect()) == bag(want)


def test_days_are_sorted_with_date_and_views_alone(spark, data_dir):
    """Gains and medians beside each counter would fill a task's memory several times over."""
    plan = jobs.viral_surges(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and plan.count("Exchange hashpartitioning") == 1
