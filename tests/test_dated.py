"""Runs of past days equal a daily run over the responses that had come by then; later ones change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from melodex import jobs, schemas
from melodex.plans import dated, hits
from melodex.plans.models import MODELS
from tests.helpers import bag


def test_a_later_batch_changes_no_earlier_run(spark, data_dir):
    stored = jobs.layers(spark, f"{data_dir}/sf0.001")
    names = MODELS["silver_history_runs"].inputs[:6]
    tables = {n: stored.table(n) for n in names}
    counters, days = stored.table("video_counters"), dated.run_days(stored.table("landed_responses"))
    keys = ("album_hits", "catalog_tracks", "chart_entries", "genre_chart_entries", "video_details", "video_hits")
    early, until = days[:3], days[3]
    known = {k: t.filter(F.col("since") < until) for k, t in zip(keys, tables.values())}
    before = dated.silver_runs(known, counters.filter(F.date_format("snapshot_date", "yyyyMMdd") < str(until)), early)
    after = dated.silver_runs(dict(zip(keys, tables.values())), counters, days).filter(
        F.date_format("analysis_date", "yyyyMMdd") < str(until))
    assert bag(before.collect()) == bag(after.collect())


def test_hit_forecast_beats_last_week(spark, data_dir):
    counters = jobs.read_table(spark, f"{data_dir}/sf0.01", "video_counters")
    rows = hits.hit_forecast(counters)
    assert rows.columns == ["video_id", "predicted_gain", "predicted_rank", "actual_gain"]
    cutoff = dt.date(2024, 6, 23)
    views = lambda day, name: counters.filter(F.col("snapshot_date") == F.lit(day)).select("video_id", F.col("views").alias(name))
    log = lambda c: F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double"))
    errors = (rows.join(views(cutoff, "now"), "video_id").join(views(cutoff - dt.timedelta(7), "then"), "video_id")
              .filter("actual_gain IS NOT NULL").withColumn("last", F.col("now") - F.col("then"))
              .agg(F.count("*"), F.avg((log("predicted_gain") - log("actual_gain")) ** 2), F.avg((log("last") - log("actual_gain")) ** 2)).first())
    assert errors[0] > 1000 and errors[1] ** 0.5 <= 0.95 * errors[2] ** 0.5
    got = rows.collect()
    assert [r.predicted_rank for r in sorted(got, key=lambda r: (-r.predicted_gain, r.video_id))] == list(range(1, len(got) + 1))
    known = hits.hit_forecast(counters.filter(F.col("snapshot_date") <= F.lit(cutoff)), cutoff)
    assert {(r.video_id, round(r.predicted_gain, 6)) for r in known.collect()} == {(r.video_id, round(r.predicted_gain, 6)) for r in got}


def test_hit_forecast_without_a_finished_week(spark):
    # made-up counters of two videos over two days
    day = dt.date(2024, 1, 9)
    rows = [("a", day, 10, 0, 0, 0), ("b", day, 5, 0, 0, 0), ("b", day + dt.timedelta(1), 9, 0, 0, 0)]
    counters = spark.createDataFrame(rows, schemas.VIDEO_COUNTERS)
    got = {r.video_id: (round(r.predicted_gain, 6), r.predicted_rank) for r in hits.hit_forecast(counters, day + dt.timedelta(1)).collect()}
    assert got == {"b": (4.0, 1)}
    assert hits.hit_forecast(counters.limit(0)).count() == 0


def test_no_run_is_broadcast(spark, data_dir):
    """Rows of many runs pack into small files, but would fill the memory of a broadcast."""
    stored = jobs.layers(spark, f"{data_dir}/sf0.001")
    names = dict(zip(("album_hits", "catalog_tracks", "chart_entries", "genre_chart_entries", "video_details", "video_hits"),
                     MODELS["silver_history_runs"].inputs))
    runs = dated.silver_runs({k: stored.table(n) for k, n in names.items()}, stored.table("video_counters"),
                             dated.run_days(stored.table("landed_responses")))
    assert "Broadcast" not in runs._jdf.queryExecution().executedPlan().toString()
