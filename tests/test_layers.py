"""Stored layers: written once, read afterwards, and rebuilt only where an input changed."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from melodex import jobs, schemas
from melodex.plans.models import MODEL_TABLES, MODELS
from melodex.sources.layers import Run, rows_state
from melodex.sources.store import SnapshotStore
from tests.helpers import bag


@pytest.fixture()
def root(data_dir, tmp_path):
    """A copy of the small tables, one of which the test changes."""
    shutil.copytree(f"{data_dir}/sf0.001", tmp_path / "tables")
    (tmp_path / "tables").chmod(0o755)  # the copied folder may be read-only like the first one
    return str(tmp_path / "tables")


def _versions(layers):
    return {n: layers.store.versions(n) for n in MODELS}


def test_only_what_depends_on_a_changed_table_is_rebuilt(spark, root):
    first = jobs.layers(spark, root)
    for name in MODEL_TABLES:
        first.table(name)
    before = _versions(first)
    assert all(len(before[n]) == 1 for n in MODEL_TABLES)

    for name in MODEL_TABLES:
        jobs.layers(spark, root).table(name)
    assert _versions(first) == before, "nothing changed, nothing is written"

    hits = spark.read.parquet(f"{root}/video_hits.parquet").collect()[1:]
    spark.createDataFrame(hits, schemas.VIDEO_HITS).coalesce(1).write.mode("overwrite").parquet(f"{root}/video_hits.parquet")
    for name in MODEL_TABLES:
        jobs.layers(spark, root).table(name)
    rebuilt = {n for n, v in _versions(first).items() if v != before[n]}
    assert rebuilt == {"video_search_merge", "video_hits_bronze", "trend_silver", "artist_performance", "genre_trends"}


def test_another_run_date_rebuilds_silver_but_not_bronze(spark, root):
    jobs.trend_silver(spark, root)
    before = _versions(jobs.layers(spark, root))
    later = jobs.layers(spark, root, Run(as_of=dt.date(2024, 8, 1))).table("trend_silver")
    assert {r[0] for r in later.select("analysis_date").distinct().collect()} == {dt.date(2024, 8, 1)}
    assert {n for n, v in _versions(jobs.layers(spark, root)).items() if v != before[n]} == {"trend_silver"}


def test_rows_state_ignores_order_and_counts_repeats(spark):
    rows = [("a", None), ("b", "pop"), (None, "b")]
    frame = lambda r: spark.createDataFrame(r, schemas.VIDEO_HITS)
    state = rows_state(frame(rows))
    assert state == rows_state(frame(rows[::-1]).repartition(3))
    assert state != rows_state(frame([*rows, rows[0]]))
    assert state != rows_state(frame([(None, "a"), ("b", "pop"), (None, "b")]))


def test_an_empty_write_keeps_the_stored_rows(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "s"))
    rows = spark.createDataFrame([("a", "pop")], schemas.VIDEO_HITS)
    none = rows.limit(0)
    store.write("hits", none)
    assert store.read("hits").count() == 0
    store.write("hits", rows)
    store.write("hits", none)
    assert bag(store.read("hits").collect()) == bag(rows.collect())
    store.write("hits", none, may_empty=True)
    assert store.read("hits").count() == 0


def test_empty_and_missing_terms_stay_apart(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "s"))
    rows = spark.createDataFrame([("a", ""), ("b", None), ("c", "~"), ("d", "~~"), ("e", "r&b/x=1")], schemas.VIDEO_HITS)
    store.write("hits", rows, "genre")
    assert bag(store.read("hits").collect()) == bag(rows.collect())
    store.write("hits", spark.createDataFrame([("z", "")], schemas.VIDEO_HITS), "genre")
    assert bag(store.read("hits").collect()) == bag([("z", ""), *rows.collect()[1:]])
