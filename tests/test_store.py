"""Versioned snapshots: switch after write, partition rewrites, invisible partial writes."""

from __future__ import annotations

from melodex import schemas
from melodex.sources.store import SnapshotStore


def test_versions_and_switch(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    assert store.read("t", schemas.VIDEO_HITS).count() == 0
    store.write("t", spark.createDataFrame([("a", "pop")], schemas.VIDEO_HITS))
    store.write("t", spark.createDataFrame([("b", "pop"), ("c", "rock")], schemas.VIDEO_HITS))
    assert sorted(r.video_id for r in store.read("t").collect()) == ["b", "c"]
    assert store.versions("t") == [1, 2]


def test_rewrite_reading_itself(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.write("t", spark.createDataFrame([("a", "pop")], schemas.VIDEO_HITS))
    current = store.read("t")
    store.write("t", current.unionByName(spark.createDataFrame([("b", "pop")], schemas.VIDEO_HITS)))
    assert sorted(r.video_id for r in store.read("t").collect()) == ["a", "b"]


def test_partition_rewrite_keeps_other_partitions(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.write("hits", spark.createDataFrame([("a", "pop"), ("b", "rock")], schemas.VIDEO_HITS), "genre")
    store.write("hits", spark.createDataFrame([("a", "pop"), ("c", "pop")], schemas.VIDEO_HITS), "genre")
    got = sorted((r.video_id, r.genre) for r in store.read("hits", schemas.VIDEO_HITS).collect())
    assert got == [("a", "pop"), ("b", "rock"), ("c", "pop")]
    paths = store.manifest("hits")["paths"]
    assert any("genre=rock/version=1" in p for p in paths) and any("genre=pop/version=2" in p for p in paths)


def test_partition_names_with_spaces_and_symbols(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    rows = [("a", "hip hop"), ("b", "r&b"), ("c", "heavy metal")]
    store.write("hits", spark.createDataFrame(rows, schemas.VIDEO_HITS), "genre")
    assert sorted(tuple(r) for r in store.read("hits", schemas.VIDEO_HITS).collect()) == sorted(rows)


def test_unfinished_write_is_invisible(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.write("t", spark.createDataFrame([("a", "pop")], schemas.VIDEO_HITS))
    # data of a version whose manifest was never written, as after a stop
    spark.createDataFrame([("zzz", "pop")], schemas.VIDEO_HITS).write.parquet(f"{tmp_path}/t/version=2")
    assert [r.video_id for r in store.read("t").collect()] == ["a"]
    store.write("t", spark.createDataFrame([("b", "pop")], schemas.VIDEO_HITS))
    assert [r.video_id for r in store.read("t").collect()] == ["b"]
    assert store.versions("t") == [1, 3]
