"""Keyed merges: first and last rows, term order, laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from melodex import schemas
from melodex.operators import merge, payloads


def _albums(spark, rows):
    return spark.createDataFrame(rows, schemas.ALBUM_HITS)


def test_insert_keeps_stored_then_first_new(spark):
    stored = _albums(spark, [("1", "a", "x", "2020", 1, "rock")])
    new = spark.createDataFrame(
        [(10, 1, 1, "pop", 0, "1", "b", "x", "2020", 1), (10, 1, 1, "pop", 1, "2", "c", "x", "2020", 1),
         (11, 1, 2, "pop", 0, "2", "d", "x", "2020", 1)],
        "response_id bigint, batch bigint, request_seq bigint, query string, item_pos int, album_id string, "
        "name string, artist string, release_date string, total_tracks bigint")
    got = {r.album_id: r.name for r in merge.insert_albums(stored, new).collect()}
    assert got == {"1": "a", "2": "c"}


def test_insert_prefers_earlier_term(spark):
    stored = _albums(spark, [("1", "late", "x", "2020", 1, "rock"), ("1", "early", "x", "2020", 1, "pop"),
                             ("2", "unknown", "x", "2020", 1, "zzz"), ("2", "known", "x", "2020", 1, "r&b")])
    empty = spark.createDataFrame([], "response_id bigint, batch bigint, request_seq bigint, query string, "
                                      "item_pos int, album_id string, name string, artist string, "
                                      "release_date string, total_tracks bigint")
    got = {r.album_id: r.name for r in merge.insert_albums(stored, empty).collect()}
    assert got == {"1": "early", "2": "known"}


def test_upsert_takes_last_new_row(spark):
    stored = spark.createDataFrame([(1, "a", None, None, "l", 1)], schemas.CHART_ENTRIES)
    new = spark.createDataFrame(
        [(5, 1, 1, 0, 1, "b", "x", "y", "l", 2), (5, 1, 1, 1, 2, "c", "x", "y", "l", 2),
         (6, 1, 2, 0, 2, None, "x", "y", "l", 2)],
        "response_id bigint, batch bigint, request_seq bigint, item_pos int, id bigint, title string, "
        "artist string, album string, link string, duration bigint")
    got = {r.id: r.title for r in merge.upsert_chart(stored, new).collect()}
    assert got == {1: "b", 2: None}


def test_late_response_of_earlier_batch_loses(spark):
    stored = spark.createDataFrame([], schemas.CHART_ENTRIES)
    new = spark.createDataFrame(
        [(9, 20240610, 1, 0, 1, "newer", "x", "y", "l", 2), (10, 20240601, 5, 0, 1, "older", "x", "y", "l", 2)],
        "response_id bigint, batch bigint, request_seq bigint, item_pos int, id bigint, title string, "
        "artist string, album string, link string, duration bigint")
    assert merge.upsert_chart(stored, new).first().title == "newer"


def test_earliest_term_per_video(spark):
    hits = spark.createDataFrame([("v", "rock"), ("v", "pop"), ("w", "zz"), ("w", "Pop"), ("x", "r&b")],
                                 schemas.VIDEO_HITS)
    got = {r.video_id: r.genre for r in merge.earliest_term_per_video(hits).collect()}
    assert got == {"v": "pop", "w": "Pop", "x": "r&b"}


def test_merge_does_not_depend_on_partitioning(spark, data_dir):
    from melodex import jobs

    root = f"{data_dir}/sf0.001"
    hits = jobs.read_table(spark, root, "video_hits")
    one = merge.earliest_term_per_video(hits.repartition(1)).collect()
    many = merge.earliest_term_per_video(hits.repartition(7, F.col("genre"))).collect()
    assert sorted(one) == sorted(many)


def test_video_search_ingest_laws(spark, data_dir):
    from melodex import jobs

    root = f"{data_dir}/odd"
    stored = jobs.read_table(spark, root, "video_hits")
    out = jobs.video_search_ingest(spark, root)
    assert stored.select("video_id", "genre").subtract(out).count() == 0
    assert out.count() == out.distinct().count()
    again = merge.merge_video_hits(out, payloads.video_search_flatten(jobs.accepted(spark, root)))
    assert sorted(again.collect()) == sorted(out.collect())
