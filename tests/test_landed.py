"""Validation and flattening of landed responses.

All responses here are made up for the test: ids, names and bodies are
invented, and some bodies are deliberately broken.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from melodex import schemas
from melodex.operators import payloads
from melodex.sources import landed

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 6, 1, 6, 0, tzinfo=UTC)


def _resp(rid, endpoint, body, *, batch=20240601, seq=1, query=None, album_id=None, page_offset=None,
          genre_id=None, artist_id=None, status=200, minutes=0):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return (rid, batch, seq, endpoint, query, album_id, page_offset, genre_id, artist_id,
            T0 + dt.timedelta(minutes=minutes), status, text)


ALBUMS = {"albums": {"items": [
    {"id": "A1", "name": "First \u00e9", "artists": [{"name": "Ana"}, {"name": "Bo"}],
     "release_date": "2020", "total_tracks": 3},
    {"name": "no id"},
    {"id": "A2", "name": "Second", "artists": [], "release_date": "2021-01-01", "total_tracks": "7"},
]}}

VIDEOS = {"items": [
    {"id": "v1", "snippet": {"title": "T", "channelId": "c", "channelTitle": "C",
                             "publishedAt": "2024-06-01T10:00:00Z", "tags": ["a", "b"],
                             "thumbnails": {"maxres": {"url": "u"}}},
     "contentDetails": {"duration": "PT1M1S"}, "statistics": {"viewCount": "10", "likeCount": "2"}},
    {"id": "v2", "snippet": {"title": "T2", "channelId": "c", "channelTitle": "C",
                             "publishedAt": "2024-06-01T10:00:00Z", "thumbnails": {}},
     "contentDetails": {"duration": "junk"}, "statistics": {}},
    {"id": "v3", "snippet": {"title": "no details", "channelId": "c", "channelTitle": "C",
                             "publishedAt": "2024-06-01T10:00:00Z", "thumbnails": {}},
     "statistics": {}},
]}


@pytest.fixture(scope="module")
def responses(spark):
    rows = [
        _resp(1, "album_search", ALBUMS, query="pop"),
        _resp(2, "album_search", ALBUMS, query="pop", minutes=5),            # retry of 1
        _resp(3, "album_search", '{"albums": {"items": [', query="rock", seq=2),
        _resp(4, "album_search", {"error": {"status": 429}}, query="jazz", seq=3),
        _resp(5, "album_search", None, query="folk", seq=4),
        _resp(6, "album_search", ALBUMS, query="folk", seq=5, status=500),
        _resp(7, "podcasts", {"items": []}, seq=6),
        _resp(8, "chart", {"tracks": {"data": "nope"}}, seq=7),
        _resp(9, "video_details", VIDEOS, seq=8),
        _resp(10, "chart", {"tracks": {"data": [
            {"id": 5, "title": "X", "artist": {"name": "Y"}, "album": {"title": "Z"}, "link": "l", "duration": 60},
            {"title": "no id"}]}}, seq=9),
    ]
    return spark.createDataFrame(rows, schemas.LANDED_RESPONSES)


def test_reasons_and_retries(responses):
    got = {r.response_id: (r.reason, r.is_retry, r.item_count)
           for r in landed.landed_response_validation(responses).collect()}
    assert got == {
        1: (None, False, 3), 2: (None, True, 3), 3: ("malformed", False, None),
        4: ("error_body", False, None), 5: ("no_body", False, None), 6: ("status", False, None),
        7: ("unknown_endpoint", False, None), 8: ("no_list", False, None), 9: (None, False, 3),
        10: (None, False, 2),
    }


def test_album_search_flatten(responses):
    acc = landed.accepted_responses(landed.validate_responses(responses))
    rows = payloads.album_search_flatten(acc).orderBy("item_pos").collect()
    assert [(r.response_id, r.item_pos, r.album_id, r.name, r.artist, r.total_tracks, r.query) for r in rows] == [
        (1, 0, "A1", "First é", "Ana", 3, "pop"), (1, 2, "A2", "Second", None, 7, "pop")]


def test_video_details_flatten(responses):
    acc = landed.accepted_responses(landed.validate_responses(responses))
    rows = {r.video_id: r for r in payloads.video_details_flatten(acc).collect()}
    assert set(rows) == {"v1", "v2"}
    v1, v2 = rows["v1"], rows["v2"]
    assert (v1.duration_seconds, v1.views, v1.likes, v1.favorite_count, v1.tags, v1.thumbnail_url) == \
        (61.0, 10, 2, 0, "a,b", "u")
    assert v1.published_at == dt.datetime(2024, 6, 1, 10, 0)
    assert (v2.duration_seconds, v2.views, v2.tags, v2.thumbnail_url) == (None, 0, "", "")


def test_chart_flatten_skips_items_without_id(responses):
    acc = landed.accepted_responses(landed.validate_responses(responses))
    rows = payloads.chart_flatten(acc).collect()
    assert [(r.id, r.title, r.artist, r.album, r.duration) for r in rows] == [(5, "X", "Y", "Z", 60)]


def test_landed_tables_flatten(spark, data_dir):
    from melodex import jobs

    root = f"{data_dir}/odd"
    v = jobs.landed_response_validation(spark, root)
    assert v.count() == v.select("response_id").distinct().count()
    assert jobs.read_table(spark, root, "landed_responses").count() == v.count()
    accepted = v.filter("reason IS NULL AND NOT is_retry")
    assert accepted.count() > 0
    for name in ("album_search_flatten", "chart_flatten", "video_search_flatten", "video_details_flatten"):
        df = getattr(jobs, name)(spark, root)
        assert df.count() == df.select("response_id", "item_pos").distinct().count(), name


@pytest.mark.parametrize("body, reason", [
    ('{"items": []}', None),
    (' {"items": []}\n', None),
    ('{"items": []} trailing', "malformed"),
    ('{"items": []}]', "malformed"),
    ('{"items": []}, {"items": []}', "malformed"),
    ("", "malformed"),
    ("null", "no_list"),
])
def test_body_must_be_one_json_value(spark, body, reason):
    rows = spark.createDataFrame([_resp(1, "video_search", body)], schemas.LANDED_RESPONSES)
    assert landed.landed_response_validation(rows).first().reason == reason


@pytest.mark.parametrize("text", ['{"items":[]},7', '{"items":[]},7,7', '{"items":[]} {}', '{"items":[]}]', '[1],[2'])
def test_text_after_the_json_value_is_malformed(spark, text):
    rows = spark.createDataFrame([_resp(1, "video_search", text)], schemas.LANDED_RESPONSES)
    assert landed.landed_response_validation(rows).first().reason == "malformed"
