"""Sinks: CSV round trip, catalog publishing, JDBC publishing into an in-process database."""

from __future__ import annotations

import datetime as dt

from melodex import jobs
from tests.helpers import bag

UTC = dt.timezone.utc


def test_csv_export_of_stored_videos(spark, data_dir):
    root = f"{data_dir}/odd"
    assert bag(jobs.csv_export(spark, root).collect()) == bag(jobs.read_table(spark, root, "video_details").collect())
