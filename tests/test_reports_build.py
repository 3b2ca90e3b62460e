"""The dashboard, the data tests and the incremental build over stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from melodex import jobs
from melodex.plans import checks, pipeline
from melodex.plans.dashboard import REPORTS
from melodex.plans.models import of
from tests.helpers import bag


def test_each_report_of_the_dashboard_equals_its_own_query(spark, data_dir):
    root = f"{data_dir}/odd"
    counts = {r.report: r.row_count for r in jobs.dashboard_refresh(spark, root).collect()}
    stored = jobs.layers(spark, root)
    versions = {name: stored.store.versions(name) for name in REPORTS}
    assert len(counts) == 19
    for name in REPORTS:
        own, report = getattr(jobs, name)(spark, root), stored.table(name)
        assert report.dtypes == own.dtypes, name
        assert bag(report.collect()) == bag(own.collect()), name
        assert counts[name] == own.count()
    jobs.dashboard_refresh(spark, root)
    assert versions == {name: stored.store.versions(name) for name in REPORTS}


def test_a_failing_test_is_counted(spark):
    # made-up table with a missing and a repeated key
    table = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)], "id string, n int")
    got = {r.test: r.failures for r in checks.key_tests("made_up", table).collect()}
    assert got == {"not_null": 2, "unique": 1}
    none = {r.test: r.failures for r in checks.key_tests("made_up", table.limit(0)).collect()}
    assert none == {"not_null": 0, "unique": 0}


def test_unchanged_snapshots_rebuild_nothing(spark, data_dir):
    layers = jobs.layers(spark, f"{data_dir}/sf0.001")
    same = layers.models | {"same_hits": of(lambda hits: hits.orderBy(F.rand(1)), "video_hits")}
    unchanged = type(layers)(layers.store, same, layers.sources, layers.run)
    got = pipeline.incremental_build(unchanged, {"video_hits": "same_hits"}).collect()
    assert not any(r.rebuilt for r in got) and len(got) == 9
