"""Silver runs of past days, from the snapshots as they stood on each day.

A snapshot's history holds every row that was ever current, with the batch from which it was.  So
each day's snapshot is a selection from it, a new day adds what changed that day, and
nothing is copied for the days between.  All runs are then matched in one job: a row lists the runs in
which it holds, is normalised once, and is dealt out to its runs only for the joins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from melodex.functions.metrics import engagement_rate
from melodex.operators import enrich, merge
from melodex.plans import bronze, silver
from melodex.session import write_through

RUNS, RUN = bronze.RUNS, silver.RUN


def run_days(landed: DataFrame) -> list[int]:
    """Every calendar day (yyyymmdd) that has a batch: a number for each day, however many responses."""
    day = F.try_to_date(F.col("batch").cast("string"), "yyyyMMdd")
    return sorted(r.batch for r in landed.select("batch").distinct().filter(day.isNotNull()).collect())


def hit_history(stored: DataFrame, new_hits: DataFrame) -> DataFrame:
    """(video_id, genre, since): each search hit with the batch that first brought it, 0 for stored ones."""
    return (stored.select("video_id", "genre", F.lit(0).cast("bigint").alias("since"))
            .unionByName(new_hits.select("video_id", "genre", F.col("batch").alias("since")))
            .groupBy("video_id", "genre").agg(F.min("since").alias("since")))


def with_runs(history: DataFrame, days: list[int], key: str | None, delay: bool = False) -> DataFrame:
    """``history`` with the days on which each row was current; rows that never were are dropped.

    A row holds from its batch on, or with ``delay`` from the day after, until the next row of its ``key``.
    """
    runs = F.array(*[F.lit(d).cast("bigint") for d in days]).cast("array<bigint>")
    until = F.lead("since").over(Window.partitionBy(key).orderBy("since")) if key else F.lit(None).cast("bigint")
    shift = F.lit(1 if delay else 0)

    def holds(day: Column) -> Column:
        return (day >= F.col("since") + shift) & (F.col("until").isNull() | (day < F.col("until") + shift))
    return (history.withColumn("until", until).withColumn(RUNS, F.filter(runs, holds))
            .filter(F.size(RUNS) > 0).drop("since", "until"))


def _dealt(rows: DataFrame) -> DataFrame:
    """One row for each run in which a row holds."""
    return rows.withColumn(RUN, F.explode(RUNS)).drop(RUNS).withColumn(RUN, F.to_date(F.col(RUN).cast("string"), "yyyyMMdd"))


def rates_by_run(counters: DataFrame, days: list[int]) -> DataFrame:
    """(video_id, run_date, rate): each video's engagement rate by its last counters before each run."""
    dated = counters.select("video_id", F.date_format("snapshot_date", "yyyyMMdd").cast("bigint").alias("since"),
                            engagement_rate(*[F.col(c) for c in ("likes", "favorite_count", "comment_count", "views")]).alias("rate"))
    return _dealt(with_runs(dated, days, "video_id", delay=True))


def silver_runs(histories: Mapping[str, DataFrame], counters: DataFrame, days: list[int]) -> DataFrame:
    """The silver rows of all runs, each run over the snapshots of its day.

    ``histories`` has the history of each source by its name.  Videos are those of the day before, since they are
    cleaned before the day's details arrive.
    """
    of = lambda name, key=None, delay=False: with_runs(histories[name], days, key, delay)
    videos = _dealt(bronze.videos_bronze(enrich.video_text_clean(of("video_details", "video_id", delay=True))))
    rated = videos.join(silver.by_shuffle(rates_by_run(counters, days)), ["video_id", RUN], "left").withColumn(
        "engagement_rate", F.coalesce("rate", "engagement_rate")).drop("rate")
    hits = _dealt(of("video_hits"))
    first_term = merge.pick_per_key(hits.filter(F.col("video_id").isNotNull()), ["video_id", RUN],
                                    [merge.term_rank(F.col("genre")), F.col("genre")], ["genre"], last=False)
    tables = {
        "catalog_tracks_bronze": _dealt(bronze.catalog_tracks_bronze(of("catalog_tracks"))),
        "catalog_albums_bronze": _dealt(bronze.catalog_albums_bronze(of("album_hits"))),
        "chart_tracks_bronze": _dealt(bronze.chart_tracks_bronze(of("chart_entries", "id"))),
        "genre_tracks_bronze": _dealt(bronze.genre_tracks_bronze(of("genre_chart_entries", "id"))),
        "videos_bronze": write_through(rated, "dated_videos"),
    }
    matched = write_through(silver.matched_catalog(tables), "dated_catalog")
    normal = bronze.video_hits_bronze(first_term.withColumnRenamed(RUN, RUNS)).withColumnRenamed(RUNS, RUN)
    return silver.trend_silver(silver.unified_tracks(matched, tables["videos_bronze"], normal))
