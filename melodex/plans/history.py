"""Genre trends across dated daily runs, and a trend forecast from that history.

A daily silver run depends on its run date only through ``analysis_date``
and the virality tier; its rows, rates and scores are the same for every run
over the same snapshots.  Genre-month averages over the union of such runs
therefore equal, for every month covered by at least one run date, the
averages of one run.  ``genre_trends_history`` uses that: it aggregates the
silver rows once per genre and spreads the result over the covered months,
so its cost does not grow with the number of run dates.  Dated runs built
from different snapshots (``dated_silver_runs``) are summarised with
``gold.genre_trends`` over their union.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.functions.metrics import utc_midnight
from melodex.plans import gold as _gold
from melodex.plans import silver as _silver

HISTORY_START = _dt.date(2024, 5, 15)
HISTORY_END = _dt.date(2024, 7, 1)


def default_run_dates(start: _dt.date = HISTORY_START, end: _dt.date = HISTORY_END) -> list[_dt.date]:
    """Every day from ``start`` to ``end``, both included."""
    return [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]


def covered_months(run_dates: Sequence[_dt.date]) -> list[_dt.date]:
    return sorted({d.replace(day=1) for d in run_dates})


def genre_trends_history(silver: DataFrame, run_dates: Sequence[_dt.date]) -> DataFrame:
    """Genre-by-month averages over the union of daily runs on ``run_dates``."""
    per_genre = silver.groupBy(F.col("youtube_genre").alias("genre")).agg(
        F.avg("youtube_engagement_rate").alias("avg_engagement"), F.avg("trend_score").alias("avg_trend_score"))
    months = F.array(*[F.lit(m) for m in covered_months(run_dates)])
    return (per_genre.select("genre", F.explode(months).alias("_m"), "avg_engagement", "avg_trend_score")
            .select("genre", utc_midnight(F.col("_m")).alias("month"), "avg_engagement", "avg_trend_score")
            .orderBy(F.col("month").desc(), F.col("genre").asc_nulls_last()))


def dated_silver_runs(silver_runs: DataFrame) -> DataFrame:
    """Genre-by-month averages over stored dated silver runs (any snapshots)."""
    return _gold.genre_trends(silver_runs)


# The literal definition: one silver run per day of the default range, unioned.
GENRE_TRENDS_HISTORY_SQL = f"""
WITH s AS ({_silver.TREND_SILVER_SQL}),
d AS (SELECT CAST(range AS DATE) AS run_date
      FROM range(DATE '{HISTORY_START.isoformat()}', DATE '{HISTORY_END.isoformat()}' + INTERVAL 1 DAY, INTERVAL 1 DAY))
SELECT s.youtube_genre AS genre, CAST(date_trunc('month', d.run_date) AS TIMESTAMP) AS month,
       avg(s.youtube_engagement_rate) AS avg_engagement, avg(s.trend_score) AS avg_trend_score
FROM s, d
GROUP BY 1, 2
"""
