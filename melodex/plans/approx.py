"""Approximate summaries for very large silver and bronze tables.

All three run as ordinary aggregates with mergeable sketches: each task
builds a bounded-size sketch, partial sketches merge after the shuffle, and
no group's rows ever gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct counts use a theta sketch with 2^14 nominal entries: it keeps every
# hash (so it is exact) while an artist has fewer distinct tracks than that,
# and above it the relative standard error is about 1 / sqrt(2^14) = 0.8%.
THETA_LG_ENTRIES = 14

# Accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)

# Heavy hitters: channels holding at least SHARE of all rows.  The frequent-
# items sketch tracks up to SKETCH_ITEMS items; its count error is about
# 3.5 / SKETCH_ITEMS of all rows, well inside the 0.1% allowed, and the cut
# sits halfway between the 0.9% and 1% bounds.
SHARE = 0.01
SHARE_CUT = 0.0095
SKETCH_ITEMS = 16384
TOP_ITEMS = 256


def artist_track_count_approx(silver: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Estimated distinct track count per artist from a theta sketch; repeated rows never change it."""
    sketch = F.theta_sketch_agg(F.col("track_id"), lg_entries)
    return (silver.groupBy("artist_name")
            .agg(F.round(F.theta_sketch_estimate(sketch)).cast("bigint").alias("approx_track_count")))


def engagement_quantiles_by_genre(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count and estimated 50th, 90th and 99th percentile rate per video genre."""
    rated = silver.filter(F.col("youtube_genre").isNotNull() & F.col("youtube_engagement_rate").isNotNull())
    q = F.percentile_approx("youtube_engagement_rate", list(QUANTILES), accuracy)
    agg = rated.groupBy(F.col("youtube_genre").alias("genre")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("genre", "n", *[F.col("_q")[i].alias(f"p{int(round(p * 100))}")
                                      for i, p in enumerate(QUANTILES)])


def top_channels_approx(videos_b: DataFrame, share_cut: float = SHARE_CUT,
                        sketch_items: int = SKETCH_ITEMS) -> DataFrame:
    """Channels holding at least about one percent of all videos, with estimated counts.

    One aggregate pass computes the row count and a frequent-items sketch of
    the channel titles; only the sketch's few top items leave it.
    """
    sketch = F.expr(f"approx_top_k(channel_title, {TOP_ITEMS}, {sketch_items})")
    agg = videos_b.agg(F.count(F.lit(1)).alias("n"), sketch.alias("top"))
    items = agg.select("n", F.explode("top").alias("t"))
    return (items.filter(F.col("t.item").isNotNull() & (F.col("t.count") >= F.col("n") * F.lit(share_cut)))
            .select(F.col("t.item").alias("channel_title"), F.col("t.count").cast("bigint").alias("approx_count")))
