"""Connected components of an edge list, as iterated DataFrame joins.

The alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", 2014) rewires the edge set, component by component, into stars
around each component's smallest node; it needs O(log^2 n) rounds, however
long the paths in the graph.

* large-star: every node links each strictly larger neighbour to the
  smallest node among itself and its neighbours;
* small-star: every node links itself and each smaller neighbour to the
  smallest of them.

Each step is a grouped ``min`` per node (partially aggregated before its
shuffle) and an equi-join on the node, which adaptive execution splits when
one node has very many neighbours.  Each round's edges are written to the
session's shared work folder, which cuts the lineage and lets a lost
executor recompute one round instead of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.constants import VIDEO_LOOKBACK_DAYS
from melodex.session import write_through


def _checkpointed(df: DataFrame) -> DataFrame:
    return write_through(df, "components")


def _large_star(edges: DataFrame) -> DataFrame:
    both = (edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
            .filter(F.col("u") != F.col("v")))
    smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = (edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
            .filter(F.col("u") != F.col("v")))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(smallest, "u")
    to_min = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).filter(F.col("u") != F.col("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    return to_min.unionByName(own).distinct()


def _state(edges: DataFrame) -> tuple:
    """Number and checksum of a set of edges: equal for two rounds once nothing changes any more."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an edge list (src, dst) but the smallest of each component.

    ``component`` is that smallest node. Nodes may be of any type that can be ordered.
    """
    current = _checkpointed(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                            .filter(F.col("u") != F.col("v")).distinct())
    before, now = None, _state(current)
    while now != before and now[0]:
        current = _checkpointed(_small_star(_large_star(current)))
        before, now = now, _state(current)
    # every node but the roots now has one edge, to the smallest node of its component
    return current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component, component_size`` for every node of ``nodes``.

    ``nodes`` has a string column ``node``; ``edges`` has ``src`` and ``dst``.
    ``component`` is the smallest node of the component in binary string order.
    """
    labels = (nodes.select("node").distinct().join(component_roots(edges), "node", "left")
              .select("node", F.coalesce("component", "node").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")


def match_graph(matched: DataFrame, videos_b: DataFrame, lookback_days: int = VIDEO_LOOKBACK_DAYS) -> tuple[DataFrame, DataFrame]:
    """Nodes and edges of the track matching: catalog ('c:'), chart or genre ('d:') and video ('v:').

    ``matched`` holds the joined catalog rows with their flags of matching videos.  Tracks and
    videos that share a title, or an artist's channel, are linked through one of them and not in pairs:
    all through the smallest video of the title; and on a channel, the tracks through its
    earliest video, which matches every track that any video of it matches, and the videos through the
    artist's latest track, which likewise matches every video that any track matches.
    """
    ids = F.array_compact(F.array(
        F.concat(F.lit("c:"), F.col("t_id")),
        F.concat(F.lit("d:"), F.col("c_id").cast("string")),
        F.concat(F.lit("d:"), F.col("g_id").cast("string")),
    ))
    rows = matched.select("*", ids.alias("ids")).filter(F.size("ids") > 0).withColumn("first", F.col("ids")[0])
    within = rows.filter(F.size("ids") > 1).select(F.col("first").alias("src"), F.explode(F.slice("ids", 2, 2)).alias("dst"))

    videos = videos_b.select(F.concat(F.lit("v:"), F.col("video_id")).alias("video"), F.col("video_title").alias("track_title"),
                             F.col("channel_title").alias("artist_name"), "published_at")
    titles = rows.filter("_by_title").groupBy("track_title").agg(F.min("first").alias("track"))
    titled = videos.join(titles, "track_title")
    hub = titled.groupBy("track_title").agg(F.min("video").alias("hub"))
    by_title = (rows.filter("_by_title").select("track_title", F.col("first").alias("src"))
                .unionByName(titled.select("track_title", F.col("video").alias("src")))
                .join(hub, "track_title").select("src", F.col("hub").alias("dst")))

    matching = rows.filter("_by_channel")
    earliest = (videos.filter(F.col("published_at").isNotNull()).groupBy("artist_name")
                .agg(F.min_by("video", F.struct("published_at", "video")).alias("dst")))
    latest = matching.groupBy("artist_name").agg(F.max("release_date").alias("released"), F.max_by(
        "first", F.struct("release_date", "first")).alias("dst"))
    bound = F.col("published_at") - F.make_dt_interval(F.lit(lookback_days))
    by_channel = (matching.join(earliest, "artist_name").select(F.col("first").alias("src"), "dst")
                  .unionByName(videos.join(latest, "artist_name").filter(F.col("released").cast("timestamp_ntz") >= bound)
                               .select(F.col("video").alias("src"), "dst")))

    edges = within.unionByName(by_title).unionByName(by_channel).distinct()
    nodes = (rows.select(F.explode("ids").alias("node"))
             .unionByName(edges.select(F.explode(F.array("src", "dst")).alias("node"))).distinct())
    return nodes, edges


def track_match_components(matched: DataFrame, videos_b: DataFrame) -> DataFrame:
    """Connected components of every track, chart or genre track and video linked by matching."""
    nodes, edges = match_graph(matched, videos_b)
    return connected_components(nodes, write_through(edges, "match_edges"))
