"""Mixing sources to target weights: which documents a training mix takes, how often, and into which output shard.

Each source lies in a random order, cut into blocks. A source that the mix wants more
than once is passed over again in a new order. Its quota is a number of blocks from the
start of that sequence, the last one cut between two documents. A splitting tree deals
the quotas out: at every node a multivariate hypergeometric draw says how many of each
source's blocks go left, so every shard gets a random, but exactly accounted, share of
every source, and a stretch of each sequence that no other shard has. All draws follow
from the seed and the document ids, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from melodex.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating; a source without a name comes last.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input, and times that a source may be used.
SHARE = 1.5
MOST = 2
#: Words in a block and in an output shard, about.
BLOCK_WORDS = 1_000_000
SHARD_WORDS = 50_000_000
SEED = 20240601


class Plan(NamedTuple):
    """How a mix is drawn: ``sources`` has one row per source, ``shards`` one per block drawn."""

    sources: DataFrame  # key, source_size, target, blocks, passes, last, cut
    shards: DataFrame  # key, draw, shard


def source_key(source: Column) -> Column:
    """A name for each source that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words to take from each source, given its words.

    Sources get ``SHARE`` of all words by weight. What would exceed ``MOST`` times a
    source's size is shared again among the others, by weight, until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[k % len(WEIGHTS)] for k, s in enumerate(order)}
    left, found, free = SHARE * sum(sizes.values()), {}, list(order)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > MOST * sizes[s]]
        if not full:
            return found | {s: unit * weight[s] for s in free}
        found |= {s: float(MOST * sizes[s]) for s in full}
        left -= sum(found[s] for s in full)
        free = [s for s in free if s not in found]
    return found


def _place(turn: int) -> Column:
    """A document's place in its source's order on a given pass: a random number below 2**53."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED + turn)), 11)


def _block(turn: int) -> Column:
    return F.floor(_place(turn) / F.lit(float(2**53)) * F.col("blocks"))


def _shard_of_blocks(spark, quotas: dict[str, int], shards: int) -> DataFrame:
    """Deals each source's blocks, numbered from 0, to ``shards`` shards: key, draw, shard."""
    keys, counts = list(quotas), np.array(list(quotas.values()), np.int64)

    def leaf(shard: int) -> tuple[np.ndarray, np.ndarray]:
        """First block and number of blocks of every source in a shard, by walking down from the root."""
        first, count, low, high = np.zeros_like(counts), counts, 0, shards
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([SEED, low, high])
            take = int(count.sum()) * (middle - low) // (high - low)
            left = rng.multivariate_hypergeometric(count, take, method="marginals")
            if shard < middle:
                count, high = left, middle
            else:
                first, count, low = first + left, count - left, middle
        return first, count

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                for key, first, n in zip(keys, *leaf(shard)):
                    yield pa.RecordBatch.from_pydict({"key": pa.array([key] * n, pa.string()),
                                                      "draw": pa.array(np.arange(first, first + n), pa.int64()),
                                                      "shard": pa.array(np.full(n, shard), pa.int64())})

    return spark.range(shards).mapInArrow(run, "key string, draw bigint, shard bigint")


def plan_mix(sized: DataFrame) -> Plan:
    """Plans the mix of ``sized`` (doc_id, source, size).

    One row per source comes to the driver, to settle targets and quotas; a mix has as
    many sources as someone can weigh against each other.
    """
    spark = sized.sparkSession
    keyed = sized.select("doc_id", "size", source_key(F.col("source")).alias("key"))
    size = {r.key: r.size for r in keyed.groupBy("key").agg(F.sum("size").alias("size")).collect()}
    target = {"=" + s if s is not None else "": t
              for s, t in targets({k[1:] if k else None: n for k, n in size.items()}).items()}
    rows = []
    for key, n in size.items():
        passes = int(target[key] // n) if n else 0
        rows.append((key, n, target[key], max(1, -(-n // BLOCK_WORDS)), passes, target[key] - passes * n))
    sources = spark.createDataFrame(rows, "key string, source_size bigint, target double, blocks bigint, "
                                          "passes int, rest double")
    # the last, partial pass: the block and the document within it at which the target is met
    place = F.when(F.col("passes") == 0, _place(0)).otherwise(_place(1))
    block = F.when(F.col("passes") == 0, _block(0)).otherwise(_block(1))
    last_pass = (keyed.join(sources.where("rest > 0"), "key")
                 .select("key", "size", "rest", place.alias("place"), block.alias("block")))
    in_order = Window.partitionBy("key").orderBy("block")
    last = (last_pass.groupBy("key", "rest", "block").agg(F.sum("size").alias("size"))
            .withColumn("so_far", F.sum("size").over(in_order)).where(F.col("so_far") >= F.col("rest"))
            .groupBy("key").agg(F.min_by(F.struct("block", (F.col("rest") - F.col("so_far") + F.col("size")).alias("rest")),
                                         "block").alias("at"))
            .select("key", F.col("at.block").alias("block"), F.col("at.rest").alias("rest")))
    so_far = F.sum("size").over(Window.partitionBy("key").orderBy("place"))
    cut = (last_pass.drop("rest").join(last, ["key", "block"]).withColumn("middle", so_far - F.col("size") / 2)
           .groupBy("key", "block").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("cut")))
    ends = {r.key: (r.block, -1 if r.cut is None else r.cut) for r in cut.collect()}
    rows = [(key, n, t, blocks, passes, *ends.get(key, (-1, -1))) for key, n, t, blocks, passes, _ in rows]
    sources = spark.createDataFrame(rows, "key string, source_size bigint, target double, blocks bigint, "
                                          "passes int, last bigint, cut bigint")
    quotas = {r[0]: r[3] * r[4] + r[5] + 1 for r in rows}
    shards = max(1, round(sum(target.values()) / SHARD_WORDS))
    return Plan(sources, _shard_of_blocks(spark, quotas, shards))


def draws(docs: DataFrame, plan: Plan) -> DataFrame:
    """``docs`` with source_size, target, draw and shard: a row for each time the mix takes a document.

    A document that it doesn't take has one row with a null ``draw``.
    """
    turns = [F.when((F.col("passes") > k) | ((F.col("passes") == k) & (
        (_block(k) < F.col("last")) | ((_block(k) == F.col("last")) & (_place(k) <= F.col("cut"))))),
        k * F.col("blocks") + _block(k)) for k in range(MOST)]
    plain = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", source_key(F.col("source")).alias("key"))
    return (plain.join(plan.sources, "key")
            .select("doc", "key", "source_size", "target", F.explode_outer(F.array_compact(F.array(*turns))).alias("draw"))
            .join(plan.shards, ["key", "draw"], "left").select("doc", "source_size", "target", "draw", "shard"))


def with_size(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` for each row of ``docs``; size is the number of words, 0 without a text."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as the mix takes them, dealt to shards and shuffled in each."""
    plan = plan_mix(written(with_size(docs), "sizes"))
    order = F.xxhash64("doc.doc_id", "draw", F.lit(SEED))
    return (draws(docs, plan).where(F.col("draw").isNotNull()).withColumn("order", order)
            .repartition("shard").sortWithinPartitions("shard", "order").select("doc.*"))


def source_mix(spark, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, against its source's target.

    Rows that repeat a document are reported once.
    """
    sized = written(with_size(spark.read.parquet(f"{sf_dir}/documents.parquet")), "sizes")
    return (draws(sized, plan_mix(sized))
            .groupBy(F.col("doc.doc_id").alias("doc_id"), F.col("doc.size").alias("size"), "source_size", "target")
            .agg((F.col("size") * F.count_distinct("draw")).alias("taken"), F.collect_set("shard").alias("shards")))
