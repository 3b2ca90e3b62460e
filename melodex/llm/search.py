"""Exact top-k search by inner product, with the k-th score of every query found through histograms.

Vectors are stored in blocks, and every block of queries meets every block of
candidates once per pass. The first passes count scores in bins and narrow each
query's range down to its exact k-th score; the last returns what reaches it. A block
never passes on more than its own best k bins or rows of a query, so many equal
vectors cost no more than different ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from melodex.llm.storage import written

K = 10
#: Vectors in a block, and blocks of one side that share a cell of the grid.
BLOCK = 1024
CELL = 16
#: Bits of a score that one pass settles.
BITS = 12
#: Components are multiplied by this and rounded down.
SCALE = 1024
LOWEST = np.iinfo(np.int64).min


def blocks(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Blocks of ``vectors`` (vec_id, embedding) as whole numbers: one row for at most ``BLOCK`` vectors of one length.

    Vectors that are null or hold a null, infinite or undefined component are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                if vec_id is None or not vector.is_valid or vector.values.null_count:
                    continue
                x = np.floor(vector.values.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
                if np.isfinite(x).all():
                    by_length.setdefault(len(x), []).append((vec_id, x))
            for length, rows in by_length.items():
                for k in range(0, len(rows), BLOCK):
                    ids, x = zip(*rows[k:k + BLOCK])
                    x = np.stack(x)
                    norm = math.sqrt((x * x).sum(1).max(initial=0))
                    yield pa.RecordBatch.from_pydict({
                        "first": pa.array([ids[0]], pa.int64()), "length": pa.array([length], pa.int32()),
                        "norm": [norm], "ids": pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                        "cells": pa.array([x.tobytes()], pa.binary())})

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
        run, "first bigint, length int, norm double, ids binary, cells binary")


def _scores(query: np.ndarray, candidate: np.ndarray) -> np.ndarray:
    """Inner products as longs; a shorter vector counts as padded with zeros."""
    n = min(query.shape[1], candidate.shape[1])
    a, b = query[:, :n], candidate[:, :n]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * n < 2**53:  # then floating point is exact
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


Visit = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], dict[str, np.ndarray]]


def _meet(queries: DataFrame, candidates: DataFrame, visit: Visit, schema: str) -> DataFrame:
    """Calls ``visit(scores, query ids, candidate ids, floors)`` for every block of queries and of candidates.

    Blocks of both sides are dealt over a grid: each goes to every cell of its row or
    column, so that a cell holds about ``CELL`` blocks of either side at any scale.
    """
    rows, columns = (max(1, -(-side.count() // CELL)) for side in (queries, candidates))
    deal = lambda n: F.pmod(F.xxhash64("first", "length"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    q = queries.select("length", "ids", "cells", "floors", deal(rows).alias("row"), every(columns).alias("column"))
    c = candidates.select(F.col("length").alias("c_length"), F.col("ids").alias("c_ids"), F.col("cells").alias("c_cells"),
                          deal(columns).alias("column"), every(rows).alias("row"))
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                length, c_length = batch.column(0)[r].as_py(), batch.column(4)[r].as_py()
                ids, floors, c_ids = (np.frombuffer(batch.column(k)[r].as_buffer(), np.int64) for k in (1, 3, 5))
                cells, c_cells = (np.frombuffer(batch.column(k)[r].as_buffer(), np.float64) for k in (2, 6))
                scores = _scores(cells.reshape(len(ids), length), c_cells.reshape(len(c_ids), c_length))
                scores[ids[:, None] == c_ids] = LOWEST
                found = visit(scores, ids, c_ids, floors)
                yield pa.RecordBatch.from_arrays([pa.array(found[n]) for n in names], names)

    joined = q.join(c, ["row", "column"]).select("length", "ids", "cells", "floors", "c_length", "c_ids", "c_cells")
    return joined.mapInArrow(run, schema)


def _count_bins(shift: int, k: int) -> Visit:
    """Counts each query's scores by bin of ``2**shift``, within ``2**BITS`` bins from its floor; only its best k bins."""
    def visit(scores: np.ndarray, ids: np.ndarray, c_ids: np.ndarray, floors: np.ndarray) -> dict[str, np.ndarray]:
        bins = np.where(scores == LOWEST, -1, (scores - floors[:, None]) >> shift)
        bins = np.clip(bins, -1, 1 << BITS)  # at 2**BITS: above the range
        least = np.partition(bins, -k, axis=1)[:, -k, None] if bins.shape[1] > k else -1
        row, at = np.nonzero((bins >= 0) & (bins >= least))
        pair, n = np.unique(row * (2 << BITS) + bins[row, at], return_counts=True)
        return {"query_id": ids[pair // (2 << BITS)], "bin": pair % (2 << BITS), "n": n}

    return visit


def _best(k: int) -> Visit:
    """The scores that reach their query's floor, at most k of a block: the highest, ties by smaller id."""
    def visit(scores: np.ndarray, ids: np.ndarray, c_ids: np.ndarray, floors: np.ndarray) -> dict[str, np.ndarray]:
        row, at = np.nonzero((scores >= floors[:, None]) & (scores > LOWEST))
        found = scores[row, at]
        order = np.lexsort((c_ids[at], -found, row))
        row, at, found = row[order], at[order], found[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        return {"query_id": ids[row[keep]], "vec_id": c_ids[at[keep]], "score": found[keep]}

    return visit


def _with_floors(queries: DataFrame, floors: DataFrame | None, start: int) -> DataFrame:
    """Query blocks with the lowest score that still matters for each of their queries, in the order of their ids."""
    if floors is None:
        fill = F.udf(lambda ids: np.full(len(ids) // 8, start, np.int64).tobytes(), "binary")
        return queries.withColumn("floors", fill("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for ids, known in zip(batch.column("ids"), batch.column("known")):
                low = {x["query_id"]: x["floor"] for x in known.as_py() or ()}
                out.append(np.array([low.get(i, start) for i in np.frombuffer(ids.as_buffer(), np.int64).tolist()],
                                    np.int64).tobytes())
            yield batch.drop_columns(["known"]).append_column("floors", pa.array(out, pa.binary()))

    by_block = floors.groupBy("first", "length").agg(F.collect_list(F.struct("query_id", "floor")).alias("known"))
    joined = queries.join(by_block, ["first", "length"], "left").select(*queries.columns, "known")
    return joined.mapInArrow(run, T.StructType([*queries.schema.fields, T.StructField("floors", T.BinaryType())]))


def top_k(vectors: DataFrame, is_query: Column, k: int = K, scale: int = SCALE) -> DataFrame:
    """The k best other vectors for every vector that ``is_query`` picks: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding. Equal scores are ranked by smaller vec_id; a
    query with fewer than k candidates gets them all. Rows with the query's own vec_id
    aren't its candidates. Vectors with null or non-finite components take no part.
    """
    candidates = written(blocks(vectors, scale), "candidates")
    queries = written(blocks(vectors.where(is_query).dropDuplicates(["vec_id"]), scale), "queries")
    largest = [side.agg(F.max("norm")).first()[0] or 0.0 for side in (queries, candidates)]
    reach = int(largest[0] * largest[1]) + 2  # no score lies beyond, by the Cauchy-Schwarz inequality
    width = (2 * reach).bit_length()
    member = F.udf(lambda ids: np.frombuffer(ids, np.int64).tolist(), "array<bigint>")
    home = queries.select("first", "length", F.explode(member("ids")).alias("query_id"))
    floors, shift = None, width
    while shift > 0:
        shift = max(0, shift - BITS)
        counts = _meet(_with_floors(queries, floors, -reach), candidates, _count_bins(shift, k),
                       "query_id bigint, bin bigint, n bigint").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        reached = (counts.withColumn("so_far", F.sum("n").over(down)).groupBy("query_id")
                   .agg(F.coalesce(F.max(F.when(F.col("so_far") >= k, F.col("bin"))), F.min("bin")).alias("bin")))
        before = home.withColumn("before", F.lit(-reach)) if floors is None else floors.withColumnRenamed("floor", "before")
        floors = written(before.join(reached, "query_id").select(
            "first", "length", "query_id", (F.col("before") + F.col("bin") * (1 << shift)).alias("floor")), "floors")
    found = _meet(_with_floors(queries, floors, -reach), candidates, _best(k),
                  "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding, for measuring approximate indexes against."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_k(vectors, F.col("vec_id") % 100 == 0)
