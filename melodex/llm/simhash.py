"""SimHash near-duplicates: every pair of fingerprints within a few differing bits, found exactly.

Distinct fingerprints are laid out in tiles of bounded size. All fingerprints of a
tile have the same bit counts in each quarter. Two fingerprints differ in at least as
many bits as the bit counts of their quarters differ in total, so only tiles whose
counts lie within the radius are compared, bit by bit, with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from melodex.llm.storage import written
from melodex.llm.words import binary
from melodex.operators.components import component_roots

#: Words in a shingle, and differing bits at which two fingerprints still link.
SHINGLE = 3
RADIUS = 2
SEED = 42
#: Fingerprints in a tile at most.
TILE = 4096
#: Shingles whose bits are counted at once.
CHUNK = 1 << 15
QUARTERS = 4


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    start = [0, *accumulate(len(w) + 1 for w in words)]
    n = max(len(words) - shingle + 1, 1)
    k = min(shingle, len(words))
    ones = np.zeros(64, np.int64)
    for first in range(0, n, CHUNK):
        last = min(first + CHUNK, n)
        hashes = np.array([xxh64_intdigest(joined[a:b - 1], SEED)
                           for a, b in zip(start[first:last], start[first + k:last + k])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) for every row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle) for t in binary(batch.column(1)).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                                         "fingerprint bigint")


def _profile(fp: Column) -> Column:
    """Bit counts of the four quarters, five bits for each."""
    counts = [F.bit_count(F.shiftrightunsigned(fp, 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(QUARTERS)]
    return sum((c * 32**k for k, c in enumerate(counts)), F.lit(0))


def _steps(radius: int) -> list[int]:
    """Differences between the profiles of tiles to compare, one of each pair of opposite signs."""
    near = [d for d in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, d)) <= radius]
    return [sum(x * 32**k for k, x in enumerate(d)) for d in near if d >= (0,) * QUARTERS]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts rows sorted by profile into tiles of one profile each and at most ``TILE`` rows."""
    for batch in batches:
        profile, fp, node = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
        cuts = np.union1d(np.flatnonzero(np.diff(profile)) + 1, np.arange(0, len(profile), TILE))
        ends = np.append(cuts[1:], len(profile))
        yield pa.RecordBatch.from_pydict({
            "profile": pa.array(profile[cuts], pa.int32()), "least": pa.array(fp[cuts], pa.int64()),
            "fps": pa.array([fp[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            "nodes": pa.array([node[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())})


def links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``src, dst``: the nodes of every two rows of ``distinct`` (fingerprint, node) within ``radius`` bits.

    Fingerprints occur once each; nodes are longs. A fingerprint has a bounded number
    of neighbours, so the links grow with the rows and not with their square.
    """
    tiles = written(distinct.select(_profile(F.col("fingerprint")).alias("profile"), "fingerprint", "node")
                    .repartitionByRange("profile", "fingerprint").sortWithinPartitions("profile", "fingerprint")
                    .mapInArrow(_tiles, "profile int, least bigint, fps binary, nodes binary"), "tiles")
    left = tiles.select(F.col("least").alias("least_a"), F.col("fps").alias("fps_a"), F.col("nodes").alias("nodes_a"),
                        F.explode(F.array(*map(F.lit, _steps(radius)))).alias("step"),
                        (F.col("profile") + F.col("step")).alias("profile"))
    pairs = (left.join(tiles, "profile").where((F.col("step") != 0) | (F.col("least_a") <= F.col("least")))
             .select("fps_a", "nodes_a", "fps", "nodes"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for row in zip(*(c for c in batch.columns)):
                a, node_a, b, node_b = (np.frombuffer(x.as_buffer(), np.uint64) for x in row)
                for k in range(0, len(a), 256):
                    i, j = np.nonzero(np.bitwise_count(a[k:k + 256, None] ^ b) <= radius)
                    src.append(node_a[i + k])
                    dst.append(node_b[j])
            found = np.concatenate(src), np.concatenate(dst)
            other = found[0] != found[1]
            yield pa.RecordBatch.from_arrays([pa.array(x[other].view(np.int64)) for x in found], ["src", "dst"])

    return pairs.mapInArrow(compare, "src bigint, dst bigint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its fingerprint and the smallest doc_id that links lead to.

    Texts without words, null ones included, share fingerprint zero and link like any
    others. Copies of a text are reduced to one fingerprint before anything is
    compared, so a group of copies costs no more than one text.
    """
    marks = written(fingerprints(docs, shingle), "fingerprints")
    distinct = written(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).dropna(), "distinct")
    roots = component_roots(links(distinct, radius))
    groups = (distinct.join(roots, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (marks.join(groups, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the one with the smallest doc_id stays.

    Rows that repeat a doc_id are one document, of which the smallest text stays. Rows
    without a doc_id are told apart by their texts and come after all others of their group.
    """
    names = [f"c{k}" for k in range(len(docs.columns))]  # none clashes with the columns added here, whatever they are called
    doc_id, text = (F.col(names[docs.columns.index(c)]) for c in ("doc_id", "text"))
    by_text = F.xxhash64(text).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    named = docs.toDF(*names).withColumn("document", F.coalesce(doc_id.cast("long"), by_text))
    first = (near_duplicates(named.select(F.col("document").alias("doc_id"), text.alias("text")))
             .where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("document")).distinct())
    nth = F.row_number().over(Window.partitionBy("document").orderBy(text))
    return (named.join(first, "document", "left_semi").withColumn("nth", nth).where("nth = 1")
            .select(names).toDF(*docs.columns))


def near_duplicate_groups(spark, sf_dir: str) -> DataFrame:
    """Groups of documents whose texts are copies of each other, or nearly so."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
