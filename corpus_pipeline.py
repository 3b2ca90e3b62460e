"""Prepares a text corpus for training: bad texts, repeated lines and near-copies go, sources are mixed and encoded.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the stored tables. What a stage returns is written as Parquet and read again
as the next one's documents, so a lost executor or a stop costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.llm import bpe, lines, mixing, quality, simhash
from melodex.llm.storage import written


def drop_bad_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are too short or repeat themselves too much."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that an earlier line resembles, and documents of nothing else."""
    return lines.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-copies."""
    return simhash.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents, some of them twice, so that each source gets its weight."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and their number, for every document of the mix, and a digest of the bytes that the ids decode to."""
    ranks = bpe.read_ranks(bpe.rank_file())
    encoded = written(bpe.encode(docs, ranks), "token-ids")  # so that no task holds the Python processes of both steps
    return bpe.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", drop_bad_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
