"""Intermediate tables of the text operators, in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from melodex.session import work_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for this run under the shared folder; nothing is created there yet."""
    return f"{work_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Frees the shuffle files of each write as it ends: the stored table takes their place."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _stored(df: DataFrame, path: str) -> DataFrame:
    with _shuffles_dropped(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, stored, and read back: a lost executor costs no recomputation of what led here."""
    return _stored(df, new_folder(df.sparkSession, name))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``written`` whose tables are removed at the end of the block.

    Whatever reads them must have been computed by then.
    """
    folders = []

    def store(df: DataFrame, name: str) -> DataFrame:
        folders.append(new_folder(spark, name))
        return _stored(df, folders[-1])

    try:
        yield store
    finally:
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def written_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """As ``written``, in buckets by ``key``: grouping by it or joining on it later doesn't shuffle these rows again."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    table = f"{name}_{path[-32:]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _shuffles_dropped(spark):
        df.write.option("compression", "zstd").option("path", path).bucketBy(buckets, key).saveAsTable(table)
    return spark.table(table)
