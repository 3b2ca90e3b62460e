"""Reading the stored snapshots and the landing table with declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from melodex import schemas


def table_path(root: str, name: str) -> str:
    """Path of a stored table: one parquet table per name under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def is_missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType, missing_ok: bool = False) -> DataFrame:
    """Parquet scan with a declared schema.

    With ``missing_ok`` a missing path is an empty table; every other failure
    (unreadable files, wrong types) still raises, so a broken snapshot never
    looks empty.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
        return df.select([f.name for f in schema.fields])
    except AnalysisException as err:
        if missing_ok and is_missing(err):
            return spark.createDataFrame([], schema)
        raise


def read_table(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> DataFrame:
    """One of the stored tables (``schemas.BY_NAME``) under ``root``."""
    return read_parquet(spark, table_path(root, name), schemas.BY_NAME[name], missing_ok)


def read_sources(spark: SparkSession, root: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """Several stored tables by name; any missing one raises."""
    return {n: read_table(spark, root, n) for n in names}
