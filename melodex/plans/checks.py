"""Data tests of the model tables: missing keys, repeated keys, unknown references and values.

A repeated key is found by grouping, not by comparing rows, and a table's missing and repeated keys
come from one pass: grouped by its key column, NULL is one more group.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodex.constants import SEARCH_TERMS
from melodex.plans.models import MODEL_TABLES


def _failures(model: str, column: str, counted: DataFrame, tests: dict[str, Column]) -> DataFrame:
    """One row for each test, with the sum of its column over ``counted``, 0 if that is empty."""
    sums = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(t) for t, c in tests.items()])
    return (sums.unpivot([], list(tests), "test", "failures")
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "test", "failures"))


def key_tests(model: str, table: DataFrame) -> DataFrame:
    """The rows of ``table`` without a value in its first column, and the values there that several rows share."""
    column = table.columns[0]
    groups = table.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    missing = F.col(column).isNull()
    return _failures(model, column, groups, {
        "not_null": F.when(missing, F.col("n")), "unique": F.when(~missing & (F.col("n") > 1), 1)})


def model_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failures of each data test on the written model tables, tests without failures included."""
    hits = tables["video_hits_bronze"]
    unknown = hits.join(tables["videos_bronze"].select("video_id"), "video_id", "left_anti")
    one = F.lit(1)
    return reduce(DataFrame.unionByName, [
        *[key_tests(name, tables[name]) for name in MODEL_TABLES],
        _failures("video_hits_bronze", "video_id", unknown, {"relationships": one}),
        _failures("video_hits_bronze", "genre", hits, {
            "accepted_values": F.when(~F.coalesce(F.col("genre").isin(*SEARCH_TERMS), F.lit(False)), one)})])


def _key_tests_sql(model: str, column: str) -> str:
    return f"""
SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS test, count(*) - count({column}) AS failures FROM {model}
UNION ALL
SELECT '{model}', '{column}', 'unique', count(*)
FROM (SELECT {column} FROM {model} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"""


def model_tests_sql(model_sql: Mapping[str, str], first_columns: Mapping[str, str]) -> str:
    """DuckDB SQL of the same result over the tables that ``model_sql`` states."""
    terms = ", ".join(f"'{t}'" for t in SEARCH_TERMS)
    return ("WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in model_sql.items())
            + "\nUNION ALL".join(_key_tests_sql(name, first_columns[name]) for name in model_sql) + f"""
UNION ALL
SELECT 'video_hits_bronze', 'video_id', 'relationships', count(*)
FROM video_hits_bronze WHERE video_id NOT IN (SELECT video_id FROM videos_bronze)
UNION ALL
SELECT 'video_hits_bronze', 'genre', 'accepted_values', count(*) FROM video_hits_bronze WHERE genre NOT IN ({terms})""")
