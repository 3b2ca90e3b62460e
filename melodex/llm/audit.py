"""Filter interaction audit: what each filter removes, in every order in which the filters can run.

Each filter stores one relation: the keys of the rows that fail it.  Semi and anti joins with these
relations split the corpus, one filter after the other, into rows that it removes and rows that
survive it.  A row's class is the set of relations that hold it.  Any prefix of any order removes and
keeps whole classes, so the audit of all orders is a sum over classes, and no text is read again for it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from melodex.llm.storage import written

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = "[#$%&*|]"


def text_failures(text: Column) -> dict[str, Column]:
    """Which filters a text fails by itself: too short, repetitive, shouting, symbols; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < MIN_WORDS,
            "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
            "C": 100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
            "D": text.rlike(SYMBOLS)}


def failing_rows(docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The rows of ``docs`` (doc_id, text, lang) as (key, doc_id, part), and for each filter a stored table of failing keys.

    The texts are read once.  ``key`` digests doc_id and text, so that rows without an id, or that share
    one, are told apart by their text; rows equal in both share all results.
    Filter E is failed by texts that a row with a smaller id has too.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    own = F.filter(F.array(*[F.when(failed, F.lit(name)) for name, failed in text_failures(F.col("text")).items()]),
                   lambda name: name.isNotNull())
    read = written(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), digest.alias("text_digest"), own.alias("failed"))
                   .withColumn("key", F.unhex(F.sha2(F.concat_ws(" ", "doc_id", "text_digest"), 256))), "audited")
    first = read.groupBy("text_digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    copies = read.select("key", "doc_id", "text_digest").join(first, "text_digest").filter("doc_id > first").select("key")
    relations = {name: written(read.filter(F.array_contains("failed", name)).select("key").distinct(), f"failing-{name}")
                 for name in "ABCD"}
    return read.select("key", "doc_id", "part"), relations | {"E": written(copies.distinct(), "failing-E")}


def classes(rows: DataFrame, relations: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` with a column ``in_NAME`` for each relation: whether it holds the row.

    A relation has one column of distinct values, which ``rows`` has too. A null is in none. Each split is stored, since the next reads it twice.
    """
    for name, ids in relations.items():
        rows = written(rows.join(ids, ids.columns, "left_semi").withColumn(f"in_{name}", F.lit(True))
                       .unionByName(rows.join(ids, ids.columns, "left_anti").withColumn(f"in_{name}", F.lit(False))), f"split-{name}")
    return rows


def _steps(spark: SparkSession, filters: Sequence[str]) -> DataFrame:
    """Every step of every order: the order, the number of the step, the place of its filter and the bits of those before it."""
    rows = [("".join(filters[i] for i in order), k + 1, order[k], sum(1 << i for i in order[:k]))
            for order in permutations(range(len(filters))) for k in range(len(filters))]
    return spark.createDataFrame(rows, "filter_order string, step int, filter int, before int")


def audit(rows: DataFrame, failing: Mapping[str, DataFrame], losses: Mapping[str, DataFrame]) -> DataFrame:
    """Per part, order of the filters and step: rows kept, removed, redundant (removed before), failing this filter
    only, removed of each relation in ``losses``, and the step's filter's removals summed over all orders (``shapley``).

    ``rows`` has a column ``part``; every part gets all steps, and an empty table has no parts.
    """
    names = list(failing)
    failed = reduce(Column.__add__, [F.when(F.col(f"in_{name}"), 1 << i).otherwise(0) for i, name in enumerate(names)])
    groups = (classes(rows, failing | losses).groupBy("part", failed.alias("failed"), *[f"in_{loss}" for loss in losses])
              .agg(F.count(F.lit(1)).alias("n")))
    # each class meets each filter, with each set of others before it
    met = (groups.withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))))
           .withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))))
           .withColumn("bit", F.expr("shiftleft(1, filter)")).filter("before & bit = 0"))
    marks = {"kept": "failed & (before | bit) = 0", "removed": "failed & (before | bit) = bit",
             "redundant": "failed & bit != 0 AND failed & before != 0", "unique_fails": "failed = bit"}
    marks |= {f"{loss}_lost": f"failed & (before | bit) = bit AND in_{loss}" for loss in losses}
    sums = met.groupBy("part", "filter", "before").agg(
        *[F.sum(F.when(F.expr(mark), F.col("n")).otherwise(0)).alias(name) for name, mark in marks.items()])
    return sums.join(_steps(rows.sparkSession, names), ["filter", "before"]).select(
        "part", "filter_order", "step", *marks, F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audits five text filters over all documents, by language, with the good and toxic documents that each step loses."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows, failing = failing_rows(docs)
    return audit(rows, failing, {"good": labels.filter("quality = 1").select("doc_id").distinct(),
                                 "toxic": labels.filter("toxic = 1").select("doc_id").distinct()})
