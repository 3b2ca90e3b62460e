"""Ranked lexical search: an automaton of all query terms reads the texts, so no index of them is needed.

Every term of the items stands in one Aho-Corasick automaton, guarded by a space on either
side.  A task brings its texts into the same form, letters and digits in lower case and one space for
anything else, and gets every occurrence of every term from one pass over the characters.  The first
scan counts documents and terms, the second scores each document for all items at once and keeps the
best of each item.  Items come in blocks, so that the automaton stays small however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from melodex.llm.packing import ragged
from melodex.llm.storage import written
from melodex.llm.words import binary

TOP = 50
#: Item terms that one automaton holds, about. With their text they take some ten MB in each task.
TERMS_AT_ONCE = 100_000
#: Scores that a task computes at a time.
SCORES_AT_ONCE = 2_000_000
#: Parts into which an item's candidates are first divided, for the last choice between them.
SLOTS = 64

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = range(ord("A"), ord("Z") + 1)
#: ASCII letters and digits, in lower case, and the bytes of all other characters; a space for the rest.
_PLAIN = bytes(b + 32 if b in _CAPITALS else b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256))


def item_terms(items: DataFrame) -> DataFrame:
    """Distinct (item_id, term) of ``items`` (item_id, text); rows with one item_id make one item."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return items.select("item_id", F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term")).distinct()


def _plain(text: bytes) -> str:
    """The text between spaces, one character for each byte: the automaton takes strings only."""
    return (b" " + text.translate(_PLAIN) + b" ").decode("latin-1")


def _automaton(terms: list[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for k, term in enumerate(terms):
        found.add_word(f" {term} ".encode().decode("latin-1"), k)
    found.make_automaton()
    return found


def _n_terms(text: str) -> int:
    space = np.frombuffer(text.encode("latin-1"), np.uint8) == 32
    return int(np.count_nonzero(space[:-1] & ~space[1:]))


def _occurrences(automaton: ahocorasick.Automaton, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The terms in a text, and how often each occurs."""
    return np.unique(np.fromiter(map(itemgetter(1), automaton.iter(text)), np.int64), return_counts=True)


def term_statistics(docs: DataFrame, terms: list[str]) -> DataFrame:
    """(term, n): for each number of a term, the documents that hold it; under -1 all documents with terms, under -2 their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, df, total = _automaton(terms), np.zeros(len(terms), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for raw in binary(batch.column(0)):
                text = _plain(raw.as_py())
                n = _n_terms(text)
                total += (n > 0, n)
                df[_occurrences(automaton, text)[0]] += 1
        held = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([held, [-1, -2]])), pa.array(np.concatenate([df[held], total]))],
                                         ["term", "n"])

    return docs.select("text").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


class _Best:
    """The best documents of each item so far: more than ``top`` only until the next ``trim``."""

    def __init__(self, items: int, top: int):
        self.top, self.least, self.held, self.size = top, np.ones(items, np.int64), [], 0

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        self.held.append(np.stack([item, docs[row], scores[row, item]]))
        self.size += len(row)
        if self.size > 4 * self.top * len(self.least):
            self.trim()

    def trim(self) -> np.ndarray:
        item, doc, score = np.concatenate(self.held, axis=1) if self.held else np.zeros((3, 0), np.int64)
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        starts = np.flatnonzero(np.append(True, item[1:] != item[:-1])) if len(item) else np.zeros(0, np.int64)
        rank = np.arange(len(item)) - np.repeat(starts, np.diff(starts, append=len(item)))
        last = rank == self.top - 1
        self.least[item[last]] = score[last]
        kept = np.stack([item, doc, score])[:, rank < self.top]
        self.held, self.size = [kept], kept.shape[1]
        return kept


def _ranked_block(docs: DataFrame, pairs: list, top: int, kind: str) -> DataFrame:
    """(item, doc_id, score): the best documents that each task found for each item of a block."""
    terms = sorted({p.term for p in pairs})
    ids = sorted({p.item_id for p in pairs}, key=lambda i: (i is not None, i))
    number, place = {t: k for k, t in enumerate(terms)}, {i: k for k, i in enumerate(ids)}
    by_term = np.array(sorted((number[p.term], place[p.item_id]) for p in pairs), np.int64).reshape(-1, 2)
    first = np.searchsorted(by_term[:, 0], np.arange(len(terms) + 1))

    found = {r.term: r.n for r in term_statistics(docs, terms).collect()}
    n_docs, n_all = found.get(-1, 0), max(found.get(-2, 0), 1)
    df = np.array([found.get(k, 0) for k in range(len(terms))])
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    step = max(1, SCORES_AT_ONCE // max(len(ids), 1))

    def scores(automaton: ahocorasick.Automaton, texts: list[str]) -> np.ndarray:
        hits = [_occurrences(automaton, t) for t in texts]
        row = np.repeat(np.arange(len(texts)), [len(t) for t, _ in hits])
        term, tf = (np.concatenate([h[k] for h in hits]) for k in (0, 1))
        length = np.array([50 + 50 * _n_terms(t) * n_docs // n_all for t in texts], np.int64)
        value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[row]))
        size = first[term + 1] - first[term]
        item = by_term[ragged(first[term], size), 1]
        at = np.repeat(row, size) * len(ids) + item
        # sums of doubles: exact below 2**53, which takes over 300,000 terms in one item
        sums = np.bincount(at, np.repeat(value, size), len(texts) * len(ids))
        return sums.astype(np.int64).reshape(len(texts), len(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, best = _automaton(terms), _Best(len(ids), top)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                texts = [_plain(x.as_py()) for x in binary(part.column(1))]
                best.add(part.column(0).to_numpy(zero_copy_only=False), scores(automaton, texts))
        yield pa.RecordBatch.from_arrays(list(map(pa.array, best.trim())), ["item", "doc_id", "score"])

    found = (docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), "text")
             .mapInArrow(run, "item bigint, doc_id bigint, score bigint"))
    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"item bigint, item_id {kind}")
    return found.join(names, "item").drop("item")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Only scores above 0 count, and equal ones go by doc_id.  Null and empty texts match nothing.  Documents
    without an id count in the statistics but aren't returned; rows that repeat an id are ranked each.
    An item without terms, or with terms that no document holds, has no rows.
    """
    pairs = written(item_terms(items), "item-terms")
    blocks = pairs.count() // TERMS_AT_ONCE + 1
    kind = items.schema["item_id"].dataType.simpleString()
    ranked = docs.sparkSession.createDataFrame([], f"item_id {kind}, doc_id bigint, score bigint")
    for k in range(blocks):
        block = pairs.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()
        if block:
            ranked = ranked.unionByName(_ranked_block(docs, block, top, kind))
    for group in (["item_id", F.pmod("doc_id", F.lit(SLOTS))], ["item_id"]):
        best_first = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
        ranked = ranked.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Finds the documents that come closest to each benchmark item, for contamination checks."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
