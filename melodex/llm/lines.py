"""Line dedup: removes every line that an earlier line of the corpus resembles, by an exact set-similarity join.

Lines are sets of words, ordered from rare to frequent words. A word that only one of two
sets has parts few of the neighbours in that order, so two sets of sufficient Jaccard
similarity have two neighbouring words in common, and not far from the beginning. Joining on such neighbours
finds all candidates; the sizes and parity sketches rule out nearly all that aren't similar,
and the rest are compared word by word. Equal lines count once. Lines that merely share a
word never meet, however frequent it is.

A line goes as soon as one earlier line resembles it. So each is first compared with the
earliest line that has the same neighbours, and only those that this leaves open take part
in the full join as later lines: thousands of copies of a line don't make millions of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from melodex.llm.storage import scratch, written
from melodex.llm.words import SPACES, binary, hashed_words, mix

SIMILARITY = Fraction(4, 5)
#: Words that make up at least this share of all words are ordered by frequency, rarer ones
#: before them by hash. No more than its inverse, a million, can be that frequent.
FREQUENT = 1e-6
#: Words counted in a task before it passes on their sums.
COUNTED = 1_000_000
#: 64-bit parts of a parity sketch: each word flips one bit, so sets differ in at least as many words as their sketches in bits.
SKETCH = 4
#: Neighbouring words are dealt into so many parts, searched one after the other, so that their shuffle files needn't all be there at once.
PARTS = 2
#: Rows of a batch whose texts are held as Python objects at a time.
ROWS = 1000


def _parted(size: np.ndarray) -> np.ndarray:
    """How many neighbours of a set of this size a similar set can lack at most.

    A word that the other set lacks parts two neighbours, one that it has besides parts one,
    and similar sets differ in few words: ``lacking + SIMILARITY * besides <= (1 - SIMILARITY) * size``.
    """
    up, down = SIMILARITY.numerator, SIMILARITY.denominator
    lacking, rest = np.divmod((down - up) * size, down)
    return 2 * lacking + rest // up


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """``doc_id`` and lower-cased texts, ``ROWS`` at a time."""
    for batch in batches:
        for k in range(0, batch.num_rows, ROWS):
            part = batch.slice(k, ROWS)
            yield part.column(0), [t.lower() for t in binary(part.column(1)).to_pylist()]


def _line_words(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For pieces of the texts: text and line number of each line with words; line and hash of each word."""
    for first, last, w in hashed_words(texts):
        if not len(w.hash):
            continue
        breaks = np.cumsum(w.data == 10, dtype=np.int64)  # each text begins after a line feed of its own
        line = breaks[w.start]
        new = np.append(True, line[1:] != line[:-1])
        begins = np.cumsum([1] + [len(t) + 1 for t in texts[first:last - 1]])
        yield w.text[new], line[new] - breaks[begins[w.text[new] - first] - 1], np.cumsum(new) - 1, w.hash


def _identities(line: np.ndarray, word: np.ndarray) -> list[pa.Array]:
    """Two hashes of each line's words in their order."""
    start = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
    place = (np.arange(len(word)) - start[line] + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return [pa.array(np.add.reduceat(mix((word ^ np.uint64(salt)) + place), start).view(np.int64)) for salt in (0, 0xA5A5A5A5)]


def scan(docs: DataFrame) -> DataFrame:
    """One reading of the texts for two kinds of rows: ``doc_id, line, a, b`` for lines with words; ``word, n`` for word counts.

    ``a`` and ``b`` together identify a line's words. A word's counts come in several rows;
    where a task meets it once only among ``COUNTED`` words, it is too rare to matter and left out.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("word", pa.int64()), ("n", pa.int64())])

    def rows(**columns: pa.Array) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counts() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return rows(word=pa.array(words[n > 1].view(np.int64)), n=pa.array(n[n > 1].astype(np.int64)))

        for doc_id, texts in _texts(batches):
            for text, number, line, word in _line_words(texts):
                a, b = _identities(line, word)
                yield rows(doc_id=doc_id.take(pa.array(text)), line=pa.array(number.astype(np.int32)), a=a, b=b)
                held.append(word)
                size += len(word)
                if size >= COUNTED:
                    yield counts()
                    held, size = [], 0
        if size:
            yield counts()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, line int, a bigint, b bigint, word bigint, n bigint")


def frequent_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the frequent words, sorted, and the rank of each from 1, the rarest; from rows of ``word, n``."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= max(1.0, FREQUENT * total)).toArrow()
    words, n = found.column("word").to_numpy().view(np.uint64), found.column("n").to_numpy()
    rank = np.empty(len(words), np.int64)
    rank[np.lexsort((words, n))] = np.arange(1, len(words) + 1)
    order = np.argsort(words)
    return words[order], rank[order]


def line_sets(docs: DataFrame, order: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Each line with words as a set: its identity as in ``scan``, size, parity sketch and first neighbours by ``order`` (``frequent_words``)."""
    schema = "doc_id bigint, line int, a bigint, b bigint, size int, sketch array<bigint>, neighbours array<bigint>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, texts in _texts(batches):
            for text, number, line, word in _line_words(texts):
                columns = [doc_id.take(pa.array(text)), pa.array(number.astype(np.int32)), *_identities(line, word)]
                at = np.minimum(np.searchsorted(order[0], word), len(order[0]) - 1)
                rank = np.where(order[0][at] == word, order[1][at], 0) if len(order[0]) else np.zeros(len(word), np.int64)
                sort = np.lexsort((word, line * (1 << 21) + rank))
                line, word = line[sort], word[sort]
                once = np.append(True, (word[1:] != word[:-1]) | (line[1:] != line[:-1]))
                line, word = line[once], word[once]
                start = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
                size = np.diff(np.append(start, len(word)))
                bit, part = np.uint64(1) << (word >> np.uint64(58)), (word >> np.uint64(50)) % np.uint64(SKETCH)
                sketch = np.stack([np.bitwise_xor.reduceat(np.where(part == k, bit, np.uint64(0)), start) for k in range(SKETCH)], axis=1)
                n = np.minimum(_parted(size) + 1, size - 1)
                first = np.flatnonzero(np.arange(len(word)) - start[line] < n[line])
                neighbours = mix(word[first]) + word[first + 1]
                columns += [pa.array(size.astype(np.int32)),
                            pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * SKETCH, pa.int32()), pa.array(sketch.ravel().view(np.int64))),
                            pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), pa.array(neighbours.view(np.int64)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "a", "b", "size", "sketch", "neighbours"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _may_be_similar(x: str, y: str) -> Column:
    """Whether sizes and sketches of two sets, in columns with these prefixes, allow for enough common words."""
    size_x, size_y = F.col(f"{x}size"), F.col(f"{y}size")
    share = SIMILARITY / (1 + SIMILARITY)
    needed = F.ceil((size_x + size_y) * share.numerator / F.lit(share.denominator) - 1e-9)
    differ = reduce(Column.__add__, [F.bit_count(F.col(f"{x}sketch")[k].bitwiseXOR(F.col(f"{y}sketch")[k])) for k in range(SKETCH)])
    return ((F.least(size_x, size_y) * SIMILARITY.denominator >= F.greatest(size_x, size_y) * SIMILARITY.numerator)
            & (differ <= size_x + size_y - 2 * needed))


def neighbour_groups(sets: DataFrame, part: int) -> DataFrame:
    """``neighbours, first, earliest, n``: lines with neighbours that an earlier line has too, the earliest of these lines and their number.

    Only neighbours of one of the ``PARTS``.
    """
    alike = Window.partitionBy("neighbours")
    return (sets.select(F.explode("neighbours").alias("neighbours"), "first").where(F.pmod("neighbours", F.lit(PARTS)) == part)
            .select("neighbours", "first", F.min("first").over(alike).alias("earliest"), F.count("*").over(alike).alias("n"))
            .where("earliest < first"))


def likely_copies(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``earlier, later``: each line of the ``groups`` with the earliest ones, unless size or sketch rule it out."""
    pairs = groups.select(F.col("earliest").alias("earlier"), F.col("first").alias("later")).distinct()
    side = lambda k: sets.select(F.col("first").alias(k), F.col("size").alias(f"{k}_size"), F.col("sketch").alias(f"{k}_sketch"))
    return (pairs.join(side("earlier"), "earlier").join(side("later"), "later")
            .where(_may_be_similar("earlier_", "later_")).select("earlier", "later").distinct())


def candidates(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``earlier, later``: all other pairs within the ``groups`` that may be similar, the later one being ``open`` in ``sets``."""
    lines = (groups.where("n > 2").select("neighbours", "first")
             .join(sets.select("first", "size", "sketch", "open"), "first"))
    x, y = lines.alias("x"), lines.alias("y")
    return (x.join(y, F.col("x.neighbours") == F.col("y.neighbours"))
            .where(F.col("y.open") & (F.col("x.first") < F.col("y.first")) & _may_be_similar("x.", "y."))
            .select(F.col("x.first").alias("earlier"), F.col("y.first").alias("later")).distinct())


def _words_of(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``first, words``: hashes of the distinct words of given lines (first: doc_id and line), read again from the texts."""
    wanted = lines.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_set("first.line").alias("lines"))
    some = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, lines in zip(batch.column(0).to_pylist(), binary(batch.column(1)).to_pylist(), batch.column(2).to_pylist()):
                found = text.lower().split(b"\n")
                lines = [k for k in lines if k < len(found)]  # another row of this doc_id may have more
                words = [[xxh3_64_intdigest(w) - (1 << 63) for w in set(found[k].split())] for k in lines]
                yield pa.RecordBatch.from_arrays([pa.array([doc_id] * len(lines), pa.int64()), pa.array(lines, pa.int32()),
                                                  pa.array(words, pa.list_(pa.int64()))], ["doc_id", "line", "words"])

    return (some.mapInArrow(run, "doc_id bigint, line int, words array<bigint>")
            .select(F.struct("doc_id", "line").alias("first"), "words"))


def _similar(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``first``: the later lines of those ``pairs`` (earlier, later) whose Jaccard similarity reaches ``SIMILARITY``."""
    with scratch(docs.sparkSession) as store:
        pairs = store(pairs, "pairs")
        lines = pairs.select(F.explode(F.array("earlier", "later")).alias("first")).distinct()
        words = store(_words_of(docs, lines), "line-words")
        of = lambda k: words.select(F.col("first").alias(k), F.col("words").alias(f"words_{k}"))
        shared = F.size(F.array_intersect("words_earlier", "words_later"))
        union = F.size("words_earlier") + F.size("words_later") - shared
        return written(pairs.join(of("earlier"), "earlier").join(of("later"), "later")
                       .where(shared * SIMILARITY.denominator >= union * SIMILARITY.numerator)
                       .select(F.col("later").alias("first")).distinct(), "copies")


def copied_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``first``: the first lines of those ``sets`` that an earlier line resembles."""
    with scratch(docs.sparkSession) as store:
        groups = reduce(DataFrame.union, [store(neighbour_groups(sets, k), "neighbours") for k in range(PARTS)])
        copies = _similar(docs, likely_copies(sets, groups))
        left = sets.join(copies.withColumn("copied", F.lit(True)), "first", "left").withColumn("open", F.col("copied").isNull())
        return copies.union(_similar(docs, candidates(left, groups)))


def later_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, lines``: the numbers, from 0, of the lines to remove from each document that has any.

    A line goes if an earlier one, by doc_id and then by line, has a similar set of words,
    upper and lower case A-Z being equal; whether that one is removed itself doesn't
    matter. Lines without words never go. Documents without a doc_id are left as they are,
    and their lines aren't earlier ones for others. Rows that repeat a doc_id are versions of one
    document: a line number goes from all of them if it goes from one.
    """
    docs = docs.where("doc_id is not null")
    read = written(scan(docs), "lines")
    order = frequent_words(read.where("word is not null").select("word", "n"))
    sets = written(line_sets(docs, order).groupBy("a", "b")
                   .agg(F.min(F.struct("doc_id", "line", "size", "sketch", "neighbours")).alias("least"))
                   .select("a", "b", F.struct("least.doc_id", "least.line").alias("first"),
                           "least.size", "least.sketch", "least.neighbours"), "sets")
    copied = copied_sets(docs, sets).withColumn("copied", F.lit(True))
    known = sets.select("a", "b", "first").join(copied, "first", "left")
    return (read.where("a is not null").select("doc_id", "line", "a", "b").join(known, ["a", "b"])
            .where(F.col("copied").isNotNull() | (F.col("first") < F.struct("doc_id", "line")))
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that earlier lines resemble; texts of nothing else go, and ``n_chars`` is counted anew."""
    text, lines = docs.columns.index("text"), len(docs.columns)
    names = [f"c{k}" for k in range(lines)]  # whatever the columns are called, none clashes with those of the copies
    joined = docs.toDF(*names).join(later_copies(docs), F.col(names[docs.columns.index("doc_id")]) == F.col("doc_id"), "left").select(*names, "lines")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary(batch.column(text)).to_pylist()
            keep = np.ones(len(texts), bool)
            for k, gone in enumerate(batch.column(lines).to_pylist()):
                if gone:
                    gone = set(gone)
                    left = [x for n, x in enumerate(texts[k].split(b"\n")) if n not in gone]
                    texts[k], keep[k] = b"\n".join(left), any(x.strip(SPACES) for x in left)
            kind = batch.schema.field(text)
            changed = pa.array(texts, pa.large_binary()).cast(pa.binary()).cast(kind.type)
            changed = pc.if_else(batch.column(text).is_null(), batch.column(text), changed)
            yield batch.set_column(text, kind, changed).drop_columns(["lines"]).rename_columns(columns).filter(pa.array(keep))

    columns = docs.columns
    cleaned = joined.mapInArrow(run, T.StructType(docs.schema.fields))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def repeated_lines(spark, sf_dir: str) -> DataFrame:
    """Which lines of each document repeat an earlier line of the corpus, exactly or nearly."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    n_lines = F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0))
    return (docs.select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(n_lines).alias("n_lines"))
            .join(later_copies(docs), "doc_id", "left")
            .select("doc_id", "n_lines", F.coalesce("lines", F.array().cast("array<int>")).alias("removed_lines")))
