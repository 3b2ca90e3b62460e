"""Toxicity: a sparse logistic regression over the words, word pairs and skip-grams of a text.

The model learns by follow-the-regularised-leader (FTRL-proximal): every feature has a
learning rate of its own, and its weight stays exactly zero until it has proven itself, so that
of millions of features some hundreds keep a weight.  These travel to every task, and a text
is scored where it lies.  A feature is the 64-bit hash of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.llm.packing import pack, unpack
from melodex.llm.words import Words, binary, hashed_words, mix

#: Labelled texts that the model learns from at most: those with the smallest hashes of their ids.
SAMPLE = 20_000
#: Labelled texts that one task learns from, about. The weights of several tasks are averaged.
SHARD = 5_000
EPOCHS = 3
#: A feature counts if so many texts of a shard hold it.
MIN_TEXTS = 5
#: With less L1 or more epochs, the model learns wrongly labelled texts by heart, from words that few others hold.
RATE, SMOOTHING, L1, L2 = 3.0, 1.0, 15.0, 0.1

_CAPITALS = range(ord("A"), ord("Z") + 1)
#: Lower case; other ASCII characters than letters and digits part words.
_PLAIN = bytes(b + 32 if b in _CAPITALS else b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256))
#: Distance between the two words of a pair, and the odd number that keeps pairs of that distance apart from others.
_PAIRS = {1: 0xD6E8FEB86659FD93, 2: 0xA0761D6478BD642F, 3: 0xE7037ED1A0B428DB}


def _features(w: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of several texts, repeats included, and the text of each: words first, then each kind of pairs."""
    yield w.text, w.hash
    for gap, factor in _PAIRS.items():
        at = np.flatnonzero(w.text[gap:] == w.text[:-gap])
        yield w.text[at], mix(w.hash[at] * np.uint64(factor) + w.hash[at + gap])


def _plain(column: pa.Array) -> list[bytes]:
    return [x.translate(_PLAIN) for x in binary(column).to_pylist()]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct features of each text, packed."""
    for batch in batches:
        packed = []
        for first, last, w in hashed_words(_plain(batch.column(2))):
            text, found = map(np.concatenate, zip(*_features(w)))
            order = np.argsort(text, kind="stable")
            ends = np.searchsorted(text[order], np.arange(first, last + 1))
            packed += [pack(np.unique(found[order[a:b]]), "<u8") for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                                         ["nth", "toxic", "features"])


def _sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _fit(table: pa.Table) -> pa.Table:
    """The weights that a shard of examples gives; a null feature is the bias."""
    table = table.sort_by("nth")
    held = [unpack(x.as_py(), "<u8") for x in table.column("features")]
    toxic = table.column("toxic").to_numpy()
    known, texts = np.unique(np.concatenate(held), return_counts=True)
    known = known[texts >= MIN_TEXTS]
    rows = [np.flatnonzero(np.isin(known, x, assume_unique=True)) if len(x) > len(known) else
            np.searchsorted(known, x[np.isin(x, known, assume_unique=True)]) for x in held]
    z, n = np.zeros(len(known)), np.zeros(len(known))
    bias, seen = np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 2)), 1.0
    for _ in range(EPOCHS):
        for at, y in zip(rows, toxic):
            zi, ni = z[at], n[at]
            rate = (SMOOTHING + np.sqrt(ni)) / RATE
            w = np.where(np.abs(zi) > L1, (np.sign(zi) * L1 - zi) / (rate + L2), 0)
            error = _sigmoid(bias + w.sum()) - y
            n[at] = ni + error * error
            z[at] = zi + error - (np.sqrt(n[at]) - np.sqrt(ni)) / RATE * w
            seen += error * error
            bias -= RATE / (SMOOTHING + np.sqrt(seen)) * error
    w = np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((SMOOTHING + np.sqrt(n)) / RATE + L2), 0)
    at = np.flatnonzero(w)
    return pa.table({"feature": pa.array([None, *known[at].view(np.int64).tolist()], pa.int64()),
                     "weight": np.append(bias, w[at])})


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray, float]:
    """Features in order, their weights, and the bias, learned from ``docs`` (doc_id, text) by ``labels`` (doc_id, toxic).

    Of more than ``sample`` labels, those with the smallest hashes of their ids are taken. An id with several labels is
    toxic if one of them says so; null labels and ids don't count. Without any label, all texts are equally unlikely to be toxic.
    """
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    # at most ``sample`` rows of numbers, so the texts needn't be shuffled for them
    chosen = F.broadcast(known.withColumn("nth", F.xxhash64("doc_id")).orderBy("nth", "doc_id").limit(sample))
    examples = docs.join(chosen, "doc_id").select("nth", "toxic", "text").mapInArrow(_examples, "nth bigint, toxic double, features binary")
    shards = max(1, min(sample, known.count()) // SHARD)
    fitted = (examples.withColumn("shard", F.pmod(F.xxhash64("nth"), F.lit(shards))).groupBy("shard")
              .applyInArrow(lambda table: _fit(table.drop(["shard"])), "feature bigint, weight double"))
    rows = fitted.groupBy("feature").agg((F.sum("weight") / shards).alias("weight")).collect()
    bias = next((r.weight for r in rows if r.feature is None), np.log(0.5))
    weights = sorted((r.feature % (1 << 64), r.weight) for r in rows if r.feature is not None)
    return np.array([f for f, _ in weights], np.uint64), np.array([w for _, w in weights]), bias


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text): how likely the text is toxic, from 0 to 1.

    A feature counts once, however often a text repeats it. A null or empty text has the bias alone.
    """
    features, weights, bias = model
    likely = np.zeros(1 << 20, bool)  # most features are ruled out by their first 20 bits
    likely[features >> np.uint64(44)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.full(batch.num_rows, bias)
            for _, _, w in hashed_words(_plain(batch.column(1))):
                for text, found in _features(w):
                    at = np.flatnonzero(likely[found >> np.uint64(44)])
                    place = np.searchsorted(features, found[at])
                    at, place = at[place < len(features)], place[place < len(features)]
                    hit = features[place] == found[at]
                    once = np.unique(np.stack([text[at[hit]], place[hit]]), axis=1)
                    total += np.bincount(once[0], weights[once[1]], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_sigmoid(total))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """Every fifth id by its checksum; rows without an id are held out too."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document with a model trained on the labels that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    scored = score(docs, train(docs, labels.filter(~held_out(F.col("doc_id")))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
