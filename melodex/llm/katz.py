"""Scores texts with a Katz backoff model of word sequences, trained on part of the corpus.

A word is judged after as many words before it as the model's order allows. Counts up to
``DISCOUNTED`` are discounted by Good-Turing's estimate. What the words seen after a
history give up goes to those never seen after it, in proportion to their probability
after the history without its first word, and so on down to single words; the backoff weight is worked out from whole-number sums over all words that
did follow, so every distribution adds up to one. Counts are kept in tables partitioned
by hash (``packing``), which no task ever holds whole; nothing is pruned.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodex.llm.packing import REQUEST, SUM, answered, census, pack, ranges_for, requests, sum_by_key, unpack
from melodex.llm.storage import scratch, written
from melodex.llm.words import binary, hashed_words, mix

#: Words in the longest sequences counted: each word is judged after up to one less.
ORDER = 3
#: Counts above this are taken at face value.
DISCOUNTED = 5
#: Tokens in a block of documents, about.
BLOCK_TOKENS = 1_000_000
#: Stands for the end of a text, and for what precedes its first word.
END = np.uint64(0x5851F42D4C957F2D)
BLOCKS = ("block bigint, doc_ids array<bigint>, train array<boolean>, counts array<bigint>, places binary, words binary, "
          "n_grams array<bigint>")
#: The last six columns hold an entry for each length of history.
PARTIAL = ("block bigint, doc_ids array<bigint>, train array<boolean>, n_tokens array<bigint>, n_known array<bigint>, "
           "base array<double>, score array<double>, unseen array<binary>, places array<binary>, keys array<binary>, "
           "seen array<binary>, sums array<binary>, n_asked array<bigint>")
SCORES = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
          "score double")


class Grams(NamedTuple):
    """The distinct word sequences of one length in a block."""

    keys: np.ndarray  # their hashes, sorted
    number: np.ndarray  # which of them ends at each position; -1 if the text starts too late for any


def _hashes(places: np.ndarray, words: np.ndarray, counts: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 2 to ``order``: the positions where a sequence ends, and its hash.

    The end of a text stands before the first word of the next, and no sequence reaches back beyond it.
    """
    word = gram = words[places]
    offset = np.arange(len(places)) - np.repeat(np.cumsum(counts) - counts, counts)
    for length in range(2, order + 1):
        gram = mix(np.roll(gram, 1) * np.uint64(0x2545F4914F6CDD1D) + word)
        at = np.flatnonzero(offset >= length - 2)
        yield at, gram[at]


def _grams(places: np.ndarray, words: np.ndarray, counts: np.ndarray, order: int) -> Iterator[Grams]:
    """The sequences of each length from 1 to ``order``."""
    keys, number = np.unique(words, return_inverse=True)
    yield Grams(keys, number[places])
    for at, gram in _hashes(places, words, counts, order):
        number = np.full(len(places), -1)
        keys, number[at] = np.unique(gram, return_inverse=True)
        yield Grams(keys, number)


def _blocks(order: int):
    """Blocks of documents (doc_id, text, train): which word of a list stands at each position, an end after each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: list[tuple[int | None, bool, int]] = []
        tokens: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            words, places, n = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
            frequent = np.argsort(-n, kind="stable")
            rank = np.empty(len(n), np.int64)
            rank[frequent] = np.arange(len(n))
            words, places = words[frequent], rank[places]
            doc_ids, train, counts = zip(*docs)
            n_grams = [len(words), *(len(np.unique(gram)) for _, gram in _hashes(places, words, np.array(counts), order))]
            return pa.RecordBatch.from_pydict({
                "block": pa.array([uuid.uuid4().int >> 65], pa.int64()), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "train": [list(train)], "counts": pa.array([counts], pa.list_(pa.int64())), "places": pa.array([pack(places)], pa.binary()),
                "words": pa.array([words.tobytes()], pa.binary()), "n_grams": pa.array([n_grams], pa.list_(pa.int64()))})

        for batch in batches:
            texts = [t.lower() for t in binary(batch.column(1)).to_pylist()]
            ids, train = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for first, last, w in hashed_words(texts):
                n = np.bincount(w.text - first, minlength=last - first)
                tokens.append(np.insert(w.hash, np.cumsum(n), END))
                docs += zip(ids[first:last], train[first:last], (n + 1).tolist())
                size += len(tokens[-1])
                if size >= BLOCK_TOKENS:
                    yield flush()
                    docs, tokens, size = [], [], 0
        if docs:
            yield flush()

    return run


def _trained(train: pa.Scalar, counts: pa.Scalar) -> np.ndarray:
    """For each position of a block, whether its text is trained on."""
    return np.repeat(train.values.to_numpy(zero_copy_only=False), counts.values.to_numpy())


def _count(length: int, ranges: int):
    """Asks for the corpus counts of a block's sequences of one length, with the counts of its own training texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, train, counts, places, words in zip(*batch.columns):
                trained, places = _trained(train, counts), unpack(places.as_py()).astype(np.int64)
                words = np.frombuffer(words.as_buffer(), np.uint64)
                at, gram = np.arange(len(places)), words[places]
                for at, gram in _hashes(places, words, counts.values.to_numpy(), length):
                    pass
                keys, number = np.unique(gram, return_inverse=True)
                own = np.bincount(number[trained[at]], minlength=len(keys))
                for row in requests(block.as_py(), length, keys, own[:, None], ranges):
                    yield pa.RecordBatch.from_pylist([row], pa.schema(FIELDS))

    return run


FIELDS = [("block", pa.int64()), ("kind", pa.int32()), ("hash_range", pa.int32()), ("keys", pa.binary()), ("sums", pa.binary())]


def discounts(counts: list[int]) -> np.ndarray:
    """Good-Turing's share of each count from 0 to ``DISCOUNTED`` that is kept, and 1 for any above.

    ``counts[r]`` is the number of distinct keys seen r times. Where too few are there for
    an estimate between 0 and 1, half an occurrence is taken off.
    """
    kept = np.ones(DISCOUNTED + 2)
    n = np.array(counts[: DISCOUNTED + 2], float)
    common = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        share = (ratio - common) / (1 - common) if common < 1 else 0.0
        kept[r] = share if 0 < share < 1 else (r - 0.5) / r
    return kept


def _sum_by_count(group: np.ndarray, count: np.ndarray, groups: int) -> np.ndarray:
    """Per group, the numbers of members with count 1 to ``DISCOUNTED``, then the sum of the larger counts."""
    low = count <= DISCOUNTED
    small = np.bincount(group[low] * DISCOUNTED + count[low] - 1, minlength=groups * DISCOUNTED)
    large = np.bincount(group[~low], count[~low], groups)
    return np.column_stack([small.reshape(groups, DISCOUNTED), large]).astype(np.int64)


class Model:
    """The constants of a trained model: discounts of sequences by length, training tokens and distinct words."""

    def __init__(self, *censuses: list[int]):
        words = censuses[0]
        self.order, self.tokens, self.distinct = len(censuses), words[-1], sum(words[1:-1])
        self.kept = [np.ones(DISCOUNTED + 2), *map(discounts, censuses)]  # by length
        given_up = sum((1 - self.kept[1][r]) * r * words[r] for r in range(1, DISCOUNTED + 1))
        self.unknown = (1 + given_up) / (self.tokens + 1)  # of all words that training never saw

    def seen(self, length: int, count: np.ndarray, history: np.ndarray | int) -> np.ndarray:
        """Probability of words that end a sequence seen ``count`` times, after a history seen ``history`` times."""
        return self.kept[length][np.minimum(count, DISCOUNTED + 1)] * count / (history + 1)

    def backoff(self, length: int, history: np.ndarray, shorter: np.ndarray | int, sums: np.ndarray) -> np.ndarray:
        """Backoff weight of histories of ``length`` words, from the sums over the words that followed them.

        ``history`` counts each history, ``shorter`` the same without its first word.
        """
        r = np.arange(1, DISCOUNTED + 1)
        left = (1 + sums[:, :DISCOUNTED] @ ((1 - self.kept[length + 1][1:-1]) * r)) / (history + 1)
        followed = sums[:, DISCOUNTED + 1:]
        other = (shorter + 1 - followed[:, -1] - followed[:, :-1] @ (self.kept[length][1:-1] * r)) / (shorter + 1)
        return left / other


def _score_seen(model: Model):
    """Scores what needs no other block's sums, and sums up for each history the words that followed it."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block, doc_ids, train, counts, places, words = (blocks.column(n)[0] for n in ("block", "doc_ids", "train", "counts",
                                                                                     "places", "words"))
        places, words, n = unpack(places.as_py()).astype(np.int64), np.frombuffer(words.as_buffer(), np.uint64), counts.values.to_numpy()
        starts = np.cumsum(n) - n
        total = lambda x: np.add.reduceat(x, starts)
        asked = {name: [] for name in ("unseen", "places", "keys", "seen", "sums", "n_asked")}
        weights = np.zeros(len(places))
        shorter = np.full(len(places), model.tokens)  # count of the history without its first word, where that history ends
        for length, grams in enumerate(_grams(places, words, n, model.order)):  # the length of the history
            (found, *_), owned, lone = answered(answers, length + 1)
            count = np.append(found, 0)[grams.number]
            if length == 0:
                known, chance = count, np.where(count > 0, model.seen(1, count, model.tokens), model.unknown)
            else:
                history, times = np.roll(before.number, 1), np.roll(before_count, 1)
                seen = count > 0
                chance[seen] = model.seen(length + 1, count[seen], times[seen])
                unseen = np.flatnonzero((grams.number >= 0) & ~seen & (times > 0))  # a history never seen has weight 1
                end = np.zeros(len(grams.keys) + 1, np.int64)
                end[grams.number] = np.arange(len(places))
                at = end[:-1][owned]
                # a history that no other block holds is settled here, and only if its weight is used
                wanted = np.zeros(len(before.keys), bool)
                wanted[history[unseen]] = True
                wanted[history[at][~before_lone[history[at]]]] = True
                at = at[wanted[history[at]]]
                chosen = np.flatnonzero(wanted)
                number = np.cumsum(wanted) - 1
                sums = np.hstack([_sum_by_count(number[history[at]], count[at], len(chosen)),
                                  _sum_by_count(number[history[at]], before_count[at], len(chosen))])
                end = np.zeros(len(before.keys) + 1, np.int64)
                end[before.number] = np.arange(len(places))
                seen = np.stack([before_count[end[chosen]], shorter[end[chosen]]])
                here = before_lone[chosen]
                weight = np.zeros(len(chosen))
                weight[here] = np.log10(model.backoff(length, *seen[:, here], sums[here]))
                weights[unseen] += weight[number[history[unseen]]]
                unseen = unseen[~before_lone[history[unseen]]]
                asked["unseen"].append(pack(total(np.bincount(unseen, minlength=len(places)))))
                asked["places"].append(pack((np.cumsum(~here) - 1)[number[history[unseen]]]))
                asked["keys"].append(before.keys[chosen[~here]].tobytes())
                asked["seen"].append(pack(seen[:, ~here], SUM))
                asked["sums"].append(pack(sums[~here].T, SUM))
                asked["n_asked"].append(int((~here).sum()))
                shorter = before_count
            before, before_count, before_lone = grams, count, lone
        base = np.log10((known + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
        lists = lambda x, kind: pa.array([x], pa.list_(kind))
        return pa.table({
            "block": [block.as_py()], "doc_ids": pa.array([doc_ids.as_py()], pa.list_(pa.int64())), "train": [train.as_py()],
            "n_tokens": lists(n, pa.int64()), "n_known": lists(total((known > 0).astype(np.int64)), pa.int64()),
            "base": lists(total(base), pa.float64()), "score": lists(total(np.log10(chance) + weights), pa.float64()),
            **{name: lists(x, pa.int64() if name == "n_asked" else pa.binary()) for name, x in asked.items()}})

    return run


def _ask_histories(ranges: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, all_keys, all_sums in zip(*batch.columns):
                for length, (keys, sums) in enumerate(zip(all_keys, all_sums), 1):
                    keys = np.frombuffer(keys.as_buffer(), np.uint64)
                    sums = unpack(sums.as_py(), SUM).reshape(2 * (DISCOUNTED + 1), -1).T
                    for row in requests(block.as_py(), length, keys, sums, ranges[length - 1]):
                        yield pa.RecordBatch.from_pylist([row], pa.schema(FIELDS))

    return run


def _add_backoff(model: Model):
    """Adds the backoff weights that other blocks' sums were needed for: one row for each document."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        column = {name: blocks.column(name)[0] for name in blocks.column_names}
        values = {name: column[name].values for name in ("doc_ids", "train", "n_tokens", "n_known", "base", "score")}
        score = values["score"].to_numpy().copy()
        for length, (unseen, places, seen) in enumerate(zip(column["unseen"], column["places"], column["seen"]), 1):
            sums, *_ = answered(answers, length)
            if sums.shape[1]:
                weight = np.log10(model.backoff(length, *unpack(seen.as_py(), SUM).astype(np.int64).reshape(2, -1), sums.T))
                unseen = unpack(unseen.as_py()).astype(np.int64)
                ends = np.cumsum(unseen)
                so_far = np.concatenate([[0.0], np.cumsum(weight[unpack(places.as_py())])])
                score += so_far[ends] - so_far[ends - unseen]
        return pa.table({"doc_id": values["doc_ids"], "held_out": pa.array(~values["train"].to_numpy(zero_copy_only=False)),
                         "n_tokens": values["n_tokens"], "n_known": values["n_known"],
                         "train_tokens": pa.array(np.full(len(score), model.tokens)), "base_score": values["base"],
                         "score": pa.array(score)})

    return run


def _totals(table: DataFrame, column: str, n: int) -> list[int | None]:
    """The sums of the first ``n`` entries of an array column."""
    return list(table.agg(F.count("*"), *(F.sum(F.col(column)[k]) for k in range(n))).first())[1:]


def score_texts(docs: DataFrame, train: Column, order: int = ORDER) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its log10 probability by a model of the texts that ``train`` picks.

    The model counts sequences of up to ``order`` words. A-Z count as lower case. A text
    is its words and an end; a null or empty one only the end. ``base_score`` is that of
    single words with half a count added to each, ``n_known`` the number of tokens that
    training saw. Without training texts every token is equally unknown.
    """
    with scratch(docs.sparkSession) as store:
        blocks = store(docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(train, F.lit(False)).alias("train"))
                       .mapInArrow(_blocks(order), BLOCKS), "blocks")
        # one length after the other, so that their requests needn't all be on disk at once
        asking = blocks.select("block", "train", "counts", "places", "words")
        counts = reduce(DataFrame.union, [
            store(sum_by_key(asking.mapInArrow(_count(length, ranges_for(n)), REQUEST)), "counts")
            for length, n in enumerate(_totals(blocks, "n_grams", order), 1)])
        model = Model(*(census(counts, length) for length in range(1, order + 1)))
        partial = written(blocks.drop("n_grams").groupBy("block").cogroup(counts.drop("census").groupBy("block"))
                          .applyInArrow(_score_seen(model), PARTIAL), "partial")
    asked = (partial.select("block", "keys", "sums")
             .mapInArrow(_ask_histories([4 * ranges_for(n) for n in _totals(partial, "n_asked", order - 1)]), REQUEST))
    return (partial.drop("keys", "sums", "n_asked").groupBy("block").cogroup(sum_by_key(asked).drop("census").groupBy("block"))
            .applyInArrow(_add_backoff(model), SCORES))


def text_scores(spark, sf_dir: str) -> DataFrame:
    """How likely each document is under a model trained on four fifths of them."""
    train = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), train)
