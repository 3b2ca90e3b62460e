"""Quality rules: how much of a text sits inside repeated word n-grams and repeated lines.

Every text is hashed once; windows of each n-gram length come from extending the
next shorter window by one word (a rolling hash), all in numpy. Nothing is shuffled: a text is judged
alone, wherever its row lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.llm.words import SPACES, Words, binary, hashed_words

MIN_WORDS = 50
MAX_REPEAT_WORD_SHARE = 0.5
#: Lengths of the n-grams whose copies are measured.
NGRAMS = range(5, 11)
#: Largest share of a text's characters inside later copies of its n-grams, and in copies of earlier lines.
#: A notice that a short text repeats once stays below it.
MAX_NGRAM_CHARS = 0.25
MAX_LINE_CHARS = 0.25
#: Most symbol characters for each word.
MAX_SYMBOLS = 0.1

SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that don't start a code point
MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "base_failed boolean, kept boolean, ngram_char_share double, dup_line_char_share double")


def _copies(window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window: is it found elsewhere too; is it a copy of an earlier one."""
    order = np.argsort(window, kind="stable")
    same = window[order[1:]] == window[order[:-1]]
    later, any_copy = np.zeros(len(window), bool), np.zeros(len(window), bool)
    later[order[1:][same]] = True
    any_copy[order[:-1][same]] = True
    return any_copy | later, later


def _covered(at: np.ndarray, n: int, words: int) -> np.ndarray:
    """Words that lie in the windows of ``n`` words that start at ``at``."""
    edge = np.bincount(at, minlength=words + n) - np.concatenate([np.zeros(n, np.int64), np.bincount(at, minlength=words)])
    return np.cumsum(edge)[:words] > 0


def _repetition(w: Words, first: int, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words in repeated 3-word windows; the largest share of characters in copies of an n-gram."""
    text, hashed = w.text - first, w.hash
    points = np.cumsum((w.data & 0xC0) != 0x80, dtype=np.int32)
    chars = points[w.end - 1] - points[w.start - 1]
    all_chars = np.maximum(np.bincount(text, chars, texts), 1)
    repeat_words, worst = np.zeros(texts, np.int64), np.zeros(texts)
    window = hashed + (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)  # texts share none
    for n in range(2, max(NGRAMS) + 1):
        if len(hashed) < n:
            break
        window[: 1 - n] = window[: 1 - n] * np.uint64(0xA0761D6478BD642F) + hashed[n - 1:]
        if n != 3 and n not in NGRAMS:
            continue
        at = np.flatnonzero(text[n - 1:] == text[: len(text) - n + 1])
        found, later = _copies(window[at])
        if n == 3:
            repeat_words = np.bincount(text[_covered(at[found], n, len(text))], minlength=texts)
            continue
        hit = _covered(at[later], n, len(text))
        share = np.bincount(text[hit], chars[hit], texts) / all_chars
        worst = np.maximum(worst, share)
        go_on = (share > 0)[text]  # where no window of n words repeats, no longer one does
        text, hashed, chars, window = text[go_on], hashed[go_on], chars[go_on], window[go_on]
    return repeat_words, worst


def _judge(texts: list[bytes]) -> dict[str, np.ndarray]:
    n = len(texts)
    n_words, repeat_words, worst = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
    for first, last, w in hashed_words(texts):
        n_words[first:last] = np.bincount(w.text - first, minlength=last - first)
        repeat_words[first:last], worst[first:last] = _repetition(w, first, last - first)
    chars, symbols, dup_lines, dup_chars = (np.zeros(n, np.int64) for _ in range(4))
    for k, text in enumerate(texts):
        chars[k] = len(text.translate(None, SPACES + CONTINUATION))
        symbols[k] = len(text) - len(text.translate(None, SYMBOLS))
        found = [x for x in text.split(b"\n") if x.strip(SPACES)]
        once = set(found)
        dup_lines[k] = len(found) - len(once)
        if dup_lines[k]:
            dup_chars[k] = sum(map(len, found)) - sum(map(len, once))
    size = np.maximum([len(t) for t in texts], 1)
    failed = (n_words < MIN_WORDS) | (repeat_words > MAX_REPEAT_WORD_SHARE * n_words)
    kept = (~failed & (worst <= MAX_NGRAM_CHARS) & (dup_chars <= MAX_LINE_CHARS * size)
            & (symbols <= MAX_SYMBOLS * n_words))
    return {"n_words": n_words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
            "n_repeat_words": repeat_words, "base_failed": failed, "kept": kept, "ngram_char_share": worst,
            "dup_line_char_share": dup_chars / size}


def measure(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its repetition figures and the verdict ``kept``.

    ``ngram_char_share`` is the largest coverage by repeated n-grams over all lengths. A null or empty text has no words and fails. Repeated rows are
    judged alike, extra columns are left out, an empty table gives an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _judge(binary(batch.column(1)).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], ["doc_id", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {MEASURES}")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_judge(binary(batch.column(at)).to_pylist())["kept"]))

    return docs.mapInArrow(run, docs.schema)


def quality_report(spark, sf_dir: str) -> DataFrame:
    """Judges every document: which ones repeat themselves too much to train on."""
    return measure(spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id"), F.col("text")))
