"""Byte-level BPE over a whole corpus: every distinct word is encoded once, however often it occurs.

Texts are split into words in large blocks, at single white-space characters, which the
vocabulary's own split pattern never crosses. A block keeps which word stands at each
position and sends each of its distinct words once to the task that encodes all words
of that hash range; the ids come back to the block and are put in position. Words and
positions travel packed, a row for each block and hash range rather than for each word.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from melodex.llm.packing import pack, ragged, unpack
from melodex.llm.storage import written_by

#: How the vocabulary's texts were split into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words in a block, and distinct words that one task encodes at a time, about.
BLOCK_WORDS = 2_000_000
RANGE_WORDS = 400_000
#: Stands between packed words; no UTF-8 text holds it.
GAP = b"\xff"
#: Where any text may be cut: before a white-space character between two others.
CUT = regex.compile(r"(?V1)(?<=\S)(?=\s\S)")
#: Starts the key of a word that has no space before it.
BARE = "\n\n"
BLOCKS = "block bigint, doc_ids array<bigint>, counts array<bigint>, places binary, sorted_at binary, words binary, n_words bigint"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def _encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _keys(text: str) -> list[str]:
    """The text's words: each stands for itself after a space, or after a line feed that it starts with."""
    keys = text.replace("\n", " \n").split(" ")
    keys[0] = BARE + keys[0]
    return keys


def _plain(key: str) -> bool:
    """Whether a key is a word between single separators, so that the text was cut where it may be."""
    core = key.removeprefix(BARE if key.startswith(BARE) else "\n")
    return core != "" and not core[0].isspace() and not core[-1].isspace()


def _word(key: str) -> str:
    return key[2:] if key.startswith(BARE) else key if key.startswith("\n") else " " + key


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents (doc_id, text): the distinct words sorted by hash, and which word stands where.

    ``places`` numbers words by first use, which packs well; ``sorted_at`` leads from there to the sorted list.
    """
    place: dict[str, int] = {}
    docs: list[int | None] = []
    found: list[np.ndarray] = []
    size = 0

    def flush() -> pa.RecordBatch:
        words = [_word(w).encode() for w in place]
        order = np.argsort(_hashes(words), kind="stable")
        new = np.empty(len(words), np.uint32)
        new[order] = np.arange(len(words), dtype=np.uint32)
        return pa.RecordBatch.from_pydict({
            "block": pa.array([uuid.uuid4().int >> 65], pa.int64()), "doc_ids": pa.array([docs], pa.list_(pa.int64())),
            "counts": pa.array([[len(x) for x in found]], pa.list_(pa.int64())),
            "places": pa.array([pack(np.concatenate(found))], pa.binary()), "sorted_at": pa.array([pack(new)], pa.binary()),
            "words": pa.array([zstandard.compress(GAP.join(words[k] for k in order))], pa.binary()), "n_words": [len(words)]})

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            keys = _keys(text) if text else []
            new = set(keys).difference(place)
            if not all(map(_plain, new)):
                keys = [BARE + w for w in CUT.split(text)]
                new = set(keys).difference(place)
            for key in new:
                place[key] = len(place)
            docs.append(doc_id)
            found.append(np.fromiter(map(place.__getitem__, keys), np.uint32, len(keys)))
            size += len(keys)
            if size >= BLOCK_WORDS:
                yield flush()
                place, docs, found, size = {}, [], [], 0
    if docs:
        yield flush()


def _deal(ranges: int):
    """Cuts each block's words into ``ranges`` hash ranges, the same for all blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = zstandard.decompress(packed).split(GAP)
                at = _hashes(words).astype(np.uint64) * np.uint64(ranges) >> np.uint64(32)
                ends = np.searchsorted(at, np.arange(ranges + 1))
                for k in range(ranges):
                    if ends[k] < ends[k + 1]:
                        part = zstandard.compress(GAP.join(words[ends[k]:ends[k + 1]]))
                        yield pa.RecordBatch.from_pydict({"block": [block], "hash_range": pa.array([k], pa.int32()), "words": [part]})

    return run


def _encode_range(ranks: dict[bytes, int]):
    """Encodes each distinct word of a hash range once and answers every block in the order of its words."""
    def run(table: pa.Table) -> pa.Table:
        encode, known = _encoding(ranks).encode_ordinary, {}
        ids, counts = [], []
        for packed in table.column("words"):
            words = zstandard.decompress(packed.as_py()).split(GAP)
            for word in set(words).difference(known):
                known[word] = encode(word.decode())
            found = [known[w] for w in words]
            counts.append(pack(np.fromiter(map(len, found), np.uint32, len(found))))
            ids.append(pack(np.fromiter(chain.from_iterable(found), np.uint32)))
        return table.drop_columns(["words"]).append_column("counts", pa.array(counts, pa.binary())).append_column(
            "ids", pa.array(ids, pa.binary()))

    return run


def _assemble(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Puts the ids of a block's words where the words stand: one row for each of its documents."""
    answers = answers.sort_by("hash_range")
    column = lambda name: np.concatenate([unpack(x.as_py()) for x in answers.column(name)] or [np.empty(0, "<u4")])
    size, ids = column("counts").astype(np.int64), column("ids")
    start = np.cumsum(size) - size
    sorted_at = unpack(blocks.column("sorted_at")[0].as_py())
    start, size = start[sorted_at], size[sorted_at]
    doc_ids, counts, places = (blocks.column(n)[0] for n in ("doc_ids", "counts", "places"))
    places, doc_ends = unpack(places.as_py()), np.cumsum(counts.values.to_numpy())
    lists, first = [], 0
    for last in doc_ends:
        at = places[first:last]
        lists.append(ids[ragged(start[at], size[at])].view(np.int32))
        first = last
    offsets = np.cumsum([0, *map(len, lists)])
    # a block's ids stay below what 32-bit offsets reach, unless one text alone exceeds that
    return pa.table({"doc_id": doc_ids.values, "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.concatenate(lists))})


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids``: the token ids of every row of ``docs`` (doc_id, text).

    The ids are those of ``tiktoken`` for the whole text, with no special tokens. A null
    or empty text has none; rows that repeat a doc_id each keep their own.
    """
    blocks = written_by(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_split, BLOCKS), "blocks", "block")
    ranges = max(1, (blocks.agg(F.sum("n_words")).first()[0] or 0) // RANGE_WORDS)
    answers = (blocks.select("block", "words").mapInArrow(_deal(ranges), "block bigint, hash_range int, words binary")
               .groupBy("hash_range").applyInArrow(_encode_range(ranks), "block bigint, hash_range int, counts binary, ids binary"))
    return (blocks.drop("words", "n_words").groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_assemble, "doc_id bigint, ids array<int>"))


def _decoded(ids: pa.Array, table: list[bytes]) -> list[bytes]:
    return [b"".join(map(table.__getitem__, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in ids]


def _bytes_of(ranks: dict[bytes, int]) -> list[bytes]:
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (with ids) and ``decoded``, the bytes that its ids stand for; no ids give no bytes."""
    table, at = _bytes_of(ranks), encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("decoded", pa.array(_decoded(batch.column(at), table), pa.binary()))

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def rank_file() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark, sf_dir: str) -> DataFrame:
    """Encodes every document, decodes the ids again, and gives the number of tokens and digests of both."""
    ranks = read_ranks(rank_file())
    table = _bytes_of(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for doc_ids, ids in (b.columns for b in batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": doc_ids, "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": [sha(x.values.to_numpy().astype("<u4").tobytes()) for x in ids],
                "decoded_sha256": [sha(x) for x in _decoded(ids, table)]})

    return (encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks)
            .mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"))
