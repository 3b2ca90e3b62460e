"""Number arrays in binary columns, and sums by key for arrays that many blocks hold.

A block of documents has far fewer distinct words and word pairs than words. It sends
their counts packed, one row for each range of hashes, and gets the corpus totals back in
the order in which it asked. Shuffles then move arrays, not a row for every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that one task sums at a time, about.
RANGE_KEYS = 1_000_000
REQUEST = "block bigint, kind int, hash_range int, keys binary, sums binary"
ANSWER = "block bigint, kind int, hash_range int, n bigint, sums binary, owned binary, lone binary, census array<bigint>"
#: Totals up to this are counted in the census.
CENSUS = 6
#: Sums over a corpus pass 32 bits; their high bytes are mostly zero and compress to almost nothing.
SUM = "<u8"


def pack(x: np.ndarray, dtype: str = "<u4") -> bytes:
    """Whole numbers, compressed byte by byte: all lowest bytes first."""
    x = np.ascontiguousarray(x, dtype)
    return zstandard.compress(np.ascontiguousarray(x.view(np.uint8).reshape(-1, x.itemsize).T).tobytes(), 3)


def unpack(data: bytes, dtype: str = "<u4") -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices ``start[i]`` to ``start[i] + size[i]`` of all i, one after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def ranges_for(keys: int | None) -> int:
    return max(1, (keys or 0) // RANGE_KEYS)


def requests(block: int, kind: int, keys: np.ndarray, sums: np.ndarray, ranges: int) -> Iterator[dict]:
    """One request for each range of ``keys`` (sorted, distinct), with a row of ``sums`` for each key."""
    at = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    ends = np.searchsorted(at, np.arange(ranges + 1, dtype=np.uint64))
    for k in np.flatnonzero(np.diff(ends)):
        part = slice(ends[k], ends[k + 1])
        yield {"block": block, "kind": kind, "hash_range": int(k),
               "keys": pack(np.diff(keys[part], prepend=np.uint64(0)), "<u8"), "sums": pack(sums[part].T, SUM)}


def _bits(x: np.ndarray) -> bytes:
    return zstandard.compress(np.packbits(x).tobytes())


def _add_up(table: pa.Table) -> pa.Table:
    keys = [np.cumsum(unpack(x.as_py(), "<u8"), dtype=np.uint64) for x in table.column("keys")]
    sums = [unpack(x.as_py(), SUM).reshape(-1, len(k)) for x, k in zip(table.column("sums"), keys)]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    keys, sums = np.concatenate(keys), np.concatenate(sums, axis=1)
    order = np.lexsort((sums[0] == 0, keys))  # who holds some of a key comes before who only asks
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])
    first = np.flatnonzero(new)
    totals = np.add.reduceat(sums[:, order].astype(np.int64), first, axis=1)
    back = np.empty(len(order), np.int64)
    back[order] = np.cumsum(new) - 1
    owned = np.zeros(len(order), np.uint8)
    owned[order[first]] = sums[0][order[first]] > 0
    lone = (np.diff(first, append=len(order)) == 1)[back]
    census = np.append(np.bincount(np.minimum(totals[0], CENSUS + 1), minlength=CENSUS + 2), totals[0].sum())
    answers = np.split(totals[:, back], ends, axis=1)
    return pa.table({"block": table.column("block"), "kind": table.column("kind"), "hash_range": table.column("hash_range"),
                     "n": [x.shape[1] for x in answers], "sums": pa.array([pack(x, SUM) for x in answers], pa.binary()),
                     "owned": pa.array([_bits(x) for x in np.split(owned, ends)], pa.binary()),
                     "lone": pa.array([_bits(x) for x in np.split(lone, ends)], pa.binary()),
                     "census": pa.array([census] + [None] * (len(answers) - 1), pa.list_(pa.int64()))})


def sum_by_key(asked: DataFrame) -> DataFrame:
    """Answers every request with the sums of all blocks for its keys.

    ``owned`` marks, for each key that some block holds (a first sum above zero), one
    such block; ``lone`` marks keys that no other block asked for. ``census`` counts the distinct keys by first sum: 0 to ``CENSUS``, above,
    and the total of the first sums; it stands on one answer of each range.
    """
    return asked.groupBy("kind", "hash_range").applyInArrow(_add_up, ANSWER)


def census(answers: DataFrame, kind: int) -> list[int]:
    """The census of all keys of a kind."""
    parts = [F.coalesce(F.sum(F.col("census")[k]), F.lit(0)) for k in range(CENSUS + 3)]
    return list(answers.where(F.col("kind") == kind).agg(*parts).first())


def answered(answers: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's answers of a kind in the order of its keys: the sums, which keys it owns, and which it alone asked for."""
    mine = answers.filter(pc.equal(answers.column("kind"), kind)).sort_by("hash_range")
    sizes = mine.column("n").to_pylist()
    if not sizes:
        return np.zeros((1, 0), np.int64), np.zeros(0, bool), np.zeros(0, bool)
    marks = (np.concatenate([np.unpackbits(np.frombuffer(zstandard.decompress(x.as_py()), np.uint8), count=n).astype(bool)
                             for x, n in zip(mine.column(name), sizes)]) for name in ("owned", "lone"))
    return np.concatenate([unpack(x.as_py(), SUM).reshape(-1, n) for x, n in zip(mine.column("sums"), sizes)],
                          axis=1).astype(np.int64), *marks
