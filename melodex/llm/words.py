"""Words of UTF-8 texts as numpy arrays: where they start and end, and a 64-bit hash of each.

A word is a run of bytes other than space and the control characters 9 to 13.
Hashes come from one running polynomial sum over the bytes, modulo 2**64, so a
batch of texts costs a handful of array operations instead of a Python object
per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
#: Texts are hashed in pieces of about this many bytes, which keeps the working arrays in the cache.
PIECE = 1 << 18

_rng = np.random.Generator(np.random.PCG64(20240601))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_BASE = 0x9E3779B97F4A7C15 | 3
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """The words of several texts, in order."""

    text: np.ndarray  # index of the text that holds the word
    start: np.ndarray  # first byte, counted in ``data``
    end: np.ndarray  # byte after the last
    hash: np.ndarray
    data: np.ndarray  # the texts' bytes, each text between two line feeds


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits; distinct inputs stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the polynomial's base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            step = np.full(max(n, PIECE + 4096), base, np.uint64)
            step[0] = 1
            _powers[k] = np.cumprod(step, dtype=np.uint64)
    return _powers


def binary(column: pa.Array) -> pa.Array:
    """A string column's bytes, without decoding them; null becomes empty."""
    return column.cast(pa.large_binary()).fill_null(b"")


def _hash_piece(texts: list[bytes], first: int) -> Words:
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _IS_SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    power, inverse = _power_tables(len(data))
    total = np.cumsum(_BYTE[data] * power[: len(data)], dtype=np.uint64)
    hashed = mix((total[end - 1] - total[start - 1]) * inverse[start])
    begins = np.cumsum([1] + [len(t) + 1 for t in texts[:-1]])
    return Words(np.searchsorted(begins, start, "right") - 1 + first, start, end, hashed, data)


def hashed_words(texts: list[bytes]) -> Iterator[tuple[int, int, Words]]:
    """Yields (first text, text after the last, their words), about ``PIECE`` bytes at a time.

    A text is never divided, so one longer than that makes a piece of its own.
    """
    first, held = 0, 0
    for k, text in enumerate(texts):
        if held and held + len(text) > PIECE:
            yield first, k, _hash_piece(texts[first:k], first)
            first, held = k, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts), _hash_piece(texts[first:], first)
