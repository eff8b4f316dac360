"""Words of whole texts as arrays: where each starts and ends and a 64-bit hash, many texts at a time.

A word is a run of bytes other than blanks (0x20, 0x09 to 0x0D). Texts are handled in slices of
about a megabyte, so that the arrays stay small however large an Arrow batch is; a longer text is a
slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
_MULTIPLIER = 0x9E3779B97F4A7C15
_SALT = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_SALT = _SALT.copy()
_LOWER_SALT[ord("A") : ord("Z") + 1] = _SALT[ord("a") : ord("z") + 1]


class Texts(NamedTuple):
    """A slice of a batch: rows ``first`` to ``first + len(offsets) - 1`` and their UTF-8 bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order: row within the slice, first byte, byte after the last, hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in order; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield Texts(at, data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_FORTH = _powers(SLICE_BYTES + 1, _MULTIPLIER)
_BACK = _powers(SLICE_BYTES + 1, pow(_MULTIPLIER, -1, 1 << 64))


def spans(texts: Texts, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes that ``apart`` (a truth value for each byte value) doesn't mark: row, start, end."""
    inside = ~apart[texts.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[texts.offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    return np.searchsorted(texts.offsets, start, "right") - 1, start, end


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of each byte span; with ``lower``, A-Z count as a-z."""
    n = len(data)
    forth, back = (_FORTH, _BACK) if n <= SLICE_BYTES else (_powers(n + 1, _MULTIPLIER), _powers(n + 1, pow(_MULTIPLIER, -1, 1 << 64)))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_SALT if lower else _SALT)[data] * forth[:n], out=total[1:])
    return mix((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))


def words(texts: Texts, lower: bool = False) -> Words:
    row, start, end = spans(texts, BLANK)
    return Words(row, start, end, hashes(texts.data, start, end, lower))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words within a text, and the index of its first word."""
    n = len(found.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_MULTIPLIER) + found.hash[i : n + i]
    first = np.flatnonzero(found.row[:n] == found.row[size - 1 :])
    return mix(total[first]), first
