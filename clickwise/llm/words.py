"""Words of whole Arrow text columns as flat numpy arrays, with 64-bit hashes.

A slice of texts is one byte buffer. Words are byte ranges in it, found with a
256-entry class table, so nothing is done word by word in Python. A word's hash
is a polynomial over randomised byte values, so equal words hash alike wherever
they stand. Memory follows the slice: about one megabyte, or one text if longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
FOLD_ASCII = np.arange(256, dtype=np.uint8)
FOLD_ASCII[ord("A") : ord("Z") + 1] += 32
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, U64)
        have[0] = 1
        have = np.cumprod(have, dtype=U64)
        if size <= 4 * SLICE_BYTES:
            _POWERS[base] = have
    return have[:n]


@dataclass
class TextSlice:
    """Rows ``lo`` to ``hi`` of a column: their bytes, and where each text begins and ends."""

    lo: int
    hi: int
    data: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into runs of whole texts; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + slice_bytes, "right")) - 1)
        yield TextSlice(lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


@dataclass
class Words:
    """Words of a slice: byte ranges, hashes, and each text's first word in ``first``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def split_words(part: TextSlice, separators: np.ndarray = WHITE_SPACE, fold: np.ndarray | None = None) -> Words:
    """Maximal runs of non-separator bytes within each text, hashed after ``fold``."""
    inside = ~separators[part.data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = part.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, part.bounds)
    return Words(starts, ends, first, _hash_ranges(part.data, inside, starts, ends, fold))


def _hash_ranges(data, inside, starts, ends, fold) -> np.ndarray:
    out = np.empty(len(starts), U64)
    inverse, at = pow(_BASE, -1, 1 << 64), 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
        part = data[base : ends[to - 1]]
        values = _BYTE_VALUES[fold[part] if fold is not None else part]
        values *= inside[base : ends[to - 1]]
        values *= _powers(_BASE, len(part))
        begin = starts[at:to] - base
        out[at:to] = np.add.reduceat(values, begin) * _powers(inverse, len(part))[begin]
        at = to
    return mix(out ^ (ends - starts).astype(U64))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether its text has as many left."""
    n = len(hashes)
    rolled = np.zeros(n, U64)
    for k in range(size):
        rolled[: max(0, n - k)] *= U64(_BASE)
        rolled[: max(0, n - k)] += hashes[k:]
    last = np.repeat(first[1:], np.diff(first))
    return mix(rolled), np.arange(n) + size <= last


def sequence_hash(hashes: np.ndarray) -> np.ndarray:
    """Hash of one whole short word sequence, as an array of one value (none if empty)."""
    rolled = U64(len(hashes))
    with np.errstate(over="ignore"):
        for h in hashes:
            rolled = rolled * U64(_BASE) + h
    return mix(np.array([rolled], U64)) if len(hashes) else np.zeros(0, U64)
