"""Hashes of words and word sequences for whole Arrow columns, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, so memory follows neither the batch
#: size nor the number of texts; one longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_RNG = np.random.default_rng(7)
_BYTE_VALUES = _RNG.integers(1 << 62, dtype=np.uint64, size=256)
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2 ** 64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive texts in a string column; null texts are empty."""
    column = column.fill_null("").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a slice, A-Z read as a-z, and the text that it belongs to."""
    space = np.ones(len(data) + 1, dtype=bool)
    space[:-1] = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    first[offsets[:-1]] = ~space[offsets[:-1]]  # words don't run from one text into the next
    starts = np.flatnonzero(first)
    last = ~space[:-1] & space[1:]
    inner = offsets[1:][offsets[1:] > 0] - 1
    last[inner] = ~space[inner]
    ends = np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data]] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(offsets, starts, side="right") - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``width``-word shingles of each text, and the bounds of the texts' sets.

    A text with fewer words has its whole sequence as the only shingle; one without words has none.
    """
    words, owner = word_hashes(data, offsets)
    n = len(offsets) - 1
    counts = np.bincount(owner, minlength=n)
    # Short texts are filled up with a mark that no word has, to give them one shingle.
    missing = np.where((counts > 0) & (counts < width), width - counts, 0)
    if missing.any():
        at = np.repeat(np.cumsum(counts), missing)
        words, owner = np.insert(words, at, np.uint64(0)), np.insert(owner, at, np.repeat(np.arange(n), missing))
    if len(words) < width:
        return np.zeros(0, dtype=np.uint64), np.zeros(n + 1, dtype=np.int64)
    shingles = words[: len(words) - width + 1].copy()
    for k in range(1, width):
        shingles = mix(shingles) + words[k : len(words) - width + 1 + k]
    inside = owner[: len(shingles)] == owner[width - 1 :]
    shingles, owner = mix(shingles[inside]), owner[: len(shingles)][inside]
    bounds = np.searchsorted(owner, np.arange(n + 1))
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])
