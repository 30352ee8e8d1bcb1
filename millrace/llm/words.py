"""Words of whole Arrow text batches as arrays of 64-bit hashes.

A word is a run of bytes other than blanks (space, tab to carriage return); ASCII capitals count
as small letters. Everything here is one numpy pass over the bytes of many texts at once, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_RANDOM = np.random.default_rng(20250301)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_SIGNS = _SPACE.copy()
_SIGNS[[b for b in range(128) if not chr(b).isalnum()]] = True
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_BYTE[65:91] = _BYTE[97:123]
_FACTORS = _RANDOM.integers(1, 2**63, 16, dtype=U64) * U64(2) + U64(1)
_BLOCK_BYTES = 1 << 18


class Words(NamedTuple):
    """Word hashes of consecutive texts; those of text i are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on every other."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def cuts(texts: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of texts with about ``limit`` bytes each, one text at least."""
    if len(texts):
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        bounds = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1), len(texts)]
        yield from zip(bounds, bounds[1:])


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch of texts, cut by ``cuts``."""
    for a, b in cuts(batch.column(column), limit):
        yield batch.slice(a, b - a)


def words(texts: pa.Array, letters: bool = False) -> Words:
    """Hashes of all words of an array of texts; a null text has none.

    With ``letters``, ASCII signs separate words too.
    """
    blank = _SIGNS if letters else _SPACE
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return Words(np.empty(0, U64), np.zeros(len(texts) + 1, np.int64))
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~blank[raw]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[bounds[bounds < len(raw)]] = False
    starts = np.flatnonzero(inside & ~before)
    hashes = np.empty(len(starts), U64)
    powers = np.ones(1, U64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _BLOCK_BYTES)))
        end = starts[to] if to < len(starts) else len(raw)
        own = starts[at:to] - starts[at]
        lengths = np.diff(own, append=end - starts[at])
        place = np.arange(end - starts[at]) - np.repeat(own, lengths)
        if (most := int(lengths.max())) > len(powers):
            powers = np.cumprod(np.full(2 * most, _FACTORS[-1], U64))
        hashes[at:to] = np.add.reduceat(_BYTE[raw[starts[at] : end]] * powers[place] * inside[starts[at] : end], own)
        at = to
    return Words(mixed(hashes), np.searchsorted(starts, bounds))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words of one text; a shorter text is one run, an empty one none."""
    n = len(hashes)
    if not n:
        return hashes
    if n < size:
        return mixed((hashes * _FACTORS[:n]).sum(keepdims=True) + U64(n))
    total = hashes[: n - size + 1] * _FACTORS[0]
    for k in range(1, size):
        total = total + hashes[k : n - size + 1 + k] * _FACTORS[k]
    return mixed(total)
