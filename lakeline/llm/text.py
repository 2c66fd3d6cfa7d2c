"""Vectorised scans of many texts at once: words, their hashes and hashes of word runs.

Texts arrive as an Arrow binary array.  Each scan works on slices of a few megabytes, so its
memory does not depend on the size of a batch; only a single text longer than a slice is
scanned in one piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WORD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the given inclusive ranges."""
    flags = np.zeros(256, bool)
    for first, last in ranges:
        flags[first : last + 1] = True
    return flags


# Letters and digits; every byte of a non-ASCII character counts as a letter.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and row offsets of consecutive rows holding at most ``most`` bytes together (or one
    longer row)."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def by_slice(texts: pa.Array, scan: Callable[[np.ndarray, np.ndarray], pa.Array], kind: pa.DataType) -> pa.Array:
    """The results of ``scan`` over every slice, one value per text."""
    parts = [scan(data, offsets) for data, offsets in slices(texts)]
    return pa.concat_arrays([part.cast(kind) for part in parts]) if parts else pa.array([], kind)


@lru_cache(maxsize=4)
def _kept_powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse, as many as a slice needs."""
    tables = []
    for factor in (base, pow(base, -1, 1 << 64)):
        powers = np.full(SLICE_BYTES + 1, factor, np.uint64)
        powers[0] = 1
        tables.append(np.multiply.accumulate(powers))
    return tuple(tables)


def _powers(base: np.uint64, size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _kept_powers(int(base))
    if size <= len(up):
        return up, down
    # A longer text gets its own tables, block by block, and they go with it.
    blocks = np.arange(-(-size // SLICE_BYTES))
    steps = [np.array([pow(int(table[1]), int(b) * SLICE_BYTES, 1 << 64) for b in blocks], np.uint64) for table in (up, down)]
    return tuple((step[:, None] * table[:SLICE_BYTES]).ravel() for step, table in zip(steps, (up, down), strict=True))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


class RunHash:
    """Hashes of any run of a sequence, each in constant time, from one cumulative sum.

    A run's hash depends on its values alone, not on where it stands.
    """

    def __init__(self, values: np.ndarray, base: np.uint64 = MULTIPLIER):
        up, self._down = _powers(base, len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def rolling(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` values."""
        count = max(0, len(self._sums) - length)
        return mixed((self._sums[length:] - self._sums[:count]) * self._down[:count])


class Words:
    """The words of a slice of texts: maximal runs of bytes in ``kept``, never across texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kept: np.ndarray):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kept[data]
        breaks = np.zeros(len(data) + 1, bool)
        breaks[offsets] = True
        here, before = inside[1:], inside[:-1]
        self.starts = np.flatnonzero((here & (breaks | ~before))[: len(data)])
        self.ends = np.flatnonzero(before & (breaks | ~here))
        #: Word numbers at which each text begins, and the end of the last.
        self.bounds = np.searchsorted(self.starts, offsets)

    def runs(self, length: int) -> np.ndarray:
        """First words of all runs of ``length`` consecutive words within a text."""
        first = np.arange(len(self.starts))
        return first[first + length <= np.repeat(self.bounds[1:], np.diff(self.bounds))]


def lists(counts: np.ndarray, **columns: np.ndarray) -> pa.Array:
    """A list of structs per text from flat columns; ``counts`` is the length of each list."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(ends), values)
