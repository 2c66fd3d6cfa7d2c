"""Find the word runs that documents share with a small set of reference texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.llm.tables import text_bytes
from lakeline.llm.text import ALPHANUMERIC, LOWER, WORD_MULTIPLIER, RunHash, Words, by_slice, lists

# The filter has this many bits whatever the size of the reference set: half a megabyte.
FILTER_BITS = 1 << 22
_MAP_BITS = 1 << 15
_RUNS = pa.struct(
    [("n_words", pa.int64()), ("runs", pa.list_(pa.struct([("place", pa.int64()), ("run", pa.binary()), ("slot", pa.int64())])))]
)


def word_runs(length: int, only: bytes | None = None, text: str = "text") -> Column:
    """``n_words`` of a text and its ``runs`` of ``length`` consecutive words.

    Words are runs of letters and digits with A-Z lower-cased.  Each run has its first word's
    ``place`` (from 0), its words joined by spaces, and its ``slot`` in the filter; given a
    filter, runs whose slot is not set are left out before they leave the scan.
    """
    wanted = None if only is None else np.frombuffer(only, np.uint8)

    def scan(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data = LOWER[data]
        words = Words(data, offsets, ALPHANUMERIC)
        hashes = RunHash(data).of(words.starts, words.ends)
        first = words.runs(length)
        slots = RunHash(hashes, WORD_MULTIPLIER).of(first, first + length) % np.uint64(FILTER_BITS)
        if wanted is not None:
            kept = (wanted[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
            first, slots = first[kept], slots[kept]
        found = data.tobytes()
        spans = [
            b" ".join([found[a:b] for a, b in zip(words.starts[i : i + length], words.ends[i : i + length], strict=True)])
            for i in first
        ]
        text_of = np.searchsorted(words.bounds, first, "right") - 1
        counts = np.bincount(text_of, minlength=len(offsets) - 1)
        runs = lists(counts, place=first - words.bounds[text_of], run=pa.array(spans, pa.binary()), slot=slots.astype(np.int64))
        return pa.StructArray.from_arrays([pa.array(np.diff(words.bounds)), runs], ["n_words", "runs"])

    @F.arrow_udf("struct<n_words: bigint, runs: array<struct<place: bigint, run: binary, slot: bigint>>>")
    def found(texts: pa.Array) -> pa.Array:
        return by_slice(texts, scan, _RUNS)

    return found(text_bytes(text))


def slot_filter(runs: DataFrame, size: int = FILTER_BITS) -> bytes:
    """A filter of ``size`` bits with one set for each ``slot`` in ``runs``, built from fixed-size
    partial bitmaps."""
    maps = runs.groupBy(F.floor(F.col("slot") / _MAP_BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot") % _MAP_BITS).alias("bits")
    )
    whole = bytearray(size // 8)
    for part, bits in maps.collect():
        whole[part * _MAP_BITS // 8 : part * _MAP_BITS // 8 + len(bits)] = bits
    return bytes(whole)
