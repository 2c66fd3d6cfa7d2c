"""Remove every long string that occurs more than once in a table of texts.

Comparing all suffixes of all texts at once needs one machine.  Here each start of a string is
first assigned to an anchor: the 32-byte run with the smallest hash inside the string.  Equal
strings have equal anchors at equal distances, so only windows around the same anchor need to be
compared, and they are compared aligned on it.  Each group of windows gets its collection
Burrows-Wheeler order column by column, one byte of every window per round, together with the
common prefixes of neighbours.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.llm.spans import without_spans
from lakeline.llm.tables import stored, text_bytes, unpacked, whole_row
from lakeline.llm.text import RunHash, by_slice, lists

ANCHOR = 32
# Fills windows where they have no text; this byte does not occur in UTF-8.
NO_BYTE = 0xFF


def anchors(text: Column, length: int) -> Column:
    """Per text, its string starts grouped by anchor.

    ``anchor`` is the anchor's hash, ``at`` its place, ``first`` and ``last`` the starts assigned
    to it (the end exclusive), and ``content`` a digest of the bytes those strings span.
    """
    kind = pa.list_(
        pa.struct([("anchor", pa.int64()), ("content", pa.int64()), ("at", pa.int32()), ("first", pa.int32()), ("last", pa.int32())])
    )

    def scan(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        starts = _starts(offsets, length)
        if not len(starts):
            empty = np.zeros(0, np.int64)
            return lists(np.zeros(len(offsets) - 1, int), anchor=empty, content=empty, at=empty, first=empty, last=empty)
        hashed = RunHash(data)
        runs = hashed.rolling(ANCHOR)
        place = _leftmost_least(runs, length - ANCHOR + 1)[starts]
        new = np.flatnonzero(np.append(True, (np.diff(place) != 0) | (np.diff(starts) != 1)))
        first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1] + 1
        place = place[new]
        text_of = np.searchsorted(offsets, first, "right") - 1
        begin = offsets[text_of]
        return lists(
            np.bincount(text_of, minlength=len(offsets) - 1),
            anchor=runs[place].view(np.int64),
            content=hashed.of(first, last - 1 + length).view(np.int64),
            at=place - begin,
            first=first - begin,
            last=last - begin,
        )

    @F.arrow_udf("array<struct<anchor: bigint, content: bigint, at: int, first: int, last: int>>")
    def found(texts: pa.Array) -> pa.Array:
        return by_slice(texts, scan, kind)

    return found(text)


def _starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """All places where a string of ``length`` bytes begins within one text."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    skipped = np.concatenate([[0], np.cumsum(np.diff(offsets) - counts)])[:-1]
    return np.arange(counts.sum()) + np.repeat(skipped, counts)


def _leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values, the place of its smallest (the first of equals)."""
    size = -(-len(values) // width) * width
    ranked = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    ranked[: len(values)] = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    blocks = ranked.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return (np.minimum(onward[:count], upto[width - 1 : width - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def repeated_columns(windows: np.ndarray, length: int) -> np.ndarray:
    """Where aligned windows share a string: flags by column and window.

    ``windows`` has a row per window.  Columns are written to an external file from the last to
    the first and read back in that order.  Each round puts one byte in front of every window's
    suffix: a stable sort by that byte turns the order of the shorter suffixes into the order of
    the longer ones, and the first difference between new neighbours is the nearest one among the
    rows that stood between them.
    """
    count, width = windows.shape
    order = np.arange(count)
    differ = np.full(count + 1, width, np.int32)
    flags = np.zeros((width, count), bool)
    with tempfile.TemporaryFile() as file:
        np.ascontiguousarray(windows.T[::-1]).tofile(file)
        file.seek(0)
        for column in range(width - 1, -1, -1):
            symbols = np.frombuffer(file.read(count), np.uint8)[order]
            moved = np.argsort(symbols, kind="stable")
            symbols = symbols[moved]
            same = np.flatnonzero(symbols[1:] == symbols[:-1])
            now = np.full(count + 1, column, np.int32)
            if len(same):
                between = np.stack([moved[same] + 1, moved[same + 1] + 1], axis=1).ravel()
                now[same + 1] = np.minimum.reduceat(differ, between)[::2]
            order, differ = order[moved], now
            equal = np.flatnonzero(differ[1:count] - column >= length)
            flags[column, order[equal]] = flags[column, order[equal + 1]] = True
    return flags


def _group_spans(length: int, batch_windows: int):
    """For windows sorted by group: the repeated strings of each, as byte spans of its text."""

    def spans(rows: pa.Table) -> pa.RecordBatch:
        at, first, last = (rows[c].to_numpy().astype(np.int64) for c in ("at", "first", "last"))
        left = int((first - at).min())
        width = int((last - at).max()) - left + length - 1
        windows = np.full((len(at), width), NO_BYTE, np.uint8)
        for i, (begin, value) in enumerate(zip(first - at - left, rows["bytes"], strict=True)):
            value = np.frombuffer(value.as_buffer(), np.uint8)
            windows[i, begin : begin + len(value)] = value
        flags = np.zeros((len(at), width + 2), np.int8)
        flags[:, 1:-1] = repeated_columns(windows, length).T
        places = np.arange(width) + left
        flags[:, 1:-1] &= (places >= (first - at)[:, None]) & (places < (last - at)[:, None])
        row, begin = np.nonzero(np.diff(flags, axis=1) == 1)
        _, end = np.nonzero(np.diff(flags, axis=1) == -1)
        shift = at[row] + left
        key = rows["key"].to_numpy()[row]
        return pa.RecordBatch.from_arrays(
            [pa.array(key), pa.array((begin + shift).astype(np.int32)), pa.array((end + shift).astype(np.int32))],
            ["key", "first", "last"],
        )

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch["group"].to_numpy()
            cut = int(np.argmax(groups == groups[-1]))
            if cut and sum(b.num_rows for b in held) + cut >= batch_windows:
                yield spans(pa.Table.from_batches([*held, batch[:cut]]))
                held, batch = [], batch[cut:]
            held.append(batch)
        if held:
            yield spans(pa.Table.from_batches(held))

    return grouped


def _collapsed(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split off what equal windows settle: all strings of a window that occurs twice are repeated.

    Returns their spans, and the windows with one representative of each content.
    """
    one = F.first(F.struct(*[c for c in windows.columns if c not in ("group", "content", "copies")])).alias("one")
    distinct = windows.groupBy("group", "content").agg(F.sum("copies").alias("copies"), one)
    distinct = stored(distinct.select("group", "content", "copies", "one.*"), "distinct-windows")
    twice = distinct.where("copies > 1").select("group", "content")
    return windows.join(twice, ["group", "content"], "left_semi").select("key", "first", "last"), distinct


def _split_groups(windows: DataFrame, length: int, most_windows: int) -> tuple[list[DataFrame], DataFrame]:
    """Cut groups of more than ``most_windows`` windows until all fit a task.

    The starts of such a group are cut into blocks; all strings that start in one block share the
    bytes from its last start to the end of its first string, so those bytes refine the group.
    Blocks are halved each time.  At one start per block the shared bytes are the whole string,
    and equal windows collapse into one.
    """
    fields = ["group", "key", "at", "first", "last", "bytes"]
    settled, fitting, block = [], [], 256
    while True:
        full = stored(windows.groupBy("group").count().where(F.col("count") > most_windows).select("group"), "full-groups")
        if full.isEmpty() or not block:
            return settled, reduce(DataFrame.unionByName, [*fitting, windows.select(*fields)])
        fitting.append(windows.join(full, "group", "left_anti").select(*fields))
        low, high = F.col("first") - F.col("at"), F.col("last") - 1 - F.col("at")
        blocks = F.sequence(F.floor(low / block).cast("int"), F.floor(high / block).cast("int"))
        cut = windows.join(full, "group").withColumn("block", F.explode(blocks))
        begin = F.col("at") + F.col("block") * block
        first, last = F.greatest("first", begin), F.least("last", begin + block)
        piece = lambda a, b: F.substring("bytes", a - F.col("first") + 1, b - a)
        shared = piece(begin + block - 1, begin + length)
        cut = cut.select(
            F.xxhash64("group", "block", shared).alias("group"),
            "key", "at", first.alias("first"), last.alias("last"), "copies",
            piece(first, last - 1 + length).alias("bytes"),
        ).withColumn("content", F.xxhash64("bytes", F.col("first") - F.col("at")))
        spans, windows = _collapsed(stored(cut, "split-windows"))
        settled.append(spans)
        block //= 2


def drop_repeated_strings(docs: DataFrame, length: int = 400, most_windows: int = 20_000) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are compared as UTF-8 bytes, within and across documents but never over the end of one;
    overlapping strings count, and all are judged on the input.  Every occurrence goes.

    Returns the input columns plus ``kept`` (the remaining bytes, which may begin or end within a
    character) and ``removed`` (maximal byte spans of the original).  NULL counts as empty; texts
    shorter than ``length`` stay whole.  Each row is a document, so a repeated row repeats its
    text.
    """
    key = F.xxhash64("doc_id", "text")
    found = stored(docs.select(key.alias("key"), F.inline(anchors(text_bytes(), length))), "anchors")
    groups = found.groupBy("anchor").agg(
        F.count("*").alias("windows"), (F.min("content") == F.max("content")).alias("equal")
    )
    # Stored first, so that the join can split the partition of an anchor that very many texts share.
    groups = stored(groups.where("windows > 1").drop("windows"), "anchor-groups")
    shared = stored(found.join(groups, "anchor"), "shared-anchors")
    settled, distinct = _collapsed(
        shared.where("NOT equal").drop("equal").withColumnRenamed("anchor", "group").withColumn("copies", F.lit(1).cast("bigint"))
    )
    texts = docs.select(key.alias("key"), text_bytes().alias("bytes"))
    part = F.substring("bytes", F.col("first") + 1, F.col("last") - F.col("first") + length - 1)
    # Repeated rows have one key, so each window may find its text more than once.
    windows = distinct.join(texts, "key").withColumn("bytes", part).dropDuplicates(["group", "content"])
    windows = stored(windows, "windows")
    more, windows = _split_groups(windows, length, most_windows)
    compared = windows.repartition("group").sortWithinPartitions("group").mapInArrow(
        _group_spans(length, most_windows // 4), "key bigint, first int, last int"
    )
    every = reduce(DataFrame.unionByName, [shared.where("equal").select("key", "first", "last"), settled, *more, compared])
    spans = every.groupBy("key").agg(
        F.collect_set(F.struct("first", (F.col("last") + length - 1).alias("last"))).alias("spans")
    )
    cut = (
        docs.select(whole_row(docs).alias("row"), key.alias("key"))
        .join(spans, "key", "left")
        .select("row", without_spans(F.coalesce("row.text", F.lit("")).cast("binary"), "spans").alias("made"))
    )
    return unpacked(cut, "row", docs.columns, {"kept": F.col("made.kept"), "removed": F.col("made.removed")})
