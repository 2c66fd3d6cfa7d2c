"""SimHash near-duplicates: fingerprints, links between close ones, and their components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.llm.tables import stored, text_bytes, unpacked, whole_row
from lakeline.operators.components import connected_components

SEED = 42
# Buckets with more table entries than this are linked by a search that returns a tree.
SMALL_BUCKET = 32


def fingerprint(text: bytes, words_each: int) -> int:
    """64-bit SimHash of a text's word shingles (A-Z lower-cased, white space collapsed)."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[: -words_each or None]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[words_each - 1 :] or ends[-1:], strict=False)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes)).view(">u8")[0])


def fingerprints(text: Column, words_each: int) -> Column:
    """:func:`fingerprint` of each text as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py(), words_each) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return of(text)


def segments(max_bits: int) -> list[tuple[int, int, int]]:
    """(lowest bit, width, radius) of the fingerprint's segments.

    If two fingerprints differ in at most ``max_bits`` bits, then in at least one segment they
    differ by no more than that segment's radius.
    """
    count = 3
    radius, spare = divmod(max_bits, count)
    cuts = [64 * i // count for i in range(count + 1)]
    return [
        (cuts[i], cuts[i + 1] - cuts[i], radius if i <= spare else radius - 1)
        for i in range(count)
        if i <= spare or radius > 0
    ]


def _ball(width: int, radius: int) -> list[int]:
    return [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def _table_entries(prints: DataFrame, max_bits: int, most_entries: int) -> DataFrame:
    """Index entries and probes: ``key``, ``part``, ``probe``, ``fp``.

    Every fingerprint is entered once per segment and looks up the ball around each segment.  A
    key with more than ``most_entries`` entries has them dealt over several parts, and so have the
    probes of every key in its ball, for all its fingerprints look there.  Each part of entries
    meets each part of probes, so together they still compare every entry with every probe.
    """
    fp = F.col("fp")
    tables = segments(max_bits)
    balls = [[F.lit(flip) for flip in _ball(width, radius)] for _, width, radius in tables]
    entry, probes = [], []
    for number, (low, width, _) in enumerate(tables):
        value = F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << width) - 1)) + F.lit(number << 32)
        entry.append(value)
        probes += [value.bitwiseXOR(flip) for flip in balls[number]]
    entries = prints.select("fp", F.explode(F.array(*entry)).alias("key"))
    lookups = prints.select("fp", F.explode(F.array(*probes)).alias("key"))
    full = stored(entries.groupBy("key").count().where(F.col("count") > most_entries), "full-keys")
    ball = F.element_at(F.array(*[F.array(*flips) for flips in balls]), F.shiftright("key", 32).cast("int") + 1)
    near_full = full.select("count", "key", F.explode(ball).alias("flip")).select(
        F.col("key").bitwiseXOR(F.col("flip")).alias("key"),
        F.when(F.col("flip") == 0, F.col("count")).otherwise(0).alias("held"),
        F.col("count").alias("asking"),
    )
    parts_of = lambda count: F.greatest(F.lit(1), F.ceil(F.sum(count) / most_entries)).cast("int")
    dealt = near_full.groupBy("key").agg(parts_of("held").alias("entry_parts"), parts_of("asking").alias("probe_parts"))
    rows = entries.withColumn("probe", F.lit(False)).unionByName(lookups.withColumn("probe", F.lit(True)))
    rows = rows.join(stored(dealt, "dealt-keys"), "key", "left").select(
        "key", "probe", "fp",
        F.coalesce("entry_parts", F.lit(1)).alias("entry_parts"),
        F.coalesce("probe_parts", F.lit(1)).alias("probe_parts"),
    )
    own = F.pmod(F.xxhash64("fp"), F.when(F.col("probe"), F.col("probe_parts")).otherwise(F.col("entry_parts")))
    others = F.when(F.col("probe"), F.col("entry_parts")).otherwise(F.col("probe_parts"))
    other = F.explode(F.sequence(F.lit(0), others - 1)).alias("other")
    part = F.when(F.col("probe"), F.col("other") * F.col("probe_parts") + F.col("own")).otherwise(
        F.col("own") * F.col("probe_parts") + F.col("other")
    )
    return rows.select("*", own.cast("int").alias("own"), other).select("key", part.alias("part"), "probe", "fp")


def _tree(values: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected among distinct fingerprints, one fewer than each
    component has members."""
    found, rest = [], values
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            node = queue.pop()
            near = np.bitwise_count(rest ^ node) <= max_bits
            if near.any():
                new = rest[near]
                found.append((np.full(len(new), node), new))
                queue.extend(new)
                rest = rest[~near]
    return found


def _bucket_links(bucket: np.ndarray, probe: np.ndarray, fp: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Verified links within runs of equal ``bucket``, whose entries come before their probes."""
    starts = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1))
    sizes = np.diff(np.append(starts, len(bucket)))
    entries = sizes - np.add.reduceat(probe.astype(np.int64), starts)
    found = []
    for i in np.flatnonzero(entries > SMALL_BUCKET):
        found += _tree(np.unique(fp[starts[i] : starts[i] + sizes[i]]), max_bits)
    entries[entries > SMALL_BUCKET] = 0
    asking = np.flatnonzero(probe)
    first, left = np.repeat(starts, sizes)[asking], np.repeat(entries, sizes)[asking]
    for step in range(int(left.max(initial=0))):
        open_ = left > step
        asking, first, left = asking[open_], first[open_], left[open_]
        a, b = fp[asking], fp[first + step]
        near = (a != b) & (np.bitwise_count(a ^ b) <= max_bits)
        found.append((a[near], b[near]))
    a = np.concatenate([np.zeros(0, np.uint64), *(x for x, _ in found)]).view(np.int64)
    b = np.concatenate([np.zeros(0, np.uint64), *(x for _, x in found)]).view(np.int64)
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def close_pairs(prints: DataFrame, max_bits: int, most_entries: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` within ``max_bits`` bits.

    Any two such fingerprints are connected by the links, directly or through others; dense
    groups are not expanded into all their pairs.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            key, part, probe, fp = (batch.column(i) for i in range(4))
            new = (key.to_numpy(), part.to_numpy(), probe.to_numpy(zero_copy_only=False), fp.to_numpy().view(np.uint64))
            if not len(new[0]):
                continue
            # Everything before the last bucket of this batch is complete.
            last = (new[0] == new[0][-1]) & (new[1] == new[1][-1])
            cut = int(np.argmax(last))
            if cut:
                yield joined([*held, tuple(x[:cut] for x in new)])
                held = []
            held.append(tuple(x[cut:] for x in new))
        if held:
            yield joined(held)

    def joined(pieces: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        key, part, probe, fp = (np.concatenate(x) for x in zip(*pieces, strict=True))
        bucket = np.cumsum((np.diff(key, prepend=key[:1]) != 0) | (np.diff(part, prepend=part[:1]) != 0))
        return _bucket_links(bucket, probe, fp, max_bits)

    entries = _table_entries(prints, max_bits, most_entries)
    dealt = entries.repartition("key", "part").sortWithinPartitions("key", "part", "probe")
    return dealt.mapInArrow(linked, "a bigint, b bigint")


def _components(docs: DataFrame, words_each: int, max_bits: int) -> DataFrame:
    """Per row: ``doc_id``, ``key`` (of its id and text), ``fp``, ``root`` and ``component_id``."""
    marked = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("key"), fingerprints(text_bytes(), words_each).alias("fp")
    )
    marked = stored(marked, "fingerprints")
    prints = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_pairs(prints.select("fp"), max_bits))
    grouped = stored(
        prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
            "fp", "first_id", F.coalesce("root", "fp").alias("root")
        ),
        "fingerprint-groups",
    )
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(least, "root").select("fp", "root", "component_id"), "fp")


def near_duplicates(docs: DataFrame, words_each: int = 4, max_bits: int = 4) -> DataFrame:
    """Components of documents whose SimHash fingerprints are linked.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the
    smallest ``doc_id`` reachable over links of at most ``max_bits`` differing bits.  Texts
    without words have fingerprint 0 and are linked like any other; NULL ids are kept but never
    become a component's id unless all its ids are NULL.
    """
    found = _components(docs, words_each, max_bits)
    return found.select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words_each: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each component of :func:`near_duplicates`, with its input columns.

    The one with the smallest ``doc_id`` stays (NULL last).  Where an id is repeated within a
    component, one of its rows stays.
    """
    found = _components(docs, words_each, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    chosen = found.groupBy("root").agg(F.min("key").alias("key")).select("key")
    rows = docs.select(whole_row(docs).alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    return unpacked(rows.join(chosen, "key", "left_semi").dropDuplicates(["key"]), "row", docs.columns, {})
