"""Remove passages that an earlier document already has."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.llm.seeds import slot_filter
from lakeline.llm.spans import without_spans
from lakeline.llm.tables import stored, text_bytes, unpacked, whole_row
from lakeline.llm.text import ALPHANUMERIC, LOWER, WORD_MULTIPLIER, RunHash, Words, by_slice, byte_class, lists

SENTENCE_END = byte_class((0x0A, 0x0A), (0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F))
# Among so many neighbouring word pairs, at least one starts a passage.
WINDOW = 10
# A second factor for run hashes, so that a digest has 128 bits.
CHECK_MULTIPLIER = np.uint64(0xA0761D6478BD642F)
# Shared passages are looked up in a bitmap of this many bits (8 MB) at any size of the corpus.
# When it fills up, more passages are shuffled, and the result stays the same.
FILTER_BITS = 1 << 26


def _over_windows(pick: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``length`` values."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = pick(values[:-step], values[step:])
        covered += step
    return values


def least_of_windows(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flags the word pairs with the smallest hash, or tied for it, in any window of ``WINDOW``
    pairs.  ``hashes`` has one value per pair; windows never cross the ``bounds`` of the texts."""
    if len(hashes) < WINDOW:
        return np.zeros(len(hashes), bool)
    least = _over_windows(np.minimum, hashes, WINDOW)
    first = np.arange(len(least))
    least[first + WINDOW >= bounds[np.searchsorted(bounds, first, "right")]] = 0
    # The largest minimum of the windows around a pair is its own hash only if it is one of them.
    return _over_windows(np.maximum, np.pad(least, WINDOW - 1), WINDOW) == hashes


def passages(text: Column, least_words: int, only: bytes | None = None) -> Column:
    """The passages of each text: ``digest`` and ``check`` (64 bits each), ``first``, ``last``,
    ``again``.

    A passage is a run of ``least_words`` words.  One starts and one ends with each sentence, line
    and text, and one starts with the word pair of the smallest hash in every window of ``WINDOW``
    pairs (with all of them on ties).  So any run of ``least_words + WINDOW`` words that texts
    share has a passage in common, whatever stands around it, and fewer than ``WINDOW`` words at
    either edge of a longer run are outside all of them.  Words are cut and compared without case
    and punctuation.  ``first`` and ``last`` are byte offsets in the text, the end exclusive;
    ``again`` marks a passage that the same text already had, without overlap.  Given a filter of
    digests, passages outside it are left out unless the text itself repeats them.
    """
    kind = pa.list_(
        pa.struct(
            [("digest", pa.int64()), ("check", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("again", pa.bool_())]
        )
    )
    wanted = None if only is None else np.frombuffer(only, np.uint8)

    def scan(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        words = Words(data, offsets, ALPHANUMERIC)
        ended = np.concatenate([[0], np.cumsum(SENTENCE_END[data])])
        count = len(words.starts)
        hashes = RunHash(LOWER[data]).of(words.starts, words.ends)
        runs = RunHash(hashes, WORD_MULTIPLIER)
        edges = np.zeros(count + 1, bool)
        edges[words.bounds] = True
        edges[1:count] |= ended[words.starts[1:]] > ended[words.ends[:-1]]
        opens = edges.copy()
        opens[: max(0, count + 1 - least_words)] |= edges[least_words:]
        opens[: max(0, count - 1)] |= least_of_windows(runs.rolling(2), words.bounds)
        first = np.flatnonzero(opens[:count])
        end = first + least_words
        text_of = np.searchsorted(words.bounds, first, "right") - 1
        inside = end <= words.bounds[text_of + 1]
        first, end, text_of = first[inside], end[inside], text_of[inside]
        digests = runs.of(first, end)
        checks = RunHash(hashes, CHECK_MULTIPLIER).of(first, end)
        # A passage reaches to the next word, or to the end of its text.
        after = np.append(words.starts, len(data))[end]
        after = np.minimum(after, offsets[text_of + 1])
        order = np.lexsort((first, checks, digests, text_of))
        fresh = np.ones(len(first), bool)
        fresh[1:] = (np.diff(digests[order]) != 0) | (np.diff(checks[order]) != 0) | (np.diff(text_of[order]) != 0)
        earliest = order[np.maximum.accumulate(np.where(fresh, np.arange(len(first)), 0))]
        again = np.zeros(len(first), bool)
        again[order] = first[order] >= end[earliest]
        kept = np.ones(len(first), bool)
        if wanted is not None:
            slots = digests % np.uint64(FILTER_BITS)
            kept = again | ((wanted[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1)
        begin = offsets[text_of]
        return lists(
            np.bincount(text_of[kept], minlength=len(offsets) - 1),
            digest=digests[kept].view(np.int64),
            check=checks[kept].view(np.int64),
            first=(words.starts[first] - begin)[kept].astype(np.int32),
            last=(after - begin)[kept].astype(np.int32),
            again=again[kept],
        )

    @F.arrow_udf("array<struct<digest: bigint, check: bigint, first: int, last: int, again: boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        return by_slice(texts, scan, kind)

    return found(text)


def drop_repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """Keep each passage in the document with the smallest ``doc_id`` and remove it elsewhere.

    Within the document that keeps a passage, only its first occurrence stays.  Digests are
    counted with partial aggregation.  A second scan then picks the passages that other documents
    may share, and only these are shuffled and joined to the repeated digests, so a passage in very
    many documents is never gathered in one task.

    Returns the input columns with ``text`` cleaned, plus ``removed``: merged byte spans of the
    original UTF-8 text.  NULL and empty texts come back empty; texts shorter than ``least_words``
    words stay as they are.  Rows that repeat a ``doc_id`` count as one document, and NULL ids
    rank last.
    """
    digest = ["digest", "check"]
    every = docs.select("doc_id", F.inline(passages(text_bytes(), least_words)))
    shared = (
        every.where("NOT again").groupBy(*digest)
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"))
        .where("documents > 1").select(*digest, "keeper")
    )
    # Stored first, so that the join can split the partition of a passage that very many texts share.
    shared = stored(shared, "shared-passages")
    slots = shared.select(F.col("digest").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot"))
    key = F.xxhash64("doc_id", "text")
    likely = docs.select(
        "doc_id", key.alias("key"), F.inline(passages(text_bytes(), least_words, slot_filter(slots, FILTER_BITS)))
    )
    repeated = likely.join(shared, digest, "left").where(
        F.col("again") | (F.col("keeper").isNotNull() & ~F.col("keeper").eqNullSafe(F.col("doc_id")))
    )
    spans = repeated.groupBy(F.col("doc_id").alias("of"), F.col("key").alias("of_key")).agg(
        F.collect_set(F.struct("first", "last")).alias("spans")
    )
    cleaned = (
        docs.select(whole_row(docs).alias("row"), key.alias("key"))
        .join(spans, (F.col("key") == F.col("of_key")) & F.col("row.doc_id").eqNullSafe(F.col("of")), "left")
        .select("row", without_spans(F.coalesce("row.text", F.lit("")).cast("binary"), "spans").alias("made"))
    )
    return unpacked(cleaned, "row", docs.columns, {"text": F.col("made.kept").cast("string"), "removed": F.col("made.removed")})
