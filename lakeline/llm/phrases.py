"""Mine the word sequences that occur together more often than their parts would by chance.

Counting every sequence of up to five words would shuffle many times the corpus, though few of
them are frequent.  Toivonen's method reads the corpus twice instead of once per length: a sample
proposes the frequent phrases, and a full pass counts those and their negative border, the phrases
just outside whose parts were all proposed.  A border phrase that proves frequent shows what the
sample missed, and a further pass counts all that it makes possible.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeline.llm.tables import stored
from lakeline.llm.text import LOWER, WORD_MULTIPLIER, RunHash, Words, byte_class, mixed, slices

MOST_WORDS = 5
PIECE_END = byte_class((0x0A, 0x0D), *[(b, b) for b in b".,;:!?"])
WORD = ~(PIECE_END | byte_class((0x20, 0x20), (0x09, 0x09)))
# Known phrases are looked up in a bitmap of this many bits (8 MB) at any size of the corpus.  When
# it fills up, more phrases than necessary are counted, and none is lost.
FILTER_BITS = 1 << 26
_MAP_BITS = 1 << 15
# Counts that a task holds before it passes them on.
HELD = 1 << 22
# The first six bytes of a hash; filters use its first bits.
CUT = np.uint64(0xFFFFFFFFFFFF0000)
_SLOT_SHIFT = 64 - (FILTER_BITS.bit_length() - 1)


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bitmap of the hashes in column ``phrase``, built from fixed-size partial bitmaps."""
    slot = F.shiftrightunsigned("phrase", _SLOT_SHIFT)
    parts = phrases.groupBy(F.floor(slot / _MAP_BITS).alias("part")).agg(F.bitmap_construct_agg(slot % _MAP_BITS).alias("bits"))
    whole = np.zeros((FILTER_BITS // _MAP_BITS, _MAP_BITS // 8), np.uint8)
    for part, bits in parts.collect():
        whole[part] = np.frombuffer(bits, np.uint8)
    return whole.ravel()


def _in(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(_SLOT_SHIFT)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


class Phrases:
    """The phrases of a slice of texts by number of words: ``starts[n]`` are the words at which the
    phrases of ``n`` words begin, ``hashes[n]`` their hashes.

    Phrases stay within a piece.  Equal phrases of two languages have different hashes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray):
        self.data = LOWER[data]
        self.words = Words(self.data, offsets, WORD)
        self.text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(self.words.bounds))
        pieces = np.cumsum(PIECE_END[self.data])[self.words.starts] + self.text_of
        one = mixed(RunHash(self.data).of(self.words.starts, self.words.ends) ^ langs[self.text_of])
        begin = np.arange(len(one))
        self.starts, self.hashes = [begin, begin], [one, one]
        for n in range(2, MOST_WORDS + 1):
            begin = self.starts[-1]
            within = begin + n <= len(one)
            within[within] = pieces[begin[within] + n - 1] == pieces[begin[within]]
            begin = begin[within]
            self.starts.append(begin)
            self.hashes.append(mixed(self.hashes[-1][within] * WORD_MULTIPLIER + one[begin + n - 1]))

    def extending(self, n: int, marked: np.ndarray) -> np.ndarray:
        """Which phrases of ``n`` words have both their parts of ``n - 1`` words marked."""
        at = np.zeros(len(self.hashes[1]) + 1, bool)
        at[self.starts[n - 1][marked]] = True
        return at[self.starts[n]] & at[self.starts[n] + 1]


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Phrases, list[str]]]:
    for batch in batches:
        langs = batch["lang"].to_pylist()
        seeds = {lang: xxhash.xxh3_64_intdigest(lang) for lang in set(langs)}
        row = 0
        for data, offsets in slices(batch["bytes"]):
            own = langs[row : row + len(offsets) - 1]
            row += len(own)
            yield Phrases(data, offsets, np.array([seeds[lang] for lang in own], np.uint64)), own


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.argsort(keys)
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[: len(keys)])
    return keys[order][first], np.add.reduceat(counts[order], first) if len(first) else counts


def _buckets(texts: DataFrame) -> int:
    """Counts travel in blocks, one for each bucket of hashes; several buckets to a partition keep
    the partitions even."""
    return 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _often(texts: DataFrame, proposed: np.ndarray, lengths: range, min_count: int) -> DataFrame:
    """Hashes of the phrases of so many words that occur ``min_count`` times or more, among those
    whose parts are all proposed: single words, the proposed phrases and their negative border.

    The hashes are cut to six bytes.  Two phrases that then look equal can only add a phrase too
    many here, and all are counted again by their words.
    """
    known = texts.sparkSession.sparkContext.broadcast(proposed)
    buckets = _buckets(texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            # Sorted keys, the first byte of all before the second: most of those bytes repeat.
            edges = np.searchsorted((keys >> np.uint64(32)).astype(np.int64) * buckets >> 32, np.arange(buckets + 1))
            spans = list(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True))
            raw = keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6]
            counts = np.minimum(counts, min_count).astype("<u4").view(np.uint8).reshape(-1, 4)
            columns = [[np.ascontiguousarray(values[a:b].T).tobytes() for a, b in spans] for values in (raw, counts)]
            return pa.RecordBatch.from_arrays(
                [pa.array(range(buckets), pa.int32()), *[pa.array(c, pa.binary()) for c in columns]], ["bucket", "phrases", "counts"]
            )

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for found, _ in _scanned(batches):
            for n in lengths:
                hashes = found.hashes[n]
                if n > 1:
                    hashes = hashes[found.extending(n, _in(known.value, found.hashes[n - 1]))]
                held.append(np.unique(hashes & CUT, return_counts=True))
            if sum(len(keys) for keys, _ in held) > HELD:
                held = [_merged(held)]
                if len(held[0][0]) > HELD // 2:
                    yield blocks(*held.pop())
        if held:
            yield blocks(*_merged(held))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for phrases, counts in zip(batch["phrases"], batch["counts"], strict=True):
                raw = np.frombuffer(phrases.as_buffer(), np.uint8).reshape(6, -1)
                keys = np.zeros((raw.shape[1], 8), np.uint8)
                keys[:, :6] = raw.T
                counts = np.ascontiguousarray(np.frombuffer(counts.as_buffer(), np.uint8).reshape(4, -1).T)
                parts.append((keys.view(">u8").ravel().astype(np.uint64), counts.view("<u4").ravel().astype(np.int64)))
        if parts:
            keys, counts = _merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array(keys[counts >= min_count].view(np.int64))], ["phrase"])

    blocks = texts.mapInArrow(count, "bucket int, phrases binary, counts binary")
    return blocks.where("length(phrases) > 0").repartition("bucket").mapInArrow(add_up, "phrase bigint")


def _named_counts(texts: DataFrame, proposed: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """Count by their words all phrases that can be frequent.

    A phrase was counted before if its parts were proposed, and then ``frequent`` knows it.  Any
    other can be frequent if its parts can.  So one pass reaches everything that a missing proposal
    hid, however long, and nothing is left to expand.  The phrase without words counts all words.
    """
    bitmaps = texts.sparkSession.sparkContext.broadcast((proposed, frequent))
    buckets = _buckets(texts)
    names_of = ["lang", "words", "phrase"]
    one = pa.struct([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("count", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[int | str, tuple[str, int, str]] = {}
        counts: dict[int | str, int] = {}

        def blocks() -> pa.RecordBatch:
            langs, words, phrases = zip(*names.values(), strict=True)
            rows = pa.StructArray.from_arrays(
                [pa.array(c, field.type) for c, field in zip((langs, words, phrases, list(counts.values())), one, strict=True)], fields=list(one)
            )
            # Python's own hashes differ between processes.
            bucket = np.array([zlib.crc32(phrase.encode()) % buckets for phrase in phrases])
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(edges), rows.take(pa.array(order)))
            return pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), lists], ["bucket", "phrases"])

        for found, langs in _scanned(batches):
            proposed, frequent = bitmaps.value
            for lang, words in zip(langs, np.diff(found.words.bounds).tolist(), strict=True):
                names[lang] = (lang, 0, "")
                counts[lang] = counts.get(lang, 0) + words
            for n in range(1, MOST_WORDS + 1):
                possible = _in(frequent, found.hashes[n])
                if n > 1:
                    counted = found.extending(n, _in(proposed, found.hashes[n - 1]))
                    possible = np.where(counted, possible, found.extending(n, before))
                before = possible
                keys, places, times = np.unique(found.hashes[n][possible], return_index=True, return_counts=True)
                places = found.starts[n][possible][places]
                begins, ends = found.words.starts[places].tolist(), found.words.ends[places + n - 1].tolist()
                for key, time, place, begin, end in zip(keys.tolist(), times.tolist(), places.tolist(), begins, ends, strict=True):
                    if key in counts:
                        counts[key] += time
                    else:
                        phrase = b" ".join(found.data[begin:end].tobytes().split()).decode("utf-8", "replace")
                        names[key], counts[key] = (langs[found.text_of[place]], n, phrase), time
            if len(counts) > HELD // 8:
                yield blocks()
                names.clear(), counts.clear()
        if names:
            yield blocks()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [pa.Table.from_struct_array(batch["phrases"].flatten()) for batch in batches]
        if parts:
            table = pa.concat_tables(parts).group_by(names_of).aggregate([("count", "sum")])
            table = table.select([*names_of, "count_sum"]).rename_columns([*names_of, "count"])
            yield from table.combine_chunks().to_batches()

    blocks = texts.mapInArrow(count, "bucket int, phrases array<struct<lang: string, words: int, phrase: string, count: bigint>>")
    named = blocks.where("size(phrases) > 0").repartition("bucket")
    return named.mapInArrow(add_up, "lang string, words int, phrase string, count bigint")


def frequent_phrases(docs: DataFrame, min_count: int = 100, sample: float = 1 / 16) -> DataFrame:
    """Exact counts of all phrases of one to five words that occur ``min_count`` times or more.

    Returns ``lang``, ``words``, ``phrase`` and ``count``; the row with zero words holds the number
    of all words of its language.  ``sample`` changes the running time only: phrases that it does
    not propose are found through the negative border.
    """
    lang = F.coalesce(F.col("lang"), F.lit("und")).alias("lang")
    texts = docs.where("text <> ''").select(lang, F.col("text").cast("binary").alias("bytes"))
    some = stored(texts.sample(sample, seed=1), "phrase-sample")
    # Half of what a phrase at the limit has in the sample on average, so that few are missed.
    enough = max(1, int(min_count * sample / 2))
    proposed = np.zeros(FILTER_BITS // 8, np.uint8)
    for n in range(1, MOST_WORDS + 1):
        proposed |= phrase_filter(_often(some, proposed, range(n, n + 1), enough))
    frequent = phrase_filter(_often(texts, proposed, range(1, MOST_WORDS + 1), min_count))
    named = _named_counts(texts, proposed, frequent)
    return stored(named.where((F.col("count") >= min_count) | (F.col("words") == 0)), "frequent-phrases")


def collocations(docs: DataFrame, min_count: int = 100, absorbed_at: int = 100, most: int = 2000) -> DataFrame:
    """The phrases of two to five words that stand out most in each language.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and pieces into words
    at spaces and tabs.  A phrase that occurs ``min_count`` times or more is scored at the cut that
    explains it best: a thousand times its count ``a`` over what its parts' counts ``l`` and ``r``
    among ``n`` words let expect.  A phrase is left out if a longer one has ``absorbed_at`` percent
    of its occurrences or more.

    Returns per language the ``most`` highest scores (ties: more occurrences, then the phrase) as
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.  A NULL language is
    ``und``; NULL and empty texts have no words, and repeated rows count as often as they occur.
    """
    known = frequent_phrases(docs, min_count)
    counts = known.where("words > 0").select("lang", "phrase", "count")
    words = F.split("phrase", " ")
    candidates = known.where("words > 1").withColumnRenamed("count", "a")
    part = lambda first, length: F.array_join(F.slice(words, first, length), " ")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right")
    )
    total = known.where("words = 0").select("lang", F.col("count").alias("n"))
    side = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    exact = lambda name: F.col(name).cast("decimal(38,0)")
    scored = (
        cuts.join(side("left", "l"), ["lang", "left"])
        .join(side("right", "r"), ["lang", "right"])
        .join(total, "lang")
        .withColumn("above", exact("a") * exact("n") * 1000)
        .withColumn("below", exact("l") * exact("r"))
        .withColumn("score", F.expr("above DIV below"))
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
    )
    # A longer phrase never occurs more often than what it contains, so the next longer ones decide.
    inner = F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1)))
    longer = known.where("words > 2").select("lang", inner.alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(longer, ["lang", "phrase"], "left")
        .where("longer IS NULL OR 100 * longer < best.a * " + str(int(absorbed_at)))
        .select("lang", "phrase", *[f"best.{c}" for c in ("a", "l", "r", "n", "score")])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
