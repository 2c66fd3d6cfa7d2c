"""Find stretches of text that repeat themselves at once, and collapse them to one period.

Generated and scraped texts get stuck: the same words, lines or paragraphs follow each other over
and over.  A suffix automaton of such a stretch knows every string in it.  Its links form a tree
in which the strings that end at a word lie on one path from the root; each path segment carries
the place where its strings ended last.  Appending a word recolours that path, and a segment whose
last place is no further back than its strings are long shows two equal neighbours: a square.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeline.llm.tables import text_bytes, unpacked, whole_row
from lakeline.llm.text import MULTIPLIER, mixed

_FOUND = (
    T.StructType()
    .add("runs", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])))
    .add("collapsed", T.StringType())
)
_RUNS = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))


def possible_stretches(codes: np.ndarray, shortest: int) -> Iterator[tuple[int, int]]:
    """Where runs can be: every run of ``shortest`` words or more lies within one of these.

    Each word of a run stands in a sequence of ``shortest // 2`` words that the run holds again,
    at most half the run's length away.  Stretches covered by such sequences are narrowed until
    their own length allows for all distances in them.
    """
    size = max(1, shortest // 2)
    if len(codes) < max(2, shortest):
        return
    count = len(codes) - size + 1
    hashes = np.zeros(count, np.uint64)
    for i in range(size):
        hashes = mixed(hashes * MULTIPLIER + codes[i : i + count].astype(np.uint64))
    order = np.argsort(hashes, kind="stable")
    equal = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    apart = order[equal + 1] - order[equal]
    nearest = np.full(count, len(codes))
    nearest[order[equal + 1]] = apart
    nearest[order[equal]] = np.minimum(nearest[order[equal]], apart)
    open_stretches = [(0, len(codes))]
    while open_stretches:
        first, last = open_stretches.pop()
        places = first + np.flatnonzero(nearest[first : last - size + 1] <= (last - first) // 2)
        if not len(places):
            continue
        gaps = np.flatnonzero(np.diff(places) > size)
        found = list(zip(places[np.append(0, gaps + 1)].tolist(), (places[np.append(gaps, -1)] + size).tolist(), strict=True))
        if found == [(first, last)]:
            yield first, last
        else:
            open_stretches += [(a, b) for a, b in found if b - a >= shortest]


def suffix_automaton(codes: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Length of the longest string and suffix link of every state, and the state of each prefix."""
    length, link, edges, prefixes = [0], [-1], [{}], []
    last = 0
    for code in codes:
        state, at = len(length), last
        length.append(length[last] + 1)
        link.append(0)
        edges.append({})
        while at >= 0 and code not in edges[at]:
            edges[at][code] = state
            at = link[at]
        if at >= 0:
            target = edges[at][code]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                twin = len(length)
                length.append(length[at] + 1)
                link.append(link[target])
                edges.append(edges[target].copy())
                link[target] = link[state] = twin
                while at >= 0 and edges[at].get(code) == target:
                    edges[at][code] = twin
                    at = link[at]
        last = state
        prefixes.append(state)
    return length, link, prefixes


class LastPlaces:
    """Where the strings of each state ended last, kept per path segment.

    :meth:`access` recolours the path from the root to a state, as the operation of that name does
    in link-cut trees.  The tree is complete beforehand, so its paths are split once by their
    heaviest branches.  Each branch holds its segments as a stack, the one nearest the root on top;
    a recoloured segment is gone, so the work is logarithmic per word on average.
    """

    def __init__(self, length: list[int], link: list[int]):
        order = np.argsort(length, kind="stable").tolist()
        weight, heaviest = [1] * len(length), [0] * len(length)
        for state in reversed(order[1:]):
            parent = link[state]
            weight[parent] += weight[state]
            if not heaviest[parent] or weight[state] > weight[heaviest[parent]]:
                heaviest[parent] = state
        self._top = list(range(len(length)))
        for state in order[1:]:
            if heaviest[link[state]] == state:
                self._top[state] = self._top[link[state]]
        self._length, self._link = length, link
        self._segments: dict[int, list[tuple[int, int]]] = {}

    def access(self, state: int, place: int) -> Iterator[tuple[int, int]]:
        """Colour the path to ``state`` with ``place``; yields each former segment's longest
        string on the path and its last place."""
        while state > 0:
            longest, top = self._length[state], self._top[state]
            segments = self._segments.setdefault(top, [])
            reached = 0
            while segments and segments[-1][0] <= longest:
                reached, before = segments.pop()
                yield reached, before
            if segments and reached < longest:
                yield longest, segments[-1][1]
            segments.append((longest, place))
            state = self._link[top]


def _agreed_until(codes: np.ndarray, place: int, period: int) -> int:
    """The first word from ``place`` on that differs from the word ``period`` before it."""
    block = 64
    while place < len(codes):
        ahead = codes[place : place + block]
        differ = np.flatnonzero(ahead != codes[place - period : place - period + len(ahead)])
        if len(differ):
            return place + int(differ[0])
        place, block = place + len(ahead), block * 4
    return len(codes)


def runs_in(codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """All ``(start, length, period)`` of maximal stretches with a smallest period of at most half
    their length."""
    length, link, prefixes = suffix_automaton(codes.tolist())
    places = LastPlaces(length, link)
    known_until: dict[int, int] = {}
    for end, state in enumerate(prefixes):
        for longest, before in places.access(state, end):
            period = end - before
            # The first square of a run ends two periods after the run's start.
            if period <= longest and end >= known_until.get(period, 0):
                known_until[period] = stop = _agreed_until(codes, end + 1, period)
                start = end - 2 * period + 1
                yield start, stop - start, period


def text_runs(words: Sequence[bytes], shortest: int) -> list[tuple[int, int, int]]:
    """The runs of at least ``shortest`` words, by start and then period."""
    if len(words) < max(2, shortest):
        return []
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    return sorted(
        (first + start, length, period)
        for first, last in possible_stretches(codes, shortest)
        for start, length, period in runs_in(codes[first:last])
        if length >= shortest
    )


def collapse_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Find the runs of each text and keep one period of each.

    Words stand between ASCII white space and are numbered from 0.  A run is a stretch of at least
    ``shortest`` words, and of twice its smallest period, that no neighbouring word extends.

    Returns the input columns plus ``runs`` (start, length and period in words, by start and then
    period) and ``collapsed``: the words, joined by single spaces, without those that any run holds
    after its first period.  A NULL, empty or blank text has no runs and collapses to an empty
    text.  Each row is treated alone, so repeated rows give repeated results.  A stretch that
    repeats itself takes about a kilobyte of memory per word while it is searched.
    """

    @F.arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for text in texts:
            words = text.as_py().split()
            own = text_runs(words, shortest)
            if own:
                dropped = np.zeros(len(words) + 1, np.int32)
                for start, length, period in own:
                    dropped[start + period] += 1
                    dropped[start + length] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
            runs.append([{"start": a, "length": b, "period": c} for a, b, c in own])
            collapsed.append(b" ".join(words).decode("utf-8", "replace"))
        return pa.StructArray.from_arrays([pa.array(runs, _RUNS), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    made = docs.select(whole_row(docs).alias("row"), found(text_bytes()).alias("made"))
    return unpacked(made, "row", docs.columns, {"runs": F.col("made.runs"), "collapsed": F.col("made.collapsed")})
