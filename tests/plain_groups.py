"""Duplicate groups found by comparing all pairs of records."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations


def near(a: str, b: str) -> bool:
    """Whether at most one character is inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return a == b
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :] and len(a) == len(b)


def plain_groups(rows: list[tuple[str, str | None, str | None]]) -> list[tuple[str, str, int]]:
    clean = lambda text: re.sub(r"[ \t\r\n]+", " ", (text or "").lower()).strip(" ")
    texts = [(key, clean(name), clean(address)) for key, name, address in rows]
    texts = sorted(t for t in texts if t[1] and t[2])
    group = {key: key for key, *_ in texts}

    def root(key: str) -> str:
        while group[key] != key:
            key = group[key]
        return key

    for (a, *one), (b, *other) in combinations(texts, 2):
        if near(one[0], other[0]) and near(one[1], other[1]):
            first, second = sorted((root(a), root(b)))
            group[second] = first
    sizes = Counter(root(key) for key in group)
    return [(key, root(key), sizes[root(key)]) for key in sorted(group) if sizes[root(key)] > 1]
