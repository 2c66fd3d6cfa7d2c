"""Operators on whole texts against plain Python versions.

All texts, passages, licenses and credentials here are made up for the tests.
"""

import collections
import hashlib
import random
import re
import string

import pytest
import xxhash
from pyspark.sql import functions as F

from lakeline.llm.decontaminate import benchmark_matches, without_benchmark
from lakeline.llm.license_scan import NOTICES, scan_licenses
from lakeline.llm.line_dedup import drop_common_lines
from lakeline.llm.secret_scan import find_secrets
from lakeline.llm.simhash import _table_entries, close_pairs, fingerprint, near_duplicates, without_near_duplicates
from lakeline.llm.substring_dedup import drop_repeated_passages
from lakeline.llm.suffix_dedup import drop_repeated_strings

SCHEMA = "doc_id long, text string, source string, `row` string, n_lines long, `a.b` int"

SCHEMA_COLUMNS = ["doc_id", "text", "source", "row", "n_lines", "a.b"]


def table(spark, texts, schema=SCHEMA):
    """Documents with columns whose names clash with helpers or results."""
    return spark.createDataFrame([(i, t, "s", "r", -1, 7) for i, t in enumerate(texts)], schema)


def odd_texts():
    return [None, "", " ", "\n\n", "é" * 5000, "word " * 30_000, "Ünïcode tëxt", "a", "A", "a"]


def sentences(rng, count, words=9):
    made = [" ".join("".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(words)) for _ in range(count)]
    return " ".join(s.capitalize() + "." for s in made)


def without_repeats(texts, length):
    seen = collections.Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        cut = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                cut[i : i + length] = b"\1" * length
        out.append(bytes(b for b, gone in zip(t, cut, strict=True) if not gone))
    return out


@pytest.mark.parametrize("most_windows", [20_000, 4])
def test_repeated_strings_equal_brute_force(spark, most_windows):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    shared = [word(n) for n in (60, 90, 150, 70)]
    texts = [None, "", "a" * 300, "ab" * 100]
    for _ in range(80):
        text = "".join(rng.choice([*shared, word(rng.randint(0, 80))]) for _ in range(rng.randint(0, 6)))
        texts.append(rng.choice(texts) if rng.random() < 0.3 else text)
    found = drop_repeated_strings(table(spark, texts), 60, most_windows)
    got = {r["doc_id"]: bytes(r["kept"]) for r in found.select("doc_id", "kept").collect()}
    assert list(map(got.get, range(len(texts)))) == without_repeats([(t or "").encode() for t in texts], 60)


def test_text_longer_than_a_slice_equals_brute_force(spark):
    rng = random.Random(9)
    shared = "".join(rng.choices("abcdef", k=500))
    part = lambda n: "".join(rng.choices("abcdef", k=n))
    long = part(1_100_000) + shared + part(1_200_000) + shared + part(300)
    texts = ["x" + shared[:450], long]
    rows = {r["doc_id"]: r for r in drop_repeated_strings(table(spark, texts), 400).select("doc_id", "kept", "removed").collect()}
    want = without_repeats([t.encode() for t in texts], 400)
    assert [bytes(rows[i]["kept"]) for i in range(2)] == want and len(rows[1]["removed"]) == 2


def test_common_lines_equal_brute_force(spark):
    rng = random.Random(1)
    texts = ["\n".join(rng.choice(["Menu", " menu\t", "É", "é", "", f"own {i}"]) for _ in range(5)) for i in range(40)]
    texts += odd_texts()
    key = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    lines = [(t or "").split("\n") for t in texts]
    seen = collections.Counter(k for found in lines for k in {key(x) for x in found} - {""})
    rows = drop_common_lines(table(spark, texts), 10).collect()
    assert rows[0].asDict().keys() == {"doc_id", "source", "row", "a.b", "text", "n_lines", "n_dropped"}
    for r in rows:
        kept = [x for x in lines[r["doc_id"]] if seen[key(x)] < 10]
        assert (r["text"], r["n_lines"], r["n_dropped"]) == ("\n".join(kept), len(lines[r["doc_id"]]), len(lines[r["doc_id"]]) - len(kept))


def test_fingerprint_is_the_majority_of_the_shingle_hashes():
    for text in [b"", b" ", b"a", b"A b c", b"a b c d", b"a b c d e a b c d e", " ñ  é\tx y\nz w".encode()]:
        words = text.lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text, 4) == want


def groups(nodes, pairs):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("most_entries", [20_000, 2])
def test_close_fingerprints_are_connected_as_by_brute_force(spark, most_entries):
    rng = random.Random(2)
    prints = {0, (1 << 63) - 1, -1}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 60)):
            value ^= sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 4))) & ((1 << 64) - 1)
            prints.add(value - (value >> 63 << 64))
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4]
    found = close_pairs(spark.createDataFrame([(p,) for p in prints], "fp long"), 4, most_entries).collect()
    assert {tuple(r) for r in found} <= set(near)
    assert groups(prints, found) == groups(prints, near)


def test_no_part_of_a_crowded_segment_grows_with_it(spark):
    """All fingerprints share a segment, so all look up the keys around it."""
    prints = spark.range(3000).select((F.xxhash64("id").bitwiseAND(F.lit(-1 << 21)) + 5).alias("fp"))
    parts = _table_entries(prints, 4, most_entries=100).groupBy("key", "part").count()
    assert parts.agg(F.max("count")).first()[0] < 400


def test_near_duplicates_keep_one_of_each_group(spark):
    texts = [*odd_texts(), "one two three four five", "One two  three four five"]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(table(spark, texts)).collect()}
    assert found[0] == found[1] == found[2] == found[3] == 0
    assert found[7] == found[8] == found[9] == 7 and found[10] == found[11] == 10
    kept = without_near_duplicates(table(spark, texts).unionByName(table(spark, texts)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(found.values()))
    assert kept.columns == table(spark, []).columns


def test_repeated_passage_stays_in_the_first_document_only(spark):
    rng = random.Random(3)
    shared = sentences(rng, 8)
    own = [sentences(rng, 5) for _ in range(4)]
    texts = [f"{own[0]} {shared} {own[1]}", f"{own[2]} {shared}\n{own[3]}", sentences(rng, 9), f"{shared} {shared}", *odd_texts()[:7]]
    rows = {r["doc_id"]: r for r in drop_repeated_passages(table(spark, texts)).collect()}
    assert rows[0]["text"] == texts[0] and rows[2]["text"] == texts[2]
    assert shared[:60] not in rows[1]["text"] and own[2] in rows[1]["text"] and own[3] in rows[1]["text"]
    for i, row in rows.items():
        whole, at, kept = (texts[i] or "").encode(), 0, b""
        for first, last in row["removed"]:
            kept, at = kept + whole[at:first], last
        assert row["text"].encode() == kept + whole[at:]


def test_removed_passages_against_all_word_windows(spark):
    """Every removed word stands in a run of 20 words that came before, and a run of 30 words or
    more that an earlier document has loses all but nine words at either edge."""
    rng = random.Random(17)
    words = lambda n: " ".join("".join(rng.choices("abé1", k=rng.randint(1, 4))) for _ in range(n))
    shared = [words(rng.randint(15, 90)) for _ in range(12)]
    texts = [" ".join(rng.choice([words(rng.randint(1, 40)), rng.choice(shared).upper(), rng.choice(shared) + ".\n"]) for _ in range(8)) for _ in range(40)]
    rows = {r["doc_id"]: r["removed"] for r in drop_repeated_passages(table(spark, texts)).collect()}
    earlier = set()
    for i, text in enumerate(texts):
        found = list(re.finditer(rb"[0-9A-Za-z\x80-\xff]+", text.encode()))
        said = [m.group().lower() for m in found]
        gone = [any(first <= m.start() < last for first, last in rows[i]) for m in found]
        windows = [tuple(said[k : k + 20]) for k in range(len(said) - 19)]
        allowed, certain = [False] * len(said), [False] * len(said)
        for k, window in enumerate(windows):
            if window in earlier or window in windows[: max(0, k - 19)]:
                allowed[k : k + 20] = [True] * 20
        common = [k for k, window in enumerate(windows) if window in earlier]
        for k in common:
            if all(tuple(said[k + j : k + j + 20]) in earlier for j in range(11) if k + j < len(windows)) and k + 10 < len(windows):
                certain[k + 9 : k + 21] = [True] * 12
        assert all(a or not g for a, g in zip(allowed, gone, strict=True))
        assert all(g or not c for c, g in zip(certain, gone, strict=True))
        earlier.update(windows)
    assert sum(len(r) for r in rows.values()) > 40


def test_repeated_passage_is_found_in_other_punctuation(spark):
    rng = random.Random(5)
    shared = sentences(rng, 12).replace(".", "").lower()
    texts = [f"{sentences(rng, 3)} {shared}", f"{sentences(rng, 3)} {shared.replace('a', 'A').replace(' ', '; ')} {sentences(rng, 3)}"]
    rows = {r["doc_id"]: r for r in drop_repeated_passages(table(spark, texts)).collect()}
    assert rows[0]["text"] == texts[0]
    assert sum(last - first for first, last in rows[1]["removed"]) > 0.6 * len(shared)


def test_every_long_passage_is_found_without_sentence_ends(spark):
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    shared = [words(50) for _ in range(150)] + [" ".join([w] * 50) for w in words(20).split()]
    texts = [f"{words(15)} {s} {words(15)}" for _ in range(2) for s in shared]
    rows = {r["doc_id"]: r for r in drop_repeated_passages(table(spark, texts)).collect()}
    removed = [sum(last - first for first, last in rows[i]["removed"]) // 6 for i in range(len(texts))]
    assert removed[:150] == [0] * 150 and min(removed[len(shared) :]) >= 32
    # Of one word said over and over, the first passage stays.
    assert all(20 <= 50 - n < 30 for n in removed[150 : len(shared)])


def test_license_phrases_and_edited_notices(spark):
    notice = (
        "Redistribution and use in source and binary forms, with or without any modification, are permitted "
        "provided that the following conditions are met"
    )
    texts = ["x Under the MIT-License. under the mit license", notice, "under the mit", "CC BY-NC 4.0", *odd_texts()]
    rows = {r["doc_id"]: r for r in scan_licenses(table(spark, texts)).collect()}
    phrases = lambda i: sorted((s["label"], s["first_word"]) for s in rows[i]["spans"] if s["phrase"] and s["share"] == 1)
    assert phrases(0) == [("mit", 1), ("mit", 5)] and phrases(3) == [("cc-by-nc", 0)] and phrases(2) == []
    assert [s["label"] for s in rows[1]["spans"] if s["share"] >= 0.9] == ["bsd"]
    assert len(rows) == len(texts) and rows[4]["n_words"] == 0


def test_each_notice_tells_its_license_from_the_others(spark):
    rows = scan_licenses(table(spark, [f"some words, {notice.upper()}; and more" for _, notice in NOTICES])).collect()
    for row in rows:
        label = NOTICES[row["doc_id"]][0]
        assert {s["label"] for s in row["spans"] if s["share"] >= 0.9} == {label}
    header = "under the terms of the GNU %s General Public License as published by the Free Software Foundation"
    names = {"Lesser": "lgpl", "Affero": "agpl-3"}
    for row in scan_licenses(table(spark, [header % name for name in names])).collect():
        assert {s["label"] for s in row["spans"] if s["share"] >= 0.9} == {list(names.values())[row["doc_id"]]}


def test_secret_positions_equal_python_regex(spark):
    rng = random.Random(4)
    pieces = ["password: ", "Token='", "api_key = ", "AKIA", "secret=", "é ", "deadbeef" * 3, "0123456789AB", "\n", "x.y/z-", '"']
    texts = ["".join(rng.choice(pieces) for _ in range(12)) for _ in range(150)] + odd_texts()[:6]
    rules = {
        "assign": (r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 18),
        "hex": (r"[0-9a-f]+", 0, 16),
    }
    for r in find_secrets(table(spark, texts)).collect():
        text = texts[r["doc_id"]] or ""
        want = {(k, m.start(), m.end()) for k, (p, g, n) in rules.items() for m in re.finditer(p, text) if len(m[g]) >= n}
        assert {(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] != "random"} == want


def test_random_tokens_are_told_from_structured_ones(spark):
    made = [hashlib.sha256(str(i).encode()).hexdigest()[:40] for i in range(50)]
    plain = ["a1" * 20, "0000000000000000000000000000000a", "nocredentialhasonlyletters", "1111122222333334444455555a"]
    rows = find_secrets(table(spark, made + plain)).collect()
    found = {r["doc_id"] for r in rows if any(s["kind"] == "random" for s in r["spans"])}
    assert len(found & set(range(50))) >= 45 and not found & set(range(50, 54))


def test_random_values_are_found_behind_any_name(spark):
    """Names and values are made up for the test."""
    rng = random.Random(11)
    names = ["CLIENT_CREDENTIAL", "DATABASE_ADMINISTRATOR_LOGIN", "x", "export AUTH_2"]
    values = ["".join(rng.choices(string.ascii_letters + string.digits, k=24)) + rng.choice(["", "=", "=="]) for _ in range(100)]
    texts = [f"{rng.choice(names)}={value}\n" for value in values]
    found = find_secrets(table(spark, texts)).collect()
    spans = {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "random"] for r in found}
    assert sum(spans[i] == [values[i]] for i in range(100)) >= 95


def test_random_tokens_of_any_length_are_found_among_structured_ones(spark):
    """Keys and addresses are made up for the test."""
    rng = random.Random(7)
    symbols = string.ascii_letters + string.digits + "+/"
    words = ["summer", "recipes", "with", "tomatoes", "and", "garden", "basil", "for", "seven", "people"]
    keys = ["".join(rng.choices(symbols, k=n)) for n in (20, 344, 1600) for _ in range(60)]
    letters = ["".join(rng.choices(string.ascii_letters, k=24)) for _ in range(60)]
    slugs = ["-".join([*rng.choices(words, k=n), "2024"]) for n in (6, 60, 250) for _ in range(60)]
    names = ["InternationalSettlementStatementListener", "getElementsWithinTheseElements"]
    rows = find_secrets(table(spark, keys + letters + slugs + names)).collect()
    found = {r["doc_id"] for r in rows if any(s["kind"] == "random" for s in r["spans"])}
    for first in range(0, 240, 60):
        assert len(found & set(range(first, first + 60))) >= 54
    assert len([i for i in found if i >= 240]) <= 3


def test_reordered_and_edited_benchmark_passages_are_found(spark):
    rng = random.Random(6)
    halves = [sentences(rng, 3), sentences(rng, 3)]
    item = " ".join(halves)
    filler = sentences(rng, 10)
    words = item.split()
    words[20] = "changed"
    texts = [f"{filler} {item}", f"{halves[1]} {filler} {halves[0]}", " ".join(words), f"{filler} {halves[0]}", filler, *odd_texts()]
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    found = benchmark_matches(table(spark, texts), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (1, 1), (2, 1)]
    kept = without_benchmark(table(spark, texts).withColumn("text_id", F.lit(1)), items)
    assert kept.columns == [*SCHEMA_COLUMNS, "text_id"]
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(3, len(texts)))


def test_empty_tables(spark):
    docs = table(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    operators = (drop_common_lines, drop_repeated_strings, drop_repeated_passages, scan_licenses, find_secrets, near_duplicates, without_near_duplicates)
    for operator in operators:
        assert operator(docs).count() == 0
    assert benchmark_matches(docs, items).count() == 0
    assert without_benchmark(table(spark, ["a"]), items).count() == 1


def test_null_ids(spark):
    docs = table(spark, ["same text here", "same text here", "other"]).withColumn("doc_id", F.lit(None).cast("long"))
    assert without_near_duplicates(docs).count() == 2
    for operator in (drop_common_lines, drop_repeated_strings, drop_repeated_passages, scan_licenses, find_secrets):
        assert operator(docs).count() == 3
